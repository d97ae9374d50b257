"""Limit warehouse storage through compaction and retention, preserving all current rows."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from marketmill.history import snapshots
from marketmill.plans import marts
from marketmill.plans.warehouse import Warehouse
from marketmill.providers import PROVIDERS, Provider
from marketmill.session import run_concurrently
from marketmill.sources.folders import Folder
from marketmill.sources.tables import StoredTable

# Warehouse folders that contain stored tables. Streaming jobs handle their own cleanup.
_PROVIDER_FOLDERS = [provider.name for provider in PROVIDERS]
_PROVIDER_FOLDERS += [snapshots.NAMESPACE, marts.NAMESPACE, "current", "reports"]

_REPORT_SCHEMA = (
    "table string, files_before long, bytes_before long, files_after long, bytes_after long, "
    "left_to_delete array<string>"
)

logger = logging.getLogger(__name__)


def run_maintenance(warehouse: Warehouse, cutoff: datetime | None = None) -> DataFrame:
    """Compact small batches, expire old snapshot versions and remove superseded states.

    Only versions closed by ``cutoff`` expire. Each table is updated with a single rename and keeps
    its load history, so an interrupted run is safe to retry. Stores and returns each table's file
    count and size in bytes before and after.
    """

    def compact_provider(provider: Provider) -> None:
        raw_table = warehouse.raw(provider)
        parsed_table = warehouse.parsed(provider)
        # Sync downstream tables first so they do not need a full rebuild after compaction.
        warehouse.extend_views(provider)
        records_table = marts.get_records_table(warehouse, provider)
        if records_table.batches():
            marts.sync_records_table(warehouse, provider)
        for table in (
            raw_table.stored,
            raw_table.passed,
            raw_table.unread_files,
            parsed_table,
            records_table,
        ):
            table.compact()
        raw_table.publish()
        warehouse.extend_views(provider)

        snapshot = snapshots.RawSnapshot(warehouse.spark, warehouse.root, provider)
        if snapshot.last_run():
            if cutoff:
                snapshot.expire(cutoff)
            snapshot.versions.compact()
            snapshot.closings.compact()
            snapshot.publish()

    usage_before = {
        name: _get_storage_usage(folder)
        for name, folder in _list_table_folders(warehouse).items()
    }
    run_concurrently(warehouse.spark, compact_provider, PROVIDERS)
    remaining_paths = remove_superseded_states(warehouse)
    rows = [
        (
            name,
            *usage_before.get(name, (0, 0)),
            *_get_storage_usage(folder),
            remaining_paths[name],
        )
        for name, folder in _list_table_folders(warehouse).items()
    ]
    return warehouse.report("maintenance").replace(
        warehouse.spark.createDataFrame(rows, _REPORT_SCHEMA)
    )


def remove_superseded_states(warehouse: Warehouse) -> dict[str, list[str]]:
    """Remove superseded states written by this process, and return the remaining paths by table.

    Jobs never delete files written by an earlier run; that is left to the storage owner.
    """
    remaining_paths = {}
    for name, folder in _list_table_folders(warehouse).items():
        table = StoredTable(warehouse.spark, folder.uri)
        table.remove_superseded()
        remaining_paths[name] = table.superseded()
        for path in remaining_paths[name]:
            logger.warning("superseded, and yours to delete: %s", path)
    return remaining_paths


def _list_table_folders(warehouse: Warehouse) -> dict[str, Folder]:
    root = Folder(warehouse.spark, warehouse.root)
    paths = [
        f"{folder}/{name}"
        for folder in _PROVIDER_FOLDERS
        for name in (root / folder).names()
    ]
    return {path: root / path for path in paths}


def _get_storage_usage(folder: Folder) -> tuple[int, int]:
    return folder.file_count(), folder.size()
