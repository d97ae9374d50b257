"""Erase the requested payers' transactions across the warehouse, preserving all other data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions import documents as doc
from marketmill.functions.keys import surrogate_key, table_checksum
from marketmill.history import upserts
from marketmill.history.snapshots import RawSnapshot
from marketmill.operators.unions import union_all
from marketmill.plans import marts
from marketmill.plans.restatement import REJECTED_REPORT
from marketmill.plans.retention import remove_superseded_states
from marketmill.plans.warehouse import Warehouse
from marketmill.providers import PAYMENTS
from marketmill.quality.assertions import DataTestError
from marketmill.session import run_concurrently, materialize, repartition_scan
from marketmill.sources.tables import StoredTable

DETAILS = "transaction_details"

_TEXT_MD5 = surrogate_key("raw_value")
_PAYER = doc.extract_text("element", "transaction_info", "paypal_account_id")
_ELEMENTS = doc.extract_array("document", DETAILS)
_REMAINING_ELEMENTS = f"filter({_ELEMENTS}, (element, position) -> NOT array_contains(positions, position))"
_REDACTED_DOCUMENT = (
    f"to_json(transform_values({doc.member('document', kind='map<string, variant>')}, "
    f"(name, value) -> IF(name = '{DETAILS}', CAST({_REMAINING_ELEMENTS} AS variant), value)))"
)


class ErasureResult(NamedTuple):
    """The stored erasure ``report`` and the ``changes`` made per ``store`` and ``old_uid``."""

    report: DataFrame
    changes: DataFrame


class _ErasureTarget(NamedTuple):
    """A table to redact. ``identity`` names a key that is stable when ``raw_value`` changes."""

    name: str
    rows: DataFrame
    identity: str
    rewrite: Callable[..., None]


def erase_payers(warehouse: Warehouse, payers_df: DataFrame) -> ErasureResult:
    """Erase each ``payer``'s transactions from the raw payments table and all derived data.

    The rest of each page is preserved. An invalid JSON payload is set to null if splitting it on
    double quotes yields a requested payer ID. No rows or versions are added or dropped. A rewritten
    table is published only if no requested payer remains and all other data is unchanged.

    The report contains no payer IDs. Its 'superseded_files_removed' check fails while folders
    from earlier runs, listed by ``remove_superseded_states``, still exist. An interrupted run is
    safe to retry.
    """
    spark = warehouse.spark
    raw_table = warehouse.raw(PAYMENTS)
    payers_df = materialize(payers_df.select("payer").filter("payer <> ''").distinct())
    checksum = F.expr(_TEXT_MD5)
    keyed_df = raw_table.read().withColumn(
        "_checksum", F.coalesce("_checksum", checksum)
    )
    targets = [_ErasureTarget("raw", keyed_df, "_checksum", raw_table.rewrite)]
    snapshot = RawSnapshot(spark, warehouse.root, PAYMENTS)
    if snapshot.last_run():
        versions = snapshot.versions
        targets.append(
            _ErasureTarget("snapshot", versions.read(), "uid", versions.rewrite)
        )
    rejected_table = warehouse.report(REJECTED_REPORT)
    if rejected_table.batches():
        rejected_df = rejected_table.read().withColumn("_checksum", checksum)
        targets.append(
            _ErasureTarget(
                REJECTED_REPORT, rejected_df, "_checksum", rejected_table.replace
            )
        )
    changes, checks = zip(
        *run_concurrently(
            spark, lambda target: _erase_from_store(target, payers_df), targets
        )
    )

    if snapshot.last_run():
        snapshot.publish()
    warehouse.refresh(PAYMENTS, None)
    if marts.get_records_table(warehouse, PAYMENTS).batches():
        marts.sync_records_table(warehouse, PAYMENTS)
    upsert_path = upserts.TRANSACTIONS_UPSERT.path_in(warehouse.root)
    if StoredTable(spark, upsert_path).batches():
        upserts.TRANSACTIONS_UPSERT.catch_up(raw_table.stored, upsert_path)

    pending_cleanup = [
        name for name, paths in remove_superseded_states(warehouse).items() if paths
    ]
    cleanup_complete = not any(
        "payment" in name or REJECTED_REPORT in name for name in pending_cleanup
    )
    rows = [
        *sum(checks, []),
        ("warehouse", "superseded_files_removed", cleanup_complete),
    ]
    report_df = spark.createDataFrame(
        rows, "store string, check string, passed boolean"
    )
    return ErasureResult(
        warehouse.report("erasure").replace(report_df), union_all(changes)
    )


def read_stored_pages(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Return all raw payments rows and snapshot versions, joined to their erasure changes."""
    history_df = RawSnapshot(warehouse.spark, warehouse.root, PAYMENTS).history()
    raw_df = warehouse.raw(PAYMENTS).read()
    page_dfs = [
        raw_df.selectExpr(
            "'raw' AS store", f"coalesce(_checksum, {_TEXT_MD5}) AS old_uid", "*"
        ),
        history_df.selectExpr("'snapshot' AS store", "uid AS old_uid", "*"),
    ]
    return (
        union_all(page_dfs)
        .join(changes_df, ["store", "old_uid"], "left")
        .selectExpr(
            *["store", "old_uid", "_loaded_at", "valid_from", "valid_to"],
            "coalesce(action, 'kept') AS action",
            "coalesce(removed, 0) AS removed",
            f"coalesce({doc.array_length(doc.parse_json('raw_value'), DETAILS)}, 0) AS remaining",
            "raw_value",
        )
    )


def _erase_from_store(
    target: _ErasureTarget, payers_df: DataFrame
) -> tuple[DataFrame, list[tuple[str, str, bool]]]:
    """Rewrite ``target`` if it contains a requested payer. Return the changes and check results."""
    matches_df = materialize(
        _find_payer_mentions(target.rows, target.identity, payers_df)
    )
    checks = {"no_requested_payer": True, "all_else_unchanged": True}

    def audit_rewrite(written_df: DataFrame) -> None:
        before, after = (
            _compute_invariant_digest(df, target, matches_df, payers_df)
            for df in (target.rows, written_df)
        )
        checks["no_requested_payer"] = _find_payer_mentions(
            written_df, target.identity, payers_df
        ).isEmpty()
        checks["all_else_unchanged"] = before == after
        if not all(checks.values()):
            raise DataTestError(
                f"the erasure from {target.name} was not published: {checks}"
            )

    if not matches_df.isEmpty():
        redacted_value = F.expr(
            f"IF(positions IS NULL, raw_value, {_of_document(_REDACTED_DOCUMENT)})"
        )
        redacted_df = (
            target.rows.withColumn("text_md5", F.expr(_TEXT_MD5))
            .join(matches_df, [target.identity, "text_md5"], "left")
            .withColumn("raw_value", redacted_value)
        )
        target.rewrite(redacted_df[target.rows.columns], audit=audit_rewrite)
    changes_df = matches_df.selectExpr(
        f"'{target.name}' AS store",
        f"{target.identity} AS old_uid",
        "IF(is_valid, 'rewritten', 'blanked') AS action",
        "IF(is_valid, size(positions), 0) AS removed",
    )
    return changes_df, [(target.name, *check) for check in checks.items()]


def _find_payer_mentions(
    df: DataFrame, key_column: str, payers_df: DataFrame
) -> DataFrame:
    """Return ``is_valid`` and the match ``positions`` for each payload with a requested payer."""
    payer_ids = f"transform({_ELEMENTS}, element -> {_PAYER})"
    candidate_ids = f"""IF(document IS NULL, split(raw_value, '"'), {payer_ids})"""
    parsed_struct = _of_document(
        f"struct(document IS NOT NULL AS is_valid, {candidate_ids} AS named)"
    )
    return (
        repartition_scan(df)
        .selectExpr(
            key_column, f"{_TEXT_MD5} AS text_md5", f"inline(array({parsed_struct}))"
        )
        .select(
            key_column,
            "text_md5",
            "is_valid",
            F.posexplode("named").alias("position", "payer"),
        )
        .join(payers_df, "payer", "left_semi")
        .groupBy(key_column, "text_md5", "is_valid")
        .agg(F.collect_set("position").alias("positions"))
    )


def _compute_invariant_digest(
    df: DataFrame, target: _ErasureTarget, matches_df: DataFrame, payers_df: DataFrame
) -> str:
    """Hash the data that must not change: unmatched rows and retained parts of matched pages."""
    other_columns = ", ".join(
        column for column in target.rows.columns if column != "raw_value"
    )
    members = doc.member("document", kind="map<string, variant>")
    header = f"to_json(map_filter({members}, (name, value) -> name <> '{DETAILS}'))"
    elements = f"transform({_ELEMENTS}, element -> array({_PAYER}, to_json(element)))"
    parts = _of_document(
        f"array_append(coalesce({elements}, array()), array(NULL, {header}))"
    )
    matched_keys_df = matches_df.select(
        target.identity, F.lit(True).alias("touched")
    ).distinct()
    return (
        df.join(matched_keys_df, target.identity, "left")
        .selectExpr(
            f"xxhash64({other_columns}) AS others",
            f"explode(IF(touched, {parts}, array(array(NULL, raw_value)))) AS part",
        )
        .selectExpr("others", "part[0] AS payer", "md5(part[1]) AS content")
        .join(payers_df, "payer", "left_anti")
        .agg(F.expr(table_checksum("others", "content")))
        .first()[0]
    )


def _of_document(expression: str) -> str:
    return doc.bind_value("document", doc.parse_json("raw_value"), expression)
