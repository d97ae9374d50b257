"""Tests for stored tables and the shared folder: published data stays readable after a failure."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketmill import session
from marketmill.quality.assertions import DataTestError, require_primary_key
from marketmill.sources import tables
from marketmill.sources.tables import MergedTable, StoredTable
from tests.support.compare import collect_sorted_rows


def ids(table):
    return [row_id for (row_id,) in collect_sorted_rows(table.read())]


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_is_not_published(spark, tmp_path, write):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        write(
            table,
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('stopped'), id) AS id"
            ),
        )
    assert ids(table) == [0, 1]
    assert ["_pending" in path for path in table.superseded()] == [True]


@pytest.mark.parametrize("key", ["id DIV 2", "nullif(id, 3)"])
def test_failed_audit_blocks_publish(spark, tmp_path, key):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(DataTestError):
        invalid_df = spark.range(5).selectExpr(f"{key} AS id")
        table.replace(
            invalid_df, audit=lambda staged_df: require_primary_key(staged_df, ["id"])
        )
    assert ids(table) == [0, 1]


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for label in ("monday", "tuesday", "monday"):
        table.append(spark.range(1), label)
    assert ids(table) == [0, 0]


def test_reader_keeps_snapshot_after_replace(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    snapshot_df = table.replace(spark.range(2))
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(snapshot_df), ids(table)) == ([(0,), (1,)], [10, 11])


def test_follow_processes_each_batch_once(spark, tmp_path):
    upstream, downstream = (
        StoredTable(spark, tmp_path / name) for name in ("up", "down")
    )
    upstream.append(spark.range(2))
    downstream.follow(upstream, lambda df: df.selectExpr("id + 10 AS id"))
    upstream.append(spark.range(2, 3))
    for _ in range(2):
        downstream.follow(upstream, lambda df: df.selectExpr("id + 100 AS id"))
    assert ids(downstream) == [10, 11, 102]


def test_compaction_preserves_labels_and_progress_but_rewrite_forces_full_refresh(
    spark, tmp_path
):
    upstream, current, lagging = (StoredTable(spark, tmp_path / name) for name in "abc")
    upstream.append(spark.range(1), "monday")
    lagging.follow(upstream, lambda df: df)
    upstream.append(spark.range(1, 2), "tuesday")
    current.follow(upstream, lambda df: df)
    upstream.compact()
    for label in ("monday", "wednesday"):
        upstream.append(spark.range(2, 3), label)
    for downstream in (current, lagging):
        downstream.follow(upstream, lambda df: df.selectExpr("id + 10 AS id"))
    assert (len(upstream.batches()), ids(current), ids(lagging)) == (
        2,
        [0, 1, 12],
        [10, 11, 12],
    )

    upstream.rewrite(upstream.read().filter("id > 0"))
    current.follow(upstream, lambda df: df)
    assert (ids(current), upstream.labels()) == (
        [1, 2],
        ["monday", "tuesday", "wednesday"],
    )


def test_cleanup_only_removes_versions_written_by_current_process(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))
    previous_run_location = table.location
    monkeypatch.setattr(tables, "_made", set())
    for num_rows in (2, 3):
        table.replace(spark.range(num_rows))
    table.remove_superseded()
    assert (table.superseded(), ids(table)) == ([previous_run_location], [0, 1, 2])


def test_merge_defers_rewrite_until_threshold(spark, tmp_path):
    table = MergedTable(
        spark, tmp_path, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    batch_counts = []
    for num_rows, label in [
        (50_000, "a"),
        (1, "b"),
        (1, "b"),
        (20_000, "c"),
        (3, "d"),
        (3, "d"),
    ]:
        table.merge(spark.range(num_rows).withColumn("n", F.lit(1)), label)
        batch_counts.append(len(table.stored.batches()))
    assert batch_counts == [1, 2, 2, 3, 1, 1]
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 30_000),
        (2, 19_997),
        (3, 2),
        (4, 1),
    ]


def test_materialized_steps_stay_in_shared_folder_until_cleanup(spark, monkeypatch):
    monkeypatch.setattr(session, "_steps", [])
    step_file = Path(
        session.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
    )
    retained_table = StoredTable(spark, session.new_run_folder(spark, "kept"))
    retained_table.append(spark.range(1))
    assert (
        step_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and step_file.exists()
    )
    session.remove_materialized_steps(spark)
    assert not step_file.exists() and ids(retained_table) == [0]


def test_materialized_result_survives_cleanup_of_intermediate_steps(spark, monkeypatch):
    monkeypatch.setattr(session, "_steps", [])
    input_df = session.materialize(spark.range(2))
    result_df = session.materialize_with_cleanup(
        spark, lambda: session.materialize(input_df).filter("id = 1")
    )
    assert (len(session._steps), collect_sorted_rows(result_df), input_df.count()) == (
        2,
        [(1,)],
        2,
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_appended_and_compacted_files_use_zstd(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(0, 2, numPartitions=1))
    table.append(spark.range(2, 4, numPartitions=1))
    table.compact()
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 3
    assert ids(table) == [0, 1, 2, 3]
