"""Tests for the warehouse, scratch storage, uploads and the database connector."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from crosstally import ParquetFolder
from crosstally.jobs.overlap import run_concurrently
from crosstally.sources import LayeredSource
from crosstally.sources.scratch import materialize, new_scratch_path, scratch_scope
from crosstally.sources.warehouse import MAX_UPSERTS
from tests.support import assert_rows, refused, stopping, count_commits


def test_read_returns_latest_publish_and_subsequent_appends(spark, warehouse):
    warehouse.append("t", spark.range(100))
    assert warehouse.publish("t", spark.range(2)) == 2
    warehouse.append("t", spark.range(5, 6))
    assert_rows(warehouse.read("t"), [(0,), (1,), (5,)])


def test_table_can_be_overwritten_from_its_own_snapshot(spark, warehouse):
    warehouse.publish("t", spark.range(2))
    snapshot_df = warehouse.read("t")
    warehouse.publish("t", snapshot_df.select((col("id") + 1).alias("next")))
    assert_rows(warehouse.read("t"), [(1,), (2,)])
    assert_rows(snapshot_df, [(0,), (1,)])


def test_failed_and_interrupted_writes_leave_table_unchanged(spark, warehouse):
    warehouse.publish("t", spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.publish(
            "t", spark.range(1000).filter(assert_true(col("id") < 999).isNull())
        )
    with stopping("t"):
        warehouse.append("t", spark.range(10), "load")
    assert_rows(warehouse.read("t"), [(0,)])
    assert not warehouse.has("t", "load")


def test_labeled_writes_are_idempotent(spark, warehouse):
    assert [warehouse.append("t", spark.range(n), "load") for n in (2, 5)] == [2, 2]
    assert [
        warehouse.publish_once("u", "load", lambda: spark.range(0)) for _ in range(2)
    ] == [0, 0]
    assert (count_commits(warehouse, "t"), count_commits(warehouse, "u")) == (1, 1)


def test_publish_once_rewrites_superseded_label(spark, warehouse):
    for label, size in [("first", 1), ("second", 2), ("first", 1)]:
        assert (
            warehouse.publish_once("t", label, lambda size=size: spark.range(size))
            == size
        )
        assert warehouse.read("t").count() == size


def test_append_compaction_preserves_labels(frame, warehouse, monkeypatch):
    monkeypatch.setattr("crosstally.sources.warehouse.MERGED_APPENDS", 3)
    warehouse.publish("t", frame([(-1,)], "n int"))
    for batch_id in [*range(13), 0, 5]:
        warehouse.append("t", frame([(batch_id,)], "n int"), str(batch_id))
    assert_rows(warehouse.read("t"), [(n,) for n in range(-1, 13)])
    assert len({Path(file).parent for file in warehouse.read("t").inputFiles()}) == 4


def test_upserts_write_only_changed_rows_and_compact_periodically(frame, warehouse):
    expected = dict.fromkeys(range(20), -1)
    warehouse.publish(
        "t",
        frame([(value, key) for key, value in expected.items()], "value int, key int"),
    )
    for batch_id in [*range(MAX_UPSERTS + 2), 0]:
        updates_df = frame(
            [(batch_id, batch_id % 3), (batch_id, 100 + batch_id)], "value int, key int"
        )
        if not warehouse.has("t", str(batch_id)):
            expected |= {batch_id % 3: batch_id, 100 + batch_id: batch_id}
        assert (
            warehouse.upsert_once(
                "t", str(batch_id), ["key"], lambda existing_df, df=updates_df: df
            )
            == 2
        )
    assert_rows(warehouse.read("t"), [(value, key) for key, value in expected.items()])
    assert len({Path(file).parent for file in warehouse.read("t").inputFiles()}) == 3


def test_scratch_scope_cleans_up_only_its_own_files(spark, warehouse):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, lambda size: materialize(spark.range(size)), [2, 3]
        )
        warehouse.publish("t", scoped_dfs[1])
        files = [
            Path(file.removeprefix("file://"))
            for df in scoped_dfs
            for file in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert (unscoped_df.count(), warehouse.read("t").count()) == (1, 3)


def test_rejects_path_traversal_in_table_names(spark, warehouse, tiny_dir):
    with refused("bad_identifier"):
        warehouse.publish("../t", spark.range(1))
    for source in (warehouse, ParquetFolder(spark, tiny_dir)):
        for name in ("../t", "missing", "*"):
            with refused("unknown_table"):
                source.read(name)


def test_warehouse_tables_take_precedence_over_input_tables(spark, warehouse, tiny_dir):
    source = LayeredSource(warehouse, ParquetFolder(spark, tiny_dir))
    assert "regla" in source.read("cleaning_rules").columns
    warehouse.publish("cleaning_rules", spark.range(1))
    assert source.read("cleaning_rules").columns == ["id"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        applicationId="app-1", getCheckpointDir=lambda: "hdfs:///shared/0a1b"
    )
    context.getLocalProperty = {}.get
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_path(session).startswith("hdfs:///shared/crosstally-app-1/")
