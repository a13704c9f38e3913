"""Tests that streams neither lose nor duplicate rows when restarted while files keep arriving."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from crosstally import Analysis, Comparison, Warehouse, named_pair
from crosstally.plans.refinement import build_key_rules
from crosstally.queries.index import QUERIES, get_reference_sql
from crosstally.sources.feeds import read_file_stream, replay_as_stream
from crosstally.sources.scratch import materialize
from crosstally.streaming import stored
from crosstally.streaming.reconcile import (
    TimeMatch,
    compare_stream_to_static,
    compare_streams,
    count_daily_mismatches,
)
from crosstally.streaming.refine import refine_stream
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    refused,
    collect_sorted_rows,
    settings,
    stopping,
    count_commits,
)

NOON = datetime(2025, 3, 29, 12)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


class LandingFolder:
    """A landing directory for Parquet files, read as a stream with one file per micro-batch."""

    def __init__(self, spark, frame, path, schema):
        path.mkdir()
        self.land = (
            lambda *rows: frame(rows, schema)
            .coalesce(1)
            .write.mode("append")
            .parquet(str(path))
        )
        self.stream = read_file_stream(spark, str(path), schema, files_per_batch=1)


@pytest.fixture
def landing(spark, frame, tmp_path):
    return lambda name, schema: LandingFolder(spark, frame, tmp_path / name, schema)


@pytest.fixture(
    params=[False, True], ids=["stopped_before_write", "stopped_after_write"]
)
def stop_and_restart(request):
    """Return a helper that interrupts a stream at its next write to a table, then reruns it to completion."""

    def run(start_query, table):
        with stopping(table, after_write=request.param):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def make_analysis(how, method):
    pair = named_pair("result", "x", "y", method)
    return Analysis(
        "Live",
        "a",
        "b",
        Comparison("key", "key", [pair], how, keep_a=["x"], keep_b=["y"]),
    )


def max_partition_share(frame) -> float:
    partition_sizes = [
        row["count"] for row in frame.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes, default=0) / max(sum(partition_sizes), 1)


def test_replay_emits_all_rows_across_multiple_batches(spark, warehouse, tmp_path):
    batch_sizes = []
    source_df = materialize(spark.range(300))
    writer = replay_as_stream(
        source_df, "id", warehouse, "feed"
    ).writeStream.foreachBatch(lambda df, _: batch_sizes.append(df.count()))
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "state")
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 300
    with refused("changed_input"):
        replay_as_stream(materialize(spark.range(301)), "id", warehouse, "feed")


@pytest.mark.parametrize(
    "name, table, feed",
    [
        ("stream_reconcile", "c_results_preciosAlLlegar", "feed_billed_prices"),
        ("stream_reconcile_two_sided", "c_results_montajeEnPlazo", "feed_due_dates"),
        ("stream_daily_mismatches", "daily_mismatches", "feed_daily_records"),
        ("stream_refine", "quarantine_refined_arrivals", "feed_uploads"),
        ("stream_structure_sync", "headers_last_seen", "feed_readings"),
    ],
)
def test_interrupted_backfill_resumes_from_checkpoint(
    spark, tiny_dir, warehouse, name, table, feed
):
    with stopping(table, after_write=True):
        QUERIES[name](spark, tiny_dir, warehouse)
    assert_matches_sql(
        QUERIES[name](spark, tiny_dir, warehouse),
        get_reference_sql(QUERIES[name]),
        tiny_dir,
    )
    assert (count_commits(warehouse, feed), count_commits(warehouse, table)) == (1, 3)


def test_static_join_side_avoids_shuffle_and_distributes_hot_keys(spark, as_if_large):
    static_df = spark.range(3000).selectExpr(
        "string(if(id < 1000, 0, id)) AS key", "id AS x"
    )
    batch_df = materialize(
        spark.range(9000).selectExpr(
            "string(if(id < 3000, nullif(id, 7), 2000)) AS key", "id AS y"
        )
    )
    joined_df = stored.StaticJoinSide(static_df, "key").join(batch_df, "right")
    plan_before_scan, bucketed_marker, _ = get_physical_plan(joined_df).partition(
        "Bucketed: true"
    )
    assert bucketed_marker and "Exchange" not in plan_before_scan
    assert max_partition_share(joined_df) < 0.4
    assert_rows(
        joined_df, collect_sorted_rows(static_df.join(batch_df, "key", "right"))
    )


def test_prunes_stored_rows_outside_batch_ranges(spark, frame, as_if_large):
    pruned_df = stored.prune_by_batch_ranges(
        materialize(spark.range(9000)),
        frame([(5,), (8000,), (8001,)], "id bigint"),
        "id",
        1,
    )
    assert_rows(pruned_df, [(n,) for n in (4, 5, 6, 7999, 8000, 8001, 8002)])


def test_stream_static_comparison_recovers_after_restart(
    frame, landing, warehouse, stop_and_restart
):
    static_df = frame([("k", 5), ("k", 7), (None, 1)], "key string, x int")
    feed = landing("b", "key string, y int")

    def start_query():
        return compare_stream_to_static(
            make_analysis("right", "math_sub"), static_df, feed.stream, warehouse
        )

    feed.land(("k", 1))
    feed.land((None, 2))
    stop_and_restart(start_query, "c_results_live")
    assert_rows(
        warehouse.read("c_results_live").select("x", "y", "result"),
        [(5, 1, 4), (7, 1, 6), (None, 2, None)],
    )
    with refused("bad_option"):
        compare_stream_to_static(
            make_analysis("full", "math_sub"), static_df, feed.stream, warehouse
        )


def test_compares_small_batch_to_large_static_table(spark, landing, warehouse):
    static_df = spark.range(100_000).selectExpr("id AS key", "id AS x")
    feed = landing("b", "key bigint, y int")
    feed.land((5, 1), (5, 2), (-1, 3))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        compare_stream_to_static(
            make_analysis("right", "math_sub"), static_df, feed.stream, warehouse
        ).awaitTermination()
    assert_rows(
        warehouse.read("c_results_live").select("y", "result"),
        [(1, 4), (2, 3), (3, None)],
    )


@pytest.mark.parametrize("stopped_at", ["c_results_live", "c_results_live_waiting_a"])
def test_stream_stream_join_state_survives_restarts(
    landing, warehouse, stop_and_restart, stopped_at
):
    feed_a = landing("a", "key string, x timestamp_ntz")
    feed_b = landing("b", "key string, y timestamp_ntz")
    time_match = TimeMatch("x", "y", DAY)

    def start_query():
        return compare_streams(
            make_analysis("inner", "date_diff_seconds"),
            feed_a.stream,
            feed_b.stream,
            time_match,
            warehouse,
        )

    feed_a.land(("hot", NOON), ("cold", NOON + 300 * DAY), (None, NOON), ("hot", None))
    feed_b.land(("cold", NOON), ("hot", NOON), (None, NOON))
    stop_and_restart(start_query, stopped_at)
    feed_a.land(("cold", NOON + DAY))
    feed_b.land(
        *[("hot", NOON + offset) for offset in (DAY, -DAY, DAY + TICK, -DAY - TICK)]
    )
    start_query().awaitTermination()
    expected = [("hot", 0), ("hot", 86400), ("hot", -86400), ("cold", 86400)]
    assert_rows(warehouse.read("c_results_live").select("key_a", "result"), expected)


@pytest.mark.parametrize("hot_side", [0, 1])
def test_new_hot_key_is_distributed_after_restart(
    landing, warehouse, as_if_large, monkeypatch, hot_side
):
    feeds = landing("a", "key string, x timestamp_ntz"), landing(
        "b", "key string, y timestamp_ntz"
    )
    analysis = make_analysis("inner", "date_equal")
    original_append = Warehouse.append
    max_shares = []

    def append_spy(self, table, df, label):
        if table == analysis.result_table:
            max_shares.append(max_partition_share(df))
        return original_append(self, table, df, label)

    for feed in feeds:
        feed.land(("k", NOON))
    args = (
        analysis,
        *(feed.stream for feed in feeds),
        TimeMatch("x", "y", DAY),
        warehouse,
    )
    compare_streams(*args).awaitTermination()
    feeds[hot_side].land(*[("k", NOON + i * TICK) for i in range(3000)])
    monkeypatch.setattr(Warehouse, "append", append_spy)
    compare_streams(*args).awaitTermination()
    assert (
        warehouse.read(analysis.result_table).count() == 3001
        and 0 < max_shares[0] < 0.5
    )


def test_daily_counts_include_late_rows_exactly_once(
    frame, landing, warehouse, stop_and_restart
):
    planned_prices_df = frame(
        [("k", 10), ("k", 11), ("unpriced", None)], "key string, price int"
    )
    feed = landing(
        "b",
        "key string, price int, happened_at timestamp_ntz, received_at timestamp_ntz",
    )

    def start_query():
        return count_daily_mismatches(
            "daily", planned_prices_df, feed.stream, Decimal(1), 2 * DAY, warehouse
        )

    feed.land(
        ("k", 10, NOON, NOON + 2 * DAY),
        ("k", 12, NOON + 90 * DAY, NOON + 90 * DAY),
        ("k", 1, None, NOON),
    )
    start_query().awaitTermination()
    feed.land(("gone", 1, NOON, NOON + 2 * DAY + TICK), ("unpriced", 1, NOON, NOON))
    stop_and_restart(start_query, "daily")
    assert_rows(
        warehouse.read("daily"),
        [(NOON.date(), 3, 1, 0, 1), ((NOON + 90 * DAY).date(), 1, 0, 1, 0)],
    )


def test_deduplicates_redelivered_rows_after_restart(
    landing, warehouse, stop_and_restart, at_both_sizes
):
    feed = landing("sheet", "row_id bigint, room string")

    def start_query():
        return refine_stream(
            "rooms", feed.stream, build_key_rules("room"), ["row_id"], warehouse
        )

    feed.land((1, " a"), (1, " a"), (2, " "))
    stop_and_restart(start_query, "rooms")
    feed.land((1, " a"), (2, " "), (3, "A"))
    start_query().awaitTermination()
    assert_rows(
        warehouse.read("rooms").select("row_id", "human_key"), [(1, "A"), (3, "A")]
    )
    assert_rows(warehouse.read("quarantine_rooms"), [(2, " ")])
