"""Tests for row numbering, running totals and latest-row selection."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import asc, col, count, desc, lit, spark_partition_id

from crosstally.operators.ordering import (
    get_latest_rows,
    add_global_row_number,
    add_running_totals,
    get_top_n_per_group,
)
from tests.support import assert_rows, get_physical_plan


def test_running_totals_span_range_partitions_of_skewed_group(frame, at_both_sizes):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot"] * 6 + [None] * 3 + ["a", "z"]), step, rng.randint(-3, 3))
        for step in range(400)
    ]
    sums, counts, expected = Counter(), Counter(), []
    for group, step, value in rows:
        sums[group] += value
        counts[group] += 1
        expected.append((group, step, value, sums[group], counts[group]))
    rng.shuffle(rows)
    totals = {"total": col("value"), "place": lit(1)}
    assert_rows(
        add_running_totals(
            frame(rows, "group string, step int, value int"),
            ["group"],
            ["step"],
            totals,
        ),
        expected,
    )


def test_numbered_rows_are_written_in_order(spark, as_if_large, tmp_path):
    unsorted_df = spark.range(1000).select((col("id") * 37 % 1000).alias("value"))
    add_global_row_number(unsorted_df, [desc("value")], "row_no").write.parquet(
        str(tmp_path / "out")
    )
    files = sorted(Path(tmp_path, "out").glob("part-*"))
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert written_rows == [
        (1000 - row_number, row_number) for row_number in range(1, 1001)
    ]


def test_tied_rows_are_distributed_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        lit("same").alias("value")
    )
    numbered_df = add_global_row_number(duplicates_df, [asc("value")], "row_no")
    assert (
        max(
            partition["count"]
            for partition in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 3000
    )
    assert_rows(numbered_df, [("same", row_number) for row_number in range(1, 8001)])


def test_latest_row_preserves_nulls(frame):
    rows = [("a", None, 3, "x"), ("a", 5, 1, "y"), ("a", 5, 2, None), (None, 1, 4, "z")]
    latest_df = get_latest_rows(
        frame(rows, "k string, at int, id int, v string"),
        ["k"],
        ["at", "id"],
        {"n": count("*")},
    )
    assert_rows(latest_df, [("a", 5, 2, None, 3), (None, 1, 4, "z", 1)])


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = get_top_n_per_group(
        spark.range(100).withColumn("group", col("id") % 2), ["group"], [desc("id")], 2
    )
    assert "Partial" in next(
        line
        for line in reversed(get_physical_plan(top_df).splitlines())
        if "WindowGroupLimit" in line
    )
    assert_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
