"""Test that salted joins match native Spark joins and spread skewed keys across partitions."""

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from crosstally import Comparison, compare
from crosstally.operators.joins import (
    HOT_SHARE,
    find_skewed_keys,
    lookup_join,
    pair_join,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def sides(frame):
    """Build join inputs with keys skewed on the left, right or both sides, including unmatched and null keys."""
    counts = {
        "both": (45, 40),
        "left": (90, 1),
        "right": (2, 90),
        "lonely": (60, 0),
        "stray": (0, 60),
        None: (50, 50),
    }
    counts |= {f"k{n}": (n % 3, n % 2) for n in range(12)}
    keys = [
        [key for key, n in counts.items() for _ in range(n[side])] for side in (0, 1)
    ]
    # Right-side rows for a key are exact duplicates, so most of that key's salt buckets stay empty.
    left_df = frame([(key, n) for n, key in enumerate(keys[0])], "key string, x int")
    return left_df, frame([(key, 0) for key in keys[1]], "key string, y int")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_pair_join(sides, as_if_large, how):
    left_df, right_df = sides
    joined_df = pair_join(left_df, right_df, "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert "_cell" in get_physical_plan(joined_df)
    assert joined_df.columns == expected_df.columns
    assert_rows(joined_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_on_composite_key(sides, as_if_large, how):
    left_df, right_df = (
        df.withColumn("kind", struct(lit(None).cast("int"))) for df in sides
    )
    joined_df = lookup_join(left_df, right_df.distinct(), ["kind", "key"], how)
    assert "_cell" in get_physical_plan(joined_df)
    assert_rows(
        joined_df,
        collect_sorted_rows(left_df.join(right_df.distinct(), ["kind", "key"], how)),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_key_is_spread_across_partitions(spark, hot_key):
    n_partitions, n_rows = 16, 600_000
    left_df = spark.range(n_rows).select(
        when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key"), "id"
    )
    right_df = spark.range(1000).toDF("key")
    with settings(
        spark,
        {**LARGE_INPUT_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)},
    ):
        partition_sizes = (
            pair_join(left_df, right_df, "key", "full")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < 1.5 * n_rows / n_partitions


def test_key_skewed_only_by_join_fanout_is_salted_on_both_sides(spark):
    df = spark.range(1_000_000).select(
        when(col("id") % 200 == 0, -1).otherwise(col("id")).alias("key")
    )
    ((key, left_buckets, right_buckets),) = find_skewed_keys(
        {"left": df, "right": df}, ["key"], tasks=4
    ).collect()
    assert key == -1 and left_buckets > 1 and right_buckets > 1
    assert find_skewed_keys({"left": df}, ["key"], tasks=4).isEmpty()


def test_skewed_key_count_is_bounded(spark, as_if_large):
    skewed_df = spark.range(20_000).select(floor(sqrt("id") / 8).alias("key"))
    assert (
        0
        < find_skewed_keys({"left": skewed_df}, ["key"], tasks=4).count()
        <= 4 / HOT_SHARE
    )
    assert find_skewed_keys(
        {"left": spark.range(20_000).toDF("key")}, ["key"], tasks=4
    ).isEmpty()


def test_join_keys_of_different_types_are_compared_as_strings(frame, at_both_sizes):
    df_a = frame([(7,), (-1,), (None,)], "key bigint")
    df_b = frame([("7",), ("07",), ("7.0",), ("siete",), (None,)], "key string")
    b_only_rows = [(None, text, "b_only") for text in ("07", "7.0", "siete", None)]
    expected = [
        (7, "7", "both"),
        (-1, None, "a_only"),
        (None, None, "a_only"),
        *b_only_rows,
    ]
    assert_rows(compare(df_a, df_b, Comparison("key", "key", [], how="full")), expected)


@pytest.mark.parametrize(
    "key_a, key_b, equal_as_text",
    [
        ("7", "7L", True),
        ("7", "7BD", True),
        ("7", "7.000BD", False),
        ("7", "7D", False),
        ("7.5BD", "7.50BD", False),
        ("DATE '2025-01-01'", "TIMESTAMP_NTZ '2025-01-01'", False),
    ],
)
def test_mixed_numeric_or_temporal_keys_match_by_value_only_when_enabled(
    spark, key_a, key_b, equal_as_text
):
    df_a, df_b = (spark.sql(f"SELECT {key} AS key") for key in (key_a, key_b))
    assert compare(df_a, df_b, Comparison("key", "key", [])).count() == equal_as_text
    assert (
        compare(df_a, df_b, Comparison("key", "key", [], keys_by_value=True)).count()
        == 1
    )
