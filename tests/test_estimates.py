"""Test that sketch estimates stay within their error bounds, measured against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from crosstally.operators.sketches import find_heavy_hitters, estimate_key_overlap
from crosstally.queries import estimates, sql
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_overlap_close(estimate, distinct_a, distinct_b, overlap):
    assert estimate[0] == pytest.approx(distinct_a, rel=0.05, abs=2)
    assert estimate[1] == pytest.approx(distinct_b, rel=0.05, abs=2)
    assert abs(estimate[2] - overlap) <= max(
        0.05 * (distinct_a + distinct_b - overlap), 2
    )
    assert 0 <= estimate[2] <= min(estimate[:2])


def test_key_overlap(spark, folder):
    estimates_by_key = {
        name: estimate
        for name, *estimate in collect_sorted_rows(
            estimates.approx_key_overlap(spark, folder)
        )
    }
    assert set(estimates_by_key) == {"element_code", "description", "barcode"}
    connection = connect_duckdb(folder)
    for name, estimate in estimates_by_key.items():
        columns = {
            "model_elements": name,
            "site_records": name.replace("barcode", "barcode_text"),
        }
        keys_a, keys_b = (
            set(
                connection.sql(
                    f"SELECT {column}::VARCHAR FROM {table} WHERE {column} IS NOT NULL"
                ).fetchall()
            )
            for table, column in columns.items()
        )
        assert_overlap_close(estimate, len(keys_a), len(keys_b), len(keys_a & keys_b))


def test_key_overlap_when_cardinality_exceeds_sketch_size(spark):
    ((_, *estimate),) = collect_sorted_rows(
        estimate_key_overlap(
            spark.range(300_000), spark.range(200_000, 900_000), {"id": ("id", "id")}
        )
    )
    assert_overlap_close(estimate, 300_000, 700_000, 100_000)


def test_heavy_hitter_keys(spark, folder):
    estimated_counts = {
        (name, value): n
        for name, value, n in collect_sorted_rows(
            estimates.approx_heavy_keys(spark, folder)
        )
    }
    connection = connect_duckdb(folder)
    ((total,),) = connection.sql("SELECT count(*) FROM site_records").fetchall()
    columns = "element_code, barcode_text, project_code, serial_no"
    relation = connection.sql(
        f"SELECT name, value, count(*) FROM (UNPIVOT site_records ON {columns}) GROUP BY ALL"
    )
    exact_counts = {(name, value): n for name, value, n in relation.fetchall()}
    assert {key for key, n in exact_counts.items() if n >= 0.002 * total} <= set(
        estimated_counts
    )
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters_in_high_cardinality_column(spark):
    bucket = col("id") % 2000
    value = (
        when(bucket < 4, "heavy")
        .when(bucket == 4, "light")
        .when(bucket > 500, col("id").cast("string"))
    )
    ((_, heavy_hitter, estimate),) = collect_sorted_rows(
        find_heavy_hitters(
            spark.range(1_000_000).select(value.alias("v")), ["v"], 0.002
        )
    )
    assert heavy_hitter == "heavy"
    assert abs(estimate - 2000) < 250


def test_difference_quantiles(spark, folder):
    relation = connect_duckdb(folder).sql(f"""
        SELECT name, category, list(value ORDER BY value) FROM (UNPIVOT (
            SELECT a.category, (unit_price - billed_price)::DOUBLE AS math_sub,
                   {sql.diff_seconds("due_at", "installed_at")}::DOUBLE AS date_diff_seconds
            FROM {sql.JOIN_ON_CODE}) ON math_sub, date_diff_seconds) GROUP BY ALL""")
    groups = {
        (method, category): values for method, category, values in relation.fetchall()
    }
    quantile_rows = collect_sorted_rows(
        estimates.approx_difference_quantiles(spark, folder)
    )
    assert len(quantile_rows) == len(groups)
    for method, category, n, *quantiles in quantile_rows:
        values = groups[method, category]
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )
