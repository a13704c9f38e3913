"""Tests for queue processing, saving user settings and catalog snapshots, using hand-written cases."""

import json
from datetime import datetime

import pytest

from crosstally import Comparison, ParquetFolder
from crosstally.jobs.catalog import CATALOG_TABLE, add_catalog_snapshot
from crosstally.jobs.queue import process_queue
from crosstally.operators.catalog import get_selectable_tables
from crosstally.queries.catalog import LIVE_SCHEMAS, catalog_reading_job
from crosstally.queries.tables import SCHEMAS, read
from tests.support import assert_rows, refused, collect_sorted_rows, count_commits

NOW = datetime(2026, 1, 1)
THEN = datetime(2025, 1, 1)
PRICE_REQUEST = {
    **dict(
        tableA="plan",
        joinKeyA="code",
        columnsA="price",
        tableB="site",
        joinKeyB="code",
        columnsB="billed",
    ),
    **dict(calculationMethods="math_tolerance", targetTable="checked"),
}


def make_config_row(
    config_id, column, input_format="texto", rule=None, table="sheet", keep=True
):
    return (
        config_id,
        table,
        column,
        "atributo",
        None,
        input_format,
        rule,
        None,
        None,
        keep,
    )


def run_queue(warehouse):
    return process_queue(warehouse, lambda schema: (warehouse, warehouse))


@pytest.mark.parametrize("options", ['[{"tolerance": ', "{}", "[1]", [{}, {}]])
def test_rejects_invalid_method_options(options):
    with refused("bad_option"):
        Comparison.from_request(PRICE_REQUEST | {"methodOptions": options})


def test_catalog_snapshot_reads_source_and_replaces_only_its_own_rows(
    spark, frame, warehouse, tmp_path
):
    tables = {
        "obra/plan": [(1, None)],
        "cargas/vacia": [],
        "pg_catalog/pg_class": [(2, "x")],
    }
    for name, rows in tables.items():
        frame(rows, "Id int, `la nota` string").write.parquet(
            str(tmp_path / "live" / f"{name}.parquet")
        )
    preserved_rows = [
        ("obra", "plan", "BASE TABLE", THEN, "old", 1, "x"),
        ("pg_toast", "v", "VIEW", NOW, "c", 1, None),
    ]
    catalog_df = frame(
        [
            *preserved_rows,
            *preserved_rows,
            ("obra", "plan", "BASE TABLE", NOW, "stale", 3, None),
        ],
        SCHEMAS[CATALOG_TABLE],
    )
    expected = [
        ("obra", "plan", "BASE TABLE", NOW, "Id", 1, "1"),
        ("obra", "plan", "BASE TABLE", NOW, "la nota", 2, None),
        ("cargas", "vacia", "BASE TABLE", NOW, "Id", 1, None),
        ("cargas", "vacia", "BASE TABLE", NOW, "la nota", 2, None),
    ]
    for _ in range(2):
        add_catalog_snapshot(
            ParquetFolder(spark, str(tmp_path / "live")).schemas(),
            catalog_df,
            NOW,
            warehouse,
        )
        catalog_df = warehouse.read(CATALOG_TABLE)
        assert_rows(catalog_df, expected + preserved_rows)
    assert count_commits(warehouse, CATALOG_TABLE) == 2
    assert_rows(
        get_selectable_tables(catalog_df),
        [("obra", "plan", NOW, ["Id"], 1), ("cargas", "vacia", NOW, ["Id"], 1)],
    )


def test_year_end_snapshot_includes_all_live_columns(spark, tiny_dir):
    catalog_df = catalog_reading_job(spark, tiny_dir)
    assert_rows(
        catalog_df.filter("year(read_at) < 2026"),
        set(collect_sorted_rows(read(spark, tiny_dir, CATALOG_TABLE))),
    )
    expected = [
        (schema, table, column, position)
        for schema, tables in LIVE_SCHEMAS.items()
        for table in tables
        for position, column in enumerate(read(spark, tiny_dir, table).columns, 1)
    ]
    assert_rows(
        catalog_df.filter("year(read_at) = 2026").drop(
            "table_type", "read_at", "sample_value"
        ),
        expected,
    )
