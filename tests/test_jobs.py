"""Test job outputs, request validation, crash recovery and idempotent reruns."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from crosstally import Analysis, Comparison, ParquetFolder, named_pair
from crosstally.jobs import pages
from crosstally.jobs.incremental import upsert_latest_comparison, upsert_master
from crosstally.jobs.intake import QUARANTINE_TABLE, ingest_requests
from crosstally.jobs.preview import preview_table
from crosstally.jobs.refine import refine_table
from crosstally.jobs.saved import build_saved_work_tables, run_saved_analyses
from crosstally.jobs.submitted import run_request
from crosstally.operators.requests import validate_requests
from crosstally.plans.refinement import build_key_rules
from crosstally.queries import sql
from crosstally.queries.index import QUERIES, get_reference_sql
from crosstally.queries.tables import (
    ASSET_KEY,
    DATA_SCHEMAS,
    SCHEMAS,
    get_data_source,
    read,
)
from crosstally.sources import LayeredSource
from tests.support import (
    assert_matches_sql,
    assert_rows,
    refused,
    collect_sorted_rows,
    stopping,
    count_commits,
)

NOW = datetime(2026, 1, 1)
UNKEYED_ASSETS = f"SELECT DISTINCT * FROM raw_assets WHERE {sql.ASSET_KEY} IS NULL"
LOG_SCHEMA = """
    tabla string, columna_origen string, name string, valor_ejemplo string, fecha_ultima_recepcion timestamp_ntz,
    vigente boolean, note string"""


@pytest.mark.parametrize(
    "name, stopped_at, after_write, written_once",
    [
        (
            "worktable_saved_requests",
            "w_table_planOrdenado",
            False,
            "w_table_resumenPorCategoria",
        ),
        (
            "worktable_job",
            "w_table_partesPorObraYCategoria",
            False,
            "w_table_partesPorObraYCategoria",
        ),
        ("refine_latest_upsert", "master_assets", True, None),
        ("job_request_intake", QUARANTINE_TABLE, False, QUARANTINE_TABLE),
        ("ingest_config_save", "quarantine_saved_refine_config", True, None),
        ("refine_job", "quarantine_raw_assets", False, "quarantine_raw_assets"),
    ],
)
def test_rerun_completes_crashed_job(
    spark, tiny_dir, warehouse, name, stopped_at, after_write, written_once
):
    with stopping(stopped_at, after_write):
        QUERIES[name](spark, tiny_dir, warehouse)
    assert warehouse.exists(stopped_at) == after_write
    assert_matches_sql(
        QUERIES[name](spark, tiny_dir, warehouse),
        get_reference_sql(QUERIES[name]),
        tiny_dir,
    )
    assert written_once is None or count_commits(warehouse, written_once) == 1


def test_new_run_id_or_edit_recomputes_analysis(spark, tiny_dir, warehouse):
    saved_df = read(spark, tiny_dir, "saved_analyses").filter("analysis_id = 6")
    source = get_data_source(spark, tiny_dir)
    edited_df = saved_df.withColumn("metodos_calculo", lit("strict_equal"))
    table = "c_results_crucePorCodigoDeBarras"
    for analyses_df, run_id, n_commits in [
        (saved_df, "may", 1),
        (saved_df, "may", 1),
        (saved_df, "june", 2),
        (edited_df, "june", 3),
    ]:
        run_saved_analyses(analyses_df, source, warehouse, run_id)
        assert count_commits(warehouse, table) == n_commits
    assert warehouse.read(table).columns == ["key_a", "key_b", "p0_strict_equal"]


def saved_analysis_row(analysis_id, name, join_key, group_by=None):
    return (
        analysis_id,
        name,
        "t",
        "t",
        join_key,
        join_key,
        "id",
        "id",
        "math_sub",
        name,
        "A",
        group_by,
        None,
    )


def test_reverted_edit_recomputes_results(spark, frame, warehouse):
    warehouse.publish("t", spark.range(4).withColumn("half", col("id") % 2))
    for key, n_pairs, n_groups in [("id", 4, 4), ("half", 8, 2), ("id", 4, 4)]:
        saved_df = frame(
            [saved_analysis_row(1, "x", key, key)], SCHEMAS["saved_analyses"]
        )
        assert_rows(
            run_saved_analyses(saved_df, warehouse, warehouse),
            [(1, "done", 1, n_pairs)],
        )
        assert_rows(
            build_saved_work_tables(saved_df, warehouse, warehouse),
            [(1, "t", "done", n_groups)],
        )
        assert [
            warehouse.read(table).count() for table in ("c_results_x", "w_table_x")
        ] == [n_pairs, n_groups]


def test_saved_analyses_run_across_multiple_pages(spark, frame, warehouse, monkeypatch):
    monkeypatch.setattr(pages, "PAGE_ROWS", 3)
    warehouse.publish("t", spark.range(4).withColumn("half", col("id") % 2))
    specs = {
        7: ("z", "id"),
        1: ("x", "id"),
        2: ("x", "half"),
        3: ("x", "gone"),
        4: ("y", "half"),
        5: ("?", "id"),
    }
    specs[6] = ("w", "id")
    saved_df = frame(
        [saved_analysis_row(analysis_id, *spec) for analysis_id, spec in specs.items()],
        SCHEMAS["saved_analyses"],
    )
    expected_done = [
        (analysis_id, "done", 1, n_rows)
        for analysis_id, n_rows in {1: 4, 2: 8, 4: 8, 6: 4, 7: 4}.items()
    ]
    for _ in range(2):
        statuses_df = run_saved_analyses(saved_df, warehouse, warehouse)
        assert_rows(
            statuses_df,
            [
                *expected_done,
                (3, "unknown_column", None, None),
                (5, "bad_name", None, None),
            ],
        )
        assert (
            warehouse.read("c_results_x").count(),
            count_commits(warehouse, "c_results_x"),
        ) == (8, 2)


def test_late_arriving_side_a_row_matches_earlier_batches(frame, warehouse):
    comparison = Comparison(
        "code", "ref", [named_pair("gap", "price", "billed", "math_sub")], keep_a=["id"]
    )
    snapshots = [(1, "a", 10), (2, "b", 20)], [
        (1, "a", 10),
        (2, "b", 25),
        (3, "c", 30),
        (4, None, 40),
    ]
    batches = [("a", 1, 1), ("b", 2, 2), ("c", 3, 3), ("c", 4, 4)], [
        ("a", 5, 0),
        (None, 6, 6),
    ]
    for batch_id, (snapshot, batch) in enumerate(zip(snapshots, batches)):
        input_dfs = frame(snapshot, "id int, code string, price int"), frame(
            batch, "ref string, billed int, day int"
        )
        result = upsert_latest_comparison(
            Analysis("x", "a", "b", comparison),
            *input_dfs,
            str(batch_id),
            ["day"],
            warehouse,
        )
    expected = [(1, 2, 1, 9), (2, 1, 2, 23), (3, 2, 4, 26), (4, 0, None, None)]
    assert_rows(
        warehouse.read(result.table).select("id", "n_records", "day", "gap"), expected
    )


def test_refine_writes_typed_columns_and_quarantines_rejects(
    spark, tiny_dir, warehouse
):
    config_df = read(spark, tiny_dir, "refine_config")
    rules_df = read(spark, tiny_dir, "cleaning_rules")
    result = refine_table(
        " raw_rooms", get_data_source(spark, tiny_dir), config_df, rules_df, warehouse
    )
    refined_df = warehouse.read(result.table)
    quarantined_rows = warehouse.read(result.quarantine_table).collect()
    expected_types = {
        "human_key": "string",
        "area": "double",
        "step_free": "boolean",
        "required_kinds": "array<string>",
    }
    assert (
        expected_types.items() <= dict(refined_df.dtypes).items()
        and "remarks" not in refined_df.columns
    )
    raw_by_id = {
        row.row_id: row for row in read(spark, tiny_dir, "raw_rooms").collect()
    }
    assert result.rows == len(raw_by_id) and result.rejects == len(quarantined_rows) > 0
    assert all(
        reject.raw_value == raw_by_id[reject.row_id][reject.propiedad]
        for reject in quarantined_rows
    )


def test_master_upsert_is_independent_of_batch_boundaries(spark, odd_dir, warehouse):
    uploads_df = read(spark, odd_dir, "raw_assets")
    rules = build_key_rules(*ASSET_KEY)
    upsert_master("whole", uploads_df, "all", rules, warehouse)
    for batch_filter in ("revision >= 4", "revision <= 4"):
        upsert_master(
            "pieces", uploads_df.filter(batch_filter), batch_filter, rules, warehouse
        )
    assert_rows(warehouse.read("pieces"), collect_sorted_rows(warehouse.read("whole")))
    assert_matches_sql(warehouse.read("quarantine_pieces"), UNKEYED_ASSETS, odd_dir)


def test_request_ingestion_is_idempotent(spark, tiny_dir, warehouse):
    requests_df = read(spark, tiny_dir, "job_requests")
    config_df = read(spark, tiny_dir, "refine_config")
    assert (
        sum(ingest_requests(requests_df, config_df, warehouse))
        == requests_df.distinct().count()
    )
    assert ingest_requests(requests_df, config_df, warehouse) == (0, 0)
    assert warehouse.read(QUARANTINE_TABLE).columns == [*requests_df.columns, "status"]


def test_submitted_requests_can_be_chained(spark, tiny_dir, warehouse):
    def submit(job_kind, **fields):
        storage_by_schema = {
            "obra": (
                LayeredSource(warehouse, ParquetFolder(spark, tiny_dir)),
                warehouse,
            )
        }
        return run_request(
            job_kind,
            json.dumps({"schemaName": "obra", **fields}),
            storage_by_schema.get,
        )

    refined = submit("refine", sourceTable="raw_rooms")
    grouped = submit(
        "worktable",
        sourceTable=refined.table,
        targetTable="w_table_accesos",
        groupByColumns="step_free",
    )
    counts = dict(warehouse.read(grouped.table).select("step_free", "n_rows").collect())
    assert grouped.table == "w_table_accesos"
    assert {True, False} <= set(counts) and sum(counts.values()) == refined.rows


def test_run_request_rejections_match_intake_validation(spark, odd_dir, warehouse):
    requests_df = read(spark, odd_dir, "job_requests").distinct()
    config_df = read(spark, odd_dir, "refine_config")
    for request in validate_requests(requests_df, config_df).collect():
        # A well-formed request fails only at table lookup, because the warehouse is empty.
        with refused(
            "unknown_table"
            if request.status in ("accepted", "not_configured")
            else request.status
        ):
            run_request(
                request.job_kind, request.payload, lambda schema: (warehouse, warehouse)
            )


def test_year_end_sync_logs_every_column_with_sample_from_source_row(spark, odd_dir):
    synced_df = QUERIES["structure_sync_job"](spark, odd_dir)
    original_df = read(spark, odd_dir, "structure_log")
    is_source_table = col("tabla").isin(*DATA_SCHEMAS)
    assert_rows(
        synced_df.filter(~is_source_table),
        collect_sorted_rows(original_df.filter(~is_source_table)),
    )
    active_rows = synced_df.filter(
        is_source_table & ~col("vigente").eqNullSafe(False)
    ).collect()
    for table in DATA_SCHEMAS:
        source_df = read(spark, odd_dir, table)
        samples = {
            row.propiedad: row.valor_ejemplo
            for row in active_rows
            if row.tabla == table
        }
        assert (
            samples
            in source_df.select(
                [col(name).cast("string") for name in source_df.columns]
            )
            .toArrow()
            .to_pylist()
        )


def test_previews(spark, tiny_dir, empty_dir, caplog):
    source = get_data_source(spark, tiny_dir)
    unordered = preview_table(source, " raw_rooms ")
    metadata_df = unordered.rows.select("watched_table", "row_index", "row_count")
    assert_rows(metadata_df, [("raw_rooms", index, 10) for index in range(10)])

    unnamed = preview_table(source, " ")
    assert unnamed.rows is None and unnamed.message in caplog.text

    empty = preview_table(get_data_source(spark, empty_dir), "raw_rooms")
    assert (empty.row_count, empty.message) == (0, "raw_rooms has no rows.")
