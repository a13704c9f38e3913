"""End-to-end CLI tests covering arguments, output tables and printed reports."""

import json

import pytest

from crosstally import Warehouse
from crosstally.cli import EXIT_REJECTED, main
from crosstally.queries.index import QUERIES

REQUEST = {
    "analysisName": "Precios",
    "tableA": "model_elements",
    "tableB": "site_records",
    "joinKeyA": "element_code",
    "joinKeyB": "element_code",
    "columnsA": "unit_price",
    "columnsB": "billed_price",
    "calculationMethods": "math_tolerance",
}


@pytest.fixture
def run(spark, tiny_dir, tmp_path, capsys):
    def run_cli(*arguments, status=0):
        assert (
            main(
                [
                    *map(str, arguments),
                    "--data",
                    tiny_dir,
                    "--out",
                    str(tmp_path / "warehouse"),
                ]
            )
            == status
        )
        return "".join(capsys.readouterr())

    return run_cli


def test_jobs_can_read_earlier_results(run, warehouse, tmp_path):
    request_path = tmp_path / "request.json"
    request_path.write_text(json.dumps(REQUEST))
    assert run(
        "reconcile", request_path, "--join", "full", "--keep-a", "element_id"
    ).startswith("c_results_precios: ")
    request_path.write_text(json.dumps(REQUEST | {"tableB": "c_results_precios"}))
    output = run(
        "worktable",
        request_path,
        "Estados",
        "--side",
        "B",
        "--group-by",
        "match_status",
    )
    assert output == "w_table_estados: 3 rows\n"
    assert "b_only" in run("preview", "w_table_estados")


@pytest.mark.parametrize(
    "arguments, printed",
    [
        (["saved", "today"], "unknown_method"),
        (["refine", "raw_rooms"], "quarantine_raw_rooms: "),
        (["sync", "raw_rooms"], "raw_rooms"),
        (["sync"], "deprecated_columns"),
        (["configure"], "refine_config: "),
        (["save", "refine_config"], "refine_config: "),
        (["catalog"], "catalog_columns: "),
        (["intake"], " queued, "),
        (["work"], "0 requests run"),
        (["preview"], "No table was named"),
        (["query", "worktable_job"], "worktable_job: "),
    ],
)
def test_commands_print_summary(run, arguments, printed):
    assert printed in run(*arguments)


def test_submitted_request_is_scoped_to_its_schema(spark, tiny_dir, tmp_path):
    (tmp_path / "obra").symlink_to(tiny_dir)
    (tmp_path / "request.json").write_text(
        json.dumps(REQUEST | {"schema_name": "obra", "targetTable": "my_result"})
    )
    path_args = ["--data", str(tmp_path), "--out", str(tmp_path / "out")]
    assert main(["submit", "compare", str(tmp_path / "request.json"), *path_args]) == 0
    assert Warehouse(spark, str(tmp_path / "out" / "obra")).exists("my_result")


def test_rejected_request_prints_error_and_sets_exit_code(run, tmp_path):
    assert "not_configured" in run(
        "refine", "match_reviews", "--row-id", "review_id", status=EXIT_REJECTED
    )
    assert "malformed" in run(
        "reconcile", tmp_path / "missing.json", status=EXIT_REJECTED
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES) and all(line.endswith(".") for line in lines)
