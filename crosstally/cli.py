"""Reconcile tables, refine raw sheets and track schema drift.

Tables are read from the warehouse (--out) if an earlier job wrote them there, otherwise from --data.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crosstally.errors import Refused
from crosstally.jobs import JobResult
from crosstally.jobs.catalog import CATALOG_TABLE, add_catalog_snapshot
from crosstally.jobs.intake import ingest_requests
from crosstally.jobs.preview import preview_table
from crosstally.jobs.queue import get_request_outcomes, process_queue
from crosstally.jobs.reconcile import run_analysis
from crosstally.jobs.refine import RULES_TABLE, refine_table
from crosstally.jobs.saved import build_saved_work_tables, run_saved_analyses
from crosstally.jobs.settings import save_settings
from crosstally.jobs.structure import (
    CONFIG_TABLE,
    LOG_TABLE,
    configure_new_columns,
    sync_catalog,
    sync_live_tables,
)
from crosstally.jobs.submitted import parse_payload, run_request
from crosstally.jobs.worktable import build_work_table
from crosstally.operators.requests import REQUIRED_FIELDS
from crosstally.plans.analysis import JOIN_TYPES, Analysis
from crosstally.plans.names import parse_name_list
from crosstally.plans.worktable import WorkTable
from crosstally.queries.index import QUERIES, writes_tables
from crosstally.session import build_session
from crosstally.sources import LayeredSource, Source
from crosstally.sources.files import fingerprint_input_files
from crosstally.sources.parquet import ParquetFolder
from crosstally.sources.scratch import scratch_scope
from crosstally.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50
EXIT_REJECTED = 2


@dataclass(frozen=True)
class _CommandContext:
    args: argparse.Namespace
    source: Source
    warehouse: Warehouse

    def payload(self) -> str:
        try:
            return self.args.request.read_text(encoding="utf-8")
        except (OSError, UnicodeError) as error:
            raise Refused(
                "malformed", f"Cannot read {self.args.request}: {error}"
            ) from error

    def analysis(self) -> Analysis:
        return Analysis.from_request(parse_payload(self.payload()))

    def open_schema(self, schema: str) -> tuple[Source, Warehouse]:
        return _open_storage(
            self.warehouse.spark,
            f"{self.args.data}/{schema}",
            f"{self.args.out}/{schema}",
        )


def _open_storage(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> tuple[Source, Warehouse]:
    warehouse = Warehouse(spark, warehouse_dir)
    return LayeredSource(warehouse, ParquetFolder(spark, data_dir)), warehouse


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _print_job_result(result: JobResult) -> None:
    print(f"{result.table}: {result.rows} rows")


def _reconcile(call: _CommandContext) -> None:
    """Run the analysis in a JSON request and store its result table."""
    args, analysis = call.args, call.analysis()
    keep_a = parse_name_list(args.keep_a)
    keep_b = parse_name_list(args.keep_b)
    comparison = replace(
        analysis.comparison, how=args.join, keep_a=keep_a, keep_b=keep_b
    )
    _print_job_result(
        run_analysis(
            replace(analysis, comparison=comparison), call.source, call.warehouse
        )
    )


def _build_work_table(call: _CommandContext) -> None:
    """Store a grouped or ordered copy of one side of an analysis."""
    spec = WorkTable.from_lists(call.args.name, call.args.group_by, call.args.order_by)
    _print_job_result(
        build_work_table(
            call.analysis(), call.args.side, spec, call.source, call.warehouse
        )
    )


def _submit(call: _CommandContext) -> None:
    """Run a job request as submitted. Its schema is a subdirectory of --data and --out."""
    _print_job_result(run_request(call.args.kind, call.payload(), call.open_schema))


def _process_queue(call: _CommandContext) -> None:
    """Run the pending requests in the queue. Each schema is a subdirectory of --data and --out."""
    print(f"{process_queue(call.warehouse, call.open_schema)} requests run")
    _show(
        get_request_outcomes(call.warehouse).groupBy("status").count().orderBy("status")
    )


def _run_saved_analyses(call: _CommandContext) -> None:
    """Run all saved analyses and build their work tables."""
    for job in (run_saved_analyses, build_saved_work_tables):
        statuses = job(
            call.source.read("saved_analyses"),
            call.source,
            call.warehouse,
            call.args.run,
        )
        _show(statuses.orderBy("analysis_id"))


def _refine(call: _CommandContext) -> None:
    """Refine a raw table according to the configuration table."""
    config = call.source.read(CONFIG_TABLE)
    rules = call.source.read(RULES_TABLE)
    result = refine_table(
        call.args.table, call.source, config, rules, call.warehouse, call.args.row_id
    )
    _print_job_result(result)
    print(f"{result.quarantine_table}: {result.rejects} cells")


def _sync_structure_log(call: _CommandContext) -> None:
    """Sync the structure log with the given tables, or with the whole catalog if none are given."""
    args, log = call.args, call.source.read(LOG_TABLE)
    if args.tables:
        _show(
            sync_live_tables(
                args.tables,
                call.source,
                log,
                args.target_column,
                datetime.now(),
                call.warehouse,
            )
        )
    else:
        _show(
            sync_catalog(
                call.source.read(CATALOG_TABLE), log, args.target_column, call.warehouse
            )
        )


def _add_default_settings(call: _CommandContext) -> None:
    """Add the default refiner setting for every current column that has none."""
    _print_job_result(
        configure_new_columns(
            call.source.read(CONFIG_TABLE), call.source.read(LOG_TABLE), call.warehouse
        )
    )


def _save_settings(call: _CommandContext) -> None:
    """Save a table of submitted refiner settings into the configuration."""
    submitted = call.source.read(call.args.table)
    metadata_tables = map(call.source.read, (CONFIG_TABLE, LOG_TABLE, RULES_TABLE))
    _print_job_result(
        save_settings(
            submitted,
            fingerprint_input_files(submitted),
            *metadata_tables,
            call.warehouse,
        )
    )


def _snapshot_catalog(call: _CommandContext) -> None:
    """Add a snapshot of all schemas (the subdirectories of --data) to the catalog."""
    schemas = ParquetFolder(call.warehouse.spark, call.args.data).schemas()
    _print_job_result(
        add_catalog_snapshot(
            schemas, call.source.read(CATALOG_TABLE), datetime.now(), call.warehouse
        )
    )


def _ingest_requests(call: _CommandContext) -> None:
    """Route new job requests to the queue or to quarantine."""
    n_queued, n_rejected = ingest_requests(
        call.source.read("job_requests"), call.source.read(CONFIG_TABLE), call.warehouse
    )
    print(f"{n_queued} queued, {n_rejected} refused")


def _preview(call: _CommandContext) -> None:
    """Show ten rows of a table."""
    preview = preview_table(call.source, call.args.table, call.args.order_by)
    if preview.message:
        print(preview.message)
    else:
        _show(preview.rows)


def _run_query(call: _CommandContext) -> None:
    """Run a built-in query and write its result to a table of the same name."""
    name = call.args.name
    query = QUERIES[call.args.name]
    options = {"warehouse": call.warehouse} if writes_tables(query) else {}
    print(
        f"{name}: {call.warehouse.publish(name, query(call.warehouse.spark, call.args.data, **options))} rows"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crosstally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        action=None
    )

    def add_command(
        name: str, action: Callable[[_CommandContext], None]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of the input tables, each <name>.parquet",
        )
        subparser.add_argument("--out", required=True, help="folder of the warehouse")
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_argument = add_command("reconcile", _reconcile)
    add_argument("request", type=Path, help="JSON file that describes the analysis")
    add_argument("--join", choices=JOIN_TYPES, default="inner")
    add_argument("--keep-a", help="columns of side A to copy into the result")
    add_argument("--keep-b", help="columns of side B to copy into the result")

    add_argument = add_command("worktable", _build_work_table)
    add_argument("request", type=Path, help="JSON file that describes the analysis")
    add_argument("name", help="friendly name of the work table")
    add_argument("--side", choices=("A", "B"), default="A")
    add_argument("--group-by", help="comma list of columns")
    add_argument("--order-by", help="rules such as 'due_at DESC, element_id'")

    add_argument = add_command("submit", _submit)
    add_argument("kind", choices=REQUIRED_FIELDS)
    add_argument("request", type=Path, help="JSON file with the payload")

    add_command("saved", _run_saved_analyses)(
        "run", help="name of the run, such as the date; repeat it to resume"
    )

    add_argument = add_command("refine", _refine)
    add_argument("table")
    add_argument(
        "--row-id",
        default="row_id",
        help="column that is equal in resent copies of a row",
    )

    add_argument = add_command("sync", _sync_structure_log)
    add_argument("tables", nargs="*")
    add_argument(
        "--target-column",
        default="propiedad",
        help="log column that receives each header's name",
    )

    add_command("configure", _add_default_settings)
    add_command("save", _save_settings)(
        "table", help="settings in the shape of the configuration table"
    )
    add_command("catalog", _snapshot_catalog)
    add_command("intake", _ingest_requests)
    add_command("work", _process_queue)

    add_argument = add_command("preview", _preview)
    add_argument("table", nargs="?")
    add_argument("--order-by", help="rules such as 'received_at DESC'")

    add_command("query", _run_query)(
        "name", choices=QUERIES, metavar="name", help="one of those that 'list' shows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return 0
    try:
        with scratch_scope(spark := build_session()):
            args.action(
                _CommandContext(args, *_open_storage(spark, args.data, args.out))
            )
    except Refused as error:
        print(f"Refused ({error.status}): {error}", file=sys.stderr)
        return EXIT_REJECTED
    return 0
