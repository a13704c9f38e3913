"""Run one corpus job over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from crosstally.llm import queries
from crosstally.session import build_session
from crosstally.sources.scratch import scratch_scope, write_and_count

JOBS = (
    queries.token_budgets,
    queries.near_duplicates,
    queries.packed_documents,
    queries.document_languages,
    queries.document_likelihoods,
    queries.benchmark_contamination,
    queries.document_secrets,
    queries.document_quality,
    queries.repeated_passages,
    queries.document_toxicity,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and clean up its intermediate results when it ends."""
    parser = argparse.ArgumentParser(
        prog="python -m crosstally.llm", description=__doc__
    )
    commands = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        command.add_argument(
            "data",
            help="folder with documents.parquet and, where needed, labels and benchmark",
        )
        command.add_argument("out", help="new folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    with scratch_scope(spark := build_session()):
        n_rows = write_and_count(args.job(spark, args.data), args.out)
    print(f"Wrote {n_rows} rows to {args.out}.")


if __name__ == "__main__":
    main()
