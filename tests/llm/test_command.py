"""Tests for the corpus jobs CLI."""

import pytest

from crosstally.llm import queries
from crosstally.llm.__main__ import JOBS, main
from tests.support import assert_rows, collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_all_result_rows(spark, tiny_dir, tmp_path, capsys):
    output_dir = str(tmp_path / "pieces")
    main(["packed_documents", tiny_dir, output_dir])
    expected = collect_sorted_rows(queries.packed_documents(spark, tiny_dir))
    assert_rows(spark.read.parquet(output_dir), expected)
    assert f"Wrote {len(expected)} rows" in capsys.readouterr().out
