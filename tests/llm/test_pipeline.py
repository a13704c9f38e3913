"""Test that each pipeline stage handles the rows injected for it and leaves clean rows unchanged."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

import corpus_pipeline
from crosstally.llm.packing import assemble_sequences
from crosstally.sources.parquet import ParquetFolder
from crosstally.sources.scratch import materialize
from tests.llm.corpus import replace_random_words, generate_text, with_clashing_columns
from tests.support import collect_sorted_rows, stopping

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture
def calls(monkeypatch) -> dict[str, list[str]]:
    """Replace each stage with a stub that increments doc_id and records its input files."""
    input_files = {}

    def stub_stage(name, spark, docs, sf_dir):
        input_files[name] = docs.inputFiles()
        return docs.select((col("doc_id") + 1).alias("doc_id"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(stub_stage, name)) for name in STAGE_NAMES],
    )
    return input_files


def test_stages_handle_injected_and_edge_case_rows(spark, data_dir, docs_of, odd_docs):
    tables = ParquetFolder(spark, data_dir)
    toxic_df = tables.read("documents").join(
        tables.read("labels").filter("toxic = 1 AND quality = 1"), "doc_id"
    )
    injected_rows = [
        (100, toxic_df.filter("lang = 'en'").orderBy("doc_id").first().text),
        (101, generate_text(101, 400)),
        (102, replace_random_words(generate_text(101, 400), 1, 2)),
        (103, f"{generate_text(103, 90)} {tables.read('benchmark').first().text}"),
        # This password is fake.
        (104, f"{generate_text(104, 90)} password=m4deUpF0rTest"),
    ]
    docs, dropped_ids = (
        materialize(odd_docs.union(with_clashing_columns(docs_of(injected_rows)))),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            ]
        )
        docs = output_df
    assert dropped_ids == [[100], [None, None, 1, 3, 4, 102, 2**62 + 1], [103], []]
    redacted = docs.filter("doc_id = 104").first()
    assert redacted.text.endswith("password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted_rows(
        pieces.filter("piece = 0").select("doc_id")
    ) == collect_sorted_rows(docs.select("doc_id"))
    lengths = [len(sequence.ids) for sequence in assemble_sequences(pieces).collect()]
    assert (
        max(lengths) == 4096 and sum(lengths) == pieces.agg(F.sum("length")).first()[0]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, tiny_dir, no_docs, name, stage):
    assert stage(spark, no_docs, tiny_dir).isEmpty()


def test_pipeline_packs_most_documents_into_sequences(spark, tiny_dir, tmp_path):
    corpus_pipeline.main([tiny_dir, str(tmp_path / "sequences")])
    n_packed = (
        spark.read.parquet(str(tmp_path / "sequences"))
        .select(explode("doc_ids"))
        .distinct()
        .count()
    )
    n_docs = ParquetFolder(spark, tiny_dir).read("documents").count()
    assert 0.7 * n_docs < n_packed < n_docs


def test_intermediate_stage_outputs_are_deleted(spark, tiny_dir, calls):
    result = corpus_pipeline.run(spark, tiny_dir)
    inputs_on_disk = [
        name
        for name, files in calls.items()
        if any(Path(urlparse(file).path).exists() for file in files)
    ]
    assert (
        list(calls) == STAGE_NAMES
        and all(calls.values())
        and inputs_on_disk == STAGE_NAMES[:1]
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        ParquetFolder(spark, tiny_dir).read("documents").select(col("doc_id") + 5)
    )


def test_restart_runs_only_incomplete_or_stale_stages(
    spark, docs_of, warehouse, tmp_path, calls
):
    def append_row(table: str, doc_id: int) -> None:
        docs_of([(doc_id, "ka")], 1).write.parquet(
            str(tmp_path / f"{table}.parquet"), mode="append"
        )

    def restart() -> tuple[list[tuple], list[str]]:
        calls.clear()
        return collect_sorted_rows(
            corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), warehouse)
        ), list(calls)

    for table in ("documents", "labels", "benchmark"):
        append_row(table, 0)
    with stopping("secret_scan"):
        restart()
    assert restart() == ([(5,)], ["secret_scan", "packing"])
    assert restart() == ([(5,)], [])
    append_row("benchmark", 1)
    assert restart() == ([(5,)], ["decontamination", "secret_scan", "packing"])
    append_row("documents", 10)
    assert restart() == ([(5,), (15,)], STAGE_NAMES)
