"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is
the directory containing ``documents``, ``labels`` and ``benchmark``. All stages but the last preserve their
input columns. Null text is treated as empty, and empty input produces empty output.

As a script, it takes that directory and a new output directory. Pass ``--warehouse`` to make the run resumable.
"""

from __future__ import annotations

import argparse
import hashlib
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from crosstally.llm.decontamination import drop_contaminated
from crosstally.llm.encoding import read_tokenizer, tokenizer_file
from crosstally.llm.frames import unique_column_name, clean_up_shuffle_files
from crosstally.llm.near_duplicates import drop_near_duplicates
from crosstally.llm.packing import assemble_sequences
from crosstally.llm.queries import (
    PACKING_TOKENIZER,
    build_packing_plan,
    read_documents,
    train_toxicity_tagger,
)
from crosstally.llm.secret_scan import redact_secrets
from crosstally.llm.toxicity import drop_toxic
from crosstally.session import build_session
from crosstally.sources.files import fingerprint_input_files
from crosstally.sources.parquet import ParquetFolder
from crosstally.sources.scratch import new_scratch_path, scratch_scope
from crosstally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a toxic span, using a tagger trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_tagger(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, ParquetFolder(spark, sf_dir).read("benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` where the text changed."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    hash_col = unique_column_name(docs, "_text_hash")
    redacted = redact_secrets(docs.withColumn(hash_col, xxhash64("text")))
    n_chars = when(xxhash64("text") == col(hash_col), col("n_chars")).otherwise(
        length("text")
    )
    return redacted.withColumn("n_chars", n_chars).drop(hash_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, returning one row per chunk with its token ``ids``."""
    return build_packing_plan(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back. Its input and temporary files
    are then cleaned up, so at most two stage outputs are stored at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_documents(spark, sf_dir)
        (_, stage), path = STAGES[n_stages - 1], new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, run_stages(n_stages - 1), sf_dir).write.parquet(path)
        clean_up_shuffle_files(spark)
        return spark.read.parquet(path)

    return run_stages(len(STAGES))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output to a warehouse table named after the stage.

    A completed stage reruns only if one of its input files has changed, so an interrupted run resumes and a new
    benchmark does not repeat near-duplicate detection. Use a new warehouse after changing the code.
    """
    source = ParquetFolder(spark, sf_dir)
    tokenizer = read_tokenizer(tokenizer_file(PACKING_TOKENIZER))
    side_input_fingerprints = {
        "toxicity": fingerprint_input_files(source.read("labels")),
        "decontamination": fingerprint_input_files(source.read("benchmark")),
        "packing": hashlib.sha256(tokenizer.encode()).hexdigest(),
    }
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        fingerprint = (
            f"{fingerprint_input_files(docs)} with {side_input_fingerprints.get(name)}"
        )
        with scratch_scope(spark):
            n_rows = warehouse.publish_once(
                name, fingerprint, partial(stage, spark, docs, sf_dir)
            )
        logger.info("%s is ready with %d rows.", name, n_rows)
        clean_up_shuffle_files(spark)
        docs = warehouse.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the sequences")
    parser.add_argument(
        "--warehouse",
        help="folder that keeps each stage's result; name it again to resume",
    )
    args = parser.parse_args(argv)
    with scratch_scope(spark := build_session()):
        if args.warehouse:
            chunks = run_with_checkpoints(
                spark, args.data, Warehouse(spark, args.warehouse)
            )
        else:
            chunks = run(spark, args.data)
        assemble_sequences(chunks).write.parquet(args.out)


if __name__ == "__main__":
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    main()
