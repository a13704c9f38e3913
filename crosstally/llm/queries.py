"""Run the corpus operators with production settings on a folder of ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from crosstally.llm.decontamination import detect_contamination
from crosstally.llm.encoding import tokenizer_file
from crosstally.llm.kneser_ney import fit_kneser_ney
from crosstally.llm.language import fit_languages, identify_languages
from crosstally.llm.likelihood import fit_masked_model, score_likelihood
from crosstally.llm.near_duplicates import cluster_near_duplicates
from crosstally.llm.packing import tokenize_and_split, pack_pieces, compute_num_shards
from crosstally.llm.quality import evaluate_quality
from crosstally.llm.secret_scan import DETECTORS, scan_secrets
from crosstally.llm.substrings import remove_repeated_passages
from crosstally.llm.token_counts import context_limits, length_histogram
from crosstally.llm.toxicity import ToxicityTagger, fit_toxicity, tag_toxicity
from crosstally.operators.sizing import repartition_for_parallelism
from crosstally.sources.parquet import ParquetFolder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents, repartitioning a small table across all cores if it has fewer files than cores."""
    docs = ParquetFolder(spark, folder).read("documents")
    return (
        repartition_for_parallelism(docs)
        if len(docs.inputFiles()) < spark.sparkContext.defaultParallelism
        else docs
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
    )


def token_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the corpus token count, length quantiles and token count after truncation at each context limit."""
    return context_limits(
        length_histogram(
            read_documents(spark, folder), tokenizer_file(COUNTING_TOKENIZER)
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, folder))


def build_packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Assign each document piece a position in a 4096-token sequence and add a checksum of its token ids."""
    pieces = tokenize_and_split(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    packed = pack_pieces(
        pieces if with_ids else pieces.drop("ids"), compute_num_shards(docs)
    )
    return packed.select(*packed.drop("ids").columns, "ids") if with_ids else packed


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus; the rest is flagged ``held_out``."""
    docs = read_documents(spark, folder)
    is_held_out = _in_fold(5, 0)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "byte_share"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's masked pseudo-likelihood with a model trained on the whole corpus."""
    docs = read_documents(spark, folder)
    return score_likelihood(docs, fit_masked_model(docs))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return detect_contamination(
        read_documents(spark, folder), ParquetFolder(spark, folder).read("benchmark")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts by kind and verdict and a digest of base detector spans.

    Each document is treated as a repository, with its ``source`` as the owner.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_by(field: str, values: list[str]) -> list[Column]:
        return [
            size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")
            for value in values
        ]

    base_kinds = [detector.kind for detector in DETECTORS if detector.base]
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *count_by("kind", base_kinds),
        sha2(
            _format_spans(filter_secrets("kind", *base_kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_spans("secrets", "kind", "start", "end").alias("spans"),
        *count_by("verdict", ["live", "shared", "example", "placeholder"]),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and verdict using per-language models trained on the whole corpus."""
    docs = read_documents(spark, folder)
    return evaluate_quality(docs, fit_kneser_ney(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the duplicate passages of 50+ words removed from each document, with a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_documents(spark, folder))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, size("spans").alias("n_spans")
    )


def train_toxicity_tagger(spark: SparkSession, folder: str) -> ToxicityTagger:
    """Train the toxicity tagger on 75% of the labels, holding out the rest."""
    tables = ParquetFolder(spark, folder)
    return fit_toxicity(
        tables.read("documents"), tables.read("labels").filter(~_in_fold(4, 2))
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and report its toxic spans as ``start:end``."""
    tagger = train_toxicity_tagger(spark, folder)
    return tag_toxicity(read_documents(spark, folder), tagger).select(
        "doc_id",
        _in_fold(4, 2).alias("held_out"),
        "score",
        (col("score") >= tagger.threshold).cast("int").alias("predicted"),
        _format_spans("spans", "start", "end").alias("spans"),
    )
