"""Count corpus tokens, in total and after truncation at each context limit, from one exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, lit, sequence, when

from crosstally.llm.arrays import iter_chunks
from crosstally.llm.encoding import broadcast_encoder
from crosstally.llm.frames import Batches, Columns, map_batches, text_or_empty
from crosstally.operators.ordering import add_running_totals
from crosstally.sources.scratch import materialize


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count documents (``n_docs``) for each observed ``length`` in tokens, using the tokenizer at ``tokenizer_path``.

    Every row is counted regardless of its id, including duplicates. Null or empty text has length 0.
    Histograms from multiple corpora can be unioned and used as a single histogram.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_lengths(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            lengths, counts = np.unique(
                np.diff(get_encoder().encode(chunk["text"])[1]), return_counts=True
            )
            yield {"length": lengths, "n_docs": counts}

    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_lengths,
        "length bigint, n_docs bigint",
    )
    return partial_counts.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Compute truncation statistics for each ``context_limit`` from 0 to the maximum length, using histogram suffix sums.

    ``n_docs`` counts documents of exactly that length and ``n_longer`` those that are truncated. Of the ``total_tokens``
    in ``total_docs``, ``truncated_tokens`` remain and ``lost_tokens`` are dropped. ``share_within`` is the fraction of
    documents that fit, so quantile q is the smallest limit with ``share_within >= q``. ``percentiles`` lists
    the integer percentiles that fall on this limit.
    """
    counts = materialize(
        histogram.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
    )
    limit, n_docs = col("length"), col("n_docs")
    max_length, doc_count, token_count = counts.agg(
        F.max(limit), F.sum(n_docs), F.sum(limit * n_docs)
    ).first()
    total_docs, total_tokens = (
        lit(total).cast("bigint") for total in (doc_count, token_count)
    )

    limits = histogram.sparkSession.range(
        0 if max_length is None else max_length + 1
    ).toDF("length")
    dense_histogram = materialize(
        limits.join(counts, "length", "left")
        .fillna(0)
        .withColumn("total_docs", total_docs)
    )
    suffix_sums = add_running_totals(
        dense_histogram,
        ["total_docs"],
        [limit.desc()],
        {"docs_from": n_docs, "tokens_from": limit * n_docs},
    )

    lost_tokens = col("tokens_from") - limit * col("docs_from")
    n_shorter = total_docs - col("docs_from")
    first_percentile = _integer_percent(n_shorter, total_docs) + 1
    last_percentile = _integer_percent(n_shorter + n_docs, total_docs)
    return suffix_sums.select(
        limit.alias("context_limit"),
        n_docs,
        (col("docs_from") - n_docs).alias("n_longer"),
        (total_tokens - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
        ((n_shorter + n_docs) / total_docs).alias("share_within"),
        when(
            first_percentile <= last_percentile,
            sequence(first_percentile, last_percentile),
        )
        .otherwise(array())
        .alias("percentiles"),
        "total_docs",
        total_tokens.alias("total_tokens"),
    )


def _integer_percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded down using exact integer division."""
    return call_function("div", count * 100, total).cast("int")
