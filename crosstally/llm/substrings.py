"""Deduplicate long passages across documents using relative Lempel-Ziv parsing.

Each document's reference is all documents with a smaller id, indexed in blocks. The anchor of each
sliding window of words is its minimizer (the shorter n-gram with the lowest hash), and consecutive windows
that share an anchor form a block. Identical windows have identical anchors, so parsing each block
only against earlier blocks with the same anchor still finds every duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    split,
    struct,
    xxhash64,
)

from crosstally.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    iter_chunks,
    span_coverage_mask,
    lists_by_row,
    find_true_runs,
    segment_sums,
)
from crosstally.llm.frames import (
    Batches,
    Columns,
    map_batches,
    materialize_and_clean_up,
    select_texts,
)
from crosstally.llm.relative_parse import ReferenceIndex
from crosstally.operators.joins import lookup_join, union_all
from crosstally.sources.scratch import materialize

WINDOW = 50
# Maximum number of blocks parsed together. Skewed anchors above this limit are indexed by individual windows instead.
BLOCKS_PER_ANCHOR = 512

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_FACTOR_COLUMNS = [*_ROW_KEY_COLUMNS, "start", "end"]
_FACTOR_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, blocks_per_anchor: int = BLOCKS_PER_ANCHOR
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and duplicates are detected against the original input. Returns one
    row per input row with ``n_words``, ``n_removed``, the removed ``spans`` (``start`` and exclusive ``end``
    word offsets) and the ``kept_text``, joined by single spaces. Rows with the same id are not deduplicated against
    each other. Rows with a null id are neither deduplicated nor used as references. ``blocks_per_anchor``
    limits memory per task and does not affect the result.
    """
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    factors = _find_long_factors(
        texts.dropna(subset="doc_id"), window, blocks_per_anchor
    )
    factors_by_row = materialize_and_clean_up(
        factors.groupBy(*_ROW_KEY_COLUMNS).agg(
            collect_list(struct("start", "end")).alias("factors")
        )
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept_text string"
    return map_batches(
        texts.join(factors_by_row, _ROW_KEY_COLUMNS, "left"), _cut_out, schema
    )


def _find_long_factors(
    texts: DataFrame, window: int, blocks_per_anchor: int
) -> DataFrame:
    """Find each row's factors (duplicate spans) of at least ``window`` words. Factors may overlap."""
    blocks = materialize(_split_into_blocks(texts, window))
    shared_anchors = _find_shared_anchors(blocks).select("anchor")
    blocks = materialize_and_clean_up(
        _flag_duplicate_blocks(
            materialize_and_clean_up(
                lookup_join(blocks, shared_anchors, "anchor", "semi")
            )
        )
    )

    # An exact duplicate of an earlier block is already a factor, so only fetch text for the remaining blocks.
    original_blocks = blocks.filter(~col("is_copy"))
    candidate_blocks = lookup_join(
        original_blocks, _find_shared_anchors(original_blocks), "anchor", "inner"
    )
    passages = materialize_and_clean_up(_with_block_text(candidate_blocks, texts))
    is_skewed = col("n_blocks") > blocks_per_anchor
    windows = _flag_duplicate_blocks(
        materialize(_split_into_windows(passages.filter(is_skewed), window))
    )
    duplicates = (
        df.filter("is_copy").select(*_FACTOR_COLUMNS) for df in (blocks, windows)
    )
    return union_all(
        [*duplicates, _factorize_blocks(passages.filter(~is_skewed), window)]
    )


def _split_into_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into blocks, returning each block's row key, word offsets, ``anchor`` hash and ``content`` hash."""
    # Shorter anchors would produce fewer blocks, but more blocks would share an anchor by chance.
    anchor_length = max(1, window * 2 // 5)

    def extract_blocks(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            window_starts = words.window_starts(window)
            if len(window_starts):
                hashes = words.span_hashes()
                ngram_starts = np.arange(len(words) - anchor_length + 1)
                ngram_hashes = hashes.between(
                    ngram_starts, ngram_starts + anchor_length
                )
                anchor_positions = _minimizer_positions(
                    ngram_hashes, window - anchor_length + 1
                )[window_starts]
                first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
                starts = window_starts[first_windows]
                ends = (
                    window_starts[np.append(first_windows[1:], len(window_starts)) - 1]
                    + window
                )
                row_indices = words.rows[starts]
                yield {
                    **{
                        name: chunk[name].take(row_indices) for name in _ROW_KEY_COLUMNS
                    },
                    "start": starts - words.bounds[row_indices],
                    "end": ends - words.bounds[row_indices],
                    "anchor": ngram_hashes[anchor_positions[first_windows]].view(
                        np.int64
                    ),
                    "content": hashes.between(starts, ends).view(np.int64),
                }

    return map_batches(
        texts, extract_blocks, f"{_FACTOR_SCHEMA}, anchor bigint, content bigint"
    )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _find_shared_anchors(blocks: DataFrame) -> DataFrame:
    """Return the anchors shared by more than one ``doc_id``, with their block count in ``n_blocks``."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("several")
    anchor_stats = blocks.groupBy("anchor").agg(is_shared, count("*").alias("n_blocks"))
    return materialize(anchor_stats.filter("several").drop("several"))


def _flag_duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Set ``is_copy`` on blocks that also occur under a smaller ``doc_id``. Duplicates aggregate to a single lookup row."""
    first_occurrences = materialize(
        blocks.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_id"))
    )
    joined = lookup_join(blocks, first_occurrences, ["anchor", "content"], "inner")
    return joined.select(
        *_FACTOR_COLUMNS, "anchor", (col("first_id") < col("doc_id")).alias("is_copy")
    )


def _with_block_text(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each block's words as ``text``. Each document is tokenized once, regardless of its block count."""
    blocks_by_row = blocks.groupBy(*_ROW_KEY_COLUMNS).agg(
        collect_list(struct("anchor", "n_blocks", "start", "end")).alias("blocks")
    )
    return (
        texts.dropDuplicates(_ROW_KEY_COLUMNS)
        .join(blocks_by_row, _ROW_KEY_COLUMNS)
        .withColumn("words", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
        .select(*_ROW_KEY_COLUMNS, "words", inline("blocks"))
        .withColumn(
            "text",
            concat_ws(
                " ", F.slice("words", col("start") + 1, col("end") - col("start"))
            ),
        )
        .drop("words")
    )


def _split_into_windows(passages: DataFrame, window: int) -> DataFrame:
    """Explode passages into single-window blocks anchored on their full text. Each matches entirely or not at all."""
    start, offset = col("start"), col("offset")
    offsets = explode(sequence(lit(0), col("end") - start - window))
    text = concat_ws(" ", F.slice("words", offset + 1, window))
    return (
        passages.withColumn("words", split("text", " "))
        .withColumn("offset", offsets)
        .select(
            *_ROW_KEY_COLUMNS,
            (start + offset).alias("start"),
            (start + offset + window).alias("end"),
            text.alias("text"),
        )
        .select(
            *_FACTOR_COLUMNS,
            xxhash64("text").alias("anchor"),
            xxhash64(lit(0), "text").alias("content"),
        )
    )


def _factorize_blocks(passages: DataFrame, window: int) -> DataFrame:
    """Factorize each block against blocks with the same anchor and a smaller ``doc_id``, streaming in id order."""
    columns = ["anchor", *_ROW_KEY_COLUMNS, "start", "text"]

    def iter_factors(batches: Batches) -> Iterator[tuple[int, ...]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in columns))
        )
        for _, anchor_rows in groupby(rows, itemgetter(0)):
            reference = ReferenceIndex(window)
            pending_blocks = []
            for doc_id, blocks in groupby(anchor_rows, itemgetter(1)):
                while pending_blocks:
                    reference.add(pending_blocks.pop())
                for *_, text_hash, offset, text in blocks:
                    pending_blocks.append(text.split(" "))
                    for start, end in reference.factors(pending_blocks[-1]):
                        yield doc_id, text_hash, offset + start, offset + end

    def parse_blocks(batches: Batches) -> Iterator[Columns]:
        for factor_batch in batched(iter_factors(batches), 10_000):
            yield dict(zip(_FACTOR_COLUMNS, np.array(factor_batch, np.int64).T))

    sorted_passages = (
        passages.select(*columns)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
    )
    return map_batches(sorted_passages, parse_blocks, _FACTOR_SCHEMA)


def _cut_out(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        words, factors = TokenizedTexts(chunk["text"]), chunk["factors"]
        doc_offsets = np.repeat(
            words.bounds[:-1], factors.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            doc_offsets + positions.to_numpy()
            for positions in factors.flatten().flatten()
        )
        removal_mask = span_coverage_mask(starts, ends, len(words))
        n_removed = segment_sums(removal_mask, words.bounds)
        starts, ends = find_true_runs(removal_mask, words.bounds)
        row_indices = words.rows[starts]
        remaining_words = pa.LargeListArray.from_arrays(
            lengths_to_offsets(words.counts - n_removed),
            words.strings.filter(~removal_mask),
        )
        yield {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "spans": lists_by_row(
                row_indices,
                len(chunk),
                start=starts - words.bounds[row_indices],
                end=ends - words.bounds[row_indices],
            ),
            "kept_text": pc.binary_join(
                remaining_words, pa.scalar(" ", pa.large_string())
            ),
        }
