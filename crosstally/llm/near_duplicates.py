"""Cluster near-duplicates by weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity.

Exact duplicates are merged first. Each distinct text gets a signature from consistent weighted sampling
and is assigned to one LSH bucket per band. Tasks then compute exact similarities within each bucket and
emit at most one edge per text instead of all pairs. The clusters are the connected components of that graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from crosstally.llm.arrays import iter_chunks, lookup_sorted
from crosstally.llm.frames import (
    Batches,
    Columns,
    unique_column_name,
    map_batches,
    clean_up_shuffle_files,
    row_key,
    materialize_and_clean_up,
    sum_over_tasks,
    select_texts,
    text_or_empty,
)
from crosstally.llm.weighted_minhash import (
    ConsistentSampler,
    IdfWeights,
    shingle_counts,
    cluster_similar_sets,
)
from crosstally.operators.graphs import find_connected_components
from crosstally.operators.joins import lookup_join
from crosstally.operators.sizing import get_shuffle_partitions
from crosstally.sources.scratch import materialize, materialize_bucketed

# A shingle that appears in at most this many texts is rare, however small the corpus.
_RARE_TEXTS = 10
# Number of shingles, at 8 bytes each, that a task buffers before deciding which are rare.
_POOL_SHINGLES = 2 << 20
# In a large bucket, one in this many texts is also assigned to a second block.
_BRIDGE_EVERY = 16
# Maximum number of blocks that one task replicates a bucket's central text to at a time.
_FAN_OUT = 1024
# Exclusion group ID for texts with too much unique content to match each other. Node IDs are never negative.
_DISTINCTIVE = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Two texts are near-duplicates if the weighted Jaccard similarity of their ``width``-word shingles is at least
    ``threshold``. With 20 ``bands`` of 5 samples, a pair with similarity 0.8 shares a bucket with probability 0.9996.

    A shingle in d of n distinct texts has IDF 1 + ln((1 + n) / (1 + d)), where d is clamped to at least
    ``rare_share`` * n. Without that floor, a duplicate's edits would outweigh the content it shares with other
    duplicates, so their similarity would drop as the number of duplicates grew.

    ``block_texts`` and ``block_shingles`` control how much of a bucket one task holds in memory. They do not
    affect the result.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 20
    band_size: int = 5
    rare_share: float = 0.01
    block_texts: int = 256
    block_shingles: int = 400_000


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a cluster, returning ``doc_id``, ``class_id``, ``class_size`` (in rows) and ``is_duplicate``.

    ``class_id`` is the smallest ID in the cluster. That canonical document is the only one not flagged as a
    duplicate, and its repeated rows all get the same result. Null IDs sort last, and ties on ID are broken by text hash.
    Case and whitespace are ignored, so all texts with no words form one cluster.
    """
    keyed_docs = materialize(
        select_texts(docs).select(
            "doc_id", row_key().alias("row"), _fingerprint().alias("fingerprint")
        )
    )
    return lookup_join(
        keyed_docs, _cluster_distinct_texts(docs, likeness), "fingerprint", "inner"
    ).select(
        "doc_id",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("row") != col("keeper")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified canonical row per cluster, as defined by ``cluster_near_duplicates``."""
    join_key = unique_column_name(docs, "_row")
    canonical_keys = (
        _cluster_distinct_texts(docs, likeness)
        .filter("is_keeper")
        .select(col("keeper").alias(join_key))
    )
    # Materialized fields are nullable. Matching that type exactly lets the join reuse the dropDuplicates shuffle.
    keyed_docs = docs.withColumn(
        join_key, row_key().cast(canonical_keys.schema[join_key].dataType)
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(canonical_keys, join_key)
        .drop(join_key)
    )


def _fingerprint() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _cluster_distinct_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``fingerprint``, its cluster's canonical row (``keeper``) and ``class_size``, and ``is_keeper``."""
    rank = struct(isnull("doc_id").alias("unnamed"), row_key().alias("row"))
    distinct_texts = (
        select_texts(docs, rank.alias("rank"), _fingerprint().alias("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.min("rank").alias("rank"),
            count("*").alias("n_rows"),
            first("text").alias("text"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    texts = materialize_bucketed(
        distinct_texts, "fingerprint", get_shuffle_partitions(docs.sparkSession)
    )
    clean_up_shuffle_files(docs.sparkSession)
    components = _find_duplicate_components(
        texts, fit_idf_weights(texts, likeness), likeness
    )

    assignments = materialize(
        texts.drop("text")
        .join(components, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = assignments.groupBy("root").agg(
        F.min("rank")["row"].alias("keeper"), F.sum("n_rows").alias("class_size")
    )
    joined = lookup_join(assignments, materialize(clusters), "root", "inner")
    is_canonical = (col("rank.row") == col("keeper")).alias("is_keeper")
    return materialize_and_clean_up(
        joined.select("fingerprint", "keeper", "class_size", is_canonical)
    )


def fit_idf_weights(texts: DataFrame, likeness: SimilarityConfig) -> IdfWeights:
    """Fit IDF weights from exact document frequencies above the floor, without shuffling all the rare shingles.

    The first pass sums, across pools of texts, how far each shingle's frequency exceeds half of ``rare_share``.
    Any shingle above the floor accumulates an excess of at least half the floor. The second pass counts these
    candidates exactly. Regardless of corpus size, both the number of candidates and the number of shingles
    emitted per pool are at most 2 * (mean shingles per text) / ``rare_share``.
    """
    width, rare_share, texts, n_texts = (
        likeness.width,
        likeness.rare_share,
        texts.select("text"),
        texts.count(),
    )
    min_doc_freq = min(n_texts, max(rare_share * n_texts, _RARE_TEXTS))

    def count_partition_excess(batches: Batches) -> Iterator[Columns]:
        for pool in _pool_shingle_lists(_iter_shingle_lists(batches, width)):
            yield _count_excess_shingles(pool, rare_share / 2)

    excess_totals = (
        map_batches(texts, count_partition_excess, "shingle bigint, excess bigint")
        .groupBy("shingle")
        .sum("excess")
    )
    candidate_table = (
        excess_totals.filter(col("sum(excess)") >= min_doc_freq / 2)
        .select("shingle")
        .toArrow()
    )
    candidates = np.sort(candidate_table["shingle"].to_numpy().view(np.uint64))

    def count_candidates(batches: Batches) -> np.ndarray:
        totals = np.zeros(len(candidates))
        for _, chunk_shingles in _iter_shingle_lists(batches, width):
            shingles, counts = np.unique(chunk_shingles, return_counts=True)
            totals += np.append(counts, 0)[lookup_sorted(shingles, candidates)]
        return totals

    doc_freqs = (
        sum_over_tasks(texts, count_candidates, len(candidates))
        if len(candidates)
        else np.zeros(0)
    )
    is_frequent = doc_freqs > min_doc_freq
    return IdfWeights(
        width,
        candidates[is_frequent],
        1
        + np.log((1 + n_texts) / (1 + np.append(doc_freqs[is_frequent], min_doc_freq))),
    )


def _iter_shingle_lists(
    batches: Batches, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's text count and the concatenation of each text's distinct shingles."""
    for chunk in iter_chunks(batches):
        yield len(chunk), np.concatenate(
            [shingles for shingles, _ in shingle_counts(chunk["text"], width)]
        )


def _pool_shingle_lists(
    shingle_lists: Iterator[tuple[int, np.ndarray]],
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Buffer a partition's shingle lists into pools of at least ``_POOL_SHINGLES``, regardless of batch boundaries.

    The remainder is merged into the last pool, because no shingle looks rare in a pool with only a few texts.
    """
    full_pool, buffer, n_buffered = [], [], 0
    for n_texts, shingles in shingle_lists:
        buffer.append((n_texts, shingles))
        n_buffered += len(shingles)
        if n_buffered >= _POOL_SHINGLES:
            if full_pool:
                yield full_pool
            full_pool, buffer, n_buffered = buffer, [], 0
    if full_pool or buffer:
        yield full_pool + buffer


def _count_excess_shingles(pool: list[tuple[int, np.ndarray]], share: float) -> Columns:
    """Return each ``shingle`` found in more than ``share`` of the pool's texts, with its ``excess`` text count over that cutoff."""
    n_texts, shingle_lists = zip(*pool)
    sorted_shingles = np.concatenate(shingle_lists)
    sorted_shingles.sort()
    # A sorted run of n equal shingles overlaps itself in n - k positions when shifted by k, so rare shingles are never counted.
    shifted = sorted_shingles[int(sum(n_texts) * share) :]
    shingles, excess = np.unique(
        shifted[shifted == sorted_shingles[: len(shifted)]], return_counts=True
    )
    return {"shingle": shingles.view(np.int64), "excess": excess}


def _find_duplicate_components(
    texts: DataFrame, idf_weights: IdfWeights, likeness: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` that has a near-duplicate, with the ``root`` of its connected component.

    Large buckets are split into slightly overlapping blocks that each include the bucket's most central text. This
    connects large near-duplicate clusters in linear time. A second pass compares any texts that are still
    disconnected with the rest of their bucket.
    """
    members = materialize_and_clean_up(
        _assign_lsh_buckets(texts.select("node", "text"), idf_weights, likeness)
    )
    primary_hash, secondary_hash, overlap_hash = (
        xxhash64("node", "bucket", lit(seed)) for seed in range(3)
    )
    block_hashes = primary_hash, when(
        overlap_hash % _BRIDGE_EVERY == 0, secondary_hash
    ).otherwise(primary_hash)
    block_ids = array_distinct(
        array(*[pmod(block_hash, "blocks") for block_hash in block_hashes])
    )
    cells = _with_text(
        members.select("node", "bucket", explode(block_ids).alias("cell")), texts
    )

    large_bucket_members = members.filter(col("blocks") > 1)
    threshold = likeness.threshold
    if large_bucket_members.isEmpty():
        return find_connected_components(
            materialize_and_clean_up(
                _verify_candidate_links(cells, idf_weights, threshold)
            )
        )
    cells = cells.unionByName(_replicate_bucket_centers(large_bucket_members, texts))
    components = find_connected_components(
        materialize_and_clean_up(_verify_candidate_links(cells, idf_weights, threshold))
    )

    unique_shares = _unique_shingle_shares(
        _with_text(large_bucket_members.select("node").distinct(), texts), idf_weights
    )
    cells = _crossing_cells(
        materialize(
            _assign_exclusion_groups(
                large_bucket_members, components, unique_shares, threshold
            )
        ),
        likeness,
    )
    return find_connected_components(
        _verify_candidate_links(_with_text(cells, texts), idf_weights, threshold).union(
            components
        )
    )


def _with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` for each row's ``node``, joining on the bucketing key to avoid shuffling the texts."""
    with_fingerprint = df.join(texts.select("node", "fingerprint"), "node").hint(
        "shuffle_hash"
    )
    return with_fingerprint.join(
        texts.select("fingerprint", "text"), "fingerprint"
    ).drop("fingerprint")


def _n_blocks(
    n_texts: Column, n_shingles: Column, likeness: SimilarityConfig
) -> Column:
    required_blocks = ceil(
        greatest(n_texts / likeness.block_texts, n_shingles / likeness.block_shingles)
    )
    return least(required_blocks, n_texts)


def _assign_lsh_buckets(
    texts: DataFrame, idf_weights: IdfWeights, likeness: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` and its shingle count (``size``) per LSH ``bucket``, with the bucket's number of ``blocks``.

    Singleton buckets are dropped, and buckets with identical members are deduplicated.
    """
    bands = likeness.bands
    sampler = ConsistentSampler(likeness.bands * likeness.band_size)

    def compute_band_hashes(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            weighted_sets = list(idf_weights.weighted_sets(chunk["text"]))
            signatures = np.array(
                [sampler.signature(*weighted_set) for weighted_set in weighted_sets]
            )
            yield {
                "node": np.repeat(chunk["node"].to_numpy(), bands),
                "size": np.repeat(
                    [len(shingles) for shingles, _ in weighted_sets], bands
                ),
                "bucket": signatures.reshape(len(weighted_sets) * bands, -1)
                .sum(1)
                .view(np.int64),
            }

    assignments = materialize(
        map_batches(texts, compute_band_hashes, "node bigint, size int, bucket bigint")
    )
    buckets = (
        assignments.groupBy("bucket")
        .agg(
            count("*").alias("n_texts"),
            F.min("node").alias("first"),
            bit_xor(xxhash64("node")).alias("roster"),
            _n_blocks(count("*"), F.sum("size"), likeness).alias("blocks"),
        )
        .filter(col("n_texts") > 1)
        .groupBy("first", "roster", "blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    return lookup_join(
        assignments, materialize(buckets.select("bucket", "blocks")), "bucket", "inner"
    )


def _replicate_bucket_centers(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each ``bucket``'s most central ``node`` and its ``text`` to every ``cell`` of the bucket.

    Duplicates may all match their original without matching each other. Each shares only some of the
    original's buckets, so the text with the largest total bucket size is treated as the original.
    """
    centrality = F.sum("blocks").over(Window.partitionBy("node"))
    last_cell = col("blocks") - 1
    first_cell = col("first")
    central_node = F.max(struct("reach", "node"))["node"].alias("node")
    return (
        _with_text(
            members.withColumn("reach", centrality)
            .groupBy("bucket", "blocks")
            .agg(central_node),
            texts,
        )
        .withColumn("first", explode(sequence(lit(0), last_cell, lit(_FAN_OUT))))
        .repartition(get_shuffle_partitions(members.sparkSession), "bucket", "first")
        .withColumn(
            "cell",
            explode(sequence(first_cell, least(first_cell + _FAN_OUT - 1, last_cell))),
        )
        .drop("blocks", "first")
    )


def _verify_candidate_links(
    cells: DataFrame, idf_weights: IdfWeights, threshold: float
) -> DataFrame:
    """Cluster texts within each ``bucket`` and ``cell``, emitting an edge from each node (``x``) to its cluster's first node (``y``)."""
    sort_cols = ("bucket", "cell", "node")

    def iter_edges(batches: Batches) -> Iterator[tuple[int, int]]:
        rows = (
            row
            for chunk in iter_chunks(batches)
            for row in zip(
                *(chunk[name].to_pylist() for name in sort_cols),
                idf_weights.weighted_sets(chunk["text"]),
            )
        )
        for _, cell_rows in groupby(rows, itemgetter(0, 1)):
            *_, nodes, weighted_sets = zip(*cell_rows)
            for node, root_index in zip(
                nodes, cluster_similar_sets(weighted_sets, threshold)
            ):
                if node != nodes[root_index]:
                    yield node, nodes[root_index]

    def verify_partition(batches: Batches) -> Iterator[Columns]:
        for edges in batched(iter_edges(batches), 10_000):
            yield dict(zip("xy", np.array(edges, np.int64).T))

    return map_batches(
        cells.repartition("bucket", "cell").sortWithinPartitions(*sort_cols),
        verify_partition,
        "x bigint, y bigint",
    )


def _unique_shingle_shares(texts: DataFrame, idf_weights: IdfWeights) -> DataFrame:
    """Return each ``node`` that has shingles found in no other input text, with their ``share`` of its total weight."""

    def compute_shingle_shares(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            shingles, weights = zip(*idf_weights.weighted_sets(chunk["text"]))
            nodes = np.repeat(chunk["node"].to_numpy(), list(map(len, shingles)))
            shares = np.concatenate(
                [text_weights / text_weights.sum() for text_weights in weights]
            )
            distinct_shingles, first_indices, counts = np.unique(
                np.concatenate(shingles), return_index=True, return_counts=True
            )
            yield {
                "shingle": distinct_shingles.view(np.int64),
                "n_texts": counts,
                "node": nodes[first_indices],
                "share": shares[first_indices],
            }

    return (
        map_batches(
            texts,
            compute_shingle_shares,
            "shingle bigint, n_texts bigint, node bigint, share double",
        )
        .groupBy("shingle")
        .agg(
            F.sum("n_texts").alias("n_texts"),
            F.min("node").alias("node"),
            F.min("share").alias("share"),
        )
        .filter(col("n_texts") == 1)
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )


def _assign_exclusion_groups(
    members: DataFrame,
    components: DataFrame,
    unique_shares: DataFrame,
    threshold: float,
) -> DataFrame:
    """Assign members that may still be missing an edge to exclusion groups (``camp``) that need no internal comparisons.

    Each existing cluster is one group. For threshold t, a text whose unique-shingle share exceeds 1 - t cannot
    match any other text. Two texts with shares above (1 - t) / (1 + t) cannot match each other, so the unclustered
    ones also form a group. This prunes texts that share a bucket only because of a common passage or template.
    """
    # The tolerance prevents floating-point error from excluding a similarity exactly at the threshold.
    share = coalesce("share", lit(0.0)) - 1e-9
    group_id = coalesce(
        "root", when(share > (1 - threshold) / (1 + threshold), _DISTINCTIVE), "node"
    )
    candidates = members.join(unique_shares, "node", "left").filter(
        share <= 1 - threshold
    )
    return candidates.join(components, "node", "left").select(
        "bucket", "node", "size", group_id.alias("camp")
    )


def _crossing_cells(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign cells so each text outside its bucket's largest exclusion group is compared with the rest of the bucket.

    Texts outside that group are hashed to the rows of a grid and all texts to its columns. This balances
    the load without requiring comparisons within the largest group.
    """
    group_stats = members.groupBy("bucket", "camp").agg(
        count("*").alias("n_texts"), F.sum("size").alias("size")
    )
    largest_group = F.max(struct("n_texts", "size", "camp"))
    n_texts = F.sum("n_texts")
    n_shingles = F.sum("size")
    grids = group_stats.groupBy("bucket").agg(
        largest_group["camp"].alias("largest"),
        _n_blocks(
            n_texts - largest_group["n_texts"],
            n_shingles - largest_group["size"],
            likeness,
        ).alias("down"),
        _n_blocks(n_texts, n_shingles, likeness).alias("across"),
    )
    n_rows = col("down")
    n_cols = col("across")
    node_hash = xxhash64("node", "bucket")
    column_cells = sequence(pmod(node_hash, n_cols), n_rows * n_cols - 1, n_cols)
    row_cells = sequence(
        pmod(node_hash, n_rows) * n_cols, (pmod(node_hash, n_rows) + 1) * n_cols - 1
    )
    cells = when(col("camp") == col("largest"), column_cells).otherwise(
        array_union(column_cells, row_cells)
    )
    members_with_grid = lookup_join(
        members, materialize(grids.filter(n_rows > 0)), "bucket", "inner"
    )
    return materialize(
        members_with_grid.select("node", "bucket", explode(cells).alias("cell"))
    )
