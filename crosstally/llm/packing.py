"""Pack documents into training sequences using best-fit decreasing, splitting only those that exceed the sequence length.

Implements the method from Ding et al., "Fewer Truncations Improve Language Modeling". Usage:
``assemble_sequences(pack_pieces(tokenize_and_split(...), ...))``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from crosstally.llm.arrays import (
    lengths_to_offsets,
    buffers_to_array,
    iter_chunks,
    concat_ranges,
    texts_to_buffers,
)
from crosstally.llm.encoding import ID_TYPE, broadcast_encoder
from crosstally.llm.frames import Batches, Columns, map_batches, select_texts
from crosstally.operators.sizing import row_hash

MAX_SEQUENCE_LENGTH = 4096
# Each shard may leave roughly one sequence partially filled. At this shard size, the overhead is about 0.01%.
DOCS_PER_SHARD = 50_000


class OpenBins:
    """Open bins indexed by remaining capacity, with a segment tree for best-fit lookup in logarithmic time.

    Leaf r stores r if any bin has exactly that much free space, else 0. Each internal node stores its subtree's maximum.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the fullest bin it fits in, opening a new one if needed. Return the bin id and item offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}."
            )
        if self._tree[1] < length:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            free_space = node - self._leaves
            bin_id = self._by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._by_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _refresh(self, free_space: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        tree[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens (the last may be shorter).

    Each output row has the ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its token ``ids`` as little-endian unsigned 32-bit integers. Null or empty text produces
    only ``end_id``. Every input row produces its own pieces, even if its id is null or duplicated.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            token_ids, doc_offsets = get_encoder().encode(chunk["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
            doc_lengths = np.diff(doc_offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": buffers_to_array(
                    token_ids,
                    lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize,
                    pa.large_binary(),
                ),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(docs), encode_and_split, schema)


def compute_num_shards(docs: DataFrame, docs_per_shard: int = DOCS_PER_SHARD) -> int:
    """Compute the shard count from the document count, since only a document's last piece can leave a bin open."""
    return max(1, ceil(docs.count() / docs_per_shard))


def pack_pieces(
    pieces: DataFrame, shards: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    Pieces are hash-partitioned evenly into ``shards`` so that each shard has a similar length distribution.
    One task per shard streams its pieces in descending length order, breaking ties by row hash.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Batches) -> Batches:
        bins = OpenBins(capacity)
        shard_id = TaskContext.get().partitionId()
        for batch in batches:
            bin_ids, offsets = (
                np.array(list(map(bins.place, batch["length"].to_pylist())), np.int64)
                .reshape(-1, 2)
                .T
            )
            packed_batch = batch.append_column(
                "sequence_id", pa.array(bin_ids * shards + shard_id)
            )
            yield packed_batch.append_column("offset", pa.array(offsets))

    # Shard assignment must be deterministic across task retries. Hashing the partition id spreads out exact duplicates.
    shard_id = pmod(xxhash64(row_hash(pieces), spark_partition_id()), lit(shards)).cast(
        "int"
    )
    sharded = pieces.repartitionById(shards, shard_id).sortWithinPartitions(
        desc("length"), row_hash(pieces)
    )
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return sharded.mapInArrow(pack_partition, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ordered ``doc_ids`` and ``offsets`` of its pieces."""

    def concat_token_ids(pieces: pa.Array) -> pa.Array:
        data, piece_offsets = texts_to_buffers(pieces.flatten())
        sequence_offsets = piece_offsets[
            lengths_to_offsets(pieces.value_lengths().to_numpy())
        ]
        return pa.ListArray.from_arrays(
            sequence_offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
        )

    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .select(
            "sequence_id",
            arrow_udf(concat_token_ids, "array<int>")("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
