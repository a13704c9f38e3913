"""What tasks use to work on many texts at once: bounded chunks, words and hashes as flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"

# Any odd number has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in even runs of about ``size`` bytes of ``text``, which bounds a task's memory. No text is cut."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            marks = np.linspace(0, ends[-1], 2 + ends[-1] // size)
            for first, end in pairwise(
                np.unique(np.searchsorted(ends, marks, "right"))
            ):
                yield batch.slice(first, end - first)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_true_runs(
    marked: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of marked places that cross no bound."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[1:-1] = marked[1:] != marked[:-1]
    edge[bounds] = True
    return np.flatnonzero(edge[:-1] & marked), np.flatnonzero(edge[1:] & marked) + 1


def lookup_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in the sorted ``keys``; ``len(keys)`` where it is missing."""
    places = np.searchsorted(keys, wanted)
    if len(keys):
        places[keys.take(places, mode="clip") != wanted] = len(keys)
    return places


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the bounds between the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def buffers_to_array(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """The reverse of ``text_bytes``. Nothing is copied."""
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def lists_by_row(rows: np.ndarray, n_rows: int, **fields: np.ndarray) -> pa.Array:
    """One list of structs per row, from fields that are sorted by their ``rows``."""
    items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(n_rows + 1)), items)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit values: the finaliser of the SplitMix64 generator."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class SpanHashes:
    """The polynomial hash of any span of hashed words, in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverses = np.cumprod(
            np.full(len(hashes) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span, which does not depend on where the span lies."""
        return splitmix64_mix(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


class TokenizedTexts:
    """The words of several texts, end to end. Those of text i lie between ``bounds[i]`` and ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.byte_bounds = texts_to_buffers(texts)
        marks = bytes(byte not in separators for byte in range(256))
        inside = np.frombuffer(self.data.tobytes().translate(marks), bool)
        self.starts, self.ends = find_true_runs(inside, self.byte_bounds)
        self.strings = buffers_to_array(
            self.data[inside], lengths_to_offsets(self.ends - self.starts)
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words and each word's place among them, so that costly work is done once per spelling."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def span_hashes(self, lower: bool = False) -> SpanHashes:
        """Hashes for runs of these words, as they are or in lower case."""
        distinct, codes = self.dictionary
        return SpanHashes(
            hash_strings(pc.utf8_lower(distinct) if lower else distinct)[codes]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """The first word of every run of ``width`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
