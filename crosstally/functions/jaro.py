"""Vectorized Jaro-Winkler similarity over Arrow batches, the only comparison with no Spark built-in."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

PREFIX_WEIGHT = 0.1
MAX_PREFIX = 4
BOOST_THRESHOLD = 0.7

_INDEX_BITS = 40

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TextBatch:
    """A batch of strings flattened to code points, with a sorted run of positions per character and row."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        self.rows = np.repeat(np.arange(len(texts)), self.lengths)

        packed = np.sort(
            self.codes.astype(np.int64) << _INDEX_BITS | np.arange(len(self.codes))
        )
        self.order = packed & ((1 << _INDEX_BITS) - 1)
        sorted_rows = self.rows[self.order]
        self.positions = self.order - self.starts[sorted_rows]
        keys = (packed >> _INDEX_BITS) * len(texts) + sorted_rows
        self.run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.run_ends = np.append(self.run_starts[1:], len(keys))
        self.run_keys = keys[self.run_starts]


def _match_masks(a: _TextBatch, b: _TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask of the matched characters for each side.

    Different characters never compete for a match, so each character of each string pair reduces to a
    two-pointer merge of sorted position lists. All merges advance in lockstep, which keeps the work linear
    in the string length.
    """
    keys, runs_a, runs_b = np.intersect1d(
        a.run_keys, b.run_keys, assume_unique=True, return_indices=True
    )
    window = np.maximum(np.maximum(a.lengths, b.lengths) // 2 - 1, 0)[
        keys % len(a.lengths)
    ]
    idx_a, end_a, idx_b, end_b = (
        a.run_starts[runs_a],
        a.run_ends[runs_a],
        b.run_starts[runs_b],
        b.run_ends[runs_b],
    )
    mask_a = np.zeros(len(a.codes), bool)
    mask_b = np.zeros(len(b.codes), bool)
    while len(idx_a):
        offset = a.positions[idx_a] - b.positions[idx_b]
        is_match = np.abs(offset) <= window
        mask_a[a.order[idx_a[is_match]]] = True
        mask_b[b.order[idx_b[is_match]]] = True
        idx_a, idx_b = idx_a + (offset <= window), idx_b + (offset >= -window)
        is_active = (idx_a < end_a) & (idx_b < end_b)
        idx_a, end_a, idx_b, end_b, window = (
            values[is_active] for values in (idx_a, end_a, idx_b, end_b, window)
        )
    return mask_a, mask_b


def _common_prefix_length(a: _TextBatch, b: _TextBatch) -> np.ndarray:
    prefix = np.zeros(len(a.lengths), np.int64)
    for position in range(MAX_PREFIX):
        rows = np.flatnonzero(
            (prefix == position) & (np.minimum(a.lengths, b.lengths) > position)
        )
        prefix[rows] += (
            a.codes[a.starts[rows] + position] == b.codes[b.starts[rows] + position]
        )
    return prefix


def jaro_winkler_batch(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
    """Return the element-wise similarity of two arrays of non-null strings; 0 where no characters match."""
    a, b = _TextBatch(texts_a), _TextBatch(texts_b)
    mask_a, mask_b = _match_masks(a, b)
    rows = a.rows[mask_a]
    matches = np.bincount(rows, minlength=len(texts_a))
    transpositions = (
        np.bincount(rows[a.codes[mask_a] != b.codes[mask_b]], minlength=len(texts_a))
        // 2
    )
    with np.errstate(invalid="ignore"):
        jaro = np.nan_to_num(
            (
                matches / a.lengths
                + matches / b.lengths
                + (matches - transpositions) / matches
            )
            / 3
        )
    return pa.array(
        np.where(
            jaro > BOOST_THRESHOLD,
            jaro + PREFIX_WEIGHT * _common_prefix_length(a, b) * (1 - jaro),
            jaro,
        )
    )
