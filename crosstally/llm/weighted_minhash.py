"""Weighted MinHash signatures and exact Jaccard similarity for TF-IDF weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crosstally.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    splitmix64_mix,
)

WeightedSet = tuple[np.ndarray, np.ndarray]

# Number of shingles sampled per batch, chosen so the working set fits in the CPU cache.
_SLAB = 256
# A sample's minimum cost times the total weight is exponential with mean 1, so about 1 in 3000 exceeds this.
_USUAL_COST = 8


def shingle_counts(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and counts of each text's distinct shingles of ``width`` lowercase words.

    A text with fewer than ``width`` words, including an empty one, produces a single shingle.
    """
    words = TokenizedTexts(texts)
    n_shingles = np.maximum(words.counts - width + 1, 1)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    hashes = words.span_hashes(lower=True).between(
        starts, starts + np.repeat(np.minimum(words.counts, width), n_shingles)
    )
    for start, end in pairwise(lengths_to_offsets(n_shingles).tolist()):
        yield np.unique(hashes[start:end], return_counts=True)


@dataclass(frozen=True)
class IdfWeights:
    """IDF weights for the sorted ``common`` shingles. The last ``idf`` entry is the default for all others."""

    width: int
    common: np.ndarray
    idf: np.ndarray

    def weighted_sets(self, texts: pa.Array) -> Iterator[WeightedSet]:
        """Yield each text's shingles and their TF-IDF weights, (1 + ln count) * idf."""
        for shingles, counts in shingle_counts(texts, self.width):
            yield shingles, (1 + np.log(counts)) * self.idf[
                lookup_sorted(self.common, shingles)
            ]


class ConsistentSampler:
    """Consistent weighted sampler (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching").

    The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity.
    Random values are derived from each shingle's hash, so no lookup table is needed.
    """

    def __init__(self, n_samples: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(1 << 64, size=(5, 1, 1), dtype=np.uint64)
        self._multipliers = (
            rng.integers(1 << 32, size=(5, n_samples, 1), dtype=np.uint32) | 1
        )
        self._samples = np.arange(n_samples)

    def signature(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected shingle and its quantization level."""
        cost_limit = _USUAL_COST / weights.sum()
        min_costs, samples = self._draw(shingles, weights, cost_limit)
        # Retry without pruning if any sample has no cost below the limit, allowing for rounding error.
        if min_costs.max() > np.log(cost_limit) - 1e-3:
            _, samples = self._draw(shingles, weights, np.inf)
        return splitmix64_mix(samples + (self._samples << 32).view(np.uint64))

    def _draw(
        self, shingles: np.ndarray, weights: np.ndarray, cost_limit: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sample's minimum cost and value, pruning shingles whose ``a`` must exceed ``cost_limit``.

        In the paper's notation, r and c follow Gamma(2, 1), levels are t, and costs are ln a. The lower bound
        a >= exp(-r) * (1 - exp(-c)) / weight prunes most shingles before their logarithms are computed.
        """
        min_costs = np.full(len(self._samples), np.inf)
        samples = np.zeros(len(self._samples), np.uint64)
        log_weights = np.log(weights).astype(np.float32)
        seeds = splitmix64_mix(shingles + self._salts).astype(np.uint32)
        limits = (cost_limit * weights).astype(np.float32)
        for start in range(0, len(shingles), _SLAB):
            batch = slice(start, start + _SLAB)
            uniform = self._uniform(seeds[..., batch])
            products = uniform[:2]
            products *= uniform[2:4]
            candidates = np.flatnonzero(
                products[0] * (1 - products[1]) <= limits[batch]
            )
            (r, c), beta = -np.log(
                products.reshape(2, -1).take(candidates, axis=1)
            ), uniform[4].take(candidates)
            t = np.floor(
                np.tile(log_weights[batch], len(min_costs)).take(candidates) / r + beta
            )
            costs = np.full_like(uniform[4], np.inf)
            levels = np.zeros_like(uniform[4])
            costs.ravel()[candidates], levels.ravel()[candidates] = (
                np.log(c) - r * (t - beta + 1),
                t,
            )

            best = costs.argmin(1)
            cost = costs[self._samples, best]
            level = levels[self._samples, best].astype(np.int64)
            samples = np.where(
                cost < min_costs, shingles[batch][best] + level.view(np.uint64), samples
            )
            min_costs = np.minimum(cost, min_costs)
        return min_costs, samples

    def _uniform(self, seeds: np.ndarray) -> np.ndarray:
        """Generate five uniform values in the open interval (0, 1) for each sample and shingle."""
        bits = seeds * self._multipliers
        # Use the top 23 bits as the mantissa of a float in [1, 2).
        bits >>= 9
        bits |= 0x3F800000
        uniform = bits.view(np.float32)
        uniform -= np.float32(1 - 2**-24)
        return uniform


def cluster_similar_sets(sets: Sequence[WeightedSet], threshold: float) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking on exact similarity >= ``threshold``."""
    bounds = lengths_to_offsets([len(shingles) for shingles, _ in sets])
    shingles, weights = map(np.concatenate, zip(*sets))
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    totals = np.add.reduceat(weights, bounds[:-1])
    dense_weights = np.zeros(len(vocabulary))
    cluster_ids = np.arange(len(sets))
    for i in range(1, len(sets)):
        current = slice(bounds[i], bounds[i + 1])
        preceding = slice(bounds[i])
        dense_weights[shingle_ids[current]] = weights[current]
        intersection = np.add.reduceat(
            np.minimum(dense_weights[shingle_ids[preceding]], weights[preceding]),
            bounds[:i],
        )
        dense_weights[shingle_ids[current]] = 0
        # The tolerance prevents rounding error from rejecting a similarity equal to the threshold.
        matched_clusters = cluster_ids[:i][
            intersection / (totals[:i] + totals[i] - intersection) >= threshold - 1e-12
        ]
        if len(matched_clusters):
            cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[i] = (
                matched_clusters.min()
            )
    return cluster_ids
