"""Relative Lempel-Ziv parsing of word sequences, based on Kuruppu, Puglisi and Zobel."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator


class ReferenceIndex:
    """Suffix array over blocks of words, used to find factors (matching spans) of at least ``min_length`` words."""

    def __init__(self, min_length: int):
        self._min_length = min_length
        self._suffixes: list[list[str]] = []

    def add(self, block: list[str]) -> None:
        """Index a block, skipping suffixes shorter than ``min_length``."""
        for start in range(len(block) - self._min_length + 1):
            insort(self._suffixes, block[start:])

    def factors(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each factor of at least ``min_length`` words in a greedy left-to-right parse.

        A greedy factor may end partway through a match with another block, leaving a remainder shorter
        than ``min_length``. Parsing therefore resumes at the earliest word where a minimum-length factor
        would cross that boundary. This ensures the factors cover every sufficiently long match.
        """
        start = 0
        while self._suffixes and start + self._min_length <= len(words):
            if length := self._longest_match(words[start:]):
                yield start, start + length
                start += length - self._min_length
            start += 1

    def _longest_match(self, words: list[str]) -> int:
        """Return the length of the longest prefix of ``words`` in the index, or 0 if it is below ``min_length``."""
        insertion_point = bisect_left(self._suffixes, words)
        min_length = self._min_length
        longest = 0
        for suffix in self._suffixes[max(insertion_point - 1, 0) : insertion_point + 1]:
            if suffix[:min_length] == words[:min_length]:
                length = min_length
                max_length = min(len(suffix), len(words))
                while length < max_length and suffix[length] == words[length]:
                    length += 1
                longest = max(longest, length)
        return longest
