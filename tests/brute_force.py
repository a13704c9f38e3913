"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable


def levenshtein(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = row
    return previous_row[-1]


def jaro_winkler(a: str, b: str) -> float:
    if a == b:
        return 1.0
    match_window = max(max(len(a), len(b)) // 2 - 1, 0)
    matched_indices_b, matched_chars_a = set(), []
    for i, char in enumerate(a):
        candidates = range(max(0, i - match_window), min(len(b), i + match_window + 1))
        match_index = next(
            (j for j in candidates if j not in matched_indices_b and b[j] == char), None
        )
        if match_index is not None:
            matched_indices_b.add(match_index)
            matched_chars_a.append(char)
    m = len(matched_indices_b)
    if m == 0:
        return 0.0
    transpositions = (
        sum(char != b[j] for char, j in zip(matched_chars_a, sorted(matched_indices_b)))
        // 2
    )
    jaro = (m / len(a) + m / len(b) + (m - transpositions) / m) / 3
    prefix_length = max(n for n in range(min(len(a), len(b), 4) + 1) if a[:n] == b[:n])
    return jaro + 0.1 * prefix_length * (1 - jaro) if jaro > 0.7 else jaro


def without_accents(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not 0x300 <= ord(char) <= 0x36F
    )


def words(text: str | None) -> set[str]:
    return set(re.findall("[a-z0-9]+", without_accents(text or "").lower()))


def shortest_path_lengths(edges: Iterable[tuple]) -> dict[tuple, int]:
    """Return the minimum hop count from each node to every other reachable node."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    distances = {}
    for start in list(successors):
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {node for current in frontier for node in successors[current]}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            distances |= {(start, node): hops for node in frontier}
    return distances
