"""Map side A's columns to side B's and assign a comparison method to each pair."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain, repeat
from typing import Any

from crosstally.errors import Refused
from crosstally.functions.methods import DEFAULT_METHOD, FALLBACK_METHOD
from crosstally.functions.names import LABEL_SEPARATOR
from crosstally.plans.names import NameList, parse_selected_names, tidy

# Values of ``method_source``, which records how a pair's method was assigned.
GLOBAL_SOURCE = "global"
USER_SOURCE = "user"
FALLBACK_SOURCE = "fallback_strict_equal"

# A method id or a (method id, options) tuple.
MethodChoice = str | tuple[str, Mapping[str, Any]]


@dataclass(frozen=True)
class ColumnPair:
    """Two columns and the method that compares them. ``alias`` overrides the result column name."""

    column_a: str
    column_b: str
    method: str = DEFAULT_METHOD
    options: Mapping[str, Any] = field(default_factory=dict)
    index: int = 0
    method_source: str = GLOBAL_SOURCE
    alias: str | None = None

    @property
    def label(self) -> str:
        """The pair's user-facing label, such as ``PESO / PESO_REAL``."""
        return (self.column_a + LABEL_SEPARATOR + self.column_b).upper()

    @property
    def result_name(self) -> str:
        """The pair's result column name, such as ``p0_math_sub``."""
        return self.alias or f"p{self.index}_{self.method.lower()}"

    def using(self, choice: MethodChoice, source: str) -> ColumnPair:
        """Return a copy of the pair with the given method, options and method source."""
        method, options = (choice, {}) if isinstance(choice, str) else choice
        return replace(self, method=method, options=dict(options), method_source=source)


def named_pair(
    alias: str, column_a: str, column_b: str, method: str, **options: Any
) -> ColumnPair:
    """Create a pair whose result column is named ``alias``."""
    return ColumnPair(
        column_a, column_b, method, options, method_source=USER_SOURCE, alias=alias
    )


def pair_by_position(columns_a: NameList, columns_b: NameList) -> list[ColumnPair]:
    """Pair two column lists by position, truncating to the shorter list."""
    name_pairs = list(
        zip(parse_selected_names(columns_a), parse_selected_names(columns_b))
    )
    if not name_pairs:
        raise Refused("no_columns", "Each side needs at least one column to compare.")
    return [ColumnPair(*names, index=index) for index, names in enumerate(name_pairs)]


def pair_by_map(mapping: Iterable[tuple[str | None, str | None]]) -> list[ColumnPair]:
    """Build pairs from an explicit column mapping. Incomplete entries are skipped but still consume an index."""
    pairs = (
        ColumnPair(tidy(a), tidy(b), index=index)
        for index, (a, b) in enumerate(mapping)
    )
    return [pair for pair in pairs if pair.column_a and pair.column_b]


def assign_globally(
    pairs: Iterable[ColumnPair], method: MethodChoice = DEFAULT_METHOD
) -> list[ColumnPair]:
    """Assign the same method to every pair."""
    return [pair.using(method, GLOBAL_SOURCE) for pair in pairs]


def assign_by_label(
    pairs: Iterable[ColumnPair], assignments: Iterable[tuple[str, MethodChoice | None]]
) -> list[ColumnPair]:
    """Assign each pair the last method listed for its label, falling back to strict equality."""
    methods_by_label = {tidy(label): choice for label, choice in assignments}
    return [
        (
            pair.using(methods_by_label[pair.label], USER_SOURCE)
            if methods_by_label.get(pair.label)
            else pair.using(FALLBACK_METHOD, FALLBACK_SOURCE)
        )
        for pair in pairs
    ]


def assign_in_order(
    pairs: Sequence[ColumnPair],
    methods: Sequence[MethodChoice],
    repeat_last: bool = False,
) -> list[ColumnPair]:
    """Assign methods to pairs by position.

    The lists must have the same length unless ``repeat_last`` is set, in which case the last method
    is reused for any remaining pairs and extra methods are ignored.
    """
    if not methods or (len(methods) != len(pairs) and not repeat_last):
        raise Refused(
            "count_mismatch",
            f"There are {len(pairs)} column pairs but {len(methods)} methods.",
        )
    return [
        pair.using(choice, USER_SOURCE)
        for pair, choice in zip(pairs, chain(methods, repeat(methods[-1])))
    ]
