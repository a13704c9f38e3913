"""Detect benchmark contamination in a corpus, including items with substituted numbers, names and units.

Documents and items are normalized to templates, with a typed placeholder for each such slot. Template
windows are joined on their hashes, and the matches are checked for slot consistency: a reparameterised
question maps old values to new ones one-to-one, while a coincidental match does not.
Any capitalized word counts as a name, since a name may start a sentence. Adjacent tokens of the same type
merge into a single slot, so "Tom" can match "Mary Ann" and "12" can match "twenty-five".

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    exists,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from crosstally.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    row_key,
    select_texts,
    text_or_empty,
)
from crosstally.operators.joins import lookup_join, pair_join
from crosstally.sources.scratch import materialize, materialize_and_count

# Matches a run of letters, a number with its separators, or a unit symbol. Other punctuation is skipped.
TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}]"
# English words that fill a number slot.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Symbols, abbreviations and English words that fill a unit slot: length, mass, volume, time, currency and others.
UNITS = """
    mm cm m km inch inches foot feet ft yard yards mile miles meter meters metre metres
    centimeter centimeters kilometer kilometers kilometre kilometres
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen usd eur gbp
    % percent ° degree degrees mph kph
""".split()
# Maximum number of benchmark window hashes (8 bytes each) to broadcast.
BROADCAST_WINDOWS = 4_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Matched windows of ``window`` words or slots must cover ``min_tokens`` of the item or ``min_share`` of it.
    Items shorter than a window must match in full; those under ``min_item_tokens`` are ignored. Unless verbatim
    windows alone reach that coverage, at least ``min_consistency`` of the old/new slot pairs must be one-to-one.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_item_tokens: int = 5
    min_consistency: float = 0.85


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``contaminated`` and the matched item count ``n_items`` for every input row, regardless of ``doc_id``.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the item with the highest coverage.
    Ties prefer the verbatim match, then the smaller id. ``benchmark`` must have ``item_id`` and
    ``text`` columns and is deduplicated on them. Null and empty texts never match.
    """
    best_match = F.min(
        struct(
            (-col("coverage")).alias("rank"),
            "reparameterised",
            "item.item_id",
            "coverage",
        )
    )
    leaks = find_leaks(docs, benchmark, config)
    summary = materialize(
        leaks.groupBy("row").agg(
            count_distinct("item").alias("n_items"), best_match.alias("best")
        )
    )
    doc_keys = select_texts(docs).select("doc_id", row_key().alias("row"))
    return doc_keys.join(summary, "row", "left").select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return uncontaminated rows unchanged. Each row is checked on its own text, even with a null or duplicate id."""
    join_key = unique_column_name(docs, "_row")
    leak_keys = broadcast_if_small(
        find_leaks(docs, benchmark, config)
        .select(col("row").alias(join_key))
        .distinct()
    )
    return docs.join(leak_keys, row_key() == col(join_key), "anti")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each occurrence of a benchmark ``item`` in a document ``row``, with its ``start`` token index.

    Each occurrence includes the item's ``coverage``, the ``consistency`` of its ``slots``
    (``kind``, ``old``, ``new``) and a ``reparameterised`` flag.
    """
    item_windows = materialize(_item_windows(benchmark, config))
    widths = [
        width for (width,) in item_windows.select(size("kinds")).distinct().collect()
    ] or [config.window]
    join_keys, n_keys = materialize_and_count(item_windows.select("key").distinct())
    if n_keys <= BROADCAST_WINDOWS:
        candidates = _document_windows(docs, sorted(widths), among=broadcast(join_keys))
    else:
        candidates = lookup_join(
            _document_windows(docs, sorted(widths)), join_keys, "key", "inner"
        )
    return _group_occurrences(
        pair_join(materialize(candidates.distinct()), item_windows, "key"), config
    )


def _build_templates(df: DataFrame, id_col: Column) -> DataFrame:
    """Tokenize each text into lowercase ``words`` and an aligned ``template`` with slot placeholders.

    ``cuts`` holds the segment boundaries, including both ends. A segment is a slot or a single non-slot word.
    """

    def normalize_token(token: Column, word: Column) -> Column:
        return (
            when(((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS), "<number>")
            .when(word.isin(UNITS), "<unit>")
            .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), "<name>")
            .otherwise(word)
        )

    def is_boundary(index: Column) -> Column:
        token = get("template", index)
        return ~(_is_slot(token) & (token == get("template", index - 1))).eqNullSafe(
            True
        )

    return (
        df.select(
            id_col, regexp_extract_all(text_or_empty(), lit(TOKEN), 0).alias("tokens")
        )
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", normalize_token))
        .withColumn("cuts", F.filter(sequence(lit(0), size("template")), is_boundary))
        .drop("tokens")
    )


def _is_slot(token: Column) -> Column:
    return token.startswith("<")


def _keys(templates: DataFrame, widths: Sequence[int], last: Column) -> DataFrame:
    """Explode texts into windows 0 to ``last``, emitting a word and a ``by_template`` join ``key`` for each width."""
    window_index = col("number")
    n_segments = size("cuts") - 1
    # Hash each token once up front, since it appears in many overlapping windows.
    hashes = {
        "word_hashes": transform("words", lambda word: xxhash64(word)),
        "part_hashes": transform(
            F.slice("cuts", 1, n_segments),
            lambda start: xxhash64(get("template", start)),
        ),
    }
    keys = [
        xxhash64(*[get(name, window_index + i) for i in range(width)])
        for name in hashes
        for width in widths
    ]
    return (
        templates.withColumns(hashes)
        .withColumn("number", explode(when(last >= 0, sequence(lit(0), last))))
        .select("*", posexplode(array(*keys)).alias("variant", "key"))
        .withColumn("by_template", col("variant") >= len(widths))
        .filter(~col("by_template") | (window_index < n_segments))
    )


def _with_window_words(windows: DataFrame, width: int) -> DataFrame:
    """Add each window's start index (``place``) and segment ``bounds``, and slice ``words`` to the window."""
    window_index = col("number")
    start = col("place")
    word_bounds = sequence(window_index, least(window_index + width, size("words")))
    bounds = when(
        col("by_template"), F.slice("cuts", window_index + 1, width + 1)
    ).otherwise(word_bounds)
    return (
        windows.withColumn("bounds", bounds)
        .withColumn("place", get("bounds", 0))
        .withColumn("words", F.slice("words", start + 1, array_max("bounds") - start))
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the windows of each benchmark item, with a word hash or template hash as the join ``key``.

    Windows that are mostly slots get no template key, because they would match any table of numbers.
    """
    item_key = struct("item_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "item"
    )
    width = config.window
    min_length = max(config.min_item_tokens, 1)
    n_segments = size("bounds") - 1
    items = _build_templates(
        benchmark.select("item_id", "text").distinct(), item_key
    ).withColumn("item_tokens", size("words"))
    is_complete = (n_segments == width) | (col("number") == 0)
    is_distinctive = (2 * size(F.filter("kinds", _is_slot)) <= n_segments) & (
        size("cuts") > min_length
    )
    windows = _keys(
        items.filter(size("words") >= min_length),
        [width],
        greatest(size("words") - width, lit(0)),
    )
    return (
        _with_window_words(windows, width)
        .withColumn(
            "kinds",
            transform(
                F.slice("bounds", 1, n_segments), lambda start: get("template", start)
            ),
        )
        .filter(~col("by_template") | is_complete & is_distinctive)
        .select("key", "item", "item_tokens", "kinds", "place", "bounds", "words")
        .withColumnsRenamed(
            {"place": "item_place", "bounds": "item_bounds", "words": "old"}
        )
    )


def _document_windows(
    docs: DataFrame, widths: Sequence[int], among: DataFrame | None = None
) -> DataFrame:
    """Return every document window once per candidate join ``key``, optionally filtered to the keys in ``among``."""
    windows = _keys(
        _build_templates(docs, row_key().alias("row")),
        widths,
        size("words") - min(widths),
    )
    filtered = windows if among is None else windows.join(among, "key", "semi")
    return _with_window_words(filtered, max(widths)).select(
        "key", "row", "place", "bounds", col("words").alias("new")
    )


def _align_tokens(matches: DataFrame) -> DataFrame:
    """Explode matched windows into one row per aligned item ``token``, with its ``slot`` if it has one.

    Equal-length segments are aligned word by word. Others are paired as whole values, minus a shared first word
    (as in "If Tom"). Such pairs are skipped at window edges, where they may have merged with a name next to the item.
    """
    segment_index = col("step")
    offset = col("offset")
    old = col("old")
    new = col("new")

    def slice_segment(words: Column, bounds_col: str) -> Column:
        window_start, start, end = (
            get(bounds_col, index) for index in (0, segment_index, segment_index + 1)
        )
        return F.slice(words, start - window_start + 1, end - start)

    same_length = size(old) == size(new)
    is_interior = segment_index.between(1, size("kinds") - 2)
    min_length = least(size(old), size(new))
    value_start = when((min_length > 1) & (get(old, 0) == get(new, 0)), 2).otherwise(1)

    def get_slot_value(side: str) -> Column:
        phrase = array_join(F.slice(side, value_start, size(side)), " ")
        return when(same_length, get(side, offset)).otherwise(phrase).alias(side)

    slot = struct("kind", get_slot_value("old"), get_slot_value("new"))
    return (
        matches.select("*", posexplode("kinds").alias("step", "kind"))
        .withColumns(
            {
                "old": slice_segment(old, "item_bounds"),
                "new": slice_segment(new, "bounds"),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), min_length - 1)))
        .withColumn("token", get("item_bounds", segment_index) + offset)
        .withColumn(
            "slot", when(_is_slot(col("kind")) & (same_length | is_interior), slot)
        )
    )


def _group_occurrences(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Group matched windows into occurrences and keep those that meet the coverage and consistency thresholds.

    Windows are grouped when they imply a similar start position for the item. This tolerates a few
    inserted or deleted words while separating two variants of the same question in one document.
    """
    window_spec = Window.partitionBy("row", "item").orderBy("origin")
    is_start = col("origin") - lag("origin").over(window_spec) >= least(
        "item_tokens", lit(config.window)
    )
    occurrences = (
        matches.withColumn("origin", col("place") - col("item_place"))
        .withColumn("is_next", is_start)
        .withColumn("occurrence", count_if("is_next").over(window_spec))
        .withColumn("verbatim", col("old") == F.slice("new", 1, size("old")))
        .transform(_align_tokens)
        .groupBy("row", "item", "occurrence", "item_tokens")
        .agg(
            F.min("place").alias("start"),
            size(collect_set("token")).alias("n_matched"),
            size(collect_set(when(col("verbatim"), col("token")))).alias("n_verbatim"),
            sort_array(collect_set("slot")).alias("slots"),
        )
    )
    n_distinct_values = least(
        *[size(array_distinct(f"slots.{side}")) for side in ("old", "new")]
    )
    consistency = coalesce(try_divide(n_distinct_values, size("slots")), lit(1.0))
    required_tokens = least(
        lit(config.min_tokens), config.min_share * col("item_tokens")
    )
    is_consistent_match = (col("n_matched") >= required_tokens) & (
        consistency >= config.min_consistency
    )
    return occurrences.filter(
        (col("n_verbatim") >= required_tokens) | is_consistent_match
    ).select(
        "row",
        "item",
        "start",
        (col("n_matched") / col("item_tokens")).alias("coverage"),
        consistency.alias("consistency"),
        exists("slots", lambda slot: slot["old"] != slot["new"]).alias(
            "reparameterised"
        ),
        "slots",
    )
