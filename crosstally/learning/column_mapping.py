"""Learn from users' earlier drafts to propose the join key, column pairs and methods for two tables.

A column's features are its name, its *stem* (the first token: ``peso`` in ``pesoTotal``) and its *shape*
(the inferred format of its samples). Each matching strategy, such as "same stem", yields at most one
candidate per column through an equi-join. The model learns how often users accepted such candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from crosstally.functions.methods import FALLBACK_METHOD, METHODS
from crosstally.functions.names import is_identifier, tokenize_name
from crosstally.learning.shapes import count_value_formats
from crosstally.operators.catalog import TABLE_KEY, get_latest_snapshots
from crosstally.operators.drafts import explode_draft_sides, build_method_plan
from crosstally.operators.joins import lookup_join, pair_join, union_all
from crosstally.plans.pairs import USER_SOURCE
from crosstally.plans.refinement import FORMATS
from crosstally.sources.scratch import materialize

# Smoothing term added to the number of trials, so that a single hit does not yield 100% confidence.
PRIOR_TRIALS = 1
# A column has few samples, so its stem's format distribution acts as a prior worth this many samples.
MIN_STEM_VOTES = 2
# Candidates with at least this many equally good matches share one confidence bucket.
MANY_CANDIDATES_THRESHOLD = 5


def propose_mappings(drafts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Propose mappings for every draft whose tables are in the catalog, learning from the choices in all drafts.

    A new draft needs only its two tables; if it has selected columns, pairs are restricted to those.
    Each draft gets one row with ``role`` key, and one with role pair for each A column that has a plausible
    match. ``confidence`` is how often users made such a choice.
    """
    name = col("column_name")
    selected = col("columns")
    draft_columns = materialize(
        pair_join(
            explode_draft_sides(drafts),
            materialize(_get_column_features(catalog)),
            TABLE_KEY,
        ).select(
            *("draft_id", "side", "column_name", "ordinal_position", "stem", "shape"),
            ((array_size(selected) == 0) | array_contains(selected, name)).alias(
                "in_scope"
            ),
            (get("keys", 0) == name).alias("is_key"),
        )
    )
    choices = materialize(build_method_plan(drafts))
    return union_all(
        [
            _propose_pairs(draft_columns.filter("in_scope"), choices),
            _propose_join_keys(draft_columns),
        ]
    )


def _stem(name: str) -> Column:
    return get(tokenize_name(name), 0)


def _hit_rate(hit: Column) -> Column:
    """Return the smoothed fraction of non-null values that are true."""
    return count_if(hit) / (count(hit) + PRIOR_TRIALS)


def _get_column_features(catalog: DataFrame) -> DataFrame:
    """Return the position, stem and shape of the validly named columns in each table's latest snapshot."""
    latest = F.max("read_at").alias("read_at"), max_by(
        "ordinal_position", "read_at"
    ).alias("ordinal_position")
    counts = count_value_formats(
        catalog, [*TABLE_KEY, "column_name"], "sample_value", *latest
    )
    profiles = materialize(counts.withColumn("stem", _stem("column_name")))
    n_samples = sum(map(F.sum, FORMATS))
    priors = profiles.groupBy("stem").agg(
        *[try_divide(F.sum(name), n_samples).alias(f"_{name}") for name in FORMATS]
    )
    votes = [
        struct(col(name) + MIN_STEM_VOTES * col(f"_{name}"), lit(name).alias("shape"))
        for name in FORMATS
    ]
    current = get_latest_snapshots(profiles).filter(is_identifier("column_name"))
    return lookup_join(current, priors, "stem", keys_like=profiles).select(
        *TABLE_KEY,
        "column_name",
        "ordinal_position",
        "stem",
        greatest(*votes)["shape"].alias("shape"),
    )


def _propose_pairs(draft_columns: DataFrame, choices: DataFrame) -> DataFrame:
    """Return each A column's highest-confidence candidate, with the most common method for its stem."""
    match_keys = posexplode(array("shape", "stem", lower("column_name"))).alias(
        "way", "trait"
    )
    side_a, side_b = (
        draft_columns.filter(col("side") == side).select("*", match_keys)
        for side in "AB"
    )
    first_matches = side_b.groupBy("draft_id", "way", "trait").agg(
        F.min(struct("ordinal_position", "column_name"))["column_name"].alias(
            "column_b"
        ),
        least(count("*"), lit(MANY_CANDIDATES_THRESHOLD)).alias("rivals"),
    )
    manual_pairs = choices.filter(col("pairing_mode") == "manual")
    labels = manual_pairs.groupBy("draft_id", "column_a").agg(
        max_by("column_b", "pair_index").alias("chosen")
    )
    candidates = materialize(
        side_a.withColumnRenamed("column_name", "column_a")
        .join(first_matches, ["draft_id", "way", "trait"])
        .join(labels, ["draft_id", "column_a"], "left")
    )
    # Small enough to broadcast: at most MANY_CANDIDATES_THRESHOLD rows for each of the three strategies.
    rates = candidates.groupBy("way", "rivals").agg(
        _hit_rate(col("column_b") == col("chosen")).alias("confidence")
    )
    best = (
        candidates.join(broadcast(rates), ["way", "rivals"])
        .groupBy("draft_id", "column_a", "stem")
        .agg(F.max(struct("confidence", "way", "column_b")).alias("best"))
    )
    method = coalesce("method_id", lit(FALLBACK_METHOD)).alias("method_id")
    return lookup_join(
        best, _most_common_methods(choices), "stem", keys_like=candidates
    ).select(
        "draft_id",
        lit("pair").alias("role"),
        "column_a",
        "best.column_b",
        method,
        "best.confidence",
    )


def _most_common_methods(choices: DataFrame) -> DataFrame:
    """Return the method that users most often assigned to the A columns of each stem."""
    assigned = choices.filter(
        (col("method_source") == USER_SOURCE) & col("method_id").isin(*METHODS)
    )
    counts = (
        assigned.select(_stem("column_a").alias("stem"), "method_id")
        .groupBy("stem", "method_id")
        .count()
    )
    return counts.groupBy("stem").agg(
        F.max(struct("count", "method_id"))["method_id"].alias("method_id")
    )


def _propose_join_keys(draft_columns: DataFrame) -> DataFrame:
    """For each side, return the column whose name was most often chosen as the join key when available."""
    rates = draft_columns.groupBy("column_name").agg(
        _hit_rate(col("is_key")).alias("rate")
    )
    ranking = struct("rate", -col("ordinal_position"), "column_name")
    return (
        lookup_join(draft_columns, rates, "column_name", "inner")
        .groupBy("draft_id")
        .agg(*[F.max(when(col("side") == side, ranking)).alias(side) for side in "AB"])
        .dropna()
        .select(
            "draft_id",
            lit("key").alias("role"),
            col("A.column_name").alias("column_a"),
            col("B.column_name").alias("column_b"),
            (col("A.rate") * col("B.rate")).alias("confidence"),
        )
    )
