"""Record linkage for rows that a plain equi-join would miss or duplicate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    right,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from crosstally.operators.compare import compare
from crosstally.operators.joins import lookup_join, pair_join, plain_join, union_all
from crosstally.operators.ordering import add_group_row_number
from crosstally.operators.sizing import repartition_for_parallelism
from crosstally.plans.analysis import Comparison
from crosstally.sources.scratch import materialize

# Keys are masked in segments of this length, so the rest of a long key is hashed only once per segment.
_SEGMENT_LENGTH = 64
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def link_by_cascade(
    records: DataFrame,
    targets: DataFrame,
    record_id: str,
    target_id: str,
    rules: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Link each record to one target using the first rule that matches.

    A rule is a (record key, target key) pair; null keys never match. The result has ``matched_by``,
    the smallest candidate id and ``n_candidates``. Targets are first aggregated to one row per key,
    so duplicate keys never cause join fan-out.
    """
    keyed = records.select(
        record_id,
        *[record_key.alias(f"_key_{name}") for name, (record_key, _) in rules.items()],
    )
    linked = keyed
    for name, (_, target_key) in rules.items():
        link = struct(
            lit(name).alias("matched_by"),
            F.min(target_id).alias(target_id),
            count("*").alias("n_candidates"),
        )
        target_lookup = targets.groupBy(target_key.alias(f"_key_{name}")).agg(
            link.alias(f"_link_{name}")
        )
        linked = lookup_join(
            linked, target_lookup, f"_key_{name}", keys_like=keyed
        ).drop(f"_key_{name}")
    first_link = coalesce(*[f"_link_{name}" for name in rules])
    return linked.select(
        record_id,
        coalesce(first_link["matched_by"], lit("none")).alias("matched_by"),
        first_link[target_id].alias(target_id),
        coalesce(first_link["n_candidates"], lit(0)).alias("n_candidates"),
    )


def compare_one_to_one(
    df_a: DataFrame,
    df_b: DataFrame,
    comparison: Comparison,
    order_a: Sequence[str],
    order_b: Sequence[str],
) -> DataFrame:
    """Compare the n-th A row of each key with its n-th B row, so that no row is used twice.

    Both orderings are ascending with nulls last and must have no ties. Rows with a null key are excluded.
    The result has ``key`` and ``occurrence`` in place of the two key columns.
    """

    def add_occurrence_key(
        df: DataFrame, key: str, order_by: Sequence[str], required_cols: Sequence[str]
    ) -> DataFrame:
        rows = df.select(*dict.fromkeys([*required_cols, *order_by])).filter(
            isnotnull(key)
        )
        rows = add_group_row_number(
            rows, [key], [asc_nulls_last(name) for name in order_by], "occurrence"
        )
        return rows.withColumn("_slot", struct(col(key).alias("key"), "occurrence"))

    comparison.check(df_a.columns, df_b.columns)
    result = compare(
        add_occurrence_key(df_a, comparison.key_a, order_a, comparison.columns_a),
        add_occurrence_key(df_b, comparison.key_b, order_b, comparison.columns_b),
        replace(comparison, key_a="_slot", key_b="_slot"),
        join=plain_join,
    )
    join_key = coalesce("key_a", "key_b")
    return result.select(
        join_key["key"].alias("key"), join_key["occurrence"].alias("occurrence"), "*"
    ).drop("key_a", "key_b")


def find_duplicate_rows(
    df: DataFrame, content_cols: Sequence[Column], arrival: Sequence[str]
) -> DataFrame:
    """Find rows that duplicate an earlier row on ``content_cols``, using null-safe equality.

    ``arrival`` orders the rows and must uniquely identify them. The result has the arrival columns, those
    of the first occurrence in the struct ``original``, and ``n_copies``. Each duplicate is joined only to its
    original, so the cost is linear in the group size. The content is read once, and only its SHA-256
    fingerprint is stored and shuffled.
    """
    content = struct(
        *[
            value.alias(f"part_{position}")
            for position, value in enumerate(content_cols)
        ]
    )
    fingerprints = materialize(
        df.select(
            unhex(sha2(to_json(content, _MICROSECOND_TIMESTAMP_OPTIONS), 256)).alias(
                "_entry"
            ),
            *arrival,
        )
    )
    duplicate_groups = materialize(
        fingerprints.groupBy("_entry")
        .agg(F.min(struct(*arrival)).alias("original"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    duplicates = lookup_join(fingerprints, duplicate_groups, "_entry", "inner")
    return duplicates.filter(struct(*arrival) != col("original")).drop("_entry")


def build_masked_key_hashes(keys: DataFrame, length: Column) -> DataFrame:
    """Return one ``mask`` per ``key_id`` and position in a key of ``length``: a hash of the text before and after it.

    A single edit leaves the surrounding prefix and suffix unchanged. Two keys therefore share a mask
    only if they differ at that position alone, regardless of their length.
    """
    key, start, offset, segment = map(col, ("key", "start", "offset", "inside"))
    width = least(length - start, lit(_SEGMENT_LENGTH))
    context_hash = xxhash64(
        length, start, left(key, start), right(key, length - start - width)
    )
    masked_hash = xxhash64(
        "around",
        offset,
        left(segment, offset),
        right(segment, col("width") - offset - 1),
    )
    return (
        keys.withColumn(
            "start", explode(sequence(lit(0), length - 1, lit(_SEGMENT_LENGTH)))
        )
        .withColumns({"around": context_hash, "width": width})
        .withColumn("inside", key.substr(start + 1, width + F.length(key) - length))
        .withColumn("offset", explode(sequence(lit(0), col("width") - 1)))
        .select("key_id", masked_hash.alias("mask"))
    )


def find_fuzzy_key_matches(used: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``key`` in ``used`` that is missing from ``known``, find all known keys at edit distance 1.

    The result has ``used_key``, ``known_key``, ``n_uses`` and the used key's ``n_candidates``. Candidates
    come from an equi-join on masked hashes, which finds every match with few false positives.
    Only key ids, not the keys themselves, are shuffled with the hashes.
    """
    keys = materialize(
        union_all(
            [
                used.select("key", lit(1).alias("use")),
                known.select("key", lit(1).alias("entry")),
            ]
        )
        .groupBy("key")
        .agg(count("use").alias("n_uses"), (count("entry") > 0).alias("is_known"))
        .withColumn("key_id", monotonically_increasing_id())
    ).filter(col("key") != "")
    known_keys = keys.filter("is_known")
    unmatched_keys = keys.filter(~col("is_known"))
    length = F.length("key")
    candidate_lengths = explode(sequence(greatest(length - 1, lit(1)), length + 1))
    unmatched_hashes = build_masked_key_hashes(
        unmatched_keys.withColumn("length", candidate_lengths), col("length")
    ).toDF("used_id", "mask")
    known_hashes = build_masked_key_hashes(
        repartition_for_parallelism(known_keys), length
    ).toDF("known_id", "mask")
    # Hint a sort-merge join: Spark's size estimates ignore the explode and could lead it to broadcast a side.
    return (
        pair_join(unmatched_hashes.hint("merge"), known_hashes, "mask")
        .join(
            known_keys.select("key_id", "key").toDF("known_id", "known_key"), "known_id"
        )
        .join(
            unmatched_keys.select("key_id", "key", "n_uses").toDF(
                "used_id", "used_key", "n_uses"
            ),
            "used_id",
        )
        .filter(levenshtein("used_key", "known_key", 1) == 1)
        .select("used_id", "used_key", "known_key", "n_uses")
        .distinct()
        .withColumn("n_candidates", count("*").over(Window.partitionBy("used_id")))
        .drop("used_id")
    )
