"""Derive current table metadata and schema history from database catalog snapshots.

A catalog has one row per column per snapshot: ``table_schema``, ``table_name``, ``table_type``, ``read_at``,
``column_name``, ``ordinal_position`` and ``sample_value``. A *snapshot* is the set of rows for one table
with the same ``read_at``. The catalog may contain duplicate rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from crosstally.functions.methods import fuzzy_levenshtein
from crosstally.functions.names import identifier_verdict, is_identifier
from crosstally.functions.text import trimmed
from crosstally.operators.joins import lookup_join, pair_join
from crosstally.operators.ordering import add_group_row_number
from crosstally.sources.scratch import materialize

TABLE_KEY = ["table_schema", "table_name"]
BASE_TABLE = "BASE TABLE"
# System schemas: information_schema, and "pg" followed by at least one character.
_SYSTEM_SCHEMA_PATTERN = r"(?s)information_schema|pg.+"


def is_system_schema(name: str) -> bool:
    """Return whether ``name`` is a database system schema."""
    return re.fullmatch(_SYSTEM_SCHEMA_PATTERN, name) is not None


def upsert_snapshot(catalog: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Deduplicate the catalog and upsert a snapshot, replacing rows with the same table and ``read_at``."""
    snapshot_keys = snapshot.select(*TABLE_KEY, "read_at").distinct()
    return (
        lookup_join(catalog, snapshot_keys, snapshot_keys.columns, "anti")
        .distinct()
        .select(*catalog.columns)
        .unionByName(snapshot)
    )


def get_latest_snapshots(catalog: DataFrame) -> DataFrame:
    """Return the distinct rows of each table's latest snapshot."""
    latest = catalog.groupBy(*TABLE_KEY).agg(F.max("read_at").alias("read_at"))
    return lookup_join(catalog, latest, [*TABLE_KEY, "read_at"], "semi").distinct()


def get_selectable_tables(catalog: DataFrame) -> DataFrame:
    """Return the non-system base tables that have valid schema and table names, with their usable columns.

    ``n_hidden`` counts the columns whose names are not valid identifiers.
    """
    schema = col("table_schema")
    column_name = trimmed("column_name")
    is_system = schema.rlike(rf"\A(?:{_SYSTEM_SCHEMA_PATTERN})\z")
    is_selectable = (
        is_identifier(trimmed(schema))
        & is_identifier(trimmed("table_name"))
        & ~is_system
    )
    valid_column = when(
        is_identifier(column_name),
        struct("ordinal_position", column_name.alias("name")),
    )
    return (
        get_latest_snapshots(catalog.drop("sample_value").filter(is_selectable))
        .groupBy(*TABLE_KEY, "read_at")
        .agg(
            sort_array(collect_list(valid_column))["name"].alias("column_names"),
            count_if(valid_column.isNull()).alias("n_hidden"),
            bool_or(col("table_type") == BASE_TABLE).alias("_is_base"),
        )
        .filter("_is_base")
        .drop("_is_base")
    )


def validate_names(catalog: DataFrame) -> DataFrame:
    """Return each schema, table and column name with its validation result and the number of tables using it."""
    columns_by_kind = {
        "schema": "table_schema",
        "table": "table_name",
        "column": "column_name",
    }
    return (
        catalog.select(*TABLE_KEY, "column_name")
        .distinct()
        .unpivot(
            TABLE_KEY,
            [col(column).alias(kind) for kind, column in columns_by_kind.items()],
            "name_kind",
            "stored_name",
        )
        .groupBy("name_kind", "stored_name")
        .agg(count_distinct(*TABLE_KEY).alias("n_tables"))
        .select(
            "name_kind",
            "stored_name",
            identifier_verdict("stored_name").alias("verdict"),
            "n_tables",
        )
    )


def detect_column_changes(catalog: DataFrame) -> DataFrame:
    """Return the columns that were added, removed or moved between consecutive snapshots of a table.

    ``read_at`` comes from the later snapshot; ``old_position`` or ``new_position`` is null where the column
    is absent. Each row is exploded into its own snapshot and the next, then compared in an aggregation.
    This avoids holding the full history of a table with many snapshots in one window partition.
    """
    snapshots = materialize(
        add_group_row_number(
            catalog.select(*TABLE_KEY, "read_at").distinct(),
            TABLE_KEY,
            ["read_at"],
            "step",
        )
    )
    columns = catalog.select(*TABLE_KEY, "read_at", "column_name", "ordinal_position")
    position = col("ordinal_position")
    step_offset = col("ahead")
    changes = materialize(
        lookup_join(columns, snapshots, [*TABLE_KEY, "read_at"], "inner")
        .withColumn("ahead", explode(array(lit(0), lit(1))))
        .groupBy(*TABLE_KEY, (col("step") + step_offset).alias("step"), "column_name")
        .agg(
            F.min(when(step_offset == 1, position)).alias("old_position"),
            F.min(when(step_offset == 0, position)).alias("new_position"),
        )
        .filter(
            (col("step") > 1) & ~col("old_position").eqNullSafe(col("new_position"))
        )
    )
    return lookup_join(changes, snapshots, [*TABLE_KEY, "step"], "inner").drop("step")


def detect_schema_drift(catalog: DataFrame) -> DataFrame:
    """Report when each column with a valid identifier was ``added``, ``deprecated``, ``revived`` or ``moved``."""
    column_key = [*TABLE_KEY, "column_name"]
    changes = materialize(
        detect_column_changes(catalog).filter(is_identifier("column_name"))
    )
    first_seen = catalog.groupBy(*column_key).agg(F.min("read_at").alias("debut"))
    drift_kind = (
        when(isnull("new_position"), "deprecated")
        .when(isnotnull("old_position"), "moved")
        .when(col("debut") == col("read_at"), "added")
        .otherwise("revived")
    )
    return lookup_join(changes, first_seen, column_key, "inner").select(
        *TABLE_KEY,
        "read_at",
        "column_name",
        drift_kind.alias("drift_kind"),
        "old_position",
        "new_position",
    )


def find_rename_candidates(catalog: DataFrame, min_similarity: float) -> DataFrame:
    """Match each removed column to the most similar name added in the same snapshot, if it meets ``min_similarity``.

    Names are compared only within one table snapshot, and only if their lengths allow a match.
    The best match is aggregated as pairs are generated, so pairs are never shuffled or materialized.
    """
    snapshot_key = [*TABLE_KEY, "read_at"]
    changes = materialize(detect_column_changes(catalog))

    def select_columns_only_in(side: str, other_side: str) -> DataFrame:
        name = col("column_name")
        return changes.filter(isnull(f"{other_side}_position")).select(
            *snapshot_key,
            name.alias(f"{side}_name"),
            lower(name).alias(f"{side}_lowered"),
            f"{side}_position",
        )

    old = col("old_lowered")
    new = col("new_lowered")
    length_diff = F.abs(length(old) - length(new))
    max_length = greatest(length(old), length(new), lit(1))
    similarity = fuzzy_levenshtein(old, new)
    same_position = (col("old_position") == col("new_position")).alias("same_position")
    best_match = F.min(
        struct(
            (-similarity).alias("rank"),
            "new_name",
            similarity.alias("similarity"),
            same_position,
        )
    )
    return (
        pair_join(
            select_columns_only_in("old", "new"),
            select_columns_only_in("new", "old"),
            snapshot_key,
        )
        .filter(1 - length_diff / max_length >= min_similarity)
        .groupBy(*snapshot_key, "old_name")
        .agg(best_match.alias("best"))
        .select(
            *snapshot_key,
            "old_name",
            "best.new_name",
            "best.similarity",
            "best.same_position",
        )
        .filter(col("similarity") >= min_similarity)
    )
