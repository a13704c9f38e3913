"""Validate submitted job requests and derive table lineage from them.

A request has a ``job_kind`` and a JSON ``payload`` of string fields.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from crosstally.functions.names import is_identifier
from crosstally.functions.strict_json import parse_json_object, json_string
from crosstally.functions.text import split_items, trimmed
from crosstally.operators.graphs import compute_downstream_levels, find_shortest_paths
from crosstally.operators.joins import lookup_join
from crosstally.operators.sizing import repartition_for_parallelism
from crosstally.plans.analysis import LEGACY_FIELDS
from crosstally.sources.scratch import materialize

# Payload fields that must be valid identifiers, by job kind.
REQUIRED_FIELDS = {
    "compare": (
        "schemaName",
        "tableA",
        "tableB",
        "joinKeyA",
        "joinKeyB",
        "targetTable",
    ),
    "refine": ("schemaName", "sourceTable"),
    "worktable": ("schemaName", "sourceTable", "targetTable"),
}
ALIGNED_LIST_FIELDS = ("columnsA", "columnsB", "calculationMethods")


def _extract_payload_fields(
    requests_df: DataFrame, field_names: list[str]
) -> DataFrame:
    """Add ``is_object`` and one trimmed, non-null column for each of the given payload fields."""
    field_aliases = {
        name: [name, *filter(None, [LEGACY_FIELDS.get(name)])] for name in field_names
    }
    schema = ", ".join(
        f"{alias} variant" for aliases in field_aliases.values() for alias in aliases
    )
    document = col("_document")
    fields = {
        name: trimmed(
            coalesce(*[json_string(document[alias]) for alias in aliases], lit(""))
        )
        for name, aliases in field_aliases.items()
    }
    return (
        repartition_for_parallelism(requests_df)
        .withColumn("_document", parse_json_object(col("payload"), schema))
        .withColumns({"is_object": document.isNotNull(), **fields})
        .drop("_document")
    )


def validate_requests(requests_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each request and, if accepted, ``schema_name``, ``source_tables`` and ``target_table``.

    A request is rejected as malformed, unknown_kind, bad_identifier or count_mismatch, or as
    not_configured if it would refine a table for which ``config_df`` retains no columns.
    """
    kind = col("job_kind")
    identifiers_valid = coalesce(
        *[
            when(kind == name, reduce(and_, map(is_identifier, fields)))
            for name, fields in REQUIRED_FIELDS.items()
        ]
    )
    lengths = [array_size(split_items(name)) for name in ALIGNED_LIST_FIELDS]
    rejection_reason = (
        when(~col("is_object"), "malformed")
        .when(identifiers_valid.isNull(), "unknown_kind")
        .when(~identifiers_valid, "bad_identifier")
        .when(
            (kind == "compare") & (least(*lengths) < greatest(*lengths, lit(1))),
            "count_mismatch",
        )
    )
    detail_cols = {
        "schema_name": col("schemaName"),
        "source_tables": when(kind == "compare", array("tableA", "tableB")).otherwise(
            array("sourceTable")
        ),
        "target_table": when(kind != "refine", col("targetTable")),
    }
    fields = sorted(
        {
            *ALIGNED_LIST_FIELDS,
            *(name for names in REQUIRED_FIELDS.values() for name in names),
        }
    )
    parsed_df = materialize(
        _extract_payload_fields(requests_df, fields).select(
            *requests_df.columns,
            rejection_reason.alias("fault"),
            when(kind == "refine", col("sourceTable")).alias("tabla"),
            *[value.alias(name) for name, value in detail_cols.items()],
        )
    )
    configured_df = config_df.filter("guardar").select("tabla", "guardar").distinct()
    # Join only the valid refine requests to the config, and materialize so the join runs once.
    needs_config = isnull("fault") & isnotnull("tabla")
    config_error = when(isnull("guardar"), "not_configured")
    checked_df = materialize(
        lookup_join(parsed_df.filter(needs_config), configured_df, "tabla")
        .withColumn("fault", config_error)
        .drop("guardar")
    )
    return (
        parsed_df.filter(~needs_config)
        .unionByName(checked_df)
        .withColumn("status", coalesce("fault", lit("accepted")))
        .select(
            *requests_df.columns,
            "status",
            *[when(is_accepted(), col(name)).alias(name) for name in detail_cols],
        )
    )


def is_accepted() -> Column:
    """Return a predicate that is true for requests that passed validation."""
    return col("status") == "accepted"


def _build_lineage_edges(
    jobs_df: DataFrame, input_tables: Column, target_col: str
) -> DataFrame:
    """Return the ``source`` to ``target`` table edges within each schema, with their latest ``submitted_at``."""

    def build_node(table_col: str) -> Column:
        return struct(col("schema_name").alias("schema"), col(table_col).alias("table"))

    has_target = (col("schema_name") != "") & (col(target_col) != "")
    return materialize(
        jobs_df.withColumn("input", explode(when(has_target, input_tables)))
        .filter(col("input") != "")
        .groupBy(
            build_node("input").alias("source"), build_node(target_col).alias("target")
        )
        .agg(F.max("submitted_at").alias("submitted_at"))
    )


def build_lineage(requests_df: DataFrame) -> DataFrame:
    """Return the direct and transitive upstream tables of each target table, within its schema.

    ``hops`` is the length of the shortest path; ``is_origin`` marks tables with no upstream of their own.
    """
    input_fields = ["tableA", "tableB", "sourceTable"]
    jobs_df = _extract_payload_fields(
        requests_df.select("submitted_at", "payload"),
        ["schemaName", "targetTable", *input_fields],
    )
    edges_df = _build_lineage_edges(
        jobs_df.withColumnRenamed("schemaName", "schema_name"),
        array(*input_fields),
        "targetTable",
    )
    targets_df = edges_df.select(
        col("target").alias("source"), lit(True).alias("is_fed")
    ).distinct()
    return lookup_join(find_shortest_paths(edges_df), targets_df, "source").select(
        col("target.schema").alias("schema_name"),
        col("target.table").alias("target_table"),
        col("source.table").alias("upstream_table"),
        "hops",
        isnull("is_fed").alias("is_origin"),
    )


def find_stale_tables(requests_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Find the tables that need a rebuild because an input was rebuilt after them or is itself stale.

    Only accepted requests count as builds. ``has_newer_input`` marks the first case. Ascending
    ``rebuild_step`` gives a topological order, with every table after its inputs. The step is null for
    tables in or downstream of a multi-table cycle, where no valid order exists.
    """
    edges_df = _build_lineage_edges(
        validate_requests(requests_df, config_df).filter(is_accepted()),
        col("source_tables"),
        "target_table",
    )
    build_times_df = materialize(
        edges_df.groupBy("target").agg(F.max("submitted_at").alias("built_at"))
    )
    tables_df = materialize(
        lookup_join(edges_df, build_times_df.toDF("source", "input_built_at"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            F.max("submitted_at").alias("built_at"),
            (F.max("input_built_at") > F.max("submitted_at"))
            .eqNullSafe(True)
            .alias("has_newer_input"),
        )
    )
    return (
        tables_df.join(
            compute_downstream_levels(edges_df, tables_df.filter("has_newer_input")),
            "node",
        )
        .select("node.*", "built_at", "has_newer_input", "step")
        .withColumnsRenamed(
            {"schema": "schema_name", "table": "target_table", "step": "rebuild_step"}
        )
    )
