"""Convert tables of editor drafts into comparison specifications.

Implements the rules of ``crosstally.plans.pairs`` as column expressions. A draft's lists are stored in
its row, so column pairing and method assignment require no shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_size,
    array_union,
    call_function,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    format_string,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nullif,
    struct,
    transform,
    try_element_at,
    when,
)

from crosstally.functions import operands
from crosstally.functions.methods import (
    DEFAULT_METHOD,
    FALLBACK_METHOD,
    METHODS,
    fuzzy_levenshtein,
)
from crosstally.functions.names import (
    RESULT_PREFIX,
    WORK_PREFIX,
    camel_name,
    tokenize_name,
    pair_label,
)
from crosstally.functions.strict_json import (
    is_json,
    parse_json_array,
    json_number,
    json_string,
    starts_with_bracket,
)
from crosstally.functions.text import clean_items, empty_array_if_null, trimmed
from crosstally.operators.catalog import TABLE_KEY
from crosstally.operators.configuration import SETTING_KEY, get_effective_settings
from crosstally.operators.joins import lookup_join
from crosstally.operators.sizing import repartition_for_parallelism
from crosstally.plans.pairs import FALLBACK_SOURCE, GLOBAL_SOURCE, USER_SOURCE
from crosstally.plans.refinement import FLAG, FORMATS, LIST, NUMBER
from crosstally.sources.scratch import materialize

_NAME_LISTS = ("keys_a", "keys_b", "columns_a", "columns_b")

_FORMAT_BY_READER = {
    operands.as_number: NUMBER,
    operands.as_flag: FLAG,
    operands.as_set: LIST,
}
_REQUIRED_FORMATS = {
    name: _FORMAT_BY_READER.get(method.reader) for name, method in METHODS.items()
}


def _pair_struct(index: Column, column_a: Column, column_b: Column) -> Column:
    return struct(
        index.alias("pair_index"),
        column_a.alias("column_a"),
        column_b.alias("column_b"),
    )


def _with_clean_lists(drafts: DataFrame) -> DataFrame:
    return repartition_for_parallelism(drafts).withColumns(
        {name: empty_array_if_null(clean_items(name)) for name in _NAME_LISTS}
    )


def _with_pairs(drafts: DataFrame) -> DataFrame:
    """Clean the name lists and add the column pairs: ``by_position``, ``by_map`` and the selected ``pairs``."""

    def filter_complete_pairs(pairs: Column) -> Column:
        return F.filter(
            pairs, lambda pair: (pair["column_a"] != "") & (pair["column_b"] != "")
        )

    by_position = transform(
        "columns_a",
        lambda name, index: _pair_struct(index, name, get("columns_b", index)),
    )
    by_map = transform(
        "column_mapping",
        lambda entry, index: _pair_struct(
            index, trimmed(entry["column_a"]), trimmed(entry["column_b"])
        ),
    )
    is_manual = array_size("by_map") > 0
    return (
        _with_clean_lists(drafts)
        .withColumns(
            {
                "by_position": filter_complete_pairs(by_position),
                "by_map": filter_complete_pairs(by_map),
            }
        )
        .withColumns(
            {
                "pairing_mode": when(is_manual, "manual").otherwise("auto"),
                "pairs": when(is_manual, col("by_map")).otherwise(col("by_position")),
            }
        )
    )


def build_specifications(drafts: DataFrame) -> DataFrame:
    """Return each draft's status and, if it is ``ok``, its join keys and two aligned column lists."""

    def is_either_side_empty(prefix: str) -> Column:
        return least(array_size(f"{prefix}_a"), array_size(f"{prefix}_b")) == 0

    status = (
        when(coalesce(trimmed("schema_name"), lit("")) == "", "no_schema")
        .when(is_either_side_empty("keys"), "no_key")
        .when(is_either_side_empty("columns"), "no_columns")
        .when(array_size(tokenize_name("analysis_name")) > 0, "ok")
        .otherwise("bad_name")
    )
    fields = {
        "llave_cruce_a": get("keys_a", 0),
        "llave_cruce_b": get("keys_b", 0),
        "pairing_mode": col("pairing_mode"),
        "columnas_a": array_join("pairs.column_a", ","),
        "columnas_b": array_join("pairs.column_b", ","),
    }
    spec_columns = [
        when(col("status") == "ok", value).alias(name) for name, value in fields.items()
    ]
    return (
        _with_pairs(drafts)
        .withColumn("status", status)
        .select("draft_id", "status", *spec_columns)
    )


def build_method_plan(drafts: DataFrame) -> DataFrame:
    """Return one row per draft and column pair, with its pairing mode, label, method and method source."""
    assignments = F.filter(
        "pair_methods", lambda entry: trimmed(entry["pair_label"]) == col("pair_label")
    )
    assigned_method = nullif(try_element_at(assignments, lit(-1))["method_id"], lit(""))
    is_global = coalesce("assignment_mode", lit("global")) == "global"
    method = when(is_global, coalesce("global_method", lit(DEFAULT_METHOD))).otherwise(
        coalesce("assigned", lit(FALLBACK_METHOD))
    )
    source = (
        when(is_global, GLOBAL_SOURCE)
        .when(isnotnull("assigned"), USER_SOURCE)
        .otherwise(FALLBACK_SOURCE)
    )
    return (
        _with_pairs(drafts)
        .select("*", inline("pairs"))
        .withColumn("pair_label", pair_label("column_a", "column_b"))
        .withColumn("assigned", assigned_method)
        .select(
            *(
                "draft_id",
                "pairing_mode",
                "pair_index",
                "column_a",
                "column_b",
                "pair_label",
            ),
            method.alias("method_id"),
            source.alias("method_source"),
        )
    )


def assign_method_configs(drafts: DataFrame) -> DataFrame:
    """Assign the methods and options in ``method_configs`` to the positional pairs; extra pairs reuse the last method."""
    configs = col("method_configs")
    json_array = when(
        starts_with_bracket(configs, "{") & is_json(configs),
        concat(lit("["), configs, lit("]")),
    )
    json_array = coalesce(json_array, configs)
    entries = parse_json_array(col("listed"), "string")

    def parse_method(entry: Column, index: Column) -> Column:
        # Parse each value with its own schema, so that other fields in the entry cannot invalidate it.
        def parse_option(name: str) -> Column:
            return from_json(entry, f"options struct<{name}: variant>")["options"][name]

        # As text, a string containing JSON looks like an object. A JSON path into the full array distinguishes them.
        is_object = call_function(
            "get_json_object", "listed", format_string("$[%d].method_id", index)
        ).isNotNull()
        return struct(
            when(
                is_object,
                json_string(from_json(entry, "method_id variant")["method_id"]),
            ).alias("method_id"),
            json_number(parse_option("tolerance")).alias("option_tolerance"),
            json_number(parse_option("seconds")).alias("option_seconds"),
            json_string(parse_option("op")).alias("option_op"),
        )

    methods = F.filter(
        transform(entries, parse_method), lambda method: method["method_id"] != ""
    )
    n_methods = array_size("methods")
    return (
        _with_pairs(drafts)
        .withColumn("listed", json_array)
        .withColumn("methods", methods)
        .select("draft_id", "methods", inline(when(n_methods > 0, col("by_position"))))
        .withColumn("method", get("methods", least("pair_index", n_methods - 1)))
        .select("draft_id", "pair_index", "column_a", "column_b", "method.*")
    )


def match_columns_by_name(drafts: DataFrame, min_similarity: float) -> DataFrame:
    """Match each A column of a draft to its most similarly named B column, if the score reaches ``min_similarity``."""
    similarities = transform(
        "lowered_b", lambda name: fuzzy_levenshtein(col("lowered_a"), name)
    )
    best_score = array_max("similarities")
    is_match = best_score >= min_similarity
    return (
        _with_pairs(drafts)
        .withColumn("lowered_b", transform("columns_b", lambda name: lower(name)))
        .withColumn("column_a", explode(array_distinct("columns_a")))
        .withColumn("lowered_a", lower("column_a"))
        .withColumn("similarities", similarities)
        .select(
            "draft_id",
            "column_a",
            when(
                is_match,
                get(
                    "columns_b",
                    array_position("similarities", best_score).cast("int") - 1,
                ),
            ).alias("column_b"),
            when(is_match, best_score).alias("similarity"),
        )
    )


def derive_target_tables(drafts: DataFrame) -> DataFrame:
    """Derive each draft's target table names and count the drafts in its schema that share them, ignoring case."""
    name = col("name")
    named_drafts = materialize(
        drafts.withColumn("name", camel_name("analysis_name")).select(
            "draft_id",
            name,
            when(name.isNotNull(), struct("schema_name", lower(name))).alias("place"),
        )
    )
    name_counts = named_drafts.groupBy("place").agg(count("*").alias("n_sharing"))
    return lookup_join(named_drafts, name_counts, "place").select(
        "draft_id",
        concat(lit(RESULT_PREFIX), name).alias("result_table"),
        concat(lit(WORK_PREFIX), name).alias("work_table"),
        "n_sharing",
    )


def explode_draft_sides(drafts: DataFrame) -> DataFrame:
    """Return one row per draft and ``side``, with its table (named as in the catalog), ``keys`` and ``columns``."""

    def build_side_struct(side: str) -> Column:
        return struct(
            lit(side.upper()).alias("side"),
            trimmed("schema_name").alias("table_schema"),
            trimmed(f"tabla_{side}").alias("table_name"),
            col(f"keys_{side}").alias("keys"),
            col(f"columns_{side}").alias("columns"),
        )

    return _with_clean_lists(drafts).select(
        "draft_id", inline(array(*map(build_side_struct, "ab")))
    )


def find_incompatible_methods(drafts: DataFrame, config: DataFrame) -> DataFrame:
    """Find pair sides whose method requires numbers, flags or lists, but whose column has another configured format.

    Such a pair would run without errors but produce misleading results.
    """
    required_formats = create_map(
        *map(lit, chain.from_iterable(_REQUIRED_FORMATS.items()))
    )
    sides = [col("column_a").alias("A"), col("column_b").alias("B")]
    used_columns = materialize(
        build_method_plan(drafts)
        .unpivot(["draft_id", "pair_index", "method_id"], sides, "side", "propiedad")
        .join(
            explode_draft_sides(drafts).select(
                "draft_id", "side", col("table_name").alias("tabla")
            ),
            ["draft_id", "side"],
        )
    )
    formats = get_effective_settings(
        config.select(
            "config_id", *SETTING_KEY, col("formato_entrada").alias("configured_format")
        )
    )
    return (
        lookup_join(
            used_columns,
            formats.filter(col("configured_format").isin(*FORMATS)),
            SETTING_KEY,
            "inner",
        )
        .withColumn("needed_format", try_element_at(required_formats, "method_id"))
        .filter(col("needed_format") != col("configured_format"))
        .select(
            "draft_id",
            "pair_index",
            "side",
            *SETTING_KEY,
            "method_id",
            "needed_format",
            "configured_format",
        )
    )


def find_missing_columns(drafts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find columns used by drafts that are missing from the latest catalog snapshot of their table.

    ``problem`` is unknown_table, dropped (with ``last_seen``) or never_seen.
    """
    used_columns = (
        explode_draft_sides(drafts)
        .withColumn("column_name", explode(array_union("keys", "columns")))
        .withColumn("in_keys", array_contains("keys", col("column_name")))
    )
    columns = catalog.groupBy(*TABLE_KEY, "column_name").agg(
        F.max("read_at").alias("last_seen")
    )
    tables = catalog.groupBy(*TABLE_KEY).agg(F.max("read_at").alias("last_read"))
    joined = lookup_join(
        lookup_join(used_columns, tables, TABLE_KEY),
        columns,
        [*TABLE_KEY, "column_name"],
        keys_like=used_columns,
    )
    problem = (
        when(isnull("last_read"), "unknown_table")
        .when(isnull("last_seen"), "never_seen")
        .when(col("last_seen") < col("last_read"), "dropped")
    )
    return joined.select(
        "draft_id",
        "side",
        "column_name",
        problem.alias("problem"),
        "last_seen",
        "in_keys",
    ).filter(isnotnull("problem"))
