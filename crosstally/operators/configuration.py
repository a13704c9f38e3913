"""Apply defaults to, validate and update the refiner's configuration table.

The table may contain several rows for the same column; the row with the highest ``config_id`` is the
effective setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from crosstally.functions.names import is_identifier
from crosstally.functions.text import names_where, valid_regex_or_null
from crosstally.operators.joins import lookup_join, union_all
from crosstally.operators.ordering import get_latest_rows
from crosstally.plans.refinement import FORMATS, KEY_ROLE, ATTRIBUTE_ROLE, TEXT
from crosstally.sources.scratch import materialize

SETTING_KEY = ["tabla", "propiedad"]

# Default column setting, used until a user overrides it.
DEFAULT_SETTING = {
    "rol": ATTRIBUTE_ROLE,
    "orden_llave": 0,
    "formato_entrada": TEXT,
    "unidad_esperada": "",
    "parametro": "",
    "guardar": True,
}


def get_effective_settings(config: DataFrame) -> DataFrame:
    """Return the latest configuration row for each table and column."""
    return get_latest_rows(
        config.dropna(subset=SETTING_KEY), SETTING_KEY, ["config_id"]
    )


def nullify_invalid_patterns(cleaning_rules: DataFrame) -> DataFrame:
    """Replace cleaning rule patterns that do not compile with null."""
    return cleaning_rules.withColumn(
        "patron", when(valid_regex_or_null("patron").isNotNull(), col("patron"))
    )


def _logged_columns(column_log: DataFrame) -> DataFrame:
    return column_log.select(
        "tabla", col("columna_origen").alias("propiedad"), "vigente"
    )


def count_enabled_columns(config: DataFrame, column_log: DataFrame) -> DataFrame:
    """Count the enabled configuration rows for each known table. The refiner needs at least one to run."""
    return (
        union_all([config.select("tabla", "guardar"), column_log.select("tabla")])
        .filter(isnotnull("tabla"))
        .groupBy("tabla")
        .agg(count_if("guardar").alias("configured_count"))
        .withColumn("may_run", col("configured_count") > 0)
    )


def with_default_settings(config: DataFrame, column_log: DataFrame) -> DataFrame:
    """Return the effective settings, adding a default flagged ``is_new`` for each unconfigured active column.

    Defaults have no ``config_id``, so any existing or future user-defined row takes precedence.
    The result is itself a configuration table, and the merge is idempotent.
    """
    defaults = _logged_columns(column_log).filter("vigente").drop("vigente")
    defaults = defaults.withColumns(
        {
            name: lit(value)
            for name, value in {**DEFAULT_SETTING, "is_new": True}.items()
        }
    )
    stored = (
        config
        if "is_new" in config.columns
        else config.withColumn("is_new", lit(False))
    )
    candidates = union_all([stored.withColumn("_stored", lit(True)), defaults]).dropna(
        subset=SETTING_KEY
    )
    return get_latest_rows(candidates, SETTING_KEY, ["_stored", "config_id"]).select(
        *stored.columns
    )


def validate_settings(
    submitted: DataFrame, column_log: DataFrame, cleaning_rules: DataFrame
) -> DataFrame:
    """Add the first rejection ``reason`` to each submitted setting, or null if valid. Strings are compared exactly.

    The reasons are bad_identifier, deprecated_column, unknown_format and unknown_rule. Columns missing
    from the log are accepted, and roles are not validated.
    """
    deprecated = _logged_columns(column_log).filter(~col("vigente")).distinct()
    rules = cleaning_rules.select(
        col("regla").alias("regla_limpieza"), lit(True).alias("_rule_exists")
    ).distinct()
    enriched = lookup_join(
        lookup_join(submitted, deprecated, SETTING_KEY),
        rules,
        "regla_limpieza",
        keys_like=submitted,
    )
    reason = (
        when(
            ~(is_identifier("tabla") & is_identifier("propiedad")).eqNullSafe(True),
            "bad_identifier",
        )
        .when(~col("vigente"), "deprecated_column")
        .when(~col("formato_entrada").isin(*FORMATS).eqNullSafe(True), "unknown_format")
        .when((col("regla_limpieza") != "") & isnull("_rule_exists"), "unknown_rule")
    )
    return enriched.select(*submitted.columns, reason.alias("reason"))


def build_settings_updates(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the latest setting and cumulative ``n_saved`` for each column with an accepted submission."""
    affected = stored.join(
        accepted.select(*SETTING_KEY).distinct(), SETTING_KEY, "semi"
    )
    candidates = union_all(
        [affected, accepted.withColumns({"n_saved": lit(1), "is_new": lit(False)})]
    )
    return get_latest_rows(
        candidates, SETTING_KEY, ["config_id"], {"n_saved": F.sum("n_saved")}
    ).select(*stored.columns)


def audit_settings(
    config: DataFrame, column_log: DataFrame, cleaning_rules: DataFrame
) -> DataFrame:
    """Report problems that would break refinement, with one row per enabled setting and ``finding``."""
    key_position = when(col("rol") == KEY_ROLE, struct("tabla", "orden_llave"))
    enabled = materialize(
        get_effective_settings(config)
        .filter("guardar")
        .withColumn("_key_place", key_position)
    )
    position_counts = (
        enabled.filter(isnotnull("_key_place"))
        .groupBy("_key_place")
        .agg(count("*").alias("_claims"))
    )
    rules = cleaning_rules.select(
        col("regla").alias("regla_limpieza"), lit(True).alias("_rule_exists")
    )

    enriched = enabled.join(
        _logged_columns(column_log).withColumn("_logged", lit(True)),
        SETTING_KEY,
        "left",
    )
    enriched = lookup_join(enriched, rules, "regla_limpieza", keys_like=enabled)
    enriched = lookup_join(enriched, position_counts, "_key_place", keys_like=enabled)
    findings = {
        "unknown_column": isnull("_logged"),
        "deprecated_column": ~col("vigente"),
        "unknown_rule": (col("regla_limpieza") != "") & isnull("_rule_exists"),
        "unknown_format": isnull("formato_entrada")
        | ~col("formato_entrada").isin(*FORMATS),
        "key_order_clash": col("_claims") > 1,
    }
    return enriched.select(
        "config_id", explode(names_where(findings)).alias("finding"), *SETTING_KEY
    )
