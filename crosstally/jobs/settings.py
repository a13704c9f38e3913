"""Save user-selected roles, formats, cleaning rules and units to the refinement configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull

from crosstally.jobs import JobResult
from crosstally.jobs.structure import CONFIG_TABLE
from crosstally.operators.configuration import (
    SETTING_KEY,
    validate_settings,
    build_settings_updates,
    get_effective_settings,
)
from crosstally.sources.scratch import materialize
from crosstally.sources.warehouse import Warehouse


def save_settings(
    submitted: DataFrame,
    load_id: str,
    config: DataFrame,
    log: DataFrame,
    cleaning_rules: DataFrame,
    warehouse: Warehouse,
    table: str = CONFIG_TABLE,
) -> JobResult:
    """Upsert a batch of submitted settings into the configuration table, which is seeded from ``config``.

    Each column keeps its latest accepted setting and counts accepted settings in ``n_saved``. Rejected ones
    go to ``quarantine_<table>`` with their ``reason``. The write is atomic and covers only the affected
    columns' settings. Replaying a ``load_id`` is idempotent.
    """
    existing = warehouse.read(table) if warehouse.exists(table) else None
    if existing is None or "n_saved" not in existing.columns:
        seed = get_effective_settings(config if existing is None else existing)
        warehouse.publish(
            table,
            (
                seed
                if "n_saved" in seed.columns
                else seed.withColumn("n_saved", expr("0L"))
            ),
        )

    validated = materialize(validate_settings(submitted, log, cleaning_rules))
    warehouse.append(
        f"quarantine_{table}", validated.filter(isnotnull("reason")), load_id
    )
    accepted = validated.filter(isnull("reason")).drop("reason")
    n_rows = warehouse.upsert_once(
        table,
        load_id,
        SETTING_KEY,
        lambda current: build_settings_updates(current, accepted),
    )
    return JobResult(table, n_rows)
