"""Reconcile a stream against a static table or another stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crosstally.errors import Refused
from crosstally.functions.methods import decimal_literal
from crosstally.functions.text import exact_column
from crosstally.operators.compare import JOIN_KEY, compare, prepare_side_a
from crosstally.operators.joins import pair_join, union_all
from crosstally.plans.analysis import Analysis
from crosstally.sources.scratch import materialize
from crosstally.sources.warehouse import Warehouse
from crosstally.streaming.batches import start_foreach_batch
from crosstally.streaming.stored import (
    StaticJoinSide,
    cluster_by_column,
    prune_by_batch_keys,
    prune_by_batch_ranges,
)


def compare_stream_to_static(
    analysis: Analysis,
    static_a: DataFrame,
    stream_b: DataFrame,
    warehouse: Warehouse,
    finish: Callable[[DataFrame], DataFrame] = lambda result: result,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Compare each streaming B row with the static side A and append the output to the result table.

    A ``right`` comparison also keeps unmatched B rows. ``finish`` transforms the result before it is written.
    Side A is read once each time the query starts.
    """
    if analysis.comparison.how not in ("inner", "right"):
        raise Refused(
            "bad_option",
            "While B rows keep arriving, no A row is known to stay without a partner.",
        )
    analysis.comparison.check(static_a.columns, stream_b.columns)
    static_side = StaticJoinSide(
        prepare_side_a(static_a, stream_b, analysis.comparison), JOIN_KEY
    )

    def join_static_side(a: DataFrame, b: DataFrame, key: str, how: str) -> DataFrame:
        return static_side.join(b, how)

    def process_batch(batch: DataFrame, label: str) -> None:
        warehouse.append(
            analysis.result_table,
            finish(compare(static_a, batch, analysis.comparison, join_static_side)),
            label,
        )

    return start_foreach_batch(
        stream_b, process_batch, warehouse, analysis.result_table, trigger_interval
    )


@dataclass(frozen=True)
class TimeMatch:
    """Time condition of a stream-stream join: the two event times differ by at most ``margin``."""

    time_a: str
    time_b: str
    margin: timedelta


def compare_streams(
    analysis: Analysis,
    a: DataFrame,
    b: DataFrame,
    match: TimeMatch,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Match two streams on key and event time, in any arrival order, and append the pairs to the result table.

    Rows are buffered in two tables sorted by event time, so late data is never dropped. Each batch is
    joined with the buffered rows near its time range. Hot keys are detected per batch on both sides,
    so the skew may change at any time.
    """
    comparison = analysis.comparison
    table = analysis.result_table
    if comparison.how != "inner":
        raise Refused(
            "bad_option",
            "Two feeds can be compared only on the rows that find a partner.",
        )
    comparison.check(a.columns, b.columns)
    timed_comparison = replace(
        comparison,
        keep_a=[*comparison.keep_a, "_at_a"],
        keep_b=[*comparison.keep_b, "_at_b"],
    )
    buffer_a = f"{table}_waiting_a"
    buffer_b = f"{table}_waiting_b"
    margin_micros = match.margin // timedelta(microseconds=1)

    def compare_rows(df_a: DataFrame, df_b: DataFrame, arriving: str) -> DataFrame:
        sides = df_a.withColumnRenamed("_at", "_at_a"), df_b.withColumnRenamed(
            "_at", "_at_b"
        )
        return compare(
            *sides, timed_comparison, partial(_interval_join, margin_micros, arriving)
        ).drop("_at_a", "_at_b")

    def process_batch(batch: DataFrame, label: str) -> None:
        # Write order matters: B rows, then matched pairs, then A rows. This emits each pair exactly once,
        # no matter where a run is interrupted.
        materialized_batch = materialize(batch)
        new_a, new_b = (
            materialized_batch.filter(isnotnull(side)).select(f"{side}.*")
            for side in "ab"
        )
        warehouse.append(buffer_b, cluster_by_column(new_b, "_at"), label)
        if not warehouse.has(table, label):
            results = [
                compare_rows(
                    new_a,
                    prune_by_batch_ranges(
                        warehouse.read(buffer_b), new_a, "_at", margin_micros
                    ),
                    "a",
                )
            ]
            if warehouse.exists(buffer_a):
                results.append(
                    compare_rows(
                        prune_by_batch_ranges(
                            warehouse.read(buffer_a), new_b, "_at", margin_micros
                        ),
                        new_b,
                        "b",
                    )
                )
            warehouse.append(table, union_all(results), label)
        warehouse.append(buffer_a, cluster_by_column(new_a, "_at"), label)

    streams = _pack_timestamped_rows(
        a, comparison.columns_a, match.time_a
    ), _pack_timestamped_rows(b, comparison.columns_b, match.time_b)
    return start_foreach_batch(
        union_all(stream.toDF(side) for stream, side in zip(streams, "ab")),
        process_batch,
        warehouse,
        table,
        trigger_interval,
    )


def _pack_timestamped_rows(
    stream: DataFrame, columns: list[str], time_column: str
) -> DataFrame:
    """Pack each row with a non-null time into a struct. ``_at`` is epoch microseconds, independent of time zone."""
    since_epoch = exact_column(time_column).cast("timestamp_ntz") - lit(
        "1970-01-01"
    ).cast("timestamp_ntz")
    micros = (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")
    return stream.filter(exact_column(time_column).isNotNull()).select(
        struct(*map(exact_column, columns), micros.alias("_at"))
    )


def _interval_join(
    reach: int, arriving: str, a: DataFrame, b: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on key and time bucket to avoid pairing each row with its key's entire history.

    A bucket is twice as wide as the margin ``reach``, so an A row probes two buckets and a B row falls in one.
    """
    time_a, time_b = col("_at_a"), col("_at_b")

    def to_time_bucket(micros: Column) -> Column:
        return floor(micros / max(2 * reach, 1))

    a, b = (
        (a, prune_by_batch_keys(b, a, key))
        if arriving == "a"
        else (prune_by_batch_keys(a, b, key), b)
    )
    a = a.withColumn(
        "_slot",
        explode(
            sequence(to_time_bucket(time_a - reach), to_time_bucket(time_a + reach))
        ),
    )
    return pair_join(
        a, b.withColumn("_slot", to_time_bucket(time_b)), [key, "_slot"], how
    ).filter(F.abs(time_a - time_b) <= reach)


def count_daily_mismatches(
    table: str,
    plan: DataFrame,
    arriving: DataFrame,
    tolerance: Decimal,
    late_after: timedelta,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of total, unmatched, mispriced and late rows per ``day``.

    ``plan`` has ``key`` and ``price``; streaming rows also have ``happened_at`` and ``received_at``.
    A row is mispriced if it differs from any planned price for its key by more than ``tolerance``, so
    checking the minimum and maximum is enough. Counts are stored in the table rather than in streaming
    state, so late data is never dropped.
    """
    price_ranges = materialize(
        plan.groupBy("key").agg(struct(F.min("price"), F.max("price")).alias("planned"))
    )
    min_price, max_price = (
        col("planned")[name] for name in price_ranges.schema["planned"].dataType.names
    )
    static_side = StaticJoinSide(price_ranges, "key")
    metric_conditions = {
        "n_records": lit(True),
        "n_unmatched": isnull("planned"),
        "n_mispriced": greatest(col("price") - min_price, max_price - col("price"))
        > decimal_literal(tolerance),
        "n_late": col("received_at") - col("happened_at") > lit(late_after),
    }

    def merge_counts(batch: DataFrame) -> DataFrame:
        counts = static_side.join(batch, "right").select(
            col("happened_at").cast("date").alias("day"),
            *[
                when(condition, 1).otherwise(0).cast("bigint").alias(name)
                for name, condition in metric_conditions.items()
            ],
        )
        if warehouse.exists(table):
            counts = warehouse.read(table).unionByName(counts)
        return counts.groupBy("day").agg(
            *[F.sum(name).alias(name) for name in metric_conditions]
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        if not warehouse.has(table, label):
            warehouse.publish(table, merge_counts(batch), label)

    return start_foreach_batch(
        arriving.filter(isnotnull("happened_at")),
        process_batch,
        warehouse,
        table,
        trigger_interval,
    )
