"""Velocity checks: detect bursts of payment attempts per user."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.predicates import is_failed
from tillroll.functions.times import MINUTE, duration_to_micros
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.enrich import filter_with_event_time
from tillroll.operators.skew import HOT_KEY_MIN_ROWS, is_busy, time_slice
from tillroll.schema import FIELDS


def payment_velocity(
    transactions: DataFrame,
    span: timedelta = 10 * MINUTE,
    min_attempts: int = 5,
    busy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return each user and event time with at least ``min_attempts`` attempts in the trailing ``span``.

    Duplicate records count as one attempt. Hot keys are split into time slices of length ``span``,
    and each slice includes a copy of the previous one to cover the window's lookback.
    """
    attempts = filter_with_user_id(transactions)
    is_hot_key = is_busy(attempts, ["user_id"], busy_rows)
    euros, millionths = money.split(F.col("montant"))
    per_timestamp = (
        filter_with_event_time(attempts.select(*FIELDS).distinct())
        .groupBy("user_id", "event_time")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_failed()).alias("failed_rows"),
            F.sum(euros).alias("euros"),
            F.sum(millionths).alias("millionths"),
        )
    )
    slice_offsets = F.when(is_hot_key, F.lit([0, 1])).otherwise(F.lit([0]))
    sliced = per_timestamp.withColumn("shift", F.explode(slice_offsets)).withColumns(
        {
            "slice": time_slice(is_hot_key, "event_time", span) + F.col("shift"),
            "instant": F.unix_micros("event_time"),
        }
    )
    slice_window = Window.partitionBy("user_id", "slice").orderBy("instant")
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_span_window = slice_window.rangeBetween(
        Window.unboundedPreceding, -duration_to_micros(span) - 1
    )

    def rolling_sum(column: str) -> Column:
        # Subtract cumulative sums: Spark computes them incrementally, but recomputes a sliding frame per row.
        return F.sum(column).over(cumulative_window) - F.coalesce(
            F.sum(column).over(before_span_window), F.lit(0)
        )

    rolling_totals = sliced.withColumns(
        {
            name: rolling_sum(name)
            for name in ("rows", "failed_rows", "euros", "millionths")
        }
    )
    return rolling_totals.filter(
        (F.col("shift") == 0) & (F.col("rows") >= min_attempts)
    ).select(
        "user_id",
        "event_time",
        F.col("rows").alias("attempts"),
        F.col("failed_rows").alias("failed"),
        money.combine_amount_parts(F.col("euros"), F.col("millionths"))
        .cast("double")
        .alias("amount_total"),
    )
