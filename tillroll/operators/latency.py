"""Ingestion latency, consumer stalls and late-arriving payments."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import (
    HOUR,
    MINUTE,
    duration_to_micros,
    micros_between,
    period_number,
    shift_timestamp,
    utc_date,
)
from tillroll.operators.enrich import filter_with_event_time, with_event_time
from tillroll.operators.percentiles import daily_percentiles
from tillroll.session import stage

PERCENTS = (50, 95, 99)
CLOCK_TOLERANCE = 5 * MINUTE

LATE = "LATE"
AHEAD = "AHEAD"
NO_TIME = "NO_TIME"


def ingest_latency(landed: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from event time to processing time per landing day."""
    delays = stage(
        filter_with_event_time(landed).select(
            utc_date("processing_timestamp").alias("landing_date"),
            micros_between("event_time", "processing_timestamp").alias("delay"),
        )
    )
    totals = delays.groupBy("landing_date").agg(
        F.count("*").alias("row_count"),
        F.max("delay").alias("max_micros"),
        F.count_if(F.col("delay") > duration_to_micros(HOUR)).alias("over_hour_rows"),
        F.count_if(F.col("delay") < 0).alias("clock_ahead_rows"),
    )
    pivot_aggs = {
        f"p{percent}_micros": F.max(F.when(F.col("percent") == percent, F.col("value")))
        for percent in PERCENTS
    }
    percentiles = (
        daily_percentiles(delays, "landing_date", "delay", PERCENTS)
        .groupBy("landing_date")
        .agg(*[expr.alias(name) for name, expr in pivot_aggs.items()])
    )
    return totals.join(percentiles, "landing_date").select(
        "landing_date",
        "row_count",
        *pivot_aggs,
        "max_micros",
        "over_hour_rows",
        "clock_ahead_rows",
    )


def consumer_stalls(landed: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Find ingestion gaps longer than ``max_gap`` during which payments were still being made.

    ``backlog_rows`` counts the payments made in a gap that had waited longer than ``max_gap`` when
    it ended, however long they then took to land. A gap with no backlog, such as a night without
    traffic, is not a stall.
    """
    # A gap this long cannot fit within one period, so only the periods need sorting, not the rows.
    periods = landed.groupBy(period_number("processing_timestamp", max_gap)).agg(
        F.min("processing_timestamp").alias("resumed_at"),
        F.max("processing_timestamp").alias("last_landing"),
    )
    stopped_at = (
        F.lag("last_landing").over(Window.orderBy("resumed_at")).alias("stopped_at")
    )
    cutoff = shift_timestamp("resumed_at", -max_gap)
    gaps = periods.select(stopped_at, "resumed_at").filter(F.col("stopped_at") < cutoff)
    # Gaps do not overlap, so the broadcast side has at most one row per period.
    gap_periods = F.sequence(
        period_number("stopped_at", max_gap), period_number(cutoff, max_gap)
    )
    gaps_by_period = F.broadcast(gaps.withColumn("period", F.explode(gap_periods)))
    payments = filter_with_event_time(landed).withColumn(
        "period", period_number("event_time", max_gap)
    )
    backlog = payments.join(gaps_by_period, "period").filter(
        (F.col("event_time") > F.col("stopped_at"))
        & (F.col("event_time") < cutoff)
        & (F.col("processing_timestamp") >= F.col("resumed_at"))
    )
    return backlog.groupBy("stopped_at", "resumed_at").agg(
        F.count("*").alias("backlog_rows")
    )


def with_timeliness(
    decoded: DataFrame,
    late_after: timedelta = HOUR,
    tolerance: timedelta = CLOCK_TOLERANCE,
) -> DataFrame:
    """Add ``delay_micros`` (event time to broker time) and a ``verdict`` that is null if on time.

    Each message is classified independently, so the result does not depend on read order.
    """
    delay = micros_between("event_time", "broker_timestamp")
    timeliness = (
        F.when(delay.isNull(), NO_TIME)
        .when(delay > duration_to_micros(late_after), LATE)
        .when(delay < -duration_to_micros(tolerance), AHEAD)
    )
    return with_event_time(decoded).withColumns(
        {"delay_micros": delay, "verdict": timeliness}
    )
