"""Hourly transaction volume forecast, used as a baseline for volume alerts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import floor_div
from tillroll.functions.times import HOUR, duration_to_micros, period_number
from tillroll.operators.enrich import filter_with_event_time

HOURS_PER_WEEK = 168


def forecast_week(
    transactions: DataFrame, start_date: date, training_weeks: int = 12
) -> DataFrame:
    """Return hourly forecast and actual counts for the week beginning on ``start_date``.

    The forecast is a linear trend times a weekday factor times the hour's share of daily volume.
    The trend and weekday factors use medians, so they are robust to promotions and outages. Only
    rows delivered before ``start_date`` are used for training.
    """
    start_hour = (start_date - date(1970, 1, 1)) // HOUR
    hourly_counts = _hourly_counts(transactions, start_date, start_hour, training_weeks)

    # One row per hour for a fixed number of weeks, so these windows stay small.
    global_window = Window.partitionBy()
    day = floor_div(F.col("hour"), 24)
    week = floor_div(F.col("hour"), HOURS_PER_WEEK)
    week_midpoint = week * 7 + 3
    slope = F.coalesce(
        F.regr_slope("typical_day", week_midpoint).over(global_window), F.lit(0.0)
    )
    intercept = F.avg(F.col("typical_day") - F.col("slope") * week_midpoint).over(
        global_window
    )
    weekday_factor = F.median(F.try_divide("day_total", "trend")).over(
        Window.partitionBy(F.pmod(day, F.lit(7)))
    )
    hour_share = F.try_divide(
        F.sum("known_count").over(Window.partitionBy(F.pmod("hour", F.lit(24)))),
        F.sum("known_count").over(global_window),
    )
    fitted = (
        hourly_counts.withColumn(
            "day_total", F.sum("known_count").over(Window.partitionBy(day))
        )
        .withColumn("typical_day", F.median("day_total").over(Window.partitionBy(week)))
        .withColumn("slope", slope)
        .withColumn("trend", F.greatest(intercept + F.col("slope") * day, F.lit(0.0)))
        .withColumn("forecast", F.col("trend") * weekday_factor * hour_share)
    )
    return fitted.filter(F.col("hour") >= 0).select(
        F.timestamp_micros(
            (F.col("hour") + start_hour) * duration_to_micros(HOUR)
        ).alias("hour_start"),
        "actual_count",
        F.coalesce("forecast", F.lit(0.0)).alias("forecast_count"),
    )


def _hourly_counts(
    transactions: DataFrame, start_date: date, start_hour: int, training_weeks: int
) -> DataFrame:
    """Return zero-filled counts per ``hour``, indexed from the start of the forecast.

    ``known_count`` is populated only for training hours.
    """
    counts = (
        filter_with_event_time(transactions)
        .groupBy((period_number("event_time", HOUR) - start_hour).alias("hour"))
        .agg(
            F.count("*").alias("actual_count"),
            F.count_if(F.col("ds") < start_date).alias("known_count"),
        )
    )
    hour_spine = transactions.sparkSession.range(
        -training_weeks * HOURS_PER_WEEK, HOURS_PER_WEEK, numPartitions=1
    ).toDF("hour")
    filled = hour_spine.join(counts, "hour", "left").fillna(0)
    return filled.withColumn(
        "known_count", F.when(F.col("hour") < 0, F.col("known_count"))
    )
