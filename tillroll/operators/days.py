"""Helpers for DataFrames with one row per date, whose size is bounded by the date range."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.predicates import is_one_of


def collect_dates(daily: DataFrame) -> list[str | None]:
    """Collect a daily DataFrame's ``ds`` values as ISO strings, with None for the undated batch."""
    return [row.ds for row in daily.select(F.col("ds").cast("string")).collect()]


def filter_by_dates(df: DataFrame, dates: list[date | str | None]) -> DataFrame:
    """Filter by batch date. Unlike a join, this is pushed down to the scan and needs no shuffle."""
    return df.filter(is_one_of("ds", dates))


def with_daily_totals(daily: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each day's totals, defaulting to 0. The null-safe join also matches the undated batch."""
    total_columns = [name for name in totals.columns if name != "ds"]
    renamed = totals.withColumnRenamed("ds", "totals_ds")
    joined = daily.join(renamed, F.col("ds").eqNullSafe(F.col("totals_ds")), "left")
    return joined.drop("totals_ds").fillna(0, total_columns)


def date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date, with range frames in calendar days."""
    return Window.orderBy(F.unix_date("ds"))


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Add a row of zeros for every date that is missing between the first and the last."""
    fill_until = F.coalesce(F.date_sub(F.lead("ds").over(date_window()), 1), "ds")
    exploded = daily.withColumn("until", fill_until).withColumn(
        "day", F.explode(F.sequence(F.unix_date("ds"), F.unix_date("until")))
    )
    is_original_date = F.col("day") == F.unix_date("ds")
    measures = [name for name in daily.columns if name != "ds"]
    return exploded.select(
        F.date_from_unix_date("day").alias("ds"),
        *[
            F.when(is_original_date, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )
