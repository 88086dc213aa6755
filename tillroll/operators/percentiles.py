"""Exact order statistics computed without moving a group's rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import trunc_div
from tillroll.session import checkpoint

BINS_PER_DOUBLING = 64
MAX_BINS = 65_536


def daily_percentiles(
    df: DataFrame,
    date_column: str,
    column: str,
    percents: Sequence[int],
    max_cells: int = MAX_BINS,
) -> DataFrame:
    """Return the exact nearest-rank percentile ``value`` for each day and ``percent``.

    ``column`` must hold integers. The first pass counts them in log-scale bins and finds the bin
    containing the target rank. Each later pass splits only that bin, into at most ``max_cells``
    bins, until it holds one value. Two or three passes are typical, and only counts are shuffled.
    """
    value = F.col(column)
    bin_aggs = [
        F.count("*").alias("rows"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    log_bin = F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * BINS_PER_DOUBLING)
    daily_count = F.sum("rows").over(Window.partitionBy(date_column, "percent"))
    bins = (
        df.groupBy(date_column, log_bin)
        .agg(*bin_aggs)
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("rank", trunc_div(daily_count * F.col("percent") + 99, 100))
    )
    width = F.when(F.col("rows") <= max_cells, 1).otherwise(
        trunc_div(F.col("high") - F.col("low"), max_cells) + 1
    )
    while True:
        # One row per calendar day and percent, which is small enough to broadcast.
        target_bins = checkpoint(
            _find_rank_bins(bins, date_column).withColumn("width", width)
        )
        bins = (
            df.join(F.broadcast(target_bins), date_column)
            .filter(value.between(F.col("low"), F.col("high")))
            .groupBy(
                date_column,
                "percent",
                "rank",
                trunc_div(value - F.col("low"), F.col("width")),
            )
            .agg(*bin_aggs)
        )
        if target_bins.filter(F.col("width") > 1).isEmpty():
            return _find_rank_bins(bins, date_column).select(
                date_column, "percent", F.col("low").alias("value")
            )


def _find_rank_bins(bins: DataFrame, date_column: str) -> DataFrame:
    """Return the bin containing each target rank, with the rank made relative to the bin start."""
    offset = F.sum("rows").over(
        Window.partitionBy(date_column, "percent").orderBy("low")
    ) - F.col("rows")
    ranked = bins.select(
        date_column,
        "percent",
        (F.col("rank") - offset).alias("rank"),
        "rows",
        "low",
        "high",
    )
    return ranked.filter(F.col("rank").between(1, F.col("rows")))


def with_twice_median(
    histogram: DataFrame, key: str, value: Column, output_column: str
) -> DataFrame:
    """Add the sum of each key's two middle values to a histogram whose counts are in ``rows``.

    The sum is twice the median and, unlike the median itself, is always an integer.
    """
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy(value)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "last_rank": F.sum("rows").over(running_window),
            "group_rows": F.sum("rows").over(full_window),
        }
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("last_rank") >= rank, value)).over(key_window)

    group_size = F.col("group_rows")
    twice_median = value_at(trunc_div(group_size + 1, 2)) + value_at(
        trunc_div(group_size, 2) + 1
    )
    return ranked.withColumn(output_column, twice_median).drop("last_rank")
