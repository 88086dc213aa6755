"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.predicates import has_amount
from tillroll.operators.days import date_window

# 2^15 registers: at most 32 KiB per sketch, with a standard error of about 0.6 percent.
SKETCH_PRECISION = 15

# A quantile's rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user ids per date."""
    sketch = F.hll_sketch_agg(F.col("user_id").cast("long"), SKETCH_PRECISION)
    return transactions.groupBy("ds").agg(sketch.alias("users"))


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct users from the daily sketches."""

    def estimate_distinct_users(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(window))

    return sketches.select(
        "ds",
        F.hll_sketch_estimate("users").alias("daily_users"),
        estimate_distinct_users(date_window().rangeBetween(-6, 0)).alias(
            "weekly_users"
        ),
        estimate_distinct_users(date_window()).alias("to_date_users"),
    )


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 80, 95, 99)
) -> DataFrame:
    """Estimate amount quantiles per date, plus an overall row with a null ``ds``."""
    # An all-null row preserves the overall row when there are no amounts, without affecting aggregates.
    null_row = transactions.sparkSession.range(1, numPartitions=1).select()
    amounts = transactions.filter(has_amount()).unionByName(
        null_row, allowMissingColumns=True
    )
    quantiles = F.percentile_approx(
        "montant", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    aggregations = [
        F.count("montant").alias("amount_count"),
        *[quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)],
    ]
    rolled_up = amounts.rollup("ds").agg(
        *aggregations, F.grouping("ds").alias("overall")
    )
    return rolled_up.filter(F.col("ds").isNotNull() | (F.col("overall") == 1)).drop(
        "overall"
    )


def keep_frequent(counts: DataFrame, key: str, capacity: int) -> DataFrame:
    """Reduce per-key ``count`` rows to a Misra-Gries summary of at most ``capacity`` + 1 rows.

    Summaries can be merged with new counts and reduced again in any order (Agarwal et al.,
    "Mergeable Summaries", 2012). Counts are never overestimated, and are underestimated by at most
    1 / (``capacity`` + 1) of the total count.
    """
    top_counts = counts.orderBy(F.desc("count"), key).limit(capacity + 1)
    global_window = Window.partitionBy()
    decrement = F.when(
        F.count("*").over(global_window) > capacity, F.min("count").over(global_window)
    ).otherwise(0)
    return top_counts.withColumn("count", F.col("count") - decrement)
