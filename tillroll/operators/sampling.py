"""Deterministic stratified sampling for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.enrich import flag_high_value

STRATUM_KEYS = ["ds", "is_high_value"]


def stratified_sample(
    transactions: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per date and high-value flag, with sampling weights.

    Each row gets an exponentially distributed sort key derived from its content and the seed, and
    the rows with the smallest keys are selected. Duplicates get independent keys, so every row in
    a stratum has the same probability. The sample does not depend on row order or partitioning.
    """
    columns = transactions.columns
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    content_hash = F.xxhash64(
        F.lit(seed), *columns, *[F.isnull(name) for name in columns]
    )
    hashed = flag_high_value(transactions).withColumn("content", content_hash)
    candidates = (
        hashed.groupBy(*STRATUM_KEYS, "content")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(sample_size)))),
        )
        .select(*STRATUM_KEYS, "content", _exponential_order_statistic().alias("wait"))
    )
    # Spark pushes the rank limit down into each task before shuffling by stratum.
    rank = F.row_number().over(
        Window.partitionBy(STRATUM_KEYS).orderBy("wait", "content")
    )
    sampled_hashes = candidates.withColumn("place", rank).filter(
        F.col("place") <= sample_size
    )

    # Only hashes have been shuffled so far. The broadcast has at most 2 * sample_size rows per date.
    sampled_rows = (
        hashed.join(F.broadcast(sampled_hashes), [*STRATUM_KEYS, "content"])
        .groupBy(*STRATUM_KEYS, "place")
        .agg(F.min(F.struct(*columns)).alias("row"))
    )
    stratum_sizes = hashed.groupBy(STRATUM_KEYS).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return sampled_rows.join(stratum_sizes, STRATUM_KEYS).select(
        "row.*", "is_high_value", "stratum_rows", weight.alias("weight")
    )


def _exponential_order_statistic() -> Column:
    """Return the ``copy``-th smallest of ``copies`` exponential variates without generating them all.

    The spacing between consecutive order statistics is an exponential variate divided by the
    number of remaining values.
    """

    def add_spacing(acc: Column, rank: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("content", rank), 12) + 0.5
        ) / 2.0**52
        return acc - F.log(uniform) / (F.col("copies") - rank + 1)

    copy_index = F.col("copy")
    initial_value = F.lit(0.0)
    return F.when(copy_index == 1, add_spacing(initial_value, copy_index)).otherwise(
        F.aggregate(F.sequence(F.lit(1), copy_index), initial_value, add_spacing)
    )
