"""Price tiers derived by one-dimensional k-means clustering."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import MICROS_PER_EURO, split
from tillroll.functions.predicates import amount_in_range
from tillroll.session import checkpoint

AMOUNTS_PER_TASK = 1_000_000
SUM_COLUMNS = ("rows", "euros", "millionths")


def amount_tiers(
    transactions: DataFrame,
    initial_centroids: Sequence[int] = (155, 350, 450),
    max_passes: int = 50,
) -> DataFrame:
    """Return one row per tier with its centroid and the count, minimum and maximum of its amounts.

    Lloyd's algorithm runs over the histogram of distinct amounts, so the input is scanned once
    regardless of the number of iterations. Centroids are exact fractions, and an amount
    equidistant from two centroids is assigned to the lower tier.
    """
    euros, micros = split(F.col("montant"))
    histogram = checkpoint(
        transactions.filter(amount_in_range())
        .groupBy("montant")
        .agg(
            F.count("*").alias("rows"),
            F.sum(euros).alias("euros"),
            F.sum(micros).alias("millionths"),
        )
    )
    histogram = histogram.coalesce(histogram.count() // AMOUNTS_PER_TASK + 1)
    centroids = [Fraction(centroid) for centroid in sorted(initial_centroids)]
    for _ in range(max_passes):
        assigned = histogram.withColumn("tier", _nearest_tier(centroids))
        previous, centroids = centroids, _update_centroids(assigned, centroids)
        if centroids == previous:
            break

    tier_stats = assigned.groupBy("tier").agg(
        F.sum("rows").alias("amount_count"),
        F.min("montant").alias("min_amount"),
        F.max("montant").alias("max_amount"),
    )
    tier_index = F.col("id").cast("int")
    tiers = transactions.sparkSession.range(len(centroids), numPartitions=1).select(
        (tier_index + 1).alias("tier"),
        F.get(F.lit([float(centroid) for centroid in centroids]), tier_index).alias(
            "centre"
        ),
    )
    return tiers.join(tier_stats, "tier", "left").fillna({"amount_count": 0})


def _nearest_tier(centroids: Sequence[Fraction]) -> Column:
    """Return the 1-based tier whose centroid is nearest to the amount."""
    tier = F.lit(1)
    for lower, upper in pairwise(centroids):
        boundary = floor((lower + upper) / 2 * MICROS_PER_EURO) / MICROS_PER_EURO
        tier += (F.col("montant") > boundary).cast("int")
    return tier


def _update_centroids(
    assigned: DataFrame, centroids: Sequence[Fraction]
) -> list[Fraction]:
    """Recompute each centroid as its tier's mean amount; empty tiers keep their centroid."""

    def sum_for_tier(tier: int) -> Column:
        masked_cols = [
            F.when(F.col("tier") == tier, F.col(name)) for name in SUM_COLUMNS
        ]
        return F.array(*map(F.sum, masked_cols))

    totals = assigned.agg(*map(sum_for_tier, range(1, len(centroids) + 1))).collect()[0]
    return [
        (
            (euros + Fraction(micros, MICROS_PER_EURO)) / row_count
            if row_count
            else centroid
        )
        for centroid, (row_count, euros, micros) in zip(centroids, totals, strict=True)
    ]
