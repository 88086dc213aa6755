"""Unsupervised anomaly scores that rank transactions for fraud review.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is binned,
bin frequencies are estimated from the data, and a payment's score is the total surprisal of its
bins. The model consists of a few small histograms, and its scores are explainable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import amount_in_range
from tillroll.functions.times import (
    MINUTE,
    micros_between,
    period_number,
    utc_hour_of_day,
)
from tillroll.operators.enrich import with_event_time
from tillroll.operators.metrics import METHOD
from tillroll.operators.skew import is_hot_key_by_count, salted_join
from tillroll.schema import PAYMENT_METHODS
from tillroll.session import checkpoint, stage

BURST_PERIOD = 10 * MINUTE
METHOD_BINS = 4096
SCORE_DIGITS = 3

# Euros added to a user's standard deviation, so a few similar payments do not inflate z-scores.
MIN_SPREAD = 25.0


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``anomaly_rank`` and ``main_factor`` to every landed transaction.

    A score of 0 is the least anomalous. Rank 1 is the most anomalous; tied scores share a rank.
    Missing values are left to the data quality checks and do not contribute to the score.
    """
    bins = _feature_bins()
    binned = stage(
        _with_user_features(transactions).select(
            *transactions.columns,
            *[expr.cast("long").alias(name) for name, expr in bins.items()],
        )
    )
    histograms = checkpoint(_surprisal_by_bin(binned, list(bins)))
    for name in bins:
        # A histogram has at most METHOD_BINS rows, which is small enough to broadcast.
        histogram = histograms.filter(F.col("factor") == name).select("bin", "surprise")
        joined = binned.join(
            F.broadcast(histogram), F.col(name) == F.col("bin"), "left"
        )
        binned = joined.withColumn(name, F.zeroifnull("surprise")).drop(
            "bin", "surprise"
        )

    factors = [
        F.struct(F.col(name).alias("surprise"), F.lit(name).alias("name"))
        for name in bins
    ]
    scale = 10**SCORE_DIGITS
    scored = binned.select(
        *transactions.columns,
        (F.rint(sum(map(F.col, bins)) * scale) / scale).alias("anomaly_score"),
        F.when(F.greatest(*bins) > 0, F.greatest(*factors)["name"]).alias(
            "main_factor"
        ),
    )
    ranked = scored.join(F.broadcast(_rank_by_score(scored)), "anomaly_score")
    return ranked.select(
        *transactions.columns, "anomaly_score", "anomaly_rank", "main_factor"
    )


def _with_user_features(transactions: DataFrame) -> DataFrame:
    """Add per-user baseline statistics and the user's payment velocity in each row's period."""
    events = with_event_time(transactions).withColumn(
        "period", period_number("event_time", BURST_PERIOD)
    )
    valid_amount = F.when(amount_in_range(), F.col("montant"))
    method_counts = [
        F.count_if(F.col(METHOD) == name).alias(f"method_rows_{index}")
        for index, name in enumerate(PAYMENT_METHODS)
    ]
    user_stats = transactions.groupBy("user_id").agg(
        F.count("*").alias("user_rows"),
        F.avg(valid_amount).alias("user_mean"),
        F.stddev_pop(valid_amount).alias("user_spread"),
        *method_counts,
    )
    # One row per period in which the user was active, so the date range bounds the partition size.
    velocity = F.col("count") / F.avg("count").over(Window.partitionBy("user_id"))
    bursts = (
        events.groupBy("user_id", "period")
        .count()
        .withColumn("pace", velocity)
        .filter("count > 1")
    )

    def join_lookup(
        left: DataFrame, lookup: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        staged = stage(lookup)
        return salted_join(
            left, staged, keys, "left", is_hot_key_by_count(staged, keys, count_col)
        )

    with_user_stats = join_lookup(events, user_stats, ["user_id"], "user_rows")
    return join_lookup(with_user_stats, bursts, ["user_id", "period"], "count")


def _log_bin(value: Column, bins_per_doubling: float) -> Column:
    """Return a signed log-scale bin index, mapping finite values to at most a few thousand bins."""
    finite = F.when(F.abs(value) < float("inf"), value)
    return F.signum(finite) * F.floor(F.log2(F.abs(finite) + 1) * bins_per_doubling)


def _feature_bins() -> dict[str, Column]:
    """Return a nullable bin index expression for each scored feature."""
    user_method_count = F.coalesce(
        *[
            F.when(F.col(METHOD) == name, F.col(f"method_rows_{index}"))
            for index, name in enumerate(PAYMENT_METHODS)
        ]
    )
    z_score = (F.col("montant") - F.col("user_mean")) / (
        F.col("user_spread") + MIN_SPREAD
    )
    method_rarity = F.coalesce(F.col("user_rows") / user_method_count, F.lit(1.0))
    delay_minutes = micros_between("event_time", "processing_timestamp") / 60e6
    return {
        "amount": _log_bin(F.col("montant"), 1),
        "amount_for_user": _log_bin(z_score, 2),
        "method": F.when(
            F.isnotnull(METHOD), F.pmod(F.xxhash64(METHOD), F.lit(METHOD_BINS))
        ),
        "method_for_user": F.floor(F.log2(method_rarity)),
        "hour_of_day": utc_hour_of_day("event_time"),
        "clock": _log_bin(delay_minutes, 0.25),
        "burst": F.floor(F.log2(F.greatest("pace", F.lit(1.0))) * 2),
    }


def _surprisal_by_bin(binned: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Compute each bin's relative surprisal: log(feature's largest bin count / bin count)."""
    counts = (
        binned.unpivot([], feature_cols, "factor", "bin")
        .dropna()
        .groupBy("factor", "bin")
        .count()
    )
    max_count = F.max("count").over(Window.partitionBy("factor"))
    return counts.select(
        "factor", "bin", F.log(max_count / F.col("count")).alias("surprise")
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Rank the distinct scores by cumulative count to avoid a global sort of the rows.

    Surprisal stays below 30 even with 10^13 rows, so there are at most ~200,000 rounded scores.
    """
    counts = scored.groupBy("anomaly_score").count()
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("anomaly_score")))
    return counts.select(
        "anomaly_score", (cumulative_count - F.col("count") + 1).alias("anomaly_rank")
    )
