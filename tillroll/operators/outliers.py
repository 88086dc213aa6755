"""Per-user outlier detection on transaction amounts.

Both methods work on a histogram of each user's distinct amounts. Its size depends on the price
range rather than the number of payments, so a hot account does not overload a task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.predicates import amount_above, has_amount
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.percentiles import with_twice_median
from tillroll.operators.skew import salted_join
from tillroll.session import stage

# Widen the threshold by more than its rounding error so that an amount exactly on it is kept.
TIE_MARGIN = 1 + 1e-12


def _amount_histogram(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    micros = money.euros_to_micros(F.col("montant")).alias("micros")
    counts = transactions.groupBy("user_id", micros, *extra_keys).agg(
        F.count("*").alias("rows")
    )
    return counts.dropna(subset="micros")


def user_amount_outliers(
    transactions: DataFrame, min_rows: int = 10, num_mads: int = 5
) -> DataFrame:
    """Return rows more than ``num_mads`` median absolute deviations from their user's median.

    Medians are exact, and are stored doubled so that all comparisons are between integers.
    """
    valid_df = filter_with_user_id(transactions).filter(has_amount())
    histogram = _amount_histogram(valid_df, "montant")
    medians = with_twice_median(histogram, "user_id", F.col("micros"), "median_x2")
    deviations = medians.filter(F.col("group_rows") >= min_rows).withColumn(
        "distance_x2", F.abs(F.col("micros") * 2 - F.col("median_x2"))
    )
    with_mad = with_twice_median(deviations, "user_id", F.col("distance_x2"), "mad_x4")
    threshold_x4 = F.try_multiply("mad_x4", F.lit(num_mads))
    outliers = with_mad.filter(
        (F.col("mad_x4") > 0) & (F.col("distance_x2") * 2 > threshold_x4)
    )
    join_keys = ["user_id", "montant"]
    outlier_stats = stage(outliers.select(*join_keys, "median_x2", "mad_x4"))
    return salted_join(valid_df, outlier_stats, join_keys).select(
        "ds",
        "id_transaction",
        *join_keys,
        (F.col("median_x2") / (2 * money.MICROS_PER_EURO)).alias("user_median"),
        (F.col("mad_x4") / (4 * money.MICROS_PER_EURO)).alias("user_mad"),
    )


def adaptive_thresholds(
    transactions: DataFrame,
    min_rows: int = 20,
    num_stddevs: float = 3,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute each customer's anomaly threshold by sigma clipping.

    Each iteration removes the amounts above the mean plus ``num_stddevs`` standard deviations of
    those remaining. What remains is always the amounts up to some cutoff, so each cutoff's
    threshold is computed once, and iterations just move between cutoffs without another shuffle.
    """
    histogram = _amount_histogram(
        filter_with_user_id(transactions).filter(amount_above(0))
    )
    cutoffs = _cumulative_thresholds(histogram, num_stddevs).filter(
        F.col("all_rows") >= min_rows
    )
    user_window = Window.partitionBy("user_id")
    cutoff = F.col("cut")
    threshold = F.col("limit") * TIE_MARGIN

    # Clipping converges at a cutoff that is within its own threshold, and can never skip past one.
    cutoffs = cutoffs.withColumn(
        "floor", F.max(F.when(cutoff <= threshold, cutoff)).over(user_window)
    )
    cutoffs = cutoffs.filter(cutoff >= F.col("floor")).withColumns(
        {"kept": cutoff, "rounds": F.lit(0)}
    )
    current_cutoff = F.max("kept").over(user_window)
    current_threshold = F.max_by(threshold, "kept").over(user_window)
    for _ in range(max_iterations):
        cutoffs = cutoffs.withColumns(
            {
                "rounds": F.col("rounds")
                + (current_cutoff > current_threshold).cast("int"),
                "kept": F.when(F.col("kept") <= current_threshold, cutoff),
            }
        )

    final = cutoffs.withColumn("highest_kept", current_cutoff).filter(
        cutoff == F.col("highest_kept")
    )
    return final.select(
        "user_id",
        "rounds",
        "kept_count",
        (F.col("all_rows") - F.col("kept_count")).alias("anomaly_count"),
        ((F.col("base") + F.col("mean")) / money.MICROS_PER_EURO).alias("kept_mean"),
        ((F.col("base") + F.col("limit")) / money.MICROS_PER_EURO).alias("threshold"),
    )


def _cumulative_thresholds(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute the cumulative count, mean and threshold at each of a user's distinct amounts.

    Amounts are shifted by the user's minimum, ``base``, to keep the variance numerically stable.
    """
    ordered_window = Window.partitionBy("user_id").orderBy("micros")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shifted = histogram.withColumns(
        {
            "base": F.min("micros").over(full_window),
            "all_rows": F.sum("rows").over(full_window),
        }
    ).withColumn("cut", (F.col("micros") - F.col("base")).cast("double"))
    sums = shifted.withColumns(
        {
            "kept_count": F.sum("rows").over(running_window),
            "total": F.sum(F.col("cut") * F.col("rows")).over(running_window),
            "squares": F.sum(F.col("cut") * F.col("cut") * F.col("rows")).over(
                running_window
            ),
        }
    )
    mean = F.col("total") / F.col("kept_count")
    variance = F.greatest(
        F.col("squares") / F.col("kept_count") - mean * mean, F.lit(0.0)
    )
    return sums.withColumns(
        {"mean": mean, "limit": mean + num_stddevs * F.sqrt(variance)}
    )
