"""Imputation of missing amounts from each customer's median payment."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import amount_or_null
from tillroll.functions.predicates import amount_in_range, has_amount
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.percentiles import with_twice_median
from tillroll.operators.skew import salted_join
from tillroll.schema import MAX_AMOUNT, MIN_AMOUNT
from tillroll.session import stage

# Weight of the global median when smoothing a user's median, as a pseudo-count of payments.
PRIOR_PAYMENTS = 1


def estimate_amounts(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``estimated_montant``: the user's median amount, shrunk towards the global median.

    The median is used because it minimises absolute error. Unseen users get the global median.
    """
    valid_payments = training.filter(amount_in_range())
    global_stats = _median_amounts_by_group(valid_payments, F.lit(0)).first()
    global_median = (
        global_stats.median if global_stats else (MIN_AMOUNT + MAX_AMOUNT) / 2
    )
    n_payments = F.col("payments")
    smoothed = (F.col("median") * n_payments + global_median * PRIOR_PAYMENTS) / (
        n_payments + PRIOR_PAYMENTS
    )
    user_estimates = _median_amounts_by_group(
        filter_with_user_id(valid_payments), F.col("user_id")
    ).select(F.col("group").alias("user_id"), smoothed.alias("estimated_montant"))
    joined = salted_join(df, stage(user_estimates), ["user_id"], "left")
    estimate = F.coalesce("estimated_montant", F.lit(global_median))
    return joined.select(*df.columns, estimate.alias("estimated_montant"))


def estimate_missing_amounts(transactions: DataFrame, holdout_from: date) -> DataFrame:
    """Estimate amounts for MISSING rows, and for HOLDOUT rows to evaluate accuracy.

    Holdout rows have a valid amount on or after ``holdout_from``. Training uses only earlier rows.
    """
    in_holdout_period = F.col("ds") >= holdout_from
    to_estimate = transactions.filter(
        ~has_amount() | (in_holdout_period & amount_in_range())
    ).select(
        "ds",
        "id_transaction",
        "user_id",
        amount_or_null().alias("montant"),
        F.when(has_amount(), "HOLDOUT").otherwise("MISSING").alias("row_kind"),
    )
    return estimate_amounts(to_estimate, transactions.filter(~in_holdout_period))


def _median_amounts_by_group(payments: DataFrame, group_key: Column) -> DataFrame:
    """Compute each group's median from a whole-euro histogram of under 500 rows per group."""
    histogram = (
        payments.select(group_key.alias("group"), F.rint("montant").alias("euros"))
        .groupBy("group", "euros")
        .agg(F.count("*").alias("rows"))
    )
    return (
        with_twice_median(histogram, "group", F.col("euros"), "median_x2")
        .groupBy("group")
        .agg((F.max("median_x2") / 2).alias("median"), F.sum("rows").alias("payments"))
    )
