"""Per-customer metrics. Rows are aggregated before any shuffle to avoid skew from hot accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.numbers import trunc_div
from tillroll.functions.predicates import amount_above, is_success
from tillroll.operators.metrics import (
    KPI_COLUMNS,
    METHOD,
    counter_aggs,
    kpis_from_counters,
)


def filter_with_user_id(transactions: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id``."""
    return transactions.filter(F.col("user_id").isNotNull())


def user_kpis(transactions: DataFrame) -> DataFrame:
    """Return each customer's KPIs, high-value count, and first and last batch dates."""
    counters = (
        filter_with_user_id(transactions)
        .groupBy("user_id", METHOD)
        .agg(
            *counter_aggs(), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
        )
    )
    date_range_aggs = [
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
    ]
    kpis = kpis_from_counters(counters, ["user_id"], date_range_aggs)
    return kpis.select(
        "user_id", *KPI_COLUMNS, "high_value_count", "first_ds", "last_ds"
    )


def top_users_daily(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` spenders with their share of that day's total customer spend."""
    payments = filter_with_user_id(transactions).filter(is_success() & amount_above(0))
    total = money.exact_sum(F.col("montant"))
    daily_totals = payments.groupBy("ds").agg(total.alias("takings"))
    user_totals = payments.groupBy("ds", "user_id").agg(
        total.alias("paid"), F.count("*").alias("payments")
    )
    # Spark pushes the rank limit down into each task before shuffling by day.
    rank = F.row_number().over(
        Window.partitionBy("ds").orderBy(F.desc("paid"), "user_id")
    )
    top_users = user_totals.withColumn("user_rank", rank).filter(
        F.col("user_rank") <= top_n
    )
    return top_users.join(daily_totals, "ds").select(
        "ds",
        "user_rank",
        "user_id",
        F.col("paid").cast("double").alias("spend"),
        "payments",
        F.try_divide(
            F.col("paid").cast("double"), F.col("takings").cast("double")
        ).alias("share"),
    )


def weekly_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of first successful payment."""
    active_weeks = (
        filter_with_user_id(transactions)
        .filter(is_success())
        .select("user_id", F.trunc("ds", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = trunc_div(F.datediff("week", "cohort_week"), 7).cast("int")
    cohorts = active_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since")).agg(
        F.count("*").alias("active_users")
    )
    # Every user is active in their first week, so the maximum count is the cohort size.
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumns(
        {"cohort_size": size, "retention": F.col("active_users") / size}
    )
