"""The five KPIs and the data quality report.

Both are computed from *counters*: additive partial aggregates (counts and an exact total). Rows are
thus reduced before any shuffle, and one scan can serve several groupings or be merged with stored
counters later. ``by`` lists the columns that identify a batch; if empty, all rows form one batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.numbers import percentage, rounded_ratio
from tillroll.functions.predicates import (
    has_amount,
    is_anomaly,
    is_high_value,
    is_success,
)
from tillroll.schema import ANOMALY_THRESHOLD

METHOD = "methode_paiement"
COUNT_COLUMNS = (
    "total_rows",
    "success_count",
    "missing_count",
    "high_value_count",
    "anomaly_count",
)
METRIC_COLUMNS = (
    "total_revenue",
    "avg_montant",
    "success_rate_pct",
    "top_payment_method",
)
KPI_COLUMNS = ("total_transactions", *METRIC_COLUMNS)
REPORT_COLUMNS = (
    "total_rows",
    "null_pct",
    "anomaly_count",
    "anomaly_rate_pct",
    "success_rate_pct",
    "avg_montant",
)


def counter_aggs(anomaly_threshold: float = ANOMALY_THRESHOLD) -> list[Column]:
    """Return the aggregates that reduce transactions to counters. Spark prunes unused ones."""
    return [
        F.count("*").alias("total_rows"),
        F.count_if(is_success()).alias("success_count"),
        F.count_if(~has_amount()).alias("missing_count"),
        F.count_if(is_high_value()).alias("high_value_count"),
        F.count_if(is_anomaly(anomaly_threshold)).alias("anomaly_count"),
        money.exact_sum(F.col("montant")).alias("amount_total"),
    ]


def counter_merge_aggs() -> list[Column]:
    """Return the aggregates that merge rows of counters into one."""
    return [
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS],
        F.coalesce(F.sum("amount_total"), F.lit(0))
        .cast(money.TOTAL_TYPE)
        .alias("amount_total"),
    ]


def aggregate_by_method(
    transactions: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    return transactions.groupBy(*by, METHOD).agg(*counter_aggs())


def _mean_amount() -> Column:
    return rounded_ratio(
        F.col("amount_total"), F.col("total_rows") - F.col("missing_count"), 2
    )


def _pct_of_rows(count_column: str, digits: int) -> Column:
    return percentage(F.col(count_column), F.col("total_rows"), digits)


def kpis_from_counters(
    counters: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the merged counters, ``extra_aggs`` and KPIs for each batch.

    ``counters`` must have one row per batch and payment method.
    """
    sort_key = F.when(F.col(METHOD).isNotNull(), F.struct(-F.col("total_rows"), METHOD))
    merged = counters.groupBy(*by).agg(
        *counter_merge_aggs(),
        F.min(sort_key)[METHOD].alias("top_payment_method"),
        *extra_aggs
    )
    return merged.withColumns(
        {
            "total_transactions": F.col("total_rows"),
            "total_revenue": money.round_to_cents(F.col("amount_total")),
            "avg_montant": _mean_amount(),
            "success_rate_pct": _pct_of_rows("success_count", 1),
        }
    )


def kpi_summary(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row count, revenue, mean amount, success rate and most used payment method per batch.

    Revenue is before tax and includes failed payments. Ties go to the method that sorts first.
    """
    return kpis_from_counters(aggregate_by_method(transactions, by), by).select(
        *by, *KPI_COLUMNS
    )


def kpi_rollup(transactions: DataFrame) -> DataFrame:
    """Compute the KPIs per day, week, month and overall in a single scan."""
    period_starts = {
        "day": F.col("ds"),
        "week": F.trunc("ds", "week"),
        "month": F.trunc("ds", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    by = ["grain", "period_start"]
    daily = aggregate_by_method(transactions, ["ds"]).select(
        "*", F.inline(F.array(*periods))
    )
    counters = daily.groupBy(*by, METHOD).agg(*counter_merge_aggs())
    return kpis_from_counters(counters, by).select(*by, *KPI_COLUMNS)


def with_quality_metrics(counters: DataFrame) -> DataFrame:
    """Add the quality report metrics to a DataFrame with one row of counters per batch."""
    return counters.withColumns(
        {
            "null_pct": _pct_of_rows("missing_count", 2),
            "anomaly_rate_pct": _pct_of_rows("anomaly_count", 2),
            "success_rate_pct": _pct_of_rows("success_count", 2),
            "avg_montant": _mean_amount(),
        }
    )


def quality_report(
    transactions: DataFrame,
    by: Sequence[str] = (),
    anomaly_threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Report volume, missing amounts, anomalies, success rate and mean amount per batch.

    Rates are computed over all rows, whereas the mean excludes missing amounts. Supports streaming.
    """
    counters = transactions.groupBy(*by).agg(*counter_aggs(anomaly_threshold))
    return with_quality_metrics(counters).select(*by, *REPORT_COLUMNS)


def value_counts(
    df: DataFrame, column: str = METHOD, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, share and 1-based rank of each non-null value per batch."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("row_count"))
    )
    batch_window = Window.partitionBy(*by)
    return counts.withColumns(
        {
            "share": F.col("row_count") / F.sum("row_count").over(batch_window),
            "rank": F.row_number().over(
                batch_window.orderBy(F.desc("row_count"), column)
            ),
        }
    )
