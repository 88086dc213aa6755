"""Revenue reports for finance: trend, tax and restatement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.predicates import has_amount, is_high_value, is_success
from tillroll.functions.times import utc_date
from tillroll.operators.days import fill_missing_dates, date_window
from tillroll.operators.enrich import filter_with_event_time, with_tax
from tillroll.schema import FIELDS


def deduplicate_deliveries(transactions: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest batch date for each."""
    return transactions.groupBy(*FIELDS).agg(F.min("ds").alias("ds"))


def revenue_trend(transactions: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date revenue, and the week-over-week change."""
    daily = transactions.groupBy("ds").agg(
        money.exact_sum(F.col("montant")).alias("takings")
    )
    trailing_week_window = date_window().rangeBetween(-6, 0)
    month_to_date_window = Window.partitionBy(F.trunc("ds", "month")).orderBy("ds")
    revenue_week_ago = F.lag("takings", 7).over(date_window())
    scaled_change = (F.col("takings") - revenue_week_ago) * 100
    return fill_missing_dates(daily).select(
        "ds",
        F.col("takings").cast("double").alias("revenue"),
        F.sum("takings").over(trailing_week_window).cast("double").alias("revenue_7d"),
        F.sum("takings")
        .over(month_to_date_window)
        .cast("double")
        .alias("month_to_date"),
        F.try_divide(
            scaled_change.cast("double"), revenue_week_ago.cast("double")
        ).alias("week_change_pct"),
    )


def monthly_tax_report(transactions: DataFrame) -> DataFrame:
    """Compute net, tax and gross totals of successful payments by month and payment method.

    Duplicate deliveries are counted once, and tax is rounded per payment to match the receipt.
    """
    payments = with_tax(
        deduplicate_deliveries(transactions.filter(is_success() & has_amount()))
    )
    monthly = payments.groupBy(
        F.trunc("ds", "month").alias("month_start"), "methode_paiement"
    ).agg(
        F.count("*").alias("payments"),
        F.count_if(is_high_value()).alias("high_value_count"),
        money.exact_sum(F.col("montant")).alias("net"),
        money.exact_sum(F.col("montant_ttc")).alias("gross"),
    )
    totals = {
        "net_total": F.col("net").cast("double"),
        "tax_total": (F.col("gross") - F.col("net")).cast("double"),
        "gross_total": F.col("gross").cast("double"),
    }
    return monthly.withColumns(totals).drop("net", "gross")


def late_row_restatement(transactions: DataFrame) -> DataFrame:
    """Report on-time and late-arriving row counts, and original and restated revenue, per event date."""
    records = filter_with_event_time(deduplicate_deliveries(transactions)).withColumn(
        "event_date", utc_date("event_time")
    )
    days_late = F.greatest(F.datediff("ds", "event_date"), F.lit(0))
    is_on_time = days_late == 0
    return records.groupBy("event_date").agg(
        F.count_if(is_on_time).alias("on_time_rows"),
        F.count_if(~is_on_time).alias("late_rows"),
        money.round_to_cents(
            money.exact_sum(F.when(is_on_time, F.col("montant")))
        ).alias("first_revenue"),
        money.round_to_cents(money.exact_sum(F.col("montant"))).alias("final_revenue"),
        F.max(days_late).alias("max_days_late"),
    )
