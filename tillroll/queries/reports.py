"""Business metrics: revenue, tax, payment methods and customers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, metrics, revenue, sketches
from tillroll.queries import sql
from tillroll.session import create_scratch_folder
from tillroll.sources.inputs import landed_transactions, raw_transactions
from tillroll.sources.tables import Table

_FIRST_DELIVERIES = f"""(
    SELECT {sql.FIELDS}, amount, event_time, min(ds) AS ds FROM {sql.RAW} GROUP BY ALL)"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five summary KPIs over the entire landed table."""
    return metrics.kpi_summary(landed_transactions(spark, data_dir))


KPI_SUMMARY_SQL = f"SELECT {sql.KPIS} FROM {sql.LANDED}"


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the KPIs by day, week, month and overall."""
    return metrics.kpi_rollup(raw_transactions(spark, data_dir))


KPI_ROLLUP_SQL = f"""
    SELECT grain,
        CASE WHEN grain <> 'all' THEN CAST(date_trunc(grain, ds) AS DATE) END AS period_start,
        {sql.KPIS}
    FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM {sql.RAW}) GROUP BY 1, 2
"""


def payment_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily transactions per payment method, with each method's share and rank."""
    counts = metrics.value_counts(raw_transactions(spark, data_dir), by=["ds"])
    return counts.withColumnRenamed("rank", "method_rank")


PAYMENT_METHOD_COUNTS_SQL = """
    SELECT ds, methode_paiement, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY ds) AS share,
        CAST(row_number() OVER (PARTITION BY ds ORDER BY count(*) DESC, methode_paiement)
            AS INTEGER) AS method_rank
    FROM raw_transactions WHERE methode_paiement NOTNULL GROUP BY ds, methode_paiement
"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue, and the week-over-week change."""
    return revenue.revenue_trend(raw_transactions(spark, data_dir))


REVENUE_TREND_SQL = f"""
    WITH calendar AS (
        SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds
        FROM raw_transactions
    ), days AS (
        SELECT ds, coalesce(sum(amount), 0) AS amount
        FROM calendar LEFT JOIN {sql.RAW} USING (ds) GROUP BY ds
    )
    SELECT ds, CAST(amount AS DOUBLE) AS revenue,
        (SELECT {sql.total()} FROM days WHERE ds BETWEEN day.ds - 6 AND day.ds) AS revenue_7d,
        (SELECT {sql.total()} FROM days
            WHERE ds BETWEEN date_trunc('month', day.ds) AND day.ds) AS month_to_date,
        (SELECT 100 * (day.amount - amount) / nullif(amount, 0) FROM days
            WHERE ds = day.ds - 7) AS week_change_pct
    FROM days AS day
"""


def monthly_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net, tax and gross totals of successful payments by month and payment method."""
    return revenue.monthly_tax_report(raw_transactions(spark, data_dir))


MONTHLY_TAX_REPORT_SQL = f"""
    SELECT CAST(date_trunc('month', ds) AS DATE) AS month_start, methode_paiement,
        count(*) AS payments, count(*) FILTER (amount > 300) AS high_value_count,
        {sql.total()} AS net_total, {sql.total(f"{sql.AMOUNT_WITH_TAX} - amount")} AS tax_total,
        {sql.total(sql.AMOUNT_WITH_TAX)} AS gross_total
    FROM {_FIRST_DELIVERIES} WHERE statut = 'SUCCESS' AND amount NOTNULL GROUP BY 1, 2
"""


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows changed each event date's initial row count and revenue."""
    return revenue.late_row_restatement(raw_transactions(spark, data_dir))


LATE_ROW_RESTATEMENT_SQL = f"""
    SELECT event_date, count(*) FILTER (ds <= event_date) AS on_time_rows,
        count(*) FILTER (ds > event_date) AS late_rows,
        {sql.revenue("if(ds <= event_date, amount, NULL)")} AS first_revenue,
        {sql.revenue()} AS final_revenue,
        CAST(greatest(max(ds - event_date), 0) AS INTEGER) AS max_days_late
    FROM (SELECT *, CAST(event_time AS DATE) AS event_date FROM {_FIRST_DELIVERIES})
    WHERE event_date NOTNULL GROUP BY event_date
"""


def user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and high-value transaction count for each customer."""
    return customers.user_kpis(raw_transactions(spark, data_dir))


USER_KPIS_SQL = f"""
    SELECT user_id, {sql.KPIS}, count(*) FILTER (amount > 300) AS high_value_count,
        min(ds) AS first_ds, max(ds) AS last_ds
    FROM {sql.RAW} WHERE user_id NOTNULL GROUP BY user_id
"""


def top_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten customers by spend, with their share of the daily total."""
    return customers.top_users_daily(raw_transactions(spark, data_dir))


TOP_USERS_DAILY_SQL = f"""
    SELECT ds, CAST(row_number() OVER (PARTITION BY ds ORDER BY sum(amount) DESC, user_id)
            AS INTEGER) AS user_rank,
        user_id, {sql.total()} AS spend, count(*) AS payments,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY ds) AS share
    FROM {sql.RAW} WHERE statut = 'SUCCESS' AND user_id NOTNULL AND amount > 0
    GROUP BY ds, user_id QUALIFY user_rank <= 10
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts based on the first successful payment."""
    return customers.weekly_retention(raw_transactions(spark, data_dir))


WEEKLY_RETENTION_SQL = """
    WITH paid AS (
        SELECT user_id, CAST(date_trunc('week', ds) AS DATE) AS week
        FROM raw_transactions WHERE statut = 'SUCCESS' AND user_id NOTNULL
    ), cohorts AS (
        SELECT user_id, min(week) AS cohort_week,
            count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM paid GROUP BY user_id
    )
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
        count(DISTINCT user_id) AS active_users, cohort_size,
        active_users / cohort_size AS retention
    FROM paid JOIN cohorts USING (user_id) GROUP BY 1, 2, 4
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily cardinality sketches and use them to estimate distinct customer counts."""
    sketch_table = Table(
        spark, create_scratch_folder(spark, "user-sketches"), "ds", summary=True
    )
    sketch_table.replace(
        sketches.daily_user_sketches(raw_transactions(spark, data_dir))
    )
    return sketches.active_users(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall amount quantiles for comparison with the amount thresholds."""
    return sketches.amount_quantiles(raw_transactions(spark, data_dir))
