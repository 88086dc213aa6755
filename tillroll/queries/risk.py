"""Queries that detect potential fraud, payment failures and duplicate charges."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import charges, outliers, retries, streaks, velocity
from tillroll.queries import sql
from tillroll.sources.inputs import landed_transactions, raw_transactions

_ATTEMPTS = f"""(
    SELECT DISTINCT {sql.FIELDS}, amount, event_time FROM {sql.LANDED}
    WHERE user_id NOTNULL AND event_time NOTNULL)"""


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event times where a user has five or more attempts in a trailing ten-minute window."""
    return velocity.payment_velocity(landed_transactions(spark, data_dir))


PAYMENT_VELOCITY_SQL = f"""
    SELECT DISTINCT user_id, event_time, count(*) OVER recent AS attempts,
        count(*) FILTER (statut = 'FAILED') OVER recent AS failed,
        CAST(coalesce(sum(amount) OVER recent, 0) AS DOUBLE) AS amount_total
    FROM {_ATTEMPTS}
    WINDOW recent AS (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 10 MINUTES PRECEDING)
    QUALIFY attempts >= 5
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more failed payments per user, with the next success time."""
    return streaks.failure_streaks(landed_transactions(spark, data_dir))


FAILURE_STREAKS_SQL = f"""
    WITH attempts AS {_ATTEMPTS}
    SELECT failure.user_id, min(failure.event_time) AS first_failure,
        max(failure.event_time) AS last_failure, count(*) AS failures,
        success.event_time AS recovered_at
    FROM (FROM attempts WHERE statut = 'FAILED') AS failure
    ASOF LEFT JOIN (FROM attempts WHERE statut = 'SUCCESS') AS success
        ON failure.user_id = success.user_id AND failure.event_time <= success.event_time
    GROUP BY failure.user_id, recovered_at HAVING failures >= 3
"""


def retry_recovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failed payments and their recovery through retries, by day and payment method."""
    return retries.recovery_report(landed_transactions(spark, data_dir))


RETRY_RECOVERY_REPORT_SQL = f"""
    WITH attempts AS (FROM {_ATTEMPTS} WHERE id_transaction NOTNULL AND amount NOTNULL),
    failures AS (
        SELECT *, EXISTS (
            FROM attempts
            WHERE statut = 'SUCCESS' AND user_id = failure.user_id AND amount = failure.amount
                AND id_transaction <> failure.id_transaction AND event_time > failure.event_time
                AND event_time <= failure.event_time + INTERVAL 10 MINUTES) AS retried
        FROM attempts AS failure WHERE statut = 'FAILED'
    )
    SELECT CAST(event_time AS DATE) AS event_date, methode_paiement, count(*) AS failures,
        count(*) FILTER (retried) AS recovered,
        {sql.percent_where("retried", 1)} AS recovery_rate_pct,
        {sql.revenue("if(retried, amount, NULL)")} AS recovered_amount,
        {sql.revenue("if(retried, NULL, amount)")} AS unrecovered_amount
    FROM failures GROUP BY 1, 2
"""


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts relative to each user's median, which a global threshold would miss."""
    return outliers.user_amount_outliers(raw_transactions(spark, data_dir))


USER_AMOUNT_OUTLIERS_SQL = f"""
    WITH amounts AS (
        SELECT *, CAST(amount AS DECIMAL(30, 8)) AS fine FROM {sql.RAW}
        WHERE user_id NOTNULL AND amount NOTNULL
    ), medians AS (
        SELECT user_id, median(fine) AS middle FROM amounts GROUP BY user_id HAVING count(*) >= 10
    ), spreads AS (
        SELECT user_id, middle, median(abs(fine - middle)) AS spread
        FROM amounts JOIN medians USING (user_id) GROUP BY user_id, middle
    )
    SELECT ds, id_transaction, user_id, montant,
        CAST(middle AS DOUBLE) AS user_median, CAST(spread AS DOUBLE) AS user_mad
    FROM amounts JOIN spreads USING (user_id) WHERE spread > 0 AND abs(fine - middle) > 5 * spread
"""


def adaptive_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-customer anomaly threshold by iteratively removing outlier amounts."""
    return outliers.adaptive_thresholds(raw_transactions(spark, data_dir))


def duplicate_charge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transaction ids that are likely duplicate charges for the same purchase."""
    return charges.duplicate_charge_groups(raw_transactions(spark, data_dir))


DUPLICATE_CHARGE_GROUPS_SQL = f"""
    WITH RECURSIVE neighbours AS (
        SELECT id_transaction AS one, lag(id_transaction) OVER in_order AS other
        FROM {sql.RAW}
        WHERE statut = 'SUCCESS' AND id_transaction NOTNULL AND user_id NOTNULL
            AND amount NOTNULL AND event_time NOTNULL
        WINDOW in_order AS (PARTITION BY user_id, amount ORDER BY event_time, id_transaction)
        QUALIFY event_time - lag(event_time) OVER in_order <= INTERVAL 60 SECONDS AND one <> other
    ), links AS (
        SELECT one, other FROM neighbours UNION SELECT other, one FROM neighbours
    ), reach (id_transaction, origin) AS (
        SELECT one, one FROM links
        UNION
        SELECT other, origin FROM reach JOIN links ON one = id_transaction WHERE origin < other
    )
    SELECT id_transaction, min(origin) AS group_id,
        count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reach GROUP BY id_transaction
"""
