"""Detect streaks of consecutive failed payments per user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import is_failed, is_one_of, is_success
from tillroll.functions.times import MINUTE
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.enrich import filter_with_event_time
from tillroll.operators.skew import HOT_KEY_MIN_ROWS, is_busy, time_slice
from tillroll.schema import FIELDS, STATUSES

SLICE_DURATION = 10 * MINUTE


def failure_streaks(
    transactions: DataFrame, min_failures: int = 3, busy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Return each streak of at least ``min_failures`` failures, with its recovery time, if any.

    A streak is a group of failures with the same next success. For hot keys, streaks are first
    computed within short time slices; only a slice's first and last streak can cross its boundaries.
    """
    attempts = filter_with_user_id(transactions).filter(is_one_of("statut", STATUSES))
    per_timestamp = (
        filter_with_event_time(attempts.select(*FIELDS).distinct())
        .groupBy("user_id", "event_time")
        .agg(
            F.count_if(is_failed()).alias("failures"),
            F.bool_or(is_success()).alias("succeeded"),
        )
    )
    failed_at = F.when(F.col("failures") > 0, F.col("event_time"))
    partial_streaks = per_timestamp.withColumns(
        {
            "slice": time_slice(
                is_busy(attempts, ["user_id"], busy_rows), "event_time", SLICE_DURATION
            ),
            "first_failure": failed_at,
            "last_failure": failed_at,
            "recovered_at": F.when(F.col("succeeded"), F.col("event_time")),
        }
    )
    first_success = F.min("recovered_at").over(Window.partitionBy("user_id", "slice"))
    is_at_boundary = F.col("recovered_at").isNull() | (
        F.col("recovered_at") == first_success
    )
    has_min_failures = F.col("failures") >= min_failures
    candidates = (
        _merge_until_success(partial_streaks)
        .withColumn("unfinished", F.col("slice").isNotNull() & is_at_boundary)
        .filter(F.col("unfinished") | has_min_failures)
        .withColumn("slice", F.when(~F.col("unfinished"), F.col("slice")))
    )
    streaks = _merge_until_success(candidates).filter(has_min_failures)
    return streaks.select(
        "user_id", "first_failure", "last_failure", "failures", "recovered_at"
    )


def _merge_until_success(partial_streaks: DataFrame) -> DataFrame:
    """Merge partial streaks that have the same next success, within each user and slice."""
    lookahead_window = (
        Window.partitionBy("user_id", "slice")
        .orderBy(F.desc("event_time"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partial_streaks.withColumn(
            "recovered_at", F.min("recovered_at").over(lookahead_window)
        )
        .groupBy("user_id", "slice", "recovered_at")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
            F.max("event_time").alias("event_time"),
        )
    )
