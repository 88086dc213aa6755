"""Sessionisation: group each user's payments into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.predicates import is_failed, is_success
from tillroll.functions.times import (
    MINUTE,
    duration_to_micros,
    micros_between,
    period_number,
)
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.enrich import filter_with_event_time

SESSION_GAP = 30 * MINUTE


def assign_chain_ids(
    intervals: DataFrame, partition_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a ``chain`` id shared by consecutive intervals at most ``gap`` apart (gaps and islands).

    Each interval runs from ``session_start`` to ``session_end`` and may overlap others.
    """
    window = Window.partitionBy(*partition_cols).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "breaks",
        micros_between(max_previous_end, "session_start") > duration_to_micros(gap),
    )
    return flagged.withColumn("chain", F.count_if("breaks").over(window)).drop("breaks")


def build_partial_sessions(
    transactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each user's payments into tumbling windows of length ``gap``.

    Payments in the same window always belong to the same session. This leaves at most one partial
    session per user and window to sort, regardless of the number of payments.
    """
    period = period_number("event_time", gap).alias("period")
    partial_sessions = (
        filter_with_event_time(filter_with_user_id(transactions))
        .groupBy("user_id", period)
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("attempts"),
            F.count_if(is_failed()).alias("failed"),
            money.exact_sum(F.when(is_success(), F.col("montant"))).alias("paid_total"),
        )
    )
    return partial_sessions.drop("period")


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial sessions. The output is also valid input, so late payments can be merged in."""
    sessions = (
        assign_chain_ids(partial_sessions, ["user_id"], gap)
        .groupBy("user_id", "chain")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("attempts").alias("attempts"),
            F.sum("failed").alias("failed"),
            F.sum("paid_total").cast(money.TOTAL_TYPE).alias("paid_total"),
        )
    )
    return sessions.drop("chain")
