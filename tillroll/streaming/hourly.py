"""Streaming jobs for hourly KPIs and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import is_failed
from tillroll.functions.times import (
    HOUR,
    MINUTE,
    duration_to_micros,
    period_start,
    utc_month,
)
from tillroll.operators.enrich import filter_with_event_time
from tillroll.operators.messages import decode_messages
from tillroll.operators.metrics import METHOD
from tillroll.operators.routing import DEFAULT_POLICY, RoutingPolicy, route_batches
from tillroll.plans.running_kpis import RunningKpis
from tillroll.streaming.sinks import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    FollowMode,
    merge_micro_batches,
    upsert_stream,
)


def _format_interval(duration: timedelta) -> str:
    return f"{duration_to_micros(duration)} microseconds"


def track_hourly_kpis(
    messages: DataFrame, root: str, *, follow: FollowMode = False
) -> DataFrame:
    """Maintain KPIs for each event-time hour, including arbitrarily late messages."""
    kpis = RunningKpis(
        messages.sparkSession, root, "hour_start", utc_month("hour_start")
    )
    payments = filter_with_event_time(decode_messages(messages)).select(
        period_start("event_time", HOUR).alias("hour_start"),
        METHOD,
        "montant",
        "statut",
    )
    merge_micro_batches(
        payments, kpis.add, kpis.figures, f"{root}/checkpoint", follow=follow
    )
    return kpis.read().drop("last_increment")


def route_hourly(
    messages: DataFrame,
    root: str,
    policy: RoutingPolicy = DEFAULT_POLICY,
    *,
    follow: FollowMode = False,
) -> DataFrame:
    """Upsert one load or alert record for each hour of broker arrival time."""
    payments = decode_messages(messages, keep=["broker_timestamp"]).withColumn(
        "hour_start", period_start("broker_timestamp", HOUR)
    )
    keys = ["hour_start"]
    month = utc_month("hour_start")
    routed = route_batches(payments, policy, keys)
    return upsert_stream(
        routed, keys, month, root, settings=SMALL_STATE_SETTINGS, follow=follow
    )


def detect_failure_spikes(
    messages: DataFrame,
    root: str,
    *,
    length: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    min_attempts: int = 5,
    min_failure_share: float = 0.5,
    follow: FollowMode = False,
) -> DataFrame:
    """Maintain an alert for each sliding window and payment method with a high failure rate.

    Late messages are included and can raise or retract an alert for a past window. State is
    therefore retained indefinitely and stored on disk.
    """
    payments = filter_with_event_time(decode_messages(messages)).filter(
        F.col(METHOD).isNotNull()
    )
    window = F.window("event_time", _format_interval(length), _format_interval(slide))
    windows = (
        payments.groupBy(window.start.alias("window_start"), METHOD)
        .agg(F.count("*").alias("attempts"), F.count_if(is_failed()).alias("failed"))
        .withColumn("failure_share", F.col("failed") / F.col("attempts"))
    )
    is_spike = (F.col("attempts") >= min_attempts) & (
        F.col("failure_share") >= min_failure_share
    )
    keys = ["window_start", METHOD]
    month = utc_month("window_start")
    return upsert_stream(
        windows,
        keys,
        month,
        root,
        keep=is_spike,
        settings=LARGE_STATE_SETTINGS,
        follow=follow,
    )
