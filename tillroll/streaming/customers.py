"""Streaming jobs for per-customer state, sessions and payment retries.

All three must accept arbitrarily late messages, so none uses a watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import money
from tillroll.functions.predicates import is_failed, is_high_value, is_success
from tillroll.functions.times import DAY, shift_timestamp, utc_date
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.days import collect_dates, filter_by_dates
from tillroll.operators.messages import decode_messages
from tillroll.operators.retries import (
    ATTEMPT_KEYS,
    PURCHASE_KEYS,
    RETRY_WINDOW,
    match_retries,
    payment_attempts,
)
from tillroll.operators.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from tillroll.operators.skew import is_busy
from tillroll.operators.versions import ID, TOPIC_ORDER
from tillroll.session import checkpoint
from tillroll.sources.changes import ChangeLog
from tillroll.sources.tables import Table
from tillroll.streaming.ingest import OFFSET_COLUMNS
from tillroll.streaming.sinks import (
    LARGE_STATE_SETTINGS,
    FollowMode,
    merge_micro_batches,
    upsert_stream,
)

SESSION = f"""
    user_id int, session_start timestamp, session_end timestamp, attempts bigint, failed bigint,
    paid_total {money.TOTAL_TYPE}, ds date
"""
FAILURE = """
    msg_partition bigint, msg_offset bigint, id_transaction string, user_id int, montant double,
    failed_at timestamp, retry_id string, retry_at timestamp, ds date
"""


def track_users(
    messages: DataFrame, root: str, *, buckets: int = 16, follow: FollowMode = False
) -> DataFrame:
    """Upsert one row per customer with running totals and their latest payment.

    The table is hash-partitioned by user. ``buckets`` must not change once the table exists.
    """
    payments = filter_with_user_id(decode_messages(messages, keep=TOPIC_ORDER))
    latest = F.max(F.struct(*TOPIC_ORDER, ID, "statut"))
    users = payments.groupBy("user_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_failed()).alias("failed"),
        F.count_if(is_high_value()).alias("high_value_count"),
        money.exact_sum(F.when(is_success(), F.col("montant")))
        .cast("double")
        .alias("paid_total"),
        latest["broker_timestamp"].alias("last_seen"),
        latest[ID].alias("last_id"),
        latest["statut"].alias("last_statut"),
    )
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    return upsert_stream(
        users, ["user_id"], bucket, root, settings=LARGE_STATE_SETTINGS, follow=follow
    )


def _get_covered_dates(df: DataFrame, start: Column, end: Column) -> list[str]:
    """Collect the dates covered by any row's ``start`` to ``end`` range, at most one per day."""
    epoch_days = F.sequence(F.unix_date(utc_date(start)), F.unix_date(utc_date(end)))
    days = df.select(F.explode(epoch_days).alias("day")).distinct()
    return collect_dates(days.select(F.date_from_unix_date("day").alias("ds")))


def track_sessions(
    messages: DataFrame,
    root: str,
    *,
    gap: timedelta = SESSION_GAP,
    follow: FollowMode = False,
) -> DataFrame:
    """Maintain a table of user sessions, extending or merging them as messages arrive.

    The table serves as the state store, because Spark's session window would send all of a hot
    user's messages to one task. Sessions are partitioned by end date; those longer than a day go
    to the null partition. Each micro-batch therefore reads only that partition and the dates near
    its messages, and writes only the sessions that changed.
    """
    schema = StructType.fromDDL(SESSION)
    keys = ["user_id", "session_start", "ds"]
    sessions = ChangeLog(messages.sparkSession, f"{root}/table", "ds", schema, keys)
    start = F.col("session_start")
    end = F.col("session_end")
    partition_date = F.when(end <= shift_timestamp(start, DAY), utc_date(end))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = checkpoint(build_partial_sessions(batch_df, gap))
        partitions = [
            None,
            *_get_covered_dates(
                partial_sessions,
                shift_timestamp(start, -gap),
                shift_timestamp(end, gap + DAY),
            ),
        ]
        existing = sessions.read(
            partitions, only=partial_sessions.select("user_id").distinct()
        )
        merged = merge_sessions(existing.drop("ds").unionByName(partial_sessions), gap)
        sessions.revise(existing, merged.withColumn("ds", partition_date), batch_id)

    payments = decode_messages(messages).drop(ID, "methode_paiement")
    merge_micro_batches(
        payments, merge_batch, sessions.log, f"{root}/checkpoint", follow=follow
    )
    return (
        sessions.read()
        .withColumn("paid_total", F.col("paid_total").cast("double"))
        .drop("ds")
    )


def track_retries(
    messages: DataFrame,
    root: str,
    *,
    retry_window: timedelta = RETRY_WINDOW,
    follow: FollowMode = False,
) -> DataFrame:
    """Maintain a table of failed payments, each with its successful retry if there is one.

    Attempts are logged by event date, so a failure and its retry may arrive in either order. Each
    micro-batch recomputes matches only for the affected purchases and dates, and writes only the
    failures that are new or whose retry has changed.
    """
    spark = messages.sparkSession
    event_time = F.col("event_time")
    attempt_stream = payment_attempts(
        decode_messages(messages, keep=OFFSET_COLUMNS)
    ).select(*OFFSET_COLUMNS, *ATTEMPT_KEYS, "statut", utc_date(event_time).alias("ds"))
    attempts = Table(spark, f"{root}/attempts", "ds", attempt_stream.schema)
    failures = ChangeLog(
        spark, f"{root}/failures", "ds", StructType.fromDDL(FAILURE), OFFSET_COLUMNS
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_attempts = checkpoint(batch_df)
        affected_dates = _get_covered_dates(
            new_attempts, shift_timestamp(event_time, -retry_window), event_time
        )
        lookahead_dates = _get_covered_dates(
            new_attempts, event_time, shift_timestamp(event_time, DAY)
        )
        purchases = new_attempts.select(*PURCHASE_KEYS).distinct()
        stored_attempts = attempts.read([*affected_dates, *lookahead_dates])
        # Sample for hot keys before the join, so sampling does not trigger the join's shuffle too.
        is_hot_key = is_busy(stored_attempts.unionByName(new_attempts), PURCHASE_KEYS)
        candidates = stored_attempts.join(purchases, list(PURCHASE_KEYS), "left_semi")
        if not attempts.has_reached(batch_id):
            attempts.append(new_attempts, position=batch_id)
            candidates = candidates.unionByName(new_attempts)
        matched = filter_by_dates(
            match_retries(candidates, retry_window, is_hot_key), affected_dates
        )
        existing = failures.read(affected_dates, only=purchases)
        failures.revise(
            existing, matched.withColumnRenamed("event_time", "failed_at"), batch_id
        )

    merge_micro_batches(
        attempt_stream, merge_batch, failures.log, f"{root}/checkpoint", follow=follow
    )
    return failures.read().drop("ds")
