"""Finalized hourly KPIs, computed with bounded state and published exactly once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import (
    HOUR,
    MINUTE,
    duration_to_micros,
    micros_between,
    period_start,
    utc_month,
)
from tillroll.operators.latency import AHEAD, LATE, NO_TIME, with_timeliness
from tillroll.operators.messages import decode_messages
from tillroll.operators.metrics import (
    KPI_COLUMNS,
    METHOD,
    counter_aggs,
    kpis_from_counters,
    counter_merge_aggs,
)
from tillroll.sources.tables import Table
from tillroll.streaming.sinks import FollowMode, merge_micro_batches, passes

OVERTAKEN = "OVERTAKEN"
DROP_COUNT_COLUMNS = {
    LATE: "dropped_late",
    AHEAD: "dropped_ahead",
    NO_TIME: "dropped_no_time",
    OVERTAKEN: "dropped_overtaken",
}


def publish_closed_hours(
    messages: DataFrame,
    root: str,
    *,
    lateness: timedelta = HOUR,
    partition_lag: timedelta = 10 * MINUTE,
    follow: FollowMode = False,
) -> DataFrame:
    """Append the KPIs for each hourly window once it closes, ``lateness`` after its end.

    The watermark uses broker time and advances only after the topic is fully consumed, so backlog
    size and order do not affect the result. It is further delayed by ``partition_lag`` to allow for
    messages that are timestamped but not yet visible. Only open windows are kept in state.

    A message is dropped if it reached the broker too late for its window, has no event time, has a
    future event time, or is ``OVERTAKEN``: on time, but visible only after its window closed.
    Drops are counted by reason in the arrival hour, or in the first open hour if that has closed.

    Returns the published hours, flagged ``is_final``, together with the open ones, so that every
    message is counted exactly once.
    """
    spark = messages.sparkSession
    classified = _classify_timeliness(messages, lateness)
    counters = _tally(classified, None)
    state = Table(spark, f"{root}/open", schema=counters.schema)
    published = Table(
        spark,
        f"{root}/table",
        "part",
        _select_hourly_kpis(counters).schema,
        summary=True,
    )

    def read_open_counters() -> DataFrame:
        return state.read().filter(~_is_before("hour_start", published.position()))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined = read_open_counters().unionByName(
            _tally(batch_df, published.position())
        )
        merged = combined.groupBy("hour_start", METHOD).agg(
            *counter_merge_aggs(), *_drop_count_aggs(), F.max("newest").alias("newest")
        )
        state.replace(merged, position=batch_id)

    def finalize_hours() -> None:
        """Publish closed hours, storing the start of the first open hour as the table position."""
        if (max_broker_micros := state.read().agg(F.max("newest")).first()[0]) is None:
            return
        watermark = max_broker_micros - duration_to_micros(lateness + partition_lag)
        first_open_hour = watermark - watermark % duration_to_micros(HOUR)
        if not published.has_reached(first_open_hour):
            closed_counters = read_open_counters().filter(
                _is_before("hour_start", first_open_hour)
            )
            published.append(
                _select_hourly_kpis(closed_counters), position=first_open_hour
            )

    for _ in passes(follow):
        merge_micro_batches(classified, merge_batch, state, f"{root}/checkpoint")
        finalize_hours()
    hourly_kpis = (
        published.read()
        .unionByName(_select_hourly_kpis(read_open_counters()))
        .drop("part")
    )
    return hourly_kpis.withColumn(
        "is_final", _is_before("hour_start", published.position())
    )


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _is_before(column: str, micros: int | None) -> Column:
    return F.coalesce(F.col(column) < _micros_to_timestamp(micros), F.lit(False))


def _classify_timeliness(messages: DataFrame, lateness: timedelta) -> DataFrame:
    """Set ``verdict`` to each message's drop reason from stateless checks, or null if on time."""
    classified = with_timeliness(decode_messages(messages, keep=["broker_timestamp"]))
    since_hour_start = micros_between(
        period_start("event_time", HOUR), "broker_timestamp"
    )
    drop_reason = F.when(F.col("verdict").isin(AHEAD, NO_TIME), F.col("verdict")).when(
        since_hour_start >= duration_to_micros(HOUR + lateness), LATE
    )
    return classified.withColumn("verdict", drop_reason)


def _tally(classified: DataFrame, first_open_hour: int | None) -> DataFrame:
    """Aggregate counters, drop counts and the max broker time (``newest``) by hour and method."""
    closed_window_reason = F.when(_is_before("event_time", first_open_hour), OVERTAKEN)
    is_accepted = F.col("verdict").isNull()
    drop_time = F.greatest("broker_timestamp", _micros_to_timestamp(first_open_hour))
    window_time = F.when(is_accepted, F.col("event_time")).otherwise(drop_time)
    windowed = classified.withColumn(
        "verdict", F.coalesce("verdict", closed_window_reason)
    ).withColumns(
        {
            name: F.when(is_accepted, F.col(name))
            for name in (METHOD, "montant", "statut")
        }
        | {"hour_start": period_start(window_time, HOUR)}
    )
    drop_aggs = [
        F.count_if(F.col("verdict") == reason).alias(name)
        for reason, name in DROP_COUNT_COLUMNS.items()
    ]
    max_broker_micros = F.max(F.unix_micros("broker_timestamp")).alias("newest")
    total_dropped = sum(map(F.col, DROP_COUNT_COLUMNS.values()))
    counters = windowed.groupBy("hour_start", METHOD).agg(
        *counter_aggs(), *drop_aggs, max_broker_micros
    )
    accepted_counts = {
        name: F.col(name) - total_dropped for name in ("total_rows", "missing_count")
    }
    return counters.withColumns(accepted_counts)


def _drop_count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in DROP_COUNT_COLUMNS.values()]


def _select_hourly_kpis(counters: DataFrame) -> DataFrame:
    hourly_kpis = kpis_from_counters(counters, ["hour_start"], _drop_count_aggs())
    month = utc_month("hour_start").alias("part")
    return hourly_kpis.select(
        "hour_start", *KPI_COLUMNS, *DROP_COUNT_COLUMNS.values(), month
    )
