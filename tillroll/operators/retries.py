"""Match failed payments to the successful retries that recovered them."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.numbers import percentage
from tillroll.functions.predicates import has_amount, is_failed, is_one_of, is_success
from tillroll.functions.times import (
    MINUTE,
    duration_to_micros,
    micros_between,
    period_number,
    shift_timestamp,
    utc_date,
)
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.enrich import filter_with_event_time
from tillroll.operators.skew import is_busy, salted_join
from tillroll.operators.versions import ID, filter_with_id
from tillroll.schema import FIELDS, STATUSES

RETRY_WINDOW = 10 * MINUTE
RETRY_WINDOWS_PER_SLICE = 6
PURCHASE_KEYS = ("user_id", "montant")
ATTEMPT_KEYS = (*PURCHASE_KEYS, "event_time", ID)


def payment_attempts(transactions: DataFrame) -> DataFrame:
    """Return the failed and successful payments that have all fields required for matching."""
    attempts = filter_with_id(filter_with_user_id(transactions)).filter(
        has_amount() & is_one_of("statut", STATUSES)
    )
    return filter_with_event_time(attempts)


def match_retries(
    attempts: DataFrame, max_delay: timedelta = RETRY_WINDOW, busy: Column | None = None
) -> DataFrame:
    """Return every failed attempt with its ``retry_id`` and ``retry_at`` (null if not recovered).

    The retry is the earliest later success with the same user and amount but a different id, at
    most ``max_delay`` after the failure. A window in descending time order finds it without a
    self-join. This takes one shuffle, except for hot keys, whose rows are spread across tasks.
    ``busy`` is the hot key predicate; if omitted, it is derived from ``attempts``.
    """
    if busy is None:
        busy = is_busy(attempts, PURCHASE_KEYS)
    hot_key_matches = _match_in_slices(attempts.filter(busy), max_delay)
    return hot_key_matches.unionByName(
        _match_within_partitions(attempts.filter(~busy), PURCHASE_KEYS, max_delay)
    )


def _match_in_slices(attempts: DataFrame, max_delay: timedelta) -> DataFrame:
    """Match retries per time slice, replicating successes near a slice's start to the previous slice.

    Records are deduplicated before matching, then each retry is joined back to all duplicates.
    """
    slice_duration = RETRY_WINDOWS_PER_SLICE * max_delay
    lookback_start = F.when(
        is_success(), shift_timestamp("event_time", -max_delay)
    ).otherwise(F.col("event_time"))
    slices = F.sequence(
        period_number(lookback_start, slice_duration),
        period_number("event_time", slice_duration),
    )
    timeline = (
        attempts.select(*ATTEMPT_KEYS, "statut")
        .distinct()
        .withColumn("slice", F.explode(slices))
    )
    matched = _match_within_partitions(timeline, [*PURCHASE_KEYS, "slice"], max_delay)
    recovered = matched.filter(F.col("retry_at").isNotNull()).drop("slice")
    return salted_join(
        attempts.filter(is_failed()).drop("statut"), recovered, ATTEMPT_KEYS, "left"
    )


def _match_within_partitions(
    attempts: DataFrame, partition_cols: Sequence[str], max_delay: timedelta
) -> DataFrame:
    """Match each failed attempt to its retry among attempts with the same ``partition_cols``."""
    detail_cols = attempts.drop(*partition_cols, "event_time", "statut").columns
    # Shuffle all columns for failures, but only the event time and id for successes.
    timeline = attempts.select(
        *partition_cols,
        "event_time",
        F.when(is_failed(), F.struct(*detail_cols)).alias("failure"),
        F.when(is_success(), F.struct("event_time", ID)).alias("success"),
    )
    failure = F.col("failure")
    success = F.col("success")
    # Failures sort first on ties, so their frame excludes successes with the same timestamp.
    lookahead_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc("event_time"), success.desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = timeline.withColumn(
        "next", F.last(success, ignorenulls=True).over(lookahead_window)
    )
    # If the next success has the same id as the failure, use the first one with a different id.
    next_with_different_id = F.when(
        F.col(f"next.{ID}") != F.coalesce(failure[ID], success[ID]), F.col("next")
    )
    fallback_retry = F.last(
        F.when(success.isNotNull(), next_with_different_id), ignorenulls=True
    ).over(lookahead_window)
    timeline = timeline.withColumn(
        "retry", F.coalesce(next_with_different_id, fallback_retry)
    )
    failures = timeline.filter(failure.isNotNull()).select(
        *partition_cols, "event_time", "failure.*", "retry"
    )

    has_all_keys = reduce(and_, [F.col(name).isNotNull() for name in ATTEMPT_KEYS])
    is_within_max_delay = micros_between(
        "event_time", "retry.event_time"
    ) <= duration_to_micros(max_delay)
    retry = F.when(has_all_keys & is_within_max_delay, F.col("retry"))
    return failures.withColumns(
        {"retry_id": retry[ID], "retry_at": retry.event_time}
    ).drop("retry")


def recovery_report(transactions: DataFrame) -> DataFrame:
    """Report the count and amount of failed payments recovered by retries, per event date and method."""
    failures = match_retries(payment_attempts(transactions.select(*FIELDS))).distinct()
    is_recovered = F.col("retry_at").isNotNull()
    amount = F.col("montant")
    return failures.groupBy(
        utc_date("event_time").alias("event_date"), "methode_paiement"
    ).agg(
        F.count("*").alias("failures"),
        F.count_if(is_recovered).alias("recovered"),
        percentage(F.count_if(is_recovered), F.count("*"), 1).alias(
            "recovery_rate_pct"
        ),
        money.round_to_cents(money.exact_sum(F.when(is_recovered, amount))).alias(
            "recovered_amount"
        ),
        money.round_to_cents(money.exact_sum(F.when(~is_recovered, amount))).alias(
            "unrecovered_amount"
        ),
    )
