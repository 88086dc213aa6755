"""Tests that retry matching minimises shuffles and gives the same result for any set of hot keys."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, time_from_noon, make_df, message, make_payment
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.test_execution import get_query_plan, get_plan_operators
from tests.test_streaming import run_with_interruptions
from tillroll.operators.enrich import with_event_time
from tillroll.operators.retries import match_retries, payment_attempts
from tillroll.operators.skew import HOT_KEY_MIN_ROWS
from tillroll.queries.streams import STREAM_RETRY_MATCHING_SQL
from tillroll.streaming import customers

PARAMETRIZE_HOT_KEYS = pytest.mark.parametrize(
    "busy", ["false", "user_id <=> 1", "true"]
)


def test_matching_without_hot_keys_uses_one_shuffle(spark):
    df = make_df(
        spark, [make_payment(statut="FAILED"), make_payment(time_from_noon(minutes=1))]
    )
    operators = get_plan_operators(get_query_plan(match_retries(payment_attempts(df))))
    assert operators.count("Exchange") == 1
    assert not [operator for operator in operators if "Join" in operator]


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark):
    df = make_df(
        spark,
        [
            make_payment(statut="FAILED"),
            make_payment(time_from_noon(minutes=1), id_transaction="retry"),
        ],
    )
    duplicates_df = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(HOT_KEY_MIN_ROWS)))
    )
    matched_df = match_retries(payment_attempts(duplicates_df))
    operators = get_plan_operators(get_query_plan(matched_df))
    assert operators.index("HashAggregate") < operators.index("Window")
    assert collect_sorted_rows(matched_df.groupBy("retry_id").count()) == [
        ("retry", HOT_KEY_MIN_ROWS)
    ]


@PARAMETRIZE_HOT_KEYS
def test_retry_matches_equal_brute_force_results(spark, busy):
    rng = random.Random(3)
    rows = [
        make_payment(
            time_from_noon(minutes=rng.randrange(200)),
            id_transaction=rng.choice(["", "a", "a", "b"]),
            user_id=rng.choice([1, 2]),
            montant=rng.choice([0.0, -0.0, 20.0]),
            statut=rng.choice(["SUCCESS", "FAILED"]),
        )
        for _ in range(400)
    ]
    rows += rows[::3]

    def get_attempts(status: str) -> list[tuple]:
        fields = ("user_id", "montant", "processing_timestamp", "id_transaction")
        return [
            tuple(row[name] for name in fields)
            for row in rows
            if row["statut"] == status
        ]

    def find_earliest_retry(user_id, amount, failed_at, failed_id) -> tuple:
        candidates = [
            (retry_at, retry_id)
            for *purchase_key, retry_at, retry_id in get_attempts("SUCCESS")
            if purchase_key == [user_id, amount]
            and retry_id != failed_id
            and failed_at < retry_at <= failed_at + timedelta(minutes=10)
        ]
        return min(candidates, default=(None, None))

    matched_df = match_retries(
        payment_attempts(make_df(spark, rows)), busy=F.expr(busy)
    )
    columns = (
        "user_id",
        "montant",
        "event_time",
        "id_transaction",
        "retry_at",
        "retry_id",
    )
    assert_same_rows(
        collect_sorted_rows(matched_df, *columns),
        [failure + find_earliest_retry(*failure) for failure in get_attempts("FAILED")],
    )


@PARAMETRIZE_HOT_KEYS
def test_failure_with_null_key_is_kept_unmatched(spark, busy):
    keys = ("user_id", "montant", "event_timestamp", "id_transaction")
    failures = [make_payment(statut="FAILED", **{name: None}) for name in keys]
    successes = [
        make_payment(time_from_noon(minutes=minutes), **overrides)
        for minutes in (1, 2)
        for overrides in ({}, {"user_id": None}, {"montant": None})
    ]
    matched_df = match_retries(
        with_event_time(make_df(spark, failures + successes)), busy=F.expr(busy)
    )
    assert collect_sorted_rows(matched_df, "retry_id", "retry_at") == [
        (None, None)
    ] * len(keys)


def test_stream_keeps_duplicate_failures_and_skips_incomplete_records(topic, out):
    failure = make_payment(statut="FAILED")
    missing_values = [
        {"user_id": None},
        {"montant": NAN},
        {"id_transaction": None},
        {"event_timestamp": ""},
    ]
    rows = [
        failure,
        make_payment(time_from_noon(minutes=1), id_transaction=""),
        *[failure | overrides for overrides in missing_values],
    ]
    result_df = customers.track_retries(
        topic.deliver(list(map(message, [*rows, *rows, None]))), out
    )
    assert (
        collect_sorted_rows(result_df, "id_transaction", "retry_id")
        == [(failure["id_transaction"], "")] * 2
    )


def test_hot_key_retries_match_across_restarts(
    topic, awkward, awkward_dir, out, monkeypatch
):
    monkeypatch.setattr(
        customers, "is_busy", lambda df, keys: F.col("user_id") % 2 == 0
    )
    result_df = run_with_interruptions(
        customers.track_retries, topic, awkward["topic_messages"], out
    )
    assert_matches_sql(result_df, STREAM_RETRY_MATCHING_SQL, awkward_dir)
