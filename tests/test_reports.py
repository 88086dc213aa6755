"""Tests that compare reports on small inputs with hand-calculated results."""

import math
from datetime import date

import pytest

from tests.builders import (
    NAN,
    time_from_noon,
    make_daily_batch,
    june_date,
    make_extract_file,
    make_df,
    landed,
    message,
    make_payment,
)
from tests.datasets import write_tables
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.operators.skew import HOT_KEY_MIN_ROWS
from tillroll.operators.versions import daily_corrections
from tillroll.queries.catalogue import all_queries
from tillroll.schema import MESSAGE_SCHEMA


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            all_queries()[name].run(spark, write_tables(tmp_path, tables))
        )

    return run_report


def test_consumer_stalls_counts_backlog_regardless_of_ingestion_delay(report):
    resumed_at = time_from_noon(hours=5, minutes=59)
    rows = [
        make_payment(time_from_noon()),
        make_payment(time_from_noon(minutes=1), processing_timestamp=resumed_at),
    ]
    rows += [
        make_payment(
            time_from_noon(hours=2),
            processing_timestamp=time_from_noon(hours=6, minutes=1),
        )
    ] * 100
    rows += [
        make_payment(time_from_noon(hours=5), processing_timestamp=resumed_at),
        make_payment(time_from_noon(hours=20)),
    ]
    assert report("consumer_stalls", landed_transactions=rows) == [
        (time_from_noon(), resumed_at, 101)
    ]


def test_files_are_late_at_or_after_6am_next_day(report):
    def make_delivered_file(records, **offset):
        file = make_extract_file("raw_transactions_2026-06-01.json", records)
        return file | {"modified_at": time_from_noon(**offset)}

    files = [
        make_delivered_file(make_daily_batch(1, 3), hours=18, seconds=-1),
        make_delivered_file(make_daily_batch(1, 2), hours=18),
        make_delivered_file("[{", days=3),
    ]
    assert report("file_delivery_audit", raw_files=files) == [
        (june_date(1), 3, 2, 5, 2, time_from_noon(days=3))
    ]


def test_retry_recovery_reports_recovered_and_lost_amounts(report):
    rows = [
        make_payment(montant=amount, statut="FAILED") for amount in (10.0, 20.0, 40.0)
    ]
    rows += [
        make_payment(time_from_noon(minutes=10), montant=10.0),
        make_payment(time_from_noon(minutes=11), montant=20.0),
    ]
    actual = report(
        "retry_recovery_report", raw_transactions=rows, landed_transactions=rows
    )
    assert actual == [(june_date(1), "PayPal", 3, 1, 33.3, 10.0, 60.0)]


def test_drift_when_all_amounts_move_to_next_bin(report):
    rows = (
        make_daily_batch(1, 10, montant=50.0)
        + make_daily_batch(8, 10, montant=50.01)
        + make_daily_batch(16, 1, montant=NAN)
    )
    # Two bins swap proportions of 11/20 and 1/20, so each adds ln(11) / 2 to the drift score.
    expected = [
        (june_date(1), 10, 0, None),
        (june_date(8), 10, 10, math.log(11)),
        (june_date(16), 0, 0, None),
    ]
    assert_same_rows(report("amount_drift", raw_transactions=rows), expected)


def test_column_profile_computes_per_column_statistics(report):
    rows = [
        make_payment(id_transaction="é💶", user_id=-1, montant=NAN, statut=None),
        make_payment(
            id_transaction="", user_id=5, montant=2.5, statut=None, methode_paiement="x"
        ),
        make_payment(id_transaction="", user_id=None, montant=2.5, statut=None),
    ]
    assert [row[1:] for row in report("column_profile", raw_transactions=rows)] == [
        ("event_timestamp", 3, 0, 1, 3, None, None, 19),
        ("id_transaction", 3, 0, 2, 2, None, None, 2),
        ("methode_paiement", 3, 0, 2, 2, None, None, 6),
        ("montant", 3, 1, 1, 2, 2.5, 2.5, None),
        ("statut", 3, 3, 0, 0, None, None, None),
        ("user_id", 3, 1, 2, 1, -1.0, 5.0, None),
    ]


def test_revenue_trend_handles_missing_days_and_month_boundary(report):
    actual = report(
        "revenue_trend",
        raw_transactions=make_daily_batch(24, 2)
        + make_daily_batch(30, 1)
        + make_daily_batch(31, 3),
    )
    assert actual == [
        (june_date(24), 200.0, 200.0, 200.0, None),
        *[(june_date(day), 0.0, 200.0, 200.0, None) for day in range(25, 30)],
        (june_date(30), 100.0, 300.0, 300.0, None),
        (june_date(31), 300.0, 400.0, 300.0, 50.0),
    ]


def test_tax_report_deduplicates_and_rounds_per_payment(report):
    duplicate = make_payment(montant=300.01)
    rows = [
        duplicate,
        duplicate | {"ds": june_date(40)},
        make_payment(statut="FAILED"),
        make_payment(montant=NAN),
    ]
    rows += make_daily_batch(2, 3, montant=0.02)
    assert report("monthly_tax_report", raw_transactions=rows) == [
        (date(2026, 6, 1), "PayPal", 4, 1, 300.07, 60.0, 360.07)
    ]


def test_restatement_counts_only_new_late_arriving_rows(report):
    duplicate = make_payment()
    rows = [
        duplicate,
        duplicate | {"ds": june_date(9)},
        make_payment(ds=june_date(4), montant=0.005),
    ]
    rows += [
        make_payment(ds=june_date(2), montant=20.0),
        make_payment(event_timestamp="soon"),
    ]
    actual = report("late_row_restatement", raw_transactions=rows)
    assert actual == [(june_date(1), 1, 2, 100.0, 120.0, 3)]


def test_retention_counts_paying_customers_once_per_week(report):
    visits = [(1, 1), (7, 1), (15, 1), (7, 2), (8, 3), (8, None)]
    rows = [make_payment(ds=june_date(day), user_id=user_id) for day, user_id in visits]
    rows.append(make_payment(ds=june_date(8), user_id=2, statut="FAILED"))
    assert report("weekly_retention", raw_transactions=rows) == [
        (june_date(1), 0, 2, 2, 1.0),
        (june_date(1), 2, 1, 2, 0.5),
        (june_date(8), 0, 1, 1, 1.0),
    ]


def test_payment_methods_rank_by_count_then_code_point(report):
    rows = [
        make_payment(methode_paiement=method) for method in ("b", "b", "a", "B", None)
    ]
    assert report("payment_method_counts", raw_transactions=rows) == [
        (june_date(1), "B", 1, 0.25, 2),
        (june_date(1), "a", 1, 0.25, 3),
        (june_date(1), "b", 2, 0.5, 1),
    ]


def test_topic_key_audit_reports_key_statistics_per_partition(report):
    messages = [message(make_payment(), msg_key=key) for key in (b"1", b"01", None)]
    messages.append(message("{", msg_partition=1, msg_key=None))
    assert report("topic_key_audit", topic_messages=messages) == [
        (0, 3, 1.5, 1, 2, "3031", 1, 1),
        (1, 1, 0.5, 1, 0, None, 0, 0),
    ]


def test_schema_drift_reports_payload_fields_and_types(report):
    payloads = ['{"montant": NaN}', '{"montant": "1", "x": {"y": 1}}', '{"montant": 2}']
    payloads.append('[{"z": 1}]')
    messages = [
        message(payload, time_from_noon(hours=hour))
        for hour, payload in enumerate(payloads)
    ]
    assert report("payload_schema_drift", topic_messages=messages) == [
        ("montant", "number", 2, time_from_noon(), time_from_noon(hours=2), True),
        (
            "montant",
            "string",
            1,
            time_from_noon(hours=1),
            time_from_noon(hours=1),
            False,
        ),
        ("x", "object", 1, time_from_noon(hours=1), time_from_noon(hours=1), False),
    ]


@pytest.mark.parametrize("busy_rows", [HOT_KEY_MIN_ROWS, 2])
def test_daily_corrections_track_versions_across_table_and_topic(spark, busy_rows):
    def make_version(hours: float, status: str | None, amount: float | None) -> dict:
        return make_payment(
            time_from_noon(hours=hours),
            id_transaction="a",
            statut=status,
            montant=amount,
        )

    landed_rows = [
        make_version(0, None, None),
        make_version(0.5, "FAILED", 10.0),
        make_version(3, "FAILED", 10.0),
    ]
    landed_rows += [
        make_version(4, "FAILED", 99.0),
        make_version(4, "SUCCESS", 10.0),
        make_payment(),
    ]
    messages = [
        message(make_version(24, "SUCCESS", NAN)),
        message(make_version(25, "SUCCESS", None)),
    ]
    corrections_df = daily_corrections(
        landed(spark, landed_rows), make_df(spark, messages, MESSAGE_SCHEMA), busy_rows
    )
    assert collect_sorted_rows(corrections_df) == [
        (june_date(1), 2, 1, 2, 1, 10.0, 10.0),
        (june_date(2), 1, 1, 0, 1, -10.0, -10.0),
    ]
