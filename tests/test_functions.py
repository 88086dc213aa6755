"""Test column functions against exact arithmetic and Python's built-in parsers."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import NAN, make_df, message, make_payment
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.functions import money
from tillroll.functions.numbers import percentage, rounded_ratio
from tillroll.functions.payloads import parse_records
from tillroll.functions.times import (
    HOUR,
    event_time,
    period_start,
    run_timestamp,
    utc_date,
)
from tillroll.operators.messages import decode_messages, encode_messages, payload_text
from tillroll.schema import (
    FIELDS,
    MESSAGE_SCHEMA,
    STORED_TRANSACTION_SCHEMA,
    TRANSACTION_SCHEMA,
)

# Each example runs a Spark job, so limit the example count and disable shrinking.
few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

exact_amounts = st.integers(-(10**15) + 1, 10**15 - 1).flatmap(
    lambda unscaled: st.sampled_from(
        [Fraction(unscaled, 10**scale) for scale in (3, 4, 6)]
    )
)
json_scalars = (
    st.none() | st.booleans() | st.integers(-(2**40), 2**40) | st.text(max_size=8)
)
values = (
    json_scalars
    | st.lists(st.integers(0, 9), max_size=2)
    | st.just({"statut": "nested"})
)
json_objects = st.dictionaries(st.sampled_from([*FIELDS, "STATUT", "extra"]), values)


def test_percentages_round_half_to_even(spark):
    pairs_df = spark.range(1, 401).select(
        "id", F.explode(F.sequence(F.lit(0), "id")).alias("part")
    )
    for scale in (1, 2):
        pct_col = percentage(F.col("part"), F.col("id"), scale)
        for total, part, actual in collect_sorted_rows(
            pairs_df.withColumn("share", pct_col)
        ):
            assert actual == float(round(Fraction(100 * part, total), scale))


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("5.35", 2, 2.68),
        ("5.33", 2, 2.66),
        ("-5.35", 2, -2.68),
        ("-0.01", 2, 0.0),
        ("1", 0, None),
    ],
)
def test_means_round_half_to_even(spark, total, count, mean):
    ratio = rounded_ratio(F.lit(Decimal(total)), F.lit(count), 2)
    assert spark.range(1).select(ratio).first()[0] == mean


@few_examples
@given(st.lists(exact_amounts, min_size=20, max_size=200))
def test_totals_and_tax_are_exact(spark, amounts):
    df = make_df(
        spark, [make_payment(montant=float(amount)) for amount in amounts]
    ).repartition(3)
    assert Fraction(df.agg(money.exact_sum(F.col("montant"))).first()[0]) == sum(
        amounts
    )
    taxed_df = df.select(money.add_tax(money.amount_or_null()))
    assert sorted(row[0] for row in taxed_df.collect()) == sorted(
        float(round(amount * Fraction("1.2"), 2)) for amount in amounts
    )


def test_tax_is_exact_for_every_cent_and_rounding_tie(spark):
    micros_df = spark.range(-50_000, 50_001).select(
        F.explode(F.array("id", F.col("id") * 2500))
    )
    taxed_df = micros_df.withColumn("taxed", money.add_tax(F.col("col") / 1e6))
    for amount_micros, actual in collect_sorted_rows(taxed_df):
        assert actual == round(Fraction(amount_micros * 12, 100_000)) / 100


def test_large_amounts_are_summed_exactly(spark):
    amounts = [None, NAN, 1e12, -4.5e9 - 0.25, 9e17, 0.1]
    df = make_df(spark, [make_payment(montant=amount) for amount in amounts])
    result_df = df.agg(
        money.exact_sum(F.col("montant")),
        F.count(money.add_tax(money.amount_or_null())),
    )
    assert tuple(result_df.first()) == (Decimal("900000995499999999.85"), 4)


@pytest.mark.parametrize("amount", [1e18, -float("inf")])
def test_exact_sum_raises_on_out_of_range_amount(spark, amount):
    with pytest.raises(PySparkException, match="Cannot sum the amount"):
        make_df(spark, [make_payment(montant=amount)]).agg(
            money.exact_sum(F.col("montant"))
        ).collect()


def test_event_time_parses_only_valid_iso_timestamps(spark):
    expected = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2028-02-29T23:59:59.5": datetime(2028, 2, 29, 23, 59, 59, 500000),
        "0001-01-01T00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    }
    rejected = [
        "2026-02-29T00:00:00",
        "0000-01-01T00:00:00",
        "2026-06-01T23:59:60",
        "now",
        "2026",
    ]
    rejected += [
        "2026-06-01T12:00:00.",
        "2026-06-01T12:00:00+00:00",
        " 2026-06-01T12:00:00",
    ]
    expected |= dict.fromkeys(rejected)
    df = make_df(spark, [make_payment(event_timestamp=text) for text in expected])
    assert (
        dict(collect_sorted_rows(df.select("event_timestamp", event_time())))
        == expected
    )


def test_periods_use_utc_and_support_pre_epoch_timestamps(spark):
    df = make_df(spark, [make_payment(datetime(1969, 12, 31, 0, 59, 59))])
    actual = collect_sorted_rows(
        df.select(period_start(event_time(), HOUR), utc_date(event_time()))
    )
    assert actual == [(datetime(1969, 12, 31), datetime(1969, 12, 31).date())]


def test_run_timestamp_is_utc_string(spark):
    now = datetime(2026, 6, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    assert (
        spark.range(1).select(run_timestamp(now)).first()[0]
        == "2026-06-01T12:00:00.000000"
    )


def reference_decode(payload) -> tuple:
    """Extract the six fields from a parsed JSON value using the documented decoding rules."""

    def decode_field(name: str):
        value = payload.get(name) if isinstance(payload, dict) else None
        if name == "user_id":
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        if name == "montant":
            return float(value) if type(value) in (int, float) else None
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"))

    return tuple(map(decode_field, FIELDS))


@few_examples
@given(st.lists(json_objects | values, min_size=20, max_size=60))
def test_messages_and_array_elements_decode_identically(spark, payloads):
    expected = [reference_decode(payload) for payload in payloads]
    messages_df = make_df(
        spark, [message(json.dumps(payload)) for payload in payloads], MESSAGE_SCHEMA
    )
    assert_same_rows(collect_sorted_rows(decode_messages(messages_df)), expected)

    object_payloads = [payload for payload in payloads if isinstance(payload, dict)]
    arrays_df = make_df(
        spark,
        [message(json.dumps(array)) for array in (payloads, object_payloads)],
        MESSAGE_SCHEMA,
    )
    elements_df = arrays_df.select(
        F.inline(parse_records(payload_text(), TRANSACTION_SCHEMA))
    )
    assert_same_rows(
        collect_sorted_rows(elements_df),
        expected + [reference_decode(obj) for obj in object_payloads],
    )


def test_truncated_payload_decodes_to_all_nulls(spark):
    payload = '{"user_id": "x", "statut": "a\\"}", "extra": {"b": [1]}, "montant": 1.5}'
    truncated_df = make_df(
        spark,
        [message(payload[:length]) for length in range(len(payload))],
        MESSAGE_SCHEMA,
    )
    assert collect_sorted_rows(decode_messages(truncated_df).distinct()) == [
        (None,) * 6
    ]


def test_file_must_contain_exactly_one_json_array(spark):
    valid = '[{"user_id": "x", "statut": "],[]"}, 5, [], {"montant": NaN}]'
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [valid + suffix for suffix in ("]", ",", " x", valid, f",{valid}")]
    malformed += [
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[{},]",
        "{}",
        "null",
        '"[]"',
        '""',
    ]
    malformed += ["[{}],[]] junk", "[{}]} junk", '[{}], "more": 1', '[], "array": []']
    files_df = make_df(
        spark,
        [message(text) for text in [*malformed, f" {valid}\n", "[]"]],
        MESSAGE_SCHEMA,
    )
    sizes_df = files_df.select(
        payload_text(), F.array_size(parse_records(payload_text(), TRANSACTION_SCHEMA))
    )
    assert collect_sorted_rows(sizes_df.toDF("text", "size").dropna()) == [
        (f" {valid}\n", 4),
        ("[]", 0),
    ]


def test_nan_is_the_only_accepted_nonstandard_json_number(spark):
    expected = {
        '{"montant": NaN, "statut": "a"}': (NAN, "a"),
        '{"montant": NaN, "statut": NaN}': (NAN, "NaN"),
        '{"montant": -NaN, "statut": "a"}': (None, None),
        '{"statut": "a", NaN: 1}': (None, None),
        '{"statut": "\\\\", "x": "NaN", "montant": 1}': (1.0, "\\"),
        '{"montant": Infinity, "statut": "a"}': (None, None),
        '{"montant": 1, "statut": "a", "extra": [-INF]}': (None, None),
        '{"montant": "Infinity", "statut": "a"}': (None, "a"),
        '{"montant": 1e2, "statut": "\\" Infinity"}': (100.0, '" Infinity'),
    }
    messages_df = make_df(spark, [message(text) for text in expected], MESSAGE_SCHEMA)
    decoded_df = decode_messages(messages_df, keep=[payload_text().alias("text")])
    expected_rows = [(text, *fields) for text, fields in expected.items()]
    assert_same_rows(
        collect_sorted_rows(decoded_df, "text", "montant", "statut"), expected_rows
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.floats(allow_infinity=False)), min_size=10
    )
)
def test_encode_decode_round_trip(spark, pairs):
    df = make_df(
        spark, [make_payment(statut=status, montant=amount) for status, amount in pairs]
    )
    decoded_df = decode_messages(encode_messages(df), STORED_TRANSACTION_SCHEMA)
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        df.withColumn("montant", money.amount_or_null()), *FIELDS
    )
