"""Tests for value standardisation and dead-letter recovery. The malformed values are synthetic."""

import json
from datetime import datetime

from tests.builders import NAN, NOON, as_json, landed, message, make_payment
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.operators.metrics import METHOD
from tillroll.operators.repairs import standardise
from tillroll.schema import FIELDS
from tillroll.streaming.triage import recover_dead_letters

UUID = "0123abcd-0000-4000-8000-00000000000f"


def test_standardise_changes_only_documented_variants_and_is_idempotent(spark):
    cases = [
        ({}, {}, NOON, None),
        ({"id_transaction": UUID.upper()}, {"id_transaction": UUID}, NOON, "ID"),
        ({"id_transaction": f"{UUID.upper()}\n"}, {}, NOON, None),
        (
            {"montant": NAN, "statut": "failed "},
            {"montant": None, "statut": "FAILED"},
            NOON,
            "AMOUNT,STATUS",
        ),
        ({METHOD: "\xa0carte\xa0BANCAIRE"}, {METHOD: "Carte Bancaire"}, NOON, "METHOD"),
        ({METHOD: "PayPal\t", "statut": "ſUCCESS"}, {}, NOON, None),
        (
            {"event_timestamp": "02/06/2026 23:59"},
            {},
            datetime(2026, 6, 2, 23, 59),
            "TIME",
        ),
        (
            {"event_timestamp": "0000000001500"},
            {},
            datetime(1970, 1, 1, 0, 0, 1, 500_000),
            "TIME",
        ),
        ({"event_timestamp": "31/06/2026 12:00"}, {}, None, None),
        ({"event_timestamp": "1780315200"}, {}, None, None),
        (dict.fromkeys(FIELDS), {}, None, None),
    ]
    rows = [make_payment(**overrides) for overrides, *_ in cases]
    expected = [
        (*map((row | changed_fields).get, FIELDS), *derived_values)
        for row, (_, changed_fields, *derived_values) in zip(rows, cases)
    ]
    standardised_df = standardise(landed(spark, rows))
    assert_same_rows(
        collect_sorted_rows(standardised_df.drop("processing_timestamp")), expected
    )
    assert collect_sorted_rows(
        standardise(standardised_df), *FIELDS
    ) == collect_sorted_rows(standardised_df, *FIELDS)


def test_dead_letter_recovery_applies_only_supported_repairs_in_order(topic, out):
    payload = json.loads(as_json(make_payment()))
    uppercase_key_payload = {name.upper(): value for name, value in payload.items()}
    quoted_numbers = {"USER_ID": "-007", "MONTANT": "12,5"}
    cases = [
        ([payload], 1, 100.0, "UNWRAP", True),
        (
            [uppercase_key_payload | quoted_numbers],
            -7,
            12.5,
            "UNWRAP,RENAME,UNQUOTE",
            True,
        ),
        (payload | {"montant": "3"}, 1, 3.0, "UNQUOTE", True),
        (
            uppercase_key_payload | {"user_id": None, "montant": 5},
            None,
            5.0,
            "RENAME",
            False,
        ),
        ({"STATUT": None, "Montant": 1}, None, None, "RENAME", False),
        ([payload | {"montant": NAN}], 1, NAN, "UNWRAP", False),
        (
            payload | {"user_id": "2147483648", "montant": "1.234"},
            None,
            None,
            None,
            False,
        ),
        (payload | {"user_id": 1.0, "montant": " 1"}, None, None, None, False),
        ([payload, payload], None, None, None, False),
        ([json.dumps(payload)], None, None, None, False),
    ]
    messages = [message(json.dumps(content, indent=1)) for content, *_ in cases]
    result_dfs = recover_dead_letters(
        topic.deliver([*messages, message(make_payment())]), out
    )

    columns = ["msg_offset", "msg_value", "user_id", "montant", "repairs"]
    for df, expect_recovered in zip(result_dfs, (True, False)):
        expected = [
            (
                msg["msg_offset"],
                None if is_recovered else msg["msg_value"],
                *repaired_values,
            )
            for msg, (_, *repaired_values, is_recovered) in zip(messages, cases)
            if is_recovered == expect_recovered
        ]
        assert_same_rows(collect_sorted_rows(df, *columns), expected)
