"""Small synthetic input tables with many ties, boundary values and dirty records."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    NAN,
    to_arrow_table,
    as_json,
    time_from_noon,
    make_daily_batch,
    june_date,
    make_extract_file,
    message,
    make_payment,
)
from tillroll.schema import (
    EXTRACT_FILE_SCHEMA,
    LANDED_SCHEMA,
    MESSAGE_SCHEMA,
    PAYMENT_METHODS,
    RAW_SCHEMA,
    SCHEDULED_RUN_SCHEMA,
)

SCHEMAS = {
    "raw_transactions": RAW_SCHEMA,
    "landed_transactions": LANDED_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "raw_files": EXTRACT_FILE_SCHEMA,
    "scheduled_runs": SCHEDULED_RUN_SCHEMA,
}

AMOUNTS = [10.0, 50.0, 50.0, 50.0, 50.01, 55.0, 300.0, 400.0, 400.01, 500.0]

# Deliberately corrupted values.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    'a "b", c',
    "x\\",
    "two\nlines",
    "é",
    "￮",
    "💶",
]
DIRTY_VALUES = {
    "id_transaction": [
        None,
        "",
        "a",
        "A",
        "b",
        "c",
        "d",
        "0" * 8 + "-0000" * 4 + "0" * 8,
    ],
    "user_id": [None, 0, -1, 2**31 - 1, 2**31, 2**53 + 1],
    "montant": [
        None,
        NAN,
        0.0,
        -0.0,
        -20.5,
        2.675,
        0.000001,
        10.0375,
        500.000001,
        4.5e9 + 0.01,
    ],
    "methode_paiement": [*EDGE_CASE_STRINGS, "paypal", " PayPal"],
    "statut": [*EDGE_CASE_STRINGS, "success", "SUCCESS "],
    "event_timestamp": [
        None,
        "",
        "2026-06-01",
        "2026-06-01 12:00:00",
        "2026-06-01T12:00:00Z",
        "2026-06-01T12:00:00\n",
        "2026-06-01T12:00:00.1234567",
        "2026-06-01T24:00:00",
        "2026-02-30T12:00:00",
        "1969-12-31T23:59:59.5",
        "1582-10-10T00:00:00",
        "2036-02-07T06:28:16",
        "9999-12-31T23:59:59.999999",
    ],
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe{",
    "null",
    "{}",
    "not json",
    '[{"id_transaction": "in an array"}]',
    '{"id_transaction": "cut", "user_id": 1',
    '{"ID_TRANSACTION": "upper"}',
    '{"id_transaction": 5, "user_id": "1", "montant": "12.5", "statut": true}',
    '{"id_transaction": "n", "user_id": 1.0, "montant": 301, "canal": "web"}',
    '{"id_transaction": "NaN", "montant": NaN, "extra": {"statut": "x"}, "list": [NaN]}',
    '{"user\\u005fid": 2, "montant": {"montant": 1}, "canal": 7, "": null}',
]


def make_edge_case_payments(seed: int, count: int) -> list[dict]:
    """Generate payments with few distinct users, amounts and timestamps, clustered around midnight."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        event_time = time_from_noon(
            days=rng.choice([0, 1, 2, 8, 29]),
            hours=rng.choice([11, 12]),
            minutes=rng.choice([0, 1, 2, 10, 20, 50, 51, 59]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        row = make_payment(
            event_time,
            ds=event_time.date() + timedelta(days=rng.choice([0, 0, 0, 0, 1, 3])),
            user_id=rng.choice([17, 17, 17, 1, 2, 3, 4, 5, 6]),
            montant=rng.choice(AMOUNTS),
            methode_paiement=rng.choice(PAYMENT_METHODS),
            statut=rng.choice(["SUCCESS", "FAILED"]),
            processing_timestamp=event_time
            + timedelta(minutes=rng.choice([-6, -5, 0, 1, 60, 61])),
        )
        for column, values in DIRTY_VALUES.items():
            if rng.random() < 0.1:
                row[column] = rng.choice(values)
        if rows and rng.random() < 0.1:
            row["id_transaction"] = rng.choice(rows)["id_transaction"]
        rows.extend([row] * rng.choice([1, 1, 1, 1, 1, 2, 3]))
    return rows


def make_edge_case_messages(rows: list[dict], seed: int) -> list[dict]:
    rng = random.Random(seed)
    messages = [message(content) for content in [*rows, *MALFORMED_PAYLOADS]]
    rng.shuffle(messages)
    offsets = {0: 0, 1: 99_990, 7: 2**40}
    for msg in messages:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 150_000])
        key = rng.choice([None, b"", b"1", b"17", b"\xff"])
        msg.update(msg_partition=partition, msg_offset=offsets[partition], msg_key=key)
    return [*messages, message(rows[0], msg_partition=9, msg_key=None)]


def make_edge_case_files(rows: list[dict]) -> list[dict]:
    def make_daily_file(day: int, content: list[dict] | str) -> dict:
        return make_extract_file(f"raw_transactions_{june_date(day)}.json", content)

    double_encoded_row = json.dumps(as_json(rows[0]))
    return [
        make_daily_file(1, rows),
        make_daily_file(2, make_daily_batch(2, 6))
        | {"modified_at": time_from_noon(hours=42)},
        make_daily_file(2, make_daily_batch(2, 4, methode_paiement=""))
        | {"modified_at": time_from_noon(hours=42, seconds=-1)},
        make_daily_file(2, " []\n"),
        make_daily_file(3, make_daily_batch(3, 12)),
        make_daily_file(3, f"[{as_json(rows[0])}, {{"),
        make_daily_file(4, ""),
        make_daily_file(5, "[]"),
        make_daily_file(6, as_json(rows[0])),
        make_daily_file(
            7,
            f'[1, null, {double_encoded_row}, [{{"user_id": 3}}], {{"montant": NaN}}, {{}}]',
        ),
        make_daily_file(
            8,
            '[{"user_id": {"statut": "x"}, "montant": [1], "statut": 5}, {"user_id": 2}]',
        ),
        make_extract_file("raw_transactions_2026-06-31.json", make_daily_batch(1, 2)),
        make_extract_file(
            "raw_transactions_2026-06-01.json.tmp", make_daily_batch(1, 2)
        ),
        make_extract_file(
            "old_raw_transactions_2026-06-01.json", make_daily_batch(1, 2)
        ),
        make_extract_file(
            "raw_transactions_2026-06-01.json/latest", make_daily_batch(1, 2)
        ),
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    boundary_payments = [
        *make_daily_batch(14, 9),
        *make_daily_batch(15, 10, methode_paiement=None),
        *make_daily_batch(16, 20, anomalies=4),
        *make_daily_batch(17, 20, anomalies=3),
        *make_daily_batch(18, 32, anomalies=1, methode_paiement=""),
        *make_daily_batch(19, 40, anomalies=9),
        *make_daily_batch(20, 2, processing_timestamp=time_from_noon(days=19, hours=3)),
        *make_daily_batch(21, 12, montant=None, user_id=None),
    ]
    payments = [*make_edge_case_payments(seed=1, count=700), *boundary_payments]
    run_states_by_day = {
        0: ["success"],
        1: ["failed", "success"],
        2: ["running", None],
        17: ["Success"],
    }
    return {
        "raw_transactions": payments[30:],
        "landed_transactions": payments[::2],
        "topic_messages": make_edge_case_messages(
            [*payments[1::2], *payments[:100:2]], seed=2
        ),
        "raw_files": make_edge_case_files(payments[:200]),
        "scheduled_runs": [
            {
                "run_id": f"r{day}",
                "try_number": attempt,
                "ds": june_date(day),
                "run_state": state,
            }
            for day, states in run_states_by_day.items()
            for attempt, state in enumerate(states, start=1)
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
