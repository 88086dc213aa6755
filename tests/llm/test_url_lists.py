"""Tests for the point-in-time URL filter against a change log replay. All hosts are fictitious."""

import random
from datetime import UTC, datetime

import pyarrow as pa

from tests.builders import time_from_noon
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals

TIME = pa.timestamp("us", UTC)
ENTRY_SCHEMA = pa.schema(
    [("pattern", pa.string()), ("action", pa.string()), ("listed_at", TIME)]
)
CAPTURE_SCHEMA = pa.schema([("url", pa.string()), ("fetched_at", TIME)])


def table(spark, schema, rows):
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def test_builds_validity_intervals_from_log_entries(spark):
    log = [
        ("A.example.", "block", time_from_noon()),
        ("a.example/", "block", time_from_noon(days=20)),
        ("a.example", "remove", time_from_noon(days=30)),
        ("a.example", "remove", time_from_noon(days=40)),
        ("a.example", "allow", time_from_noon(days=40)),
        ("b.example", "remove", time_from_noon()),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(table(spark, ENTRY_SCHEMA, log))
    ) == [
        ("a.example", "allow", time_from_noon(days=40), None),
        ("a.example", "block", time_from_noon(), time_from_noon(days=30)),
    ]


def test_classification_matches_log_replay(spark):
    rng = random.Random(0)
    hosts = ["a.example", "m.a.example", "x.m.a.example", "ma.example"]
    paths = ["", "/en", "/en/news", "/english"]

    def sample_event() -> tuple[str, str, datetime]:
        return (
            rng.choice(hosts),
            rng.choice(paths),
            time_from_noon(days=rng.randrange(60)),
        )

    def classify_by_replay(
        host: str, path: str, fetched_at: datetime
    ) -> tuple[str | None, bool]:
        state = {}
        for domain, prefix, listed_at, rank in sorted(log, key=lambda entry: entry[2:]):
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{prefix}/"
            )
            if is_match and listed_at <= fetched_at:
                state[len(domain), len(prefix), domain + prefix] = ACTIONS[rank]
        best_match = max(
            (key for key, action in state.items() if action != "remove"), default=None
        )
        return (
            (best_match[2], state[best_match] == "block")
            if best_match
            else (None, False)
        )

    log = [(*sample_event(), rng.choice([0, 0, 1, 2])) for _ in range(90)]
    captures = [sample_event() for _ in range(400)]
    classified_df = classify_captures(
        table(
            spark,
            CAPTURE_SCHEMA,
            [
                (f"https://{host}{path}", fetched_at)
                for host, path, fetched_at in captures
            ],
        ),
        table(
            spark,
            ENTRY_SCHEMA,
            [
                (host + path, ACTIONS[rank], listed_at)
                for host, path, listed_at, rank in log
            ],
        ),
    )
    expected = [
        (f"https://{row[0]}{row[1]}", row[2], *classify_by_replay(*row))
        for row in captures
    ]
    assert_same_rows(collect_sorted_rows(classified_df.drop("listed_since")), expected)


def test_classify_captures_handles_edge_cases(spark, assert_built_in):
    log = [("a.example", "block", time_from_noon())] * 2 + [
        ("a.example", "allow", time_from_noon())
    ]
    log += [
        (None, "block", time_from_noon()),
        ("", "block", time_from_noon()),
        ("[::1]/x", "block", time_from_noon()),
    ]
    log += [
        ("b.example", None, time_from_noon()),
        ("b.example", "ban", time_from_noon()),
        ("b.example", "block", None),
    ]
    cases = [
        *[(" HTTP://user@WWW.A.Example.:8080/Path?q#top", time_from_noon(), True)] * 2,
        ("a.example", time_from_noon(microseconds=-1), False),
        ("a.example", None, False),
        ("http://" + "x." * 5000 + "a.example" + "/y" * 5000, time_from_noon(), True),
        ("http://[::1]:80/x/y", time_from_noon(), True),
        ("http://a.example@b.example/a.example?a.example", time_from_noon(), False),
        *[(url, time_from_noon(), False) for url in (None, "", "/a.example")],
    ]
    captures_df = with_conflicting_columns(table(spark, CAPTURE_SCHEMA, cases))
    classified_df = classify_captures(
        captures_df, with_conflicting_columns(table(spark, ENTRY_SCHEMA, log))
    )
    assert_same_rows(
        collect_sorted_rows(classified_df, "url", "fetched_at", "blocked"), cases
    )
    assert_columns_preserved(classified_df)
    assert_built_in(classified_df)


def test_empty_tables(spark):
    captures = [("a.example", time_from_noon())]
    log = [("a.example", "block", time_from_noon())]
    unmatched_df = classify_captures(
        table(spark, CAPTURE_SCHEMA, captures), table(spark, ENTRY_SCHEMA, [])
    )
    assert collect_sorted_rows(unmatched_df, "blocked") == [(False,)]
    assert (
        classify_captures(
            table(spark, CAPTURE_SCHEMA, []), table(spark, ENTRY_SCHEMA, log)
        ).collect()
        == []
    )
