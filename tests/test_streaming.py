"""Streaming jobs produce the same results regardless of batch boundaries, restarts or crashes."""

import random
from collections import Counter
from datetime import timedelta
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FileStreamSource,
    time_from_noon,
    simulate_crash_before_commit,
    make_df,
    message,
    make_payment,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tillroll.operators.messages import decode_messages, encode_messages
from tillroll.queries import streams
from tillroll.schema import EXTRACT_FILE_SCHEMA, FIELDS
from tillroll.sources.inputs import landed_transactions
from tillroll.sources.tables import Table
from tillroll.sources.topics import FolderTopic
from tillroll.streaming import customers, feeds, hourly, triage
from tillroll.streaming.closed_hours import DROP_COUNT_COLUMNS, publish_closed_hours
from tillroll.streaming.file_arrivals import load_arriving_files
from tillroll.streaming.hot_users import track_hot_users
from tillroll.streaming.ingest import LandingZone, ingest
from tillroll.streaming.sinks import merge_micro_batches, passes, run_stream


def repair(messages, output_dir):
    landed_df, unrecovered_df = triage.recover_dead_letters(messages, output_dir)
    return landed_df.union(unrecovered_df)


def land(messages, output_dir):
    return ingest(messages, f"{output_dir}/table", f"{output_dir}/checkpoint")


JOBS = {
    "ingest": (land, streams.STREAM_INGEST_SQL),
    "dedup": (
        lambda *args: triage.land_first_copies(*args).landed,
        streams.STREAM_DEDUP_SQL,
    ),
    "repairs": (repair, streams.DEAD_LETTER_REPAIR_SQL),
    "hourly_kpis": (hourly.track_hourly_kpis, streams.STREAM_HOURLY_KPIS_SQL),
    "hourly_routing": (hourly.route_hourly, streams.STREAM_QUALITY_ROUTING_SQL),
    "failure_spikes": (hourly.detect_failure_spikes, streams.STREAM_FAILURE_SPIKES_SQL),
    "users": (customers.track_users, streams.STREAM_USER_STATE_SQL),
    "sessions": (customers.track_sessions, streams.STREAM_USER_SESSIONS_SQL),
    "retries": (customers.track_retries, streams.STREAM_RETRY_MATCHING_SQL),
}


def run_with_interruptions(
    job, source: FileStreamSource, rows: list[dict], output_dir: str
):
    """Run a job on three batches, simulate a crash after the second, and return the last result."""
    job(source.deliver(rows[0::3]), output_dir)
    job(source.deliver(rows[1::3]), output_dir)
    simulate_crash_before_commit(f"{output_dir}/checkpoint")
    return job(source.deliver(rows[2::3]), output_dir)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_and_crashes(
    topic, awkward, awkward_dir, out, name
):
    job, expected_sql = JOBS[name]
    result = run_with_interruptions(job, topic, awkward["topic_messages"], out)
    assert_matches_sql(result, expected_sql, awkward_dir)


@pytest.mark.parametrize("job", [triage.divert_dead_letters, triage.divert_untimely])
def test_each_message_is_routed_to_exactly_one_table(topic, awkward, out, job):
    tables = run_with_interruptions(job, topic, awkward["topic_messages"], out)
    single_run = job(topic.deliver([]), f"{out}-again")
    assert collect_sorted_rows(tables.set_aside, "msg_offset") == collect_sorted_rows(
        single_run.set_aside, "msg_offset"
    )
    assert tables.landed.count() + tables.set_aside.count() == len(
        awkward["topic_messages"]
    )


def test_history_alerts_are_correct_after_restarts(
    spark, topic, awkward, awkward_dir, out
):
    def job(messages, output_dir):
        return feeds.flag_anomalies_against_history(
            messages, landed_transactions(spark, awkward_dir), output_dir
        )

    alerts = run_with_interruptions(job, topic, awkward["topic_messages"], out)
    assert_matches_sql(alerts, streams.STREAM_HISTORY_ANOMALIES_SQL, awkward_dir)


def test_review_topic_receives_each_message_exactly_once(
    spark, topic, awkward, awkward_dir, out
):
    review_topic = FolderTopic(f"{out}/review")

    def job(messages, output_dir):
        feeds.republish_high_value_transactions(
            messages, review_topic, f"{output_dir}/checkpoint"
        )

    run_with_interruptions(job, topic, awkward["topic_messages"], out)
    expected_sql = (
        f"SELECT * EXCLUDE (key_text) FROM ({streams.STREAM_HIGH_VALUE_FEED_SQL})"
    )
    published = decode_messages(review_topic.read(spark), feeds.REVIEW_SCHEMA)
    assert_matches_sql(published, expected_sql, awkward_dir)


def test_no_file_is_loaded_twice(spark, tmp_path, awkward, awkward_dir, out):
    source = FileStreamSource(spark, tmp_path / "drop", EXTRACT_FILE_SCHEMA)
    records, ledger = run_with_interruptions(
        load_arriving_files, source, awkward["raw_files"], out
    )
    assert_matches_sql(ledger, streams.STREAM_FILE_ARRIVALS_SQL, awkward_dir)
    loaded_files = collect_sorted_rows(
        ledger.filter("outcome = 'LOADED'"), "file_path", "ds", "record_count"
    )
    assert (
        collect_sorted_rows(records.groupBy("file_path", "ds").count()) == loaded_files
    )


def test_restart_appends_only_new_messages_with_new_processing_timestamp(topic, out):
    def count_rows_and_timestamps(df):
        return df.count(), df.select("processing_timestamp").dropna().distinct().count()

    valid_payment = make_payment()
    assert count_rows_and_timestamps(
        land(topic.deliver([message(valid_payment), message("{")]), out)
    ) == (2, 1)
    assert count_rows_and_timestamps(land(topic.deliver([]), out)) == (2, 1)
    assert count_rows_and_timestamps(
        land(topic.deliver([message(valid_payment), message("{")]), out)
    ) == (4, 2)


def test_reset_replays_topic_with_updated_schema(spark, topic, out):
    zone = LandingZone(spark, out)
    messages = topic.deliver([message('{"user_id": 1, "canal": "web"}'), message(None)])
    before = zone.ingest(messages)
    zone.reset()
    after = zone.ingest(messages, streams.TRANSACTION_WITH_CHANNEL)
    assert collect_sorted_rows(after, "user_id", "canal") == [(None, None), (1, "web")]
    assert collect_sorted_rows(after, *FIELDS) == collect_sorted_rows(before, *FIELDS)


def test_stream_is_stopped_on_timeout_and_failure(spark, topic, out):
    def fail_batch(*_):
        raise OSError("disk full")

    messages = topic.deliver([message(make_payment())])
    noop_writer = messages.writeStream.format("noop")
    run_stream(
        spark, noop_writer, f"{out}/timed", follow=timedelta(seconds=5), timeout=1
    )
    with pytest.raises(StreamingQueryException):
        run_stream(
            spark,
            messages.writeStream.foreachBatch(fail_batch),
            f"{out}/failing",
            follow=True,
        )
    assert spark.streams.active == []


def test_job_repeats_only_in_follow_mode():
    assert len(list(passes(False))) == 1
    assert len(list(islice(passes(timedelta(milliseconds=1)), 3))) == 3


def test_resuming_table_from_different_checkpoint_fails(spark, topic, out):
    table = Table(spark, f"{out}/table")

    def run(checkpoint):
        def append_batch(batch_df, batch_id):
            table.append(batch_df, position=batch_id)

        merge_micro_batches(
            topic.deliver([message(make_payment())]),
            append_batch,
            table,
            f"{out}/{checkpoint}",
        )

    run("first")
    run("first")
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        run("second")
    assert table.read().count() == 2


def test_dead_letters_preserve_original_bytes(topic, out):
    messages = [message(b"\xff\x00", msg_key=b"\xfe"), message(make_payment(statut=""))]
    tables = triage.divert_dead_letters(topic.deliver(messages), out)
    assert collect_sorted_rows(tables.set_aside, "msg_key", "msg_value") == [
        (b"\xfe", b"\xff\x00")
    ]
    assert collect_sorted_rows(tables.landed, "statut") == [("",)]


def test_dedup_quarantines_all_messages_without_id(spark, topic, out):
    original_conf = spark.conf.getAll
    zero_payment = make_payment(montant=0.0)
    payloads = ["{}", "{}", zero_payment, zero_payment | {"montant": -0.0}]
    tables = triage.land_first_copies(
        topic.deliver([message(payload) for payload in payloads]), out
    )
    assert (tables.landed.count(), tables.set_aside.count()) == (1, 2)
    assert spark.conf.getAll == original_conf


def test_state_store_is_configured_for_state_size(topic, tmp_path):
    messages = topic.deliver(
        [message(make_payment(user_id=user_id)) for user_id in range(200)]
    )
    hourly.route_hourly(messages, str(tmp_path / "hours"))
    users = customers.track_users(messages, str(tmp_path / "users"), buckets=2)
    assert len(list(tmp_path.glob("hours/checkpoint/state/0/[0-9]*"))) == 4
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "users/checkpoint/offsets/0").read_text()
    )
    assert len(users.inputFiles()) == 2


def test_late_successes_retract_failure_spike_alerts(topic, out):
    failures = [message(make_payment(statut="FAILED")) for _ in range(5)]
    assert hourly.detect_failure_spikes(topic.deliver(failures), out).count() == 4
    successes = [message(make_payment(), time_from_noon(days=9)) for _ in range(6)]
    assert hourly.detect_failure_spikes(topic.deliver(successes), out).count() == 0


def test_late_messages_update_and_merge_sessions_of_any_length(topic, out):
    def update_sessions(*half_hour_offsets):
        messages = [
            message(make_payment(time_from_noon(minutes=30 * offset)))
            for offset in half_hour_offsets
        ]
        sessions_df = customers.track_sessions(topic.deliver(messages), out)
        return collect_sorted_rows(
            sessions_df, "session_start", "session_end", "attempts"
        )

    assert update_sessions(*range(48), *range(49, 200)) == [
        (time_from_noon(), time_from_noon(hours=23.5), 48),
        (time_from_noon(hours=24.5), time_from_noon(hours=99.5), 151),
    ]
    assert update_sessions(-1)[0] == (
        time_from_noon(hours=-0.5),
        time_from_noon(hours=23.5),
        49,
    )
    assert update_sessions(48) == [
        (time_from_noon(hours=-0.5), time_from_noon(hours=99.5), 201)
    ]
    assert update_sessions(0) == [
        (time_from_noon(hours=-0.5), time_from_noon(hours=99.5), 202)
    ]


def test_retry_is_earliest_subsequent_success_with_different_id(topic, out):
    failed_at = time_from_noon(hours=11, minutes=55)

    def make_attempt(
        user_id: int, transaction_id: str, minutes: float, **fields
    ) -> dict:
        event_time = failed_at + timedelta(minutes=minutes)
        return message(
            make_payment(
                event_time, user_id=user_id, id_transaction=transaction_id, **fields
            )
        )

    def match_retries(*messages) -> dict:
        retries_df = customers.track_retries(topic.deliver(list(messages)), out)
        return dict(collect_sorted_rows(retries_df, "user_id", "retry_id"))

    assert match_retries(
        *[make_attempt(user_id, "own", 0, statut="FAILED") for user_id in (1, 2, 3, 4)],
        make_attempt(1, "at once", 0),
        make_attempt(1, "too late", 10.001),
        make_attempt(1, "other amount", 1, montant=99.99),
        make_attempt(2, "own", 1),
        make_attempt(2, "own", 2),
        make_attempt(2, "z", 2),
        make_attempt(2, "a", 3),
        make_attempt(3, "b", 6),
    ) == {1: None, 2: "z", 3: "b", 4: None}
    after_midnight = [make_attempt(3, "a", 6), make_attempt(4, "just in time", 10)]
    assert match_retries(*after_midnight) == {
        1: None,
        2: "z",
        3: "a",
        4: "just in time",
    }


def test_closed_hours_are_published_once_with_drop_counts(topic, out):
    def publish_and_collect(*messages):
        final_df = publish_closed_hours(topic.deliver(list(messages)), out).filter(
            "is_final"
        )
        return collect_sorted_rows(
            final_df,
            "hour_start",
            "total_transactions",
            "avg_montant",
            *DROP_COUNT_COLUMNS.values(),
        )

    on_time = message(
        make_payment(time_from_noon(minutes=59), montant=50.0),
        time_from_noon(minutes=119),
    )
    assert (
        publish_and_collect(
            message(make_payment(time_from_noon(days=3650)), time_from_noon()),
            message(make_payment()),
            message("{"),
        )
        == []
    )

    noon_row = (time_from_noon(), 2, 75.0, 0, 1, 1, 0)
    assert publish_and_collect(
        on_time, message(make_payment(time_from_noon(minutes=136)))
    ) == [noon_row]

    simulate_crash_before_commit(f"{out}/checkpoint")
    too_late = message(
        make_payment(time_from_noon(minutes=59)), time_from_noon(minutes=137)
    )
    two_pm_row = (time_from_noon(hours=2), 1, 100.0, 1, 0, 0, 0)
    assert publish_and_collect(
        too_late, message(make_payment(time_from_noon(hours=9)))
    ) == [noon_row, two_pm_row]


def test_partition_lag_is_tolerated_up_to_limit_then_counted_as_dropped(
    spark, topic, out
):
    for minute_offsets in ([0, 129], [59, 600], [58]):
        messages = [
            message(make_payment(time_from_noon(minutes=offset)))
            for offset in minute_offsets
        ]
        hourly_df = publish_closed_hours(topic.deliver(messages), out)
    assert collect_sorted_rows(
        hourly_df, "hour_start", "total_transactions", "dropped_overtaken", "is_final"
    ) == [
        (time_from_noon(), 2, 0, True),
        (time_from_noon(hours=2), 1, 0, True),
        (time_from_noon(hours=8), 0, 1, False),
        (time_from_noon(hours=10), 1, 0, False),
    ]
    assert spark.read.parquet(f"{out}/open").count() == 2


def test_out_of_order_backlog_across_batches_has_no_data_loss(
    topic, awkward, awkward_dir, out, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.inputs.BYTES_PER_BATCH", 1)
    rows = awkward["topic_messages"]
    for start in range(4):
        messages = topic.deliver(rows[start::4])
    hourly_df = publish_closed_hours(messages, out)
    assert Path(out, "checkpoint/commits/3").exists()
    assert_matches_sql(hourly_df, streams.STREAM_BOUNDED_LATENESS_KPIS_SQL, awkward_dir)
    assert sum(
        map(
            sum,
            collect_sorted_rows(
                hourly_df, "total_transactions", *DROP_COUNT_COLUMNS.values()
            ),
        )
    ) == len(rows)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (customers.track_users, "table"),
        (customers.track_sessions, "table"),
        (customers.track_retries, "failures"),
    ],
)
def test_single_row_upsert_into_large_table_writes_one_row(
    spark, topic, out, job, table
):
    failures = [
        make_payment(time_from_noon(hours=n % 3), user_id=n // 3, statut="FAILED")
        for n in range(3000)
    ]
    initial_count = job(topic.deliver(list(map(message, failures))), out).count()
    assert (
        job(
            topic.deliver(
                [message(make_payment(time_from_noon(minutes=1), user_id=7))]
            ),
            out,
        ).count()
        == initial_count
    )
    data_files = map(str, Path(out, table).rglob("part-*.parquet"))
    assert spark.read.parquet(*data_files).count() == initial_count + 1


def test_identical_messages_without_id_are_not_deduplicated_on_folder_topic(spark, out):
    folder_topic = FolderTopic(f"{out}/topic")
    folder_topic.publish(
        encode_messages(
            make_df(spark, [make_payment(id_transaction=None)] * 5).coalesce(2)
        )
    )
    assert (
        triage.land_first_copies(folder_topic.read_stream(spark), out).set_aside.count()
        == 5
    )


def test_hot_users_are_detected_with_bounded_state(spark, topic, out):
    user_ids = [1] * 900 + [2] * 300 + [3] * 140 + list(range(100, 1760))
    random.Random(0).shuffle(user_ids)
    messages = [message(f'{{"user_id": {user_id}}}') for user_id in user_ids] + [
        message(None)
    ]

    def job(stream, output_dir):
        return track_hot_users(stream, output_dir, min_share=0.1, capacity=40)

    hot_users = collect_sorted_rows(run_with_interruptions(job, topic, messages, out))
    assert [(user_id, total) for user_id, _, total in hot_users] == [
        (1, 3000),
        (2, 3000),
    ]
    assert all(
        0 <= Counter(user_ids)[user_id] - estimate <= 3000 / 41
        for user_id, estimate, _ in hot_users
    )
    assert Table(spark, f"{out}/summary").read().count() <= 41
