"""Tests for output tables, file formats, topics and shared storage."""

import csv
import json
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    NAN,
    NOON,
    as_json,
    make_daily_batch,
    june_date,
    make_df,
    make_payment,
)
from tests.support import assert_same_rows, collect_sorted_rows, count_rows_per_day
from tillroll.operators.enrich import enrich
from tillroll.operators.messages import decode_messages, encode_messages
from tillroll.operators.validation import split_valid
from tillroll.plans.intake import read_extract_files
from tillroll.schema import CLEAN_SCHEMA, FIELDS, MESSAGE_SCHEMA, RAW_SCHEMA
from tillroll.session import CHECKPOINT_SETTING, create_scratch_folder, shared_folder
from tillroll.sources.changes import ChangeLog
from tillroll.sources.extracts import (
    clean_csv_table,
    raw_json_table,
    read_drop_folder,
    write_clean,
    write_raw,
)
from tillroll.sources.folders import Folder
from tillroll.sources.synthetic import synthetic_transactions
from tillroll.sources.tables import RowCountMismatch, Table
from tillroll.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka

SPECIAL_CHARACTERS = "a ,\"'\\\n\r\t#\0é💶\ufeff\u2028"


def read_table_lines(table: Table) -> list[str]:
    files = [
        file
        for folder in table.current_folders()
        for file in Path(folder).glob("part-*")
    ]
    return [line for file in files for line in file.read_text().splitlines()]


def test_replace_preserves_other_partitions(spark, out):
    table = Table(spark, out, "ds")
    table.replace(
        make_df(
            spark,
            [*make_daily_batch(1, 2), *make_daily_batch(2, 3), make_payment(ds=None)],
        )
    )
    snapshot_df = table.read()
    original_folders = table.current_folders()

    assert table.replace(make_df(spark, make_daily_batch(2, 1))) == ["2026-06-02"]

    assert count_rows_per_day(table) == {june_date(1): 2, june_date(2): 1, None: 1}
    assert table.superseded_folders() == [
        folder for folder in original_folders if folder.endswith("06-02")
    ]
    assert len(set(original_folders) & set(table.current_folders())) == 2
    assert snapshot_df.count() == 6


def test_replace_drops_listed_partitions_without_new_rows(spark, out):
    table = Table(spark, out, "ds")
    table.replace(
        make_df(
            spark,
            [*make_daily_batch(1, 2), *make_daily_batch(2, 3), make_payment(ds=None)],
        )
    )
    table.replace(make_df(spark, []), [june_date(1), None])
    assert count_rows_per_day(table) == {june_date(2): 3}


def test_failed_write_leaves_table_unchanged(spark, out):
    table = Table(spark, out, "ds")
    df = make_df(spark, make_daily_batch(1, 4))
    table.replace(df, position=1)
    failing_df = df.withColumn("statut", F.raise_error("disk full").cast("string"))
    with pytest.raises(PySparkException):
        table.replace(failing_df, position=2)
    assert (collect_sorted_rows(table.read()), table.position()) == (
        collect_sorted_rows(df),
        1,
    )


def test_failed_file_manifest_write_leaves_table_unchanged(spark, out, monkeypatch):
    table = Table(spark, out, "ds")
    original_write_text = Folder.write_text
    table.replace(make_df(spark, make_daily_batch(1, 4)), position=1)

    def fail_on_manifest_write(folder, name, text):
        if name.endswith(".compact"):
            raise OSError("disk full")
        original_write_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_on_manifest_write)
        table.replace(make_df(spark, make_daily_batch(1, 9)), position=2)
    assert (spark.read.parquet(out).count(), table.position()) == (4, 1)
    table.replace(make_df(spark, make_daily_batch(2, 1)))
    assert (spark.read.parquet(out).count(), table.position()) == (5, 1)


def test_write_with_row_count_mismatch_is_not_committed(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a folder with 100% odd name"), "ds")
    table.replace(make_df(spark, make_daily_batch(1, 4)), expected_rows=4)
    with pytest.raises(RowCountMismatch):
        table.replace(make_df(spark, make_daily_batch(1, 2)), expected_rows=3)
    assert count_rows_per_day(table) == {june_date(1): 4}


@pytest.mark.parametrize(("max_appends", "stored_rows"), [(200, 7), (1, 4)])
def test_upsert_updates_inserts_and_deletes_by_key(
    spark, out, monkeypatch, max_appends, stored_rows
):
    def make_amounts_df(*pairs):
        return make_df(
            spark,
            [
                make_payment(user_id=user_id, montant=amount)
                for user_id, amount in pairs
            ],
        )

    monkeypatch.setattr("tillroll.sources.tables.MAX_APPENDS", max_appends)
    table = ChangeLog(spark, out, "ds", RAW_SCHEMA, ["user_id"])
    table.upsert(make_amounts_df((1, 1.0), (2, 2.0), (3, 3.0), (None, 4.0)), 0)
    table.upsert(
        make_amounts_df((2, 0.0), (None, 5.0), (6, 6.0)), 1, keep=F.col("montant") > 0
    )
    assert dict(collect_sorted_rows(table.read(), "user_id", "montant")) == {
        1: 1.0,
        3: 3.0,
        None: 5.0,
        6: 6.0,
    }
    assert table.log.read().count() == stored_rows


def test_appends_over_limit_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr("tillroll.sources.tables.MAX_APPENDS", 2)
    table = Table(spark, out, "ds")
    for day in (1, 1, 2, 1):
        table.append(make_df(spark, make_daily_batch(day, 2)))
    assert count_rows_per_day(table) == {june_date(1): 6, june_date(2): 2}
    assert len(table.current_folders()) == 2


def test_missing_table_reads_as_empty_only_with_schema(spark, out):
    assert Table(spark, out, "ds", RAW_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, out, "ds").read()


def test_special_characters_round_trip_through_json_and_csv(spark, out):
    strings = [
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    pairs = [(value, value) for value in [None, "NA", "null", "\\N", *strings]]
    df = make_df(
        spark,
        [
            make_payment(id_transaction=transaction_id, statut=status)
            for transaction_id, status in pairs
        ],
    )
    raw_table = raw_json_table(spark, f"{out}/raw")
    clean_table = clean_csv_table(spark, f"{out}/clean")
    write_raw(df, raw_table)
    write_clean(enrich(df), clean_table)
    assert_same_rows(
        collect_sorted_rows(raw_table.read(), "id_transaction", "statut"), pairs
    )
    empty_as_null = [
        (transaction_id or None, status or None) for transaction_id, status in pairs
    ]
    assert_same_rows(
        collect_sorted_rows(clean_table.read(), "id_transaction", "statut"),
        empty_as_null,
    )


def test_write_raw_outputs_transaction_fields_as_standard_json(spark, out):
    row = make_payment(montant=NAN, statut="é")
    write_raw(make_df(spark, [row]), raw_json_table(spark, out))
    [line] = read_table_lines(raw_json_table(spark, out))
    assert json.loads(line) == {name: row[name] for name in FIELDS} | {"montant": None}


def test_write_clean_outputs_standard_csv_and_returns_counts(spark, out):
    rows = [
        make_payment(montant=300.0),
        make_payment(montant=300.01, statut='a "b", c'),
    ]
    write_result = write_clean(
        enrich(make_df(spark, rows), NOON), clean_csv_table(spark, out)
    )
    assert write_result == (["2026-06-01"], 2, 1)
    header, *lines = csv.reader(read_table_lines(clean_csv_table(spark, out)))
    assert header == CLEAN_SCHEMA.names[1:]
    assert sorted(line[4:] for line in lines) == [
        [
            "SUCCESS",
            "2026-06-01T12:00:00",
            "360.0",
            "false",
            "2026-06-01T12:00:00.000000",
        ],
        [
            'a "b", c',
            "2026-06-01T12:00:00",
            "360.01",
            "true",
            "2026-06-01T12:00:00.000000",
        ],
    ]


def test_task_retries_do_not_affect_output_or_counts(spark, out):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = enrich(make_df(spark, make_daily_batch(1, 30, anomalies=7))).coalesce(2)
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    assert write_clean(flaky_df, clean_csv_table(spark, out), arranged=True) == (
        ["2026-06-01"],
        30,
        7,
    )
    assert collect_sorted_rows(
        clean_csv_table(spark, out).read()
    ) == collect_sorted_rows(df)


def test_drop_folder_ingestion_loads_valid_files_and_records_rejects(
    spark, tmp_path, out
):
    valid_json = json.dumps(
        [json.loads(as_json(row)) for row in make_daily_batch(1, 3)], indent=2
    )
    contents = {
        "01.json": valid_json,
        "02.json": valid_json[:-9],
        "03.json": "",
        "01.json.tmp": valid_json,
    }
    folder = tmp_path / "drop" / "till 1"
    folder.mkdir(parents=True)
    for suffix, text in contents.items():
        (folder / f"raw_transactions_2026-06-{suffix}").write_text(text)

    rejected_table = Table(spark, out)
    records_df = read_extract_files(
        read_drop_folder(spark, str(folder.parent)), rejected_table
    )

    assert (
        collect_sorted_rows(records_df, "ds", "montant") == [(june_date(1), 100.0)] * 3
    )
    assert collect_sorted_rows(rejected_table.read(), "ds", "outcome") == [
        (None, "STRAY"),
        (june_date(2), "UNREADABLE"),
        (june_date(3), "UNREADABLE"),
    ]


def test_published_messages_are_keyed_and_partitioned_by_user(spark, out):
    rows = [
        make_payment(user_id=user_id, montant=NAN)
        for user_id in [*range(40), *range(40), None]
    ]
    topic = FolderTopic(out)
    topic.publish(encode_messages(make_df(spark, rows)))

    published = decode_messages(topic.read(spark), keep=MESSAGE_SCHEMA.names).collect()
    assert len(published) == len(rows)
    assert len({(msg.msg_key, msg.msg_partition) for msg in published}) == 41
    for msg in published:
        assert 0 <= msg.msg_partition < 12
        assert msg.msg_key == (
            None if msg.user_id is None else str(msg.user_id).encode()
        )
        assert tuple(json.loads(msg.msg_value)) == FIELDS
        assert json.loads(msg.msg_value)["montant"] is None


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss():
    options = KafkaTopic("broker:9092", "payments").read_options()
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "payments",
        "earliest",
    )
    assert options["failOnDataLoss"] == "false"


def test_kafka_records_convert_to_messages_and_back(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    messages_df = from_kafka(
        spark.createDataFrame([(b"1", b"{}", 2, 3, NOON)], kafka_schema)
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert to_kafka(messages_df).first().asDict() == {"key": b"1", "value": b"{}"}


def test_synthetic_transactions_are_valid_varied_and_deterministic(spark):
    df = synthetic_transactions(spark, june_date(1), 5000, seed=3)
    assert split_valid(df)[1].count() == 0
    distinct_count_exprs = map(
        F.count_distinct, ["id_transaction", "user_id", "methode_paiement"]
    )
    *distinct_counts, failed_count, mean_amount = df.agg(
        *distinct_count_exprs, F.count_if(F.col("statut") == "FAILED"), F.avg("montant")
    ).first()
    assert distinct_counts == [5000, 100, 3]
    assert (failed_count, mean_amount) == (
        pytest.approx(500, abs=80),
        pytest.approx(255, abs=10),
    )
    assert df.filter(~F.col("event_timestamp").startswith("2026-06-01T")).count() == 0
    assert (
        synthetic_transactions(spark, june_date(1), 70, seed=3).subtract(df).count()
        == 0
    )
    assert (
        synthetic_transactions(spark, june_date(1), 70, seed=4).intersect(df).count()
        == 0
    )


def test_scratch_folders_are_created_under_shared_folder(spark):
    first_path = create_scratch_folder(spark, "job")
    second_path = create_scratch_folder(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(shared_folder(spark))
    assert spark.conf.get(CHECKPOINT_SETTING, "") in first_path


def test_shared_folder_config_is_optional_only_in_local_mode():
    def make_mock_session(master: str) -> Mock:
        session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
        session.sparkContext.getCheckpointDir.return_value = None
        return session

    assert Path(shared_folder(make_mock_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_mock_session("yarn"))
