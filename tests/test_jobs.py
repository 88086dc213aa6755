"""Test batch job outputs, reruns and idempotency."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    NAN,
    NOON,
    FileStreamSource,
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
from tests.support import assert_same_rows, collect_sorted_rows, count_rows_per_day
from tillroll.operators.gate import QualityGateError
from tillroll.operators.routing import RoutingPolicy
from tillroll.plans.daily_close import DailyClose
from tillroll.plans.daily_etl import DailyEtl
from tillroll.plans.intake import quarantine_invalid_rows
from tillroll.plans.landed import compact, deduplicate, upsert_messages
from tillroll.plans.running_kpis import daily_kpis, refresh_daily_kpis
from tillroll.plans.topic_to_warehouse import TopicToWarehouse
from tillroll.plans.warehouse import Warehouse
from tillroll.queries.etl import daily_etl_rerun
from tillroll.schema import EXTRACT_FILE_SCHEMA, FIELDS, LANDED_SCHEMA, MESSAGE_SCHEMA
from tillroll.sources.tables import Table


def get_partition_dir(table: Table, day: int) -> str:
    [partition_dir] = [
        path for path in table.current_folders() if path.endswith(str(june_date(day)))
    ]
    return partition_dir


def test_failed_day_keeps_its_csv_and_does_not_block_other_days(spark, out):
    job = DailyEtl(spark, out)
    summary_df = job.run(
        make_df(
            spark, [*make_daily_batch(1, 10), *make_daily_batch(2, 3, statut="PENDING")]
        )
    )
    assert collect_sorted_rows(summary_df, "ds", "rules_violated", "total_revenue") == [
        (june_date(1), 0, 1000.0),
        (june_date(2), 2, None),
    ]
    assert (
        count_rows_per_day(job.raw)
        == count_rows_per_day(job.clean)
        == {june_date(1): 10, june_date(2): 3}
    )
    assert collect_sorted_rows(job.violations.read(), "ds", "message") == [
        (june_date(2), "STATUT: invalid values found: ['PENDING']"),
        (june_date(2), "VOLUME: row_count=3 < 10"),
    ]


def test_single_day_rerun_overwrites_only_its_partitions(spark, out):
    job = DailyEtl(spark, out)
    job.run(make_df(spark, [*make_daily_batch(1, 10), *make_daily_batch(2, 3)]))
    original_dir = get_partition_dir(job.clean, 1)

    summary_df = job.run_day(
        make_df(spark, [*make_daily_batch(1, 99), *make_daily_batch(2, 11)]),
        june_date(2),
    )

    assert collect_sorted_rows(summary_df, "ds", "gate_passed") == [
        (june_date(2), True)
    ]
    assert (
        count_rows_per_day(job.raw)
        == count_rows_per_day(job.clean)
        == {june_date(1): 10, june_date(2): 11}
    )
    assert get_partition_dir(job.clean, 1) == original_dir
    assert job.violations.read().count() == 0
    assert collect_sorted_rows(job.summaries.read(), "ds", "total_revenue") == [
        (june_date(1), 1000),
        (june_date(2), 1100),
    ]


def test_summary_is_written_for_every_day(spark, out):
    DailyEtl(spark, out).process(
        make_df(spark, [row for day in range(150) for row in make_daily_batch(day, 10)])
    )
    summary_df = spark.read.parquet(f"{out}/summaries")
    assert collect_sorted_rows(summary_df, "ds", "total_revenue") == [
        (june_date(day), 1000.0) for day in range(150)
    ]


def test_daily_close_rerun_overwrites_only_that_day(spark, out):
    job = DailyClose(spark, out)
    closed_df = job.close_all(
        make_df(
            spark,
            [
                *make_daily_batch(1, 100),
                *make_daily_batch(3, 12, montant=None, statut="?"),
            ],
        )
    )
    assert collect_sorted_rows(closed_df) == [
        (june_date(1), 100, True, None, 10_000.0, 100.0, 100.0, "PayPal", None),
        (june_date(2), 0, False, "VOLUME", None, None, None, None, "HIGH"),
        (june_date(3), 12, False, "NULLS,STATUT", None, None, None, None, "MEDIUM"),
    ]

    job.close_day(make_df(spark, make_daily_batch(2, 500)), june_date(2))
    with pytest.raises(QualityGateError, match="RANGE,VOLUME"):
        job.close_day(make_df(spark, []), june_date(4))

    counts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{out}/days"), "ds", "total_transactions"
        )
    )
    assert counts == {
        june_date(1): 100,
        june_date(2): 500,
        june_date(3): 12,
        june_date(4): 0,
    }
    assert count_rows_per_day(job.notices.loads) == {june_date(1): 1, june_date(2): 1}
    assert count_rows_per_day(job.notices.alerts) == {june_date(3): 1, june_date(4): 1}


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        (make_daily_batch(1, 12, montant=NAN), "NULLS: 12 null values"),
        (make_daily_batch(2, 12), "row_count=0 < 10"),
    ],
)
def test_run_day_raises_on_quality_gate_failure(spark, out, rows, complaint):
    with pytest.raises(QualityGateError, match=complaint):
        DailyEtl(spark, out).run_day(make_df(spark, rows), june_date(1))


def test_rerun_empties_partition_when_all_rows_are_invalid(spark, out):
    df = make_df(
        spark,
        [
            *make_daily_batch(1, 10),
            *make_daily_batch(2, 10),
            *make_daily_batch(2, 2, statut=None),
        ],
    )
    df = df.union(make_df(spark, make_daily_batch(3, 4, montant=None)))
    job = DailyEtl(spark, out)
    first_run_df = job.process(df)
    original_dir = get_partition_dir(job.clean, 1)

    job.rerun_without_offenders(df, first_run_df)

    assert count_rows_per_day(job.clean) == {june_date(1): 10, june_date(2): 10}
    assert count_rows_per_day(job.quarantine) == {june_date(2): 2, june_date(3): 4}
    assert get_partition_dir(job.clean, 1) == original_dir


def test_rerun_report_matches_stored_row_counts(spark, out):
    rows = [
        *make_daily_batch(1, 10),
        *make_daily_batch(2, 11),
        *make_daily_batch(2, 2, statut=""),
        *make_daily_batch(3, 4, montant=NAN),
    ]
    df = make_df(spark, rows)
    job = DailyEtl(spark, out)
    report_df = job.rerun_without_offenders(df, job.process(df))
    assert dict(
        collect_sorted_rows(report_df, "ds", "stored_rows")
    ) == count_rows_per_day(job.clean) | {june_date(3): 0}


def test_rerun_detects_single_invalid_row_and_counts_duplicates(spark, tmp_path):
    invalid_overrides = [
        {"montant": None},
        {"montant": NAN},
        {"statut": None},
        {"statut": "SUCCESS "},
    ]
    rows = [
        *make_daily_batch(1, 5, id_transaction=None) * 2,
        *make_daily_batch(2, 3),
        *make_daily_batch(3, 1, statut="") * 2,
    ]
    for day, overrides in enumerate(invalid_overrides, 4):
        rows += [
            *make_daily_batch(day, 5, methode_paiement=None) * 2,
            *make_daily_batch(day, 1, **overrides),
        ]
    report_df = daily_etl_rerun(
        spark, write_tables(tmp_path, {"raw_transactions": rows})
    )
    assert collect_sorted_rows(report_df) == [
        (june_date(1), 1, 0, 10, True, 1000.0),
        (june_date(2), 1, 0, 3, False, None),
        (june_date(3), 2, 2, 0, False, None),
        *[(june_date(day), 2, 1, 10, True, 1000.0) for day in (4, 5, 6, 7)],
    ]


def test_backfill_writes_only_pending_days(spark, out):
    run_log = [
        (june_date(1), "success"),
        (june_date(2), "failed"),
        (june_date(2), None),
    ]
    runs_df = spark.createDataFrame(run_log, "ds date, run_state string")
    job = DailyEtl(spark, out)
    job.backfill(
        make_df(
            spark,
            [
                *make_daily_batch(1, 10),
                *make_daily_batch(2, 11),
                *make_daily_batch(3, 2),
            ],
        ),
        runs_df,
    )
    assert count_rows_per_day(job.clean) == {june_date(2): 11, june_date(3): 2}


def test_unreadable_file_is_reported_and_its_day_is_skipped(spark, out):
    truncated_file = make_extract_file(
        "raw_transactions_2026-06-02.json", '[{"user_id": 1},'
    )
    valid_files = [
        make_extract_file(
            f"raw_transactions_{june_date(day)}.json", make_daily_batch(day, 10)
        )
        for day in (1, 2)
    ]
    job = DailyEtl(spark, out)
    job.run_from_files(
        make_df(spark, [truncated_file, *valid_files], EXTRACT_FILE_SCHEMA)
    )
    assert collect_sorted_rows(job.unreadable_files.read()) == [
        (june_date(2), truncated_file["file_path"])
    ]
    assert count_rows_per_day(job.clean) == {june_date(1): 10}


def test_corrected_day_is_removed_from_quarantine(spark, out):
    valid_table = Table(spark, f"{out}/valid", "ds")
    quarantine_table = Table(spark, f"{out}/bad", "ds")
    rows = [
        *make_daily_batch(1, 2),
        *make_daily_batch(1, 1, user_id=0),
        *make_daily_batch(2, 1, montant=9.99, statut=""),
    ]
    quarantine_invalid_rows(make_df(spark, rows), valid_table, quarantine_table)
    assert collect_sorted_rows(quarantine_table.read(), "reasons") == [
        ("AMOUNT,STATUS",),
        ("USER",),
    ]

    quarantine_invalid_rows(
        make_df(spark, make_daily_batch(1, 3)), valid_table, quarantine_table
    )
    assert (count_rows_per_day(valid_table), count_rows_per_day(quarantine_table)) == (
        {june_date(1): 3},
        {june_date(2): 1},
    )


def test_load_records_and_alerts_are_nested_json(spark, out):
    def read_json_record(table: Table, day: int) -> dict:
        [file] = Path(get_partition_dir(table, day)).glob("part-*")
        return json.loads(file.read_text())

    warehouse = Warehouse(spark, out, now=NOON)
    warehouse.route(make_df(spark, [*make_daily_batch(1, 20), *make_daily_batch(2, 9)]))
    report = {"null_pct": 0.0, "anomaly_count": 0, "anomaly_rate_pct": 0.0}
    report |= {"success_rate_pct": 100.0, "avg_montant": 100.0}
    assert read_json_record(warehouse.loads, 1) == {
        "status": "LOADED",
        "ds": "2026-06-01",
        "report": {"total_rows": 20, **report},
        "loaded_at": "2026-06-01T12:00:00.000000",
    }
    assert read_json_record(warehouse.alerts, 2) == {
        "severity": "HIGH",
        "ds": "2026-06-02",
        "reason": ["Low volume: 9 rows (min 20)"],
        "report": {"total_rows": 9, **report},
        "alerted_at": "2026-06-01T12:00:00.000000",
    }


def test_rerouting_a_day_removes_stale_outputs(spark, out):
    df = make_df(
        spark,
        [
            *make_daily_batch(1, 20),
            *make_daily_batch(2, 40, anomalies=9),
            *make_daily_batch(3, 20),
        ],
    )
    warehouse = Warehouse(spark, out)
    warehouse.route(df)
    for day in (1, 2):
        warehouse.route(
            df, RoutingPolicy(min_rows=30, max_anomaly_pct=25), june_date(day)
        )
    assert collect_sorted_rows(warehouse.inventory()) == [
        (june_date(1), 0, 0, 1),
        (june_date(2), 40, 1, 0),
        (june_date(3), 20, 1, 0),
    ]
    assert spark.read.parquet(f"{out}/transactions").count() == 60
    assert collect_sorted_rows(spark.read.json(f"{out}/loads"), "ds") == [
        ("2026-06-02",),
        ("2026-06-03",),
    ]
    assert collect_sorted_rows(spark.read.json(f"{out}/alerts"), "ds") == [
        ("2026-06-01",)
    ]


def test_topic_to_warehouse_reprocesses_only_days_with_new_rows(
    spark, topic, tmp_path, out
):
    history_df = FileStreamSource(spark, tmp_path / "history", LANDED_SCHEMA).deliver(
        [*make_daily_batch(1, 20), *make_daily_batch(2, 9)]
    )
    job = TopicToWarehouse(spark, out)

    first_run_df = job.run(
        topic.deliver(
            [message(row) for row in make_daily_batch(2, 1) + make_daily_batch(3, 20)]
        ),
        history_df,
    )
    assert collect_sorted_rows(first_run_df) == [
        (june_date(1), 20, 0, "LOADED", 20, 2400.0),
        (june_date(2), 10, 1, "ALERTED", 0, 0.0),
        (june_date(3), 20, 20, "LOADED", 20, 2400.0),
    ]
    original_dir = get_partition_dir(job.warehouse.rows, 1)
    assert collect_sorted_rows(
        job.run(topic.deliver([]), history_df)
    ) == collect_sorted_rows(first_run_df)

    late_rows = make_daily_batch(2, 10) + make_daily_batch(3, 1, montant=None)
    job.run(topic.deliver([message(row) for row in late_rows]), history_df)
    assert collect_sorted_rows(job.warehouse.inventory()) == [
        (june_date(1), 20, 1, 0),
        (june_date(2), 20, 1, 0),
    ]
    assert collect_sorted_rows(job.violations.read(), "ds", "rule_name") == [
        (june_date(3), "NULLS")
    ]
    assert get_partition_dir(job.warehouse.rows, 1) == original_dir


def test_topic_to_warehouse_applies_updated_routing_policy(spark, topic, out):
    messages_df = topic.deliver(
        [
            message(row)
            for row in make_daily_batch(1, 25) + make_daily_batch(2, 40, anomalies=9)
        ]
    )

    def run_with_policy(**thresholds):
        job = TopicToWarehouse(spark, out, RoutingPolicy(**thresholds))
        report_df = job.run(messages_df).select("ds", "outcome", "loaded_rows")
        return [
            row[1:]
            for row in collect_sorted_rows(
                report_df.join(job.warehouse.inventory(), "ds")
            )
        ]

    alerted, day1_loaded, day2_loaded = ("ALERTED", 0, 0, 0, 1), *[
        ("LOADED", n, n, 1, 0) for n in (25, 40)
    ]
    assert run_with_policy() == [day1_loaded, alerted]
    assert run_with_policy(min_rows=30, max_anomaly_pct=25) == [alerted, day2_loaded]
    assert run_with_policy(anomaly_above=460) == [day1_loaded, day2_loaded]


def test_topic_to_warehouse_does_not_scan_unchanged_partitions(spark, topic, out):
    job = TopicToWarehouse(spark, out)
    first_run_rows = collect_sorted_rows(
        job.run(topic.deliver([message(row) for row in make_daily_batch(1, 20)]))
    )
    # Corrupt the first day's files so that any scan of that partition fails.
    for table in (job.landed, job.warehouse.rows):
        for file in Path(get_partition_dir(table, 1)).glob("part-*"):
            file.write_bytes(bytes(file.stat().st_size))

    assert collect_sorted_rows(job.run(topic.deliver([]))) == first_run_rows
    second_run_df = job.run(
        topic.deliver([message(row) for row in make_daily_batch(2, 20)])
    )
    assert collect_sorted_rows(second_run_df) == [
        *first_run_rows,
        (june_date(2), 20, 20, "LOADED", 20, 2400.0),
    ]


def test_upsert_messages_is_idempotent(spark, out):
    unchanged_row = make_payment(montant=NAN)
    row_to_update = make_payment()
    current_table = Table(spark, f"{out}/current")
    missing_id_table = Table(spark, f"{out}/without_id")
    landed_df = landed(
        spark,
        [
            unchanged_row,
            unchanged_row,
            row_to_update,
            make_payment(id_transaction=None),
        ],
    )
    deduplicate(landed_df, current_table, missing_id_table)
    assert missing_id_table.read().count() == 1

    changes = [unchanged_row, row_to_update | {"statut": None}, make_payment()]
    messages_df = make_df(spark, [message(row) for row in changes], MESSAGE_SCHEMA)
    for actions in (["UNCHANGED", "UPDATED", "INSERTED"], ["UNCHANGED"] * 3):
        upsert_messages(messages_df, current_table)
        expected = [
            [*map(row.get, FIELDS), action] for row, action in zip(changes, actions)
        ]
        assert_same_rows(collect_sorted_rows(current_table.read()), expected)


def test_compaction_writes_one_file_per_small_partition(spark, out):
    rows = [
        *make_daily_batch(1, 30),
        *make_daily_batch(2, 30),
        make_payment(event_timestamp="unknown"),
    ]
    compacted_table = Table(spark, out, "event_date")
    compact(landed(spark, rows).repartition(12), compacted_table)
    assert count_rows_per_day(compacted_table) == {
        june_date(1): 30,
        june_date(2): 30,
        None: 1,
    }
    assert len(compacted_table.read().inputFiles()) == 3


def test_kpi_increment_is_idempotent_and_preserves_other_partitions(spark, out):
    kpis = daily_kpis(spark, out)
    kpis.add(make_df(spark, [*make_daily_batch(1, 2), *make_daily_batch(2, 2)]), 1)
    original_dir = get_partition_dir(kpis.figures, 1)
    for _ in range(2):
        kpis.add(
            make_df(
                spark,
                make_daily_batch(2, 3, methode_paiement="Virement", statut="FAILED"),
            ),
            2,
        )
    assert collect_sorted_rows(kpis.read()) == [
        (june_date(1), 2, 200.0, 100.0, 100.0, "PayPal", 1),
        (june_date(2), 5, 500.0, 100.0, 40.0, "Virement", 2),
    ]
    assert get_partition_dir(kpis.figures, 1) == original_dir


def test_kpi_refresh_adds_only_newly_landed_rows(spark, out):
    kpis = daily_kpis(spark, out)
    rows = [make_payment(time_from_noon()), make_payment(time_from_noon(days=1))]
    late_row = make_payment(
        time_from_noon(), processing_timestamp=time_from_noon(days=1, microseconds=1)
    )
    for snapshot in ([], rows, rows, [*rows, late_row]):
        refresh_daily_kpis(landed(spark, snapshot), kpis)
    actual = collect_sorted_rows(
        kpis.read(), "ds", "total_transactions", "last_increment"
    )
    assert actual == [(june_date(1), 2, 2), (june_date(2), 1, 1)]


def test_kpi_increment_retry_recovers_from_crash_between_writes(
    spark, out, monkeypatch
):
    kpis = daily_kpis(spark, out)
    original_replace = Table.replace

    def fail_on_kpi_write(table, *args, **kwargs):
        if table == kpis.figures:
            raise OSError("disk full")
        return original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_on_kpi_write)
        kpis.add(make_df(spark, [make_payment(time_from_noon())]), 1)
    kpis.add(make_df(spark, [make_payment(time_from_noon())]), 1)
    assert collect_sorted_rows(kpis.read(), "ds", "total_transactions") == [
        (june_date(1), 1)
    ]
