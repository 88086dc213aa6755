"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import pytest

from tests.builders import as_json, make_daily_batch, june_date, landed
from tests.support import collect_sorted_rows
from tillroll.cli import build_parser, main
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.tables import Table


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str, status: int = 0) -> str:
        assert main(command_line.split()) == status
        return capsys.readouterr().out

    return run_command


def test_publish_to_warehouse_end_to_end(spark, run, out):
    topic_option = f"--topic-folder {out}/topic"
    for _ in range(2):
        run(f"publish --synthetic 60 {topic_option}")
        run(
            f"ingest --once {topic_option} --table {out}/landed --checkpoint {out}/checkpoint"
        )
    stdout = run(
        f"route --landed {out}/landed --max-anomaly-pct 50 --output {out}/routed"
    )
    assert "load_to_warehouse" in stdout
    assert Warehouse(spark, f"{out}/routed").rows.read().count() == 120

    assert "ALERTED" in run(
        f"topic-to-warehouse {topic_option} --min-rows 121 --output {out}/whole"
    )
    run(f"land --once --reset --text-field canal {topic_option} --output {out}/zone")
    assert "canal" in spark.read.parquet(f"{out}/zone/1/table").columns
    run(f"stream dedup --once {topic_option} --output {out}/dedup")
    assert spark.read.parquet(f"{out}/dedup/tables").count() == 60


def test_daily_etl_exits_nonzero_when_quality_check_fails(run, out):
    assert "2026-06-01" in run(
        f"daily-etl --synthetic 50 --ds 2026-06-01 --output {out}"
    )
    run(f"daily-etl --synthetic 9 --ds 2026-06-02 --output {out}", status=1)


def test_daily_manifest_fails_when_row_count_is_out_of_range(run):
    assert "ecommerce_transactions" in run("manifest --synthetic 100 --ds 2026-06-01")
    assert "outside" in run("manifest --synthetic 99 --ds 2026-06-01", status=1)


def test_manifest_and_close_fail_for_day_without_rows(spark, run, out):
    landed(spark, make_daily_batch(1, 100)).write.parquet(f"{out}/landed")
    for day, status in ((1, 0), (2, 1)):
        options = f"--landed {out}/landed --ds {june_date(day)} --output {out}"
        run(f"manifest {options}/manifest", status)
        run(f"close {options}/closed", status)
    manifest_df = spark.read.parquet(f"{out}/manifest")
    assert collect_sorted_rows(manifest_df, "ds", "record_count") == [
        (june_date(1), 100),
        (june_date(2), 0),
    ]


def test_manifest_output_is_not_truncated(spark, run, out):
    landed(
        spark, [row for day in range(150) for row in make_daily_batch(day, 1)]
    ).write.parquet(out)
    assert (
        run(f"manifest --landed {out}").count("outside the expected range [100, 500]")
        == 150
    )


def test_zero_byte_file_produces_one_ledger_row(spark, run, tmp_path, out):
    drop_dir = tmp_path / "drop+1"
    drop_dir.mkdir()
    for day, content in ((1, ""), (2, "[]")):
        (drop_dir / f"raw_transactions_{june_date(day)}.json").write_text(content)
        run(f"watch-files --once --drop-folder {drop_dir} --output {out}")
    ledger_df = spark.read.parquet(f"{out}/tables")
    assert collect_sorted_rows(ledger_df, "file.ds", "file.outcome") == [
        (june_date(1), "UNREADABLE"),
        (june_date(2), "EMPTY"),
    ]


def test_rerun_supersedes_previous_partition_directory(run, out):
    run(f"route --synthetic 5 --ds 2026-06-01 --output {out}")
    first_listing = run(f"folders {out}/alerts")
    run(f"route --synthetic 6 --ds 2026-06-01 --output {out}")
    assert first_listing.endswith("/day=2026-06-01\n")
    assert (
        run(f"folders --superseded {out}/alerts")
        == first_listing
        != run(f"folders {out}/alerts")
    )


def test_processes_files_from_drop_folder(spark, run, tmp_path, out):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    records = ",".join(map(as_json, make_daily_batch(1, 10)))
    (drop_dir / "raw_transactions_2026-06-01.json").write_text(f"[{records}]")
    assert "PASSED" in run(
        f"etl-from-files --drop-folder {drop_dir} --output {out}/etl"
    )
    run(f"watch-files --once --drop-folder {drop_dir} --output {out}/files")
    assert (
        spark.read.parquet(f"{out}/files/tables").filter("table = 'records'").count()
        == 10
    )


def test_backfill_and_queries_read_stored_tables(spark, run, awkward_dir, out):
    extracts_path = f"{awkward_dir}/raw_transactions.parquet"
    runs_path = f"{awkward_dir}/scheduled_runs.parquet"
    stdout = run(
        f"backfill --extracts {extracts_path} --runs {runs_path} --output {out}/etl"
    )
    assert "2026-06-02" in stdout and "2026-06-01" not in stdout
    run(f"query kpi_summary --data {awkward_dir} --output {out}/kpis")
    assert spark.read.parquet(f"{out}/kpis").count() == 1


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("compact", "", 6),
        ("standardise", "", 6),
        ("deduplicate", "/current", 3),
        ("refresh-kpis", "/figures", 1),
    ],
)
def test_landing_table_maintenance_commands(spark, run, out, command, table, rows):
    landed(spark, make_daily_batch(1, 3) * 2).write.parquet(f"{out}/landed")
    run(f"{command} --landed {out}/landed --output {out}/result")
    assert Table(spark, f"{out}/result{table}").read().count() == rows


def test_reads_settings_from_environment_variables(monkeypatch):
    env_vars = ["KAFKA_BOOTSTRAP_SERVERS", "KAFKA_TOPIC"]
    env_vars += ["DELTA_OUTPUT_PATH", "DELTA_CHECKPOINT_PATH"]
    for name in env_vars:
        monkeypatch.setenv(name, name)
    args = build_parser().parse_args(["ingest"])
    assert [args.servers, args.topic, args.table, args.checkpoint] == env_vars
