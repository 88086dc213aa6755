"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillroll.operators.coverage import (
    MAX_RECORDS,
    MIN_RECORDS,
    enforce_record_counts,
    run_manifest,
)
from tillroll.operators.days import collect_dates
from tillroll.operators.enrich import with_event_date
from tillroll.operators.gate import QualityGateError
from tillroll.operators.messages import encode_messages
from tillroll.operators.repairs import standardise
from tillroll.operators.routing import DEFAULT_POLICY, RoutingPolicy, final_report
from tillroll.plans.daily_close import DailyClose
from tillroll.plans.daily_etl import DailyEtl
from tillroll.plans.landed import compact, deduplicate
from tillroll.plans.running_kpis import daily_kpis, refresh_daily_kpis
from tillroll.plans.topic_to_warehouse import TopicToWarehouse
from tillroll.plans.warehouse import Warehouse
from tillroll.queries.catalogue import all_queries
from tillroll.schema import (
    LANDED_SCHEMA,
    RAW_SCHEMA,
    SCHEDULED_RUN_SCHEMA,
    TRANSACTION_SCHEMA,
    build_schema,
)
from tillroll.session import build_session, checkpoint
from tillroll.sources.extracts import read_drop_folder
from tillroll.sources.inputs import stream_parquet
from tillroll.sources.synthetic import synthetic_transactions
from tillroll.sources.tables import Table, replace_days
from tillroll.sources.topics import (
    DEFAULT_SERVERS,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tillroll.streaming import customers, hourly, triage
from tillroll.streaming.closed_hours import publish_closed_hours
from tillroll.streaming.file_arrivals import watch_files
from tillroll.streaming.hot_users import track_hot_users
from tillroll.streaming.ingest import LandingZone, ingest
from tillroll.streaming.sinks import FollowMode

log = logging.getLogger(__name__)

PREVIEW_ROWS = 100
PATH_ENV_VARS = {
    "--table": "DELTA_OUTPUT_PATH",
    "--checkpoint": "DELTA_CHECKPOINT_PATH",
}

STREAM_JOBS = {
    "dead-letters": triage.divert_dead_letters,
    "repairs": triage.recover_dead_letters,
    "late-events": triage.divert_untimely,
    "dedup": triage.land_first_copies,
    "hourly-kpis": hourly.track_hourly_kpis,
    "closed-hours": publish_closed_hours,
    "hourly-routing": hourly.route_hourly,
    "failure-spikes": hourly.detect_failure_spikes,
    "users": customers.track_users,
    "sessions": customers.track_sessions,
    "retries": customers.track_retries,
    "hot-users": track_hot_users,
}


def _build_topic(args: Namespace) -> Topic:
    if args.topic_folder:
        return FolderTopic(args.topic_folder)
    return KafkaTopic(args.servers, args.topic)


def _build_routing_policy(args: Namespace) -> RoutingPolicy:
    return RoutingPolicy(
        args.min_rows,
        args.max_anomaly_pct,
        args.anomaly_above,
        args.high_severity_below,
    )


def _read_landed(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.format(args.format).load(args.landed)


def _load_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.landed:
        return with_event_date(_read_landed(spark, args))
    if args.extracts:
        return spark.read.schema(RAW_SCHEMA).parquet(args.extracts)
    ds = args.ds or datetime.now(UTC).date()
    return synthetic_transactions(spark, ds, args.synthetic, seed=args.seed)


def _get_follow_mode(args: Namespace) -> FollowMode:
    return not args.once and (timedelta(seconds=args.interval) or True)


def _show_daily_result(daily_df: DataFrame) -> None:
    """Print all rows of a daily summary in date order, without truncation."""
    daily_df.orderBy("ds").show(daily_df.count(), truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish transactions as JSON messages keyed by user."""
    _build_topic(args).publish(encode_messages(_load_transactions(spark, args)))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append all messages from the topic to the landing table."""
    messages = _build_topic(args).read_stream(spark)
    ingest(
        messages,
        args.table,
        args.checkpoint,
        table_format=args.format,
        follow=_get_follow_mode(args),
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest into a landing zone, whose table and checkpoint can be reset together."""
    zone = LandingZone(spark, args.output)
    if args.reset:
        zone.reset()
    schema = build_schema(
        *TRANSACTION_SCHEMA, **dict.fromkeys(args.text_field, StringType())
    )
    zone.ingest(
        _build_topic(args).read_stream(spark), schema, follow=_get_follow_mode(args)
    )


def _run_stream_job(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming job on the topic."""
    STREAM_JOBS[args.job](
        _build_topic(args).read_stream(spark),
        args.output,
        follow=_get_follow_mode(args),
    )


def _run_file_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest extract files as they arrive in a drop folder and record them in a ledger table."""
    watch_files(spark, args.drop_folder, args.output, follow=_get_follow_mode(args))


def _run_daily_etl(spark: SparkSession, args: Namespace) -> None:
    """Stage, enrich, validate and aggregate transactions for one date or all dates.

    A single-date run fails if its quality gate fails.
    """
    job = DailyEtl(spark, args.output)
    transactions = _load_transactions(spark, args)
    _show_daily_result(
        job.run_day(transactions, args.ds) if args.ds else job.run(transactions)
    )


def _run_etl_from_files(spark: SparkSession, args: Namespace) -> None:
    """Run the daily ETL on a drop folder of JSON array files."""
    _show_daily_result(
        DailyEtl(spark, args.output).run_from_files(
            read_drop_folder(spark, args.drop_folder)
        )
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the daily ETL for dates without a successful run."""
    runs = spark.read.schema(SCHEDULED_RUN_SCHEMA).parquet(args.runs)
    _show_daily_result(
        DailyEtl(spark, args.output).backfill(_load_transactions(spark, args), runs)
    )


def _run_manifest(spark: SparkSession, args: Namespace) -> None:
    """Report record counts for one date or all dates.

    A single-date run fails if its record count is out of range.
    """
    transactions = _load_transactions(spark, args)
    manifest = checkpoint(
        run_manifest(transactions, low=args.low, high=args.high, ds=args.ds)
    )
    if args.output:
        replace_days(
            Table(spark, args.output, summary=True), manifest, collect_dates(manifest)
        )
    _show_daily_result(manifest)
    if args.ds:
        enforce_record_counts(manifest)


def _close(spark: SparkSession, args: Namespace) -> None:
    """Record the daily close for one calendar date or all dates.

    A single-date run fails if its record count check or quality gate fails.
    """
    job = DailyClose(
        spark, args.output, _build_routing_policy(args), (args.low, args.high)
    )
    transactions = _load_transactions(spark, args)
    _show_daily_result(
        job.close_day(transactions, args.ds) if args.ds else job.close_all(transactions)
    )


def _run_routing(spark: SparkSession, args: Namespace) -> None:
    """Load transactions into the warehouse or raise alerts, for one date or all dates."""
    warehouse = Warehouse(spark, args.output)
    _show_daily_result(
        final_report(
            warehouse.route(
                _load_transactions(spark, args), _build_routing_policy(args), args.ds
            )
        )
    )


def _run_topic_to_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Ingest available messages, then validate, route and load the affected dates."""
    history = (
        stream_parquet(spark, args.history, LANDED_SCHEMA) if args.history else None
    )
    job = TopicToWarehouse(spark, args.output, _build_routing_policy(args))
    _show_daily_result(job.run(_build_topic(args).read_stream(spark), history))


def _run_compaction(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the landing table, partitioned by event date."""
    compact(_read_landed(spark, args), Table(spark, args.output, "event_date"))


def _run_deduplication(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the landing table with the latest row per transaction ID."""
    current_table, missing_id_table = (
        Table(spark, f"{args.output}/{name}") for name in ("current", "no_id")
    )
    deduplicate(_read_landed(spark, args), current_table, missing_id_table)


def _run_standardisation(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the landing table with standardised IDs, payment methods and statuses."""
    Table(spark, args.output).replace(standardise(_read_landed(spark, args)))


def _run_kpi_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored daily KPIs with rows ingested since the last refresh."""
    refresh_daily_kpis(_read_landed(spark, args), daily_kpis(spark, args.output))


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    result = all_queries()[args.name].run(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _list_folders(spark: SparkSession, args: Namespace) -> None:
    """List the current or superseded data folders of an output table."""
    table = Table(spark, args.table)
    for folder in (
        table.superseded_folders() if args.superseded else table.current_folders()
    ):
        print(folder)


def _add_topic_options(command: ArgumentParser) -> None:
    servers = os.environ.get("KAFKA_BOOTSTRAP_SERVERS", DEFAULT_SERVERS)
    command.add_argument("--servers", default=servers, help="Kafka bootstrap servers")
    command.add_argument(
        "--topic", default=os.environ.get("KAFKA_TOPIC", DEFAULT_TOPIC)
    )
    command.add_argument("--topic-folder", help="a folder to use in place of Kafka")


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--once", action="store_true", help="stop when the input is used up"
    )
    command.add_argument(
        "--interval", type=float, default=0, help="seconds between micro-batches"
    )


def _add_format_option(command: ArgumentParser) -> None:
    formats = ["parquet", "delta"]
    command.add_argument(
        "--format", choices=formats, default="parquet", help="of the landed table"
    )


def _add_input_options(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--extracts", help="Parquet table of transactions with their ds"
    )
    source_group.add_argument(
        "--landed", help="landed table, to be batched by event day"
    )
    source_group.add_argument(
        "--synthetic", type=int, metavar="ROWS", help="make up one day's rows"
    )
    command.add_argument("--seed", type=int, default=0, help="of the made-up rows")
    command.set_defaults(ds=None)
    _add_format_option(command)


def _add_landed_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--landed", required=True, help="the table that the ingest appends to"
    )
    _add_format_option(command)


def _add_date_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--ds", type=date.fromisoformat, help="one batch date instead of all"
    )


def _add_drop_folder_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--drop-folder", required=True, help="where extract files are delivered"
    )


def _add_output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, help="the folder of the job's outputs"
    )


def _add_range_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--low", type=int, default=MIN_RECORDS, help="fewest rows of a day"
    )
    command.add_argument(
        "--high", type=int, default=MAX_RECORDS, help="most rows of a day"
    )


def _add_policy_options(command: ArgumentParser) -> None:
    default = DEFAULT_POLICY
    command.add_argument("--min-rows", type=int, default=default.min_rows)
    command.add_argument(
        "--max-anomaly-pct", type=float, default=default.max_anomaly_pct
    )
    command.add_argument("--anomaly-above", type=float, default=default.anomaly_above)
    command.add_argument(
        "--high-severity-below", type=int, default=default.high_severity_below
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillroll", description="Payment data jobs on Spark.")
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    add_command("publish", _publish, _add_input_options, _add_topic_options)

    command = add_command(
        "ingest", _ingest, _add_topic_options, _add_stream_options, _add_format_option
    )
    for flag, env_var in PATH_ENV_VARS.items():
        path = os.environ.get(env_var)
        command.add_argument(
            flag, default=path, required=not path, help=f"or ${env_var}"
        )

    command = add_command(
        "land", _run_ingest, _add_topic_options, _add_stream_options, _add_output_option
    )
    command.add_argument(
        "--text-field", action="append", default=[], help="a field to add"
    )
    command.add_argument(
        "--reset", action="store_true", help="replay into an empty table"
    )

    command = add_command(
        "stream",
        _run_stream_job,
        _add_topic_options,
        _add_stream_options,
        _add_output_option,
    )
    command.add_argument("job", choices=STREAM_JOBS)

    add_command(
        "watch-files",
        _run_file_ingest,
        _add_drop_folder_option,
        _add_stream_options,
        _add_output_option,
    )
    add_command(
        "daily-etl",
        _run_daily_etl,
        _add_input_options,
        _add_date_option,
        _add_output_option,
    )
    add_command(
        "etl-from-files",
        _run_etl_from_files,
        _add_drop_folder_option,
        _add_output_option,
    )

    command = add_command(
        "backfill", _run_backfill, _add_input_options, _add_output_option
    )
    command.add_argument(
        "--runs", required=True, help="Parquet table of the scheduler's attempts"
    )

    command = add_command(
        "manifest",
        _run_manifest,
        _add_input_options,
        _add_date_option,
        _add_range_options,
    )
    command.add_argument("--output", help="keep the manifest in this table")

    daily_options = (
        _add_input_options,
        _add_date_option,
        _add_policy_options,
        _add_output_option,
    )
    add_command("close", _close, *daily_options, _add_range_options)
    add_command("route", _run_routing, *daily_options)

    command = add_command(
        "topic-to-warehouse",
        _run_topic_to_warehouse,
        _add_topic_options,
        _add_policy_options,
        _add_output_option,
    )
    command.add_argument("--history", help="Parquet table of rows that landed earlier")

    add_command("compact", _run_compaction, _add_landed_options, _add_output_option)
    add_command(
        "deduplicate", _run_deduplication, _add_landed_options, _add_output_option
    )
    add_command(
        "standardise", _run_standardisation, _add_landed_options, _add_output_option
    )
    add_command(
        "refresh-kpis", _run_kpi_refresh, _add_landed_options, _add_output_option
    )

    command = add_command("query", _run_query)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    command.add_argument("--data", required=True, help="the folder of the input tables")
    command.add_argument(
        "--output", help="write the result here instead of showing a preview"
    )

    command = add_command("folders", _list_folders)
    command.add_argument("table")
    command.add_argument("--superseded", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if a data quality check fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except QualityGateError as error:
        log.error("%s", error)
        return 1
    return 0
