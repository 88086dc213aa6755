"""Queries for the daily ETL job and its input and output files."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.days import filter_by_dates
from tillroll.operators.enrich import enrich
from tillroll.operators.extract_files import delivery_audit
from tillroll.operators.metrics import KPI_COLUMNS
from tillroll.plans.daily_close import DailyClose
from tillroll.plans.daily_etl import DailyEtl
from tillroll.plans.intake import read_extract_files
from tillroll.queries import sql
from tillroll.session import create_scratch_folder
from tillroll.sources.extracts import (
    clean_csv_table,
    raw_json_table,
    write_clean,
    write_raw,
)
from tillroll.sources.inputs import raw_files, raw_transactions, scheduled_runs
from tillroll.sources.tables import Table


def raw_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each day's extract as JSON and read the rows back."""
    raw = raw_json_table(spark, create_scratch_folder(spark, "raw-json"))
    write_raw(raw_transactions(spark, data_dir), raw)
    return raw.read()


RAW_JSON_EXPORT_SQL = f"""
    SELECT * REPLACE ({sql.NAN_AS_NULL} AS montant)
    FROM (SELECT ds, {sql.FIELDS} FROM raw_transactions)
"""


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions to CSV with tax, high-value flag and run timestamp, and read them back."""
    clean = clean_csv_table(spark, create_scratch_folder(spark, "clean-csv"))
    write_clean(enrich(raw_transactions(spark, data_dir)), clean)
    return clean.read()


CLEAN_CSV_EXPORT_SQL = f"""
    SELECT ds, nullif(id_transaction, '') AS id_transaction, user_id,
        {sql.NAN_AS_NULL} AS montant, nullif(methode_paiement, '') AS methode_paiement,
        nullif(statut, '') AS statut, nullif(event_timestamp, '') AS event_timestamp,
        CAST({sql.AMOUNT_WITH_TAX} AS DOUBLE) AS montant_ttc,
        coalesce(amount > 300, false) AS is_high_value
    FROM {sql.RAW}
"""


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the drop folder, logging and skipping corrupt or unexpected files."""
    rejected = Table(spark, create_scratch_folder(spark, "rejected-files"))
    return read_extract_files(raw_files(spark, data_dir), rejected)


READ_RAW_FILES_SQL = f"SELECT file_path, ds, {sql.FIELDS} FROM {sql.FILE_RECORDS}"


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's files and records that arrived too late for the next day's 06:00 run."""
    return delivery_audit(raw_files(spark, data_dir))


FILE_DELIVERY_AUDIT_SQL = f"""
    SELECT ds, count(*) AS file_count, count(*) FILTER (late) AS late_files,
        CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS record_count,
        CAST(coalesce(sum(len(elements)) FILTER (late), 0) AS BIGINT) AS late_records,
        max(modified_at) AS complete_at
    FROM (SELECT *, modified_at >= ds + INTERVAL 30 HOURS AS late FROM {sql.FILES})
    WHERE ds NOTNULL GROUP BY ds
"""


def daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL for all days and return each day's gate result, with KPIs if it passed."""
    job = DailyEtl(spark, create_scratch_folder(spark, "daily-etl"))
    return job.run(raw_transactions(spark, data_dir))


DAILY_ETL_SQL = f"""
    SELECT ds, count(*) AS total_transactions, count(*) FILTER (amount > 300) AS high_value_count,
        {sql.VIOLATED_RULE_COUNT} AS rules_violated, rules_violated = 0 AS gate_passed,
        {sql.GATED_METRICS}
    FROM {sql.RAW} GROUP BY ds
"""


def daily_etl_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL on the drop folder, parsing each file's date from its name."""
    job = DailyEtl(spark, create_scratch_folder(spark, "daily-etl"))
    return job.run_from_files(raw_files(spark, data_dir))


DAILY_ETL_FROM_FILES_SQL = f"""
    WITH deliveries AS (
        SELECT ds, count(*) AS file_count, count(*) - count(elements) AS unreadable_files,
            CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS total_transactions
        FROM {sql.FILES} WHERE ds NOTNULL GROUP BY ds
    ), gated AS (
        SELECT ds, {sql.VIOLATED_RULE_COUNT} = 0 AS passed, {sql.GATED_METRICS}
        FROM {sql.FILE_RECORDS}
        WHERE ds IN (SELECT ds FROM deliveries WHERE unreadable_files = 0) GROUP BY ds
    )
    SELECT ds, file_count, unreadable_files,
        CASE WHEN unreadable_files > 0 THEN 'UNREADABLE' WHEN passed THEN 'PASSED'
            ELSE 'GATE_FAILED' END AS outcome,
        total_transactions, total_revenue, avg_montant, success_rate_pct, top_payment_method
    FROM deliveries LEFT JOIN gated USING (ds)
"""


def daily_etl_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL for every day that has data but no successful run."""
    job = DailyEtl(spark, create_scratch_folder(spark, "daily-etl"))
    summary = job.backfill(
        raw_transactions(spark, data_dir), scheduled_runs(spark, data_dir)
    )
    return summary.select("ds", "earlier_attempts", "gate_passed", *KPI_COLUMNS)


DAILY_ETL_BACKFILL_SQL = f"""
    SELECT ds, (SELECT count(*) FROM scheduled_runs WHERE ds = day.ds) AS earlier_attempts,
        gate_passed, total_transactions, total_revenue, avg_montant, success_rate_pct,
        top_payment_method
    FROM ({DAILY_ETL_SQL}) AS day
    WHERE ds NOT IN (SELECT ds FROM scheduled_runs WHERE run_state = 'success')
"""


def daily_etl_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all days, rerun affected days without their invalid rows, and summarise the CSV output."""
    transactions = raw_transactions(spark, data_dir)
    job = DailyEtl(spark, create_scratch_folder(spark, "daily-etl"))
    summary = job.process(transactions)
    # A single invalid row fails the default quality gate, so days that passed can be skipped.
    return job.rerun_without_offenders(
        filter_by_dates(transactions, job.days_with_violations()), summary
    )


DAILY_ETL_RERUN_SQL = f"""
    SELECT ds, CASE WHEN count(kept) < count(*) THEN 2 ELSE 1 END AS last_run,
        count(*) - count(kept) AS set_aside, count(kept) AS stored_rows,
        stored_rows >= 10 AS gate_passed,
        CASE WHEN gate_passed THEN {sql.revenue("kept")} END AS total_revenue
    FROM (SELECT ds, CASE WHEN NOT {sql.INVALID_STATUS} THEN amount END AS kept FROM {sql.RAW})
    GROUP BY ds
"""


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every calendar day, including days with no rows, and return the stored records."""
    job = DailyClose(spark, create_scratch_folder(spark, "daily-close"))
    return job.close_all(raw_transactions(spark, data_dir))


DAILY_CLOSE_SQL = f"""
    WITH calendar AS (
        SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds
        FROM raw_transactions
    ), gated AS (
        SELECT ds, count(amount) < count(*) AS has_missing,
            bool_or({sql.INVALID_STATUS}) AS has_invalid, {sql.GATED_METRICS}
        FROM {sql.RAW} GROUP BY ds
    ), routed AS (SELECT ds, total_rows, severity FROM {sql.route_batches("ds", sql.RAW)})
    SELECT ds, coalesce(total_rows, 0) AS total_transactions,
        total_transactions BETWEEN 100 AND 500 AS in_range,
        nullif(concat_ws(',', if(total_transactions < 10, 'VOLUME', NULL),
            if(has_missing, 'NULLS', NULL), if(has_invalid, 'STATUT', NULL)), '') AS violations,
        total_revenue, avg_montant, success_rate_pct, top_payment_method,
        if(total_rows IS NULL, 'HIGH', severity) AS severity
    FROM calendar LEFT JOIN gated USING (ds) LEFT JOIN routed USING (ds)
"""
