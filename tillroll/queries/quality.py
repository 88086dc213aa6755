"""Data quality checks and profiling for the daily extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    coverage,
    gate,
    metrics,
    profiling,
    reconciliation,
    validation,
)
from tillroll.operators.sampling import stratified_sample
from tillroll.plans.intake import quarantine_invalid_rows
from tillroll.queries import sql
from tillroll.session import create_scratch_folder
from tillroll.sources.inputs import (
    landed_transactions,
    raw_transactions,
    scheduled_runs,
    topic_messages,
)
from tillroll.sources.tables import Table


def quality_gate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each quality gate rule per day, with observed values and violation messages."""
    return gate.evaluate_rules(
        raw_transactions(spark, data_dir), gate.default_rules(), ["ds"]
    )


QUALITY_GATE_RESULTS_SQL = f"""
    WITH days AS (
        SELECT ds, count(*) AS volume, count(*) - count(amount) AS missing,
            count(*) FILTER ({sql.INVALID_STATUS}) AS invalid,
            list(DISTINCT statut ORDER BY statut NULLS FIRST) FILTER ({sql.INVALID_STATUS}) AS found
        FROM {sql.RAW} GROUP BY ds
    ), results (ds, rule_name, passed, observed, message) AS (
        SELECT ds, 'VOLUME', volume >= 10, volume, 'VOLUME: row_count=' || volume || ' < 10'
        FROM days
        UNION ALL
        SELECT ds, 'NULLS', missing = 0, missing,
            'NULLS: ' || missing || ' null values in ''montant'''
        FROM days
        UNION ALL
        SELECT ds, 'STATUT', invalid = 0, invalid, 'STATUT: invalid values found: ['
            || array_to_string([coalesce('''' || one || '''', 'null') FOR one IN found], ', ')
            || ']'
        FROM days
    )
    SELECT * REPLACE (CASE WHEN NOT passed THEN message END AS message) FROM results
"""


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row count, amount null rate, anomalies, success rate and mean amount."""
    return metrics.quality_report(raw_transactions(spark, data_dir), ["ds"])


DAILY_QUALITY_REPORT_SQL = f"SELECT ds, {sql.REPORT} FROM {sql.RAW} GROUP BY ds"


def quality_report_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily quality report by payment method to trace the source of an alert."""
    return metrics.quality_report(
        raw_transactions(spark, data_dir), ["ds", metrics.METHOD]
    )


QUALITY_REPORT_BY_METHOD_SQL = f"""
    SELECT ds, methode_paiement, {sql.REPORT} FROM {sql.RAW} GROUP BY ds, methode_paiement
"""


def invalid_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an invalid status so they can be sent back to the upstream producer."""
    return validation.invalid_rows(raw_transactions(spark, data_dir))


INVALID_STATUS_ROWS_SQL = f"""
    SELECT ds, {sql.FIELDS} FROM raw_transactions WHERE {sql.INVALID_STATUS}
"""


def invalid_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid status value with its row count, batch count and date range."""
    return validation.invalid_values(raw_transactions(spark, data_dir))


INVALID_STATUS_VALUES_SQL = f"""
    SELECT statut, count(*) AS row_count, count(DISTINCT ds) AS batch_count,
        min(ds) AS first_ds, max(ds) AS last_ds
    FROM raw_transactions WHERE {sql.INVALID_STATUS} GROUP BY statut
"""


def row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid rows and return the quarantined rows with their rejection reasons."""
    root = create_scratch_folder(spark, "validation")
    valid, quarantine = (
        Table(spark, f"{root}/{name}", "ds") for name in ("valid", "quarantine")
    )
    quarantine_invalid_rows(raw_transactions(spark, data_dir), valid, quarantine)
    return quarantine.read()


ROW_QUARANTINE_SQL = f"""
    SELECT ds, {sql.FIELDS}, concat_ws(',',
        if(regexp_full_match(id_transaction, '[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{4}}'
            || '[[:xdigit:]]{{8}}'), NULL, 'ID'),
        if(user_id >= 1, NULL, 'USER'),
        if(amount BETWEEN 10 AND 500, NULL, 'AMOUNT'),
        if(methode_paiement IN ('Carte Bancaire', 'PayPal', 'Virement'), NULL, 'METHOD'),
        if({sql.INVALID_STATUS}, 'STATUS', NULL),
        if(event_time IS NULL, 'TIME', NULL)) AS reasons
    FROM {sql.RAW} WHERE reasons <> ''
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per day: completeness, cardinality, top value frequency and range."""
    return profiling.column_profile(raw_transactions(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
    WITH cells AS (
        FROM (
            SELECT * REPLACE (CAST(user_id AS VARCHAR) AS user_id,
                CAST(if(montant = 0, 0, {sql.NAN_AS_NULL}) AS VARCHAR) AS montant)
            FROM raw_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE ds)))
    ), counted AS (
        SELECT *, column_name IN ('user_id', 'montant') AS is_number,
            count(cell) OVER (PARTITION BY ds, column_name, cell) AS occurrences
        FROM cells
    )
    SELECT ds, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
        count(DISTINCT cell) AS distinct_count, max(occurrences) AS top_count,
        min(TRY_CAST(cell AS DOUBLE)) FILTER (is_number) AS min_number,
        max(TRY_CAST(cell AS DOUBLE)) FILTER (is_number) AS max_number,
        CAST(max(length(cell)) FILTER (NOT is_number) AS INTEGER) AS max_length
    FROM counted GROUP BY ds, column_name
"""


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of daily amounts against the prior week."""
    return profiling.amount_drift(raw_transactions(spark, data_dir))


AMOUNT_DRIFT_SQL = f"""
    WITH binned AS (
        SELECT ds, least(greatest(ceil(amount / 50), 1), 10) AS bin
        FROM {sql.RAW} WHERE amount NOTNULL
    ), counts AS (
        SELECT ds,
            (SELECT count(*) FROM binned WHERE bin = grid.bin AND ds = grid.ds) AS today,
            (SELECT count(*) FROM binned
                WHERE bin = grid.bin AND ds BETWEEN grid.ds - 7 AND grid.ds - 1) AS baseline
        FROM (SELECT ds, unnest(range(1, 11)) AS bin FROM raw_transactions GROUP BY ds) AS grid
    ), shares AS (
        SELECT *, (today + 1) / (sum(today) OVER day + 10) AS share,
            (baseline + 1) / (sum(baseline) OVER day + 10) AS baseline_share
        FROM counts WINDOW day AS (PARTITION BY ds)
    )
    SELECT ds, CAST(sum(today) AS BIGINT) AS amount_count,
        CAST(sum(baseline) AS BIGINT) AS baseline_count,
        CASE WHEN amount_count > 0 AND baseline_count > 0
            THEN sum((share - baseline_share) * ln(share / baseline_share)) END AS psi
    FROM shares GROUP BY ds
"""


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids and classify them as exact duplicates or conflicts."""
    return reconciliation.duplicate_id_audit(raw_transactions(spark, data_dir))


DUPLICATE_ID_AUDIT_SQL = f"""
    SELECT id_transaction, count(*) AS row_count, count(DISTINCT ({sql.FIELDS})) AS version_count,
        if(version_count = 1, 'REPEAT', 'CONFLICT') AS finding,
        min(ds) AS first_ds, max(ds) AS last_ds
    FROM raw_transactions WHERE id_transaction NOTNULL GROUP BY id_transaction HAVING row_count > 1
"""


def extract_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are missing or mismatched between the extracts and the stream."""
    return reconciliation.reconcile(
        raw_transactions(spark, data_dir),
        landed_transactions(spark, data_dir),
        topic_messages(spark, data_dir),
    )


EXTRACT_STREAM_RECONCILIATION_SQL = f"""
    WITH sides AS (
        SELECT *, to_json((user_id, amount, methode_paiement, statut))::VARCHAR AS content FROM (
            SELECT 'extract' AS side, {sql.FIELDS}, amount FROM {sql.RAW}
            UNION ALL SELECT 'landed', {sql.FIELDS}, amount FROM {sql.LANDED}
            UNION ALL SELECT 'topic', {sql.FIELDS}, amount FROM {sql.MESSAGES})
    )
    SELECT id_transaction,
        CASE WHEN bool_and(side = 'extract') THEN 'ONLY_EXTRACT'
            WHEN bool_and(side <> 'extract') THEN 'ONLY_STREAM' ELSE 'DIFFERENT' END AS finding,
        count(*) FILTER (side = 'extract') AS extract_rows,
        count(*) FILTER (side = 'landed') AS landed_rows,
        count(*) FILTER (side = 'topic') AS topic_rows
    FROM sides WHERE id_transaction NOTNULL GROUP BY id_transaction
    HAVING list(DISTINCT content ORDER BY content) FILTER (side = 'extract')
        IS DISTINCT FROM list(DISTINCT content ORDER BY content) FILTER (side <> 'extract')
"""


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's flow name, record count and run time, flagging out-of-range counts."""
    return coverage.run_manifest(raw_transactions(spark, data_dir))


RUN_MANIFEST_SQL = """
    SELECT ds, 'ecommerce_transactions' AS flow_name, count(*) AS record_count,
        record_count BETWEEN 100 AND 500 AS in_range,
        CASE WHEN NOT in_range
            THEN 'record_count ' || record_count || ' is outside the expected range [100, 500]'
        END AS message
    FROM raw_transactions GROUP BY ds
"""


def batch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per calendar date, flagging dates with no batch or no successful run."""
    return coverage.batch_coverage(
        raw_transactions(spark, data_dir), scheduled_runs(spark, data_dir)
    )


BATCH_COVERAGE_SQL = """
    SELECT ds, (SELECT count(*) FROM raw_transactions WHERE ds = day.ds) AS row_count,
        (SELECT count(*) FROM scheduled_runs WHERE ds = day.ds) AS attempts,
        CASE WHEN ds NOT IN (SELECT ds FROM raw_transactions) THEN 'NO_DATA'
            WHEN ds NOT IN (SELECT ds FROM scheduled_runs) THEN 'NEVER_RUN'
            WHEN ds IN (SELECT ds FROM scheduled_runs WHERE run_state = 'success') THEN 'OK'
            ELSE 'NO_SUCCESS' END AS finding
    FROM (
        SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds
        FROM (SELECT ds FROM raw_transactions UNION SELECT ds FROM scheduled_runs)) AS day
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted transaction sample stratified by day and high-value flag."""
    return stratified_sample(raw_transactions(spark, data_dir))
