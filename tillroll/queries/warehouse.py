"""Data quality routing queries: warehouse loads, alerts and the reasons for each decision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import routing
from tillroll.operators.days import with_daily_totals
from tillroll.operators.enrich import with_event_date
from tillroll.plans.topic_to_warehouse import TopicToWarehouse
from tillroll.plans.warehouse import Warehouse
from tillroll.queries import sql
from tillroll.session import create_scratch_folder
from tillroll.sources.inputs import (
    landed_stream,
    landed_transactions,
    message_stream,
    raw_transactions,
)

REVISED_POLICY = routing.RoutingPolicy(min_rows=30, max_anomaly_pct=25)

_ROUTED_DAYS = sql.route_batches("ds", sql.RAW)
_REPORT = "total_rows, null_pct, anomaly_count, anomaly_rate_pct, success_rate_pct, avg_montant"


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each daily batch to the warehouse or raise an alert, and return a per-day report."""
    return routing.final_report(
        _new_warehouse(spark).route(raw_transactions(spark, data_dir))
    )


QUALITY_ROUTING_SQL = f"""
    SELECT ds, branch_taken, total_rows, anomaly_rate_pct, success_rate_pct, avg_montant
    FROM {_ROUTED_DAYS}
"""


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily batches that pass quality routing and return the warehouse table."""
    transactions = raw_transactions(spark, data_dir)
    warehouse = _new_warehouse(spark)
    warehouse.load_rows(transactions, routing.route_batches(transactions))
    return warehouse.rows.read()


WAREHOUSE_LOAD_SQL = f"""
    SELECT ds, {sql.FIELDS} FROM raw_transactions
    WHERE ds IN (SELECT ds FROM {_ROUTED_DAYS} WHERE branch_taken = 'load_to_warehouse')
"""


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON load record for each accepted daily batch and return the flattened records."""
    warehouse = _new_warehouse(spark)
    warehouse.record_loads(routing.route_batches(raw_transactions(spark, data_dir)))
    return warehouse.loads.read().select("ds", "status", "report.*", "loaded_at")


LOAD_RECORDS_SQL = f"""
    SELECT ds, 'LOADED' AS status, {_REPORT}
    FROM {_ROUTED_DAYS} WHERE branch_taken = 'load_to_warehouse'
"""


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON alert with a severity for each rejected day and return the flattened alerts."""
    warehouse = _new_warehouse(spark)
    warehouse.record_alerts(routing.route_batches(raw_transactions(spark, data_dir)))
    return warehouse.alerts.read().select(
        "ds",
        "severity",
        F.array_join("reason", "; ").alias("reason"),
        "report.*",
        "alerted_at",
    )


QUALITY_ALERTS_SQL = f"""
    SELECT ds, severity, concat_ws('; ',
        if(total_rows < 20, 'Low volume: ' || total_rows || ' rows (min 20)', NULL),
        if(anomaly_rate_pct >= 20, 'High anomaly rate: ' || anomaly_rate_pct || '% (max 20%)', NULL)
        ) AS reason, {_REPORT}
    FROM {_ROUTED_DAYS} WHERE branch_taken = 'trigger_alert'
"""


def quality_routing_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route historical batches, rerun with revised thresholds and count the stored records."""
    transactions = raw_transactions(spark, data_dir)
    warehouse = _new_warehouse(spark)
    first_run = warehouse.route(transactions).withColumnRenamed(
        "branch_taken", "first_branch"
    )
    second_run = warehouse.route(transactions, REVISED_POLICY)
    branches = first_run.join(second_run, "ds").select(
        "ds", "first_branch", F.col("branch_taken").alias("second_branch")
    )
    return with_daily_totals(branches, warehouse.inventory())


QUALITY_ROUTING_RERUN_SQL = f"""
    SELECT ds, branch_taken AS first_branch, {sql.routing_branch(30, 25)} AS second_branch,
        if(second_branch = 'load_to_warehouse', total_rows, 0) AS warehouse_rows,
        CAST(second_branch = 'load_to_warehouse' AS BIGINT) AS load_records,
        1 - load_records AS alert_records
    FROM {_ROUTED_DAYS}
"""


def landed_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the landed table by event date and count the warehouse rows for each date."""
    warehouse = _new_warehouse(spark)
    routed = warehouse.route(with_event_date(landed_transactions(spark, data_dir)))
    loaded_counts = (
        warehouse.rows.read().groupBy("ds").agg(F.count("*").alias("loaded_rows"))
    )
    return with_daily_totals(routed.drop("reason"), loaded_counts)


LANDED_QUALITY_ROUTING_SQL = f"""
    SELECT *, if(branch_taken = 'load_to_warehouse', total_rows, 0) AS loaded_rows
    FROM {sql.route_batches("CAST(event_time AS DATE) AS ds", sql.LANDED)}
"""


def topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append topic messages to the landed history, then validate, route and load by event date."""
    job = TopicToWarehouse(spark, create_scratch_folder(spark, "topic-to-warehouse"))
    return job.run(
        message_stream(spark, data_dir), history=landed_stream(spark, data_dir)
    )


TOPIC_TO_WAREHOUSE_SQL = f"""
    SELECT CAST(event_time AS DATE) AS ds, count(*) AS total_rows,
        count(*) FILTER (streamed) AS streamed_rows,
        CASE WHEN {sql.VIOLATED_RULE_COUNT} > 0 THEN 'BLOCKED'
            WHEN total_rows >= 20 AND {sql.percent_where("amount > 400")} < 20 THEN 'LOADED'
            ELSE 'ALERTED' END AS outcome,
        if(outcome = 'LOADED', total_rows, 0) AS loaded_rows,
        if(outcome = 'LOADED', {sql.total(sql.AMOUNT_WITH_TAX)}, 0) AS loaded_ttc
    FROM (
        SELECT event_time, amount, statut, false AS streamed FROM {sql.LANDED}
        UNION ALL SELECT event_time, amount, statut, true FROM {sql.MESSAGES})
    GROUP BY 1
"""


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive daily alerts into incidents with duration, severity and rejected rows."""
    return routing.alert_incidents(
        routing.route_batches(raw_transactions(spark, data_dir))
    )


ALERT_INCIDENTS_SQL = f"""
    WITH alerted AS (FROM {_ROUTED_DAYS} WHERE branch_taken = 'trigger_alert'),
    starts AS (SELECT ds AS first_ds FROM alerted WHERE ds - 1 NOT IN (SELECT ds FROM alerted))
    SELECT first_ds, max(ds) AS last_ds, CAST(count(*) AS INTEGER) AS day_count,
        CAST(sum(total_rows) AS BIGINT) AS held_rows, max(anomaly_rate_pct) AS worst_rate_pct,
        if(min(total_rows) < 10, 'HIGH', 'MEDIUM') AS severity
    FROM alerted ASOF JOIN starts ON ds >= first_ds GROUP BY first_ds
"""


def routing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical batches and rows that would load or alert for 48 threshold combinations."""
    return routing.threshold_sweep(raw_transactions(spark, data_dir))


ROUTING_THRESHOLD_SWEEP_SQL = f"""
    WITH grid AS (
        SELECT *, unnest([10, 20, 100]) AS min_rows
        FROM (
            SELECT *, unnest([10, 15, 20, 25]) AS max_anomaly_pct
            FROM (SELECT unnest([300, 350, 400, 450]) AS anomaly_above))
    ), days AS (
        SELECT anomaly_above, count(*) AS size,
            {sql.percent_where("amount > anomaly_above")} AS rate
        FROM (SELECT *, unnest([300, 350, 400, 450]) AS anomaly_above FROM {sql.RAW})
        GROUP BY ds, anomaly_above
    )
    SELECT anomaly_above, max_anomaly_pct, min_rows,
        count(*) FILTER (loads) AS loaded_batches, count(*) FILTER (NOT loads) AS alerted_batches,
        CAST(sum(if(loads, size, 0)) AS BIGINT) AS loaded_rows,
        CAST(sum(if(NOT loads, size, 0)) AS BIGINT) AS held_rows
    FROM (
        SELECT *, size >= min_rows AND rate < max_anomaly_pct AS loads
        FROM grid LEFT JOIN days USING (anomaly_above))
    GROUP BY ALL
"""
