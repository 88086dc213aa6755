"""Load-or-alert routing. The branch is a column, so one job can route any number of batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import percentage
from tillroll.functions.predicates import is_anomaly
from tillroll.functions.times import run_timestamp
from tillroll.operators.days import collect_dates, date_window, filter_by_dates
from tillroll.operators.metrics import REPORT_COLUMNS, quality_report
from tillroll.schema import ANOMALY_THRESHOLD

LOAD_BRANCH = "load_to_warehouse"
ALERT_BRANCH = "trigger_alert"
HIGH = "HIGH"
MEDIUM = "MEDIUM"


@dataclass(frozen=True)
class RoutingPolicy:
    """Data quality thresholds that decide whether a batch is loaded or triggers an alert.

    A batch is loaded if it has at least ``min_rows`` rows and an anomaly rate below
    ``max_anomaly_pct``. Anomalies are amounts above ``anomaly_above``. An alert has high severity
    if its batch has fewer rows than ``high_severity_below``.
    """

    min_rows: int = 20
    max_anomaly_pct: float = 20
    anomaly_above: float = ANOMALY_THRESHOLD
    high_severity_below: int = 10


DEFAULT_POLICY = RoutingPolicy()


def _too_few_rows(min_rows: Column | int) -> Column:
    return F.col("total_rows") < min_rows


def _too_many_anomalies(max_anomaly_pct: Column | float) -> Column:
    """Check the rounded anomaly rate against the threshold, so an alert agrees with its report."""
    return F.col("anomaly_rate_pct") >= max_anomaly_pct


def is_loaded() -> Column:
    return F.col("branch_taken") == LOAD_BRANCH


def is_alerted() -> Column:
    return F.col("branch_taken") == ALERT_BRANCH


def route(report: DataFrame, policy: RoutingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``branch_taken`` to a quality report, plus ``severity`` and a ``reason`` list for alerts."""
    is_low_volume = _too_few_rows(policy.min_rows)
    has_high_anomaly_rate = _too_many_anomalies(policy.max_anomaly_pct)
    volume_template = f"Low volume: %d rows (min {policy.min_rows})"
    rate_template = f"High anomaly rate: %s%% (max {policy.max_anomaly_pct:g}%%)"
    reasons = F.array(
        F.when(is_low_volume, F.format_string(volume_template, "total_rows")),
        F.when(
            has_high_anomaly_rate, F.format_string(rate_template, "anomaly_rate_pct")
        ),
    )
    severity = F.when(_too_few_rows(policy.high_severity_below), HIGH).otherwise(MEDIUM)
    return report.withColumns(
        {
            "branch_taken": F.when(
                is_low_volume | has_high_anomaly_rate, ALERT_BRANCH
            ).otherwise(LOAD_BRANCH),
            "severity": F.when(is_low_volume | has_high_anomaly_rate, severity),
            "reason": F.array_compact(reasons),
        }
    )


def route_batches(
    transactions: DataFrame,
    policy: RoutingPolicy = DEFAULT_POLICY,
    group_cols: Sequence[str] = ("ds",),
) -> DataFrame:
    """Profile and route every batch."""
    return route(quality_report(transactions, group_cols, policy.anomaly_above), policy)


def filter_loadable_rows(transactions: DataFrame, routed: DataFrame) -> DataFrame:
    """Return all rows for dates routed to the load branch. Loading is all-or-nothing per batch."""
    return filter_by_dates(transactions, collect_dates(routed.filter(is_loaded())))


def load_records(routed: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build a load record for each loaded date, with its quality report as a nested struct."""
    return routed.filter(is_loaded()).select(
        F.lit("LOADED").alias("status"),
        "ds",
        F.struct(*REPORT_COLUMNS).alias("report"),
        run_timestamp(now).alias("loaded_at"),
    )


def alerts(routed: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build an alert for each rejected date, with its severity, reasons and quality report."""
    return routed.filter(is_alerted()).select(
        "severity",
        "ds",
        "reason",
        F.struct(*REPORT_COLUMNS).alias("report"),
        run_timestamp(now).alias("alerted_at"),
    )


def final_report(routed: DataFrame) -> DataFrame:
    """Return the branch taken and summary metrics for every date."""
    return routed.select(
        "ds",
        "branch_taken",
        "total_rows",
        "anomaly_rate_pct",
        "success_rate_pct",
        "avg_montant",
    )


def alert_incidents(routed: DataFrame) -> DataFrame:
    """Merge alerts on consecutive dates into incidents. A date without an alert ends the incident."""
    incident_id = F.unix_date("ds") - F.row_number().over(date_window())
    alerted = routed.filter(is_alerted()).withColumn("incident", incident_id)
    incidents = alerted.groupBy("incident").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count("*").cast("int").alias("day_count"),
        F.sum("total_rows").alias("held_rows"),
        F.max("anomaly_rate_pct").alias("worst_rate_pct"),
        F.when(F.bool_or(F.col("severity") == HIGH), HIGH)
        .otherwise(MEDIUM)
        .alias("severity"),
    )
    return incidents.drop("incident")


def threshold_sweep(
    transactions: DataFrame,
    anomaly_above: Sequence[int] = (300, 350, 400, 450),
    max_anomaly_pct: Sequence[int] = (10, 15, 20, 25),
    min_rows: Sequence[int] = (10, 20, 100),
) -> DataFrame:
    """Count the batches and rows that each combination of thresholds would load or reject.

    The input is scanned once; the combinations are applied to the daily counts.
    """
    anomaly_counts = F.array(
        *[F.count_if(is_anomaly(threshold)) for threshold in anomaly_above]
    )
    daily = transactions.groupBy("ds").agg(
        F.count("*").alias("total_rows"), anomaly_counts.alias("anomaly_counts")
    )
    # An all-null row keeps every combination in the output for empty input, without affecting counts.
    null_row = transactions.sparkSession.range(1, numPartitions=1).select()
    threshold_grid = (
        daily.unionByName(null_row, allowMissingColumns=True)
        .select(
            "*",
            F.posexplode(F.lit(list(anomaly_above))).alias("position", "anomaly_above"),
        )
        .withColumn(
            "anomaly_rate_pct",
            percentage(
                F.get("anomaly_counts", F.col("position")), F.col("total_rows"), 2
            ),
        )
        .withColumn("max_anomaly_pct", F.explode(F.lit(list(max_anomaly_pct))))
        .withColumn("min_rows", F.explode(F.lit(list(min_rows))))
    )
    is_rejected = _too_few_rows(F.col("min_rows")) | _too_many_anomalies(
        F.col("max_anomaly_pct")
    )
    loaded_rows = F.when(~is_rejected, F.col("total_rows"))
    rejected_rows = F.when(is_rejected, F.col("total_rows"))
    return threshold_grid.groupBy("anomaly_above", "max_anomaly_pct", "min_rows").agg(
        F.count(loaded_rows).alias("loaded_batches"),
        F.count(rejected_rows).alias("alerted_batches"),
        F.coalesce(F.sum(loaded_rows), F.lit(0)).alias("loaded_rows"),
        F.coalesce(F.sum(rejected_rows), F.lit(0)).alias("held_rows"),
    )
