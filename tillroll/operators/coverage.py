"""Completeness checks on daily record counts and daily job runs."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import run_timestamp
from tillroll.operators.days import fill_missing_dates, filter_by_dates
from tillroll.operators.gate import enforce_rules

# Manifest defaults: the flow name and the expected range of records per day.
FLOW_NAME = "ecommerce_transactions"
MIN_RECORDS = 100
MAX_RECORDS = 500

RUN_SUCCEEDED = "success"


def run_manifest(
    transactions: DataFrame,
    flow_name: str = FLOW_NAME,
    low: int = MIN_RECORDS,
    high: int = MAX_RECORDS,
    now: datetime | None = None,
    ds: date | None = None,
) -> DataFrame:
    """Return each day's flow name, record count and run time, with a range check on the count.

    If ``ds`` is given, only that day is returned, and it is checked even if it has no rows.
    """
    in_range = F.col("record_count").between(low, high)
    error_template = f"record_count %d is outside the expected range [{low}, {high}]"
    record_count = F.count("*").alias("record_count")
    if ds:
        daily = filter_by_dates(transactions, [ds]).agg(
            F.lit(ds).alias("ds"), record_count
        )
    else:
        daily = transactions.groupBy("ds").agg(record_count)
    return daily.select(
        "ds",
        F.lit(flow_name).alias("flow_name"),
        "record_count",
        in_range.alias("in_range"),
        F.when(~in_range, F.format_string(error_template, "record_count")).alias(
            "message"
        ),
        run_timestamp(now).alias("run_timestamp"),
    )


def enforce_record_counts(manifest: DataFrame) -> None:
    """Raise ``QualityGateError`` if any day's record count is out of range."""
    results = manifest.withColumns(
        {"rule_name": F.lit("RANGE"), "passed": F.col("in_range")}
    )
    enforce_rules(results, ["ds"])


def attempts_by_day(runs: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``successes`` per date in the scheduler's run log."""
    return runs.groupBy("ds").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("run_state") == RUN_SUCCEEDED).alias("successes"),
    )


def batch_coverage(transactions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a finding for every calendar date, including gaps that batch rules cannot detect."""
    row_counts = transactions.groupBy("ds").agg(F.count("*").alias("row_count"))
    dates = fill_missing_dates(
        row_counts.join(attempts_by_day(runs), "ds", "full").fillna(0)
    )
    finding = (
        F.when(F.col("row_count") == 0, "NO_DATA")
        .when(F.col("attempts") == 0, "NEVER_RUN")
        .when(F.col("successes") == 0, "NO_SUCCESS")
        .otherwise("OK")
    )
    return dates.select("ds", "row_count", "attempts", finding.alias("finding"))
