"""Validate delivered extract files and parse their records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.payloads import parse_records
from tillroll.functions.times import HOUR, shift_timestamp, utc_date
from tillroll.schema import TRANSACTION_SCHEMA

# A daily extract's file name is the only source of its batch date.
FILE_NAME_PATTERN = r"(?:\A|/)raw_transactions_((?!0000)\d{4}-\d\d-\d\d)\.json\z"

STRAY = "STRAY"
UNREADABLE = "UNREADABLE"
EMPTY = "EMPTY"
LOADED = "LOADED"


def file_date() -> Column:
    """Extract the batch date from the file name; null for a non-matching name or invalid date."""
    return F.regexp_extract("file_path", FILE_NAME_PATTERN, 1).try_cast("date")


def parse_files(files: DataFrame, schema: StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """Return each file's ``ds``, ``outcome`` and, if accepted, its ``records`` and their count.

    Parsing is all-or-nothing: no records are loaded from a truncated file.
    """
    dated = files.withColumn("ds", file_date())
    records = F.when(F.col("ds").isNotNull(), parse_records(F.col("file_text"), schema))
    outcome = (
        F.when(F.col("ds").isNull(), STRAY)
        .when(F.col("records").isNull(), UNREADABLE)
        .when(F.array_size("records") == 0, EMPTY)
        .otherwise(LOADED)
    )
    # The generator blocks filter pushdown, which would parse each file a second time.
    parsed = dated.withColumn("records", F.explode(F.array(records))).drop("file_text")
    return parsed.withColumns(
        {"outcome": outcome, "record_count": F.array_size("records")}
    )


def to_file_ledger(parsed: DataFrame) -> DataFrame:
    return parsed.drop("records")


def explode_records(parsed: DataFrame) -> DataFrame:
    """Return one row per transaction in the accepted files, with its file's path and date."""
    return parsed.select("file_path", "ds", F.inline("records"))


def is_rejected() -> Column:
    return F.col("outcome").isin(STRAY, UNREADABLE)


def delivery_audit(files: DataFrame, deadline: timedelta = 6 * HOUR) -> DataFrame:
    """Count files and records per batch date, and those a run ``deadline`` after day end misses."""
    is_late = utc_date(shift_timestamp("modified_at", -deadline)) > F.col("ds")
    record_count = F.coalesce("record_count", F.lit(0))
    return (
        parse_files(files, StructType())
        .filter(F.col("ds").isNotNull())
        .groupBy("ds")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(is_late).alias("late_files"),
            F.sum(record_count).alias("record_count"),
            F.sum(F.when(is_late, record_count).otherwise(0)).alias("late_records"),
            F.max("modified_at").alias("complete_at"),
        )
    )
