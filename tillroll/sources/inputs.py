"""Readers for the input tables in a data folder. Each is a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schema import (
    EXTRACT_FILE_SCHEMA,
    LANDED_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_SCHEMA,
    SCHEDULED_RUN_SCHEMA,
)
from tillroll.sources.folders import Folder

# Process a backlog in micro-batches of this size to limit reprocessing after a crash.
BYTES_PER_BATCH = 256 * 2**30


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily extracts: transactions with their batch date."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/raw_transactions.parquet")


def landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions appended so far by streaming ingestion."""
    return spark.read.schema(LANDED_SCHEMA).parquet(
        f"{data_dir}/landed_transactions.parquet"
    )


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages retained on the payment topic."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{data_dir}/topic_messages.parquet"
    )


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drop folder's extract files, one row per file."""
    return spark.read.schema(EXTRACT_FILE_SCHEMA).parquet(
        f"{data_dir}/raw_files.parquet"
    )


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler's run history for the daily job, one row per attempt."""
    return spark.read.schema(SCHEDULED_RUN_SCHEMA).parquet(
        f"{data_dir}/scheduled_runs.parquet"
    )


def landed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, f"{data_dir}/landed_transactions.parquet", LANDED_SCHEMA
    )


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, f"{data_dir}/topic_messages.parquet", MESSAGE_SCHEMA)


def file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, f"{data_dir}/raw_files.parquet", EXTRACT_FILE_SCHEMA)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream a Parquet file or a growing folder of Parquet files, including existing data."""
    if Folder(spark, path).is_file():
        # The file source requires a folder or glob, so use a glob that matches only this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(path, **options)
