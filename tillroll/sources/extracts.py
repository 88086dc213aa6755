"""File I/O for the daily job: incoming JSON arrays, staged raw JSON and clean CSV."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import amount_or_null
from tillroll.schema import CLEAN_SCHEMA, RAW_SCHEMA
from tillroll.sources.folders import listed_files
from tillroll.sources.formats import CSV, JSON_LINES
from tillroll.sources.tables import Table

log = logging.getLogger(__name__)

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


class WriteStats(NamedTuple):
    days: list[str | None]
    row_count: int
    high_value_count: int


def raw_json_table(spark: SparkSession, path: str) -> Table:
    """Return the staged extracts table: six-field UTF-8 JSON Lines, partitioned by date."""
    return Table(spark, path, "ds", RAW_SCHEMA, JSON_LINES)


def clean_csv_table(spark: SparkSession, path: str) -> Table:
    """Return the enriched table: nine-column CSV with a header, partitioned by date."""
    return Table(spark, path, "ds", CLEAN_SCHEMA, CSV)


def write_raw(
    transactions: DataFrame, raw_table: Table, days: Collection = ()
) -> list[str | None]:
    """Stage the transactions, overwriting their date partitions, and return those dates.

    NaN amounts are written as null for compatibility with all JSON readers.
    """
    return raw_table.replace(transactions.withColumn("montant", amount_or_null()), days)


def write_clean(
    enriched_df: DataFrame,
    clean_table: Table,
    days: Collection = (),
    *,
    arranged: bool = False
) -> WriteStats:
    """Write enriched rows, overwriting their date partitions, and return the write metrics."""
    df = enriched_df.withColumn("montant", amount_or_null())
    observation = Observation()
    # Observe after the shuffle so that task retries cannot double-count rows.
    observed_df = (df if arranged else clean_table.arrange(df)).observe(
        observation,
        F.count("*").alias("row_count"),
        F.count_if("is_high_value").alias("high_value_count"),
    )
    written_days = clean_table.replace(observed_df, days, arranged=True)
    stats = (
        WriteStats(written_days, **observation.get)
        if written_days
        else WriteStats([], 0, 0)
    )
    log.info("Wrote %d rows, %d of high value", stats.row_count, stats.high_value_count)
    return stats


def read_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under a folder as ``EXTRACT_FILE_SCHEMA`` rows."""
    files = _read_binary_files(spark, path)
    return _as_extract_files(files).unionByName(_find_empty_files(files))


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the zero-byte files under a folder as ``EXTRACT_FILE_SCHEMA`` rows."""
    return _find_empty_files(_read_binary_files(spark, path))


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Find zero-byte files. Spark lists them but returns no rows, which hides failed uploads."""
    decoded_uri = F.url_decode(F.replace(F.col("uri"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded_uri, "^file:///", "file:/")
    listed_paths = listed_files(files).select(path.alias("path"))
    unmatched_paths = listed_paths.join(files.select("path"), "path", "left_anti")
    return _as_extract_files(
        files.limit(0).unionByName(unmatched_paths, allowMissingColumns=True)
    )


def stream_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream files arriving under a folder, excluding zero-byte files (see ``list_empty_files``)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    return _as_extract_files(reader.load(path, recursiveFileLookup=True))


def _as_extract_files(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("path").alias("file_path"),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("file_text"),
        F.col("modificationTime").alias("modified_at"),
    )
