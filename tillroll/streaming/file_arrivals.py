"""Incremental ingestion of extract files as they arrive."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.extract_files import parse_files
from tillroll.schema import EXTRACT_FILE_SCHEMA
from tillroll.sources.extracts import list_empty_files, stream_drop_folder
from tillroll.sources.folders import Folder
from tillroll.sources.inputs import stream_parquet
from tillroll.streaming.sinks import FollowMode, passes, route_stream_to_tables


class FileIngestResult(NamedTuple):
    records: DataFrame
    ledger: DataFrame


def load_arriving_files(
    files: DataFrame, root: str, *, follow: FollowMode = False
) -> FileIngestResult:
    """Append records from valid files, partitioned by date, and a ledger row for every file.

    A file's records and ledger row are committed atomically, so restarts do not load duplicates.
    """
    records = F.coalesce("records", F.array())
    missing_amounts = F.filter(
        records, lambda record: F.nanvl(record.montant, F.lit(None)).isNull()
    )
    ledger_row = F.struct(
        "ds",
        "outcome",
        F.array_size(records).cast("long").alias("record_count"),
        F.array_size(missing_amounts).cast("long").alias("missing_amounts"),
    )
    # Emit one ledger entry per file, followed by one entry per record.
    null = F.lit(None)
    entries = F.concat(
        F.array(F.struct(ledger_row.alias("file"), null.alias("record"))),
        F.transform(
            records, lambda record: F.struct(null.alias("file"), record.alias("record"))
        ),
    )
    is_record = F.col("file").isNull()
    routed = (
        parse_files(files)
        .select("file_path", "ds", F.inline(entries))
        .withColumn("table", F.when(is_record, "records").otherwise("ledger"))
        .withColumn("ds", F.when(is_record, F.col("ds")))
    )
    read_table = route_stream_to_tables(
        routed, root, partition_by=["ds"], follow=follow
    )
    return FileIngestResult(
        read_table("records").select("file_path", "ds", "record.*"),
        read_table("ledger").select("file_path", "file.*"),
    )


def watch_files(
    spark: SparkSession, drop_folder: str, root: str, *, follow: FollowMode = False
) -> FileIngestResult:
    """Ingest files arriving in a drop folder, also recording zero-byte files in the ledger.

    The file source emits no rows for empty files, so each pass writes new ones to a second input.
    """
    empty_files_path = f"{root}/empty_files"
    if not Folder(spark, root).has("empty_files"):
        Folder(spark, empty_files_path).create()
    files = stream_drop_folder(spark, drop_folder)
    files = files.union(stream_parquet(spark, empty_files_path, EXTRACT_FILE_SCHEMA))
    for _ in passes(follow):
        known_empty_files = spark.read.schema(EXTRACT_FILE_SCHEMA).parquet(
            empty_files_path
        )
        new_empty_files = list_empty_files(spark, drop_folder).join(
            known_empty_files, "file_path", "left_anti"
        )
        if not new_empty_files.isEmpty():
            new_empty_files.write.parquet(empty_files_path, mode="append")
        result = load_arriving_files(files, root)
    return result
