"""Streaming query runners and sinks with exactly-once semantics."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll import session
from tillroll.functions.times import MINUTE, duration_to_micros
from tillroll.sources.changes import ChangeLog
from tillroll.sources.tables import Table

StreamSettings = Mapping[str, str] | None

# False stops after processing the available input, True keeps running with the default trigger,
# and a timedelta keeps running with that trigger interval.
FollowMode = bool | timedelta

# Use RocksDB for per-record or per-user state, which outgrows the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Use few partitions for hourly state, which stays small at any volume. Spark would otherwise commit
# a nearly empty state store for each of the cluster's shuffle partitions in every micro-batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    *,
    settings: StreamSettings = None,
    follow: FollowMode = False,
    timeout: int | None = None,
) -> None:
    """Run a streaming query over the available input or, with ``follow``, until interrupted.

    ``settings`` apply to this query only. The query is always stopped on exit; the Spark session
    stays open.
    """
    if not follow:
        writer = writer.trigger(availableNow=True)
    elif isinstance(follow, timedelta):
        writer = writer.trigger(
            processingTime=f"{duration_to_micros(follow)} microseconds"
        )
    with session.overridden(spark, settings or {}):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination(timeout)
    finally:
        query.stop()


def passes(follow: FollowMode) -> Iterator[None]:
    """Yield once or, with ``follow``, once per polling interval (one minute if True).

    Intended for jobs that must process all available input before their next step.
    """
    yield
    while follow:
        time.sleep((MINUTE if follow is True else follow).total_seconds())
        yield


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint_path: str,
    *,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
    settings: StreamSettings = None,
    follow: FollowMode = False,
) -> DataFrame:
    """Append a stream to a Parquet or Delta table, and return the stored table.

    The sink logs the files written by each micro-batch, so retries after a crash are idempotent.
    """
    spark = df.sparkSession
    writer = (
        df.writeStream.format(table_format)
        .partitionBy(*partition_by)
        .option("path", path)
    )
    run_stream(
        spark,
        writer.outputMode("append"),
        checkpoint_path,
        settings=settings,
        follow=follow,
    )
    reader = spark.read.format(table_format)
    if table_format != "delta":
        reader = reader.schema(df.schema)
    return reader.load(path).select(df.columns)


def route_stream_to_tables(
    df: DataFrame,
    root: str,
    *,
    partition_by: Sequence[str] = (),
    settings: StreamSettings = None,
    follow: FollowMode = False,
) -> Callable[[str], DataFrame]:
    """Append each row to the table named in its ``table`` column.

    The tables are the ``tables/table=<name>`` partitions of a single sink, so the input is read
    once and each micro-batch is committed atomically across all tables. Returns a function that
    reads a table by name.
    """
    stored_df = append_stream(
        df,
        f"{root}/tables",
        f"{root}/checkpoint",
        partition_by=["table", *partition_by],
        settings=settings,
        follow=follow,
    )
    return lambda name: stored_df.filter(F.col("table") == name).drop("table")


def upsert_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    root: str,
    *,
    keep: Column | None = None,
    settings: StreamSettings = None,
    follow: FollowMode = False,
) -> DataFrame:
    """Upsert a streaming aggregate into a table by key, and return the table.

    Each micro-batch appends only its changed rows to the change log. Rows that fail the ``keep``
    predicate are deleted from the table.
    """
    updates_df = updates_df.withColumn("part", partition_expr)
    table = ChangeLog(
        updates_df.sparkSession, f"{root}/table", "part", updates_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, which the write needs to size files.
        with session.overridden(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            table.upsert(batch_df, batch_id, keep)

    checkpoint_path = f"{root}/checkpoint"
    merge_micro_batches(
        updates_df,
        upsert_batch,
        table.log,
        checkpoint_path,
        settings=settings,
        follow=follow,
    )
    return table.read().drop("part")


def merge_micro_batches(
    df: DataFrame,
    merge_batch: Callable[[DataFrame, int], None],
    target_table: Table,
    checkpoint_path: str,
    *,
    settings: StreamSettings = None,
    follow: FollowMode = False,
) -> None:
    """Merge each micro-batch of rows or updated aggregates into tables exactly once.

    ``merge_batch`` must write ``target_table`` last, with the batch ID as its position.
    """

    def merge_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = target_table.position()
        if batch_id == last_batch_id:
            # Consume the replayed batch: Spark commits aggregation state only if all rows are read.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == (0 if last_batch_id is None else last_batch_id + 1):
            merge_batch(batch_df, batch_id)
        else:
            raise RuntimeError(
                f"{target_table.path} and {checkpoint_path} do not belong together"
            )

    writer = df.writeStream.outputMode("update").foreachBatch(merge_batch_if_new)
    run_stream(
        df.sparkSession, writer, checkpoint_path, settings=settings, follow=follow
    )
