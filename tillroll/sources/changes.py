"""Merge-on-read tables with one current row per key, where small updates need only small writes."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tillroll.schema import build_schema
from tillroll.sources.tables import Table


class ChangeLog:
    """A table that appends changes with their ``batch_no`` and reads the latest row per key.

    A row with ``is_live`` set to false is a tombstone that deletes its key. Partitions are
    periodically compacted to their current rows. A key must not move between partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        schema: StructType,
        keys: Sequence[str],
    ):
        self.keys = list(keys)
        self.columns = schema.names
        log_schema = build_schema(*schema, batch_no=LongType(), is_live=BooleanType())
        self.log = Table(spark, path, partition_column, log_schema)

    def read(
        self, partitions: Collection | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read current rows, optionally filtered by ``partitions`` and a semi join with ``only``."""
        log_df = self.log.read(partitions)
        if only is not None:
            log_df = log_df.join(only, only.columns, "left_semi")
        current_df = self._current(log_df) if self.log.version() > 1 else log_df
        return current_df.select(self.columns)

    def upsert(
        self, changes: DataFrame, batch_no: int, keep: Column | None = None
    ) -> None:
        """Upsert a micro-batch with one change per key. Rows that fail ``keep`` delete their key."""
        is_live = F.lit(True) if keep is None else keep
        log_df = changes.withColumns({"batch_no": F.lit(batch_no), "is_live": is_live})
        if not self.log.version():
            log_df = log_df.filter("is_live")
        self.log.append(log_df, position=batch_no, condense=self._current)

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_no: int) -> None:
        """Replace the rows in ``old_df`` with those in ``new_df``, writing only the diff."""
        if not self.log.version():
            return self.upsert(new_df, batch_no)
        row_struct = F.struct(*self.columns)
        combined_df = old_df.select(*self.keys, row_struct.alias("old")).unionByName(
            new_df.select(*self.keys, row_struct.alias("new")), allowMissingColumns=True
        )
        paired_df = combined_df.groupBy(self.keys).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        diff_df = paired_df.filter(~F.col("old").eqNullSafe(F.col("new")))
        changes = diff_df.withColumn("row", F.coalesce("new", "old")).select(
            "row.*", "new"
        )
        self.upsert(changes, batch_no, keep=F.col("new").isNotNull())

    def _current(self, log_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(F.desc("batch_no"))
        )
        return (
            log_df.withColumn("age", row_number)
            .filter("age = 1 AND is_live")
            .drop("age")
        )
