"""KPIs updated incrementally from stored counters, without rescanning processed rows."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import duration_to_micros
from tillroll.operators.enrich import with_event_date
from tillroll.operators.metrics import (
    KPI_COLUMNS,
    METHOD,
    kpis_from_counters,
    counter_merge_aggs,
    aggregate_by_method,
)
from tillroll.session import checkpoint
from tillroll.sources.tables import Table

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class RunningKpis:
    """Maintains a table of KPIs per ``period`` and a table of the underlying counters.

    Both are partitioned by ``partition``, an expression on the period. Each tracks its own input
    position, so an increment is safe to retry after a crash at any point.
    """

    def __init__(self, spark: SparkSession, root: str, period: str, partition: Column):
        self.period = period
        self.partition = partition
        self.tallies = Table(spark, f"{root}/tallies", "part", summary=True)
        self.figures = Table(spark, f"{root}/figures", "part", summary=True)

    def add(self, transactions: DataFrame, position: int) -> None:
        """Aggregate the new rows up to input ``position`` and update the affected periods.

        Increments are numbered from 1. ``last_increment`` is the latest with rows for the period.
        """
        if self.figures.has_reached(position):
            return
        keys = ["part", self.period]
        last_increment = F.max("last_increment").alias("last_increment")
        was_in_sync = self.tallies.position() == self.figures.position()
        updated_partitions = None
        if not self.tallies.has_reached(position):
            increment = self.tallies.version() + 1
            metadata_columns = {
                "part": self.partition,
                "last_increment": F.lit(increment),
            }
            counters = checkpoint(
                aggregate_by_method(transactions, [self.period]).withColumns(
                    metadata_columns
                )
            )
            if increment > 1:
                combined = counters.unionByName(
                    self.tallies.read(self.tallies.partitions_of(counters))
                )
                counters = combined.groupBy(*keys, METHOD).agg(
                    *counter_merge_aggs(), last_increment
                )
            updated_partitions = self.tallies.replace(counters, position=position)
        # After a crash between the two writes, the stale partitions are unknown, so recompute all.
        source_counters = self.tallies.read(updated_partitions if was_in_sync else None)
        kpis = kpis_from_counters(source_counters, keys, [last_increment]).select(
            *keys, *KPI_COLUMNS, "last_increment"
        )
        self.figures.replace(kpis, position=self.tallies.position())

    def read(self) -> DataFrame:
        return self.figures.read().drop("part")


def daily_kpis(spark: SparkSession, root: str) -> RunningKpis:
    return RunningKpis(spark, root, "ds", F.col("ds"))


def refresh_daily_kpis(
    landed: DataFrame, kpis: RunningKpis, until: datetime | None = None
) -> None:
    """Update the KPIs with rows landed since the last refresh and, if given, before ``until``.

    The input position is a high-water mark on ``processing_timestamp``, in epoch microseconds.
    """
    landed_at = F.col("processing_timestamp")
    if until:
        end = duration_to_micros(until - EPOCH)
    else:
        end = landed.agg(F.max(F.unix_micros(landed_at)) + 1).first()[0]
    if end is None:
        return
    new_rows = landed.filter(landed_at < F.timestamp_micros(F.lit(end)))
    if (start := kpis.tallies.position()) is not None:
        new_rows = new_rows.filter(landed_at >= F.timestamp_micros(F.lit(start)))
    kpis.add(with_event_date(new_rows), end)
