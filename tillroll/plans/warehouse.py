"""Routing job: profile each day, then load it into the warehouse or raise an alert."""

from collections.abc import Collection
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import routing
from tillroll.operators.days import collect_dates, filter_by_dates
from tillroll.operators.routing import DEFAULT_POLICY, RoutingPolicy
from tillroll.session import checkpoint, run_concurrently
from tillroll.sources.formats import JSON_LINES
from tillroll.sources.tables import Table


class Warehouse:
    """Manages the warehouse table, JSON load records and JSON alerts under ``root``.

    A run overwrites each day's outputs with either its rows and a load record, or an alert.
    Records are partitioned by ``day`` and also keep ``ds``, so a forwarded file retains its date.
    """

    def __init__(self, spark: SparkSession, root: str, now: datetime | None = None):
        self.now = now
        self.rows = Table(spark, f"{root}/transactions", "ds")
        self.loads = Table(
            spark, f"{root}/loads", "day", file_format=JSON_LINES, summary=True
        )
        self.alerts = Table(
            spark, f"{root}/alerts", "day", file_format=JSON_LINES, summary=True
        )

    def route(
        self,
        transactions: DataFrame,
        policy: RoutingPolicy = DEFAULT_POLICY,
        ds: date | None = None,
    ) -> DataFrame:
        """Route one day or all days and return the routed quality reports. Alerts do not raise."""
        batches = filter_by_dates(transactions, [ds]) if ds else transactions
        routed = checkpoint(routing.route_batches(batches, policy))
        self.store(batches, routed, [ds] if ds else collect_dates(routed))
        return routed

    def store(
        self, transactions: DataFrame, routed: DataFrame, days: Collection
    ) -> None:
        """Write rows, load records and alerts, clearing any ``days`` missing from ``routed``."""
        run_concurrently(
            routed.sparkSession,
            lambda: self.load_rows(transactions, routed, days),
            lambda: self.record_loads(routed, days),
            lambda: self.record_alerts(routed, days),
        )

    def load_rows(
        self, transactions: DataFrame, routed: DataFrame, days: Collection = ()
    ) -> None:
        self.rows.replace(routing.filter_loadable_rows(transactions, routed), days)

    def record_loads(self, routed: DataFrame, days: Collection = ()) -> None:
        records = routing.load_records(routed, self.now)
        self.loads.replace(records.withColumn("day", F.col("ds")), days)

    def record_alerts(self, routed: DataFrame, days: Collection = ()) -> None:
        self.alerts.replace(
            routing.alerts(routed, self.now).withColumn("day", F.col("ds")), days
        )

    def inventory(self) -> DataFrame:
        """Count the stored warehouse rows, load records and alert records for each day."""
        tables = {
            "warehouse_rows": self.rows,
            "load_records": self.loads,
            "alert_records": self.alerts,
        }
        entries = [
            table.read().select("ds", F.lit(name).alias("kind"))
            for name, table in tables.items()
        ]
        counts = [F.count_if(F.col("kind") == name).alias(name) for name in tables]
        return reduce(DataFrame.union, entries).groupBy("ds").agg(*counts)
