"""Daily close job: record the outcome of each calendar day, including days with no rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import gate
from tillroll.operators.coverage import MAX_RECORDS, MIN_RECORDS
from tillroll.operators.days import collect_dates, fill_missing_dates, filter_by_dates
from tillroll.operators.metrics import (
    METRIC_COLUMNS,
    METHOD,
    counter_aggs,
    kpis_from_counters,
    with_quality_metrics,
)
from tillroll.operators.routing import DEFAULT_POLICY, RoutingPolicy, route
from tillroll.plans.warehouse import Warehouse
from tillroll.session import checkpoint, run_concurrently
from tillroll.sources.tables import Table, replace_days


class DailyClose:
    """Writes a close record for each day, plus a load record or an alert, under ``root``.

    The close record holds the row count check, the violated quality rules, the KPIs (only if no
    rule was violated) and the alert severity. Rerunning a day overwrites only that day's outputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        policy: RoutingPolicy = DEFAULT_POLICY,
        expected_rows: tuple[int, int] = (MIN_RECORDS, MAX_RECORDS),
        now: datetime | None = None,
    ):
        self.policy = policy
        self.expected_rows = expected_rows
        self.rules = gate.default_rules()
        self.records = Table(spark, f"{root}/days", summary=True)
        self.notices = Warehouse(spark, root, now)

    def close_all(self, transactions: DataFrame) -> DataFrame:
        """Close every date from the first batch to the last, and return all stored records."""
        counters = self._tally(transactions)
        self._close(counters, fill_missing_dates(counters.select("ds").distinct()))
        return self.records.read()

    def close_day(self, transactions: DataFrame, ds: date) -> DataFrame:
        """Close one date. If a check fails, raise ``QualityGateError`` after writing the outputs."""
        date_df = transactions.sparkSession.range(1).select(F.lit(ds).alias("ds"))
        self._close(self._tally(filter_by_dates(transactions, [ds])), date_df)
        stored = filter_by_dates(self.records.read(), [ds])
        record = stored.first()
        failed_checks = ",".join(
            filter(None, [None if record.in_range else "RANGE", record.violations])
        )
        if failed_checks:
            raise gate.QualityGateError(
                f"{ds} ({record.total_transactions} rows) broke {failed_checks}"
            )
        return stored

    def _tally(self, transactions: DataFrame) -> DataFrame:
        method_or_null = F.nullif(F.col(METHOD), F.lit("")).alias(METHOD)
        by_method = transactions.groupBy("ds", method_or_null)
        return checkpoint(by_method.agg(*counter_aggs(), *gate.rule_counts(self.rules)))

    def _close(self, counters: DataFrame, dates: DataFrame) -> None:
        """Write each date's outputs. A null counter row per date ensures empty days are included."""
        padded = counters.unionByName(dates, allowMissingColumns=True)
        daily = kpis_from_counters(
            padded, ["ds"], [gate.violated_rule_names(self.rules).alias("violations")]
        )
        kpis = F.when(F.col("violations").isNull(), F.struct(*METRIC_COLUMNS))
        report = with_quality_metrics(daily.withColumn("kpis", kpis))
        routed = checkpoint(route(report, self.policy))
        in_range = (
            F.col("total_transactions").between(*self.expected_rows).alias("in_range")
        )
        records = routed.select(
            "ds", "total_transactions", in_range, "violations", "kpis.*", "severity"
        )
        days = collect_dates(routed)
        run_concurrently(
            routed.sparkSession,
            lambda: replace_days(self.records, records, days),
            lambda: self.notices.record_loads(routed, days),
            lambda: self.notices.record_alerts(routed, days),
        )
