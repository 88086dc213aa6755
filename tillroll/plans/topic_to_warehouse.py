"""End-to-end job: ingest the topic, then enrich, validate, route and load each event day."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from tillroll.functions import money
from tillroll.functions.predicates import is_one_of
from tillroll.operators import gate
from tillroll.operators.days import collect_dates, filter_by_dates, with_daily_totals
from tillroll.operators.enrich import with_event_date, enrich
from tillroll.operators.messages import decode_messages, with_processing_timestamp
from tillroll.operators.metrics import (
    counter_aggs,
    with_quality_metrics,
    counter_merge_aggs,
)
from tillroll.operators.routing import DEFAULT_POLICY, RoutingPolicy, is_loaded, route
from tillroll.plans.warehouse import Warehouse
from tillroll.schema import LANDED_SCHEMA, build_schema
from tillroll.session import checkpoint, run_concurrently
from tillroll.sources.tables import Table, replace_days
from tillroll.streaming.sinks import merge_micro_batches

LANDED_BY_DAY_SCHEMA = build_schema(
    *LANDED_SCHEMA, streamed=BooleanType(), ds=DateType()
)

# A day's warehouse rows and records are rewritten only when one of these columns changes.
OUTCOME_COLUMNS = [
    "ds",
    "total_rows",
    "streamed_rows",
    "outcome",
    "anomaly_count",
    "severity",
    "reason",
]


class TopicToWarehouse:
    """Maintains the landed table, the warehouse and their reports under ``root``.

    A day is BLOCKED if it fails the quality gate; otherwise routing marks it LOADED or ALERTED.
    Each run resumes the stream and reprocesses only the days that have new rows or are routed
    differently after a policy change. If a run fails, the next run completes its work.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        policy: RoutingPolicy = DEFAULT_POLICY,
        now: datetime | None = None,
    ):
        self.root = root
        self.policy = policy
        self.now = now
        self.rules = gate.default_rules()
        self.landed = Table(spark, f"{root}/landed", "ds", LANDED_BY_DAY_SCHEMA)
        self.tallies = Table(
            spark, f"{root}/tallies/above-{float(policy.anomaly_above)}"
        )
        self.warehouse = Warehouse(spark, f"{root}/warehouse", now)
        self.violations = Table(spark, f"{root}/violations")
        self.outcomes = Table(spark, f"{root}/outcomes", summary=True)

    def run(self, messages: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Process the available messages and return one row per event day.

        ``history`` is a stream of previously landed rows, which are ingested only once.
        """
        self._ingest(messages, history)
        metrics = self._measure()
        routed = checkpoint(self._judge(metrics))
        changed = routed.select(OUTCOME_COLUMNS)
        if has_run := self.outcomes.version():
            changed = changed.subtract(self.outcomes.read().select(OUTCOME_COLUMNS))
        if (days := collect_dates(changed)) or not has_run:
            self._revise(days, filter_by_dates(routed, days), metrics)
        return self.report()

    def report(self) -> DataFrame:
        """Return each day's outcome with its warehouse row count and tax-inclusive total."""
        return self.outcomes.read().select(
            *OUTCOME_COLUMNS[:4], "loaded_rows", "loaded_ttc"
        )

    def _ingest(self, messages: DataFrame, history: DataFrame | None) -> None:
        def append_batch(batch: DataFrame, batch_id: int) -> None:
            self.landed.append(batch, position=batch_id)

        rows = with_processing_timestamp(decode_messages(messages)).withColumn(
            "streamed", F.lit(True)
        )
        if history is not None:
            rows = history.withColumn("streamed", F.lit(False)).unionByName(rows)
        merge_micro_batches(
            with_event_date(rows), append_batch, self.landed, f"{self.root}/checkpoint"
        )

    def _measure(self) -> DataFrame:
        """Return the metrics for all days, recomputing only the days with new rows."""
        version = self.landed.version()
        processed_version = self.tallies.position()
        if processed_version != version:
            stale_days = self.landed.partitions_since(processed_version or 0)
            streamed_rows = F.count_if("streamed").alias("streamed_rows")
            aggs = [*counter_aggs(self.policy.anomaly_above), streamed_rows]
            metrics = gate.compute_rule_metrics(
                self.landed.read(stale_days), self.rules, ["ds"], aggs
            )
            if processed_version is not None:
                metrics = metrics.unionByName(
                    self.tallies.read().filter(~is_one_of("ds", stale_days))
                )
            self.tallies.replace(metrics, position=version)
        return self.tallies.read()

    def _judge(self, metrics: DataFrame) -> DataFrame:
        daily = metrics.groupBy("ds").agg(
            *counter_merge_aggs(),
            F.sum("streamed_rows").alias("streamed_rows"),
            gate.rules_violated(self.rules).alias("rules_violated"),
        )
        outcome = (
            F.when(F.col("rules_violated") > 0, "BLOCKED")
            .when(is_loaded(), "LOADED")
            .otherwise("ALERTED")
        )
        return route(with_quality_metrics(daily), self.policy).withColumn(
            "outcome", outcome
        )

    def _revise(
        self, days: list[str | None], routed: DataFrame, metrics: DataFrame
    ) -> None:
        """Rewrite the outputs for ``days``.

        Outcomes are deleted first and written last, so stored outcomes always match the warehouse.
        """
        if self.outcomes.version():
            self.outcomes.replace(self.outcomes.read().filter(~is_one_of("ds", days)))
        enriched = enrich(self.landed.read(days).drop("streamed"), self.now)
        run_concurrently(
            routed.sparkSession,
            lambda: self.warehouse.store(
                enriched, routed.filter("rules_violated = 0"), days
            ),
            lambda: self.violations.replace(
                gate.violations(metrics, self.rules, ["ds"])
            ),
        )
        loaded_totals = (
            self.warehouse.rows.read(days)
            .groupBy("ds")
            .agg(
                F.count("*").alias("loaded_rows"),
                money.exact_sum(F.col("montant_ttc"))
                .cast("double")
                .alias("loaded_ttc"),
            )
        )
        replace_days(
            self.outcomes,
            with_daily_totals(routed.select(OUTCOME_COLUMNS), loaded_totals),
            days,
        )
