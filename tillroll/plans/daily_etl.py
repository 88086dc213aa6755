"""Daily ETL job: stage and enrich the extract, write clean CSV, then validate and summarise it."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.predicates import is_one_of
from tillroll.operators import gate
from tillroll.operators.coverage import attempts_by_day
from tillroll.operators.days import collect_dates, filter_by_dates
from tillroll.operators.enrich import enrich
from tillroll.operators.extract_files import (
    UNREADABLE,
    to_file_ledger,
    parse_files,
    explode_records,
)
from tillroll.operators.metrics import (
    METRIC_COLUMNS,
    METHOD,
    counter_aggs,
    kpis_from_counters,
    counter_merge_aggs,
)
from tillroll.session import checkpoint, run_concurrently, stage
from tillroll.sources.extracts import (
    clean_csv_table,
    raw_json_table,
    write_clean,
    write_raw,
)
from tillroll.sources.tables import Table, replace_days


class DailyEtl:
    """Runs the daily ETL and writes its outputs under ``root``.

    A run processes any number of days at once and overwrites only those days' outputs. The clean
    CSV is written before the quality gate runs, so failed days can be inspected. Each day's gate
    result and KPIs are stored in ``summaries``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Sequence[gate.Rule] | None = None,
        now: datetime | None = None,
    ):
        self.rules = rules or gate.default_rules()
        self.now = now
        self.raw = raw_json_table(spark, f"{root}/raw")
        self.clean = clean_csv_table(spark, f"{root}/clean")
        self.violations = Table(spark, f"{root}/violations", "ds")
        self.summaries = Table(spark, f"{root}/summaries", summary=True)
        self.quarantine = Table(spark, f"{root}/quarantine", "ds")
        self.unreadable_files = Table(spark, f"{root}/unreadable_files", "ds")

    def run(self, transactions: DataFrame, days: Collection = ()) -> DataFrame:
        """Process every day in ``transactions`` and return one summary row per day.

        A day that fails the quality gate gets null KPIs and does not block the others. Existing
        outputs for ``days`` are cleared even if those days no longer have transactions.
        """
        staged_days = write_raw(transactions, self.raw, days)
        return self.process(self.raw.read(staged_days), days, arranged=True)

    def run_day(self, transactions: DataFrame, ds: date) -> DataFrame:
        """Process one day, and raise ``QualityGateError`` if it fails the gate or has no rows."""
        summary = self.run(filter_by_dates(transactions, [ds]), [ds])
        if summary.filter("gate_passed").isEmpty():
            gate.enforce_rules(gate.evaluate_rules(self.clean.read([ds]), self.rules))
        return summary

    def run_from_files(self, files: DataFrame) -> DataFrame:
        """Process delivered extract files, which already serve as the raw layer.

        A day with an unreadable file is incomplete: the file is reported and the day gets no CSV.
        """
        dated_files = stage(parse_files(files).filter(F.col("ds").isNotNull()))
        ledger = to_file_ledger(dated_files)
        is_unreadable = F.col("outcome") == UNREADABLE
        deliveries = ledger.groupBy("ds").agg(
            F.count("*").alias("file_count"),
            F.count_if(is_unreadable).alias("unreadable_files"),
            F.coalesce(F.sum("record_count"), F.lit(0)).alias("total_transactions"),
        )
        days = collect_dates(deliveries)
        self.unreadable_files.replace(
            ledger.filter(is_unreadable).select("ds", "file_path"), days
        )

        readable_files = filter_by_dates(
            dated_files,
            collect_dates(deliveries.filter(F.col("unreadable_files") == 0)),
        )
        summary = self.process(explode_records(readable_files), days)
        outcome = (
            F.when(F.col("unreadable_files") > 0, UNREADABLE)
            .when(F.col("gate_passed"), "PASSED")
            .otherwise("GATE_FAILED")
        )
        return deliveries.join(summary.drop("total_transactions"), "ds", "left").select(
            "ds",
            "file_count",
            "unreadable_files",
            outcome.alias("outcome"),
            "total_transactions",
            *METRIC_COLUMNS,
        )

    def backfill(self, transactions: DataFrame, runs: DataFrame) -> DataFrame:
        """Process the days that have transactions but no successful run in the scheduler's log."""
        attempts = attempts_by_day(runs)
        successful_days = collect_dates(attempts.filter(F.col("successes") > 0))
        summary = self.process(transactions.filter(~is_one_of("ds", successful_days)))
        earlier_attempts = attempts.select(
            "ds", F.col("attempts").alias("earlier_attempts")
        )
        return summary.join(earlier_attempts, "ds", "left").fillna(
            {"earlier_attempts": 0}
        )

    def days_with_violations(self) -> list[str | None]:
        """Return the days whose latest run reported a violation, without scanning any rows."""
        return list(self.violations.partitions_since(0))

    def rerun_without_offenders(
        self, transactions: DataFrame, summary: DataFrame
    ) -> DataFrame:
        """Quarantine rows that violate a rule and reprocess the affected days without them.

        Takes the ``summary`` of this job's first run and returns the current stored state of each
        day in it. ``transactions`` may omit days that are known to have no invalid rows.
        """
        is_invalid = gate.violates_any_rule(self.rules)
        days = self.quarantine.replace(transactions.filter(is_invalid))
        self.process(filter_by_dates(transactions, days).filter(~is_invalid), days)
        # Stored summaries are up to date: each was computed from the day's current files by the
        # run that wrote them.
        stored = self.summaries.read()
        delivered = summary.select("ds", F.col("total_transactions").alias("delivered"))
        stored_rows = F.coalesce("total_transactions", F.lit(0))
        return delivered.join(stored, "ds", "left").select(
            "ds",
            F.when(F.col("ds").isin(days), 2).otherwise(1).alias("last_run"),
            (F.col("delivered") - stored_rows).alias("set_aside"),
            stored_rows.alias("stored_rows"),
            F.coalesce("gate_passed", F.lit(False)).alias("gate_passed"),
            "total_revenue",
        )

    def process(
        self, transactions: DataFrame, days: Collection = (), *, arranged: bool = False
    ) -> DataFrame:
        """Process already persisted transactions like ``run``, skipping the raw staging step."""
        written = write_clean(
            enrich(transactions, self.now), self.clean, days, arranged=arranged
        )
        # Scan the written files once for the quality gate, the violation report and the KPIs.
        metrics = checkpoint(self._measure(self.clean.read(written.days)))
        affected_days = [*days, *written.days]
        run_concurrently(
            metrics.sparkSession,
            lambda: self.violations.replace(
                gate.violations(metrics, self.rules, ["ds"]), affected_days
            ),
            lambda: replace_days(
                self.summaries, self._summarise(metrics), affected_days
            ),
        )
        return filter_by_dates(self.summaries.read(), written.days)

    def _measure(self, clean_rows: DataFrame) -> DataFrame:
        return gate.compute_rule_metrics(
            clean_rows, self.rules, ["ds", METHOD], counter_aggs()
        )

    def _summarise(self, metrics: DataFrame) -> DataFrame:
        rule_counts = [
            F.sum(rule.count_column).alias(rule.count_column) for rule in self.rules
        ]
        counters = metrics.groupBy("ds", METHOD).agg(
            *counter_merge_aggs(), *rule_counts
        )
        rules_violated = gate.rules_violated(self.rules).alias("rules_violated")
        gate_passed = F.col("rules_violated") == 0
        return kpis_from_counters(counters, ["ds"], [rules_violated]).select(
            "ds",
            "total_transactions",
            "high_value_count",
            "rules_violated",
            gate_passed.alias("gate_passed"),
            *[F.when(gate_passed, F.col(name)).alias(name) for name in METRIC_COLUMNS],
        )
