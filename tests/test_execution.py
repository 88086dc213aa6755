"""Test the physical plan properties that affect performance on large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_daily_batch, june_date, make_df
from tests.datasets import write_tables
from tillroll.operators import gate
from tillroll.operators.enrich import filter_with_event_time
from tillroll.operators.messages import decode_messages
from tillroll.operators.routing import filter_loadable_rows, route_batches
from tillroll.plans.daily_etl import DailyEtl
from tillroll.queries.catalogue import all_queries
from tillroll.session import checkpoint
from tillroll.sources.inputs import raw_transactions, topic_messages

# Report name -> (required columns, maximum number of shuffles).
SINGLE_SCAN_REPORTS = {
    "kpi_summary": ({"montant", "methode_paiement", "statut"}, 2),
    "kpi_rollup": ({"ds", "montant", "methode_paiement", "statut"}, 3),
    "daily_quality_report": ({"ds", "montant", "statut"}, 1),
    "quality_gate_results": ({"ds", "montant", "statut"}, 2),
    "routing_threshold_sweep": ({"ds", "montant"}, 2),
    "alert_incidents": ({"ds", "montant"}, 2),
    "revenue_trend": ({"ds", "montant"}, 2),
    "amount_drift": ({"ds", "montant"}, 2),
    "run_manifest": ({"ds"}, 1),
    "adaptive_anomaly_threshold": ({"user_id", "montant"}, 2),
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting at the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", SINGLE_SCAN_REPORTS)
def test_report_scans_once_and_aggregates_before_shuffle(spark, awkward_dir, name):
    expected_columns, max_shuffles = SINGLE_SCAN_REPORTS[name]
    plan = get_query_plan(all_queries()[name].run(spark, awkward_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {field.split(":")[0] for field in read_schema.split(",")} == expected_columns
    assert get_plan_operators(plan).count("Exchange") <= max_shuffles
    assert (
        get_plan_operators(plan)[get_plan_operators(plan).index("Exchange") - 1]
        == "HashAggregate"
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["payment_velocity", "failure_streaks", "retry_recovery_report", "consumer_stalls"],
)
def test_timeline_queries_avoid_cartesian_and_nested_loop_joins(
    spark, awkward_dir, name
):
    plan = get_query_plan(all_queries()[name].run(spark, awkward_dir))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_plan_operators(plan)
    )


@pytest.mark.parametrize("name", ["top_users_daily", "audit_sample"])
def test_daily_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    operators = get_plan_operators(
        get_query_plan(all_queries()[name].run(spark, awkward_dir))
    )
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_filters_do_not_reparse_payload_or_timestamp(spark, awkward_dir):
    decoded_df = filter_with_event_time(
        decode_messages(topic_messages(spark, awkward_dir)).filter("montant > 1")
    )
    plan = get_query_plan(decoded_df.filter("event_time > '2026-01-01'"))
    assert (plan.count("from_json("), plan.count("try_cast(")) == (1, 1)


def test_loadable_date_filter_is_pushed_down(spark, awkward_dir):
    df = raw_transactions(spark, awkward_dir)
    plan = get_query_plan(filter_loadable_rows(df, route_batches(df)))
    assert re.search(r"PushedFilters: .*In\(ds", plan)
    assert "Exchange" not in plan


def test_rerun_report_does_not_rescan_csv(spark, out):
    df = make_df(
        spark, [*make_daily_batch(1, 10), *make_daily_batch(2, 10, statut="?")]
    )
    job = DailyEtl(spark, out)
    assert "Scan csv" not in get_query_plan(
        job.rerun_without_offenders(df, job.process(df))
    )


def test_rerun_pushes_down_failed_date_filter(spark, tmp_path, monkeypatch):
    rows = [*make_daily_batch(1, 10), *make_daily_batch(2, 10, statut="?")]
    data_dir = write_tables(tmp_path, {"raw_transactions": rows})
    monkeypatch.setattr(
        DailyEtl, "rerun_without_offenders", lambda job, rerun_df, summary_df: rerun_df
    )
    plan = get_query_plan(all_queries()["daily_etl_rerun"].run(spark, data_dir))
    assert re.search(rf"PushedFilters: .*EqualTo\(ds,{june_date(2)}\)", plan)


def test_rules_without_value_lists_share_scan_and_shuffle(spark, awkward_dir):
    rules = [*gate.default_rules(), gate.not_null("user_id", name="USERS")]
    metrics_df = gate.compute_rule_metrics(
        raw_transactions(spark, awkward_dir), rules, ["ds"]
    )
    operators = get_plan_operators(
        get_query_plan(gate.violations(checkpoint(metrics_df), rules, ["ds"]))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (2, 2)
