"""Tests for metrics, quality gate rules and routing at threshold boundaries."""

import pytest

from tests.builders import NAN, NOON, make_daily_batch, june_date, make_df, make_payment
from tests.support import collect_sorted_rows
from tillroll.operators import gate, routing
from tillroll.operators.coverage import run_manifest
from tillroll.operators.enrich import enrich
from tillroll.operators.metrics import kpi_summary, quality_report

CARD = "Carte Bancaire"
PAYPAL = "PayPal"
TRANSFER = "Virement"

# (amount, method, status, expected tax-inclusive amount, expected high-value flag)
CLEAN_BATCH = [
    (10.00, CARD, "SUCCESS", 12.00, False),
    (10.50, PAYPAL, "SUCCESS", 12.60, False),
    (150.75, CARD, "SUCCESS", 180.90, False),
    (299.99, TRANSFER, "SUCCESS", 359.99, False),
    (300.00, PAYPAL, "FAILED", 360.00, False),
    (300.01, CARD, "SUCCESS", 360.01, True),
    (400.00, TRANSFER, "SUCCESS", 480.00, True),
    (400.01, PAYPAL, "SUCCESS", 480.01, True),
    (500.00, CARD, "FAILED", 600.00, True),
    (19.99, CARD, "SUCCESS", 23.99, False),
    (75.25, PAYPAL, "SUCCESS", 90.30, False),
    (33.33, TRANSFER, "SUCCESS", 40.00, False),
]
DIRTY_BATCH = [
    (100.0, TRANSFER, "SUCCESS", 120.0, False),
    (None, TRANSFER, "PENDING", None, False),
    (NAN, PAYPAL, "success", None, False),
    (450.0, PAYPAL, None, 540.0, True),
    (50.0, None, "PENDING", 60.0, False),
]


def make_transactions_df(spark, rows):
    return make_df(
        spark,
        [
            make_payment(
                user_id=user_id, montant=amount, methode_paiement=method, statut=status
            )
            for user_id, (amount, method, status, *_) in enumerate(rows)
        ],
    )


def test_enrich_adds_derived_columns(spark):
    rows = CLEAN_BATCH + DIRTY_BATCH
    enriched_df = enrich(make_transactions_df(spark, rows))
    actual = collect_sorted_rows(enriched_df, "user_id", "montant_ttc", "is_high_value")
    assert [row[1:] for row in actual] == [row[3:] for row in rows]
    assert enriched_df.select("processed_at").distinct().count() == 1


@pytest.mark.parametrize(
    ("rows", "kpis", "report"),
    [
        (
            CLEAN_BATCH,
            (12, 2499.83, 208.32, 83.3, CARD),
            (12, 0.0, 2, 16.67, 83.33, 208.32),
        ),
        (DIRTY_BATCH, (5, 600.0, 200.0, 20.0, PAYPAL), (5, 40.0, 1, 20.0, 20.0, 200.0)),
        ([], (0, 0.0, None, 0.0, None), (0, 0.0, 0, 0.0, 0.0, None)),
    ],
)
def test_kpi_summary_and_quality_report(spark, rows, kpis, report):
    assert collect_sorted_rows(kpi_summary(make_transactions_df(spark, rows))) == [kpis]
    assert collect_sorted_rows(quality_report(make_transactions_df(spark, rows))) == [
        report
    ]


def test_clean_batch_passes_quality_gate(spark):
    gate.enforce_rules(
        gate.evaluate_rules(
            make_transactions_df(spark, CLEAN_BATCH), gate.default_rules()
        )
    )


def test_quality_gate_reports_all_violations_in_one_error(spark):
    with pytest.raises(ValueError) as exc_info:
        gate.enforce_rules(
            gate.evaluate_rules(
                make_transactions_df(spark, DIRTY_BATCH), gate.default_rules()
            )
        )
    assert str(exc_info.value).split("\n  - ") == [
        "Quality gate failed, 3 rule(s) violated:",
        "VOLUME: row_count=5 < 10",
        "NULLS: 2 null values in 'montant'",
        "STATUT: invalid values found: [null, 'PENDING', 'success']",
    ]


def test_empty_batch_fails_only_volume_rule(spark):
    results_df = gate.evaluate_rules(make_df(spark, []), gate.default_rules())
    assert collect_sorted_rows(results_df.filter("NOT passed"), "message") == [
        ("VOLUME: row_count=0 < 10",)
    ]


def test_rules_accept_custom_columns_and_thresholds(spark):
    rules = [
        gate.min_rows(5),
        gate.not_null("user_id", name="USERS"),
        gate.accepted_values("methode_paiement", [PAYPAL]),
    ]
    expected_message = "METHODE_PAIEMENT: invalid values found: [null, 'Virement']"
    assert collect_sorted_rows(
        gate.evaluate_rules(make_transactions_df(spark, DIRTY_BATCH), rules)
    ) == [
        ("METHODE_PAIEMENT", False, 3, expected_message),
        ("USERS", True, 0, None),
        ("VOLUME", True, 5, None),
    ]


@pytest.mark.parametrize(
    "names", [("VOLUME", "NULLS", "STATUT"), ("VOLUME", "NULLS"), ("STATUT",)]
)
def test_violations_count_nulls_and_duplicates_per_batch(spark, names):
    rules = [rule for rule in gate.default_rules() if rule.name in names]
    null_date_rows = [make_payment(ds=None, montant=None, statut=None)] * 2
    df = make_df(
        spark,
        [
            *null_date_rows,
            *make_daily_batch(1, 10),
            *make_daily_batch(1, 1, montant=NAN, statut=""),
        ],
    )
    expected = [
        (None, "NULLS", False, 2, "NULLS: 2 null values in 'montant'"),
        (None, "STATUT", False, 2, "STATUT: invalid values found: [null]"),
        (None, "VOLUME", False, 2, "VOLUME: row_count=2 < 10"),
        (june_date(1), "NULLS", False, 1, "NULLS: 1 null values in 'montant'"),
        (june_date(1), "STATUT", False, 1, "STATUT: invalid values found: ['']"),
    ]
    violations_df = gate.violations(
        gate.compute_rule_metrics(df, rules, ["ds"]), rules, ["ds"]
    )
    assert collect_sorted_rows(violations_df) == [
        row for row in expected if row[1] in names
    ]


def test_violations_reports_only_volume_for_empty_batch(spark):
    rules = gate.default_rules()
    violations_df = gate.violations(
        gate.compute_rule_metrics(make_df(spark, []), rules), rules
    )
    assert collect_sorted_rows(violations_df) == [
        ("VOLUME", False, 0, "VOLUME: row_count=0 < 10")
    ]


def test_error_lists_all_failed_rules_and_values_in_rule_order(spark):
    rules = [gate.min_rows(1000), gate.not_null(), gate.accepted_values()]
    statuses = sorted(f"error {i}" for i in range(150))
    df = make_df(spark, [make_payment(statut=status) for status in statuses])
    assert gate.violations(gate.compute_rule_metrics(df, rules), rules).count() == 151
    with pytest.raises(gate.QualityGateError) as exc_info:
        gate.enforce_rules(gate.evaluate_rules(df, rules))
    assert str(exc_info.value).splitlines() == [
        "Quality gate failed, 2 rule(s) violated:",
        "  - VOLUME: row_count=150 < 1000",
        f"  - STATUT: invalid values found: {statuses}",
    ]


def test_routing_boundaries(spark):
    def format_volume_reason(row_count):
        return f"Low volume: {row_count} rows (min 20)"

    def format_rate_reason(percent):
        return f"High anomaly rate: {percent}% (max 20%)"

    cases = [
        (5, 2, 40.0, "HIGH", [format_volume_reason(5), format_rate_reason(40.0)]),
        (9, 3, 33.33, "HIGH", [format_volume_reason(9), format_rate_reason(33.33)]),
        (10, 0, 0.0, "MEDIUM", [format_volume_reason(10)]),
        (19, 0, 0.0, "MEDIUM", [format_volume_reason(19)]),
        (20, 3, 15.0, None, []),
        (20, 4, 20.0, "MEDIUM", [format_rate_reason(20.0)]),
        (20, 20, 100.0, "MEDIUM", [format_rate_reason(100.0)]),
        (32, 1, 3.12, None, []),
        (5001, 1000, 20.0, "MEDIUM", [format_rate_reason(20.0)]),
    ]
    rows = [
        row
        for day, case in enumerate(cases, start=1)
        for row in make_daily_batch(day, *case[:2])
    ]
    routed_df = routing.route_batches(make_df(spark, rows))
    columns = ["total_rows", "anomaly_count", "anomaly_rate_pct", "severity", "reason"]
    assert collect_sorted_rows(routed_df, *columns) == cases
    assert collect_sorted_rows(routed_df.filter(routing.is_loaded()), "ds") == [
        (june_date(5),),
        (june_date(8),),
    ]


def test_alerts_use_custom_policy_thresholds(spark):
    policy = routing.RoutingPolicy(50, 12.5, anomaly_above=99, high_severity_below=40)
    routed_df = routing.route_batches(make_df(spark, make_daily_batch(1, 30)), policy)
    reasons = ["Low volume: 30 rows (min 50)", "High anomaly rate: 100.0% (max 12.5%)"]
    assert collect_sorted_rows(routed_df, "severity", "reason") == [("HIGH", reasons)]


def test_manifest_row_count_range_is_inclusive(spark):
    sizes = [99, 100, 500, 501]
    rows = [
        row
        for day, size in enumerate(sizes, start=1)
        for row in make_daily_batch(day, size)
    ]
    manifest_df = run_manifest(make_df(spark, rows), now=NOON)
    assert collect_sorted_rows(
        manifest_df, "record_count", "in_range", "run_timestamp"
    ) == [(size, 100 <= size <= 500, "2026-06-01T12:00:00.000000") for size in sizes]
