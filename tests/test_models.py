"""Test that models beat naive baselines on held-out data and handle edge cases."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NAN,
    time_from_noon,
    make_daily_batch,
    june_date,
    make_df,
    landed,
    make_payment,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.models.amount_estimates import estimate_missing_amounts
from tillroll.models.anomaly_scores import score_transactions
from tillroll.models.failure_risk import FailureRiskModel
from tillroll.models.segments import segment_users
from tillroll.models.volume_forecast import forecast_week
from tillroll.operators.enrich import with_event_date
from tillroll.operators.messages import decode_messages
from tillroll.queries import models
from tillroll.schema import FIELDS
from tillroll.sources.inputs import (
    landed_transactions,
    raw_transactions,
    topic_messages,
)
from tillroll.streaming.ingest import OFFSET_COLUMNS

SHOP_FIXTURES = ["shop_dir", pytest.param("large_shop_dir", marks=pytest.mark.slow)]


@pytest.mark.parametrize("tables", SHOP_FIXTURES)
def test_failure_risk_meets_auc_and_log_loss_targets_on_stream(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    is_settled = F.col("statut").isin("SUCCESS", "FAILED")
    messages_df = decode_messages(topic_messages(spark, data_dir), keep=OFFSET_COLUMNS)
    scores_df = models.failure_risk_scores(spark, data_dir)
    assert scores_df.count() == messages_df.dropna(subset="id_transaction").count()

    scored_pdf = scores_df.join(
        messages_df.where(is_settled), list(OFFSET_COLUMNS)
    ).toPandas()
    is_failed = scored_pdf.statut == "FAILED"
    risk = scored_pdf.failure_probability
    auc = (risk.rank()[is_failed].mean() - (is_failed.sum() + 1) / 2) / (
        ~is_failed
    ).sum()
    history_df = landed_transactions(spark, data_dir).where(is_settled)
    base_rate = history_df.where("statut = 'FAILED'").count() / history_df.count()

    def log_loss(probability) -> float:
        return -np.log(np.where(is_failed, probability, 1 - probability)).mean()

    assert auc >= 0.65
    assert log_loss(risk) < log_loss(base_rate)


@pytest.mark.parametrize("statuses", [[], ["FAILED"] * 30, ["SUCCESS", "FAILED", None]])
def test_failure_risk_is_valid_probability_with_degenerate_training_data(
    spark, statuses
):
    model = FailureRiskModel.train(
        landed(spark, [make_payment(statut=status) for status in statuses])
    )
    same_feature_rows = [make_payment(statut="FAILED"), make_payment(statut="SUCCESS")]
    invalid_row = make_payment(
        user_id=None, montant=NAN, methode_paiement="?", event_timestamp=None
    )
    df = make_df(spark, [*same_feature_rows, invalid_row])
    risks = [
        risk for _, risk in collect_sorted_rows(model.score(df, ["id_transaction"]))
    ]
    assert len(risks) == 3 and all(0 < risk < 1 for risk in risks)
    assert risks[0] == risks[1]


@pytest.mark.parametrize("tables", SHOP_FIXTURES)
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    users_pdf = models.user_segments(spark, request.getfixturevalue(tables)).toPandas()
    features = np.column_stack(
        [np.log(users_pdf.payments), users_pdf.mean_amount, users_pdf.failure_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users_pdf)), users_pdf.segment]
    assert (sq_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (features**2).sum()


@pytest.mark.parametrize(
    "amounts",
    [
        [50.0, 50.0, 50.0],
        [50.0, 60.0, 50.0],
        [10.0, 10.01, 10.02, 500.0],
        [10.0, 10.01, 10.02, 10.03, 500.0],
    ],
)
def test_segment_count_matches_distinct_user_profiles_up_to_k(spark, amounts):
    rows = [
        make_payment(user_id=user, montant=amount)
        for user, amount in enumerate(amounts)
    ]
    rows += [make_payment(user_id=None), make_payment(user_id=99, montant=NAN)]
    actual = collect_sorted_rows(
        segment_users(make_df(spark, rows)), "mean_amount", "segment"
    )
    assert [amount for amount, _ in actual] == sorted(amounts)
    assert len(set(actual)) == len(set(amounts))
    assert {segment for _, segment in actual} == set(range(min(4, len(set(amounts)))))


@pytest.mark.parametrize("tables", SHOP_FIXTURES)
def test_forecast_beats_hourly_mean_baseline(spark, request, tables):
    df = raw_transactions(spark, request.getfixturevalue(tables))
    history_df = df.where(F.col("ds") < models.FORECAST_FROM)
    training_df = with_event_date(history_df).where(
        F.col("ds").between(june_date(1), date(2026, 8, 23))
    )
    hourly_mean = training_df.count() / (12 * 168)
    forecast_rows = collect_sorted_rows(forecast_week(df, models.FORECAST_FROM))
    assert len(forecast_rows) == 168
    total_abs_error = sum(
        abs(forecast - actual) for _, actual, forecast in forecast_rows
    )
    assert total_abs_error <= 0.85 * sum(
        abs(hourly_mean - actual) for _, actual, _ in forecast_rows
    )

    history_only_forecast_df = forecast_week(history_df, models.FORECAST_FROM)
    assert_same_rows(
        collect_sorted_rows(history_only_forecast_df, "hour_start", "forecast_count"),
        [row[::2] for row in forecast_rows],
    )


def test_forecast_is_robust_to_volume_spike_and_outage(spark):
    outlier_counts = {9: 300, 17: 0}
    rows = [
        row
        for day in range(1, 29)
        for row in make_daily_batch(day, outlier_counts.get(day, 5))
    ]
    rows.append(make_payment(event_timestamp="unknown"))
    forecast_rows = collect_sorted_rows(
        forecast_week(make_df(spark, rows), june_date(29), training_weeks=4)
    )
    assert_same_rows([row[1:] for row in forecast_rows if row[2]], [(0, 5.0)] * 7)


@pytest.mark.parametrize("tables", SHOP_FIXTURES)
def test_amount_estimates_beat_global_median_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training_df = raw_transactions(spark, data_dir).where(
        F.col("ds") < models.HOLDOUT_FROM
    )
    median = (
        training_df.where("montant BETWEEN 10 AND 500")
        .agg(F.median("montant"))
        .first()[0]
    )
    estimates_pdf = models.missing_amount_estimates(spark, data_dir).toPandas()
    assert estimates_pdf.estimated_montant.between(10, 500).all()
    assert ((estimates_pdf.row_kind == "MISSING") == estimates_pdf.montant.isna()).all()
    mae = (estimates_pdf.estimated_montant - estimates_pdf.montant).abs().mean()
    assert mae <= 0.9 * (median - estimates_pdf.montant).abs().mean()


def test_amount_estimates_cover_unknown_users_without_holdout_leakage(spark):
    rows = [
        *make_daily_batch(1, 3, montant=20.0),
        *make_daily_batch(1, 4, montant=100.0, user_id=2),
    ]
    rows += make_daily_batch(1, 1, montant=NAN, user_id=None) * 2
    rows += [
        *make_daily_batch(5, 1, montant=500.0),
        *make_daily_batch(5, 1, user_id=3),
        *make_daily_batch(5, 1, montant=501.0),
    ]
    estimates_df = estimate_missing_amounts(make_df(spark, rows), june_date(5))
    assert collect_sorted_rows(
        estimates_df, "user_id", "montant", "row_kind", "estimated_montant"
    ) == [
        (None, None, "MISSING", 100.0),
        (None, None, "MISSING", 100.0),
        (1, 500.0, "HOLDOUT", 40.0),
        (3, 100.0, "HOLDOUT", 100.0),
    ]


def test_injected_fraud_ranks_in_top_one_percent(spark, shop_dir):
    # Synthetic fraud: a burst of large payments at night, and one extreme amount.
    normal_rows = [
        make_payment(time_from_noon(days=day), user_id=10**6, montant=20.0)
        for day in range(45)
    ]
    night_timestamps = [
        time_from_noon(days=9, hours=15, seconds=second) for second in range(8)
    ]
    fraud_overrides = {
        "user_id": 10**6,
        "montant": 480.0,
        "methode_paiement": "Virement",
    }
    burst_rows = [
        make_payment(timestamp, **fraud_overrides) for timestamp in night_timestamps
    ]
    outlier_row = make_payment(time_from_noon(days=3), user_id=17, montant=9e7)
    history_df = landed_transactions(spark, shop_dir)
    scored_pdf = score_transactions(
        history_df.union(landed(spark, [*normal_rows, *burst_rows, outlier_row]))
    ).toPandas()

    relative_ranks = dict(
        zip(scored_pdf.id_transaction, scored_pdf.anomaly_rank / len(scored_pdf))
    )
    assert len(scored_pdf) == history_df.count() + 54
    assert (
        max(relative_ranks[row["id_transaction"]] for row in [*burst_rows, outlier_row])
        < 0.01
    )
    assert min(relative_ranks[row["id_transaction"]] for row in normal_rows) > 0.1
    assert (
        scored_pdf.anomaly_rank
        == scored_pdf.anomaly_score.rank(method="min", ascending=False)
    ).all()


def test_malformed_messages_do_not_rank_as_top_anomalies(spark, shop_dir):
    scored_pdf = score_transactions(landed_transactions(spark, shop_dir)).toPandas()
    is_malformed = scored_pdf[list(FIELDS)].isna().all(axis=1)
    assert is_malformed.any() and (scored_pdf.anomaly_score[is_malformed] == 0).all()
    assert scored_pdf[scored_pdf.anomaly_rank <= 100].montant.notna().mean() > 0.95


def test_edge_case_rows_get_finite_anomaly_scores(spark, awkward_dir):
    df = landed_transactions(spark, awkward_dir)
    df = df.union(
        landed(spark, [make_payment(montant=math.inf), make_payment(montant=-1e308)])
    )
    scored_rows = collect_sorted_rows(score_transactions(df))
    assert_same_rows([row[:7] for row in scored_rows], collect_sorted_rows(df))
    assert all(0 <= row[7] < math.inf for row in scored_rows)
