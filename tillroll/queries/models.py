"""Queries that train and apply machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import tiers
from tillroll.models.amount_estimates import estimate_missing_amounts
from tillroll.models.anomaly_scores import score_transactions
from tillroll.models.failure_risk import FailureRiskModel
from tillroll.models.segments import segment_users
from tillroll.models.volume_forecast import forecast_week
from tillroll.session import create_scratch_folder
from tillroll.sources.inputs import (
    landed_transactions,
    message_stream,
    raw_transactions,
)
from tillroll.streaming.feeds import score_failure_risk

# Exclusive training cutoffs for the volume forecast and amount imputation, respectively.
FORECAST_FROM = date(2026, 8, 24)
HOLDOUT_FROM = date(2026, 8, 1)


def amount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three price tiers as an alternative to the fixed high-value and anomaly thresholds."""
    return tiers.amount_tiers(raw_transactions(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by frequency, mean amount and failure rate."""
    return segment_users(raw_transactions(spark, data_dir))


def failure_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a payment failure model on the landed table, then score the stream."""
    root = create_scratch_folder(spark, "failure-risk")
    FailureRiskModel.train(landed_transactions(spark, data_dir)).save(f"{root}/model")
    model = FailureRiskModel.load(spark, f"{root}/model")
    return score_failure_risk(message_stream(spark, data_dir), model, f"{root}/scores")


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly transaction volume from the preceding twelve weeks."""
    return forecast_week(raw_transactions(spark, data_dir), FORECAST_FROM)


def missing_amount_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts, and predict a holdout of recent known amounts to show accuracy."""
    return estimate_missing_amounts(raw_transactions(spark, data_dir), HOLDOUT_FROM)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all landed transactions by anomaly score for fraud review."""
    return score_transactions(landed_transactions(spark, data_dir))
