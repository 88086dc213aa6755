"""Streaming jobs that flag payments for review or score them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from tillroll.functions import money
from tillroll.functions.predicates import (
    amount_above,
    is_anomaly,
    is_high_value,
    is_success,
)
from tillroll.models.failure_risk import FailureRiskModel
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.enrich import with_tax
from tillroll.operators.messages import decode_messages, encode_messages
from tillroll.operators.skew import is_hot_key_by_count, salted_join
from tillroll.operators.versions import ID
from tillroll.schema import TRANSACTION_SCHEMA, build_schema
from tillroll.session import stage
from tillroll.sources.topics import Topic
from tillroll.streaming.ingest import OFFSET_COLUMNS
from tillroll.streaming.sinks import FollowMode, append_stream, run_stream

REVIEW_SCHEMA = build_schema(
    *TRANSACTION_SCHEMA, montant_ttc=DoubleType(), is_anomaly=BooleanType()
)


def republish_high_value_transactions(
    messages: DataFrame,
    review_topic: Topic,
    checkpoint: str,
    *,
    follow: FollowMode = False,
) -> None:
    """Publish high-value transactions to ``review_topic``, with tax and the anomaly flag added."""
    high_value_payments = decode_messages(messages).filter(is_high_value())
    enriched = with_tax(high_value_payments).withColumn("is_anomaly", is_anomaly())
    writer = review_topic.stream_writer(encode_messages(enriched, REVIEW_SCHEMA.names))
    run_stream(messages.sparkSession, writer, checkpoint, follow=follow)


def flag_anomalies_against_history(
    messages: DataFrame,
    landed: DataFrame,
    root: str,
    *,
    min_payments: int = 5,
    mean_multiplier: int = 3,
    follow: FollowMode = False,
) -> DataFrame:
    """Append an alert for each payment above ``mean_multiplier`` times its user's historical mean.

    The history covers successful payments only and is aggregated once, when the stream starts.
    """
    successful_payments = filter_with_user_id(landed).filter(
        is_success() & amount_above(0)
    )
    totals = successful_payments.groupBy("user_id").agg(
        F.count("*").alias("history_count"),
        money.exact_sum(F.col("montant")).alias("history_total"),
    )
    history = stage(totals.filter(F.col("history_count") >= min_payments))
    schema = build_schema(
        *[TRANSACTION_SCHEMA[name] for name in (ID, "user_id", "montant")]
    )
    payments = decode_messages(messages, schema, OFFSET_COLUMNS).filter(amount_above(0))
    is_hot_key = is_hot_key_by_count(history, ["user_id"], "history_count")
    joined = salted_join(payments, history, ["user_id"], busy=is_hot_key)
    # Cross-multiply to keep the comparison exact. Amounts that overflow the cast are outliers too.
    exact_amount = F.col("montant").try_cast(money.AMOUNT_TYPE)
    exceeds_threshold = (
        exact_amount * F.col("history_count") > F.col("history_total") * mean_multiplier
    )
    alerts = joined.filter(exceeds_threshold | exact_amount.isNull()).select(
        *payments.columns,
        "history_count",
        (F.col("history_total").cast("double") / F.col("history_count")).alias(
            "history_mean"
        ),
    )
    return append_stream(alerts, f"{root}/table", f"{root}/checkpoint", follow=follow)


def score_failure_risk(
    messages: DataFrame,
    model: FailureRiskModel,
    root: str,
    *,
    follow: FollowMode = False,
) -> DataFrame:
    """Append the predicted failure probability for every message with a transaction ID."""
    payments = decode_messages(messages, keep=OFFSET_COLUMNS).filter(
        F.col(ID).isNotNull()
    )
    scores = model.score(payments, keep=[*OFFSET_COLUMNS, ID])
    return append_stream(scores, f"{root}/table", f"{root}/checkpoint", follow=follow)
