"""Streaming detection of hot users (heavy hitters) with bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.messages import decode_messages
from tillroll.operators.sketches import keep_frequent
from tillroll.schema import TRANSACTION_SCHEMA, build_schema
from tillroll.session import checkpoint
from tillroll.sources.tables import Table
from tillroll.streaming.sinks import FollowMode, merge_micro_batches

SUMMARY_SCHEMA = build_schema(
    user_id=IntegerType(), count=LongType(), total_messages=LongType()
)


def track_hot_users(
    messages: DataFrame,
    root: str,
    *,
    min_share: float = 0.01,
    capacity: int = 1000,
    follow: FollowMode = False,
) -> DataFrame:
    """Estimate counts for all users who send at least ``min_share`` of messages with a user ID.

    The state is a table of about ``capacity`` counters, regardless of user cardinality. Estimates
    undercount by less than 1 / ``capacity`` of all messages, and users within that margin below
    the threshold may be returned as false positives.
    """
    summary = Table(messages.sparkSession, f"{root}/summary", schema=SUMMARY_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint(batch_df.groupBy("user_id").count())
        stored_counts = summary.read()
        subtotals = batch_counts.select("count").union(
            stored_counts.agg(F.max("total_messages"))
        )
        total = subtotals.agg(F.sum("count")).first()[0]
        counts = (
            batch_counts.unionByName(stored_counts.drop("total_messages"))
            .groupBy("user_id")
            .agg(F.sum("count").alias("count"))
        )
        frequent_users = keep_frequent(counts, "user_id", capacity)
        summary.replace(
            frequent_users.withColumn("total_messages", F.lit(total)), position=batch_id
        )

    user_ids = filter_with_user_id(
        decode_messages(messages, build_schema(TRANSACTION_SCHEMA["user_id"]))
    )
    merge_micro_batches(
        user_ids, merge_batch, summary, f"{root}/checkpoint", follow=follow
    )
    cutoff = F.col("total_messages") * (min_share - 1 / capacity)
    hot_users = summary.read().filter(F.col("count") >= cutoff)
    return hot_users.withColumnRenamed("count", "estimated_messages")
