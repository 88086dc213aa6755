"""Health checks for the payment topic: offset gaps, message keys and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tillroll.functions.numbers import floor_div
from tillroll.functions.payloads import json_type, parse_variant
from tillroll.operators.messages import decode_messages, message_key, payload_text
from tillroll.schema import TRANSACTION_SCHEMA, build_schema

OFFSETS_PER_BLOCK = 100_000


def offset_gaps(messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each topic partition.

    A topic has few partitions, so each is split into offset blocks for parallelism. Gaps are found
    within each block, then between the last message of one block and the first of the next.
    """
    blocks = messages.select(
        "msg_partition",
        floor_div(F.col("msg_offset"), block_size).alias("block"),
        "msg_offset",
        "broker_timestamp",
    )
    block_window = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    within_block_pairs = blocks.select(
        "msg_partition",
        F.lag("msg_offset").over(block_window).alias("before"),
        F.col("msg_offset").alias("after"),
        F.lag("broker_timestamp").over(block_window).alias("before_timestamp"),
        F.col("broker_timestamp").alias("after_timestamp"),
    )
    block_bounds = blocks.groupBy("msg_partition", "block").agg(
        F.min("msg_offset").alias("after"),
        F.min_by("broker_timestamp", "msg_offset").alias("after_timestamp"),
        F.max("msg_offset").alias("last"),
        F.max_by("broker_timestamp", "msg_offset").alias("last_timestamp"),
    )
    partition_window = Window.partitionBy("msg_partition").orderBy("block")
    cross_block_pairs = block_bounds.select(
        "msg_partition",
        F.lag("last").over(partition_window).alias("before"),
        "after",
        F.lag("last_timestamp").over(partition_window).alias("before_timestamp"),
        "after_timestamp",
    )
    candidate_gaps = within_block_pairs.unionByName(cross_block_pairs).select(
        "msg_partition",
        (F.col("before") + 1).alias("first_missing"),
        (F.col("after") - 1).alias("last_missing"),
        (F.col("after") - F.col("before") - 1).alias("missing_count"),
        "before_timestamp",
        "after_timestamp",
    )
    return candidate_gaps.filter(F.col("missing_count") > 0)


def key_audit(messages: DataFrame) -> DataFrame:
    """Report each partition's load, most frequent key, and counts of missing or mismatched keys."""
    decoded = decode_messages(
        messages,
        build_schema(TRANSACTION_SCHEMA["user_id"]),
        ["msg_partition", "msg_key"],
    )
    key_counts = decoded.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("msg_key") != message_key()).alias("wrong"),
    )
    has_key = F.col("msg_key").isNotNull()
    top_key = F.min(F.when(has_key, F.struct(-F.col("messages"), "msg_key")))["msg_key"]
    partition_stats = key_counts.groupBy("msg_partition").agg(
        F.sum("messages").alias("message_count"),
        F.sum(F.when(has_key, 0).otherwise(F.col("messages"))).alias("keyless_count"),
        F.count("msg_key").alias("distinct_keys"),
        F.hex(top_key).alias("top_key_hex"),
        F.max(F.when(has_key, F.col("messages")).otherwise(0)).alias("top_key_count"),
        F.sum("wrong").alias("wrong_key_count"),
    )
    mean_load = F.avg("message_count").over(Window.partitionBy())
    return partition_stats.select(
        "msg_partition",
        "message_count",
        (F.col("message_count") / mean_load).alias("load_ratio"),
        "keyless_count",
        "distinct_keys",
        "top_key_hex",
        "top_key_count",
        "wrong_key_count",
    )


def schema_drift(
    messages: DataFrame, schema: StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    """Report each top-level field name and JSON type, when it was seen, and whether it matches ``schema``."""
    json_objects = messages.filter(payload_text().rlike(r"\A\s*\{")).select(
        "broker_timestamp", parse_variant(payload_text()).alias("payload")
    )
    fields = json_objects.lateralJoin(
        messages.sparkSession.tvf.variant_explode(F.col("payload").outer())
    )
    field_stats = fields.groupBy(
        F.col("key").alias("field_name"), json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("message_count"),
        F.min("broker_timestamp").alias("first_seen"),
        F.max("broker_timestamp").alias("last_seen"),
    )
    numeric_fields = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    field_name = F.col("field_name")
    expected_type = F.when(field_name.isin(numeric_fields), "number").when(
        field_name.isin(schema.names), "string"
    )
    return field_stats.withColumn(
        "expected", F.col("json_type").eqNullSafe(expected_type)
    )
