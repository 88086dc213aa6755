"""Queries that publish to the payment topic and audit its messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import topic_audit
from tillroll.operators.messages import decode_messages, encode_messages, payload_text
from tillroll.queries import sql
from tillroll.schema import STORED_TRANSACTION_SCHEMA
from tillroll.session import create_scratch_folder
from tillroll.sources.inputs import raw_transactions, topic_messages
from tillroll.sources.topics import FolderTopic


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each transaction as a JSON message keyed by user and return the decoded messages."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    topic.publish(encode_messages(raw_transactions(spark, data_dir)))
    envelope_columns = [
        F.col("msg_key").cast("string").alias("key_text"),
        payload_text().alias("value_text"),
        F.col("msg_partition").cast("int").alias("topic_partition"),
    ]
    return decode_messages(
        topic.read(spark), STORED_TRANSACTION_SCHEMA, envelope_columns
    )


PUBLISH_TRANSACTIONS_SQL = f"""
    SELECT CAST(user_id AS VARCHAR) AS key_text, * REPLACE ({sql.NAN_AS_NULL} AS montant)
    FROM (SELECT {sql.FIELDS} FROM raw_transactions)
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic, which ingestion skips without failing."""
    return topic_audit.offset_gaps(topic_messages(spark, data_dir))


TOPIC_OFFSET_GAPS_SQL = f"""
    SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
        msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
        lag({sql.to_utc("broker_timestamp")}) OVER in_order AS before_timestamp,
        {sql.to_utc("broker_timestamp")} AS after_timestamp
    FROM topic_messages WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
    QUALIFY missing_count > 0
"""


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load, most frequent key and missing or mismatched key counts."""
    return topic_audit.key_audit(topic_messages(spark, data_dir))


TOPIC_KEY_AUDIT_SQL = f"""
    SELECT msg_partition, count(*) AS message_count, count(*) / avg(count(*)) OVER () AS load_ratio,
        count(*) - count(msg_key) AS keyless_count, count(DISTINCT msg_key) AS distinct_keys,
        first(hex(msg_key) ORDER BY key_count DESC, msg_key) AS top_key_hex,
        max(key_count) AS top_key_count,
        count(*) FILTER (msg_key <> encode(CAST(user_id AS VARCHAR))) AS wrong_key_count
    FROM (
        SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_count
        FROM {sql.MESSAGES})
    GROUP BY msg_partition
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types producers send, including those the fixed schema drops."""
    return topic_audit.schema_drift(topic_messages(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
    WITH fields AS (
        SELECT broker_timestamp, unnest(json_keys(body)) AS field_name,
            unnest(json_type(body, '$.*')) AS kind
        FROM {sql.MESSAGES}
    )
    SELECT field_name,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
        count(*) AS message_count,
        min(broker_timestamp) AS first_seen, max(broker_timestamp) AS last_seen,
        bool_and(field_name IN ('user_id', 'montant') AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR field_name IN ('id_transaction', 'methode_paiement', 'statut', 'event_timestamp')
            AND kind = 'VARCHAR') AS expected
    FROM fields GROUP BY 1, 2
"""
