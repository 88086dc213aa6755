"""Serialize and deserialize transactions as keyed JSON messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.money import amount_or_null
from tillroll.functions.payloads import parse_record, to_payload
from tillroll.schema import FIELDS, TRANSACTION_SCHEMA


def payload_text() -> Column:
    return F.col("msg_value").cast("string")


def message_key(column: str = "user_id") -> Column:
    """Encode the column's string value as UTF-8 bytes, preserving nulls."""
    return F.col(column).cast("string").cast("binary")


def encode_messages(
    transactions: DataFrame, fields: Sequence[str] = FIELDS, key: str = "user_id"
) -> DataFrame:
    """Encode each row as a message, keyed so that a user's messages share a topic partition.

    A NaN amount is written as null for compatibility with all JSON parsers.
    """
    return transactions.withColumn("montant", amount_or_null()).select(
        message_key(key).alias("msg_key"), to_payload(fields).alias("msg_value")
    )


def decode_messages(
    messages: DataFrame,
    schema: StructType = TRANSACTION_SCHEMA,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Decode each message into the ``keep`` columns plus its payload fields (null if malformed)."""
    # Filters cannot be pushed through a generator, so each payload is parsed exactly once.
    return messages.select(
        *keep, F.inline(F.array(parse_record(payload_text(), schema)))
    )


def with_processing_timestamp(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``processing_timestamp``, which all rows of a micro-batch share."""
    return df.withColumn(
        "processing_timestamp", F.lit(now) if now else F.current_timestamp()
    )
