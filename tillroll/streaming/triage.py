"""Streaming ingestion that lands valid messages and quarantines the rest in separate tables."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.payloads import is_json_object
from tillroll.functions.predicates import has_amount
from tillroll.operators.latency import with_timeliness
from tillroll.operators.messages import (
    decode_messages,
    payload_text,
    with_processing_timestamp,
)
from tillroll.operators.repairs import repair_dead_letters
from tillroll.operators.versions import ID
from tillroll.schema import FIELDS, LANDED_SCHEMA, MESSAGE_SCHEMA
from tillroll.streaming.ingest import OFFSET_COLUMNS
from tillroll.streaming.sinks import (
    LARGE_STATE_SETTINGS,
    FollowMode,
    route_stream_to_tables,
)


class TriageResult(NamedTuple):
    landed: DataFrame
    set_aside: DataFrame


def _land_or_quarantine(
    df: DataFrame, is_rejected: Column, quarantine_table: str, root: str, **options
) -> TriageResult:
    """Land the transaction columns of valid rows; quarantine rejected rows with all columns."""
    audit_cols = {
        name: F.when(is_rejected, F.col(name))
        for name in df.columns
        if name not in FIELDS
    }
    routed_df = with_processing_timestamp(df).withColumns(
        {
            **audit_cols,
            "table": F.when(is_rejected, quarantine_table).otherwise("landed"),
        }
    )
    read_table = route_stream_to_tables(routed_df, root, **options)
    return TriageResult(
        read_table("landed").select(LANDED_SCHEMA.names), read_table(quarantine_table)
    )


def divert_dead_letters(
    messages: DataFrame, root: str, *, follow: FollowMode = False
) -> TriageResult:
    """Land complete messages; dead-letter the rest with their raw bytes and a ``reason``.

    The reason is EMPTY if there is no payload, MALFORMED if it is not a JSON object, or INCOMPLETE
    if any field is null or the amount is NaN, in which case ``missing_fields`` lists those fields.
    """
    is_missing = {name: F.col(name).isNull() for name in FIELDS} | {
        "montant": ~has_amount()
    }
    decoded_df = decode_messages(messages, keep=MESSAGE_SCHEMA.names).withColumns(
        {
            "payload_bytes": F.coalesce(F.octet_length("msg_value"), F.lit(0)),
            "missing_fields": F.concat_ws(
                ",", *[F.when(is_missing[name], name) for name in FIELDS]
            ),
        }
    )
    reason = (
        F.when(F.col("missing_fields") == "", None)
        .when(F.col("payload_bytes") == 0, "EMPTY")
        .when(is_json_object(payload_text()), "INCOMPLETE")
        .otherwise("MALFORMED")
    )
    classified_df = decoded_df.withColumn("reason", reason).withColumn(
        "missing_fields",
        F.when(F.col("reason") == "INCOMPLETE", F.col("missing_fields")),
    )
    is_dead_letter = F.col("reason").isNotNull()
    return _land_or_quarantine(
        classified_df, is_dead_letter, "dead_letters", root, follow=follow
    )


def recover_dead_letters(
    messages: DataFrame, root: str, *, follow: FollowMode = False
) -> TriageResult:
    """Repair and land incomplete messages; dead-letter unrecoverable ones with their raw bytes.

    Accepts messages from a topic or a dead-letter table. Both outputs include each row's topic
    position and ``repairs``.
    """
    is_recovered = F.col("recovered")
    audit_cols = {
        name: F.when(~is_recovered, F.col(name)) for name in ("msg_key", "msg_value")
    }
    routed_df = with_processing_timestamp(repair_dead_letters(messages)).withColumns(
        {
            **audit_cols,
            "table": F.when(is_recovered, "landed").otherwise("dead_letters"),
        }
    )
    read_table = route_stream_to_tables(routed_df, root, follow=follow)
    return TriageResult(read_table("landed"), read_table("dead_letters"))


def divert_untimely(
    messages: DataFrame, root: str, *, follow: FollowMode = False
) -> TriageResult:
    """Land on-time messages; quarantine late or clock-skewed ones with a ``verdict``."""
    classified_df = with_timeliness(
        decode_messages(messages, keep=[*OFFSET_COLUMNS, "broker_timestamp"])
    )
    is_untimely = F.col("verdict").isNotNull()
    return _land_or_quarantine(
        classified_df, is_untimely, "untimely", root, follow=follow
    )


def land_first_copies(
    messages: DataFrame, root: str, *, follow: FollowMode = False
) -> TriageResult:
    """Deduplicate and land records; quarantine every message without an ID.

    The deduplication key is all six fields, so a correction counts as a new record. Replays can
    arrive arbitrarily late, so there is no watermark and the deduplication state is kept on disk.
    """
    is_missing_id = F.col(ID).isNull()
    # The topic position keeps messages without an ID distinct. Adding 0 normalizes -0.0 to 0.0.
    records_df = decode_messages(messages, keep=MESSAGE_SCHEMA.names).withColumns(
        {name: F.when(is_missing_id, F.col(name)) for name in MESSAGE_SCHEMA.names}
        | {"montant": F.col("montant") + 0.0}
    )
    deduplicated_df = _deduplicate_within_arrow_batches(records_df).dropDuplicates()
    return _land_or_quarantine(
        deduplicated_df,
        is_missing_id,
        "without_id",
        root,
        settings=LARGE_STATE_SETTINGS,
        follow=follow,
    )


def _deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    This limits skew: streaming ``dropDuplicates`` shuffles every row, so all duplicates from a
    producer stuck in a retry loop would otherwise go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
