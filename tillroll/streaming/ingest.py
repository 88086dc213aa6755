"""Streaming ingestion from the payment topic into the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.messages import decode_messages, with_processing_timestamp
from tillroll.schema import TRANSACTION_SCHEMA
from tillroll.sources.folders import Folder
from tillroll.streaming.sinks import FollowMode, append_stream

OFFSET_COLUMNS = ("msg_partition", "msg_offset")


def ingest(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    *,
    schema: StructType = TRANSACTION_SCHEMA,
    keep: tuple[str, ...] = (),
    table_format: str = "parquet",
    follow: FollowMode = False,
) -> DataFrame:
    """Decode, timestamp and append every message, including late, duplicate and malformed ones.

    ``keep`` lists message columns to store with the decoded fields, such as ``OFFSET_COLUMNS``.
    """
    decoded = with_processing_timestamp(decode_messages(messages, schema, keep))
    return append_stream(
        decoded, path, checkpoint, table_format=table_format, follow=follow
    )


class LandingZone:
    """A landing table and its checkpoint, which can be reset together after a schema change.

    Resetting only one of them would skip or duplicate historical data. Both are therefore stored
    in a numbered generation directory, and a reset starts the next generation. Readers of the old
    table are unaffected while the topic is replayed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def generation(self) -> int:
        names = Folder(self.spark, self.root).names()
        return max((int(name) for name in names if name.isdecimal()), default=0)

    def reset(self) -> None:
        """Make the next ingest start with an empty table and replay from the earliest offset."""
        Folder(self.spark, f"{self.root}/{self.generation() + 1}").create()

    def ingest(
        self,
        messages: DataFrame,
        schema: StructType = TRANSACTION_SCHEMA,
        *,
        follow: FollowMode = False,
    ) -> DataFrame:
        generation_dir = f"{self.root}/{self.generation()}"
        return ingest(
            messages,
            f"{generation_dir}/table",
            f"{generation_dir}/checkpoint",
            schema=schema,
            follow=follow,
        )
