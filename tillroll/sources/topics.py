"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both return rows matching ``MESSAGE_SCHEMA`` and accept rows with ``msg_key`` and ``msg_value``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.schema import MESSAGE_SCHEMA
from tillroll.sources.inputs import stream_parquet

# Connection defaults for the payment topic, unless overridden in the settings.
DEFAULT_SERVERS = "localhost:29092"
DEFAULT_TOPIC = "transactions_ecommerce"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector on the classpath."""

    servers: str = DEFAULT_SERVERS
    name: str = DEFAULT_TOPIC
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    messages_per_batch: int = 500_000_000
    messages_per_task: int = 1_000_000

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Split a partition skewed by a hot user across multiple tasks.
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.format("kafka").load(**self.read_options()))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.readStream.format("kafka").load(**self.read_options()))

    def publish(self, messages: DataFrame) -> None:
        """Send the messages and block until the broker has acknowledged them all."""
        to_kafka(messages).write.format("kafka").save(**self.write_options())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``."""
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_timestamp"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic with one subdirectory per partition.

    Only a broker can assign offsets, so messages published here have none. Streaming reads derive
    a negative synthetic offset from the file name and row index to distinguish identical messages.
    """

    path: str
    partitions: int = 12

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        messages = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, recursiveFileLookup=True
        )
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        synthetic_offset = -1 - F.shiftrightunsigned(position_hash, 1)
        return messages.withColumn(
            "msg_offset", F.coalesce("msg_offset", synthetic_offset)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the messages and block until they are all written."""
        self._addressed(messages).write.parquet(
            self.path, mode="append", partitionBy="partition"
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = self._addressed(messages).writeStream.format("parquet")
        return writer.partitionBy("partition").option("path", self.path)

    def _addressed(self, messages: DataFrame) -> DataFrame:
        """Assign each message a partition by hashing its key, or its payload if the key is null.

        No shuffle is needed: each task writes its share of every partition, regardless of key skew.
        """
        partition = F.pmod(
            F.xxhash64(F.coalesce("msg_key", "msg_value")), F.lit(self.partitions)
        )
        return messages.select(
            partition.alias("partition"),
            partition.alias("msg_partition"),
            F.lit(None).cast("long").alias("msg_offset"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("broker_timestamp"),
        )


Topic = KafkaTopic | FolderTopic
