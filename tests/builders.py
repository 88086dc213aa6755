"""Test data builders. All payments, ids and users are synthetic."""

import json
import uuid
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schema import FIELDS, LANDED_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA
from tillroll.sources.inputs import stream_parquet

NAN = float("nan")
NOON = datetime(2026, 6, 1, 12)

_id_counter = count(1)


def june_date(day: int) -> date:
    """Return the given day of June 2026. Days after the 30th roll over into July."""
    return date(2026, 5, 31) + timedelta(days=day)


def time_from_noon(**offset: float) -> datetime:
    """Return a naive UTC datetime at the given offset from noon on 1 June 2026."""
    return NOON + timedelta(**offset)


def make_payment(event_time: datetime = NOON, **overrides) -> dict:
    """Build a valid transaction with a unique id and no ingestion lag, then apply ``overrides``."""
    return {
        "ds": event_time.date(),
        "id_transaction": str(uuid.UUID(int=next(_id_counter))),
        "user_id": 1,
        "montant": 100.0,
        "methode_paiement": "PayPal",
        "statut": "SUCCESS",
        "event_timestamp": event_time.isoformat(),
        "processing_timestamp": event_time,
    } | overrides


def make_daily_batch(
    day: int, num_rows: int, anomalies: int = 0, **overrides
) -> list[dict]:
    """Build ``num_rows`` valid payments for one day, ``anomalies`` of them with anomalous amounts."""
    amounts = [450.0] * anomalies + [100.0] * (num_rows - anomalies)
    return [
        make_payment(time_from_noon(days=day - 1), **{"montant": amount, **overrides})
        for amount in amounts
    ]


def as_json(row: dict) -> str:
    return json.dumps({name: row[name] for name in FIELDS})


def message(
    content: dict | str | bytes | None,
    arrival_time: datetime | None = None,
    **overrides,
) -> dict:
    """Build a message at a new offset. Payments are serialised as JSON; other payloads are used as is."""
    if isinstance(content, dict):
        arrival_time = arrival_time or content["processing_timestamp"]
        content = as_json(content)
    return {
        "msg_partition": 0,
        "msg_offset": next(_id_counter),
        "msg_key": b"1",
        "msg_value": content.encode() if isinstance(content, str) else content,
        "broker_timestamp": (arrival_time or NOON).replace(tzinfo=UTC),
    } | overrides


def make_extract_file(name: str, content: list[dict] | str) -> dict:
    text = (
        content
        if isinstance(content, str)
        else f"[\n{',\n'.join(map(as_json, content))}\n]"
    )
    return {
        "file_path": f"drop/{next(_id_counter)}/{name}",
        "file_text": text,
        "modified_at": NOON,
    }


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, LANDED_SCHEMA)


class FileStreamSource:
    """A streaming source backed by a directory that tests append Parquet files to."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = MESSAGE_SCHEMA
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, rows: list[dict]) -> DataFrame:
        """Write the rows, if any, to a new file and return a stream over the whole directory."""
        if rows:
            pq.write_table(
                to_arrow_table(rows, self.schema),
                self.folder / f"{next(_id_counter)}.parquet",
            )
        return stream_parquet(self.spark, str(self.folder), self.schema)


def simulate_crash_before_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink wrote that micro-batch."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdecimal()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
