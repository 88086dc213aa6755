"""Versioned tables that reruns can overwrite without deleting files, readable by plain Spark.

Every write is an ordinary Spark write to a new directory. It is committed by publishing a manifest
of the active files, using the same location and format as Spark's streaming file sink log::

    warehouse/write=w0000000001-7c1e.../ds=2026-06-01/part-00000.parquet
    warehouse/_spark_metadata/9.compact

Spark's readers use that manifest, so ``spark.read.parquet("warehouse")`` returns exactly the
current rows, plus a ``write`` column. A failed write leaves the table unchanged. Concurrent writers
are not supported.
"""

import json
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.predicates import is_one_of
from tillroll.sources.folders import Folder
from tillroll.sources.formats import PARQUET, FileFormat

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark treats every tenth sink log file as a complete manifest, whose entries have these fields.
MANIFEST_COMPACT_INTERVAL = 10
MANIFEST_ENTRY_DEFAULTS = {
    "isDir": False,
    "blockReplication": 1,
    "blockSize": 2**27,
    "action": "add",
}

MAX_APPENDS = 200


class RowCountMismatch(RuntimeError):
    """Raised when a write has an unexpected row count. The write is not committed."""


@dataclass(frozen=True)
class Table:
    """A versioned table, optionally partitioned by one date or bucket-number column.

    If ``schema`` is set, the table stores exactly those columns and reads as empty before its first
    write. Set ``summary`` for aggregates with few rows per partition regardless of input size.
    """

    spark: SparkSession
    path: str
    partition: str | None = None
    schema: StructType | None = None
    file_format: FileFormat = PARQUET
    summary: bool = False

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read a snapshot, optionally filtered to ``partitions``. Later writes do not affect it."""
        if self.version():
            schema = self.schema or StructType.fromJson(self._notes()["schema"])
            df = self._load(self.path, schema)
            return (
                df
                if partitions is None
                else df.filter(is_one_of(self.partition, partitions))
            )
        if not self.schema:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection = (),
        *,
        position: int | None = None,
        arranged: bool = False,
        expected_rows: int | None = None,
    ) -> list[str | None]:
        """Overwrite the partitions present in ``df`` and any listed in ``partitions``.

        A listed partition with no new rows is dropped. Set ``arranged`` to skip the shuffle if
        ``df`` is already partitioned. ``position`` is committed atomically with the data.
        Returns the partition values that were written.
        """
        new_files = self._write(df if arranged else self.arrange(df), expected_rows)
        written_partitions = list(dict.fromkeys(map(self._partition_of, new_files)))
        replaced_partitions = {
            *written_partitions,
            *[None if value is None else str(value) for value in partitions],
        }
        retained_files = [
            file
            for file in self._files()
            if self._partition_of(file) not in replaced_partitions
        ]
        self._publish(retained_files + new_files, df, position)
        return written_partitions

    def append(
        self,
        df: DataFrame,
        *,
        position: int | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows, then compact any partition that spans more than ``MAX_APPENDS`` writes."""
        files = self._files() + self._write(self.arrange(df))
        self._publish(files, df, position)
        write_counts = Counter(
            {
                _relative_folder(file): self._partition_of(file) for file in files
            }.values()
        )
        if fragmented := [
            value for value, count in write_counts.items() if count > MAX_APPENDS
        ]:
            self.replace(
                condense(self.read(fragmented if self.partition else None)), fragmented
            )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to reduce the output file count. Large partitions are split across tasks."""
        if not self.partition:
            return df.repartition(1) if self.summary else df
        if self.summary:
            # Rebalancing would leave a single task writing all the small files sequentially.
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition
            )
        return df.hint("rebalance", self.partition)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values in ``df``, bounded by the date or bucket count."""
        values = df.select(self.partition).distinct()
        return [
            row[0]
            for row in values.select(F.col(self.partition).cast("string")).collect()
        ]

    def partitions_since(self, version: int) -> set[str | None]:
        """Return the partition values written after ``version``, using metadata only."""
        newer_files = [file for file in self._files() if _parse_version(file) > version]
        return set(map(self._partition_of, newer_files))

    def version(self) -> int:
        """Return the number of commits, using binary search to avoid listing the manifests."""
        manifest_dir = self._folder("_spark_metadata")
        version = 0
        step = 1
        while step:
            if manifest_dir.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def position(self) -> int | None:
        """Return the last committed input position, such as a micro-batch ID."""
        return self._notes()["position"]

    def has_reached(self, position: int) -> bool:
        committed_position = self.position()
        return committed_position is not None and committed_position >= position

    def current_folders(self) -> list[str]:
        """List the directories in the current snapshot, for non-Spark readers."""
        return sorted(
            {f"{self.path}/{_relative_folder(file)}" for file in self._files()}
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories a retention job may delete while no writer is active."""
        all_folders = set()
        for write_dir in Folder(self.spark, self.path).names("write=*"):
            folder = f"{self.path}/{write_dir}"
            partitions = Folder(self.spark, folder).names("*=*")
            all_folders.update([f"{folder}/{name}" for name in partitions] or [folder])
        return sorted(all_folders.difference(self.current_folders()))

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _load(self, path: str, schema: StructType) -> DataFrame:
        """Load ``path``, taking the partition column from directory names if there are any."""
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.options
        )
        data_schema = StructType(
            [field for field in schema if field.name != self.partition]
        )
        df = reader.schema(data_schema.toNullable()).load(path)
        if self.partition:
            value = (
                F.col(self.partition) if self.partition in df.columns else F.lit(None)
            )
            df = df.withColumn(
                self.partition, value.cast(schema[self.partition].dataType)
            )
        return df.select(schema.names)

    def _partition_of(self, file: dict) -> str | None:
        value = _relative_folder(file).rpartition("=")[2]
        return value if self.partition and value != NULL_PARTITION else None

    def _write(self, df: DataFrame, expected_rows: int | None = None) -> list[dict]:
        if self.schema:
            fields = self.schema.toNullable()
            df = df.select([F.col(field.name).cast(field.dataType) for field in fields])
        write_dir = f"write=w{self.version() + 1:010d}-{uuid.uuid4().hex}"
        df.write.format(self.file_format.name).save(
            f"{self.path}/{write_dir}",
            partitionBy=self.partition,
            **self.file_format.options,
        )
        if expected_rows is not None:
            actual_rows = self._load(f"{self.path}/{write_dir}", df.schema).count()
            if actual_rows != expected_rows:
                raise RowCountMismatch(
                    f"Wrote {actual_rows} rows to {self.path}, not {expected_rows}"
                )
        sizes = self._folder(write_dir).sizes(
            "*/part-*" if self.partition else "part-*"
        )
        entry = MANIFEST_ENTRY_DEFAULTS | {"modificationTime": time.time_ns() // 10**6}
        return [{"path": uri, "size": size} | entry for uri, size in sizes.items()]

    def _files(self) -> list[dict]:
        if not (version := self.version()):
            return []
        _, *entries = (
            self._folder("_spark_metadata")
            .read_text(_manifest_name(version))
            .splitlines()
        )
        return list(map(json.loads, entries))

    def _notes(self) -> dict:
        """Read the current version's metadata from its last attempt, the one that committed."""
        metadata_dir = self._folder(f"_notes/{self.version()}")
        attempts = metadata_dir.names("*.json")
        return (
            json.loads(metadata_dir.read_text(attempts[-1]))
            if attempts
            else {"position": None}
        )

    def _publish(self, files: list[dict], df: DataFrame, position: int | None) -> None:
        version = self.version() + 1
        metadata = {
            "position": self.position() if position is None else position,
            "schema": (self.schema or df.schema).jsonValue(),
        }
        metadata_dir = self._folder(f"_notes/{version}")
        metadata_dir.write_text(
            f"{len(metadata_dir.names('*.json')):06d}.json", json.dumps(metadata)
        )
        manifest = "\n".join(["v1", *map(json.dumps, files)])
        self._folder("_spark_metadata").write_text(_manifest_name(version), manifest)


def _manifest_name(version: int) -> str:
    return f"{version * MANIFEST_COMPACT_INTERVAL - 1}.compact"


def _relative_folder(file: dict) -> str:
    """Return a manifest entry's directory relative to the table root."""
    return "write=" + file["path"].rpartition("/write=")[2].rpartition("/")[0]


def _parse_version(file: dict) -> int:
    return int(_relative_folder(file).removeprefix("write=w").partition("-")[0])


def replace_days(table: Table, df: DataFrame, days: Collection) -> None:
    """Overwrite ``days`` in a small unpartitioned table that stores ``ds`` as a data column."""
    if table.version():
        df = df.unionByName(table.read().filter(~is_one_of("ds", days)))
    table.replace(df)
