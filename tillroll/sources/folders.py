"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._is_temporary = False

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self, temporary: bool = False) -> None:
        """Create the folder, failing if it exists. If temporary, delete it on application exit."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        if temporary:
            self._files.deleteOnExit(self._path)
        self._is_temporary = temporary

    def discard(self) -> None:
        """Delete a temporary folder now. Only the instance that created it may delete it."""
        if not self._is_temporary:
            raise PermissionError(
                f"Not made here as a temporary folder: {self._path.toString()}"
            )
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
        self._is_temporary = False

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._path, name))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern, keyed by URI."""
        return {
            status.getPath().toUri().toString(): status.getLen()
            for status in self._matches(pattern)
        }

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, failing if it already exists."""
        temp_path = self._hadoop_path(self._path, f".{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._hadoop_path(self._path, pattern)) or []


def listed_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df`` without copying the listing into Python."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")
