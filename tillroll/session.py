"""Spark session setup, and materialization of intermediate results to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in its own session, which would otherwise recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# In local mode, small partitions keep the few cores busy on small datasets, and listing files on
# the driver is faster than launching a job for parallel partition discovery.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Staging folders created so far within this thread's innermost ``stage_result`` call.
_STAGING_FOLDERS: ContextVar[list[Folder]] = ContextVar("steps")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works with your own session."""
    builder = SparkSession.builder.appName("tillroll").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=SINGLE_MACHINE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. A stream started in the block keeps them until it stops."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to every executor.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that the cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted on application exit."""
    return _new_scratch(spark, prefix)[0]


def _new_scratch(spark: SparkSession, prefix: str) -> tuple[str, Folder]:
    path = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.create(temporary=True)
    return path, folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregated result for reuse by multiple consumers or the next iteration."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a large intermediate result as Parquet in the shared folder.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics for
    planning broadcast joins. Upstream shuffle files are cleaned up once the write completes.
    """
    spark = df.sparkSession
    scratch_path, folder = _new_scratch(spark, "stage")
    _STAGING_FOLDERS.get([]).append(folder)
    path = f"{scratch_path}/rows"
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then delete its intermediate staging folders."""
    staging_folders: list[Folder] = []
    try:
        token = _STAGING_FOLDERS.set(staging_folders)
        try:
            result = compute()
        finally:
            _STAGING_FOLDERS.reset(token)
        return stage(result)
    finally:
        for folder in staging_folders:
            folder.discard()
