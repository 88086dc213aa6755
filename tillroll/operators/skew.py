"""Mitigate data skew in windows and joins by spreading hot keys across tasks.

Hot key detection only affects partitioning, never results. Spark's adaptive (AQE) skew join is not
enough: it relies on compressed partition size, so it misses skew caused by duplicate rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import period_number

HOT_KEY_MIN_ROWS = 50_000
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 50

# A salted join adds at most MAX_SALTED_KEYS * MAX_SALTS rows to its lookup table.
MAX_SALTED_KEYS = 500
MAX_SALTS = 1024


def is_hot_key_by_count(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    busy_rows: float = HOT_KEY_MIN_ROWS,
    max_keys: int = MAX_SALTED_KEYS,
) -> Column:
    """Return a predicate for keys whose ``count_col`` in ``counts`` is at least ``busy_rows``.

    The predicate applies to any DataFrame with the ``keys`` columns. Building it triggers one Spark
    job. If more than ``max_keys`` keys qualify, only the most frequent are kept, and each excluded
    key has less than 1 / ``max_keys`` of the rows.
    """
    key_hash = F.xxhash64(
        *[F.col(key).cast(counts.schema[key].dataType) for key in keys]
    )
    hot_keys = (
        counts.filter(F.col(count_col) >= busy_rows)
        .orderBy(F.desc(count_col))
        .select(key_hash)
    )
    hashes = [row[0] for row in hot_keys.take(max_keys)]
    return key_hash.isin(hashes) if hashes else F.lit(False)


def is_busy(
    df: DataFrame,
    keys: Sequence[str],
    busy_rows: int = HOT_KEY_MIN_ROWS,
    max_keys: int = MAX_HOT_KEYS,
) -> Column:
    """Return a predicate for hot keys, estimated from a sample to have at least ``busy_rows`` rows."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / busy_rows)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return is_hot_key_by_count(counts, keys, "count", busy_rows * fraction, max_keys)


def time_slice(busy: Column, timestamp: Column | str, duration: timedelta) -> Column:
    """Return the timestamp's slice number for hot keys, and null for all other keys.

    Partitioning a window by key and slice splits hot keys by time and leaves other keys unsplit.
    """
    return F.when(busy, period_number(timestamp, duration))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    busy: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, replicating hot keys once per salt value.

    ``busy`` is the hot key predicate. It is derived from ``df`` if omitted, but is required for
    streaming input. The salt is based on the partition id, so duplicate rows are also spread out
    and a retried task assigns the same salts. Spark still auto-broadcasts a small lookup table.
    """
    if busy is None:
        busy = is_busy(df, join_keys, max_keys=MAX_SALTED_KEYS)
    num_salts = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    salts_per_key = F.when(busy, num_salts).otherwise(1)
    salted = df.withColumn("salt", F.pmod(F.spark_partition_id(), salts_per_key))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")
