"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. Slot counts differ by at most one between shards, and
adding or removing a shard reassigns few slots beyond the necessary minimum.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import restore_columns, alias_passthrough_columns

SLOTS = 65_537
MAX_SLOTS = 2**22


def build_lookup_table(shards: Sequence[int], slots: int = SLOTS) -> list[int]:
    """Return the shard assigned to each slot. Allow at least 100 slots per shard."""
    if not 0 < len(shards) == len(set(shards)) <= slots:
        raise ValueError(f"Give between 1 and {slots} distinct shards")
    if not 1 < slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    shard_by_slot: list[int | None] = [None] * slots
    round_robin = cycle(
        [(shard, _iter_slot_permutation(shard, slots)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in permutation if shard_by_slot[slot] is None)
        ] = shard
    return shard_by_slot


def _iter_slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Yield each slot once. The table size is prime, so any stride visits every slot."""
    offset = xxhash.xxh64_intdigest(str(shard).encode(), seed=0) % slots
    stride = xxhash.xxh64_intdigest(str(shard).encode(), seed=1) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def assign_shards(
    docs: DataFrame, shards: Sequence[int], slots: int = SLOTS
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, broadcasting the lookup table to avoid a shuffle.

    Rows are assigned by a hash of their id, so duplicate texts and rows from the same source are
    distributed evenly, while rows with the same id are co-located. A row with a null id is hashed
    by its text, which may be null, empty or of any length. Empty input returns an empty DataFrame.
    """
    lookup_table = pa.table(
        {"slot": range(slots), "shard": build_lookup_table(shards, slots)}
    )
    lookup_df = docs.sparkSession.createDataFrame(lookup_table, "slot int, shard int")
    key_hash = F.xxhash64(
        F.col("doc_id").cast("long"), F.when(F.isnull("doc_id"), F.col("text"))
    )
    slot = F.pmod(key_hash, F.lit(slots)).cast("int")
    with_slots = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "slot", slot
    )
    sharded = with_slots.join(F.broadcast(lookup_df), "slot")
    return restore_columns(sharded, docs, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(
    docs: DataFrame, path: str, shards: Sequence[int], slots: int = SLOTS
) -> DataFrame:
    """Assign shards, write Parquet partitioned by ``shard`` to a new directory, and read it back.

    Spark splits a large shard across multiple tasks and files.
    """
    sharded = assign_shards(docs, shards, slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
