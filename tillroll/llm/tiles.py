"""Pairwise comparison within arbitrarily large groups, tiled to bound the size of each task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import salted_join

TILE_BYTES = 4 * 2**20

# Fixed overhead added to each member's payload size, which limits a tile to about 1,000 rows.
MEMBER_BYTES = 4096

TileComparator = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: TileComparator,
    schema: str,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Pair each active member with every other group member in exactly one ``compare`` call.

    ``members`` has ``group``, ``node``, ``active`` and ``bytes``, the size of the node's row in
    ``payloads``. Each group is hash-partitioned into tiles of about ``tile_bytes``, with separate
    tiles for active and passive members. Passive tiles are never compared with each other.
    ``compare(rows, left, right)`` receives the rows of two tiles and each tile's row indices, which
    are equal when a tile is compared with itself.
    """
    is_active = F.col("active")

    def count_tiles(condition: Column) -> Column:
        row_bytes = F.when(
            condition, F.col("bytes").cast("long") + MEMBER_BYTES
        ).otherwise(0)
        return F.least(F.ceil(F.sum(row_bytes) / tile_bytes), F.count_if(condition))

    def compare_tile_pair(rows: pa.Table) -> pa.Table:
        tile_ids = rows["tile"].to_numpy()
        left, right = (
            np.flatnonzero(tile_ids == rows[side][0].as_py())
            for side in ("left", "right")
        )
        return compare(rows, left, right)

    tile_counts = members.groupBy("group").agg(
        count_tiles(is_active).alias("active_tiles"),
        count_tiles(~is_active).alias("passive_tiles"),
    )
    active_tiles = F.col("active_tiles")
    passive_tiles = F.col("passive_tiles")
    node_hash = F.xxhash64("node")
    with_payloads = salted_join(
        members, tile_counts.filter(active_tiles > 0), ["group"]
    ).join(payloads, "node")
    tile_id = F.when(is_active, F.pmod(node_hash, active_tiles)).otherwise(
        active_tiles + F.pmod(node_hash, passive_tiles)
    )
    paired_tiles = F.sequence(
        F.lit(0), active_tiles + F.when(is_active, passive_tiles).otherwise(0) - 1
    )
    replicated = with_payloads.select(
        "*", tile_id.alias("tile"), F.explode(paired_tiles).alias("partner")
    )
    pair_keys = {
        "left": F.least("tile", "partner"),
        "right": F.greatest("tile", "partner"),
    }
    helper_columns = ["active", "bytes", "active_tiles", "passive_tiles", "partner"]
    by_tile_pair = (
        replicated.withColumns(pair_keys)
        .drop(*helper_columns)
        .groupBy("group", "left", "right")
    )
    return by_tile_pair.applyInArrow(compare_tile_pair, schema)
