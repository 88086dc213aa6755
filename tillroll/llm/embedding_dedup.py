"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

This follows SemDeDup (Abbas et al., 2023), except that each vector is assigned to multiple cells,
so similar pairs across a cell boundary are also found. A cell's core is the set of vectors within
half the threshold angle of its centroid. All pairs in a core meet the threshold, so links within
a dense cluster of near-duplicates are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import bind, restore_columns, alias_passthrough_columns
from tillroll.llm.tiles import TileComparator, compare_in_tiles
from tillroll.operators.components import connected_components
from tillroll.operators.skew import is_hot_key_by_count, salted_join
from tillroll.session import stage

MAX_CENTROID_BYTES = 64 * 2**20
SAMPLE_PER_CELL = 64
KMEANS_ITERATIONS = 4
SCORES_PER_BLOCK = 2**21

# Vectors are replicated once per tile of a cell, so tiles are large and multiplied in small blocks.
TILE_BYTES = 64 * 2**20
BLOCK_ROWS = 512
SINGLE_PRECISION_MARGIN = 1e-3


def dedup_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    probes: int = 8,
    cells: int | None = None,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in float64, is at least ``min_cosine``.

    Adds ``n_links``, ``component_id`` (the minimum ``vec_id`` in the connected component) and
    ``kept`` (whether the row's id equals ``component_id``). A pair is found if its vectors share
    one of their ``probes`` nearest cells. By default the number of ``cells`` balances assignment
    cost against comparison cost, capped at 64 MB of centroids. Centroids are fitted on a sample of
    about 64 vectors per cell; all vectors are assigned and compared.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Identical vectors are deduplicated before comparison
    and count as linked, even if their ids are also equal. ``component_id`` is null only if the
    component has no non-null id. Empty input produces an empty result.
    """
    aliased = alias_passthrough_columns(vectors, "vec_id", "embedding")
    embedding = F.col("embedding")
    by_vector = aliased.filter(_is_finite_nonzero(embedding)).groupBy("embedding")
    distinct = by_vector.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = distinct.withColumns(
        {"digest": _hash_vector(embedding), "length": F.size(embedding)}
    )
    distinct = stage(distinct.withColumn("node", F.monotonically_increasing_id()))
    assigned = _assign_cells(distinct, min_cosine, probes, cells)
    candidates = _filter_candidates(assigned, min_cosine, tile_bytes)
    links = stage(
        _find_links(candidates, min_cosine, tile_bytes).union(
            _find_core_links(assigned)
        )
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links)
    labelled = distinct.join(degrees, "node", "left").join(components, "node", "left")
    component = F.coalesce("component", "node").alias("component")
    labelled = stage(
        labelled.select("digest", "copies", "first_id", "links", component)
    )
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("least_id"))
    results = salted_join(labelled, min_ids, ["component"])
    is_hot_key = is_hot_key_by_count(labelled, ["digest"], "copies") | F.isnull(
        "digest"
    )
    hashed = aliased.withColumn(
        "digest", F.when(_is_finite_nonzero(embedding), _hash_vector(embedding))
    )
    component_id = F.coalesce("least_id", "vec_id").cast("long")
    return restore_columns(
        salted_join(hashed, results, ["digest"], "left", is_hot_key),
        vectors,
        n_links=F.coalesce("links", F.lit(0))
        + F.coalesce(F.col("copies") - 1, F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("vec_id")),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.struct(F.xxhash64(vector), F.xxhash64(F.size(vector), F.reverse(vector)))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length, rescaling first to avoid overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    tiny = np.finfo(np.float64).smallest_subnormal
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``k`` nearest cells for each unit vector, nearest first."""
    k = min(k, len(centroids))
    block_size = max(1, SCORES_PER_BLOCK // len(centroids))
    nearest = np.empty((len(points), k), np.int32)
    for start in range(0, len(points), block_size):
        scores = points[start : start + block_size].astype(np.float32) @ centroids.T
        top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
        order = np.argsort(-np.take_along_axis(scores, top_k, axis=1), axis=1)
        nearest[start : start + block_size] = np.take_along_axis(top_k, order, axis=1)
    return nearest


def _assign_cells(
    vectors: DataFrame, min_cosine: float, probes: int, cells: int | None
) -> DataFrame:
    """Add each vector's nearest ``cells`` and the ``core`` it belongs to, if any.

    Vectors that differ from the most common dimension are truncated or zero-padded for cell
    assignment and never belong to a core.
    """
    n_vectors, dim = vectors.agg(F.count("*"), F.mode("length", True)).first()
    if not n_vectors:
        empty_columns = {
            "cells": F.array().cast("array<int>"),
            "core": F.lit(None).cast("int"),
        }
        return vectors.withColumns(empty_columns)
    default_cells = math.ceil(probes * math.sqrt(n_vectors) / 2)
    cells = max(
        1, min(cells or default_cells, n_vectors, MAX_CENTROID_BYTES // (4 * dim))
    )
    padded = F.concat(
        F.col("embedding").cast("array<double>"), F.array_repeat(F.lit(0.0), dim)
    )
    point = F.slice(padded, 1, dim).alias("point")
    sample_hash = F.xxhash64("embedding")
    sampled_vectors = vectors.filter(
        F.pmod(sample_hash, F.lit(n_vectors)) < SAMPLE_PER_CELL * cells
    )
    sample = stage(sampled_vectors.select(point, sample_hash.alias("draw")))
    centroids = _fit_centroids(sample, cells, min_cosine)
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    core_cosine = math.cos(math.acos(min_cosine) / 2) + SINGLE_PRECISION_MARGIN

    @F.arrow_udf("cells array<int>, is_in_core boolean")
    def assign_batch(points: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalise(_to_matrix(points))
        nearest = _find_nearest_cells(unit_vectors, centroids_bc.value, probes)
        is_in_core = (
            np.vecdot(unit_vectors, centroids_bc.value[nearest[:, 0]]) >= core_cosine
        )
        return pa.StructArray.from_arrays(
            [list(nearest), is_in_core], ["cells", "is_in_core"]
        )

    assigned = vectors.withColumn("place", assign_batch(point)).select(
        *vectors.columns, "place.*"
    )
    core = F.when(F.col("is_in_core") & (F.col("length") == dim), F.col("cells")[0])
    return stage(assigned.withColumn("core", core).drop("is_in_core"))


def _fit_centroids(sample: DataFrame, cells: int, min_cosine: float) -> np.ndarray:
    """Fit spherical k-means with Lloyd's algorithm. Empty cells keep their previous centroid."""
    seeds = sample.orderBy("draw").limit(cells).toArrow()["point"]
    centroids = _l2_normalise(_to_matrix(seeds)).astype(np.float32)
    for iteration in range(KMEANS_ITERATIONS):
        if iteration == KMEANS_ITERATIONS - 1:
            centroids = _deduplicate_centroids(centroids, min_cosine)
        sums = _sum_vectors_by_cell(sample, centroids).toArrow()
        centroids[sums["cell"].to_numpy()] = _l2_normalise(_to_matrix(sums["total"]))
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop centroids that are near-duplicates of an earlier centroid.

    Otherwise a dense cluster is split across many centroids, and most of its pairs share no cell.
    """
    cells = np.arange(len(centroids))
    keep_mask = np.ones(len(centroids), bool)
    for _, duplicate_idx, _ in _iter_similar_blocks(
        centroids, cells, cells, min_cosine
    ):
        keep_mask[duplicate_idx] = False
    return centroids[keep_mask]


def _sum_vectors_by_cell(sample: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Sum unit vectors by nearest ``cell`` into ``total``, pre-aggregating in each partition."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)
    schema = "cell long, total array<double>"

    def aggregate(
        chunks: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids_bc.value.shape)
        for cells, points in chunks:
            np.add.at(totals, cells, points)
        if len(nonzero_cells := np.flatnonzero(totals.any(axis=1))):
            yield pa.record_batch(
                {"cell": nonzero_cells, "total": list(totals[nonzero_cells])}
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_l2_normalise(_to_matrix(batch["point"])) for batch in batches)
        return aggregate(
            (_find_nearest_cells(points, centroids_bc.value, 1)[:, 0], points)
            for points in blocks
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aggregate(
            (batch["cell"].to_numpy(), _to_matrix(batch["total"])) for batch in batches
        )

    return (
        sample.mapInArrow(sum_partition, schema)
        .repartition("cell")
        .mapInArrow(merge, schema)
    )


def _compare_in_cells(
    vectors: DataFrame,
    payload: list,
    compare: TileComparator,
    schema: str,
    tile_bytes: int,
) -> DataFrame:
    """Apply ``compare`` to the ``payload`` columns of vectors grouped by cell and dimension.

    Within each cell, pairs inside the core that contributes the most vectors are skipped.
    """
    assignments = vectors.select(
        "node", F.explode("cells").alias("cell"), "length", "core"
    )
    # Safe to broadcast: at most one row per centroid.
    largest_cores = (
        assignments.dropna().groupBy("cell").agg(F.mode("core", True).alias("crowd"))
    )
    members = assignments.join(F.broadcast(largest_cores), "cell", "left").select(
        F.struct("cell", "length").alias("group"),
        "node",
        (F.isnull("core") | (F.col("core") != F.col("crowd"))).alias("active"),
        (8 * F.col("length")).alias("bytes"),
    )
    return compare_in_tiles(
        members, vectors.select("node", *payload), compare, schema, tile_bytes
    )


def _filter_candidates(
    vectors: DataFrame, min_cosine: float, tile_bytes: int
) -> DataFrame:
    """Return vectors that may have a link, keeping only the ``cells`` with a candidate pair.

    This prefilter compares vectors quantised to int8. The threshold is relaxed by the maximum
    angular quantisation error of two vectors, so there are no false negatives.
    """

    def quantise(max_abs: Column) -> Column:
        return F.transform(
            "embedding", lambda x: F.rint(x / max_abs * 127).cast("tinyint")
        )

    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    candidates = _compare_in_cells(
        vectors,
        [bind(max_abs, quantise).alias("code")],
        lambda rows, left, right: _prefilter_tiles(rows, left, right, min_cosine),
        "node long, cell int",
        tile_bytes,
    )
    cells = stage(candidates.groupBy("node").agg(F.collect_set("cell").alias("cells")))
    return stage(vectors.drop("cells").join(cells, "node"))


def _find_links(vectors: DataFrame, min_cosine: float, tile_bytes: int) -> DataFrame:
    """Return each linked ``node`` with a ``parent`` and its ``links`` count, per tile pair.

    Cores are encoded as negative cell ids that sort first, so their pairs are not double counted.
    """
    cells = F.array_compact(F.array_append("cells", -1 - F.col("core"))).alias("cells")
    return _compare_in_cells(
        vectors,
        ["embedding", "copies", cells],
        lambda rows, left, right: _link_tiles(rows, left, right, min_cosine),
        "node long, parent long, links long",
        tile_bytes,
    )


def _find_core_links(vectors: DataFrame) -> DataFrame:
    """Link each core ``node`` to the core's minimum node as ``parent``; count in-core ``links``."""
    members = vectors.select("node", "core", "copies").dropna()
    cores = members.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("all")
    )
    links = (F.col("all") - F.col("copies")).alias("links")
    # Safe to broadcast: at most one row per centroid.
    return members.join(F.broadcast(cores), "core").select("node", "parent", links)


def _iter_similar_blocks(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the matching left and right row indices and their similarity mask, per block pair."""
    lefts, rights = (
        np.array_split(tile, len(tile) // BLOCK_ROWS + 1) for tile in (left, right)
    )
    same_tile = np.array_equal(left, right)
    block_pairs = (
        combinations_with_replacement(lefts, 2) if same_tile else product(lefts, rights)
    )
    for left_idx, right_idx in block_pairs:
        is_similar = points[left_idx] @ points[right_idx].T >= min_cosine
        if left_idx is right_idx:
            is_similar = np.triu(is_similar, 1)
        if is_similar.any():
            left_mask = is_similar.any(axis=1)
            right_mask = is_similar.any(axis=0)
            yield left_idx[left_mask], right_idx[right_mask], is_similar[left_mask][
                :, right_mask
            ]


def _prefilter_tiles(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> pa.Table:
    """Return the ``(node, cell)`` candidates in a tile pair, using quantised vectors.

    Quantisation changes each value by at most half a step, which bounds the angular error.
    """
    codes = _to_matrix(rows["code"]).astype(np.float32)
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    max_error = math.asin(min(1, math.sqrt(codes.shape[1]) / 2 / norms.min()))
    threshold = (
        math.cos(min(math.pi, math.acos(min_cosine) + 2 * max_error))
        - SINGLE_PRECISION_MARGIN
    )
    is_candidate = np.zeros(len(rows), bool)
    for left_idx, right_idx, _ in _iter_similar_blocks(
        codes / norms, left, right, threshold
    ):
        is_candidate[left_idx] = is_candidate[right_idx] = True
    members = {"node": rows["node"], "cell": pc.struct_field(rows["group"], "cell")}
    return pa.table(members).filter(is_candidate)


def _link_tiles(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> pa.Table:
    """Link similar vectors in two tiles, counting each pair only in its lowest shared cell."""
    points = _l2_normalise(_to_matrix(rows["embedding"]))
    copies = rows["copies"].to_numpy()
    cells = rows["cells"].combine_chunks()
    cell = rows["group"][0]["cell"].as_py()
    links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left_idx, right_idx, is_similar in _iter_similar_blocks(
        points, left, right, min_cosine
    ):
        is_new = is_similar & ~_share_earlier_cell(
            cells.take(left_idx), cells.take(right_idx), cell
        )
        links[left_idx] += is_new @ copies[right_idx]
        links[right_idx] += is_new.T @ copies[left_idx]
        left_pos, right_pos = np.nonzero(
            is_new & (roots[left_idx, None] != roots[right_idx])
        )
        roots = _union_roots(roots, left_idx[left_pos], right_idx[right_pos])
    nodes = rows["node"].to_numpy()
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return pa.table({"node": nodes, "parent": min_nodes[roots], "links": links}).filter(
        links > 0
    )


def _share_earlier_cell(
    left_cells: pa.Array, right_cells: pa.Array, cell: int
) -> np.ndarray:
    """Return whether each pair of cell lists shares a cell id lower than ``cell``."""
    cell_lists = pa.concat_arrays([left_cells, right_cells])
    row_idx = pc.list_parent_indices(cell_lists).to_numpy()
    cells = cell_lists.flatten().to_numpy()
    earlier_cells, col_idx = np.unique(cells[cells < cell], return_inverse=True)
    membership = np.zeros((len(cell_lists), len(earlier_cells)), np.float32)
    membership[row_idx[cells < cell], col_idx] = 1
    return membership[: len(left_cells)] @ membership[len(left_cells) :].T > 0


def _union_roots(
    roots: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Merge the given row pairs with union-find and return each row's root."""
    while (roots[left_idx] != roots[right_idx]).any():
        pair_roots = roots[left_idx], roots[right_idx]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
