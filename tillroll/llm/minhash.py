"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

LSH banding generates candidate pairs, and the packed low bits of all MinHash values estimate their
similarity. Candidates that the estimate cannot rule out are verified on their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.buckets import (
    merge_components,
    find_shared_buckets,
    find_unresolved_members,
)
from tillroll.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_on_document_key,
    restore_columns,
)
from tillroll.llm.tiles import TILE_BYTES, compare_in_tiles
from tillroll.llm.words import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    lengths_to_bounds,
    hash_shingles,
    iter_batch_slices,
    sorted_unique_by_segment,
    tokenize,
)
from tillroll.operators.components import connected_components
from tillroll.operators.skew import salted_join
from tillroll.session import stage, stage_result

SKETCH_SCHEMA = (
    "doc_id long, doc_rank long, doc_hash long, "
    "n_shingles long, digest binary, signature binary, bands array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold is missed about twice in a million: once
    by banding, and once by an estimate over ``deviations`` standard deviations too low.
    ``tile_bytes`` and ``screen_above`` only tune performance and do not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 75
    minima: int = 256
    band_rows: int = 5
    bits: int = 2
    deviations: float = 5.0
    tile_bytes: int = TILE_BYTES
    screen_above: int = 1000

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = tokenize(texts, WHITE_SPACE, pc.ascii_lower)
        return sorted_unique_by_segment(*hash_shingles(words, self.shingle_words))

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's signature, packed as one plane per retained bit, and its band keys."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        starts = lengths_to_bounds(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(shingle_sets), self.minima), np.uint32)
        for i in range(self.minima):
            np.multiply(
                values, np.uint32(xxhash.xxh32_intdigest(b"", i) | 1), out=permuted
            )
            min_hashes[sizes > 0, i] = np.minimum.reduceat(permuted, starts)

        rehashed = _rehash_minima(min_hashes)
        bit_planes = [
            np.packbits(rehashed >> bit & 1 == 1, axis=1) for bit in range(self.bits)
        ]
        num_bands = self.minima // self.band_rows
        band_keys = np.arange(num_bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.band_rows):
            band_keys = (
                band_keys ^ min_hashes[:, row * num_bands : (row + 1) * num_bands]
            ) * np.uint64(HASH_MULTIPLIER)
            band_keys ^= band_keys >> np.uint64(32)
        return np.stack(bit_planes, axis=1), band_keys.view(np.int64)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities, correcting for chance collisions in the low bits."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(other_signatures ^ signature, axis=1)
        ).sum(axis=1)
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)

    def least_estimate(self) -> float:
        similarity = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return similarity - self.deviations * std_dev

    def confirm(self, shingles: np.ndarray, other_sets: list[np.ndarray]) -> np.ndarray:
        """Check each set's exact Jaccard similarity to ``shingles`` against the threshold."""
        sizes = np.array([len(other) for other in other_sets])
        other_shingles = np.concatenate(other_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
            == other_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_bounds(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.min_percent * (
            len(shingles) + sizes - intersection_sizes
        )


def _rehash_minima(min_hashes: np.ndarray) -> np.ndarray:
    """Rehash each MinHash column with its own seed, so that low-bit collisions are independent.

    The low bits of a product depend only on those of the shingle, so two shingles would otherwise
    collide in every permutation or in none.
    """
    seeds = [xxhash.xxh64_intdigest(b"", i) for i in range(min_hashes.shape[1])]
    rehashed = min_hashes ^ np.array(seeds, np.uint64)
    for _ in range(2):
        rehashed *= np.uint64(HASH_MULTIPLIER)
        rehashed ^= rehashed >> np.uint64(32)
    return rehashed


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms
    a single shingle. Null and blank texts have no shingles and match nothing. Texts are never
    truncated. ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    for all of the component's rows with that id. ``component_id`` is null only if the component has
    no non-null id. Other input columns are ignored, and empty input gives empty output.
    """
    return _cluster_documents(docs, minhash).select(
        "doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all its columns.

    Ties on the smallest id are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    is_representative = F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id") == F.col("keeper")
    representatives = stage_result(
        lambda: _cluster_documents(docs, minhash)
        .filter(is_representative)
        .groupBy(DOCUMENT_KEY_COLUMNS)
        .count()
    )
    deduplicated = join_on_document_key(docs, representatives, "semi")
    if not representatives.filter(F.col("count") > 1).isEmpty():
        deduplicated = deduplicated.dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return restore_columns(deduplicated, docs)


def _cluster_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's sketch with its component's representative as ``keeper``.

    Identical shingle sets are deduplicated before the search.
    """
    doc_ref = F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")
    sketches = stage(_compute_sketches(docs, minhash))
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    ]
    distinct_sketches = by_digest.agg(F.min(doc_ref).alias("first"), *sketch_aggs)
    distinct_sketches = stage(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    labelled = distinct_sketches.join(
        _find_components(docs, distinct_sketches, minhash), "node", "left"
    )
    component = F.coalesce("component", "node").alias("component")
    labelled = stage(labelled.select("digest", "first", component))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("keeper"))
    representative_by_digest = salted_join(
        labelled, representatives, ["component"]
    ).select("digest", "keeper")
    clustered = salted_join(sketches, representative_by_digest, ["digest"], "left")
    return clustered.withColumn("keeper", F.coalesce("keeper", doc_ref))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            shingle_sets = minhash.shingle_sets(rows["text"])
            signatures, bands = minhash.sketch(shingle_sets)
            sketch_columns = {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
                "bands": list(bands),
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("doc_id", *DOCUMENT_KEY_COLUMNS)}
                | sketch_columns
            )

    keyed = docs.select(F.col("doc_id").cast("long"), *document_key(), "text")
    return keyed.toDF("doc_id", *DOCUMENT_KEY_COLUMNS, "text").mapInArrow(
        sketch_batches, SKETCH_SCHEMA
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``component`` of each ``node`` that matches another."""
    members = find_shared_buckets(
        sketches.select("node", F.explode("bands").alias("bucket"))
    )
    candidates = sketches.join(members.select("node").distinct(), "node").select(
        "*", "first.*"
    )
    candidate_docs = join_on_document_key(
        docs.select("doc_id", "text"), candidates.drop("doc_id"), "inner"
    )
    payloads = candidate_docs.select(
        "node", "signature", "bands", "text"
    ).dropDuplicates(["node"])
    payloads = stage(payloads.withColumn("bytes", F.octet_length("text")))

    def find_edges(groups: DataFrame) -> DataFrame:
        return compare_in_tiles(
            stage(groups.join(payloads.select("node", "bytes"), "node")),
            payloads.drop("bytes"),
            lambda rows, left, right: _link_tiles(rows, left, right, minhash),
            "node long, parent long",
            minhash.tile_bytes,
        )

    components = connected_components(find_edges(_group_by_leader(members)))
    unresolved = find_unresolved_members(members.select("bucket", "node"), components)
    unresolved_groups = unresolved.select(
        F.col("crowd").alias("group"), "node", "component"
    ).distinct()
    unresolved_groups = unresolved_groups.withColumn(
        "active", F.col("component") != F.col("group")
    )
    return merge_components(
        components,
        find_edges(_prune_candidates(stage(unresolved_groups), payloads, minhash)),
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group each node with the leader it shares the most buckets with. Only leaders are active."""
    shared_counts = (
        members.filter(F.col("node") != F.col("leader"))
        .groupBy("node", "leader")
        .count()
    )
    assignments = shared_counts.groupBy("node").agg(
        F.max_by("leader", "count").alias("group")
    )
    groups = assignments.select(
        "group", F.explode(F.array("node", "group")).alias("node")
    ).distinct()
    node = F.col("node")
    return groups.withColumns({"component": node, "active": node == F.col("group")})


def _prune_candidates(
    groups: DataFrame, payloads: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop nodes from large groups if they have too many unshared shingles to match.

    Texts that share only boilerplate can fill a bucket without any matching pair. Counting their
    shingles rules them out exactly and in linear time, before the tiled pairwise comparison.
    """
    active_counts = groups.filter("active").groupBy("group").count()
    large_groups = stage(
        active_counts.filter(F.col("count") > minhash.screen_above).select("group")
    )
    if large_groups.isEmpty():
        return groups

    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for batch_slice in iter_batch_slices(texts)
            for shingles in minhash.shingle_sets(texts[batch_slice])
        )
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    candidates = stage(salted_join(groups, large_groups, ["group"], "semi"))
    shingle_sets = payloads.join(candidates, "node", "semi").select(
        "node", extract_shingles("text").alias("set")
    )
    node_shingles = shingle_sets.select(
        "node", F.size("set").alias("size"), F.explode_outer("set").alias("shingle")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        shingle_stats.filter(F.col("holders") == 1).groupBy("node", "size").count()
    )
    size = F.col("size").cast("long")
    isolated_nodes = unshared_counts.filter(
        100 * (size - F.col("count")) < minhash.min_percent * size
    )
    small_group_members = salted_join(groups, large_groups, ["group"], "anti")
    return small_group_members.unionByName(
        candidates.join(isolated_nodes, "node", "anti")
    )


def _link_tiles(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, minhash: MinHash
) -> pa.Table:
    """Return edges that merge matching components across two tiles, at most one per row."""
    shingle_sets = minhash.shingle_sets(rows["text"].combine_chunks())
    bands = pc.list_flatten(rows["bands"]).to_numpy().reshape(len(rows), -1)
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(rows), minhash.bits, -1)
    initial_labels = rows["component"].to_numpy()
    labels = initial_labels.copy()
    right_bands = bands[right]
    min_estimate = minhash.least_estimate()
    is_pending = np.ones(len(rows), bool)
    for row in left:
        is_pending[row] = False
        candidates = right[(right_bands == bands[row]).any(axis=1)]
        candidates = candidates[
            is_pending[candidates] & (labels[candidates] != labels[row])
        ]
        candidates = candidates[
            minhash.estimate(signatures[row], signatures[candidates]) >= min_estimate
        ]
        if len(candidates):
            matches = candidates[
                minhash.confirm(
                    shingle_sets[row],
                    [shingle_sets[candidate] for candidate in candidates],
                )
            ]
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_relabelled = initial_labels != labels
    return pa.table(
        {"node": initial_labels[is_relabelled], "parent": labels[is_relabelled]}
    )
