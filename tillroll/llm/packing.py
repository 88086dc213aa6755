"""Pack tokenised documents into training sequences with minimal splitting (Ding et al., 2024).

Apply ``tokenise_and_split``, ``pack_pieces`` and ``assemble_sequences`` in that order. The packing
plan is computed for the whole corpus from the histogram of piece lengths, whose size is bounded by
the sequence length. Spark then ranks the pieces of each length and joins them to their placements.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.bin_completion import MAX_STEPS, PackingPlan, complete_bins
from tillroll.llm.frames import (
    broadcast_object,
    restore_columns,
    alias_passthrough_columns,
)
from tillroll.llm.tokens import ID, CachingEncoder
from tillroll.llm.words import iter_batch_slices
from tillroll.session import stage

SEQUENCE_TOKENS = 1024
SLICE_BYTES = 2 * 2**20

# Pieces are ranked in salted buckets (lots), whose row counts are broadcast. There is one bucket
# per length, plus at most this many extra.
MAX_LOTS = 2**18


def tokenise_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split only documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. All pieces but a document's first are
    full. The ``tokenizers`` file is read on the driver and broadcast to the executors.

    A null or empty text yields one piece containing only ``end_id``. Every row yields its own
    pieces, even with a null or duplicate id. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = broadcast_object(docs.sparkSession, CachingEncoder(tokenizer_json))
    end_id_bytes = np.array(end_id, ID).tobytes()

    def iter_pieces(texts: pa.Array) -> Iterator[tuple[int, int, int, int, bytes]]:
        for row_index, ids in enumerate(encoder.value.encode(texts)):
            tokens = np.frombuffer(ids + end_id_bytes, ID)
            first_length = (len(tokens) - 1) % capacity + 1
            for piece_index, stop in enumerate(
                range(first_length, len(tokens) + 1, capacity)
            ):
                start = max(stop - capacity, 0)
                yield row_index, piece_index, start, stop - start, tokens[
                    start:stop
                ].tobytes()

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_batch_slices(batch[1], SLICE_BYTES)
            ):
                row_indices, piece_indices, *other_columns = map(
                    pa.array, zip(*iter_pieces(rows[1]))
                )
                columns = [
                    rows[0].take(row_indices),
                    piece_indices.cast(pa.int32()),
                    *other_columns,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenise_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Uses no more sequences than best-fit decreasing over all pieces, and fewer if bin completion
    finds a better plan within ``max_steps``. Pieces of equal ``length``, including duplicate rows,
    are placed in pseudorandom order. A piece whose length is null or outside 1 to ``capacity`` gets
    a null sequence and offset. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    hashed = alias_passthrough_columns(pieces, "length").withColumn(
        "draw", F.xxhash64(F.monotonically_increasing_id())
    )
    size = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    rows = stage(hashed).withColumn("size", size)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy("size").count().collect():
        counts[length] = count
    placements = _build_placement_ranges(
        spark, complete_bins(np.r_[0, counts[1:]], max_steps)
    )

    # Salt each length in proportion to its frequency to avoid skewed window partitions.
    target_buckets = min(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_LOTS
    )
    pieces_per_bucket = counts.sum() // target_buckets + 1
    buckets_by_size = pa.table(
        {"size": range(len(counts)), "lots": counts // pieces_per_bucket + 1}
    )
    rows = rows.join(F.broadcast(spark.createDataFrame(buckets_by_size)), "size")
    rows = rows.withColumn("lot", F.pmod("draw", "lots"))
    bucket_counts = rows.groupBy("size", "lot").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("lot")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("size", "lot").orderBy("draw")) - 1
    )
    bucket_offsets = F.broadcast(
        bucket_counts.select("size", "lot", rank_offset.alias("earlier"))
    )
    ranked = rows.join(bucket_offsets, ["size", "lot"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket
    )
    rank_in_range = F.col("rank") - F.col("first_rank")
    pieces_per_sequence = F.col("each")
    join_condition = (F.col("size") == F.col("for_size")) & rank_in_range.between(
        0, F.col("places") - 1
    )
    return restore_columns(
        ranked.join(F.broadcast(placements), join_condition, "left"),
        pieces,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", rank_in_range, pieces_per_sequence),
        offset=F.col("first_offset")
        + rank_in_range % pieces_per_sequence * F.col("size"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, with its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_placement_ranges(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Map the rank ranges of each piece length to sequences, with the piece count per sequence."""
    column_names = [
        "for_size",
        "first_rank",
        "places",
        "each",
        "first_sequence",
        "first_offset",
    ]
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in Counter(pattern).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    count * num_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
