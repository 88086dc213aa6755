"""Select each line's rarest word n-grams by corpus frequency, for prefix filtering.

There is one n-gram per word, so shuffling a row for each would take several times the disk space
of the text. Instead, an n-gram and its line id are packed into one 64-bit integer (an item), and
items are shuffled in arrays (bundles): first by n-gram for counting, then by line for ranking.
N-grams whose truncated hashes collide are treated as one, which can only add candidates.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import HOT_KEY_MIN_ROWS, is_busy
from tillroll.session import overridden, stage

BUNDLE_GRAMS = 2**17

# Bundles are shuffled in up to this many passes, so that only a fraction is on disk at a time.
SHARES = 3

# Target input size per task regardless of corpus size, since a task keeps its bundles in memory.
TASK_BYTES = 12 * 2**20
SMALL_ROW_GROUPS = {"parquet.block.size": str(TASK_BYTES)}

# Without whole-stage codegen, every exploded row would get a copy of its array.
GENERATED_CODE = {"spark.sql.codegen.wholeStage": "true"}

SAMPLED_LINES = 0.01

# Rarity drops by one each time an n-gram's count doubles, down to 1. No n-gram has rarity 0.
RARITY_BITS = 5
RAREST = 30
COPIES_BITS = 6


def rarest_grams(
    lines: DataFrame,
    width: int,
    max_mismatches: Callable[[Column], Column],
    max_merge_frequency: int = 0,
) -> DataFrame:
    """Return each line's ``max_mismatches(length) + 1`` rarest n-grams, except those unique to it.

    ``lines`` has word ``hashes``, their ``length``, a number of ``copies`` and a ``node`` from
    ``monotonically_increasing_id``. Lines are padded at both ends, and an n-gram repeated within a
    line yields one row. The result has the n-gram as ``bucket``, plus ``node``, ``length``,
    ``log_copies``, ``reach`` (the number of the line's n-grams that are no rarer) and ``rarer``
    (the line's next rarer bucket, or else a negative sentinel unique to the line).

    N-grams with at most ``max_merge_frequency`` occurrences are merged if they occur in the same
    lines. They produce the same candidate pairs, so near duplicates get a few rows instead of
    almost one per word.
    """
    spark, node = lines.sparkSession, F.col("node")
    partition_id = F.shiftright(node, 33)
    row_index = _low_bits(node, 33)
    gram_count = F.sum(F.col("length") + width - 1)
    stats = lines.agg(
        F.max(partition_id) + 1, F.max(row_index) + 1, F.count("*"), gram_count
    )
    num_partitions, max_rows, num_lines, num_grams = (
        value or 1 for value in stats.first()
    )
    lines = lines.withColumn("line", row_index * num_partitions + partition_id)
    num_bundles = num_grams // BUNDLE_GRAMS + 1
    num_passes = min(SHARES, num_bundles)
    num_tasks = 8 * num_grams // (num_passes * TASK_BYTES) + 1
    partitions_key = "spark.sql.shuffle.partitions"
    settings = SMALL_ROW_GROUPS | {
        partitions_key: str(max(num_tasks, int(spark.conf.get(partitions_key)))),
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES // 2),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * num_bundles + 1
        ),
        **GENERATED_CODE,
    }

    def run_passes(
        passes: list[DataFrame], transform: Callable, *args
    ) -> list[DataFrame]:
        return [
            stage(transform(_explode_sorted_items(items), *args)) for items in passes
        ]

    line_bits = (num_partitions * max_rows).bit_length()
    bucket_bits = (
        63 - RARITY_BITS - (num_partitions * max_rows // num_bundles).bit_length()
    )
    with overridden(spark, settings):
        by_gram = _partition_by_gram(lines, width, num_bundles, num_passes, line_bits)
        shared_grams = run_passes(
            by_gram, _find_shared_grams, line_bits, bucket_bits, max_merge_frequency
        )
        num_items = num_lines + sum(df.count() for df in shared_grams)
        num_line_passes = min(num_items * num_passes // num_grams + 1, num_passes)
        by_line = _partition_by_line(
            lines, _union_all(shared_grams), num_bundles, num_line_passes, bucket_bits
        )
        rarest = _union_all(
            run_passes(by_line, _select_rarest, width, max_mismatches, bucket_bits)
        )
    line = F.col("slot") * num_bundles + F.col("bundle")
    node = F.shiftleft(line % num_partitions, 33) + _trunc_div(line, num_partitions)
    rarer = F.coalesce("rarer", -1 - node)
    return rarest.withColumns({"node": node, "rarer": rarer}).drop("slot", "bundle")


def _partition_by_gram(
    lines: DataFrame, width: int, num_bundles: int, num_passes: int, line_bits: int
) -> list[DataFrame]:
    """Return packed (n-gram, line) items, as one DataFrame per shuffle pass.

    Hot n-grams are spread over bundles with negative ids. An n-gram's pass is derived from its
    words without hashing them, so it is hashed only in its own pass.
    """
    words = [
        F.coalesce(F.get("hashes", F.col("start") + i), F.lit(0)) for i in range(width)
    ]
    pass_key = words[0].bitwiseXOR(F.shiftright(words[-1], 16))
    assigned_pass = F.shiftright(_low_bits(pass_key, 16) * num_passes, 16)

    def extract_grams(df: DataFrame, condition: Column) -> DataFrame:
        starts = F.explode(F.sequence(F.lit(1 - width), F.col("length") - 1))
        filtered = df.withColumn("start", starts).filter(condition)
        return filtered.select("line", F.xxhash64(*words).alias("gram"))

    sample = extract_grams(lines.sample(SAMPLED_LINES, seed=0), F.lit(True))
    is_hot = is_busy(sample, ["gram"], busy_rows=int(HOT_KEY_MIN_ROWS * SAMPLED_LINES))
    gram, line = F.col("gram"), F.col("line")

    def build_items(pass_index: int) -> DataFrame:
        def assign_bundle(key: Column) -> Column:
            return key % (num_bundles // num_passes) * num_passes + pass_index

        return extract_grams(lines, assigned_pass == pass_index).select(
            F.when(is_hot, -1 - assign_bundle(line))
            .otherwise(assign_bundle(_low_bits(gram, 32)))
            .alias("bundle"),
            gram.bitwiseAND(-(2**line_bits)).bitwiseOR(line).alias("item"),
        )

    return [build_items(pass_index) for pass_index in range(num_passes)]


def _find_shared_grams(
    items: DataFrame, line_bits: int, bucket_bits: int, max_merge_frequency: int
) -> DataFrame:
    """Return ``bucket``, ``rarity`` and ``line`` for each occurrence of an n-gram shared by lines.

    Any ordering works as long as all lines use it, so hot n-grams are ranked as the most frequent
    without being counted.
    """
    gram = F.shiftright("item", line_bits)
    position = F.col("place")
    is_hot = F.col("bundle") < 0

    def has_same_gram(offset: int) -> Column:
        return F.shiftright(F.get("items", position + offset), line_bits).eqNullSafe(
            gram
        )

    def get_line_id(offset: int) -> Column:
        """Return the line id at ``offset``, or an out-of-range sentinel if the n-gram differs."""
        line = F.get("items", position + offset).bitwiseXOR(
            F.shiftleft(gram, line_bits)
        )
        return F.least(_low_bits(line, 63), F.lit(2**line_bits))

    bucket = F.xxhash64(gram, F.when(~is_hot, F.col("bundle")))
    if max_merge_frequency:
        line_ids_hash = F.xxhash64(*map(get_line_id, range(max_merge_frequency)))
        bucket = F.when(is_hot | has_same_gram(max_merge_frequency), bucket).otherwise(
            line_ids_hash
        )
    log2_count = F.when(~has_same_gram(1), 0)
    for power in range(1, RAREST):
        log2_count = log2_count.when(~has_same_gram(2**power), power)
    first_occurrences = items.filter(
        (is_hot | has_same_gram(1)) & ~has_same_gram(-1)
    ).withColumn("doublings", log2_count)
    candidates = F.slice("items", position + 1, F.expr("shiftleft(1, doublings)"))
    in_other_line = (
        F.shiftright(F.get(F.array_remove(candidates, F.col("item")), 0), line_bits)
        == gram
    )
    is_shared = is_hot | (F.get("items", position + 1) != F.col("item")) | in_other_line
    # A filter would inline the ``doublings`` expression and be too large for the JVM to compile.
    occurrences = first_occurrences.withColumn(
        "use", F.explode(F.when(is_shared, candidates))
    )
    return occurrences.filter(F.shiftright("use", line_bits) == gram).select(
        _low_bits(bucket, bucket_bits).alias("bucket"),
        F.when(is_hot, 1).otherwise(RAREST - F.col("doublings")).alias("rarity"),
        _low_bits(F.col("use"), line_bits).alias("line"),
    )


def _partition_by_line(
    lines: DataFrame,
    shared_grams: DataFrame,
    num_bundles: int,
    num_passes: int,
    bucket_bits: int,
) -> list[DataFrame]:
    """Return packed (line, rarity, bucket) items, as one DataFrame per shuffle pass.

    Each line gets a header item of rarity 0 that encodes its length and log2 copy count.
    """
    line = F.col("line")
    length = F.col("length").cast("long")
    metadata = F.shiftleft(length, COPIES_BITS) + F.floor(F.log2("copies"))
    headers = lines.select(metadata.alias("bucket"), F.lit(0).alias("rarity"), line)
    sort_key = F.shiftleft(_trunc_div(line, num_bundles), RARITY_BITS) + F.col("rarity")
    item = F.shiftleft(sort_key, bucket_bits) + F.col("bucket")
    items = shared_grams.union(headers).select(
        (line % num_bundles).alias("bundle"), item.alias("item")
    )
    return [
        items.filter(F.col("bundle") % num_passes == pass_index)
        for pass_index in range(num_passes)
    ]


def _select_rarest(
    items: DataFrame,
    width: int,
    max_mismatches: Callable[[Column], Column],
    bucket_bits: int,
) -> DataFrame:
    """Select each line's rarest shared n-grams.

    They follow the line's header, most frequent first. The minimum overlap required for a match
    determines how many are skipped.
    """

    def get_slot(item: Column | str) -> Column:
        return F.shiftright(item, bucket_bits + RARITY_BITS)

    header, length = F.col("item"), F.col("length")
    headers = items.filter(
        _low_bits(F.shiftright(header, bucket_bits), RARITY_BITS) == 0
    )
    decoded_length = F.shiftright(_low_bits(header, bucket_bits), COPIES_BITS).cast(
        "int"
    )
    min_overlap = length + width - 1 - max_mismatches(length)
    prefix = F.slice(
        "items", F.col("place") + 1 + min_overlap, max_mismatches(length) + 1
    )
    prefix_grams = headers.withColumn("length", decoded_length).select(
        "*", F.posexplode(prefix).alias("no", "gram")
    )
    frequency_rank = min_overlap + F.col("no")
    next_item = F.get("items", F.col("place") + frequency_rank + 1)
    is_last_occurrence = ~next_item.eqNullSafe(F.col("gram"))
    return prefix_grams.filter(
        (get_slot("gram") == get_slot("item")) & is_last_occurrence
    ).select(
        "bundle",
        get_slot("item").alias("slot"),
        _low_bits(F.col("gram"), bucket_bits).alias("bucket"),
        "length",
        _low_bits(header, COPIES_BITS).alias("log_copies"),
        frequency_rank.alias("reach"),
        F.when(
            get_slot(next_item) == get_slot("item"), _low_bits(next_item, bucket_bits)
        ).alias("rarer"),
    )


def _explode_sorted_items(items: DataFrame) -> DataFrame:
    """Return each ``item`` with its index (``place``) in the sorted ``items`` of its ``bundle``."""
    bundled = items.groupBy("bundle").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return bundled.select("*", F.posexplode("items").alias("place", "item"))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _low_bits(value: Column, bits: int) -> Column:
    return value.bitwiseAND(2**bits - 1)


def _trunc_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
