"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

An edit changes only the few word n-grams that overlap it. So if a line can lose d n-grams, its
d + 1 rarest ones include the rarest that it shares with any similar line. Joining on those (the
prefix filter of Chaudhuri et al., 2006) yields every pair within the edit distance as a candidate.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.buckets import merge_components
from tillroll.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    bind,
    join_on_document_key,
    select_keyed_texts,
    restore_columns,
)
from tillroll.llm.rare_grams import (
    COPIES_BITS,
    GENERATED_CODE,
    SMALL_ROW_GROUPS,
    TASK_BYTES,
    rarest_grams,
)
from tillroll.operators.components import connected_components
from tillroll.operators.skew import (
    MAX_SALTED_KEYS,
    MAX_SALTS,
    is_busy,
    is_hot_key_by_count,
    salted_join,
)
from tillroll.session import overridden, stage, stage_result

# The a-z range is redundant, but lets most characters skip the slower Unicode category check.
WORD = r"[a-z[\p{L}\p{M}\p{N}]]+"
PHRASE = rf"{WORD}(?: {WORD})*+"
POSITION = [*DOCUMENT_KEY_COLUMNS, "line_no"]

SETTINGS = {
    # Staged hashes do not benefit from dictionary encoding or statistics, and the legacy list
    # format stores an array without a group around each element.
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "spark.sql.parquet.writeLegacyFormat": "true",
    # Use hash joins and aggregations when they fit in task memory, and sort-based ones otherwise.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES // 2),
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(TASK_BYTES // 2),
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**16),
    **SMALL_ROW_GROUPS,
    **GENERATED_CODE,
}

GRAM_WORDS = 3

# N-grams with at most this many occurrences share a bucket if they appear in the same lines.
POOLED_USES = 8

# A line's words set bits in these 64-bit mask columns, which rule out most dissimilar pairs.
MASK_BITS = 9
MASKS = [f"mask_{i}" for i in range(2**MASK_BITS // 64)]
TRAITS = ["node", "length", "losable_bits", *MASKS]
BIT_PRICES = [1, 2, 4, 8, 16, 32]

STRETCH_WORDS = 512

# Above this many words, counting word frequencies is far cheaper than computing an edit distance.
COUNT_USES_ABOVE = 256

BANDS_PER_DOUBLING = 3
LINES_PER_SALT = 1000

# A bucket is split further if more than this many lines are outside its largest component.
SPLIT_ABOVE = 8

# Ranking a word to split a bucket costs at least as much as prefiltering this many pairs.
PAIRS_PER_RANKED_WORD = 4

# In a bucket with more than this many lines, word frequencies are computed over those lines.
OWN_COUNTS_ABOVE = 256


def dedup_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Keep one occurrence of each group of similar lines, and remove the others from ``text``.

    Lines are compared as sequences of lowercase words. Two lines match if one minus the ratio of
    their word-level edit distance to the longer line's length is at least ``min_similarity``. Each
    connected component keeps its first occurrence in the document with the smallest id.
    ``removed_lines`` lists the zero-based line numbers of the others.

    Lines without words, null texts and empty texts are unchanged. Null ids sort last, and texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result. Lines are never truncated. Empty input gives empty output. ``docs`` is read
    more than once, and must return the same ids and texts each time.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    with overridden(docs.sparkSession, SETTINGS):
        kept = stage_result(lambda: _find_lines_to_keep(docs, min_similarity))
    joined = join_on_document_key(docs, kept.hint("shuffle_hash"))
    cleaned = joined.withColumn(
        "new", _remove_duplicate_lines(F.col("text"), F.col("kept"))
    )
    return restore_columns(
        cleaned,
        docs,
        text=F.col("new.text"),
        removed_lines=_coalesce_to_empty_array("new.removed"),
    )


def _find_lines_to_keep(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return each document's ``kept`` line numbers, if any, ignoring lines without words.

    Only a line's first occurrence can be kept, so its exact duplicates need not be tracked.
    """
    lines = stage(_get_distinct_lines(docs))
    clustered = stage(_cluster_similar_lines(lines, min_similarity))
    representatives = clustered.groupBy("component").agg(F.min("first").alias("first"))
    first_positions, clustered_positions, representative_positions = (
        df.select("first.*", F.lit(kind).alias("kind"))
        for kind, df in enumerate([lines, clustered, representatives])
    )
    positions = (
        first_positions.union(clustered_positions)
        .union(representative_positions)
        .repartition(*DOCUMENT_KEY_COLUMNS)
    )
    line_numbers = [
        F.collect_list(F.when(F.col("kind") == kind, F.col("line_no")))
        for kind in range(3)
    ]
    kept = F.array_except(
        line_numbers[0], F.array_except(line_numbers[1], line_numbers[2])
    )
    return positions.groupBy(DOCUMENT_KEY_COLUMNS).agg(kept.alias("kept"))


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the ``first`` position, ``copies`` count and word ``hashes`` of each distinct line.

    Lines without words are skipped. Regex cost is dominated by per-match overhead, so lines are
    normalised by whole phrases. They are split into words only after exact deduplication.
    """
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY_COLUMNS, exploded)
        .filter(F.col("line").rlike(WORD))
    )
    phrases = F.regexp_extract_all(F.lower("line"), F.lit(PHRASE), 0)
    normalised = lines.select(*POSITION, F.concat_ws(" ", phrases).alias("words"))
    # The aggregation is sort-based, and a numeric leading key sorts faster than a string.
    grouped = normalised.withColumn("digest", F.xxhash64("words")).groupBy(
        "digest", "words"
    )
    distinct_lines = grouped.agg(
        F.min(F.struct(*POSITION)).alias("first"), F.count("*").alias("copies")
    )
    hashes = F.transform(F.split("words", " "), lambda word: F.hash(word)).alias(
        "hashes"
    )
    return distinct_lines.select("first", "copies", hashes).withColumns(
        {"node": F.monotonically_increasing_id(), "length": F.array_size("hashes")}
    )


def _cluster_similar_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``component`` and ``first`` position of each ``node`` that matches another."""
    members = stage_result(lambda: _assign_buckets(lines, min_similarity))
    nodes = members.select("node").distinct().hint("shuffle_hash")
    candidates = stage(lines.select("node", "first", "hashes").join(nodes, "node"))
    signatures = stage(_compute_line_signatures(candidates, min_similarity))
    is_hot_bucket = is_busy(members, ["bucket"], max_keys=MAX_SALTED_KEYS)

    def build_initial_components() -> DataFrame:
        leader_pairs = stage(
            _find_leader_candidates(members, signatures, is_hot_bucket, min_similarity)
        )
        return connected_components(_verified(leader_pairs, candidates, min_similarity))

    components = stage_result(build_initial_components)
    unresolved = stage_result(
        lambda: _find_unresolved_lines(
            members.drop("log_copies"), components, is_hot_bucket
        )
    )
    pairs = stage_result(
        lambda: _open_pairs(unresolved, candidates, signatures, min_similarity)
    )
    merged_components = merge_components(
        components, _verified(pairs, candidates, min_similarity)
    )
    return merged_components.join(candidates.drop("hashes"), "node")


def _gram_width(min_similarity: float) -> int:
    """Return an n-gram size small enough to guarantee that similar lines share an n-gram."""
    return max(n for n in range(1, GRAM_WORDS + 1) if n * (1 - min_similarity) <= 1)


def _max_lost_grams(length: Column, min_similarity: float) -> Column:
    """Return the maximum number of a line's n-grams that a similar line can lack.

    A longer match allows more edits, but its extra words add as many n-grams as those edits remove.
    """
    return _allowed_edits(length * _gram_width(min_similarity), min_similarity)


def _assign_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Assign lines that share one of their rarest n-grams to the same ``bucket``."""
    eligible_lines = lines.filter(
        _allowed_edits(F.col("length") + 1, min_similarity) > 0
    )
    max_lost_grams = partial(_max_lost_grams, min_similarity=min_similarity)
    entries = rarest_grams(
        eligible_lines, _gram_width(min_similarity), max_lost_grams, POOLED_USES
    )
    bucket_stats = entries.groupBy("bucket").agg(
        (F.min("rarer") != F.max("rarer")).alias("has_new_pairs"),
        F.min("node").alias("least"),
        F.count("*").alias("members"),
        F.struct(
            F.sum(F.hash("node")), F.sum(F.shiftright(F.xxhash64("node"), 32))
        ).alias("who"),
        F.sum("reach").alias("reach"),
    )
    # Near duplicates share dozens of buckets. Deduplicate by member set, keeping the rarest n-gram.
    by_member_set = bucket_stats.filter("has_new_pairs").groupBy(
        "least", "members", "who"
    )
    distinct_buckets = stage(
        by_member_set.agg(F.max_by("bucket", "reach").alias("bucket")).drop(
            "least", "who"
        )
    )
    is_hot_bucket = is_hot_key_by_count(distinct_buckets, ["bucket"], "members")
    return salted_join(
        entries, distinct_buckets.drop("members"), ["bucket"], busy=is_hot_bucket
    )


def _find_leader_candidates(
    members: DataFrame, signatures: DataFrame, busy: Column, min_similarity: float
) -> DataFrame:
    """Pair each ``node`` with every ``leader`` of its buckets that may be similar.

    A bucket has one leader per length band, which is compared with that band and the next longer
    one. A single leader per line is not enough: variants that share an edit would pick each other,
    fragmenting their cluster into components that must all be compared pairwise.
    """
    band, length = F.col("band"), F.col("length")
    banded = members.withColumn("band", F.floor(F.log2(length) * BANDS_PER_DOUBLING))
    # The line with the lowest fraction of rarer n-grams adds least to the bucket's shared content,
    # so it is close to most others. Ties go to the most duplicated line, the likeliest original.
    commonality = F.floor(
        F.col("reach") / (length + _gram_width(min_similarity) - 1) * 2**20
    )
    score = F.shiftleft(F.shiftleft(commonality, COPIES_BITS) + F.col("log_copies"), 32)
    leader = F.max_by("node", score + F.hash("node")).alias("leader")
    leaders = banded.groupBy("bucket", "band").agg(leader)
    probes = banded.select(
        "bucket", "node", F.explode(F.array(band, band - 1)).alias("band")
    )
    pairs = salted_join(probes, leaders, ["bucket", "band"], busy=busy)
    pairs = stage(pairs.filter("node != leader").select("node", "leader").distinct())
    leader_signatures = signatures.select(
        F.col("node").alias("leader"), *_alias_as_other(TRAITS)
    )
    is_hot_leader = is_busy(pairs, ["leader"], max_keys=MAX_SALTED_KEYS)
    joined = salted_join(
        pairs.join(signatures, "node"),
        leader_signatures,
        ["leader"],
        busy=is_hot_leader,
    )
    return joined.filter(_may_be_similar(min_similarity)).select("node", "leader")


def _find_unresolved_lines(
    members: DataFrame, components: DataFrame, busy: Column
) -> DataFrame:
    """Return the lines of buckets with unchecked pairs, adding ``component`` and ``members`` count.

    Lines in one component need no comparison, and lines with the same ``rarer`` bucket are compared
    there. In each bucket's largest such group, ``crowd`` is the line's component; elsewhere, -1.
    """
    labelled = members.join(components, "node", "left")
    labelled = stage(labelled.withColumn("component", F.coalesce("component", "node")))
    group_keys = F.array("component", "rarer")
    exploded = labelled.select("bucket", F.posexplode(group_keys).alias("kind", "tie"))
    group_sizes = exploded.groupBy("bucket", "kind", "tie").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "kind", "tie")).alias("largest"),
        F.sum(F.when(F.col("kind") == 0, F.col("count"))).alias("members"),
    )
    unresolved_buckets = bucket_stats.filter("largest.count < members")
    in_largest_group = F.get(group_keys, F.col("largest.kind")) == F.col("largest.tie")
    largest_group_label = (
        F.when(in_largest_group, F.col("component")).otherwise(-1).alias("crowd")
    )
    joined = salted_join(labelled, unresolved_buckets, ["bucket"], busy=busy)
    return joined.select(*labelled.columns, "members", largest_group_label)


def _open_pairs(
    unresolved: DataFrame,
    lines: DataFrame,
    signatures: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return candidate pairs that share a bucket, are in different components and may be similar.

    Chance collisions are filtered out within the join, so they are never shuffled or stored.
    A pair is only considered in the bucket of its rarest shared n-gram, where ``reach`` bounds its
    overlap. The same holds for words and ``word_reach`` in a split bucket.
    """
    cost = F.col("length") * PAIRS_PER_RANKED_WORD
    unresolved = split_by_rare_words(
        unresolved,
        lines,
        min_similarity,
        cost,
        _encode_words_as_chars(F.col("hashes"), 0),
    )
    is_hot_bucket = is_busy(
        unresolved, ["bucket"], busy_rows=LINES_PER_SALT, max_keys=MAX_SALTED_KEYS
    )
    # Outliers (lines outside the largest group) are replicated to every salt, so use only as many
    # salts as the bucket size requires.
    required_salts = F.least(
        F.ceil(F.col("members") / LINES_PER_SALT), F.lit(MAX_SALTS)
    ).cast("int")
    num_salts = F.when(is_hot_bucket, required_salts).otherwise(1)
    with_signatures = unresolved.drop("length").join(signatures, "node")
    other_columns = _alias_as_other(
        [*TRAITS, "component", "reach", "rarer", "word_reach", "rarer_word"]
    )
    is_outlier = F.col("component") != F.col("crowd")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    outliers = with_signatures.filter(is_outlier).select(
        "bucket", *other_columns, all_salts
    )
    salted = with_signatures.withColumn("salt", F.pmod(F.hash("node"), num_salts))
    pairs = salted.join(outliers, ["bucket", "salt"])

    max_length = F.greatest("length", "other_length")
    min_shared_grams = (
        max_length
        + _gram_width(min_similarity)
        - 1
        - _max_lost_grams(max_length, min_similarity)
    )
    min_shared_words = max_length - _allowed_edits(max_length, min_similarity)
    pairs = pairs.filter(
        (F.col("component") != F.col("other_component"))
        & (~is_outlier | (F.col("node") < F.col("other_node")))
        & (F.col("rarer") != F.col("other_rarer"))
        & F.coalesce(F.col("rarer_word") != F.col("other_rarer_word"), F.lit(True))
        & (F.least("reach", "other_reach") >= min_shared_grams)
        & (F.least("word_reach", "other_word_reach", max_length) >= min_shared_words)
        & _may_be_similar(min_similarity)
    )
    node_columns = "node", "other_node"
    return pairs.select(
        F.greatest(*node_columns).alias("node"), F.least(*node_columns).alias("parent")
    ).distinct()


def _alias_as_other(names: list[str]) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _may_be_similar(min_similarity: float) -> Column:
    """Build a prefilter on two lines' ``TRAITS``: a bit set in only one implies unmatched words."""
    max_length = F.greatest("length", "other_length")
    min_shared_words = max_length - _allowed_edits(max_length, min_similarity)

    def has_enough_overlap(prefix: str, other_prefix: str) -> Column:
        exclusive_bits = [
            F.col(prefix + mask).bitwiseAND(F.bitwise_not(other_prefix + mask))
            for mask in MASKS
        ]
        max_lost_bits = F.least(
            F.col(f"{prefix}length") - min_shared_words, F.col(f"{prefix}losable_bits")
        )
        return sum(map(F.bit_count, exclusive_bits)) <= max_lost_bits

    return has_enough_overlap("", "other_") & has_enough_overlap("other_", "")


def _compute_line_signatures(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each line's ``TRAITS``. Its allowed edits clear at most ``losable_bits`` mask bits.

    Clearing a bit takes one edit per word that sets it. If every set bit is padded to a minimum
    occurrence count, the edits plus the padding must cover that count for each cleared bit.
    """

    def get_bit_index(word: Column | str) -> Column:
        return F.shiftrightunsigned(word, 32 - MASK_BITS)

    def sum_capped_counts(cap: int) -> Column:
        lagged_bit = get_bit_index(F.get("sorted", F.col("place") - cap))
        return F.count_if(~lagged_bit.eqNullSafe(bit))

    def bound_lost_bits(min_count: int) -> Column:
        padding = min_count * sum_capped_counts(1) - sum_capped_counts(min_count)
        return F.floor((_allowed_edits(length, min_similarity) + padding) / min_count)

    bit, length = F.col("bit"), F.col("length")
    # Sorting makes a bit's occurrences adjacent, so they can be counted without grouping by bit.
    words = lines.select("node", F.sort_array("hashes").alias("sorted"))
    # No line is empty, but an inner explode would sort each array again to check.
    words = words.select("*", F.posexplode_outer("sorted").alias("place", "word"))
    words = words.withColumns(
        {"length": F.array_size("sorted"), "bit": get_bit_index("word")}
    )
    flag = F.expr("shiftleft(1L, bit & 63)")
    mask_index = F.shiftright(bit, 6)
    masks = [
        F.bit_or(F.when(mask_index == i, flag).otherwise(0)).alias(name)
        for i, name in enumerate(MASKS)
    ]
    max_lost_bits = (
        F.least(*map(bound_lost_bits, BIT_PRICES)).cast("int").alias("losable_bits")
    )
    return words.groupBy("node", "length").agg(max_lost_bits, *masks)


def split_by_rare_words(
    unresolved: DataFrame,
    lines: DataFrame,
    min_similarity: float,
    cost: Column | int = 0,
    encoded_line: Column | str = "spelling",
) -> DataFrame:
    """Split large unresolved buckets by their lines' rarest words when this yields fewer pairs.

    Lines generated from one template share buckets, even if they differ too much to match. A line
    that allows k edits shares one of its k + 1 rarest words with the rarest words of any similar
    line (the prefix filter of Chaudhuri et al., 2006), so no match is lost. The new columns
    ``word_reach`` and ``rarer_word`` are null in unsplit buckets. A bucket is skipped if it has
    fewer pairs than the sum of its lines' ``cost``. ``encoded_line``, which has one character per
    word, is read from ``lines`` only when needed.
    """
    null_word_columns = dict.fromkeys(
        ["word_reach", "rarer_word"], F.lit(None).cast("int")
    )
    outlier_count = F.count_if(F.col("component") != F.col("crowd"))
    pair_count = (outlier_count.cast("double") * F.count("*")).alias("pairs")
    # Buckets with nearly the same members usually share a minimum hash, and are counted once.
    family_key = F.when(
        F.count("*") > OWN_COUNTS_ABOVE, F.min(F.hash("node"))
    ).otherwise(0)
    total_cost = F.sum(F.lit(cost)).alias("cost")
    bucket_stats = unresolved.groupBy("bucket").agg(
        outlier_count.alias("outsiders"),
        pair_count,
        total_cost,
        family_key.alias("family"),
    )
    large_buckets = stage(
        bucket_stats.filter(F.col("outsiders") > SPLIT_ABOVE).filter("pairs > cost")
    )
    if large_buckets.isEmpty():
        return unresolved.withColumns(null_word_columns)

    is_hot_bucket = is_busy(unresolved, ["bucket"], max_keys=MAX_SALTED_KEYS)
    members = salted_join(
        unresolved,
        large_buckets.select("bucket", "family"),
        ["bucket"],
        busy=is_hot_bucket,
    )
    family_lines = lines.join(members.select("family", "node").distinct(), "node")
    family_lines = family_lines.select("family", "node", encoded_line).toDF(
        "family", "node", "spelling"
    )
    rarest_words = _select_rarest_words(family_lines, min_similarity)
    sub_buckets = stage(members.join(rarest_words, ["family", "node"]).drop("family"))
    sub_bucket_stats = sub_buckets.groupBy("bucket", "word").agg(pair_count)
    remaining_pairs = sub_bucket_stats.groupBy("bucket").agg(
        F.sum("pairs").alias("remaining")
    )
    split_stats = large_buckets.join(remaining_pairs, "bucket", "left").fillna(
        0, "remaining"
    )
    buckets_to_split = stage(split_stats.filter("remaining < pairs").select("bucket"))
    unsplit = salted_join(
        unresolved, buckets_to_split, ["bucket"], "anti", is_hot_bucket
    ).withColumns(null_word_columns)
    split = salted_join(
        sub_buckets, buckets_to_split, ["bucket"], "semi", is_hot_bucket
    )
    split = split.withColumn("bucket", F.xxhash64("bucket", "word")).drop("word")
    return stage(unsplit.unionByName(split))


def _select_rarest_words(encoded_lines: DataFrame, min_similarity: float) -> DataFrame:
    """Select each line's k + 1 rarest words for k allowed edits, if shared within its ``family``.

    Every occurrence counts, so a repetitive line needs few distinct words. ``word_reach`` and
    ``rarer_word`` are the word-level equivalents of the n-gram columns ``reach`` and ``rarer``.
    """
    line_key = ["family", "node", "length"]
    word_key = ["family", "word"]
    length = F.col("length")
    sorted_chars = F.array_join(F.sort_array(F.split("spelling", "")), "")
    runs = F.explode(
        F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0)
    ).alias("run")
    line_words = encoded_lines.withColumn("length", F.length("spelling")).select(
        *line_key, runs
    )
    line_words = stage(
        line_words.select(
            *line_key, F.ascii("run").alias("word"), F.length("run").alias("uses")
        )
    )
    shared_words = salted_join(
        line_words, line_words.groupBy(word_key).count().filter("count > 1"), word_key
    )

    frequency_window = Window.partitionBy(line_key).orderBy(F.desc("count"), "word")
    ranked = shared_words.select(
        *line_key,
        "word",
        F.sum("uses").over(frequency_window).cast("int").alias("word_reach"),
        F.lead("word").over(frequency_window).alias("rarer_word"),
    )
    min_shared_words = length - _allowed_edits(length, min_similarity)
    return ranked.filter(F.col("word_reach") >= min_shared_words).drop("length")


def _allowed_edits(word_count: Column, min_similarity: float) -> Column:
    return F.floor(word_count * (1 - min_similarity) + 1e-9).cast("int")


def _encode_words_as_chars(hashes: Column, shift: int) -> Column:
    """Encode a line as one character per word, so that ``levenshtein`` counts word edits.

    A character holds half of a word's hash, so collisions hide one change in 65,536. A match must
    therefore be verified on the encodings of both halves.
    """

    def encode_word(word: Column) -> Column:
        return F.lpad(
            F.hex(0x10000 + F.shiftright(word, shift).bitwiseAND(0xFFFF)), 8, "0"
        )

    return F.decode(
        F.unhex(F.array_join(F.transform(hashes, encode_word), "")), "UTF-32"
    )


def _verified(pairs: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold, as ``(node, parent)``.

    Two linear-time bounds avoid computing the edit distance for most pairs. It is at most the
    number of mismatched positions, and at least the number of words that one line lacks. The common
    prefix and suffix do not affect it, so they are trimmed before comparing.
    """
    pairs = joined = pairs.toDF("node", "parent")
    for join_key in ("node", "parent"):
        lookup = lines.select("node", "hashes").toDF(join_key, f"{join_key}_hashes")
        is_hot_key = is_busy(pairs, [join_key], max_keys=MAX_SALTED_KEYS)
        joined = salted_join(joined, lookup, [join_key], busy=is_hot_key)
    left = F.col("node_hashes")
    right = F.col("parent_hashes")
    max_edits = F.col("allowed")
    max_length = F.greatest(F.size(left), F.size(right))
    joined = _trim_common_affixes(
        joined.withColumn("allowed", _allowed_edits(max_length, min_similarity))
    )

    def encodings_match(shift: int, min_edits: Column) -> Column:
        encoded_pair = F.array(
            _encode_words_as_chars(left, shift), _encode_words_as_chars(right, shift)
        )
        return bind(
            encoded_pair,
            lambda pair: _are_within(pair[0], pair[1], min_edits, max_edits),
        )

    def is_within_distance(min_edits: Column) -> Column:
        return (
            (min_edits <= max_edits)
            & encodings_match(0, min_edits)
            & encodings_match(16, min_edits)
        )

    upper_bound = F.least("differences", max_length)
    lower_bound = max_length - _max_matching_words(left, right)
    is_match = F.when(upper_bound <= max_edits, True).otherwise(
        bind(lower_bound, is_within_distance)
    )
    # A filter would re-evaluate the trimmed lines for every reference to them.
    return joined.select(
        "node", F.explode(F.when(is_match, F.array("parent"))).alias("parent")
    )


def _max_matching_words(left: Column, right: Column) -> Column:
    """Return an upper bound on the number of matching words in two lines.

    Long lines may differ only in how often words repeat, so their word counts are compared.
    """

    def bound_by_set_difference(words: Column, other_words: Column) -> Column:
        return F.size(words) - F.size(F.array_except(words, other_words))

    def get_min_count(word: Column, left_count: Column, right_count: Column) -> Column:
        return F.least(F.zeroifnull(left_count), F.zeroifnull(right_count))

    word_counts = [bind(F.sort_array(words), _count_by_word) for words in (left, right)]
    multiset_bound = F.aggregate(
        F.map_values(F.map_zip_with(*word_counts, get_min_count)),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    set_bound = F.least(
        bound_by_set_difference(left, right), bound_by_set_difference(right, left)
    )
    return F.when(F.size(left) > COUNT_USES_ABOVE, multiset_bound).otherwise(set_bound)


def _count_by_word(sorted_words: Column) -> Column:
    def is_run_boundary(index: Column) -> Column:
        return (index == 0) | ~F.get(sorted_words, index).eqNullSafe(
            F.get(sorted_words, index - 1)
        )

    def get_run_lengths(bounds: Column) -> Column:
        return F.transform(F.array_remove(bounds, 0), lambda end, i: end - bounds[i])

    bounds = F.filter(F.sequence(F.lit(0), F.size(sorted_words)), is_run_boundary)
    return F.map_from_arrays(
        F.array_distinct(sorted_words), bind(bounds, get_run_lengths)
    )


def _trim_common_affixes(pairs: DataFrame) -> DataFrame:
    """Trim each pair's common prefix and suffix, and count its position-wise ``differences``."""
    hash_columns = ["node_hashes", "parent_hashes"]
    prefix_length = F.col("start")
    pairs = pairs.withColumn(
        "agree", F.zip_with(*hash_columns, lambda a, b: a.eqNullSafe(b))
    )
    reversed_matches = F.zip_with(
        *map(F.reverse, hash_columns), lambda a, b: a.eqNullSafe(b)
    )

    def count_leading_matches(matches: Column | str) -> Column:
        return F.greatest(F.array_position(matches, False) - 1, F.lit(0)).cast("int")

    differences = F.size(F.array_remove("agree", True))
    pairs = pairs.withColumns(
        {"differences": differences, "start": count_leading_matches("agree")}
    )
    suffix_length = F.when(
        F.col("differences") > F.col("allowed"), count_leading_matches(reversed_matches)
    ).otherwise(0)
    pairs = pairs.withColumn(
        "common", F.least(prefix_length + suffix_length, *map(F.size, hash_columns))
    )
    trimmed = {
        name: F.slice(name, prefix_length + 1, F.size(name) - F.col("common"))
        for name in hash_columns
    }
    return pairs.withColumns(trimmed)


def _are_within(
    left: Column, right: Column, min_edits: Column, max_edits: Column
) -> Column:
    """Check if the edit distance, known to be at least ``min_edits``, is at most ``max_edits``.

    The cost is the length times the threshold, so a threshold just above ``min_edits`` is tried
    first. Long lines are then compared in chunks, whose distances sum to an upper bound. The full
    threshold is only used for pairs that neither step resolves.
    """

    def is_within(threshold: Column) -> Column:
        return F.call_function("levenshtein", left, right, threshold) >= 0

    max_length = F.greatest(F.length(left), F.length(right))
    empty_string = F.lit("")
    initial_threshold = F.least(
        min_edits + F.shiftright(min_edits, 1) + 2, max_edits, F.lit(STRETCH_WORDS // 2)
    )
    chunk_pattern = F.lit(f"(?s).{{1,{STRETCH_WORDS}}}")
    distances = F.zip_with(
        F.regexp_extract_all(left, chunk_pattern, 0),
        F.regexp_extract_all(right, chunk_pattern, 0),
        lambda a, b: F.levenshtein(
            F.coalesce(a, empty_string), F.coalesce(b, empty_string)
        ),
    )
    upper_bound = F.aggregate(
        distances, F.lit(0), lambda total, distance: total + distance
    )
    is_within_max = (
        (max_length > STRETCH_WORDS) & (upper_bound <= max_edits)
    ) | is_within(max_edits)
    return is_within(initial_threshold) | (
        (initial_threshold < max_edits) & is_within_max
    )


def _remove_duplicate_lines(text: Column, kept: Column) -> Column:
    """Drop lines with words that are not in ``kept``, returning a ``(text, removed)`` struct."""

    def filter_lines(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)

        def build_result(removed: Column) -> Column:
            remaining_lines = F.transform(
                F.array_except(line_numbers, removed), lambda line_no: lines[line_no]
            )
            cleaned_text = F.when(
                F.size(removed) > 0, F.concat_ws("\n", remaining_lines)
            ).otherwise(text)
            return F.struct(cleaned_text.alias("text"), removed.alias("removed"))

        removal_candidates = F.array_except(
            line_numbers, _coalesce_to_empty_array(kept)
        )
        return bind(
            F.filter(removal_candidates, lambda line_no: lines[line_no].rlike(WORD)),
            build_result,
        )

    return F.when(text.isNotNull(), bind(F.split(text, "\n"), filter_lines))


def _coalesce_to_empty_array(column: Column | str) -> Column:
    return F.coalesce(column, F.array().cast("array<int>"))
