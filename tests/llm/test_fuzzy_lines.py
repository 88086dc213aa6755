"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations, islice, permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    reference_connected_components,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm import fuzzy_lines
from tillroll.llm.fuzzy_lines import dedup_lines, split_by_rare_words


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_dedup(
    texts: list[list[str]], threshold_percent: int = 80
) -> list[tuple]:
    """Compute the expected output rows by comparing every pair of lines."""
    lines = {
        (i, line_no): line.split()
        for i, doc_lines in enumerate(texts)
        for line_no, line in enumerate(doc_lines)
    }

    def is_similar(*line_keys) -> bool:
        left, right = map(lines.get, line_keys)
        return 100 * edit_distance(left, right) <= (100 - threshold_percent) * max(
            len(left), len(right)
        )

    components = reference_connected_components(
        lines, [pair for pair in combinations(lines, 2) if is_similar(*pair)]
    )
    expected = []
    for doc_id, doc_lines in enumerate(texts):
        removed = [
            line_no
            for line_no in range(len(doc_lines))
            if components[doc_id, line_no] != (doc_id, line_no)
        ]
        retained_lines = [
            line for line_no, line in enumerate(doc_lines) if line_no not in removed
        ]
        expected.append((doc_id, "\n".join(retained_lines), removed))
    return expected


def test_removes_lines_at_threshold_but_not_below(spark):
    texts = []
    for length in range(5, 85):
        for variant, num_edits in enumerate((length // 5, length // 5 + 1)):
            original = random_text(length, (length, variant))
            texts.append(
                f"{original}\n{replace_random_words(original, num_edits, (length, variant))}"
            )
    actual = collect_sorted_rows(
        dedup_lines(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "removed_lines",
    )
    assert actual == [
        (doc_id, [] if doc_id % 2 else [1]) for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("percent", [80, 60, 40])
def test_matches_brute_force_with_inserted_deleted_and_repeated_words(
    spark, monkeypatch, percent
):
    def flag_quarter_of_keys_as_hot(df, keys, **kwargs):
        return F.xxhash64(*keys) % 4 == 0

    monkeypatch.setattr("tillroll.llm.fuzzy_lines.is_busy", flag_quarter_of_keys_as_hot)
    rng = random.Random(percent)
    vocab = random_words(40, "pool")
    texts = []
    for _ in range(150):
        original = rng.choices(vocab, k=rng.randint(1, 20))
        edited = list(original)
        for _ in range(len(original) * (100 - percent) // 100 + 1):
            position = rng.randint(0, len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choices(
                vocab, k=rng.randint(0, 1)
            )
        texts.append([" ".join(original), " ".join(edited or original)])
    docs = make_documents_df(spark, enumerate(map("\n".join, texts)))
    assert collect_sorted_rows(dedup_lines(docs, percent / 100)) == brute_force_dedup(
        texts, percent
    )


def test_reordered_words_match_only_within_threshold(spark):
    texts = []
    for shift in (1, 10, 11):
        original = random_words(100, shift)
        texts.append(
            [" ".join(original), " ".join(original[shift:] + original[:shift])]
        )
    result_df = dedup_lines(make_documents_df(spark, enumerate(map("\n".join, texts))))
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (0, [1]),
        (1, [1]),
        (2, []),
    ]


def test_matches_brute_force_with_many_batches_and_hot_ngrams(spark, monkeypatch):
    def flag_quarter_of_keys_as_hot(df, keys, **kwargs):
        return F.xxhash64(*keys) % 4 == 0

    monkeypatch.setattr("tillroll.llm.rare_grams.is_busy", flag_quarter_of_keys_as_hot)
    monkeypatch.setattr("tillroll.llm.rare_grams.BUNDLE_GRAMS", 256)
    rng = random.Random(0)
    vocab = random_words(8, "pool")
    texts = []
    for _ in range(100):
        versions = [rng.choices(vocab, k=rng.randint(4, 24))]
        for _ in range(2):
            edited = list(versions[-1])
            for _ in range(len(edited) // 5 + 1):
                position = rng.randint(0, len(edited))
                edited[position : position + rng.randint(0, 1)] = rng.choices(
                    vocab, k=rng.randint(0, 1)
                )
            versions.append(edited)
        texts.append(list(map(" ".join, versions)))
    docs = make_documents_df(spark, enumerate(map("\n".join, texts)))
    assert collect_sorted_rows(dedup_lines(docs)) == brute_force_dedup(texts)


def test_spurious_candidate_pairs_are_not_materialised(spark, monkeypatch):
    pair_counts = []
    original_verified = fuzzy_lines._verified

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_verified", verified_spy)
    rng = random.Random(0)
    phrases = [random_text(6, seed) for seed in range(300)]
    texts = [" ".join(rng.sample(phrases, 4)) for _ in range(500)]
    assert (
        dedup_lines(make_documents_df(spark, enumerate(texts)))
        .filter("text = ''")
        .count()
        == 0
    )
    assert sum(pair_counts) <= len(texts)


def test_dense_clusters_and_shared_passage_avoid_join_explosion(spark, joined_pairs):
    rng = random.Random(0)
    original = random_words(60, "original")
    passage = random_text(60, "passage")
    variants = []
    for _ in range(400):
        positions = rng.sample(range(60), 4)
        variants.append(
            " ".join("the" if i in positions else w for i, w in enumerate(original))
        )
    # Lines with a unique prefix of up to 15 words still meet the similarity threshold.
    passage_lines = [f"{random_text(1 + n % 30, n)} {passage}" for n in range(1200)]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(variants + passage_lines))
    )
    expected_ids = [0, 400, *[400 + n for n in range(1200) if n % 30 >= 15]]
    assert collect_sorted_rows(result_df.filter("text != ''"), "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    (num_pairs,) = joined_pairs
    assert num_pairs <= 1000


def test_lines_with_repeated_words_avoid_join_explosion(spark, joined_pairs):
    # Synthetic lines of repeated words; only the last one has a near duplicate.
    rng = random.Random(0)
    vocab = random_words(60, "pool")
    texts = [
        " ".join(w for w in rng.sample(vocab, 10) for _ in range(8)) for _ in range(300)
    ]
    texts.append(replace_random_words(texts[-1], 16, 0))
    result_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df.filter("text = ''"), "doc_id") == [(300,)]
    (num_pairs,) = joined_pairs
    assert num_pairs <= len(texts)


def test_hot_bucket_replicates_outliers_once_per_thousand_lines(spark, monkeypatch):
    replication_factors = []
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join

    def join_spy(left_df, right_df, *args):
        if "other_component" in right_df.columns:
            replication_factors.append(
                right_df.groupBy("bucket", "other_node")
                .count()
                .agg(F.max("count"))
                .first()
            )
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    passage = random_text(20, "passage")
    texts = [f"{random_text(8 if n < 5 else 1, n)} {passage}" for n in range(2000)]
    result_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df.filter("text != ''"), "doc_id") == [
        (n,) for n in range(6)
    ]
    assert replication_factors == [(2,)]


def test_exact_duplicates_are_collapsed_before_staging(spark, monkeypatch):
    row_counts, original_stage = [], fuzzy_lines.stage

    def stage_spy(df):
        staged_df = original_stage(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(fuzzy_lines, "stage", stage_spy)
    line = random_text(20, "line")
    result_df = dedup_lines(
        make_documents_df(spark, enumerate([f"{line}\n\n{line}"] * 50))
    )
    assert collect_sorted_rows(result_df) == [
        (0, f"{line}\n", [2]),
        *[(n, "", [0, 2]) for n in range(1, 50)],
    ]
    assert max(row_counts) == 1


def test_near_duplicates_share_a_single_bucket(spark, monkeypatch):
    entry_counts = []
    original_rarest_grams = fuzzy_lines.rarest_grams

    def rarest_grams_spy(*args):
        entries_df = original_rarest_grams(*args)
        entry_counts.append(entries_df.count())
        return entries_df

    monkeypatch.setattr(fuzzy_lines, "rarest_grams", rarest_grams_spy)
    texts = [
        f"{random_text(100, 'start')} {random_text(1, n)} {random_text(100, 'end')}"
        for n in range(3)
    ]
    result_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
        (2, [0]),
    ]
    assert entry_counts == [3]


def find_similar_pairs(spark, pairs: list[tuple[list[int], list[int]]]) -> list[int]:
    """Return the indices of the hashed line pairs that are at least 80% similar."""
    rows = enumerate(line for pair in pairs for line in pair)
    lines_df = spark.createDataFrame(rows, "node long, hashes array<int>").coalesce(2)
    pairs_df = spark.range(len(pairs)).selectExpr(
        "2 * id AS one", "2 * id + 1 AS other"
    )
    return sorted(
        node // 2
        for node, _ in fuzzy_lines._verified(pairs_df, lines_df, 0.8).collect()
    )


def test_skips_edit_distance_for_single_insertion_or_word_frequency_mismatch(
    spark, monkeypatch
):
    fail_if_evaluated = F.raise_error(F.lit("An edit distance was computed")).cast(
        "boolean"
    )
    monkeypatch.setattr(fuzzy_lines, "_are_within", lambda *args: fail_if_evaluated)
    line = list(range(400))
    pairs = [
        (line, [*line[:9], *[-1] * num_inserted, *line[9:]])
        for num_inserted in (1, 100, 101)
    ]
    pairs.append(([1] * 900 + [2] * 100, [2] * 900 + [1] * 100))
    assert find_similar_pairs(spark, pairs) == [0, 1]


@pytest.mark.parametrize("count_uses_above", [0, 100])
def test_bounds_agree_with_edit_distance(spark, monkeypatch, count_uses_above):
    monkeypatch.setattr(fuzzy_lines, "COUNT_USES_ABOVE", count_uses_above)
    rng, pairs = random.Random(0), []
    for _ in range(2000):
        original = rng.choices(range(-1, 2), k=rng.randint(1, 30))
        edited = list(original)
        for _ in range(rng.randint(0, 10)):
            position = rng.randint(0, len(edited))
            edited[position : position + rng.randint(0, 2)] = rng.choices(
                range(-1, 3), k=rng.randint(0, 2)
            )
        pairs.append((original, edited or original))
    expected = [
        n
        for n, pair in enumerate(pairs)
        if 5 * edit_distance(*pair) <= max(map(len, pair))
    ]
    assert 500 < len(expected) < 1500
    assert find_similar_pairs(spark, pairs) == expected


def test_cleans_up_all_staged_data_except_removals(spark, staged_folders):
    line = random_text(20, "line")
    result_df = dedup_lines(
        make_documents_df(spark, [(1, line), (2, replace_random_words(line, 1, 0))])
    )
    assert len(staged_folders()) == 1
    assert collect_sorted_rows(result_df) == [(1, line, []), (2, "", [0])]


def test_word_encoding_collisions_do_not_cause_false_matches(spark):
    texts = [f"this was posted by {random_text(2, n)} just now" for n in range(1500)]
    assert (
        dedup_lines(make_documents_df(spark, enumerate(texts)))
        .filter("text = ''")
        .count()
        == 0
    )


def test_duplicate_groups_match_brute_force(spark):
    lines = []
    for group_id in range(6):
        original = random_text(20 + 15 * group_id, group_id)
        # A reversed line has the same fingerprint, so it shares buckets with the original without matching it.
        reversed_line = " ".join(reversed(original.split()))
        lines += [reversed_line] * (group_id % 2 * 3)
        lines += [
            replace_random_words(original, variant % 4, (group_id, variant))
            for variant in range(12)
        ]
        lines += [
            replace_random_words(reversed_line, 1, (group_id, -variant))
            for variant in range(1, 4)
        ]
    # Add one bucket with many components, followed by templated lines.
    lines += map(" ".join, islice(permutations("abcdefghij"), 0, 4000, 100))
    lines += [f"page {page}" for page in range(300)]
    texts = [lines[start::20] for start in range(20)]
    docs = make_documents_df(spark, enumerate(map("\n".join, texts)))
    expected = brute_force_dedup(texts)
    assert (
        12
        <= len(lines) - sum(len(removed) for *_, removed in expected)
        < len(set(lines)) - 20
    )
    assert collect_sorted_rows(dedup_lines(docs)) == expected


def test_bucket_split_preserves_similar_pairs_of_templated_lines(spark):
    rng = random.Random(0)
    values = [chr(0x1000 + value) for value in range(150)]
    templates = ["abc{}de{}f", "abc{}de{}fg", "abc{}", "abc{}{}"] * 75
    encoded_lines = sorted(
        {template.format(*rng.sample(values, 2)) for template in templates}
    )
    encoded_df = spark.createDataFrame(
        enumerate(encoded_lines), "node long, spelling string"
    ).coalesce(2)
    mixed_bucket_df = encoded_df.selectExpr(
        "0L AS bucket", "node", "node AS component", "0L AS crowd"
    )
    buckets = split_by_rare_words(mixed_bucket_df, encoded_df, 0.8).groupBy("bucket")
    members = buckets.agg(F.sort_array(F.collect_list("node"))).collect()
    candidate_pairs = {pair for _, nodes in members for pair in combinations(nodes, 2)}

    all_pairs = list(combinations(enumerate(encoded_lines), 2))
    similar_pairs = {
        (i, j)
        for (i, left), (j, right) in all_pairs
        if 5 * edit_distance(list(left), list(right)) <= max(len(left), len(right))
    }
    assert len(similar_pairs) > 50 and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(all_pairs) / 20


def test_bucket_split_counts_word_occurrences_and_preserves_similar_pairs(spark):
    rng = random.Random(0)
    alphabet = [chr(0x10000 + value) for value in range(12)]
    lines = [
        [x * rng.randint(1, 6) for x in sorted(rng.sample(alphabet, 4))]
        for _ in range(300)
    ]
    encoded_lines = sorted(set(map("".join, lines)))
    encoded_df = spark.createDataFrame(
        enumerate(encoded_lines), "node long, spelling string"
    ).coalesce(2)
    mixed_bucket_df = encoded_df.selectExpr(
        "0L AS bucket", "node", "node AS component", "-1L AS crowd"
    )
    buckets = split_by_rare_words(mixed_bucket_df, encoded_df, 0.8).groupBy("bucket")
    members = buckets.agg(F.sort_array(F.collect_list("node"))).collect()
    candidate_pairs = {pair for _, nodes in members for pair in combinations(nodes, 2)}

    all_pairs = list(combinations(enumerate(encoded_lines), 2))
    similar_pairs = {
        (i, j)
        for (i, left), (j, right) in all_pairs
        if 5 * edit_distance(list(left), list(right)) <= max(len(left), len(right))
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(all_pairs) / 2


def test_handles_edge_case_rows(spark, assert_built_in):
    long_line = random_text(150_000, "long")
    # Shifted too far for segments to align, but still within the edit distance threshold.
    shifted_line = " ".join(
        random_words(1, "shift") * 300 + random_words(2000, "shift")
    )
    cases = [
        (1, "All rights reserved.\n\n---\nÉté", "All rights reserved.\n\n---\nÉté", []),
        (2, "ALL  rights, reserved!\r\n\n---\nnew\nnew\néTÉ", "\n---\nnew", [0, 4, 5]),
        *[(3, "twice\nnew", "twice", [1])] * 2,
        (3, "same id", "same id", []),
        (4, None, None, []),
        (5, "", "", []),
        (6, long_line, long_line, []),
        (7, replace_random_words(long_line, 3, 0), "", [0]),
        (8, shifted_line, shifted_line, []),
        (9, random_text(2000, "shift"), "", [0]),
        (None, "twice\nmine", "mine", [0]),
        (None, None, None, []),
    ]
    result_df = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, [case[:2] for case in cases]))
    )
    expected = [(doc_id, text, removed) for doc_id, _, text, removed in cases]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "text", "removed_lines"), expected
    )
    assert_columns_preserved(result_df)
    assert_built_in(result_df)


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
