"""Tests that rare n-gram selection skips n-grams that cannot produce a candidate line pair."""

from pyspark.sql import DataFrame

from tests.support import collect_sorted_rows
from tillroll.llm import rare_grams


def find_all_shared_grams(spark, lines: list[list[int]]) -> DataFrame:
    rows = [(node, hashes, len(hashes), 1) for node, hashes in enumerate(lines)]
    lines_df = spark.createDataFrame(
        rows, "node long, hashes array<int>, length int, copies long"
    )
    return rare_grams.rarest_grams(lines_df.coalesce(2), 3, lambda length: length + 1)


def test_ngrams_repeated_only_within_one_line_create_no_bucket(spark):
    grams_df = find_all_shared_grams(
        spark, [[1] * 20, [2] * 20, [3, 2, 2, 2, 4], [5, 6] * 10]
    )
    assert collect_sorted_rows(grams_df, "node", "reach") == [(1, 18), (2, 1)]


def test_ranking_uses_single_pass_when_few_ngrams_are_shared(
    spark, monkeypatch, staged_folders
):
    monkeypatch.setattr(rare_grams, "BUNDLE_GRAMS", 64)
    lines = [
        [7919 * word for word in range(start, start + 20)]
        for start in range(1, 400, 20)
    ]
    grams_df = find_all_shared_grams(spark, [*lines, [-1, *lines[0][1:-1], -2]])
    assert collect_sorted_rows(grams_df.groupBy("node").count()) == [(0, 16), (20, 16)]
    assert len(staged_folders()) == rare_grams.SHARES + 1
