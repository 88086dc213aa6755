"""Tests for shard lookup table balance and stability, and shard write/read round trips."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_execution import get_query_plan, get_plan_operators
from tillroll.llm.sharding import SLOTS, assign_shards, build_lookup_table, write_shards


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(50))
    assert set(Counter(lookup_table).values()) == {SLOTS // 50, SLOTS // 50 + 1}
    assert build_lookup_table(range(49, -1, -1)) == lookup_table


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(range(1, 50))
    assert sum(old not in (0, new) for old, new in zip(before, after)) < 0.01 * SLOTS


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_duplicate_texts_are_sharded_evenly_without_shuffle(spark):
    docs_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    sharded_df = assign_shards(docs_df, range(4))
    lookup_table = build_lookup_table(range(4))
    assignments = collect_sorted_rows(sharded_df, "slot", "shard")
    assert all(lookup_table[slot] == shard for slot, shard in assignments)
    shard_sizes = Counter(shard for _, shard in assignments)
    assert list(shard_sizes.values()) == pytest.approx([10_000] * 4, rel=0.04)
    assert "Exchange" not in get_plan_operators(get_query_plan(sharded_df))


def test_write_shards_round_trips_edge_cases(spark, out):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, ""),
        (4, random_text(100_000, 0)),
        (None, None),
    ]
    rows += [(None, random_text(3, seed)) for seed in range(40)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "shard", F.lit("replaced")
    )
    stored_df = write_shards(docs_df, out, [5, 7, 9], slots=307)
    assert_same_rows(collect_sorted_rows(stored_df, "doc_id", "text"), rows)
    assert_columns_preserved(stored_df)
    assert {path.name for path in Path(out).glob("shard=*")} == {
        "shard=5",
        "shard=7",
        "shard=9",
    }
    shard_counts_df = stored_df.groupBy("doc_id").agg(F.count_distinct("shard"))
    assert dict(collect_sorted_rows(shard_counts_df)) == {
        None: 3,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }


def test_empty_input(spark, out):
    assert write_shards(make_documents_df(spark, []), out, range(3)).collect() == []
