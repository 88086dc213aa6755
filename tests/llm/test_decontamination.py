"""Test benchmark decontamination against a brute-force n-gram search."""

import random

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.decontamination import (
    MAX_BROADCAST_WINDOWS,
    decontaminate,
    drop_contaminated,
)

ITEM = random_text(11, "item")
LONG = random_text(100_000, "long")
EDGE_CASE_ITEMS = [
    (7, ITEM),
    (7, ITEM),
    (8, "Été_2"),
    (None, "no id"),
    (9, None),
    (10, ""),
    (11, "?!"),
]
EDGE_CASES = [
    *[(1, f"“ {ITEM.upper().replace(' ', ',\n')}. rest", "“ rest", 13, 11, [7])] * 2,
    (1, random_text(9, "item"), random_text(9, "item"), 9, 0, []),
    (2, "- ÉTé 2; été 2", "- été 2", 4, 2, [8]),
    (3, None, None, 0, 0, []),
    (4, "", "", 0, 0, []),
    (5, f"{LONG} {random_text(10, 'item')}", f"{LONG} ", 100_010, 10, [7]),
    (None, "has no id", "has ", 3, 2, []),
]


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_broadcast_windows", [MAX_BROADCAST_WINDOWS, 12])
def test_hits_match_brute_force_search(spark, max_broadcast_windows):
    rng = random.Random(0)
    items = [rng.choices("abcde", k=size) for size in (2, 3, 4, 6, 9, 12, 12)]
    texts = [rng.choices("abcde", k=rng.randrange(40)) for _ in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        hits = {
            (item_id, position)
            for item_id, item in enumerate(items)
            for ngram in (
                item[offset : offset + 4] for offset in range(max(len(item) - 3, 1))
            )
            for start in range(len(text))
            if text[start : start + len(ngram)] == ngram
            for position in range(start, start + len(ngram))
        }
        hit_positions = sorted({position for _, position in hits})
        clean_words = [
            word for position, word in enumerate(text) if position not in hit_positions
        ]
        expected.append(
            (
                doc_id,
                clean_words,
                len(text),
                len(hit_positions),
                hit_positions,
                sorted({item_id for item_id, _ in hits}),
            )
        )

    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    actual = [
        (
            doc_id,
            text.split(),
            *counts,
            [position for span in spans for position in range(*span.values())],
            item_ids,
        )
        for doc_id, text, *counts, spans, item_ids in collect_sorted_rows(
            decontaminate(docs, benchmark_df, 4, max_broadcast_windows)
        )
    ]
    assert actual == expected


def test_handles_edge_case_rows(spark, assert_built_in):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASES))
    benchmark_df = with_conflicting_columns(make_benchmark_df(spark, EDGE_CASE_ITEMS))
    result_df = decontaminate(docs, benchmark_df)
    actual = collect_sorted_rows(
        result_df, "doc_id", "text", "n_words", "n_hit", "item_ids"
    )
    assert_same_rows(actual, [(row[0], *row[2:]) for row in EDGE_CASES])
    assert_columns_preserved(result_df)
    assert_built_in(result_df)

    clean_df = drop_contaminated(docs, benchmark_df)
    assert_same_rows(
        collect_sorted_rows(clean_df, "doc_id", "text"),
        [row[:2] for row in EDGE_CASES if not row[4]],
    )
    assert clean_df.columns == docs.columns


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, EDGE_CASE_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASES), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASES)
