"""Tests that each corpus pipeline stage removes only the expected content."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_quality import make_labels_df, text
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.tokens import ID
from tillroll.session import stage

TRAINING_DOCS = [(doc_id, text(doc_id)) for doc_id in range(90)]


def random_sentence(word_count: int, seed) -> str:
    return random_text(word_count, seed).capitalize() + "."


def with_char_count(docs_df):
    return docs_df.withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_char_count(make_documents_df(spark, TRAINING_DOCS)),
        "labels": make_labels_df(
            spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in TRAINING_DOCS]
        ),
        "benchmark": make_documents_df(spark, [(1, random_text(12, "item"))]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_handles_edge_cases(spark, data_dir):
    footer = random_sentence(8, "footer")
    original = random_sentence(40, "original")
    body = random_sentence(20, "own")
    long_text = "\n".join(random_sentence(20, ("long", i)) for i in range(2000))
    clean_rows = [
        (1, f"{original}\n{footer}"),
        (2, body),
        (3, long_text),
        (None, random_sentence(20, "no id")),
    ]
    dropped_by_stage = {
        "quality_classifier": [(10, text(3)), (11, None), (12, "")],
        "line_dedup": [(13, footer.replace(" ", ", ", 1))],
        "minhash_near_dedup": [
            (14, f"{original[:139]}\n{original[140:]} {footer}"),
            (2, body),
        ],
        "benchmark_decontamination": [(15, random_sentence(25, "item"))],
    }
    expected = [
        *clean_rows,
        *[row for rows in dropped_by_stage.values() for row in rows],
    ]
    input_rows = [
        (doc_id, f"{doc_text}\n{footer}" if doc_id == 2 else doc_text)
        for doc_id, doc_text in expected
    ]
    docs_df = with_conflicting_columns(
        with_char_count(make_documents_df(spark, input_rows))
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, transform in filter_stages:
        previous_df = docs_df
        docs_df = stage(transform(spark, docs_df, data_dir))
        for row in dropped_by_stage[name]:
            expected.remove(row)
        assert_same_rows(
            collect_sorted_rows(docs_df, "doc_id"), [row[:1] for row in expected]
        )
        assert docs_df.dtypes == previous_df.dtypes
    remaining_rows = collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
    assert_same_rows(remaining_rows, [(*row, len(row[1])) for row in clean_rows])
    assert_columns_preserved(docs_df)

    packed_df = pack(spark, docs_df, data_dir)
    token_counts = {
        doc_id: len(reference_token_ids(doc_text)) + 1
        for doc_id, doc_text in clean_rows
    }
    assert (
        dict(collect_sorted_rows(packed_df.groupBy("doc_id").sum("length")))
        == token_counts
    )
    checksum = zlib.crc32(np.array([*reference_token_ids(body), 2], ID).tobytes())
    assert collect_sorted_rows(packed_df.filter("doc_id = 2"), "ids_crc32") == [
        (checksum,)
    ]


def test_pipeline_packs_only_high_quality_documents(spark, data_dir, out):
    corpus_pipeline.main(["--data", data_dir, "--output", out])
    packed_ids_df = spark.read.parquet(out).select("doc_id").distinct()
    assert collect_sorted_rows(packed_ids_df) == [
        (doc_id,) for doc_id, _ in TRAINING_DOCS if doc_id % 3
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, None)]])
def test_only_quality_stage_drops_null_or_empty_text(spark, data_dir, rows):
    docs_df = with_char_count(make_documents_df(spark, rows))
    counts = [
        transform(spark, docs_df, data_dir).count()
        for _, transform in corpus_pipeline.STAGES
    ]
    assert counts == [0] + [len(rows)] * 4


def test_lines_with_repeated_bigram_are_paired_at_most_once(
    spark, tmp_path, joined_pairs
):
    # Synthetic lines that end with the same bigram repeated 100 times.
    texts = [random_text(1 + 2 * n, n) + " to be" * 100 for n in range(40)]
    docs_df = make_documents_df(spark, enumerate(texts))
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (n,) for n in [0, *range(25, 40)]
    ]
    (pair_count,) = joined_pairs
    assert pair_count <= len(texts) * (len(texts) - 1) // 2
