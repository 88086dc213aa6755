"""Tests for the predefined corpus queries on a realistic corpus."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql
from tillroll.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.minhash_near_dedup, queries.MINHASH_NEAR_DEDUP_SQL),
        (queries.benchmark_decontamination, queries.BENCHMARK_DECONTAMINATION_SQL),
    ],
    ids=["minhash_near_dedup", "benchmark_decontamination"],
)
def test_query_matches_reference_sql(spark, shop_dir, query, statement):
    assert_matches_sql(query(spark, shop_dir), statement, shop_dir)


@pytest.mark.parametrize(
    ("query", "prediction", "label", "recall_by_label"),
    [
        (queries.quality_classifier, "predicted", "quality", {0: 0.95, 1: 0.99}),
        (queries.toxicity_severity, "toxic", "toxic", {0: 0.99, 1: 0.85}),
    ],
)
def test_classifiers_meet_minimum_recall_on_held_out_documents(
    spark, large_shop_dir, query, prediction, label, recall_by_label
):
    labels_df = queries.table(spark, large_shop_dir, "labels")
    ground_truth_df = labels_df.select("doc_id", F.col(label).alias("truth"))
    held_out_df = (
        query(spark, large_shop_dir).filter("held_out").join(ground_truth_df, "doc_id")
    )
    is_correct = F.col(prediction).cast("int") == F.col("truth")
    recall = dict(
        held_out_df.groupBy("truth").agg(F.avg(is_correct.cast("int"))).collect()
    )
    assert all(
        recall[true_label] >= min_recall
        for true_label, min_recall in recall_by_label.items()
    ), recall
