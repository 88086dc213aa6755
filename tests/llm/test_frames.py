"""Test that the shared DataFrame helpers preserve the caller's columns and rows."""

from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df
from tests.support import collect_sorted_rows
from tillroll.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_on_document_key,
    select_keyed_texts,
    restore_columns,
    alias_passthrough_columns,
)
from tillroll.session import overridden


def test_restore_columns_replaces_existing_column_case_insensitively(spark):
    columns = ["Score", "TEXT", "carried_3", "a.`b`"]
    input_df = spark.range(1).select([F.lit(name).alias(name) for name in columns])
    scored_df = alias_passthrough_columns(input_df, "text").withColumn(
        "score", F.length("text")
    )
    restored_df = restore_columns(
        scored_df, input_df, score=F.col("score"), added=F.lit(True)
    )
    assert restored_df.columns == [*columns, "added"]
    assert list(restored_df.first()) == [4, *columns[1:], True]


def test_null_ids_and_texts_get_distinct_keys(spark):
    rows = [
        (doc_id, text) for doc_id in (None, 0, 2**63 - 1) for text in (None, "", "a")
    ]
    assert select_keyed_texts(make_documents_df(spark, rows)).select(
        DOCUMENT_KEY_COLUMNS
    ).distinct().count() == len(rows)


def test_join_spreads_hot_key_across_partitions(spark):
    constant_columns = F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias(
        "text"
    )
    docs = spark.range(0, 200_000, numPartitions=16).select(*constant_columns)
    lookup_df = select_keyed_texts(docs.limit(1)).select(
        *DOCUMENT_KEY_COLUMNS, F.lit(7).alias("finding")
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with overridden(spark, spark_conf):
        joined_df = join_on_document_key(docs, lookup_df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy("task").agg(F.count("finding"))
            )
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) <= 50_000
