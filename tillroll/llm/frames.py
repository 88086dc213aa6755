"""DataFrame helpers for building document keys and preserving passthrough columns."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.skew import MAX_SALTED_KEYS, is_busy, salted_join

# Documents are keyed by both id and text, so ids may be null or duplicated. Sorting by these
# two columns orders documents by id (nulls last), then by a hash of the text.
DOCUMENT_KEY_COLUMNS = ["doc_rank", "doc_hash"]
NULL_ID_RANK = 2**63 - 1


def document_key() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK)).alias("doc_rank"),
        F.xxhash64("text", F.isnull("text"), F.isnull("doc_id")).alias("doc_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key(), "text")


def alias_passthrough_columns(df: DataFrame, *inputs: str) -> DataFrame:
    """Alias all columns except ``inputs`` to avoid name collisions with intermediate columns."""
    names = [name.lower() for name in df.columns]
    return df.toDF(
        *[name if name in inputs else f"carried_{i}" for i, name in enumerate(names)]
    )


def restore_columns(
    aliased: DataFrame, original: DataFrame, /, **outputs: Column
) -> DataFrame:
    """Restore the original columns and names, replacing or appending the ``outputs`` columns."""
    columns, aliased_names = [], set(aliased.columns)
    for i, name in enumerate(original.columns):
        passthrough = F.col(
            f"carried_{i}" if f"carried_{i}" in aliased_names else name.lower()
        )
        columns.append(outputs.pop(name.lower(), passthrough).alias(name))
    return aliased.select(
        *columns, *[column.alias(name) for name, column in outputs.items()]
    )


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Alias the passthrough columns of ``docs`` and join to ``results`` on the document key.

    ``results`` must have at most one row per key.
    """
    keyed = alias_passthrough_columns(docs, "doc_id", "text").select(
        "*", *document_key()
    )
    is_hot_key = is_busy(keyed, ["doc_rank"], max_keys=MAX_SALTED_KEYS)
    return salted_join(keyed, results, DOCUMENT_KEY_COLUMNS, how, is_hot_key)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_ids`` ids, sampled uniformly by id hash.

    Null ids, labels and texts are dropped. An id with multiple labels gets the maximum.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids)
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sample), "doc_id")
        .drop("doc_id")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, which plain pickling only references."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
