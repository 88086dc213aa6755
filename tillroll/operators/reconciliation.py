"""Audits by transaction id: duplicates within the extracts, and extract-to-stream reconciliation.

Both group by id and content first, so the rows of a hot id are spread across all tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import amount_or_null
from tillroll.operators.messages import decode_messages
from tillroll.operators.versions import ID, filter_with_id
from tillroll.schema import FIELDS


def duplicate_id_audit(transactions: DataFrame) -> DataFrame:
    """Return duplicate ids, marked REPEAT if all their rows match and CONFLICT otherwise."""
    versions = (
        filter_with_id(transactions)
        .groupBy(*FIELDS)
        .agg(
            F.count("*").alias("rows"),
            F.min("ds").alias("first"),
            F.max("ds").alias("last"),
        )
    )
    id_summary = versions.groupBy(ID).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("version_count"),
        F.when(F.count("*") == 1, "REPEAT").otherwise("CONFLICT").alias("finding"),
        F.min("first").alias("first_ds"),
        F.max("last").alias("last_ds"),
    )
    return id_summary.filter(F.col("row_count") > 1)


def reconcile(extracts: DataFrame, landed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ids missing from the extracts or the stream, or whose content differs between them.

    The stream side is the landed rows plus the messages still on the topic. The sides match if they
    have the same set of (user, amount, method, status) tuples, ignoring duplicates.
    """
    sources = {
        "extract_rows": extracts,
        "landed_rows": landed,
        "topic_rows": decode_messages(messages),
    }
    compare_columns = [ID, "user_id", "montant", "methode_paiement", "statut"]
    tagged = [
        filter_with_id(df)
        .withColumn("montant", amount_or_null())
        .select(*compare_columns, F.lit(name).alias("source"))
        for name, df in sources.items()
    ]
    versions = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*compare_columns)
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in sources])
    )
    in_extract = F.col("extract_rows") > 0
    in_stream = F.col("landed_rows") + F.col("topic_rows") > 0
    id_summary = versions.groupBy(ID).agg(
        F.bool_and(in_extract & in_stream).alias("agrees"),
        *[F.sum(name).alias(name) for name in sources],
    )
    finding = (
        F.when(~in_stream, "ONLY_EXTRACT")
        .when(~in_extract, "ONLY_STREAM")
        .otherwise("DIFFERENT")
    )
    return id_summary.filter(~F.col("agrees")).select(
        ID, finding.alias("finding"), *sources
    )
