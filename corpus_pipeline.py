"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.frames import restore_columns, alias_passthrough_columns
from tillroll.llm.fuzzy_lines import WORD, dedup_lines
from tillroll.llm.minhash import drop_near_duplicates
from tillroll.llm.packing import pack_pieces
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.queries import (
    build_checksummed_pieces,
    read_documents,
    train_quality_model,
    table,
)
from tillroll.session import build_session, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier scores below 0.5, including null and blank texts.

    Each row is scored only on its full text, so null ids and duplicate rows get no special handling.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars``, and drop documents that lost all their words.

    Texts that had no words to begin with are kept. Null ids sort last, and duplicate rows get the
    same result.
    """
    deduped_df = dedup_lines(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = F.size("removed_lines") == 0
    if "n_chars" in deduped_df.columns:
        text_length = F.length("text").cast(deduped_df.schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(text_length)
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return restore_columns(
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD)), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of exact or near duplicates.

    Null and blank texts with different ids are not considered duplicates.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and ids are ignored.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with their token ``ids`` and positions in 1,024-token sequences.

    Null text is treated as empty. ``assemble_sequences`` turns the result into one row per sequence.
    """
    packed_df = pack_pieces(build_checksummed_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
