"""Predefined corpus queries that take ``(spark, data_dir)`` and process whole tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import toxicity
from tillroll.llm.crf import LinearChainCRF
from tillroll.llm.decontamination import decontaminate
from tillroll.llm.embedding_dedup import dedup_embeddings
from tillroll.llm.fuzzy_lines import dedup_lines
from tillroll.llm.minhash import find_near_duplicates
from tillroll.llm.packing import tokenise_and_split, pack_pieces
from tillroll.llm.quality import fit_quality_model, score_quality
from tillroll.llm.repeated_text import remove_repeats
from tillroll.llm.sharding import write_shards
from tillroll.session import create_scratch_folder
from tillroll.sources.folders import Folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 64
ROW_GROUP_BYTES = 128 * 2**20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    A single small file is repartitioned across all cores, as Spark cannot split a Parquet row group.
    """
    docs = table(spark, data_dir, "documents")
    file_name = "documents.parquet"
    is_file = Folder(spark, f"{data_dir}/{file_name}").is_file()
    if (
        is_file
        and sum(Folder(spark, data_dir).sizes(file_name).values()) < ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def get_tokenizer_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER))


def is_held_out() -> Column:
    """Flag the third of the ids whose labels are held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~is_held_out())


def train_quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    return fit_quality_model(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    return tokenise_and_split(docs, get_tokenizer_path(), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    cleaned = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("n_removed", F.size("removed_lines"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count, component and ``kept`` flag at cosine similarity 0.9."""
    components = dedup_embeddings(table(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity (0 to 3), training on binary toxicity labels."""
    docs = read_documents(spark, data_dir)
    examples = toxicity.collect_examples(
        docs, read_training_labels(spark, data_dir), "toxic"
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_severity_model(toxicity.derive_weak_grades(examples))
    )
    return scored.select(
        "doc_id",
        "expected_severity",
        "grade",
        "toxic_probability",
        "toxic",
        is_held_out(),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines and long passages, and report the removed spans."""
    return remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.75 Jaccard similarity of five-word shingles and flag those to keep."""
    return find_near_duplicates(read_documents(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into 1,024-token sequences and return their placements."""
    return pack_pieces(
        build_checksummed_pieces(read_documents(spark, data_dir)).drop("ids")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1) and predicted label."""
    scored = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(), "score", predicted)


def corpus_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read them back with their slot and shard."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    return write_shards(read_documents(spark, data_dir), path, range(SHARDS))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    overlaps = decontaminate(
        read_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

BENCHMARK_DECONTAMINATION_SQL = rf"""
WITH worded AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
        coalesce(regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), known AS (
    SELECT id AS item_id, words[start:start + 9] AS gram
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
          FROM worded WHERE is_item AND len(words) > 0)
), windows AS (
    SELECT row_no, start, words[start:start + width - 1] AS gram
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start
          FROM worded, (SELECT DISTINCT len(gram) AS width FROM known) WHERE NOT is_item)
), hits AS (
    SELECT row_no, count(DISTINCT position) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + len(gram))) AS position
          FROM windows JOIN known USING (gram))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""

MINHASH_NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS start
          FROM worded WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, reached FROM reach JOIN links ON one = doc_id
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
