"""Small test corpora and brute-force reference helpers. All text is synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"doc_rank doc_hash salt node component bucket digest count words start size lot".split(),
    *"draw rank removed spans severity quality instant entry copies links carried_0".split(),
    "a.b",
]


def random_words(num_words: int, seed: Hashable) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)]


def random_text(num_words: int, seed: Hashable) -> str:
    return " ".join(random_words(num_words, seed))


def replace_random_words(text: str, num_edits: int, seed: Hashable) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new random words."""
    words = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(words)), num_edits)
    for position, word in zip(positions, random_words(num_edits, ("edit", seed))):
        words[position] = word
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_columns_preserved(result_df: DataFrame) -> None:
    passthrough_rows = (
        result_df.select([f"`{name}`" for name in CONFLICTING_COLUMNS])
        .distinct()
        .collect()
    )
    assert [list(row) for row in passthrough_rows] == [CONFLICTING_COLUMNS]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
