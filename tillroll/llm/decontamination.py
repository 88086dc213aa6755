"""Finding and removing benchmark text in training documents, in built-in functions.

The hashes of the benchmark's word windows are broadcast and every window of every document is
looked up in them, so only hits leave the scan. Each hit is then verified on its words.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    bind,
    join_on_document_key,
    select_keyed_texts,
    restore_columns,
)
from tillroll.operators.skew import salted_join
from tillroll.session import stage

# Words are separated by every ASCII character that is no letter or digit.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
SEPARATOR_PATTERN = r"[^\p{Alnum}\P{ASCII}]*"
ALPHABET = "abcdefghijklmnopqrstuvwxyz"

WINDOW_WORDS = 10
MAX_BROADCAST_WINDOWS = 8_000_000


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Remove from ``text`` each word that lies in an occurrence of a benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of
    an item, or a whole shorter item; A to Z count as lower case. A removed word takes the
    separators after it along. Adds ``n_words``, ``n_hit``, ``hit_spans`` (word positions from 0,
    ``end`` exclusive) and the sorted ``item_ids`` that occur. A benchmark with more than
    ``max_broadcast_windows`` takes one scan of the documents per share of that size.

    Null and empty texts have no words, on either side, and stay as they are. An item with a null
    id causes hits but is not listed. Repeated items count once; repeated documents and those with
    null ids each get their own row. Texts of any length are scanned whole. An empty benchmark
    hits nothing, and no documents give no rows.
    """
    findings = _find_contamination(docs, benchmark, window_words, max_broadcast_windows)
    text, spans = F.col("text"), F.col("hit_spans")

    def or_empty(name: str) -> Column:
        return F.coalesce(name, F.array().cast(findings.schema[name].dataType))

    return restore_columns(
        join_on_document_key(docs, findings),
        docs,
        text=F.when(spans.isNull(), text).otherwise(_remove_word_spans(text, spans)),
        n_words=F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        ),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        hit_spans=or_empty("hit_spans"),
        item_ids=or_empty("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """The rows in which ``decontaminate`` would hit no word, unchanged."""
    findings = _find_contamination(docs, benchmark, window_words, max_broadcast_windows)
    return restore_columns(
        join_on_document_key(docs, findings.select(DOCUMENT_KEY_COLUMNS), "anti"), docs
    )


def _extract_words(text: Column) -> Column:
    """``lower`` is far faster than ``translate``, but would also fold letters beyond ASCII."""
    folded = F.translate(text, ALPHABET.upper(), ALPHABET)
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        folded
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _explode_windows(texts: DataFrame, widths: Column) -> DataFrame:
    """One row per window, given by its ``start`` and ``width`` in the text's ``words``."""
    words = texts.withColumn(
        "words", F.explode(F.array(_extract_words(F.col("text"))))
    ).drop("text")
    sized = words.withColumn("width", F.explode(widths))
    fitting = sized.filter(F.col("width").between(1, F.size("words")))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    return fitting.withColumn("start", F.explode(starts))


def _slice_window() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("width"))


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_windows: int
) -> DataFrame:
    """``n_hit``, ``hit_spans`` and ``item_ids`` of each document with a hit."""
    width = F.least(F.size("words"), F.lit(window_words))
    items = _explode_windows(benchmark.select("item_id", "text"), F.array(width))
    known = stage(
        items.groupBy(_slice_window().alias("gram")).agg(
            F.collect_set("item_id").alias("ids")
        )
    )
    count, widths = known.agg(F.count("*"), F.collect_set(F.size("gram"))).first()

    windows = _explode_windows(
        select_keyed_texts(docs), F.lit(sorted(widths)).cast("array<int>")
    )
    hashes = known.select(F.xxhash64("gram").alias("hash"))
    shares = max(1, math.ceil(count / max_broadcast_windows))

    def suspects(share: int) -> DataFrame:
        hash_set = F.broadcast(hashes.filter(F.pmod("hash", F.lit(shares)) == share))
        found = windows.join(
            hash_set, F.xxhash64(_slice_window()) == F.col("hash"), "semi"
        )
        return stage(
            found.select(*DOCUMENT_KEY_COLUMNS, "start", _slice_window().alias("gram"))
        )

    hits = salted_join(
        reduce(DataFrame.union, map(suspects, range(shares))), known, ["gram"]
    )
    positions = F.sequence("start", F.col("start") + F.size("gram") - 1)
    by_document = hits.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        _sorted_array_union(F.collect_set(positions)).alias("hit"),
        _sorted_array_union(F.collect_set("ids")).alias("item_ids"),
    )
    spans = _positions_to_spans(F.col("hit")).alias("hit_spans")
    return stage(
        by_document.select(
            *DOCUMENT_KEY_COLUMNS, F.size("hit").alias("n_hit"), spans, "item_ids"
        )
    )


def _sorted_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _positions_to_spans(positions: Column) -> Column:
    """Sorted positions as spans of consecutive ones."""
    following = F.transform(positions, lambda position: position + 1)
    return F.zip_with(
        F.array_except(positions, following),
        F.array_except(following, positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def rest(words: Column) -> Column:
        hit = F.flatten(
            F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
        )
        kept = F.array_except(F.sequence(F.lit(0), F.size(words) - 1), hit)
        return F.concat_ws("", F.transform(kept, lambda position: words[position]))

    words_with_separators = F.regexp_extract_all(
        text, F.lit(WORD_PATTERN + SEPARATOR_PATTERN), 0
    )
    leading = F.regexp_extract(text, f"^{SEPARATOR_PATTERN}", 0)
    return F.concat(leading, bind(words_with_separators, rest))
