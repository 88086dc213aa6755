"""Tests for line, paragraph and passage deduplication."""

import random
import re

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.repeated_text import remove_repeats


def remove_spans(text: str, spans: list[dict]) -> str:
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


@pytest.mark.parametrize(
    ("unit", "terminator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_keeps_first_occurrence_of_each_line_or_paragraph(spark, unit, terminator):
    rng = random.Random(0)
    unique_units = [f"{random_text(rng.randint(2, 8), n)} é𝔘 {n}" for n in range(40)]
    if unit == "paragraph":
        unique_units = [unit_text.replace(" ", "\n", 1) for unit_text in unique_units]
    formatters = [
        str,
        str.upper,
        lambda unit_text: f"  {unit_text.replace(' ', ',  ')}!",
    ]
    texts, expected, seen = [], [], set()
    for doc_id in range(50):
        sampled_units = rng.choices(unique_units, k=rng.randint(1, 6))
        formatted_units = [
            rng.choice(formatters)(unit_text) + terminator
            for unit_text in sampled_units
        ]
        formatted_units[-1] = formatted_units[-1].removesuffix(terminator)
        expected_text = ""
        for canonical, formatted in zip(sampled_units, formatted_units):
            expected_text += formatted if canonical not in seen else ""
            seen.add(canonical)
        texts.append("".join(formatted_units))
        expected.append((doc_id, expected_text))
    actual = collect_sorted_rows(
        remove_repeats(
            make_documents_df(spark, enumerate(texts)), unit, passage_words=None
        )
    )
    assert [row[:2] for row in actual] == expected
    for doc_id, text, spans, chars_removed, *_ in actual:
        assert (remove_spans(texts[doc_id], spans), chars_removed) == (
            text,
            len(texts[doc_id]) - len(text),
        )


def test_removes_short_duplicate_lines_unless_below_min_words(spark):
    text = "All rights reserved.\n\n---\nMenu\n"
    docs_df = make_documents_df(spark, [(1, f"{text}one"), (2, f"{text}two")])
    actual = collect_sorted_rows(remove_repeats(docs_df), "doc_id", "text")
    assert actual == [(1, f"{text}one"), (2, "\n---\ntwo")]
    assert collect_sorted_rows(
        remove_repeats(docs_df, min_words=5), "doc_id", "text"
    ) == collect_sorted_rows(docs_df)


def test_detects_long_duplicate_passages_within_and_across_lines(spark):
    passages = [random_text(50 if n < 20 else 39, ("passage", n)) for n in range(30)]
    duplicates = [
        re.sub(r"((?:\w+ ){3}\w+) ", r"\1\n", passage).upper() for passage in passages
    ]
    texts = [
        f"é {random_text(n, ('before', n))} {passage} {random_text(9, ('after', n))}"
        for n, passage in enumerate(passages + duplicates)
    ]
    actual = (
        remove_repeats(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, original, passage in zip(actual, texts, passages + duplicates):
        is_long = row.doc_id % 30 < 20
        is_duplicate = row.doc_id >= 30
        assert (row.has_repeated_passage, row.passages_removed) == (
            is_long,
            is_long and is_duplicate,
        )
        assert row.text == remove_spans(original, row.removed_spans)
        removed_text = "".join(
            original[span.start : span.end] for span in row.removed_spans
        )
        assert removed_text in passage
        assert (
            len(removed_text.split()) >= 40
            if is_long and is_duplicate
            else not removed_text
        )


def test_remove_repeats_handles_edge_cases(spark):
    line = random_text(5, "line")
    other_line = random_text(5, "other")
    long_text = random_text(200_000, "long")
    cases = [
        *[(1, f"{line}\n{line}\nend", f"{line}\nend")] * 2,
        (1, other_line, other_line),
        (2, None, None),
        (3, "", ""),
        (4, long_text, long_text),
        (5, f"\ufeff💶\n{long_text}\n\ufeffend", "\ufeff💶\n\ufeffend"),
        (None, f"{other_line}\r\nmine", "mine"),
    ]
    deduped_df = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, cases))
    )
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "text"), [case[::2] for case in cases]
    )
    assert_columns_preserved(deduped_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeats(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )
