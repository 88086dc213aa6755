"""Tests for the linear-chain CRF (against brute force) and quality scoring on held-out texts."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.crf import LinearChainCRF, negative_log_likelihood
from tillroll.llm.quality import drop_low_quality, fit_quality_model, score_quality

BOUNDS = np.array([0, 1, 1, 6, 9, 9])
LABELS = np.array([1, 0, 0, 1, 1, 0, 1, 1, 0])
FEATURES = np.random.default_rng(0).normal(size=(9, 2))
PARAMETERS = np.random.default_rng(1).normal(size=10)


def make_chain_model(parameters: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(parameters[:6].reshape(2, 3), parameters[6:].reshape(2, 2))


def make_line(seed, is_good: bool) -> str:
    """Generate a synthetic sentence if `is_good`, otherwise one of three low-quality variants."""
    rng = random.Random(str(seed))
    words = random_words(rng.randint(6, 30), seed)
    bad_lines = [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return " ".join(words).capitalize() + "." if is_good else rng.choice(bad_lines)


def text(doc_id: int) -> str:
    return "\n".join(
        make_line((doc_id, i), doc_id % 3 > 0) for i in range(1 + doc_id % 11)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "x"), (900, None), (901, ""), (1, text(1))]
    docs_df = make_documents_df(
        spark, [(doc_id, text(doc_id)) for doc_id in range(200)] + edge_cases
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]
    labels += [(None, 1), (1, None), (2, 1), (900, 0), (901, 0)]
    return fit_quality_model(
        with_conflicting_columns(docs_df), make_labels_df(spark, labels)
    )


def test_marginals_and_likelihood_match_brute_force():
    crf = make_chain_model(PARAMETERS)
    marginals = []
    log_likelihood = 0.0
    current_scores, prev_scores, next_scores = (FEATURES @ crf.weights).T
    for start, end in pairwise(BOUNDS):
        emissions = [
            current_scores[i]
            + (prev_scores[i - 1] if i > start else 0)
            + (next_scores[i + 1] if i + 1 < end else 0)
            for i in range(start, end)
        ]
        path_weights = {
            path: np.exp(
                np.dot(path, emissions)
                + sum(crf.transitions[pair] for pair in pairwise(path))
            )
            for path in product((0, 1), repeat=end - start)
        }
        total_weight = sum(path_weights.values())
        marginals += list(
            sum(np.array(path) * weight for path, weight in path_weights.items())
            / total_weight
        )
        log_likelihood += np.log(path_weights[tuple(LABELS[start:end])] / total_weight)
    assert crf.marginals(FEATURES, BOUNDS) == pytest.approx(marginals)
    assert negative_log_likelihood(crf, FEATURES, LABELS, BOUNDS)[0] == pytest.approx(
        -log_likelihood
    )


def test_gradient_matches_finite_differences():
    def evaluate(parameters):
        return negative_log_likelihood(
            make_chain_model(parameters), FEATURES, LABELS, BOUNDS
        )

    numerical_gradient = [
        (evaluate(PARAMETERS + h)[0] - evaluate(PARAMETERS - h)[0]) / 2e-6
        for h in np.eye(10) * 1e-6
    ]
    assert evaluate(PARAMETERS)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_drops_low_quality_held_out_documents(spark, model):
    doc_ids = range(1000, 1100)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(doc_id, text(doc_id)) for doc_id in doc_ids])
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in doc_ids if doc_id % 3
    ]
    assert filtered_df.columns == docs_df.columns


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [make_line(i, i != 2) for i in range(5)]
    [row] = score_quality(
        make_documents_df(spark, [(1, "\n\n".join(lines))]), model
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [True, True, False, True, True]
    lengths = [len(line) + 1 for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_score_quality_handles_edge_cases(spark, model):
    mostly_bad_text = "\n".join(make_line(i, i < 3000) for i in range(12_000))
    cases = [
        *[(1, text(1), True)] * 2,
        (2, None, False),
        (3, "", False),
        (4, " \n\t\n", False),
        (5, mostly_bad_text, False),
        (None, text(10) + "\n💶", True),
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, cases, partitions=7)), model
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "text", "score")
    assert_same_rows([(*row[:2], row[2] >= 0.5) for row in actual], cases)
    assert {score for doc_id, _, score in actual if doc_id in (2, 3, 4)} == {0.0}
    assert_columns_preserved(scored_df)


def test_empty_training_set_yields_neutral_score(spark):
    untrained_model = fit_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, [(1, text(5))]), untrained_model),
        "score",
    ) == [(0.5,)]
    assert score_quality(make_documents_df(spark, []), untrained_model).collect() == []
