"""Tests for ordinal toxicity grading on held-out texts. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.fitting import sigmoid
from tillroll.llm.toxicity import (
    Examples,
    fit_severity_model,
    collect_examples,
    derive_weak_grades,
    score_toxicity,
)

HARMLESS_WORDS = random_words(300, "harmless")
INSULTS_BY_GRADE = [[], ["dolt", "oaf"], ["toad", "worm"], ["fiend", "ghoul"]]


def make_graded_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    insults = INSULTS_BY_GRADE[doc_id % 4]
    return " ".join(
        rng.choices(HARMLESS_WORDS, k=30) + rng.sample(insults, len(insults) // 2)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def generate_examples(weights: np.ndarray, thresholds: np.ndarray) -> Examples:
    rng = np.random.default_rng(0)
    features = rng.random((30_000, len(weights))) < 0.4
    exceedance_probs = sigmoid((features @ weights)[:, None] - thresholds)
    grades = (rng.random((len(features), 1)) < exceedance_probs).sum(axis=1)
    return Examples(np.arange(len(weights)), *np.nonzero(features), grades)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "dolt"), (900, None), (901, ""), (0, make_graded_text(0))]
    docs_df = make_documents_df(
        spark,
        [(doc_id, make_graded_text(doc_id)) for doc_id in range(400)] + edge_cases,
    )
    labels = [(doc_id, doc_id % 4) for doc_id in range(400)]
    labels += [(None, 3), (1, None), (2, 2), (900, 3), (901, 0), (999, 1)]
    return fit_severity_model(
        collect_examples(
            with_conflicting_columns(docs_df), make_labels_df(spark, labels)
        )
    )


def test_fit_recovers_known_weights_and_thresholds():
    weights = np.array([2.0, 0.5, -1.0])
    thresholds = np.array([0.0, 1.0, 2.5])
    fitted_model = fit_severity_model(generate_examples(weights, thresholds))
    assert fitted_model.weights == pytest.approx(weights, abs=0.08)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_weak_grades_from_binary_labels_increase_with_score():
    weights = np.array([3.0, 2.0, 1.5, 0.3])
    binary_examples = generate_examples(weights, np.array([3.0]))
    grades = derive_weak_grades(binary_examples).grades
    scores = binary_examples.scores(weights)
    assert np.array_equal(grades > 0, binary_examples.grades > 0)
    assert all(np.diff([scores[grades == grade].mean() for grade in range(4)]) > 0)


def test_predicts_correct_grades_for_held_out_documents(spark, model):
    docs_df = make_documents_df(
        spark, [(doc_id, make_graded_text(doc_id)) for doc_id in range(1000, 1100)]
    )
    actual = collect_sorted_rows(
        score_toxicity(docs_df, model), "doc_id", "grade", "toxic", "expected_severity"
    )
    for doc_id, grade, toxic, expected_severity in actual:
        assert (grade, toxic) == (doc_id % 4, doc_id % 4 > 0)
        assert expected_severity == pytest.approx(grade, abs=0.3)


def test_score_toxicity_handles_edge_cases(spark, model):
    cases = [
        *[(1, "“FIEND!”", 3)] * 2,
        (2, None, 0),
        (3, "", 0),
        (4, random_text(200_000, "long") + " toad", 2),
        (5, random_text(200_000, "long"), 0),
        (None, "oaf", 1),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, cases)), model
    )
    assert_same_rows(collect_sorted_rows(scored_df, "doc_id", "text", "grade"), cases)
    assert_columns_preserved(scored_df)


def test_collect_examples_respects_max_examples(spark):
    docs_df = make_documents_df(
        spark, [(doc_id % 20, make_graded_text(doc_id)) for doc_id in range(200)]
    )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 4) for doc_id in range(20)])
    assert len(collect_examples(docs_df, labels_df, max_examples=10).grades) == 10


def test_empty_training_set_yields_non_toxic_prediction(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_severity_model(
        derive_weak_grades(collect_examples(empty_df, make_labels_df(spark, [])))
    )
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, "fiend")]), untrained_model
    )
    assert collect_sorted_rows(scored_df, "expected_severity", "toxic") == [
        (0.0, False)
    ]
    assert score_toxicity(empty_df, untrained_model).collect() == []
