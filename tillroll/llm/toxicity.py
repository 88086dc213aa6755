"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text has one latent score, the sum of its term weights. The weights are shared across ordered
thresholds on that score: P(grade > k) = sigmoid(score - threshold k). Term features are binary
(present or absent), so a few insults are not diluted by a long surrounding text.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.fitting import minimise, sigmoid
from tillroll.llm.frames import (
    broadcast_object,
    sample_labelled_texts,
    restore_columns,
    alias_passthrough_columns,
)
from tillroll.llm.words import (
    lengths_to_bounds,
    iter_batch_slices,
    sorted_unique_by_segment,
    tokenize,
)
from tillroll.session import stage


@dataclass(frozen=True)
class Examples:
    """Labelled texts as a sparse COO matrix: text ``rows[i]`` contains ``terms[columns[i]]``."""

    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.grades))


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per sorted term hash and a threshold between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        rows, columns = _find_term_occurrences(_hash_terms(texts), self.terms)
        scores = np.bincount(rows, self.weights[columns], len(texts))
        return np.diff(
            sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1, axis=1
        )


def collect_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    max_examples: int = 100_000,
    max_terms: int = 50_000,
) -> Examples:
    """Sample up to ``max_examples`` labelled texts, with up to ``max_terms`` significant terms.

    ``labels`` has ``doc_id`` and an integer ``grade_col``, where 0 is non-toxic. Rows with a null
    id, grade or text are dropped. Texts are deduplicated by word set, keeping the highest grade.
    """
    terms = F.arrow_udf(_hash_terms, "array<long>")("text").alias("terms")
    sample = sample_labelled_texts(docs, labels, grade_col, max_examples).select(
        terms, "label"
    )
    by_term_set = sample.groupBy(F.xxhash64("terms").alias("draw"))
    sample = stage(
        by_term_set.agg(F.first("terms").alias("terms"), F.max("label").alias("label"))
    )
    vocabulary = _select_significant_terms(sample, max_terms)

    @F.arrow_udf("array<int>")
    def encode_terms(term_lists: pa.Array) -> pa.Array:
        rows, columns = _find_term_occurrences(term_lists, vocabulary)
        bounds = lengths_to_bounds(np.bincount(rows, minlength=len(term_lists)))
        return pa.ListArray.from_arrays(bounds, columns.astype(np.int32))

    encoded = stage(
        sample.select("draw", "label", encode_terms("terms").alias("columns"))
    )
    collected = encoded.orderBy("draw").limit(max_examples).toArrow()
    index_lists = collected["columns"].combine_chunks()
    rows = pc.list_parent_indices(index_lists).to_numpy()
    columns = index_lists.flatten().to_numpy()
    return Examples(vocabulary, rows, columns, collected["label"].to_numpy())


def derive_weak_grades(examples: Examples, levels: int = 3) -> Examples:
    """Derive weak severity grades from binary labels when no manual grades are available.

    Flagged texts are scored by a binary model and split into ``levels`` quantile buckets by
    that score.
    """
    is_flagged = examples.grades > 0
    binary_examples = replace(examples, grades=is_flagged.astype(np.int32))
    if not is_flagged.any():
        return binary_examples
    scores = binary_examples.scores(fit_severity_model(binary_examples).weights)
    cutpoints = np.quantile(scores[is_flagged], np.arange(1, levels) / levels)
    return replace(
        examples, grades=is_flagged * (1 + np.searchsorted(cutpoints, scores))
    )


def fit_severity_model(examples: Examples, ridge: float = 0.01) -> SeverityModel:
    """Fit by maximum likelihood with an L2 penalty of ``ridge`` times half the squared weights.

    The terms have passed a significance test, so the penalty only has to keep weights finite.
    If the examples have a single grade, the model always predicts it; if empty, it predicts 0.
    """
    grades, levels = np.unique(examples.grades, return_inverse=True)
    n_terms = len(examples.terms)
    if len(grades) < 2:
        return SeverityModel(
            examples.terms, np.zeros(n_terms), np.zeros(0), np.array([grades.sum()])
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_terms]
        thresholds = np.r_[-np.inf, params[n_terms:], np.inf]
        if (np.diff(thresholds) <= 0).any():
            return math.inf, params
        scores = examples.scores(weights)
        lower = thresholds[levels] - scores
        upper = thresholds[levels + 1] - scores
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * width
        width = -np.expm1(lower - upper)
        neg_log_likelihood = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)
        )
        grad_upper = 1 - 1 / width - sigmoid(-upper)
        grad_lower = sigmoid(lower) + 1 / width - 1
        grad_weights = np.bincount(
            examples.columns, -(grad_upper + grad_lower)[examples.rows], n_terms
        )
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        penalty = ridge * (weights @ weights) / 2
        return (
            neg_log_likelihood.sum() + penalty,
            np.r_[grad_weights + ridge * weights, grad_thresholds],
        )

    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    fitted = minimise(
        loss_and_gradient, np.r_[np.zeros(n_terms), np.log(cdf / (1 - cdf))]
    )
    return SeverityModel(examples.terms, fitted[:n_terms], fitted[n_terms:], grades)


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add a document-level ``expected_severity`` column without a shuffle.

    Also adds the median ``grade``, ``toxic_probability`` (P(grade > 0)) and ``toxic`` (whether
    that probability exceeds 0.5). Null and empty texts score like any text with no known terms.
    Rows are scored independently, so duplicates and null ids have no effect. Empty input is valid.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)

    @F.arrow_udf("expected double, grade int, probability double")
    def predict_severity(texts: pa.Array) -> pa.Array:
        grades = broadcast_model.value.grades
        probs = broadcast_model.value.probabilities(texts)
        median = grades[(np.cumsum(probs, axis=1) < 0.5).sum(axis=1)].astype(np.int32)
        fields = [probs @ grades, median, 1 - probs @ (grades <= 0)]
        return pa.StructArray.from_arrays(fields, ["expected", "grade", "probability"])

    return restore_columns(
        alias_passthrough_columns(docs, "text").withColumn(
            "severity", predict_severity("text")
        ),
        docs,
        expected_severity=F.col("severity.expected"),
        grade=F.col("severity.grade"),
        toxic_probability=F.col("severity.probability"),
        toxic=F.col("severity.probability") > 0.5,
    )


def _hash_terms(texts: pa.Array) -> pa.Array:
    """Return the hashes of each text's distinct normalised words."""
    term_sets = []
    for batch_slice in iter_batch_slices(texts):
        words = tokenize(texts[batch_slice])
        term_sets += sorted_unique_by_segment(
            words.hashes.view(np.int64), words.before(words.text_bounds)
        )
    return pa.array(term_sets, pa.list_(pa.int64()))


def _find_term_occurrences(
    term_lists: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each in-vocabulary term in ``term_lists``."""
    columns = pc.index_in(term_lists.flatten(), pa.array(vocabulary))
    rows = pc.list_parent_indices(term_lists).filter(columns.is_valid())
    return rows.to_numpy(), columns.drop_null().to_numpy()


def _select_significant_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms that are at least twice as frequent in toxic texts and pass a G-test.

    The significance threshold grows with the sample size, since more texts mean more terms to test.
    """
    is_toxic = F.col("label") > 0
    counts = F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    total_toxic, total_clean = sample.agg(*counts).first()
    if not total_toxic or not total_clean:
        return np.zeros(0, np.int64)
    n_texts = total_toxic + total_clean
    toxic = F.col("toxic")
    clean = F.col("clean")

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(
                observed > 0,
                observed * F.log(observed / (toxic + clean) / (total / n_texts)),
            ).otherwise(0)
            for observed, total in ((toxic, total_toxic), (clean, total_clean))
        )

    term_counts = (
        sample.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*counts)
    )
    candidates = term_counts.filter(
        toxic / total_toxic >= 2 * clean / total_clean
    ).withColumn(
        "evidence",
        log_likelihood_ratio(toxic, clean)
        + log_likelihood_ratio(total_toxic - toxic, total_clean - clean),
    )
    significant = candidates.filter(F.col("evidence") >= math.log(n_texts))
    top_terms = significant.orderBy(F.desc("evidence"), "term").limit(max_terms)
    return np.sort(top_terms.toArrow()["term"].to_numpy())
