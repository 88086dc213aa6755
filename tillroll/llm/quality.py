"""Score document quality with a conditional random field (CRF) that labels lines good or bad."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.crf import LinearChainCRF, fit_crf
from tillroll.llm.frames import (
    sample_labelled_texts,
    restore_columns,
    alias_passthrough_columns,
)
from tillroll.llm.line_features import (
    NUM_FEATURES,
    build_char_class_table,
    extract_line_features,
)
from tillroll.llm.words import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    iter_batch_slices,
)

RUN_LINES = 8
RUNS_PER_CHAIN = 4

# A short line's features take far more memory than its text, so use smaller batch slices.
SLICE_BYTES = 2**18


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 10_000,
) -> LinearChainCRF:
    """Fit a CRF on up to ``max_examples`` runs of consecutive lines, each up to eight lines long.

    Runs are sampled from up to ``max_examples`` labelled ids. ``labels`` has ``doc_id`` and a
    ``label`` column (1 for good, 0 for bad). Lines inherit their document's label. Training on
    whole documents would teach the model that labels never change, so runs from different documents
    are concatenated into training sequences. Null ids, labels and texts are dropped, and runs are
    deduplicated. With no training examples, the model scores every line 0.5.
    """
    char_classes = build_char_class_table()

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_batch_slices(batch["text"], SLICE_BYTES)
            ):
                lines = extract_line_features(rows["text"], char_classes)
                doc_indices = bounds_to_segment_ids(lines.bounds)
                line_no = np.arange(len(doc_indices)) - lines.bounds[doc_indices]
                starts = np.flatnonzero(line_no % RUN_LINES == 0)
                runs = [run.tobytes() for run in np.split(lines.features, starts)[1:]]
                columns = [
                    pa.array(runs, pa.binary()),
                    rows["label"].take(doc_indices[starts]),
                ]
                yield pa.record_batch(columns, ["run", "label"])

    sample = sample_labelled_texts(docs, labels, label, max_examples)
    runs = sample.mapInArrow(extract_runs, "run binary, label int").distinct()
    examples = runs.orderBy(F.xxhash64("run", "label")).limit(max_examples).toArrow()
    features = np.frombuffer(b"".join(examples["run"].to_pylist()), np.float32).reshape(
        -1, NUM_FEATURES
    )
    run_lengths = pc.binary_length(examples["run"]).to_numpy() // (
        NUM_FEATURES * features.itemsize
    )
    is_good = np.repeat(examples["label"].to_numpy() > 0, run_lengths).astype(np.int64)
    chain_bounds = np.r_[
        lengths_to_bounds(run_lengths)[:-1:RUNS_PER_CHAIN], len(features)
    ]
    return fit_crf(features, is_good, chain_bounds)


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``line_scores`` and their length-weighted mean, ``score``, without a shuffle.

    A line's score is its probability of being good, given the whole text. Blank lines are skipped.
    A null, empty or blank text has no line scores and scores 0. Rows are scored independently, so
    duplicates and null ids have no effect. Empty input returns an empty DataFrame.
    """
    char_classes = build_char_class_table()

    def score_slice(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts, char_classes)
        line_scores = model.marginals(lines.features, lines.bounds)
        doc_indices = bounds_to_segment_ids(lines.bounds)
        doc_lengths = np.maximum(np.bincount(doc_indices, lines.lengths, len(texts)), 1)
        doc_scores = (
            np.bincount(doc_indices, line_scores * lines.lengths, len(texts))
            / doc_lengths
        )
        fields = [
            pa.array(doc_scores),
            pa.ListArray.from_arrays(lines.bounds, line_scores),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "lines"])

    @F.arrow_udf("score double, lines array<double>")
    def quality_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_slice(texts[row_slice])
                for row_slice in iter_batch_slices(texts, SLICE_BYTES)
            ]
        )

    scored = alias_passthrough_columns(docs, "text").withColumn(
        "quality", quality_udf("text")
    )
    return restore_columns(
        scored, docs, score=F.col("quality.score"), line_scores=F.col("quality.lines")
    )


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score`` in ``score_quality``, unchanged."""
    scored = score_quality(alias_passthrough_columns(docs, "text"), model)
    return restore_columns(scored.filter(F.col("score") >= min_score), docs)
