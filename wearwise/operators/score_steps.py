"""Compress out-of-fold scores into steps: score bins that preserve ranking metrics.

Average precision and ROC-AUC depend only on how many rows score above, equal to and below each
failure. All scores between two consecutive failure scores can therefore be merged without changing
either metric. Because failures are rare, only a small fraction of the scores needs sorting.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearwise.protocol import FOLDS, SEED
from wearwise.readings import LABEL
from wearwise.session import get_rows_per_task

# Aggregate expressions that ``metrics`` uses to count the rows in steps.
STEP_COUNTS = {"bad": "sum(bad)", "good": "sum(good)"}

_SAMPLES_PER_SLICE = 64
_MAX_BUFFERED_BATCHES = 16
_SLICE_SCHEMA = "candidate string, fold int, label int, slice int, scores array<double>, sizes array<int>"
_STEP_SCHEMA = "candidate string, fold int, score double, bad bigint, good bigint"


def _estimate_slice_boundaries(
    scores: DataFrame, candidates: Sequence[str]
) -> dict[str, np.ndarray]:
    """Estimate score boundaries for task-sized slices of a fold. They only affect load balancing."""
    row_count = scores.count()
    num_slices = math.ceil(row_count / (FOLDS * get_rows_per_task(scores.sparkSession)))
    if num_slices < 2:
        return dict.fromkeys(candidates, np.empty(0))
    sample_fraction = min(_SAMPLES_PER_SLICE * num_slices / row_count, 1.0)
    sample = scores.select(*candidates).sample(sample_fraction, SEED).toArrow()
    stride = 1 + len(sample) // num_slices
    return {
        name: np.sort(sample[name].drop_null().to_numpy())[stride::stride]
        for name in candidates
    }


def _count_scores_by_slice(
    cuts: Mapping[str, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each slice into distinct scores and counts, so frequent scores cause no skew."""
    for table in map(pa.Table.from_batches, batched(batches, _MAX_BUFFERED_BATCHES)):
        folds = table["fold"].to_numpy()
        labels = table[LABEL].to_numpy()
        for fold, label in product(np.unique(folds), (0, 1)):
            group = table.filter((folds == fold) & (labels == label))
            for name in cuts:
                scores, counts = np.unique(
                    group[name].drop_null().to_numpy(), return_counts=True
                )
                slice_ends = np.append(scores.searchsorted(cuts[name]), len(scores))
                slice_ids = np.flatnonzero(np.diff(slice_ends, prepend=0)).astype(
                    np.int32
                )
                offsets = np.int32([0, *slice_ends[slice_ids]])
                if len(slice_ids):
                    yield pa.record_batch(
                        {
                            "candidate": [name] * len(slice_ids),
                            "fold": np.full_like(slice_ids, fold),
                            "label": np.full_like(slice_ids, label),
                            "slice": slice_ids,
                            "scores": pa.ListArray.from_arrays(offsets, scores),
                            "sizes": pa.ListArray.from_arrays(
                                offsets, counts.astype(np.int32)
                            ),
                        }
                    )


def _steps(key: tuple[pa.Scalar, ...], sliced: pa.Table) -> pa.Table:
    scores, score_counts = (
        pc.list_flatten(sliced[name]).to_numpy() for name in ("scores", "sizes")
    )
    labels = np.repeat(
        sliced["label"].to_numpy(), pc.list_value_length(sliced["sizes"]).to_numpy()
    )
    failure_scores = np.unique(scores[labels == 1])
    # Failure scores get odd step IDs; the intervals around them get even ones.
    step_ids = failure_scores.searchsorted(scores) + failure_scores.searchsorted(
        scores, "right"
    )
    max_scores = np.full(2 * len(failure_scores) + 1, -np.inf)
    class_counts = np.zeros((len(max_scores), 2), np.int64)
    np.maximum.at(max_scores, step_ids, scores)
    np.add.at(
        class_counts.ravel(), 2 * step_ids + labels, score_counts.astype(np.int64)
    )
    nonempty_steps = np.flatnonzero(class_counts.any(axis=1))
    key_cols = {
        name: pa.repeat(value, len(nonempty_steps))
        for name, value in zip(("candidate", "fold"), key)
    }
    return pa.table(
        {
            **key_cols,
            "score": max_scores[nonempty_steps],
            "bad": class_counts[nonempty_steps, 1],
            "good": class_counts[nonempty_steps, 0],
        }
    )


def score_steps(scores: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return each step's maximum ``score`` and ``bad``/``good`` row counts, per candidate and fold.

    ``scores`` must have ``fold``, the label and one probability column per candidate. Null scores
    are ignored. A slice boundary may split a step, which does not affect any metric.
    """
    count_by_slice = partial(
        _count_scores_by_slice, _estimate_slice_boundaries(scores, candidates)
    )
    slice_counts = scores.select("fold", LABEL, *candidates).mapInArrow(
        count_by_slice, _SLICE_SCHEMA
    )
    return slice_counts.groupBy("candidate", "fold", "slice").applyInArrow(
        _steps, _STEP_SCHEMA
    )
