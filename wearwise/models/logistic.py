"""Class-balanced, L2-regularized logistic regression that fits many models in shared passes.

The objective is half the squared L2 norm of the coefficients, including the intercept, plus the
class-weighted log loss. With nine coefficients, Newton's method converges in a few passes over the
data. In each pass, tasks compute the partial loss, gradient and Hessian for every model, and Spark
sums them per model. MLlib would need one job per iteration and model, which does not scale to
thousands of snapshots.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wearwise.functions.sql import is_in, literal
from wearwise.models.encoding import (
    UNKNOWN_TYPE_ERROR,
    Encoding,
    compute_encoding_statistics,
)
from wearwise.operators.skew import split_by_group_size
from wearwise.protocol import FOLDS, LOGISTIC
from wearwise.readings import LABEL, MEASURE_NAMES, TYPE, TYPES
from wearwise.session import materialize, get_shuffle_partitions, get_rows_per_task
from wearwise.sources.tables import create_local_df

TERMS = (
    *(f"type_{type_name.lower()}" for type_name in TYPES),
    *MEASURE_NAMES,
    "intercept",
)
MAX_ITERATIONS = 1000

_RELATIVE_TOLERANCE = 1e-12
# Per-block optima are only used for the warm start, so a loose tolerance is enough.
_WARM_START_TOLERANCE = 3e-3
_MODELS_PER_PASS = 1000
_BLOCK_ROWS = 50_000
# Adding a constant to every type coefficient and subtracting it from the intercept leaves scores
# unchanged. The optimum has no component in this direction.
_NULL_SPACE_DIRECTION = np.array(
    [*(0.5 for _ in TYPES), *(0 for _ in MEASURE_NAMES), -0.5]
)
_SNAPSHOT_MODEL_SCHEMA = """snapshot_id bigint, row_count bigint, failures bigint,
    coefficients array<double>, objective double"""


def _risk(weight_exprs: Iterable[str]) -> Column:
    """Compute failure probability from each raw weight's SQL. An unknown type fails the job."""
    weights = dict(zip((*TYPES, *MEASURE_NAMES), weight_exprs))
    type_cases = " ".join(
        f"WHEN {literal(type_name)} THEN {weights[type_name]}" for type_name in TYPES
    )
    measure_terms = " + ".join(f"{weights[name]} * {name}" for name in MEASURE_NAMES)
    log_odds = (
        f"CASE {TYPE} {type_cases} ELSE {UNKNOWN_TYPE_ERROR} END + {measure_terms}"
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one coefficient per entry in ``TERMS``, applied to encoded inputs."""

    kind: ClassVar[str] = LOGISTIC

    encoding: Encoding
    coefficients: list[float]
    objective: float | None = None

    def raw_weights(self) -> list[float]:
        """Return weights for unscaled inputs: an intercept per type, then a slope per measure."""
        type_coefs, measure_coefs, (intercept,) = np.split(
            np.array(self.coefficients), [len(TYPES), -1]
        )
        slopes = measure_coefs / self.encoding.scales
        return [
            *(type_coefs + intercept - math.fsum(slopes * self.encoding.means)),
            *slopes,
        ]

    def risk(self) -> Column:
        """Return the failure probability, computed from the six feature columns."""
        return _risk(map(literal, self.raw_weights()))

    def parameters(self) -> dict:
        return {"encoding": self.encoding._asdict(), "coefficients": self.coefficients}

    @classmethod
    def from_parameters(cls, params: Mapping) -> "LogisticModel":
        return cls(Encoding(**params["encoding"]), params["coefficients"])


def _unpack_loss_terms(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Split the flat aggregation vector into loss, gradient and Hessian."""
    size = len(TERMS)
    return sums[0], sums[1 : size + 1], sums[size + 1 :].reshape(size, size)


class _NewtonSolver:
    """Newton's method with step halving. ``advance`` updates ``trial`` given its loss terms."""

    def __init__(self, total_weight: float, start: np.ndarray | None = None) -> None:
        # Zero coefficients give a loss of ln 2 per row, a baseline for detecting a bad warm start.
        self.best = np.zeros(len(TERMS))
        self.objective = total_weight * np.log(2)
        self.trial = self.best if start is None else start
        self.iterations = 0
        self.is_done = False

    def advance(self, sums: np.ndarray, tolerance: float = _RELATIVE_TOLERANCE) -> None:
        loss, gradient, hessian = _unpack_loss_terms(sums)
        objective = loss + self.trial @ self.trial / 2
        if objective > self.objective * (1 + 1000 * _RELATIVE_TOLERANCE):
            self.trial = (self.trial + self.best) / 2
        else:
            gradient = gradient + self.trial
            step = np.linalg.solve(hessian + np.eye(len(TERMS)), gradient)
            self.best, self.objective, self.trial = (
                self.trial,
                float(objective),
                self.trial - step,
            )
            if gradient @ step / 2 <= tolerance * objective:
                self.best, self.is_done = self.trial, True
        self.iterations += 1
        self.is_done |= self.iterations >= MAX_ITERATIONS

    @property
    def coefficients(self) -> list[float]:
        """The best coefficients, with partitioning-dependent floating-point noise removed."""
        projected = self.best - _NULL_SPACE_DIRECTION * (
            _NULL_SPACE_DIRECTION @ self.best
        )
        return (projected.round(7) + 0.0).tolist()


def _select_numeric_columns(rows: DataFrame, part: str) -> DataFrame:
    type_index_expr = f"tinyint(array_position({literal(TYPES)}, {TYPE}) - 1) AS kind"
    return rows.selectExpr(
        f"bigint({part}) AS part", type_index_expr, *MEASURE_NAMES, LABEL
    )


class _Problem(NamedTuple):
    """Task-local training data for one model. The ``design`` matrix has one row per term."""

    design: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, encoding: Encoding) -> "_Problem":
        type_indices = rows["kind"].to_numpy()
        labels = rows[LABEL].to_numpy()
        scaling = zip(MEASURE_NAMES, encoding.means, encoding.scales)
        design = [
            *(type_indices == i for i in range(len(TYPES))),
            *((rows[name].to_numpy() - mean) / scale for name, mean, scale in scaling),
            np.ones(len(rows)),
        ]
        return cls(np.stack(design), labels, np.take(encoding.class_weights, labels))

    def sums(self, at: np.ndarray) -> np.ndarray:
        """Return weighted log loss, gradient and Hessian for coefficients ``at`` as one vector."""
        design, labels, weights = self
        log_odds = at @ design
        softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
        probs = np.exp(log_odds - softplus)
        loss = weights @ (softplus - labels * log_odds)
        hessian = (design * (weights * probs * (1 - probs))) @ design.T
        return np.concatenate(
            [[loss], design @ (weights * (probs - labels)), hessian.ravel()]
        )

    def solve(self) -> _NewtonSolver:
        """Fit on the local rows only and return the finished solver."""
        solver = _NewtonSolver(self.weights.sum())
        while not solver.is_done:
            solver.advance(self.sums(solver.trial))
        return solver

    def parabola(self, start: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Return these rows' approximate optimum and a quadratic approximation of the loss there.

        The approximation uses the ``sums`` format, with its gradient evaluated at zero. Summed over
        all tasks, the approximations have a minimum so close to the global optimum that using it as
        a warm start saves about four passes.
        """
        solver = _NewtonSolver(self.weights.sum(), start)
        while not solver.is_done:
            loss_terms = self.sums(trial := solver.trial)
            solver.advance(loss_terms, _WARM_START_TOLERANCE)
        loss, gradient, hessian = _unpack_loss_terms(loss_terms)
        return solver.best, np.concatenate(
            [[loss], gradient - hessian @ trial, hessian.ravel()]
        )


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _serialize_blocks(numeric_df: DataFrame) -> DataFrame:
    """Serialize each block as an Arrow IPC stream, which each pass reads much faster than rows."""
    block_rows = min(_BLOCK_ROWS, get_rows_per_task(numeric_df.sparkSession))

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        for block in _rebatch(batches, block_rows):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_table(block.combine_chunks())
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return materialize(numeric_df.mapInArrow(serialize_partition, "block binary"))


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for serialized in batch["block"]:
            yield pa.ipc.open_stream(serialized.as_buffer(), options=options).read_all()


def _aggregate_loss_terms(
    blocks_df: DataFrame,
    trials: Mapping[int, tuple[Encoding, np.ndarray | None]],
    is_training_row: np.ufunc,
) -> dict[int, np.ndarray]:
    """Sum each model's loss terms at its trial coefficients across all tasks.

    Models without trial coefficients use per-block quadratic approximations instead. Only 91 values
    per model are collected to the driver.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        optimum = None
        for block in _deserialize_blocks(batches):
            group_ids = block["part"].to_numpy()
            for key, (encoding, trial) in trials.items():
                if (train_mask := is_training_row(group_ids, key)).any():
                    problem = _Problem.of(block.filter(train_mask), encoding)
                    if trial is None:
                        optimum, loss_terms = problem.parabola(start=optimum)
                    else:
                        loss_terms = problem.sums(trial)
                    yield pa.record_batch({"model": [key], "sums": [loss_terms]})

    partials_df = blocks_df.mapInArrow(
        compute_partial_sums, "model bigint, sums array<double>"
    )
    totals_df = (
        partials_df.selectExpr("model", "posexplode(sums)")
        .groupBy("model", "pos")
        .sum("col")
    )
    sums_by_model = {key: np.zeros(1 + len(TERMS) + len(TERMS) ** 2) for key in trials}
    for key, pos, value in totals_df.collect():
        sums_by_model[key][pos] = value
    return sums_by_model


def _fit_models(
    numeric_df: DataFrame, encodings: Mapping[int, Encoding], is_training_row: np.ufunc
) -> dict[int, LogisticModel]:
    """Fit one model per key on the rows where ``is_training_row(part, key)`` is true."""
    initial_trials = {
        key: (encoding, None)
        for key, encoding in encodings.items()
        if encoding.has_both_classes
    }
    blocks_df = _serialize_blocks(numeric_df)
    solvers = {}
    for key, loss_terms in _aggregate_loss_terms(
        blocks_df, initial_trials, is_training_row
    ).items():
        _, gradient, hessian = _unpack_loss_terms(loss_terms)
        warm_start = -np.linalg.solve(hessian + np.eye(len(TERMS)), gradient)
        solvers[key] = _NewtonSolver(encodings[key].row_count, warm_start)
    while trials := {
        key: (encodings[key], solver.trial)
        for key, solver in solvers.items()
        if not solver.is_done
    }:
        for key, loss_terms in _aggregate_loss_terms(
            blocks_df, trials, is_training_row
        ).items():
            solvers[key].advance(loss_terms)
    return {
        key: LogisticModel(encodings[key], solver.coefficients, solver.objective)
        for key, solver in solvers.items()
    }


def fit_without_folds(
    rows: DataFrame, encodings: Mapping[int, Encoding]
) -> dict[int, LogisticModel]:
    """Fit a model for each held-out fold in ``encodings`` whose training data has both classes."""
    return _fit_models(_select_numeric_columns(rows, "fold"), encodings, np.not_equal)


def out_of_fold_risk(models: Mapping[int, LogisticModel]) -> Column:
    """Score each row with the model that held out its fold, or return null if there is none."""
    null_weights = [None] * (len(TERMS) - 1)
    weights_by_fold = [
        models[fold].raw_weights() if fold in models else null_weights
        for fold in range(FOLDS)
    ]
    return _risk(f"double({literal(weight)}[fold])" for weight in zip(*weights_by_fold))


def _build_snapshot_record(
    snapshot_id: int, encoding: Encoding, fit: LogisticModel | _NewtonSolver
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "row_count": encoding.row_count,
        "failures": encoding.failures,
        "coefficients": fit.coefficients,
        "objective": fit.objective,
    }


def _fit_small_snapshot(rows: pa.Table) -> pa.Table:
    measures = np.stack([rows[name].to_numpy() for name in MEASURE_NAMES])
    scales = np.where(np.ptp(measures, axis=1) > 0, measures.std(axis=1), 1.0)
    encoding = Encoding(
        measures.mean(axis=1), scales, *np.bincount(rows[LABEL]).tolist()
    )
    solver = _Problem.of(rows, encoding).solve()
    return pa.Table.from_pylist(
        [_build_snapshot_record(rows["part"][0].as_py(), encoding, solver)]
    )


def fit_per_snapshot(rows: DataFrame) -> DataFrame:
    """Fit a model for each snapshot that has enough rows of both classes for cross-validation.

    Snapshots that fit in a single task are solved within that task. Larger snapshots are fitted in
    bounded batches, using distributed passes over all their partitions.
    """
    spark = rows.sparkSession
    small_df, large_df = split_by_group_size(rows, "snapshot_id")
    class_counts = (
        f"count_if({LABEL} = {label}) OVER (PARTITION BY part)" for label in (0, 1)
    )
    models_df = (
        _select_numeric_columns(small_df, "snapshot_id")
        .repartition(get_shuffle_partitions(spark), "part")
        .selectExpr("*", f"least({', '.join(class_counts)}) >= {FOLDS} AS suffices")
        .filter("suffices")
        .groupBy("part")
        .applyInArrow(_fit_small_snapshot, _SNAPSHOT_MODEL_SCHEMA)
    )
    if large_df is None:
        return models_df
    numeric_df = materialize(_select_numeric_columns(large_df, "snapshot_id"))
    stats_df = compute_encoding_statistics(numeric_df, ["part"]).filter(
        f"least(failures, non_failures) >= {FOLDS}"
    )
    for stats_batch in batched(stats_df.toLocalIterator(), _MODELS_PER_PASS):
        encodings = {row.part: Encoding.of(row) for row in stats_batch}
        models = _fit_models(
            numeric_df.filter(is_in("part", encodings)), encodings, np.equal
        )
        records = [
            _build_snapshot_record(key, model.encoding, model)
            for key, model in models.items()
        ]
        models_df = models_df.union(
            materialize(create_local_df(spark, records, _SNAPSHOT_MODEL_SCHEMA))
        )
    return models_df
