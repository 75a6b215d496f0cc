import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.plain.learning import LogisticProblem
from tests.support import collect_rows, read_usable_rows
from wearwise.models import bundle, logistic
from wearwise.models.encoding import Encoding, fit_encodings
from wearwise.plans.training import queries
from wearwise.readings import MEASURE_NAMES
from wearwise.sources.storage import Location
from wearwise.sources.tables import read_usable_training_rows


def class_sizes(rows):
    return [sum(row["machine_failure"] == label for row in rows) for label in (0, 1)]


def assert_minimizes_objective(rows, coefficients, objective):
    problem = LogisticProblem(rows)
    assert objective == pytest.approx(problem.objective(coefficients), rel=1e-9)
    assert objective == pytest.approx(problem.objective(problem.minimizer()), rel=1e-8)


def test_fit_minimizes_objective_and_stores_model(spark, tables, out):
    rows = read_usable_rows(tables)
    terms = collect_rows(queries.logistic_fit(spark, tables, out))
    if min(class_sizes(rows)) == 0:
        assert not terms
        return
    assert [term["term"] for term in terms] == list(logistic.TERMS)
    assert {term["row_count"] for term in terms} == {len(rows)}
    assert_minimizes_objective(
        rows, [term["coefficient"] for term in terms], terms[0]["objective"]
    )

    scored_rows = collect_rows(
        bundle.load_bundle(Location(spark, out) / "logistic").score(
            read_usable_training_rows(spark, tables)
        )
    )
    assert [row["p_failure"] for row in scored_rows] == pytest.approx(
        LogisticProblem(rows).scores(scored_rows), rel=1e-3
    )


def test_out_of_fold_scores_match_reference(spark, tables):
    rows = [row for row in read_usable_rows(tables) if row["fold"] in range(5)]
    scores = {
        row["row_id"]: row["score"]
        for row in collect_rows(queries.logistic_out_of_fold_scores(spark, tables))
    }
    assert len(scores) == len(rows)
    for fold in {row["fold"] for row in rows}:
        validation_rows, training_rows = (
            [row for row in rows if row["fold"] == fold],
            [row for row in rows if row["fold"] != fold],
        )
        assert [scores[row["row_id"]] for row in validation_rows] == pytest.approx(
            LogisticProblem(training_rows).scores(validation_rows), rel=1e-3
        )


def test_per_snapshot_fits_minimize_objective(spark, tables):
    rows_by_snapshot = {}
    for row in read_usable_rows(tables):
        rows_by_snapshot.setdefault(row["snapshot_id"], []).append(row)
    rows_by_snapshot = {
        key: rows
        for key, rows in rows_by_snapshot.items()
        if min(class_sizes(rows)) >= 5
    }
    for fit in collect_rows(queries.logistic_per_snapshot(spark, tables)):
        rows = rows_by_snapshot.pop(fit["snapshot_id"])
        assert (fit["row_count"], fit["failures"]) == (len(rows), class_sizes(rows)[1])
        assert_minimizes_objective(rows, fit["coefficients"], fit["objective"])
    assert not rows_by_snapshot


def test_warm_start_near_optimum_needs_one_data_pass(monkeypatch):
    rng, num_rows = np.random.default_rng(1), 20_000
    one_hot_types = rng.integers(3, size=num_rows) == np.arange(3)[:, None]
    design_matrix = np.vstack(
        [one_hot_types, rng.normal(size=(5, num_rows)), np.ones(num_rows)]
    )
    labels = (design_matrix[3] + rng.logistic(size=num_rows) > 0).astype(int)
    full_problem, subset_problem = (
        logistic._Problem(design_matrix[:, :size], labels[:size], np.ones(size))
        for size in (num_rows, 16_000)
    )
    warm_start = full_problem.solve().best
    expected = subset_problem.solve().best
    original_sums = logistic._Problem.sums
    calls = []
    monkeypatch.setattr(
        logistic._Problem,
        "sums",
        lambda problem, coefficients: calls.append(coefficients)
        or original_sums(problem, coefficients),
    )
    _, gradient, hessian = logistic._unpack_loss_terms(
        subset_problem.parabola(warm_start)[1]
    )
    assert len(calls) == 1
    assert -np.linalg.solve(hessian + np.eye(len(expected)), gradient) == pytest.approx(
        expected, abs=1e-3
    )


def test_fit_scans_input_once_across_iterations(spark):
    df = spark.range(0, 500, 1, 2).selectExpr(
        "int(id % 5) AS fold",
        "'L' AS product_type",
        *(
            f"double(pmod(xxhash64(id, '{name}'), 97)) AS {name}"
            for name in MEASURE_NAMES
        ),
        "int(torque_nm > 80 OR id % 13 = 0) AS machine_failure",
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    encodings = fit_encodings(df, [0, 1])
    assert (
        len(logistic.fit_without_folds(df.mapInArrow(count_rows, df.schema), encodings))
        == 2
    )
    assert rows_read.value == 500


def test_stored_encoding_is_reusable_and_rejects_unknown_product_types(
    spark, small_tables, out
):
    encoded_df = queries.encode_features(spark, small_tables, out).filter(
        "machine_failure = 1"
    )
    stored_encoding = Encoding(**json.loads(Path(out, "encoding.json").read_text()))
    failures_df = read_usable_training_rows(spark, small_tables).filter(
        "machine_failure = 1"
    )
    assert stored_encoding.encode(failures_df).collect() == encoded_df.collect()
    with pytest.raises(PySparkException, match="Unknown product type: X"):
        stored_encoding.encode(failures_df.replace("L", "X")).collect()
