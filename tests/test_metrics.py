import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import read_input_rows, collect_rows, run_sql, write_table
from wearwise.catalog import load_reference_sql
from wearwise.functions import rates
from wearwise.functions.sql import literal, to_named_columns
from wearwise.operators import metrics
from wearwise.plans.evaluation import queries
from wearwise.sources.tables import create_local_df


def make_scored_df(spark, labels, scores):
    rows = [
        {"candidate": "c", "machine_failure": label, "score": score}
        for label, score in zip(labels, scores)
    ]
    return create_local_df(
        spark, rows, "candidate string, machine_failure int, score double"
    )


def test_final_metrics_with_tied_scores_at_threshold(spark):
    actual = metrics.compute_final_metrics(
        make_scored_df(spark, [0, 1, 0, 1], [0.1, 0.5, 0.5, 0.9]), 0.5
    ).first()
    assert (actual.tn, actual.fp, actual.fn, actual.tp) == (1, 1, 0, 2)
    assert (actual.precision_rate, actual.recall_rate, actual.f1, actual.accuracy) == (
        2 / 3,
        1,
        0.8,
        0.75,
    )
    assert (actual.average_precision, actual.roc_auc) == pytest.approx(
        (5 / 6, 0.875), abs=1e-15
    )


@pytest.mark.parametrize(
    ("labels", "threshold"), [([0, 1, 0, 0, 0, 1], 0.8), ([1, 0, 0, 1], 0.6)]
)
def test_f1_ties_break_by_precision_recall_balance_then_lower_threshold(
    spark, labels, threshold
):
    curve_df = metrics.compute_score_curve(
        make_scored_df(spark, labels, [0.9, 0.8, 0.7, 0.6, 0.5, 0.4]), ["candidate"]
    )
    assert (
        metrics.best_thresholds(curve_df, ["candidate"]).first().threshold == threshold
    )


@pytest.mark.parametrize(
    ("means", "winner"),
    [
        ((0.1, 0.3, 0.3 + 5e-13), "logistic_regression"),
        ((0.1, 0.3, 0.3 + 2e-12), "random_forest"),
        ((0.3, 0.3, 0.2), None),
        ((0.3, math.nextafter(0.3, 1), 0.2), "logistic_regression"),
        ((0.1, 0.3, None), None),
    ],
)
def test_model_selection_and_baseline_gate(spark, means, winner):
    assert (
        spark.sql(f"SELECT {rates.select_best_model(*map(literal, means))}").first()[0]
        == winner
    )


@pytest.mark.parametrize(
    ("successes", "trials", "bounds"),
    [
        (50, 85, (0.4820101461448797, 0.6868299449467584)),
        (50, 68, (0.619922660101109, 0.825502593301211)),
        (0, 10, (0, 0.2775327998628892)),
        (10, 10, (0.7224672001371107, 1)),
        (0, 0, (None, None)),
    ],
)
def test_wilson_bounds_match_known_values(spark, successes, trials, bounds):
    actual = (
        spark.range(1)
        .select(
            *to_named_columns(
                **rates.wilson_bounds(str(successes), str(trials), rates.EXACT_Z)
            )
        )
        .first()
    )
    assert tuple(actual) == pytest.approx(bounds, abs=1e-15)


@pytest.mark.parametrize("successes", ["-1", "11"])
def test_wilson_bounds_reject_invalid_counts(spark, successes):
    with pytest.raises(PySparkException, match="Impossible number"):
        spark.range(1).select(
            *to_named_columns(**rates.wilson_bounds(successes, "10", rates.EXACT_Z))
        ).first()


def test_binned_threshold_is_near_optimal_with_exact_counts(spark, tables):
    best_by_candidate = {
        row["candidate"]: row
        for row in run_sql(tables, load_reference_sql(queries.best_f1_threshold))
    }
    curve = {
        (row["candidate"], row["threshold"]): row
        for row in run_sql(tables, load_reference_sql(queries.precision_recall_points))
    }
    for row in collect_rows(queries.best_f1_threshold_approx(spark, tables)):
        best = best_by_candidate.pop(row["candidate"])
        point = curve[row["candidate"], row["threshold"]]
        assert (row["tp"], row["fp"], row["f1"]) == pytest.approx(
            (point["tp"], point["fp"], point["f1"]), abs=1e-12
        )
        assert (row["failures"], row["row_count"] - row["failures"]) == (
            best["tp"] + best["fn"],
            best["tn"] + best["fp"],
        )
        assert row["f1"] >= best["f1"] - 0.005
    assert not best_by_candidate


def test_threshold_is_saved_before_holdout_is_read(spark, small_tables, tmp_path, out):
    tables_without_holdout = write_table(
        tmp_path, "candidate_scores", read_input_rows(small_tables, "candidate_scores")
    )
    with pytest.raises(AnalysisException, match="holdout_scores"):
        queries.frozen_threshold_evaluation(spark, tables_without_holdout, out)
    assert Path(out, "frozen_threshold.json").exists()
