import json
import random
import shutil
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from tests.awkward.readings import make_reading
from tests.plain.learning import LogisticProblem, compute_ranking_metrics
from tests.plain.runs import read_folder
from tests.support import (
    assert_rows_equal,
    get_file_states,
    read_input_rows,
    collect_rows,
    read_parquet_rows,
    read_usable_rows,
    write_table,
)
from wearwise.errors import IntegrityError
from wearwise.plans.evaluation.queries import evaluate_holdout_once
from wearwise.plans.training import queries


def check_curve(points, selected):
    """Assert that the stored curve covers all rows and its best-F1 point is the run's threshold."""
    failures = selected["tp"] + selected["fn"]
    flagged_counts = [point["tp"] + point["fp"] for point in points]
    assert flagged_counts == sorted(set(flagged_counts))
    assert (flagged_counts[-1], points[-1]["tp"]) == (selected["row_count"], failures)
    assert {(p["run_id"], p["selected_model"], p["prevalence"]) for p in points} == {
        (selected["run_id"], selected["candidate"], failures / selected["row_count"])
    }

    def selection_key(point):
        tp = point["tp"]
        predicted_positives = point["tp"] + point["fp"]
        precision_recall_gap = abs(
            Fraction(tp, predicted_positives) - Fraction(tp, failures)
        )
        assert point["f1"] == pytest.approx(2 * tp / (predicted_positives + failures))
        return (
            Fraction(2 * tp, predicted_positives + failures),
            -precision_recall_gap,
            -point["threshold"],
        )

    best = max(points, key=selection_key)
    assert [point for point in points if point["chosen"]] == [best]
    assert all(best[name] == selected[name] for name in ("threshold", "tp", "fp"))


def test_train_job_publishes_a_run_that_passes_all_audits(
    spark, small_tables, tmp_path, out
):
    training_rows = read_input_rows(small_tables, "training_rows")
    results = collect_rows(
        queries.train_and_select(
            spark, write_table(tmp_path / "once", "training_rows", training_rows), out
        )
    )
    baseline, (selected,) = results[0], [row for row in results if row["selected"]]
    assert (baseline["candidate"], baseline["mean_roc_auc"], baseline["threshold"]) == (
        "dummy",
        0.5,
        None,
    )
    assert (
        selected["mean_ap"]
        == max(row["mean_ap"] for row in results)
        >= 5 * baseline["mean_ap"]
    )
    assert selected["mean_roc_auc"] >= 0.85
    assert (
        sum(selected[name] for name in ("tn", "fp", "fn", "tp"))
        == selected["row_count"]
        == len(read_usable_rows(small_tables))
    )

    run = read_folder(Path(out, "runs", selected["run_id"]))
    for checks in (
        run.identity_checks(),
        run.cv_checks(),
        run.threshold_checks(),
        run.bundle_checks(),
    ):
        assert all(checks.values()), checks
    assert not run.broken_links([])

    before = get_file_states(out)
    for part in range(3):
        reordered_dir = write_table(
            tmp_path / "again",
            "training_rows",
            training_rows[part::3][::-1],
            f"part-{part}",
        )
    assert_rows_equal(queries.train_and_select(spark, reordered_dir, out), results)
    points = sorted(
        collect_rows(queries.publish_run_curve(spark, reordered_dir, out)),
        key=lambda p: -p["threshold"],
    )
    assert get_file_states(out) == before
    check_curve(points, selected)

    part = max(
        Path(out).glob("runs/*/out_of_fold_curve/part-*"),
        key=lambda file: file.stat().st_size,
    )
    shutil.copy(part, part.with_name("part-added.parquet"))
    with pytest.raises(IntegrityError, match="curve"):
        queries.publish_run_curve(spark, reordered_dir, out)


def test_failed_baseline_gate_is_recorded_and_leaves_holdout_unused(
    spark, tmp_path, out
):
    base_reading = make_reading(0, 1, random.Random(0))
    input_dir = write_table(
        tmp_path,
        "training_rows",
        [base_reading | {"row_id": n, "machine_failure": n % 2} for n in range(40)],
    )
    assert evaluate_holdout_once(spark, input_dir, out, confirmed=True).isEmpty()
    assert queries.publish_run_curve(spark, input_dir, out).isEmpty()
    (run,) = map(read_folder, Path(out, "runs").iterdir())
    assert sorted(run.texts) == [
        "cv_results.json",
        "run_manifest.json",
        "selection_report.md",
    ]
    assert run.manifest["baseline_gate_passed"] is False and all(
        run.cv_checks().values()
    )
    assert not Path(out, "ledger").exists()


def test_candidates_are_compared_on_the_stored_folds(spark, small_tables, out):
    results = {
        (row["candidate"], row["fold"]): row
        for row in collect_rows(
            queries.cross_validate_candidates(spark, small_tables, out)
        )
    }
    rows = [row for row in read_usable_rows(small_tables) if row["fold"] in range(5)]
    assert len(results) == 15
    for fold in range(5):
        validation_rows, training_rows = (
            [row for row in rows if row["fold"] == fold],
            [row for row in rows if row["fold"] != fold],
        )
        labels, (baseline, logistic) = (
            [row["machine_failure"] for row in validation_rows],
            (results["dummy", fold], results["logistic_regression", fold]),
        )
        assert (
            baseline["average_precision"],
            baseline["roc_auc"],
            baseline["ap_gain"],
        ) == pytest.approx((np.mean(labels), 0.5, 0))
        assert (logistic["average_precision"], logistic["roc_auc"]) == pytest.approx(
            compute_ranking_metrics(
                labels, LogisticProblem(training_rows).scores(validation_rows)
            )
        )

    receipt = json.loads(Path(out, "cv_results.json").read_text())["candidates"]
    assert (
        max(receipt, key=lambda name: receipt[name]["average_precision_mean"])
        == "random_forest"
    )
    auc_by_fold = [results["random_forest", fold]["roc_auc"] for fold in range(5)]
    assert receipt["random_forest"]["roc_auc_by_fold"] == auc_by_fold
    assert receipt["random_forest"]["roc_auc_std"] == pytest.approx(np.std(auc_by_fold))
    assert np.mean(auc_by_fold) >= 0.85


def test_fold_containing_all_failures_has_no_logistic_metrics(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        make_reading(n, 1, rng, fold=n % 3, machine_failure=int(n % 6 == 0))
        for n in range(60)
    ]
    results = collect_rows(
        queries.cross_validate_candidates(
            spark, write_table(tmp_path, "training_rows", rows)
        )
    )
    assert len(results) == 9 and {row["row_count"] for row in results} == {20}
    assert {
        (row["candidate"], row["fold"]) for row in results if row["roc_auc"] is not None
    } == {
        ("dummy", 0),
        ("random_forest", 0),
    }


def test_baseline_publishes_one_score_per_row(spark, small_tables, out):
    score_by_fold = {
        row["fold"]: row["score"]
        for row in collect_rows(queries.prior_baseline_scores(spark, small_tables, out))
    }
    expected = [
        {
            "row_id": row["row_id"],
            "fold": row["fold"],
            "machine_failure": row["machine_failure"],
            "score": score_by_fold[row["fold"]],
        }
        for row in read_usable_rows(small_tables)
        if row["fold"] in score_by_fold
    ]
    assert_rows_equal(read_parquet_rows(out, "baseline", "scores"), expected)
