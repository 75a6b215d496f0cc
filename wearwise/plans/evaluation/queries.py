"""Queries that evaluate logged scores and perform the final evaluation of a trained run."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.functions import rates
from wearwise.functions.sql import literal, to_named_columns
from wearwise.operators import binned_metrics, metrics, score_audits
from wearwise.plans.evaluation import job
from wearwise.plans.training.job import get_or_train_run
from wearwise.plans.workspace import Workspace
from wearwise.protocol import CANDIDATES, DECISION_RULE, FOREST
from wearwise.readings import USABLE
from wearwise.sources.storage import output_location
from wearwise.sources.tables import (
    HAS_FOLD,
    read_as_stored,
    read_table,
    create_local_df,
    read_usable_training_rows,
)

DEFAULT_THRESHOLD = 0.5

_EVALUATION_SCHEMA = """run_id string, selected_model string, threshold double, row_count bigint,
    failures bigint, prevalence double, majority_accuracy double,
    tn bigint, fp bigint, fn bigint, tp bigint,
    precision_rate double, recall_rate double, f1 double,
    accuracy double, average_precision double, roc_auc double, holdout_reads int"""


def _read_valid_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Read the logged scores that are in [0, 1] and have a label of 0 or 1."""
    return read_table(spark, tables, "candidate_scores").filter(metrics.IS_EVALUABLE)


def _pooled_curve(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.compute_score_curve(_read_valid_scores(spark, tables), ["candidate"])


def _read_holdout_scores(spark: SparkSession, tables: str) -> DataFrame:
    probabilities_df = read_table(spark, tables, "holdout_scores")
    return score_audits.join_scores_with_labels(
        probabilities_df, read_table(spark, tables, "holdout_rows")
    )


def evaluate_holdout_once(
    spark: SparkSession, tables: str, out: str | None = None, confirmed: bool = False
) -> DataFrame:
    """Train and freeze a run on ``training_rows``, then score the unseen ``holdout_rows`` once.

    This permanently consumes the stored holdout, even for later runs trained on other data, so it
    requires ``confirmed=True``. Later calls for the same run return the results from its receipt.
    Returns an empty DataFrame if the run failed the baseline gate.
    """
    workspace = Workspace(output_location(spark, out, "evaluation"))
    training_df = read_as_stored(spark, tables, "training_rows")
    if not get_or_train_run(training_df, workspace)["baseline_gate_passed"]:
        return create_local_df(spark, [], _EVALUATION_SCHEMA)
    receipt = job.evaluate(
        workspace,
        read_usable_training_rows(spark, tables),
        lambda: read_table(spark, tables, "holdout_rows", spread=True),
        confirmed=confirmed,
        choose_rows=lambda df: df.filter(USABLE).join(
            training_df, "row_id", "left_anti"
        ),
    )
    final_metrics = receipt["metrics"]
    output_fields = {
        "row_count": receipt["holdout"]["rows"],
        "failures": final_metrics["fn"] + final_metrics["tp"],
        "prevalence": final_metrics["target_prevalence"],
        "majority_accuracy": final_metrics["majority_class_accuracy"],
        "precision_rate": final_metrics["precision"],
        "recall_rate": final_metrics["recall"],
        "holdout_reads": job.holdout_reads(workspace, receipt["holdout"]["sha256"]),
    }
    return create_local_df(
        spark, [receipt | final_metrics | output_fields], _EVALUATION_SCHEMA
    )


def precision_recall_points(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each candidate's precision, recall and F1 at every distinct score threshold.

    A row is predicted positive if its score is greater than or equal to the threshold.
    """
    return metrics.compute_precision_recall(_pooled_curve(spark, tables), ["candidate"])


def pooled_ranking_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each candidate's exact average precision and ROC-AUC, pooled across folds.

    Average precision is step-wise, not interpolated, and tied pairs count as 0.5 in ROC-AUC. Both
    are null if either class is missing.
    """
    return metrics.ranking_metrics(_pooled_curve(spark, tables), ["candidate"])


def fold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact average precision and ROC-AUC per candidate and fold.

    ``ap_gain`` is the improvement over the baseline on the same fold, which controls for fold
    difficulty.
    """
    return metrics.fold_metrics(_read_valid_scores(spark, tables).filter(HAS_FOLD))


def ranking_metrics_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate average precision within 0.005 and ROC-AUC within 0.001, per candidate and fold.

    Uses a histogram, falling back to exact computation for groups where these error bounds cannot
    be guaranteed.
    """
    return binned_metrics.compute_ranking_metrics(
        _read_valid_scores(spark, tables).filter(HAS_FOLD), ["candidate", "fold"]
    )


def candidate_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Return each candidate's mean metrics across folds and the selected model, if any.

    The model with the higher mean average precision is selected, provided it beats the baseline.
    Ties go to the logistic model.
    """
    return metrics.unpivot_candidates(metrics.choose_model(fold_metrics(spark, tables)))


def snapshot_candidate_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Run model selection separately on each snapshot's scores.

    ``outcome`` is the model's name, 'gate_closed' if it does not beat the baseline, or 'incomplete'
    if a fold is missing a class.
    """
    by = ["snapshot_id"]
    selection_df = metrics.choose_model(
        metrics.fold_metrics(_read_valid_scores(spark, tables).filter(HAS_FOLD), by), by
    )
    mean_aps = dict(
        zip(
            ("dummy_ap", "logistic_ap", "forest_ap"),
            (f"{name}.mean_ap" for name in CANDIDATES),
        )
    )
    outcome = f"if({' + '.join(mean_aps.values())} IS NULL, 'incomplete', coalesce(chosen, 'gate_closed'))"
    snapshots_df = read_table(spark, tables, "candidate_scores").select(*by).distinct()
    return snapshots_df.join(selection_df, by, "left").select(
        *by, *to_named_columns(**mean_aps, outcome=outcome)
    )


def best_f1_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Find the threshold that maximizes each candidate's F1, with its confusion counts and rates.

    Ties go to the best balance of precision and recall, and then to the lowest threshold.
    """
    return metrics.best_thresholds(_pooled_curve(spark, tables), ["candidate"])


def best_f1_threshold_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Use a histogram to find a threshold per candidate with F1 within 0.005 of the maximum."""
    return binned_metrics.find_best_thresholds(
        _read_valid_scores(spark, tables), ["candidate"]
    )


def snapshot_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each snapshot and candidate with both classes."""
    by = ["snapshot_id", "candidate"]
    thresholds_df = metrics.best_thresholds(
        metrics.compute_score_curve(_read_valid_scores(spark, tables), by), by
    )
    return thresholds_df.drop("precision_rate", "recall_rate")


def holdout_metrics(
    spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row with all metrics for the logged holdout scores at the given threshold.

    ``majority_accuracy`` is the accuracy of always predicting the majority class. This baseline is
    needed to interpret accuracy when failures are rare.
    """
    return metrics.compute_final_metrics(_read_holdout_scores(spark, tables), threshold)


def snapshot_holdout_metrics(
    spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute all metrics for the logged holdout scores per snapshot.

    Pooled metrics are dominated by the largest snapshot; these show where the model underperforms.
    """
    return metrics.compute_final_metrics(
        _read_holdout_scores(spark, tables), threshold, ["snapshot_id"]
    )


def holdout_wilson_intervals(
    spark: SparkSession, tables: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each snapshot's holdout precision and recall, with 95% Wilson intervals.

    The intervals show how uncertain the estimates are when there are few failures. The rate and
    bounds are null when there are no trials.
    """
    confusion_df = metrics.compute_confusion_counts(
        _read_holdout_scores(spark, tables), threshold, ["snapshot_id"]
    )
    return metrics.compute_wilson_intervals(confusion_df, ["snapshot_id"])


def frozen_threshold_evaluation(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Tune a threshold on the forest's logged scores and report out-of-fold and holdout metrics.

    The threshold is written to ``<out>/frozen_threshold.json`` before the holdout is read.
    """
    curve_df = metrics.compute_score_curve(
        _read_valid_scores(spark, tables).filter(f"candidate = {literal(FOREST)}"),
        ["candidate"],
    )
    best_df = metrics.best_thresholds(curve_df, ["candidate"]).selectExpr(
        "'out_of_fold' AS stage", "* EXCEPT (candidate)"
    )
    best_row = best_df.first()
    if best_row is None:
        return create_local_df(spark, [], best_df.schema)
    receipt = {
        "selected_model": FOREST,
        "decision_rule": DECISION_RULE,
        **best_row.asDict(),
    }
    (output_location(spark, out, "threshold") / "frozen_threshold.json").publish_json(
        receipt
    )
    holdout_metrics_df = metrics.compute_confusion_counts(
        _read_holdout_scores(spark, tables), best_row.threshold
    ).select(
        *to_named_columns(stage="'holdout'", threshold=literal(best_row.threshold)),
        "*",
        *to_named_columns(**rates.DECISION_RATES),
    )
    return create_local_df(spark, [best_row.asDict()], best_df.schema).union(
        holdout_metrics_df
    )


def score_validity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find invalid probabilities in the logged holdout scores.

    Returns one row per row ID and ``problem``: 'missing', 'not_finite', 'out_of_range' or
    'bad_sum'.
    """
    return score_audits.find_invalid_probabilities(
        read_table(spark, tables, "holdout_scores")
    )


def score_alignment_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find logged scores and training rows that do not match one-to-one.

    ``problem`` is 'unscored', 'unknown_row', 'repeated', 'fold_differs' or 'label_differs'.
    Candidates are only comparable on the same rows and folds.
    """
    scores_df = read_table(spark, tables, "candidate_scores")
    return score_audits.find_misaligned_scores(
        scores_df, read_table(spark, tables, "training_rows")
    )
