"""Build a run's audit records (receipts). ``operators.receipts`` validates the same formats."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Row

from wearwise.functions.digests import text_sha256
from wearwise.operators.metrics import CONFUSION_COLUMNS
from wearwise.operators.runs import RunFile
from wearwise.protocol import BASELINE, CANDIDATES, DECISION_RULE, FOLDS, MODELS


def _mean(values: Sequence[float | None]) -> float | None:
    return None if None in values else sum(values) / len(values)


def _population_std(values: Sequence[float | None]) -> float | None:
    mean = _mean(values)
    return (
        None
        if mean is None
        else math.sqrt(_mean([(value - mean) ** 2 for value in values]))
    )


def build_cross_validation_receipt(
    fold_metrics: Sequence[Row], fold_plan_sha256: str
) -> dict:
    """Return each candidate's per-fold metrics with means and population standard deviations."""
    metrics_lookup = {(row.candidate, row.fold): row.asDict() for row in fold_metrics}

    def get_fold_values(candidate: str, column: str) -> list[float | None]:
        return [
            metrics_lookup.get((candidate, fold), {}).get(column)
            for fold in range(FOLDS)
        ]

    candidates = {name: {} for name in CANDIDATES}
    for name, stats in candidates.items():
        for metric in ("average_precision", "roc_auc"):
            values = stats[f"{metric}_by_fold"] = get_fold_values(name, metric)
            stats[f"{metric}_mean"], stats[f"{metric}_std"] = _mean(
                values
            ), _population_std(values)
        if name in MODELS:
            gains = stats[f"average_precision_delta_vs_{BASELINE}_by_fold"] = (
                get_fold_values(name, "ap_gain")
            )
            stats[f"average_precision_mean_delta_vs_{BASELINE}"] = _mean(gains)
    return {
        "fold_plan_sha256": fold_plan_sha256,
        "folds": FOLDS,
        "candidates": candidates,
    }


def extract_decision_metrics(metrics_row: Row) -> dict:
    """Return the confusion matrix counts, precision, recall and F1 at one threshold."""
    tn, fp, fn, tp = (metrics_row[name] for name in CONFUSION_COLUMNS)
    return {
        **{name: metrics_row[name] for name in CONFUSION_COLUMNS},
        "confusion_matrix": [[tn, fp], [fn, tp]],
        "predicted_positive": fp + tp,
        "precision": metrics_row.precision_rate,
        "recall": metrics_row.recall_rate,
        "f1": metrics_row.f1,
    }


def threshold_selection(model_name: str, best_point: Row, pooled_metrics: Row) -> dict:
    """Return the selected threshold and its out-of-fold metrics."""
    diagnostics = {
        f"{name}_pooled_diagnostic": pooled_metrics[name]
        for name in ("average_precision", "roc_auc")
    }
    return {
        "selected_model": model_name,
        "decision_rule": DECISION_RULE,
        "value": best_point.threshold,
        "oof_metrics": extract_decision_metrics(best_point) | diagnostics,
    }


def render_selection_report(
    run_id: str, cv_receipt: Mapping, selection: Mapping | None
) -> str:
    """Render a run's model selection results as a Markdown report."""
    lines = [
        f"# Run {run_id}",
        "",
        "| Candidate | Mean AP | Deviation | Mean ROC-AUC |",
        "|---|---:|---:|---:|",
    ]
    for name, stats in cv_receipt["candidates"].items():
        values = (
            stats[key]
            for key in (
                "average_precision_mean",
                "average_precision_std",
                "roc_auc_mean",
            )
        )
        lines.append(f"| {name} | {' | '.join(f'{value:.4f}' for value in values)} |")
    if selection is None:
        summary = "Neither model beat the baseline, so none was stored."
    else:
        summary = (
            f"{selection['selected_model']} won. Its threshold "
            f"{selection['value']:.4f} reached an F1 of "
            f"{selection['oof_metrics']['f1']:.4f} on the scores that it was chosen "
            "from, which flatters it."
        )
    return "\n".join([*lines, "", summary, "Only training rows were read.", ""])


def hashes(
    file_contents: Mapping[str, str], files: Sequence[RunFile]
) -> dict[str, str | None]:
    """Return each file's SHA-256 keyed by its receipt field, with None for missing files."""
    return {
        file.sha256: (
            text_sha256(file_contents[file.name])
            if file.name in file_contents
            else None
        )
        for file in files
    }
