"""Audits that recompute and verify the values reported in a run's receipts.

Each audit is a set of named checks over the output of ``runs.pivot_run_files`` (one row per run),
so multiple audits share one scan. A check is false, never null, if a required input is missing, is
invalid JSON or has the wrong JSON type.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from wearwise.functions import rates
from wearwise.functions.documents import Member, json_equals
from wearwise.functions.sql import (
    all_of,
    with_pushdown_barrier,
    is_in,
    literal,
    to_named_columns,
)
from wearwise.operators import runs
from wearwise.operators.metrics import CONFUSION_COLUMNS
from wearwise.protocol import (
    BASELINE,
    CANDIDATES,
    DECISION_RULE,
    FOLDS,
    MODELS,
    RECEIPT_TOLERANCE,
)
from wearwise.readings import FEATURES, HEADERS, LABEL, LEAKAGE_COLUMNS

_MANIFEST = runs.RUN_MANIFEST.document
_FOLD_METRICS = ("average_precision", "roc_auc")
# The rates reported alongside the confusion counts, keyed by receipt field name.
_DECISION_RATES = {"precision": rates.PRECISION, "recall": rates.RECALL, "f1": rates.F1}
_FINAL_RATES = {
    **_DECISION_RATES,
    "accuracy": rates.ACCURACY,
    "target_prevalence": rates.PREVALENCE,
    "majority_class_accuracy": rates.MAJORITY_ACCURACY,
}


class AuditSpec(NamedTuple):
    """Checks for one run file. ``facts`` defines derived columns shared by several checks."""

    file: runs.RunFile
    checks: Mapping[str, str]
    facts: Mapping[str, str] = {}
    hashed: tuple[runs.RunFile, ...] = ()

    def _with_facts(self, runs_df: DataFrame) -> DataFrame:
        if self.file == runs.RUN_MANIFEST:
            runs_df = runs.with_recomputed_identity(runs_df)
        return with_pushdown_barrier(runs_df, **self.facts) if self.facts else runs_df

    def report(self, run_files: DataFrame, every_run: bool = False) -> DataFrame:
        """Return one column per check for runs that have the file, or all runs if ``every_run``."""
        runs_df = runs.pivot_run_files(
            run_files, sorted({runs.RUN_MANIFEST, self.file}), self.hashed
        )
        if not every_run:
            runs_df = runs_df.filter(f"{self.file.sha256} IS NOT NULL")
        return self._with_facts(runs_df).select(
            "run_id", *to_named_columns(**self.checks)
        )

    def with_result(self, runs_df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column that is true if all checks pass."""
        passed = all_of(*self.checks.values())
        return self._with_facts(runs_df).select(
            *runs_df.columns, *to_named_columns(**{name: passed})
        )


def _states(reported: Member, recomputed: str) -> str:
    return rates.is_close(reported.number, recomputed, RECEIPT_TOLERANCE)


def _build_identity_audit() -> AuditSpec:
    baseline_ap, selected_ap = (
        _MANIFEST[f"{prefix}_mean_average_precision"].number
        for prefix in (BASELINE, "selected")
    )
    checks = {
        "configuration_ok": all_of(
            f"{_MANIFEST['configuration_sha256'].string} = due_configuration_sha256"
        ),
        "id_ok": all_of(
            f"{_MANIFEST['run_id'].string} = run_id", "run_id = due_run_id"
        ),
        "gate_ok": all_of(
            _MANIFEST["baseline_gate_passed"].boolean,
            is_in(_MANIFEST["selected_model"].string, MODELS),
            f"0 <= {baseline_ap} AND {baseline_ap} < {selected_ap} AND {selected_ap} <= 1",
            rates.is_probability(_MANIFEST["threshold"].number),
        ),
        "sealed_ok": all_of(
            f"NOT {_MANIFEST['holdout_accessed_during_selection'].boolean}"
        ),
    }
    return AuditSpec(runs.RUN_MANIFEST, checks)


def _build_cross_validation_audit() -> AuditSpec:
    receipt = runs.CV_RESULTS.document
    reported = receipt["candidates"]
    fold_series = {
        f"{name}_{metric}": (reported[name], metric)
        for name in CANDIDATES
        for metric in _FOLD_METRICS
    }
    fold_arrays = {
        column: candidate[f"{metric}_by_fold"].numbers
        for column, (candidate, metric) in fold_series.items()
    }
    folds_ok = all_of(f"""forall(array({", ".join(fold_series)}),
            folds -> size(folds) = {FOLDS}
                AND forall(folds, value -> {rates.is_probability("value")}))""")
    aggregate_checks = [
        _states(candidate[f"{metric}_{statistic}"], recompute(column))
        for column, (candidate, metric) in fold_series.items()
        for statistic, recompute in (
            ("mean", rates.array_mean),
            ("std", rates.array_deviation),
        )
    ]
    delta_checks = []
    for name in MODELS:
        model_ap = f"{name}_average_precision"
        baseline_ap = f"{BASELINE}_average_precision"
        gains = f"zip_with({model_ap}, {baseline_ap}, (mine, base) -> mine - base)"
        reported_gains = reported[name][
            "average_precision_delta_vs_dummy_by_fold"
        ].numbers
        gain_matches = rates.is_close("claim", "gain", RECEIPT_TOLERANCE)
        mean_gain = f"{rates.array_mean(model_ap)} - {rates.array_mean(baseline_ap)}"
        delta_checks.append(
            f"forall(zip_with({reported_gains}, {gains}, (claim, gain) -> {gain_matches}), ok -> ok)"
        )
        delta_checks.append(
            _states(reported[name]["average_precision_mean_delta_vs_dummy"], mean_gain)
        )
    means = {
        f"{name}_mean": reported[name]["average_precision_mean"].number
        for name in CANDIDATES
    }
    expected_model_json = (
        f"""coalesce('"' || {rates.select_best_model(*means)} || '"', 'null')"""
    )
    checks = {
        "identity_ok": all_of(
            f"{receipt['run_id'].string} = run_id",
            f"{receipt['folds'].number} = {FOLDS}",
            f"{receipt['fold_plan_sha256'].string} = {_MANIFEST['fold_plan_sha256'].string}",
        ),
        "folds_ok": folds_ok,
        "aggregates_ok": all_of(folds_ok, *aggregate_checks),
        "deltas_ok": all_of(folds_ok, *delta_checks),
        "selection_ok": all_of(
            *(f"{mean} IS NOT NULL" for mean in means),
            f"{_MANIFEST['selected_model'].json} = {expected_model_json}",
        ),
    }
    return AuditSpec(runs.CV_RESULTS, checks, {**fold_arrays, **means})


def _counts(reported: Member) -> dict[str, str]:
    """Build SQL for the reported counts, cast to double so edited values cannot overflow a sum."""
    return {
        name: f"double({reported[name].integer})"
        for name in (*CONFUSION_COLUMNS, "predicted_positive")
    }


def _build_confusion_checks(
    reported: Member,
    row_count: Member,
    derived_rates: Mapping[str, str],
    other_metrics: tuple[str, ...],
) -> dict[str, str]:
    """Build checks that values are in range and counts match ``row_count`` and the reported rates.

    The checks require the columns defined by ``_counts``.
    """
    metric_values = ", ".join(
        reported[name].number for name in (*derived_rates, *other_metrics)
    )
    values_ok = all_of(
        f"forall(array({metric_values}), figure -> {rates.is_probability('figure')})",
        *(f"{count} >= 0" for count in _counts(reported)),
    )
    return {
        "values_ok": values_ok,
        "counts_ok": all_of(
            values_ok,
            json_equals(
                reported["confusion_matrix"].json,
                "to_json(array(array(tn, fp), array(fn, tp)))",
            ),
            f"tn + fp + fn + tp = {row_count.number}",
            "predicted_positive = fp + tp",
        ),
        "rates_ok": all_of(
            values_ok,
            *(_states(reported[name], rate) for name, rate in derived_rates.items()),
        ),
    }


def _build_threshold_audit() -> AuditSpec:
    receipt = runs.THRESHOLD_SELECTION.document
    reported = receipt["oof_metrics"]
    diagnostics = tuple(f"{metric}_pooled_diagnostic" for metric in _FOLD_METRICS)
    identity_ok = all_of(
        f"{receipt['run_id'].string} = run_id",
        f"{receipt['decision_rule'].string} = {literal(DECISION_RULE)}",
        rates.is_probability(receipt["value"].number),
        f"{receipt['selected_model'].string} = {_MANIFEST['selected_model'].string}",
        f"{receipt['value'].number} = {_MANIFEST['threshold'].number}",
    )
    confusion_checks = _build_confusion_checks(
        reported, _MANIFEST["training"]["rows"], _DECISION_RATES, diagnostics
    )
    return AuditSpec(
        runs.THRESHOLD_SELECTION,
        {"identity_ok": identity_ok, **confusion_checks},
        _counts(reported),
    )


def _build_final_metrics_audit() -> AuditSpec:
    receipt = runs.FINAL_EVALUATION.document
    reported = receipt["metrics"]
    holdout = receipt["holdout"]
    threshold = _MANIFEST["threshold"].number
    checks = {
        "identity_ok": all_of(
            f"{receipt['run_id'].string} = run_id",
            f"{receipt['selected_model'].string} = {_MANIFEST['selected_model'].string}",
            f"{receipt['threshold'].number} = {threshold}",
            f"{holdout['rows'].number} = {_MANIFEST['holdout']['rows'].number}",
            f"{holdout['sha256'].string} = {_MANIFEST['holdout']['sha256'].string}",
            f"{receipt['model_sha256'].string} = {_MANIFEST['artifact']['model_sha256'].string}",
            f"{holdout['application_reads_for_evaluation'].number} = 1",
        ),
        "rule_ok": all_of(
            f"{reported['decision_rule'].string} = {literal(DECISION_RULE)}",
            f"{reported['threshold'].number} = {threshold}",
        ),
        **_build_confusion_checks(
            reported, holdout["rows"], _FINAL_RATES, _FOLD_METRICS
        ),
    }
    return AuditSpec(runs.FINAL_EVALUATION, checks, _counts(reported))


def _build_bundle_audit() -> AuditSpec:
    bundle = runs.ARTIFACT_MANIFEST.document
    artifact_ref = _MANIFEST["artifact"]
    shared_keys = (
        "schema_version",
        "configuration_sha256",
        "fold_plan_sha256",
        "selected_model",
        "threshold",
        "versions",
    )
    checks = {
        "identity_ok": all_of(
            f"{bundle['run_id'].string} = run_id",
            *(bundle[key].same_as(_MANIFEST[key]) for key in shared_keys),
            bundle["training_sha256"].same_as(_MANIFEST["training"]["sha256"]),
        ),
        "model_ok": all_of(
            f"{bundle['model_filename'].string} = {literal(runs.MODEL.name)}",
            f"{bundle['model_sha256'].string} = {runs.MODEL.sha256}",
        ),
        "link_ok": all_of(
            f"{artifact_ref['directory'].string} = run_id",
            *(
                f"{artifact_ref[key].string} = {bundle[key].string}"
                for key in ("model_filename", "model_sha256")
            ),
        ),
    }
    return AuditSpec(runs.ARTIFACT_MANIFEST, checks, hashed=(runs.MODEL,))


IDENTITY_AUDIT = _build_identity_audit()
CROSS_VALIDATION_AUDIT = _build_cross_validation_audit()
THRESHOLD_AUDIT = _build_threshold_audit()
FINAL_METRICS_AUDIT = _build_final_metrics_audit()
BUNDLE_AUDIT = _build_bundle_audit()


def audit_feature_lists(run_files: DataFrame) -> DataFrame:
    """Report how each run's feature list differs from the six allowed features."""
    allowed, leakage, known = (
        literal([HEADERS[name] for name in names])
        for names in (FEATURES, LEAKAGE_COLUMNS, HEADERS)
    )
    configured_features = Member("document")["configuration"]["features"].strings
    findings = to_named_columns(
        leakage_columns=f"sort_array(array_intersect(listed, {leakage}))",
        has_target=f"array_contains(listed, {literal(HEADERS[LABEL])})",
        missing_columns=f"sort_array(array_except({allowed}, listed))",
        unknown_columns=f"sort_array(array_except(listed, {known}))",
        has_repeats="size(array_distinct(listed)) < size(listed)",
        wrong_order=f"sort_array(listed) = sort_array({allowed}) AND listed != {allowed}",
        allowed=f"listed = {allowed}",
    )
    return (
        with_pushdown_barrier(
            runs.parse_run_documents(run_files, runs.RUN_MANIFEST),
            listed=configured_features,
        )
        .filter("forall(listed, name -> name IS NOT NULL)")
        .select("run_id", *findings)
    )
