"""Training jobs. They receive only training rows and never access the holdout."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from wearwise.errors import ContractError, IntegrityError
from wearwise.functions import rates
from wearwise.functions.digests import fingerprint
from wearwise.functions.json_text import to_canonical_json
from wearwise.functions.sql import literal, to_named_columns
from wearwise.models import bundle, cross_validation
from wearwise.operators import (
    binned_metrics,
    metrics,
    runs,
    splitting,
    validation,
    verification,
)
from wearwise.operators.manifests import SECTIONS
from wearwise.plans.split.job import (
    PARTITION_COLUMNS,
    compute_partition_identity,
    publish_fold_plan,
)
from wearwise.plans.training import receipts
from wearwise.plans.workspace import Workspace
from wearwise.protocol import BASELINE, FOREST, SCHEMA_VERSION
from wearwise.readings import LABEL, PARTITION_CONTRACT, USABLE
from wearwise.session import (
    run_concurrently,
    materialize,
    ensure_parallelism,
    get_shuffle_partitions,
)
from wearwise.sources.storage import Location

# Fallback when no threshold can be selected by F1; it is neutral under balanced class weights.
NEUTRAL_THRESHOLD = 0.5

CURVE = "out_of_fold_curve"
_CURVE_COUNTS = ("threshold", "bad", "good", *metrics.CONFUSION_COLUMNS)
_CURVE_IDENTITY = {
    "rows": "count(*)",
    "sha256": fingerprint([*_CURVE_COUNTS, *rates.DECISION_RATES]),
}


class _SelectionResult(NamedTuple):
    """Per-fold candidate metrics, plus the best model and threshold if the baseline gate passed."""

    per_fold: list[Row]
    model: bundle.Model | None = None
    selection: dict | None = None
    curve: DataFrame | None = None
    curve_identity: dict | None = None


def _choose_threshold(
    scores_df: DataFrame, model_name: str
) -> tuple[dict, DataFrame, dict]:
    """Select the best threshold and return its receipt, the score curve and the curve identity."""
    model_scores_df = scores_df.selectExpr(
        f"{literal(model_name)} AS candidate", LABEL, f"{model_name} AS score"
    )
    curve_df = materialize(metrics.compute_score_curve(model_scores_df, ["candidate"]))
    points_df = curve_df.select(
        *_CURVE_COUNTS, *to_named_columns(**rates.DECISION_RATES)
    )
    best_point, pooled_metrics = run_concurrently(
        scores_df.sparkSession,
        metrics.best_thresholds(curve_df, ["candidate"]).first,
        points_df.select(
            *to_named_columns(**metrics.RANKING_METRICS, **_CURVE_IDENTITY)
        ).first,
    )
    identity = {key: pooled_metrics[key] for key in _CURVE_IDENTITY}
    return (
        receipts.threshold_selection(model_name, best_point, pooled_metrics),
        points_df,
        identity,
    )


def _select_model(folds_df: DataFrame) -> _SelectionResult:
    cv_result = cross_validation.cross_validate(folds_df, fit_final=True)
    fold_metrics_df = materialize(cv_result.compare())
    fold_metrics, (selected_model,) = run_concurrently(
        folds_df.sparkSession,
        fold_metrics_df.collect,
        metrics.choose_model(fold_metrics_df).select("chosen").first,
    )
    if selected_model is None:
        return _SelectionResult(fold_metrics)
    return _SelectionResult(
        fold_metrics,
        cv_result.final_models[selected_model],
        *_choose_threshold(cv_result.scores, selected_model),
    )


def _render_run_files(
    result: _SelectionResult, identity: Mapping, sections: Mapping
) -> dict[str, str]:
    """Return the contents of each run file, keyed by filename."""
    run_id = bundle.compute_run_id(identity)
    selection = result.selection
    selected_model = result.model and result.model.kind
    header = {"schema_version": SCHEMA_VERSION, "run_id": run_id}
    cv_receipt = receipts.build_cross_validation_receipt(
        result.per_fold, identity["fold_plan_sha256"]
    )
    mean_aps = {
        name: stats["average_precision_mean"]
        for name, stats in cv_receipt["candidates"].items()
    }
    file_contents = {
        runs.CV_RESULTS.name: to_canonical_json(header | cv_receipt),
        runs.SELECTION_REPORT.name: receipts.render_selection_report(
            run_id, cv_receipt, selection
        ),
    }
    manifest = {
        **header,
        **sections,
        **{
            key: identity[key]
            for key in ("configuration_sha256", "fold_plan_sha256", "versions")
        },
        "configuration": bundle.CONFIGURATION,
        "holdout_accessed_during_selection": False,
        "baseline_gate_passed": selected_model is not None,
        "selected_model": selected_model,
        "dummy_mean_average_precision": mean_aps[BASELINE],
    }
    if selected_model:
        file_contents[runs.THRESHOLD_SELECTION.name] = to_canonical_json(
            header | selection
        )
        file_contents |= bundle.serialize_bundle(
            result.model, identity, selection["value"]
        )
        manifest |= {
            "selected_mean_average_precision": mean_aps[selected_model],
            "threshold": selection["value"],
            CURVE: result.curve_identity,
            "artifact": {
                "directory": run_id,
                "model_filename": runs.MODEL.name,
                **receipts.hashes(file_contents, [runs.MODEL]),
            },
        }
    manifest["selection_receipts"] = receipts.hashes(
        file_contents, runs.SELECTION_FILES
    )
    return file_contents | {runs.RUN_MANIFEST.name: to_canonical_json(manifest)}


def train(
    training_df: DataFrame, workspace: Workspace, split_manifest: Mapping | None = None
) -> str:
    """Compare the candidates, publish and activate the run, and return its id.

    If no model beats the baseline, the run is published without a model. Retraining on the same
    rows recomputes the same run and fails unless every stored file matches the new output.
    """
    validation.require_columns(training_df, PARTITION_CONTRACT)
    usable_df = training_df.filter(USABLE).select(*PARTITION_COLUMNS)
    training_identity, folds_df = run_concurrently(
        workspace.spark,
        lambda: compute_partition_identity(
            usable_df, split_manifest and split_manifest["training"]
        ),
        lambda: ensure_parallelism(splitting.with_folds(usable_df), "row_id"),
    )
    result, (fold_plan_sha256, _) = run_concurrently(
        workspace.spark,
        lambda: _select_model(folds_df),
        lambda: publish_fold_plan(folds_df, workspace.root),
    )
    identity = bundle.build_run_identity(
        workspace.spark, training_identity["sha256"], fold_plan_sha256
    )
    sections = (
        {name: split_manifest[name] for name in SECTIONS}
        if split_manifest
        else {"training": training_identity}
    )
    run_id = bundle.compute_run_id(identity)
    folder = workspace.run_folder(run_id)
    tables = {CURVE: result.curve} if result.model else {}
    is_rerun = folder.exists()
    folder.publish_texts(_render_run_files(result, identity, sections), **tables)
    if is_rerun and tables:
        read_verified_curve(folder)
    workspace.activate(run_id)
    return run_id


def get_or_train_run(training_df: DataFrame, workspace: Workspace) -> dict:
    """Return the active run's manifest, training first unless that run matches these rows."""
    matches_active_run = workspace.active_run_id() and (
        workspace.active_manifest()["training"]
        == compute_partition_identity(training_df.filter(USABLE))
    )
    if not matches_active_run:
        train(training_df, workspace)
    return workspace.active_manifest()


def read_verified_curve(folder: Location) -> DataFrame:
    """Read a run's curve and verify its fingerprint and best threshold against the manifest."""
    manifest = (folder / runs.RUN_MANIFEST.name).read_json()
    points_df = (folder / CURVE).read_table()
    slice_expr = (
        f"pmod(xxhash64(threshold), {get_shuffle_partitions(folder.spark)}) AS slice"
    )
    curve_df = points_df.selectExpr(*_CURVE_COUNTS, slice_expr, "fn + tp AS failures")
    identity, best_point = run_concurrently(
        folder.spark,
        points_df.select(*to_named_columns(**_CURVE_IDENTITY)).first,
        metrics.best_thresholds(curve_df, ["failures"]).first,
    )
    if (
        identity.asDict() != manifest.get(CURVE)
        or best_point.threshold != manifest["threshold"]
    ):
        raise IntegrityError(
            f"The curve in {folder.path} is not the one that chose its threshold."
        )
    return points_df


def verify_selection(workspace: Workspace, run_id: str) -> None:
    """Raise unless the run's identity, receipts, bundle and hash chain all pass their audits."""
    audit_df = verification.find_selection_failures(
        workspace.run_files(run_id), workspace.ledger_entries()
    )
    if failed_audits := audit_df.first().faults:
        raise IntegrityError(
            f"Run {run_id} fails these audits: {', '.join(failed_audits)}."
        )


def store_forest(training_df: DataFrame, folder: Location) -> bundle.ScoringModel:
    """Fit and store a random forest on usable training rows, then reload, smoke-test and return it.

    The threshold approximately maximizes F1 on out-of-bag scores, which avoids fitting another
    forest. A stored forest is reused if its rows and configuration match, and rejected otherwise.
    """
    identity = bundle.build_run_identity(
        folder.spark,
        compute_partition_identity(training_df)["sha256"],
        fold_plan_sha256=None,
    )
    if not folder.exists():
        training_df = ensure_parallelism(
            training_df.select(*PARTITION_COLUMNS), "row_id"
        )
        model = cross_validation.fit_final_model(training_df, FOREST)
        if model is None:
            raise ContractError(
                "A forest that is to decide anything needs rows of both classes."
            )
        oob_df = training_df.select(
            "row_id", LABEL, model.out_of_bag_risk().alias("score")
        )
        scores_df = materialize(
            oob_df.selectExpr("*", f"{literal(FOREST)} AS candidate")
        ).dropna()
        best_point = binned_metrics.find_best_thresholds(
            scores_df, ["candidate"]
        ).first()
        threshold = best_point.threshold if best_point else NEUTRAL_THRESHOLD
        folder.publish_texts(bundle.serialize_bundle(model, identity, threshold))
    loaded_model = bundle.load_bundle(folder)
    manifest = (folder / runs.ARTIFACT_MANIFEST.name).read_json()
    if loaded_model.run_id != bundle.compute_run_id(
        identity | {"versions": manifest["versions"]}
    ):
        raise IntegrityError(f"The model in {folder.path} has the wrong identity.")
    loaded_model.probe(training_df)
    return loaded_model
