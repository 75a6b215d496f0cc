"""Final evaluation: score the holdout once with the active run's frozen model and threshold."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from wearwise.errors import BaselineGateError, HoldoutAccessError, IntegrityError
from wearwise.functions.digests import text_sha256
from wearwise.functions.json_text import to_canonical_json
from wearwise.functions.sql import literal
from wearwise.models.bundle import ScoringModel, load_bundle
from wearwise.operators import ledger, metrics, runs
from wearwise.plans.split.job import PARTITION_COLUMNS, compute_partition_identity
from wearwise.plans.training import receipts
from wearwise.plans.training.job import verify_selection
from wearwise.plans.workspace import Workspace
from wearwise.protocol import (
    ACCESS_COMPLETE,
    ACCESS_STARTED,
    DECISION_RULE,
    SCHEMA_VERSION,
)
from wearwise.session import materialize
from wearwise.sources.tables import create_local_df


def _require_unused_holdout(ledger_df: DataFrame, holdout_sha256: str) -> None:
    if entry := ledger_df.filter(f"holdout_sha256 = {literal(holdout_sha256)}").first():
        raise HoldoutAccessError(
            f"This holdout has already been used by run {entry.run_id}."
        )


def holdout_reads(workspace: Workspace, holdout_sha256: str) -> int:
    """Count the reservations recorded in the ledger for this holdout."""
    entries_df = workspace.ledger.read().filter(
        f"holdout_sha256 = {literal(holdout_sha256)}"
    )
    return entries_df.filter(ledger.IS_STARTED).count()


def _recover_from_receipt(workspace: Workspace, run_id: str, entry: DataFrame) -> None:
    """Complete a pending ledger entry from the run's receipt; raise if it has no valid receipt."""
    recovered_df = materialize(ledger.recover(entry, workspace.run_files(run_id)))
    match recovered_df.first().outcome:
        case "recovered":
            workspace.ledger.upsert(recovered_df, ["holdout_sha256"])
        case "manual_review":
            raise HoldoutAccessError(
                f"Run {run_id} reserved the holdout but left no sound receipt; it stays blocked."
            )
        case "inconsistent":
            raise IntegrityError(
                f"The ledger and the final receipt of run {run_id} disagree."
            )


def _measure(model: ScoringModel, holdout: DataFrame) -> dict:
    scores_df = model.score(holdout).withColumnRenamed("p_failure", "score")
    metrics_df = materialize(metrics.compute_final_metrics(scores_df, model.threshold))
    metrics_row = metrics_df.first()
    intervals = metrics.compute_wilson_intervals(metrics_df).collect()
    return {
        **receipts.extract_decision_metrics(metrics_row),
        **{
            name: metrics_row[name]
            for name in ("accuracy", "average_precision", "roc_auc")
        },
        **{
            f"{row.metric}_wilson_95": [row.wilson_low, row.wilson_high]
            for row in intervals
        },
        "target_prevalence": metrics_row.prevalence,
        "majority_class_accuracy": metrics_row.majority_accuracy,
        "threshold": model.threshold,
        "decision_rule": DECISION_RULE,
    }


def _render_report(run_id: str, rows: int, final_metrics: Mapping) -> str:
    table_body = "\n".join(
        f"| {name} | {value} |" for name, value in sorted(final_metrics.items())
    )
    return (
        f"# Run {run_id}\n\n"
        f"The frozen model and threshold were applied once to {rows} sealed rows.\n\n"
        f"| Figure | Value |\n|---|---|\n{table_body}\n\n"
        "Scores rank risks. They are not calibrated probabilities, as the classes were balanced.\n"
    )


def evaluate(
    workspace: Workspace,
    training: DataFrame,
    load_holdout: Callable[[], DataFrame],
    *,
    confirmed: bool = False,
    choose_rows: Callable[[DataFrame], DataFrame] = lambda holdout: holdout,
) -> dict:
    """Evaluate the active run and return its receipt.

    ``training`` is used only to smoke-test the model. ``load_holdout`` is called only after the run
    passes its audits, and never if the run already has a ledger entry. The holdout is reserved
    before scoring and the reservation is never released: an interrupted evaluation is recovered
    from its receipt, or stays blocked if there is none.

    The ledger identifies the holdout by a hash of all its stored rows. ``choose_rows`` selects the
    rows to score after hashing, so filtering cannot make a consumed holdout appear unused.
    """
    manifest = workspace.active_manifest()
    run_id = manifest["run_id"]
    pinned_holdout = manifest.get("holdout")
    run_dir = workspace.run_folder(run_id)
    next_segment = workspace.ledger.next_number()
    receipt_file = run_dir / runs.FINAL_EVALUATION.name
    ledger_df = workspace.ledger_entries(next_segment)
    if manifest.get("baseline_gate_passed") is not True:
        raise BaselineGateError(
            f"Run {run_id} did not beat the baseline, so it may not use the holdout."
        )
    verify_selection(workspace, run_id)

    run_entry_df = ledger_df.filter(f"run_id = {literal(run_id)}")
    if not run_entry_df.isEmpty():
        _recover_from_receipt(workspace, run_id, run_entry_df)
        return receipt_file.read_json()
    if receipt_file.exists():
        raise IntegrityError(
            f"Run {run_id} has a final receipt that the ledger does not know."
        )
    if pinned_holdout:
        _require_unused_holdout(ledger_df, pinned_holdout["sha256"])
    if not confirmed:
        raise HoldoutAccessError(
            "The final evaluation spends the holdout for good and has to be confirmed."
        )
    model = load_bundle(run_dir, run_id)
    model.probe(training)

    holdout_df = materialize(load_holdout().select(*PARTITION_COLUMNS))
    identity = compute_partition_identity(holdout_df, pinned_holdout)
    _require_unused_holdout(ledger_df, identity["sha256"])
    frozen_hashes = receipts.hashes(
        {file.name: (run_dir / file.name).read_text() for file in runs.FROZEN_FILES},
        runs.FROZEN_FILES,
    )

    def record_access(segment_number: int, **fields: str) -> None:
        entry = {
            "holdout_sha256": identity["sha256"],
            "run_id": run_id,
            "selection_receipts": frozen_hashes,
            **fields,
        }
        workspace.ledger.append(
            create_local_df(workspace.spark, [entry], workspace.ledger.schema),
            segment_number,
        )

    # Optimistic concurrency: this write fails if the ledger has changed since it was read.
    record_access(next_segment, access_status=ACCESS_STARTED)
    final_metrics = _measure(model, choose_rows(holdout_df))
    scored_count = sum(final_metrics[name] for name in metrics.CONFUSION_COLUMNS)
    report = _render_report(run_id, scored_count, final_metrics)
    receipt = {
        "schema_version": SCHEMA_VERSION,
        **{key: manifest[key] for key in ("run_id", "selected_model", "threshold")},
        "model_sha256": manifest["artifact"]["model_sha256"],
        "holdout": {
            "sha256": identity["sha256"],
            "stored_rows": identity["rows"],
            "rows": scored_count,
            "application_reads_for_evaluation": holdout_reads(
                workspace, identity["sha256"]
            ),
        },
        "selection_receipts": frozen_hashes,
        "metrics": final_metrics,
        "outputs": {
            "report_filename": runs.FINAL_REPORT.name,
            "report_sha256": text_sha256(report),
        },
    }
    (run_dir / runs.FINAL_REPORT.name).publish_text(report)
    receipt_file.publish_json(receipt)
    record_access(
        workspace.ledger.next_number(),
        access_status=ACCESS_COMPLETE,
        final_receipt_sha256=text_sha256(to_canonical_json(receipt)),
    )
    return receipt
