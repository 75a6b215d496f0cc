"""Audits and metadata updates over ``run_files``, ``holdout_ledger`` and ``evaluation_attempts``.

These queries never read source, training or holdout rows, and never repair a run.
"""

from pyspark.sql import DataFrame, SparkSession

from wearwise.errors import IntegrityError
from wearwise.functions.sql import literal, to_named_columns
from wearwise.operators import ledger, receipts, runs, runtimes, verification
from wearwise.plans.workspace import Workspace
from wearwise.protocol import ACCESS_COMPLETE
from wearwise.session import run_concurrently, materialize
from wearwise.sources.journal import Journal
from wearwise.sources.storage import output_location
from wearwise.sources.tables import read_table


def _read_run_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "run_files")


def _check_holdout_ownership(entries: DataFrame, written: DataFrame) -> None:
    owners = written.selectExpr("holdout_sha256", "run_id AS owner")
    if (
        conflict := entries.join(owners, "holdout_sha256")
        .filter("NOT owner <=> run_id")
        .first()
    ):
        raise IntegrityError(
            f"Holdout {conflict.holdout_sha256} is run {conflict.owner}'s; the given ledger "
            "is out of date."
        )


def run_identity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each run's ID and configuration hash are consistent with its manifest.

    Two additional flags indicate whether the run beat the baseline and whether the holdout stayed
    unread during model selection.
    """
    return receipts.IDENTITY_AUDIT.report(
        _read_run_files(spark, tables), every_run=True
    )


def feature_allowlist_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each run was trained on the six allowed features, and list any leaked columns.

    Training on identifiers, failure modes or the label causes target leakage, which invalidates the
    run's metrics.
    """
    return receipts.audit_feature_lists(_read_run_files(spark, tables))


def cv_receipt_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check each cross-validation's means, gains and selected model against its fold results."""
    return receipts.CROSS_VALIDATION_AUDIT.report(_read_run_files(spark, tables))


def threshold_receipt_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each threshold receipt belongs to its run and its rates match its counts."""
    return receipts.THRESHOLD_AUDIT.report(_read_run_files(spark, tables))


def final_metrics_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each final receipt belongs to its run and its metrics match its counts."""
    return receipts.FINAL_METRICS_AUDIT.report(_read_run_files(spark, tables))


def model_bundle_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each run's model file is intact and matches both manifests."""
    return receipts.BUNDLE_AUDIT.report(_read_run_files(spark, tables), every_run=True)


def receipt_hash_chain_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find hashes in manifests, final receipts or ledger entries that do not match their file.

    ``problem`` is 'file_missing', 'hash_missing' or 'differs'. Intact runs produce no rows.
    """
    return verification.broken_links(
        _read_run_files(spark, tables), read_table(spark, tables, "holdout_ledger")
    )


def verify_serving_runs(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Check each run's serving eligibility and report the first failed check, if any.

    ``verdict`` is 'servable', 'identity', 'bundle', 'not_evaluated', 'receipt', 'ledger' or
    'hashes'. Each call appends the servable runs, with model, threshold and model hash, as a new
    batch in ``<out>/servable_runs``. Only the latest batch is current.
    """
    entries = read_table(spark, tables, "holdout_ledger")
    eligibility = verification.check_serving_eligibility(
        _read_run_files(spark, tables), entries
    )
    results = materialize(eligibility.drop("evaluation", "run_versions"))
    servable = results.filter("verdict = 'servable'").drop("verdict")
    journal = Journal(
        output_location(spark, out, "serving") / "servable_runs", servable.schema
    )
    journal.append(servable, journal.next_number())
    return results.select("run_id", "snapshot_id", "verdict")


def runtime_compatibility_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check each serving runtime's compatibility with its snapshot's runs, without loading models.

    Both library versions must match the run's; the interpreter may differ only in patch version.
    ``mismatches`` lists the differences, or 'manifest' if the run does not record its versions.
    """
    serving_runtimes = read_table(spark, tables, "serving_runtimes")
    entries = read_table(spark, tables, "holdout_ledger")
    return runtimes.check_compatibility(
        serving_runtimes, _read_run_files(spark, tables), entries
    )


def active_run_registry(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Register the runs in ``<out>/registry`` and return each snapshot's active run.

    The registry has the tables ``runs``, ``pointers`` and ``refused``. Registration is idempotent,
    and the final state does not depend on how the input files are batched or ordered.
    """
    root = output_location(spark, out, "registry") / "registry"
    candidates = materialize(runs.build_registrations(_read_run_files(spark, tables)))
    accepted = candidates.filter("refusal IS NULL").drop("refusal")
    rejected = candidates.filter("refusal IS NOT NULL")
    rejected_journal = Journal(root / "refused", rejected.schema)
    runs_journal = Journal(root / "runs", accepted.schema)
    run_concurrently(
        spark,
        lambda: runs_journal.insert_absent(accepted, ["run_id"]),
        lambda: rejected_journal.insert_absent(rejected, ["run_id", "refusal"]),
    )
    active_runs = runs.get_active_runs(runs_journal.read())
    pointers_journal = Journal(root / "pointers", active_runs.schema)
    pointers_journal.upsert(active_runs, ["snapshot_id"])
    return pointers_journal.latest(["snapshot_id"])


def active_model_info(spark: SparkSession, tables: str) -> DataFrame:
    """Return each snapshot's active model and its holdout metrics.

    ``status`` is 'gate_closed' or the active run's verdict from ``verify_serving_runs``. Model,
    threshold, metrics and the 95% Wilson bounds of precision and recall are null unless the status
    is 'servable', so results from unverified runs are never exposed.
    """
    entries = read_table(spark, tables, "holdout_ledger")
    return verification.active_models(_read_run_files(spark, tables), entries)


def holdout_access_decisions(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Grant at most one attempt access to each holdout, and report why the others were denied.

    Writes the input ledger plus one entry per grant to ``<out>/ledger``. Existing entries are never
    updated, so a later call fails if it would reassign a recorded holdout to another run.
    """
    entries = read_table(spark, tables, "holdout_ledger")
    decisions = materialize(
        ledger.decide_access(read_table(spark, tables, "evaluation_attempts"), entries)
    )
    granted = decisions.filter("decision = 'granted'").selectExpr(
        "holdout_sha256",
        "owner_run_id AS run_id",
        f"{literal(ACCESS_COMPLETE)} AS access_status",
    )
    output_ledger = Workspace(output_location(spark, out, "access")).ledger
    _check_holdout_ownership(granted, output_ledger.read())
    output_ledger.insert_absent(
        entries.unionByName(granted, allowMissingColumns=True), ["holdout_sha256"]
    )
    return decisions


def recover_stopped_evaluations(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Complete ledger entries whose evaluation wrote a valid receipt; flag suspect ones for review.

    ``outcome`` is 'recovered', 'unchanged', 'manual_review' or 'inconsistent'. Entries are upserted
    into ``<out>/ledger``. Existing entries can only transition from started to complete, and the
    job fails if the input ledger has a different owner. The latest batch in
    ``<out>/doubtful_entries`` lists the entries that currently need manual review.
    """
    input_entries = entries = read_table(spark, tables, "holdout_ledger")
    workspace = Workspace(output_location(spark, out, "recovery"))
    if workspace.ledger.next_number() > 0:
        existing_entries = workspace.ledger_entries()
        _check_holdout_ownership(input_entries, existing_entries)
        entries = existing_entries.unionByName(
            input_entries.join(existing_entries, "holdout_sha256", "left_anti")
        )
    recovered = materialize(ledger.recover(entries, _read_run_files(spark, tables)))
    flagged = recovered.filter("outcome IN ('manual_review', 'inconsistent')")
    run_concurrently(
        spark,
        lambda: workspace.ledger.upsert(recovered, ["holdout_sha256"]),
        lambda: Journal(workspace.root / "doubtful_entries", flagged.schema).reissue(
            flagged
        ),
    )
    # Relative to the input ledger, entries completed by an earlier call still count as recovered.
    input_status = input_entries.select(
        "holdout_sha256", *to_named_columns(was_started=ledger.IS_STARTED)
    )
    outcome = to_named_columns(
        outcome="if(was_started AND outcome = 'unchanged', 'recovered', outcome)"
    )
    return recovered.join(input_status, "holdout_sha256").select(
        "holdout_sha256", "run_id", *outcome, "access_status", "final_receipt_sha256"
    )
