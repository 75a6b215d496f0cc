import re
from pathlib import Path
from random import Random
from statistics import NormalDist

import numpy as np
import pytest

from tests.awkward.runs import make_attempt as made_up_attempt
from tests.awkward.runs import run_folder
from tests.plain import runs as plain
from tests.plain.deliveries import HEADER
from tests.plain.documents import array, try_or_none, text
from tests.support import (
    assert_rows_equal,
    get_file_states,
    read_input_rows,
    select_columns,
    collect_rows,
    read_parquet_rows,
    write_table,
)
from wearwise.errors import IntegrityError
from wearwise.plans.registry import queries
from wearwise.plans.workspace import Workspace
from wearwise.sources.storage import Location

AUDITS = {
    "identity": (queries.run_identity_audit, plain.Run.identity_checks, None),
    "bundle": (queries.model_bundle_audit, plain.Run.bundle_checks, None),
    "folds": (queries.cv_receipt_audit, plain.Run.cv_checks, "cv_results.json"),
    "threshold": (
        queries.threshold_receipt_audit,
        plain.Run.threshold_checks,
        "threshold_selection.json",
    ),
    "final": (
        queries.final_metrics_audit,
        plain.Run.final_checks,
        "final_evaluation.json",
    ),
}


@pytest.mark.parametrize("audit", AUDITS)
def test_receipt_audit(spark, tables, audit):
    query, checks, required_file = AUDITS[audit]
    runs = [
        run
        for run in plain.read_all(tables).values()
        if required_file in (None, *run.texts)
    ]
    assert_rows_equal(
        query(spark, tables), [{"run_id": run.id, **checks(run)} for run in runs]
    )


def test_feature_allowlist_audit(spark, tables):
    allowed = HEADER[2:8]
    leakage_columns = {*HEADER[:2], *HEADER[9:]}
    expected = [
        {
            "run_id": run.id,
            "leakage_columns": sorted(leakage_columns & set(features)),
            "has_target": "Machine failure" in features,
            "missing_columns": sorted(set(allowed) - set(features)),
            "unknown_columns": sorted(set(features) - set(HEADER)),
            "has_repeats": len(set(features)) < len(features),
            "wrong_order": sorted(features) == sorted(allowed) and features != allowed,
            "allowed": features == allowed,
        }
        for run in plain.read_all(tables).values()
        if (
            features := try_or_none(
                lambda: [
                    text(name)
                    for name in array(run.manifest["configuration"]["features"])
                ]
            )
        )
        is not None
    ]
    assert_rows_equal(queries.feature_allowlist_audit(spark, tables), expected)


def test_hash_chain_audit(spark, tables):
    ledger = read_input_rows(tables, "holdout_ledger")
    ledger_runs = {
        entry["run_id"]: plain.Run(entry["run_id"], [])
        for entry in ledger
        if entry["run_id"] is not None
    }
    expected = [
        {
            "run_id": run.id,
            "declared_in": declared_in,
            "file_name": name,
            "problem": problem,
        }
        for run in (ledger_runs | plain.read_all(tables)).values()
        for declared_in, name, problem in run.broken_links(ledger)
    ]
    assert_rows_equal(queries.receipt_hash_chain_audit(spark, tables), expected)


def test_verify_serving_runs(spark, tables, out):
    ledger = read_input_rows(tables, "holdout_ledger")
    runs = plain.read_all(tables).values()
    expected = [
        {
            "run_id": run.id,
            "snapshot_id": min(file["snapshot_id"] for file in run.files.values()),
            "verdict": run.verdict(ledger),
        }
        for run in runs
    ]
    assert_rows_equal(queries.verify_serving_runs(spark, tables, out), expected)
    columns = ("run_id", "selected_model", "threshold", "model_sha256")
    servable = [
        run.bundle for run, row in zip(runs, expected) if row["verdict"] == "servable"
    ]
    assert_rows_equal(
        select_columns(read_parquet_rows(out, "servable_runs"), *columns),
        select_columns(servable, *columns),
    )


def test_recovery_completes_only_entries_with_valid_receipt(spark, tables, out):
    runs, expected = plain.read_all(tables), []
    for entry in read_input_rows(tables, "holdout_ledger"):
        run = runs.get(entry["run_id"])
        receipt_hash = (
            run.hashes["final_evaluation.json"]
            if run and run.has_sound_receipt(entry)
            else None
        )
        completed_entry = entry | {
            "access_status": plain.COMPLETE,
            "final_receipt_sha256": receipt_hash,
        }
        if entry["access_status"] == plain.STARTED:
            expected.append(
                completed_entry | {"outcome": "recovered"}
                if receipt_hash
                else entry | {"outcome": "manual_review"}
            )
        else:
            expected.append(
                entry
                | {
                    "outcome": (
                        "unchanged"
                        if receipt_hash and entry == completed_entry
                        else "inconsistent"
                    )
                }
            )

    actual_df = queries.recover_stopped_evaluations(spark, tables, out)
    assert_rows_equal(actual_df, select_columns(expected, *actual_df.columns))
    ledger_columns = (
        "holdout_sha256",
        "run_id",
        "access_status",
        "final_receipt_sha256",
        "selection_receipts",
    )
    assert_rows_equal(
        read_parquet_rows(out, "ledger"), select_columns(expected, *ledger_columns)
    )
    unresolved = [
        row for row in expected if row["outcome"] in ("manual_review", "inconsistent")
    ]
    assert_rows_equal(read_parquet_rows(out, "doubtful_entries"), unresolved)


def test_rerunning_recovery_preserves_recovered_entries(spark, tmp_path, out):
    (first_files, first_entry), (second_files, second_entry) = (
        run_folder(n, Random(n), intact=True) for n in (1, 2)
    )
    interrupted_entries = [
        e | {"access_status": plain.STARTED, "final_receipt_sha256": None}
        for e in (first_entry, second_entry)
    ]
    workspace = Workspace(Location(spark, out))

    def run_recovery(ledger, files):
        write_table(tmp_path, "holdout_ledger", ledger)
        queries.recover_stopped_evaluations(
            spark, write_table(tmp_path, "run_files", files), out
        )
        unresolved = read_parquet_rows(
            max(Path(out, "doubtful_entries").glob("instalment=*"))
        )
        return {row["run_id"]: row["outcome"] for row in unresolved}

    assert run_recovery(interrupted_entries, first_files) == {
        second_entry["run_id"]: "manual_review"
    }
    assert run_recovery(interrupted_entries, second_files) == {
        first_entry["run_id"]: "inconsistent"
    }
    assert_rows_equal(workspace.ledger_entries(), [first_entry, second_entry])
    assert run_recovery(interrupted_entries, first_files + second_files) == {}
    before = get_file_states(out)
    run_recovery(interrupted_entries, first_files + second_files)
    with pytest.raises(IntegrityError, match="out of date"):
        run_recovery([interrupted_entries[0] | {"run_id": "usurper"}], first_files)
    assert get_file_states(out) == before


def test_audits_accept_arbitrarily_large_integer_counts(spark, tmp_path):
    validity_by_literal = {
        "1" + "0" * 20: True,
        "9" * 60: True,
        "1" + "0" * 20 + ".0": False,
        "1e20": False,
    }
    base_files, _ = run_folder(1, Random(1), intact=True)
    files = [
        file
        | {
            "run_id": count,
            "file_text": re.sub(r'"tn": \d+', f'"tn": {count}', file["file_text"]),
        }
        for count in validity_by_literal
        for file in base_files
    ]
    for audit in (queries.threshold_receipt_audit, queries.final_metrics_audit):
        actual_df = audit(spark, write_table(tmp_path, "run_files", files))
        assert (
            dict(actual_df.select("run_id", "values_ok").collect())
            == validity_by_literal
        )


def expected_pointers(tables):
    history_by_snapshot = {}
    for run in plain.read_all(tables).values():
        if (
            run.manifest
            and run.manifest.get("run_id") == run.id
            and isinstance(
                gate_passed := run.manifest.get("baseline_gate_passed"), bool
            )
        ):
            file = run.files["run_manifest.json"]
            history_by_snapshot.setdefault(file["snapshot_id"], []).append(
                (file["modified_at"], run.id, gate_passed)
            )
    return [
        {
            "snapshot_id": snapshot_id,
            "run_count": len(history),
            "passed_runs": sum(gate_passed for *_, gate_passed in history),
        }
        | dict(zip(("activated_at", "active_run_id", "gate_passed"), max(history)))
        for snapshot_id, history in history_by_snapshot.items()
    ]


def test_registry_points_to_latest_run(spark, tables, out):
    assert_rows_equal(
        queries.active_run_registry(spark, tables, out), expected_pointers(tables)
    )
    manifests = [
        file
        for file in read_input_rows(tables, "run_files")
        if file["file_name"] == "run_manifest.json"
    ]
    registry_rows = read_parquet_rows(out, "registry", "runs") + read_parquet_rows(
        out, "registry", "refused"
    )
    assert_rows_equal(
        select_columns(registry_rows, "run_id"), select_columns(manifests, "run_id")
    )


def test_registry_handles_late_arriving_and_duplicate_runs(
    spark, data_folder, tmp_path, out
):
    full_dir = str(data_folder / "sf0.01")
    files = sorted(
        read_input_rows(full_dir, "run_files"), key=lambda file: file["modified_at"]
    )
    queries.active_run_registry(
        spark, write_table(tmp_path / "new", "run_files", files[300:]), out
    )
    backfill_dir = write_table(tmp_path / "old", "run_files", files[:400])
    assert_rows_equal(
        queries.active_run_registry(spark, backfill_dir, out),
        expected_pointers(full_dir),
    )
    before = get_file_states(out)
    assert_rows_equal(
        queries.active_run_registry(spark, full_dir, out), expected_pointers(full_dir)
    )
    assert get_file_states(out) == before


def test_holdout_grants_are_recorded_once_and_never_revoked(spark, tmp_path, out):
    def write_inputs(name, attempts):
        write_table(
            tmp_path / name,
            "holdout_ledger",
            [{"holdout_sha256": "spent", "run_id": "old"}],
        )
        return write_table(tmp_path / name, "evaluation_attempts", attempts)

    attempts = [
        made_up_attempt(1, "free", "a", 5),
        made_up_attempt(2, "free", "b", 6),
        made_up_attempt(3, "spent", "a"),
    ]
    decisions = collect_rows(
        queries.holdout_access_decisions(spark, write_inputs("first", attempts), out)
    )
    assert {
        entry["holdout_sha256"]: entry["run_id"]
        for entry in read_parquet_rows(out, "ledger")
    } == {
        "spent": "old",
        "free": "a",
    }

    before = get_file_states(out)
    assert_rows_equal(
        queries.holdout_access_decisions(spark, write_inputs("again", attempts), out),
        decisions,
    )
    with pytest.raises(IntegrityError, match="out of date"):
        queries.holdout_access_decisions(
            spark,
            write_inputs("late", [*attempts, made_up_attempt(4, "free", "c", 1)]),
            out,
        )
    assert get_file_states(out) == before


def wilson_bounds(successes, trials):
    """Return the 95% Wilson score interval (z = 1.96) by solving its quadratic equation."""
    if trials == 0:
        return None, None
    p_hat = successes / trials
    z2_over_n = NormalDist().inv_cdf(0.975) ** 2 / trials
    return sorted(np.roots([1 + z2_over_n, -2 * p_hat - z2_over_n, p_hat**2]))


def test_model_info_is_populated_only_for_servable_active_runs(spark, tables):
    ledger = read_input_rows(tables, "holdout_ledger")
    runs = plain.read_all(tables)
    pointers = {
        pointer["snapshot_id"]: pointer for pointer in expected_pointers(tables)
    }
    for actual in collect_rows(queries.active_model_info(spark, tables)):
        pointer = pointers.pop(actual.pop("snapshot_id"))
        run = runs[pointer["active_run_id"]]
        status = run.verdict(ledger) if pointer["gate_passed"] else "gate_closed"
        assert (actual.pop("run_id"), actual.pop("status")) == (run.id, status)
        expected = dict.fromkeys(actual)
        if status == "servable":
            expected = (
                run.final
                | run.final["metrics"]
                | {"holdout_rows": run.final["holdout"]["rows"]}
            )
            for metric, error_key in (("precision", "fp"), ("recall", "fn")):
                low, high = wilson_bounds(
                    expected["tp"], expected["tp"] + expected[error_key]
                )
                expected |= {
                    f"{metric}_rate": expected[metric],
                    f"{metric}_wilson_low": low,
                    f"{metric}_wilson_high": high,
                }
        assert actual == pytest.approx({name: expected[name] for name in actual})
    assert not pointers
