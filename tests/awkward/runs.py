"""Synthetic run folders, each with at most one corrupted file, plus their ledger and attempts."""

import random
import statistics
from datetime import timedelta

from tests.awkward.edits import corrupt_document
from tests.awkward.readings import make_split_manifest
from tests.awkward.requests import START
from tests.plain.documents import to_pretty_json, sha256
from tests.plain.runs import (
    CANDIDATES,
    COMPLETE,
    FROZEN_FILES,
    DECISION_RULE,
    SELECTION_FILES,
    STARTED,
    hash_key,
    compute_rates,
)
from wearwise.readings import FEATURES, HEADERS

_FILES = (
    *FROZEN_FILES,
    "model.txt",
    "artifact_manifest.json",
    "final_report.md",
    "final_evaluation.json",
)


def _candidates(rng: random.Random) -> dict:
    results = {name: {} for name in CANDIDATES}
    for index, metrics in enumerate(results.values()):
        for metric in ("average_precision", "roc_auc"):
            fold_scores = metrics[f"{metric}_by_fold"] = [
                (index + rng.random()) / 3 for _ in range(5)
            ]
            metrics |= {
                f"{metric}_mean": statistics.mean(fold_scores),
                f"{metric}_std": statistics.pstdev(fold_scores),
            }
        if index:
            pairs = zip(
                metrics["average_precision_by_fold"],
                results["dummy"]["average_precision_by_fold"],
            )
            deltas = metrics["average_precision_delta_vs_dummy_by_fold"] = [
                score - baseline for score, baseline in pairs
            ]
            metrics["average_precision_mean_delta_vs_dummy"] = statistics.mean(deltas)
    return results


def _make_metrics(rows: int, rng: random.Random) -> dict:
    fp, fn, tp = (rng.randrange(2) for _ in range(3))
    tn = rows - fp - fn - tp
    counts = {"tn": tn, "fp": fp, "fn": fn, "tp": tp}
    return (
        counts
        | compute_rates(**counts)
        | {"predicted_positive": fp + tp, "confusion_matrix": [[tn, fp], [fn, tp]]}
    )


def run_folder(
    run_number: int,
    rng: random.Random,
    model_text: str | None = None,
    kind: str = "random_forest",
    versions: dict | None = None,
    intact: bool = False,
) -> tuple[list[dict], dict]:
    """Build a run's files and ledger entry.

    If a file is corrupted, later files may record the hash of either its original or its
    corrupted content.
    """
    snapshot_id = rng.choice([1, run_number % 260])
    texts = {}
    hashes = {}
    file_to_corrupt = rng.choice(
        [*_FILES, *(n for n in _FILES * 2 if "json" in n), None, None]
    )
    is_rehashed = rng.random() < 0.6

    def add_file(name: str, content: dict | str) -> None:
        original_text = texts[name] = (
            content if isinstance(content, str) else to_pretty_json(header | content)
        )
        if name == file_to_corrupt and not intact:
            texts[name] = (
                content + "!"
                if isinstance(content, str)
                else corrupt_document(header | content, rng)
            )
        hashes[hash_key(name)] = sha256(texts[name] if is_rehashed else original_text)

    split = {
        key: section
        for key, section in make_split_manifest(snapshot_id, 18).items()
        if key != "schema_version"
    }
    split["holdout"]["sha256"] = sha256(f"holdout {run_number}")
    split["versions"] = versions or split["versions"]
    configuration = {
        "features": [HEADERS[name] for name in FEATURES],
        "C": 1.0,
        "tolerance": 1e-12,
        "ü": {},
    }
    identity = {
        "configuration_sha256": sha256(to_pretty_json(configuration)),
        "fold_plan_sha256": sha256(str(run_number)),
    }
    identity |= {"schema_version": 1, "versions": split["versions"]}
    training_metadata = {"training_sha256": split["training"]["sha256"]}
    run_id = sha256(to_pretty_json(identity | training_metadata))[:16]
    header = {"schema_version": 1, "run_id": run_id}
    model_selection = {"selected_model": kind, "threshold": 0.25}

    add_file(
        "cv_results.json",
        {
            "folds": 5,
            "fold_plan_sha256": identity["fold_plan_sha256"],
            "candidates": _candidates(rng),
        },
    )
    pooled_metrics = {
        "average_precision_pooled_diagnostic": 0.5,
        "roc_auc_pooled_diagnostic": 1,
    }
    threshold_selection = {
        "selected_model": kind,
        "decision_rule": DECISION_RULE,
        "value": 0.25,
    }
    add_file(
        "threshold_selection.json",
        threshold_selection | {"oof_metrics": _make_metrics(14, rng) | pooled_metrics},
    )
    for name in ("selection_report.md", "model.txt", "final_report.md"):
        add_file(
            name,
            model_text if model_text and name == "model.txt" else f"{name} → {run_id}",
        )
    model_metadata = {
        "model_filename": "model.txt",
        "model_sha256": hashes["model_sha256"],
    }
    add_file(
        "artifact_manifest.json",
        identity | training_metadata | model_selection | model_metadata,
    )
    baseline_gate = {
        "baseline_gate_passed": True,
        "dummy_mean_average_precision": 0.1,
        "selected_mean_average_precision": 0.8,
    }
    manifest = (
        split
        | identity
        | model_selection
        | baseline_gate
        | {
            "configuration": configuration,
            "artifact": model_metadata | {"directory": run_id},
        }
    )
    selection_hashes = {key: hashes[key] for key in map(hash_key, SELECTION_FILES)}
    add_file(
        "run_manifest.json",
        manifest
        | {
            "holdout_accessed_during_selection": False,
            "selection_receipts": selection_hashes,
        },
    )
    frozen_hashes = {key: hashes[key] for key in map(hash_key, FROZEN_FILES)}
    final_evaluation = {
        "model_sha256": hashes["model_sha256"],
        "holdout": {
            "rows": 4,
            "sha256": split["holdout"]["sha256"],
            "application_reads_for_evaluation": 1,
        },
        "selection_receipts": frozen_hashes,
        "outputs": {"report_sha256": hashes["final_report_sha256"]},
        "metrics": _make_metrics(4, rng)
        | {
            "average_precision": 0,
            "roc_auc": 0.9,
            "threshold": 0.25,
            "decision_rule": DECISION_RULE,
        },
    }
    add_file("final_evaluation.json", model_selection | final_evaluation)
    if rng.random() < 0.12 and not intact:
        del texts[rng.choice(_FILES)]

    run_metadata = {
        "run_id": run_id,
        "snapshot_id": snapshot_id,
        "modified_at": START + timedelta(days=rng.randrange(4)),
    }
    files = [
        run_metadata
        | {"file_path": f"{run_id}/{name}", "file_name": name, "file_text": text}
        for name, text in texts.items()
    ]
    entry = {
        "holdout_sha256": split["holdout"]["sha256"],
        "run_id": run_id,
        "access_status": COMPLETE,
    }
    return (
        files,
        entry
        | {
            "final_receipt_sha256": hashes["final_evaluation_sha256"],
            "selection_receipts": frozen_hashes,
        },
    )


def make_attempt(
    attempt_id: int, holdout: str, run_id: str, hours: float = 0, **flags: bool | None
) -> dict:
    attempt = {"attempt_id": attempt_id, "holdout_sha256": holdout, "run_id": run_id}
    return (
        attempt
        | {
            "requested_at": START + timedelta(hours=hours),
            "gate_passed": True,
            "confirmed": True,
        }
        | flags
    )


def tables(rng: random.Random) -> dict[str, list[dict]]:
    runs = [run_folder(run_number, rng) for run_number in range(900)]
    ledger = [entry for _, entry in runs[30:]]
    for entry in rng.sample(ledger, 300):
        faults = [
            {"access_status": status, "final_receipt_sha256": None}
            for status in (STARTED, STARTED, COMPLETE, "x", None)
        ]
        faults += [
            {"run_id": owner_run_id}
            for owner_run_id in (None, "unknown", runs[0][1]["run_id"])
        ]
        faults += [
            {"selection_receipts": hashes}
            for hashes in (
                None,
                entry["selection_receipts"] | {"cv_results_sha256": None},
            )
        ]
        entry.update(rng.choice(faults))
    attempts = []
    for attempt_id in range(500):
        entry, flag_values = rng.choice(ledger), (True, True, True, False, None)
        holdout = rng.choice(
            [entry["holdout_sha256"], "much wanted", f"free {attempt_id % 50}"]
        )
        run_id = rng.choice([entry["run_id"] or "a", "a", "b"])
        hours = rng.randrange(6)
        attempts.append(
            make_attempt(
                attempt_id,
                holdout,
                run_id,
                hours,
                gate_passed=rng.choice(flag_values),
                confirmed=rng.choice(flag_values),
            )
        )
    return {
        "run_files": [file for files, _ in runs for file in files],
        "holdout_ledger": ledger,
        "evaluation_attempts": attempts + attempts[:60],
    }
