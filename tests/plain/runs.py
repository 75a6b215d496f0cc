import re
import statistics
from pathlib import Path

from tests.plain.documents import (
    array,
    try_or_none,
    holds,
    integer,
    load_object,
    number,
    to_pretty_json,
    same,
    sha256,
    text,
)
from tests.support import read_input_rows

CANDIDATES = ("dummy", "logistic_regression", "random_forest")
SELECTION_FILES = ("cv_results.json", "threshold_selection.json", "selection_report.md")
FROZEN_FILES = (*SELECTION_FILES, "run_manifest.json")
STARTED = "holdout_access_started"
COMPLETE = "holdout_evaluation_complete"
DECISION_RULE = "score >= threshold"


def hash_key(file_name: str) -> str:
    return file_name.split(".")[0] + "_sha256"


def _is_close(stated, due: float) -> bool:
    return abs(number(stated) - due) <= 1e-15


def _is_proportion(value) -> bool:
    return 0 <= number(value) <= 1


def _canonical_hash(value) -> str:
    return sha256(re.sub(r'"\\u0000([^"]*)"', r"\1", to_pretty_json(value)))


def compute_rates(tn: int, fp: int, fn: int, tp: int) -> dict[str, float]:
    total = tn + fp + fn + tp or 1
    return {
        "precision": tp / (tp + fp or 1),
        "recall": tp / (tp + fn or 1),
        "f1": 2 * tp / (2 * tp + fp + fn or 1),
        "accuracy": (tp + tn) / total,
        "target_prevalence": (tp + fn) / total,
        "majority_class_accuracy": max((tp + fn) / total, 1 - (tp + fn) / total),
    }


def _check_metrics(
    stated, row_count, num_rates: int, extra_metrics: list[str]
) -> dict[str, bool]:
    rate_names = list(compute_rates(1, 1, 1, 1))[:num_rates]
    values_ok = holds(
        lambda: all(_is_proportion(stated[name]) for name in rate_names + extra_metrics)
        and all(
            integer(stated[name]) >= 0
            for name in ("tn", "fp", "fn", "tp", "predicted_positive")
        )
    )
    if not values_ok:
        return dict.fromkeys(["values_ok", "counts_ok", "rates_ok"], False)
    tn, fp, fn, tp = (stated[name] for name in ("tn", "fp", "fn", "tp"))
    return {
        "values_ok": True,
        "counts_ok": same(stated.get("confusion_matrix"), [[tn, fp], [fn, tp]])
        and same(row_count, tn + fp + fn + tp)
        and stated["predicted_positive"] == fp + tp,
        "rates_ok": all(
            _is_close(stated[name], compute_rates(tn, fp, fn, tp)[name])
            for name in rate_names
        ),
    }


class Run:
    def __init__(self, run_id: str, files: list[dict]) -> None:
        self.id = run_id
        self.files = {file["file_name"]: file for file in files}
        self.texts = {name: file["file_text"] for name, file in self.files.items()}
        self.hashes = {name: sha256(content) for name, content in self.texts.items()}
        self.manifest, self.cv, self.choice, self.bundle, self.final = (
            load_object(self.texts.get(f"{stem}.json"))
            for stem in (
                "run_manifest",
                "cv_results",
                "threshold_selection",
                "artifact_manifest",
                "final_evaluation",
            )
        )

    def identity_checks(self) -> dict[str, bool]:
        manifest = self.manifest
        preserve_literal = "\0{}".format
        raw_manifest = load_object(
            self.texts.get("run_manifest.json"),
            parse_int=preserve_literal,
            parse_float=preserve_literal,
        )

        def compute_run_id() -> str:
            id_fields = {
                key: raw_manifest[key]
                for key in (
                    "configuration_sha256",
                    "fold_plan_sha256",
                    "schema_version",
                    "versions",
                )
            }
            return _canonical_hash(
                id_fields | {"training_sha256": raw_manifest["training"]["sha256"]}
            )[:16]

        return {
            "configuration_ok": holds(
                lambda: manifest["configuration_sha256"]
                == _canonical_hash(raw_manifest["configuration"])
            ),
            "id_ok": holds(lambda: manifest["run_id"] == self.id == compute_run_id()),
            "gate_ok": holds(
                lambda: manifest["baseline_gate_passed"] is True
                and manifest["selected_model"] in CANDIDATES[1:]
                and 0
                <= number(manifest["dummy_mean_average_precision"])
                < number(manifest["selected_mean_average_precision"])
                <= 1
                and _is_proportion(manifest["threshold"])
            ),
            "sealed_ok": holds(
                lambda: manifest["holdout_accessed_during_selection"] is False
            ),
        }

    def cv_checks(self) -> dict[str, bool]:
        results = try_or_none(lambda: self.cv["candidates"])
        model_metrics = [
            (name, metric)
            for name in CANDIDATES
            for metric in ("average_precision", "roc_auc")
        ]

        def get_fold_scores(name: str, metric: str = "average_precision") -> list:
            return array(results[name][f"{metric}_by_fold"])

        def has_valid_deltas(name: str) -> bool:
            deltas = [
                score - baseline
                for score, baseline in zip(
                    get_fold_scores(name), get_fold_scores("dummy")
                )
            ]
            reported_deltas = get_fold_scores(name, "average_precision_delta_vs_dummy")
            reported_mean = results[name]["average_precision_mean_delta_vs_dummy"]
            return (
                len(reported_deltas) == 5
                and all(map(_is_close, reported_deltas, deltas))
                and _is_close(reported_mean, statistics.mean(deltas))
            )

        def select_best_model() -> str | None:
            baseline, logistic, forest = (
                number(results[name]["average_precision_mean"]) for name in CANDIDATES
            )
            name, best_score = (
                (CANDIDATES[2], forest)
                if forest - logistic > 1e-12
                else (CANDIDATES[1], logistic)
            )
            return name if best_score > baseline else None

        folds_ok = holds(
            lambda: all(
                len(get_fold_scores(*pair)) == 5
                and all(map(_is_proportion, get_fold_scores(*pair)))
                for pair in model_metrics
            )
        )
        aggregates = {"mean": statistics.mean, "std": statistics.pstdev}
        return {
            "identity_ok": holds(
                lambda: self.cv["run_id"] == self.id
                and self.cv["folds"] == 5
                and text(self.cv["fold_plan_sha256"])
                == self.manifest["fold_plan_sha256"]
            ),
            "folds_ok": folds_ok,
            "aggregates_ok": folds_ok
            and holds(
                lambda: all(
                    _is_close(
                        results[name][f"{metric}_{stat}"],
                        agg(get_fold_scores(name, metric)),
                    )
                    for name, metric in model_metrics
                    for stat, agg in aggregates.items()
                )
            ),
            "deltas_ok": folds_ok
            and holds(lambda: all(map(has_valid_deltas, CANDIDATES[1:]))),
            "selection_ok": holds(
                lambda: self.manifest["selected_model"] == select_best_model()
            ),
        }

    def threshold_checks(self) -> dict[str, bool]:
        manifest, receipt = self.manifest, self.choice
        identity_ok = holds(
            lambda: (receipt["run_id"], receipt["decision_rule"])
            == (self.id, DECISION_RULE)
            and _is_proportion(receipt["value"])
            and (text(receipt["selected_model"]), receipt["value"])
            == (manifest["selected_model"], number(manifest["threshold"]))
        )
        diagnostics = [
            "average_precision_pooled_diagnostic",
            "roc_auc_pooled_diagnostic",
        ]
        metrics = try_or_none(lambda: receipt["oof_metrics"])
        row_count = try_or_none(lambda: manifest["training"]["rows"])
        return {
            "identity_ok": identity_ok,
            **_check_metrics(metrics, row_count, 3, diagnostics),
        }

    def final_checks(self) -> dict[str, bool]:
        manifest, receipt = self.manifest, self.final
        metrics = try_or_none(lambda: receipt["metrics"])
        row_count = try_or_none(lambda: receipt["holdout"]["rows"])
        return {
            "identity_ok": holds(
                lambda: receipt["run_id"] == self.id
                and text(receipt["selected_model"]) == manifest["selected_model"]
                and number(receipt["threshold"]) == number(manifest["threshold"])
                and number(row_count) == number(manifest["holdout"]["rows"])
                and text(receipt["holdout"]["sha256"]) == manifest["holdout"]["sha256"]
                and text(receipt["model_sha256"])
                == manifest["artifact"]["model_sha256"]
                and number(receipt["holdout"]["application_reads_for_evaluation"]) == 1
            ),
            "rule_ok": holds(
                lambda: metrics["decision_rule"] == DECISION_RULE
                and number(metrics["threshold"]) == number(manifest["threshold"])
            ),
            **_check_metrics(metrics, row_count, 6, ["average_precision", "roc_auc"]),
        }

    def bundle_checks(self) -> dict[str, bool]:
        manifest, bundle = self.manifest, self.bundle
        shared_keys = (
            "schema_version",
            "configuration_sha256",
            "fold_plan_sha256",
            "selected_model",
            "threshold",
            "versions",
        )
        return {
            "identity_ok": holds(
                lambda: bundle["run_id"] == self.id
                and all(same(bundle[key], manifest[key]) for key in shared_keys)
                and same(bundle["training_sha256"], manifest["training"]["sha256"])
            ),
            "model_ok": holds(
                lambda: (bundle["model_filename"], bundle["model_sha256"])
                == ("model.txt", self.hashes["model.txt"])
            ),
            "link_ok": holds(
                lambda: manifest["artifact"]["directory"] == self.id
                and all(
                    manifest["artifact"][key] == text(bundle[key])
                    for key in ("model_filename", "model_sha256")
                )
            ),
        }

    def broken_links(self, ledger: list[dict]) -> set[tuple[str, str, str]]:
        def get_recorded_hash(document: dict, name: str) -> str | None:
            return try_or_none(
                lambda: text(document["selection_receipts"][hash_key(name)])
            )

        links = []
        if self.manifest is not None:
            links += [
                ("manifest", name, get_recorded_hash(self.manifest, name))
                for name in SELECTION_FILES
            ]
        if self.final is not None:
            links += [
                ("final", name, get_recorded_hash(self.final, name))
                for name in FROZEN_FILES
            ]
            links.append(
                (
                    "final",
                    "final_report.md",
                    try_or_none(lambda: text(self.final["outputs"]["report_sha256"])),
                )
            )
        for entry in (entry for entry in ledger if entry["run_id"] == self.id):
            links += [
                ("ledger", name, get_recorded_hash(entry, name))
                for name in FROZEN_FILES
            ]
            if entry["access_status"] == COMPLETE:
                links.append(
                    ("ledger", "final_evaluation.json", entry["final_receipt_sha256"])
                )
        return {
            (
                source,
                name,
                (
                    "hash_missing"
                    if digest is None
                    else "differs" if name in self.hashes else "file_missing"
                ),
            )
            for source, name, digest in links
            if digest != self.hashes.get(name)
        }

    def verdict(self, ledger: list[dict]) -> str:
        if not all(self.identity_checks().values()):
            return "identity"
        if not all(self.bundle_checks().values()):
            return "bundle"
        if "final_evaluation.json" not in self.texts:
            return "not_evaluated"
        if not all(self.final_checks().values()):
            return "receipt"
        expected_entry = (
            self.manifest["holdout"]["sha256"],
            self.id,
            COMPLETE,
            self.hashes["final_evaluation.json"],
        )
        if not any(tuple(entry.values())[:4] == expected_entry for entry in ledger):
            return "ledger"
        return "hashes" if self.broken_links(ledger) else "servable"

    def has_sound_receipt(self, entry: dict) -> bool:
        return holds(
            lambda: (self.final["run_id"], self.final["holdout"]["sha256"])
            == (entry["run_id"], entry["holdout_sha256"])
            and all(
                self.final["selection_receipts"][key]
                == text(entry["selection_receipts"][key])
                for key in map(hash_key, FROZEN_FILES)
            )
            and self.final["outputs"]["report_sha256"] == self.hashes["final_report.md"]
        )


def read_all(tables_dir: str, table: str = "run_files") -> dict[str, Run]:
    files_by_run = {}
    for file in read_input_rows(tables_dir, table):
        files_by_run.setdefault(file["run_id"], []).append(file)
    return {run_id: Run(run_id, files) for run_id, files in files_by_run.items()}


def read_folder(folder: Path) -> Run:
    return Run(
        folder.name,
        [
            {"file_name": path.name, "file_text": path.read_text()}
            for path in folder.glob("[a-z]*.*")
        ],
    )
