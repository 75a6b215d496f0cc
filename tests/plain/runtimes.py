import math

from tests.plain import runs
from tests.plain.deliveries import HEADER
from tests.plain.documents import (
    array,
    holds,
    integer,
    load_object,
    mapping,
    number,
    text,
)
from tests.plain.requests import ENVELOPE, ValidatedRequest
from tests.support import read_input_rows

SOFTWARE = ["runtime", "frames", "learner"]
OUTCOMES = {
    "rejected": "rejected",
    "abstained": "outside_reference_envelope",
    "within_envelope": "within_reference_envelope",
}


def find_version_mismatches(run: runs.Run, installed: dict | None) -> list[str]:
    def versions_match(key: str) -> bool:
        expected, actual = (
            text(versions[key]).split(".")
            for versions in (run.manifest["versions"], installed)
        )
        return expected[:2] == actual[:2] if key == "runtime" else expected == actual

    if not holds(lambda: sorted(mapping(run.manifest["versions"])) == sorted(SOFTWARE)):
        return ["manifest"]
    return [key for key in SOFTWARE if not holds(lambda: versions_match(key))]


def _is_finite_array(values: list, length: int) -> bool:
    return len(array(values)) == length and all(
        abs(number(value)) < 1.7e308 for value in values
    )


def _is_valid_node(node: dict, index: int, node_count: int) -> bool:
    if "p" in mapping(node):
        return 0 <= number(node["p"]) <= 1
    children_ok = all(
        index < integer(node[side]) < node_count for side in ("left", "right")
    )
    return (
        children_ok
        and 0 <= integer(node["input"]) < 8
        and _is_finite_array([node["cut"]], 1)
    )


def _is_loadable(model: dict, kind: str) -> bool:
    signature = model["kind"], list(map(number, model["classes"])), model["features"]
    means, scales = model["means"], model["scales"]
    scaler_ok = (
        _is_finite_array(means, 5) and _is_finite_array(scales, 5) and min(scales) > 0
    )
    if signature != (kind, [0, 1], HEADER[2:8]) or not scaler_ok:
        return False
    if kind != "random_forest":
        return kind == "logistic_regression" and _is_finite_array(
            model["coefficients"], 9
        )
    return array(model["trees"]) and all(
        array(tree)
        and all(
            _is_valid_node(node, index, len(tree)) for index, node in enumerate(tree)
        )
        for tree in model["trees"]
    )


def _score(model: dict, request: ValidatedRequest) -> float:
    scaler_params = zip(ENVELOPE, model["means"], model["scales"])
    features = [float(request.value("type") == category) for category in "LMH"]
    features += [
        (request.value(name) - mean) / scale for name, mean, scale in scaler_params
    ]
    if model["kind"] == "logistic_regression":
        return (
            1 + math.tanh(math.sumprod([*features, 1], model["coefficients"]) / 2)
        ) / 2
    tree_scores = []
    for tree in model["trees"]:
        node = tree[0]
        while "p" not in node:
            node = tree[
                node["left" if features[node["input"]] <= node["cut"] else "right"]
            ]
        tree_scores.append(node["p"])
    return sum(tree_scores) / len(tree_scores)


def states(
    tables_dir: str,
) -> dict[int, tuple[runs.Run | None, str | None, dict | None]]:
    """Map each runtime ID to its active run, error code (None if it can serve) and model."""
    latest_runs = {}
    runtime_states = {}
    ledger = read_input_rows(tables_dir, "release_ledger")
    registered_runs = [
        run
        for run in runs.read_all(tables_dir, "release_files").values()
        if holds(lambda: run.manifest["run_id"] == run.id)
        and isinstance(run.manifest.get("baseline_gate_passed"), bool)
    ]
    for run in sorted(
        registered_runs,
        key=lambda r: (r.files["run_manifest.json"]["modified_at"], r.id),
    ):
        latest_runs[run.files["run_manifest.json"]["snapshot_id"]] = run
    for runtime in read_input_rows(tables_dir, "serving_runtimes"):
        run, error = latest_runs.get(runtime["snapshot_id"]), None
        model = run and load_object(run.texts.get("model.txt"))
        if run is None:
            error = "no_run"
        elif run.verdict(ledger) != "servable":
            error = "unverified"
        elif find_version_mismatches(run, runtime["versions"]):
            error = "incompatible"
        elif not holds(lambda: _is_loadable(model, run.manifest["selected_model"])):
            error = "unloadable"
        runtime_states[runtime["runtime_id"]] = run, error, model
    return runtime_states


def compute_outcomes(tables_dir: str) -> list[dict]:
    runtime_states = states(tables_dir)
    outcomes_by_request = {}
    for row in read_input_rows(tables_dir, "runtime_requests"):
        run, error, model = runtime_states.get(
            row["runtime_id"], (None, "no_run", None)
        )
        request = ValidatedRequest(row["request_body"])
        threshold = None if error else run.manifest["threshold"]
        score = (
            None
            if error or request.fate != "within_envelope"
            else _score(model, request)
        )
        outcomes_by_request[row["request_id"]] = {
            "request_id": row["request_id"],
            "runtime_id": row["runtime_id"],
            "run_id": run and run.id,
            "outcome": error or OUTCOMES[request.fate],
            "threshold": threshold,
            "risk_score": score,
            "predicted_failure": None if score is None else score >= threshold,
        }
    return list(outcomes_by_request.values())
