"""Synthetic releases, many with a deliberately invalid model, and the runtimes that serve them."""

import json
import random

from tests.awkward.requests import make_request_body, make_request
from tests.awkward.runs import run_folder
from tests.plain.deliveries import HEADER

VERSIONS = {"runtime": "7.2.8", "frames": "2.0", "learner": "ü1"}
_TREE = [
    {"input": 6, "cut": 0, "left": 1, "right": 2},
    {"p": 0.25, "input": "ignored"},
    {"input": 1, "cut": 0.5, "left": 4, "right": 3},
    {"p": 1},
    {"p": 0.0},
]
_FOREST = {
    "kind": "random_forest",
    "classes": [0, 1],
    "features": HEADER[2:8],
    "means": [300, 310, 1500, 40, 100],
    "scales": [2, 1.5, 180, 10, 60],
    "trees": [_TREE, [{"p": 0.25}]],
}
_LOGISTIC = {
    "kind": "logistic_regression",
    "coefficients": [1, 0, -1, 0.1, 0.2, 0.3, 900, 0.5, -2],
}
_MODEL_OVERRIDES = [
    *({"classes": classes} for classes in ([1, 0], [False, True], None)),
    *({"scales": [2, 1.5, 180, scale, 60]} for scale in (0, -1, "10", None, 10**400)),
    *(
        {"trees": trees}
        for trees in ([], [[]], [["p"]], [[["p"]]], {"0": _TREE}, [[{"p": None}]])
    ),
    *(
        {"trees": [[*_TREE, unreachable_node]]}
        for unreachable_node in ({"p": 1.01}, {"p": True}, {}, {"p": 0})
    ),
    *(
        {"trees": [[_TREE[0] | root_overrides, *_TREE[1:]]]}
        for root_overrides in (
            {"left": 0},
            {"right": 5},
            {"left": 1.0},
            {"input": 8},
            {"cut": "0"},
        )
    ),
    {"features": HEADER[7:1:-1]},
    {"means": [1, 2, 3, 4]},
    {"kind": "boosting"},
    _LOGISTIC,
    _LOGISTIC | {"coefficients": [1] * 8},
]
_INSTALLED_VERSION_OVERRIDES = [
    *(
        {"runtime": runtime}
        for runtime in ("7.2", "7.2.1rc1", "7", "7.20.1", "07.2.8", None)
    ),
    {"frames": "2.0 "},
    {"frames": None, "learner": "Ü1"},
]


def tables(rng: random.Random) -> dict[str, list[dict]]:
    valid_model = json.dumps(_FOREST)
    releases = [
        (json.dumps(spec := _FOREST | overrides), spec["kind"], VERSIONS)
        for overrides in _MODEL_OVERRIDES
    ]
    releases += [
        (text, "random_forest", VERSIONS)
        for text in (valid_model[:-1], "[]", valid_model + "x")
    ]
    releases += [(valid_model, "logistic_regression", VERSIONS)]
    releases += [
        (valid_model, "random_forest", VERSIONS | overrides)
        for overrides in ({"extra": "1"}, {"frames": 2.0})
    ]
    releases += [(valid_model, "random_forest", VERSIONS)] * 40
    files = []
    ledger = []
    num_intact = len(releases) - 38
    for index, (model, kind, versions) in enumerate(releases):
        run_files, entry = run_folder(
            5000 + index, rng, model, kind, versions, index < num_intact
        )
        snapshot_id = index if index < num_intact else num_intact + index % 12
        files += [file | {"snapshot_id": snapshot_id} for file in run_files]
        ledger.append(entry)

    runtimes = [
        (snapshot_id, VERSIONS) for snapshot_id in [*range(num_intact + 13), None]
    ]
    runtimes += [
        (num_intact - 1, versions)
        for versions in [
            *(VERSIONS | overrides for overrides in _INSTALLED_VERSION_OVERRIDES),
            None,
        ]
    ]
    bodies = [
        make_request_body(),
        make_request_body(torque_nm="70"),
        make_request_body(type='"L"', torque_nm="41"),
        make_request_body(torque_nm="2"),
        "{",
    ]
    requests = [
        (runtime_id, text)
        for runtime_id in [*range(len(runtimes) + 1), None]
        for text in bodies
    ]
    requests += [
        (num_intact - 1, make_request_body(torque_nm=str(index / 5)))
        for index in range(400)
    ]
    rows = [
        make_request(request_id, text, rng.uniform(0, 100)) | {"runtime_id": runtime_id}
        for request_id, (runtime_id, text) in enumerate(requests)
    ]
    return {
        "release_files": files,
        "release_ledger": ledger,
        "serving_runtimes": [
            {"runtime_id": runtime_id, "snapshot_id": snapshot_id, "versions": versions}
            for runtime_id, (snapshot_id, versions) in enumerate(runtimes)
        ],
        "runtime_requests": rows + rng.sample(rows, 40),
    }
