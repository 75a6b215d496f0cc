"""Synthetic readings, with their training/holdout splits, manifests and logged scores."""

import math
import random

from tests.awkward.edits import corrupt_document
from tests.plain.documents import to_pretty_json, sha256
from wearwise.readings import HEADERS, MODELLING_COLUMNS, FAILURE_MODES

_EDGE_CASE_MEASUREMENTS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    80.0,
    305.0,
    1e300,
)
_EDGE_CASE_CELLS = {
    "udi": (None, 0, -3, 1),
    "product_id": (None, "", "\u00a0\t", "L00001", "L00001\n", "l00001", "L٠٠٠٠١"),
    "product_type": (None, "", "\u2003", "l", "L ", "X"),
    **dict.fromkeys(
        ("air_temperature_k", "process_temperature_k", "torque_nm"),
        _EDGE_CASE_MEASUREMENTS,
    ),
    **dict.fromkeys(
        ("rotational_speed_rpm", "tool_wear_min"),
        (None, -1, 260, 3000, 2**63 - 1, -(2**63)),
    ),
    **dict.fromkeys(("machine_failure", *FAILURE_MODES), (None, 1, 2, -1)),
}


def make_reading(
    row_id: int, snapshot_id: int, rng: random.Random, **overrides
) -> dict:
    """Build a valid source row in which high torque makes a machine failure likely."""
    product_type = rng.choice("LLMH")
    torque = round(rng.uniform(4, 76), 1)
    failed = int(rng.random() < (0.9 if torque > 62 else 0.03))
    return {
        "row_id": row_id,
        "snapshot_id": snapshot_id,
        "udi": abs(row_id) + 1,
        "product_id": f"{product_type}{row_id % 100_000:05d}",
        "product_type": product_type,
        "air_temperature_k": round(rng.uniform(296, 304), 1),
        "process_temperature_k": round(rng.uniform(306, 313), 1),
        "rotational_speed_rpm": int(2600 - 15 * torque + rng.randrange(200)),
        "torque_nm": torque,
        "tool_wear_min": rng.randrange(250),
        "machine_failure": failed,
        **dict.fromkeys(FAILURE_MODES, 0),
        "osf": failed,
        "fold": rng.randrange(5),
        **overrides,
    }


def _make_source_rows(rng: random.Random) -> list[dict]:
    """Build skewed source rows.

    Snapshot 1 holds half of the rows, mostly duplicates of a single reading. The last snapshots
    are degenerate cases.
    """
    sizes = {1: 1200, 2: 400, **dict.fromkeys(range(3, 43), 18), 43: 2, 44: 1}
    snapshots = [snapshot for snapshot, size in sizes.items() for _ in range(size)]
    ids = iter(rng.sample(range(-100_000, 400_000), len(snapshots) + 40))
    rows = [make_reading(next(ids), snapshot, rng) for snapshot in snapshots]
    for row in rows[1:850]:
        row.update(rows[0], row_id=row["row_id"], fold=row["fold"])
    for row in rng.sample(rows[:1700], 300):
        for column in rng.sample(list(_EDGE_CASE_CELLS), rng.choice([1, 1, 3])):
            row[column] = rng.choice(_EDGE_CASE_CELLS[column])
    rows += [
        row | {"row_id": next(ids), "snapshot_id": 45}
        for row in rows
        if row["snapshot_id"] == 4
    ]
    rows += [
        dict.fromkeys(rows[0]) | {"row_id": next(ids), "snapshot_id": 46}
        for _ in range(2)
    ]
    constant_reading = make_reading(0, 47, rng)
    rows += [
        constant_reading
        | {"row_id": next(ids), "machine_failure": n % 2, "fold": n % 5}
        for n in range(12)
    ]
    return [*rows, make_reading(2**63 - 2, 1, rng)]


def make_split_manifest(snapshot_id: int, rows: int) -> dict:
    def make_partition_entry(name: str, row_count: int) -> dict:
        columns = [HEADERS[column] for column in MODELLING_COLUMNS]
        return {
            "filename": name,
            "rows": row_count,
            "sha256": sha256(f"{name}{snapshot_id}"),
            "columns": columns,
        }

    split_config = {
        "method": "cut",
        "random_state": 42,
        "holdout_fraction": 0.2,
        "stratified_by": "Machine failure",
    }
    return {
        "schema_version": 1,
        "source": {
            "filename": "readings.csv",
            "sha256": sha256(str(snapshot_id)),
            "rows": rows,
        },
        "split": split_config | {"rows_sorted_within_partitions": True},
        "training": make_partition_entry("train.csv", rows - math.ceil(rows / 5)),
        "holdout": make_partition_entry("holdout.csv", math.ceil(rows / 5))
        | {"access_policy": "sealed"},
        "versions": {"runtime": "1.0", "größe": "2"},
    }


def _scores(
    training: list[dict], holdout: list[dict], rng: random.Random
) -> list[dict]:
    rows = []
    for row in training + holdout[:5]:
        base_score = rng.random() ** (0.5 if row["machine_failure"] == 1 else 2)
        scores = {
            "dummy": 0.1,
            "logistic_regression": base_score,
            "random_forest": round(base_score, 1),
        }
        # Add candidates whose scores fall in a single histogram bin or cover only one class.
        scores |= {"Crowded ": 0.5 + base_score * 1e-7} | (
            {"one class": base_score} if row["machine_failure"] == 0 else {}
        )
        rows += [
            row | {"candidate": name, "score": score} for name, score in scores.items()
        ]
    for row in rng.sample(rows, 200):
        edge_cases = {
            "score": (None, math.nan, -0.0, 0.0, 1.0, 1.5, 5e-324),
            "fold": (None, 0, 5),
            "machine_failure": (None, 2),
        }
        column = rng.choice(list(edge_cases))
        row[column] = rng.choice(edge_cases[column])
    return rows[20:] + rng.sample(rows, 20) + rows[-1:] * 300


def tables(rng: random.Random) -> dict[str, list[dict]]:
    source = _make_source_rows(rng)
    holdout = [dict(row) for index, row in enumerate(source) if index % 18 < 4]
    training = [dict(row) for index, row in enumerate(source) if index % 18 >= 4]
    training = training[6:] + holdout[:4] + [make_reading(10**12, 99, rng)]
    training = [row for row in training if row["snapshot_id"] != 20]
    for row in rng.sample(training[:1300], 40):
        row.update(
            rng.choice(
                [
                    {"fold": None},
                    {"fold": 7},
                    {"torque_nm": math.nan},
                    {"snapshot_id": 2},
                ]
            )
        )

    probabilities = []
    for row in holdout + holdout[:9] + training[:3]:
        p_failure = round(
            rng.random() ** (0.5 if row["machine_failure"] == 1 else 2), 1
        )
        edge_case_pair = rng.choice(
            [
                (None, p_failure),
                (0.5, math.nan),
                (-math.inf, 2.0),
                (-0.1, 1.1),
                (1 - p_failure + 1e-11, p_failure),
            ]
        )
        pair = edge_case_pair if rng.random() < 0.1 else (1 - p_failure, p_failure)
        probabilities.append(
            {"row_id": row["row_id"], "p_no_failure": pair[0], "p_failure": pair[1]}
        )

    file_metadata = {
        "archive_filename": "readings.zip",
        "archive_size_bytes": 1,
        "archive_sha256": "",
        "csv_size_bytes": 1,
    }
    catalog = [
        file_metadata
        | {
            "snapshot_id": n,
            "load_stage": "loaded",
            "csv_filename": "readings.csv",
            "csv_sha256": sha256(str(n)),
        }
        | {"expected_rows": rng.choice([18, 18, 18, 19, None])}
        for n in range(2, 240)
    ]
    manifests = [
        {
            "snapshot_id": n,
            "manifest_json": (
                to_pretty_json(manifest) if n < 30 else corrupt_document(manifest, rng)
            ),
        }
        for n in (1, *range(3, 250))
        for manifest in [make_split_manifest(n, 18)]
    ]
    return {
        "source_rows": source,
        "training_rows": training,
        "holdout_rows": holdout,
        "candidate_scores": _scores(training, holdout, rng),
        "holdout_scores": probabilities,
        "snapshots": catalog,
        "split_manifests": manifests,
    }
