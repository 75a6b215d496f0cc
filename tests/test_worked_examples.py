"""Test reports on small synthetic datasets against hand-computed results."""

import math
import random

import pytest

from tests.awkward import deliveries as made_up
from tests.awkward.readings import make_reading
from tests.plain.documents import sha256
from tests.support import write_table
from wearwise.plans.evaluation.queries import score_alignment_audit
from wearwise.plans.intake.queries import file_integrity_audit
from wearwise.plans.quality.queries import guardrail_ranges, source_contract_violations
from wearwise.plans.split.queries import fold_plan_hashes, split_coverage_audit
from wearwise.plans.training.queries import fold_fitted_statistics


def make_row(row_id, snapshot_id=1, **overrides):
    return make_reading(row_id, snapshot_id, random.Random(row_id), **overrides)


def result(job, spark, folder, **tables):
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return sorted(map(tuple, job(spark, str(folder)).collect()))


def test_guardrail_ranges(spark, tmp_path):
    torques = {
        1: [0.0, 80.0, 80.0, math.nan, None],
        2: [-math.inf, -1e-9, 5.0, math.nextafter(80, 81), math.inf, math.inf],
        3: [None, math.nan],
    }
    rows = [
        make_row(10 * s + n, s, torque_nm=t)
        for s in torques
        for n, t in enumerate(torques[s])
    ]
    actual = result(guardrail_ranges, spark, tmp_path, source_rows=rows)
    assert len(actual) == 15
    assert [row for row in actual if row[1] == "torque_nm"] == [
        (1, "torque_nm", 3, 0, 80, 0, 0, True),
        (2, "torque_nm", 6, -math.inf, math.inf, 2, 3, False),
        (3, "torque_nm", 0, None, None, 0, 0, True),
    ]


def test_source_contract_violations(spark, tmp_path):
    duplicate_row = make_row(
        1, udi=None, product_id="L00001", product_type="L", torque_nm=math.nan
    )
    rows = [
        duplicate_row,
        duplicate_row | {"row_id": 2},
        make_row(
            3, udi=0, product_id="\t", product_type="X", torque_nm=math.inf, twf=2
        ),
        make_row(4, udi=0, product_id=None, product_type="M", tool_wear_min=261),
    ]
    rows = [row | {"machine_failure": 0} for row in rows]
    catalog = [
        {"snapshot_id": n, "load_stage": "loaded", "expected_rows": 7} for n in (1, 2)
    ]
    actual = result(
        source_contract_violations, spark, tmp_path, source_rows=rows, snapshots=catalog
    )
    assert actual == [
        (1, "blank_strings", 1),
        (1, "both_classes", 1),
        (1, "duplicate_rows", 1),
        (1, "infinite_values", 1),
        (1, "missing_cells", 5),
        (1, "non_binary", 1),
        (1, "out_of_range", 2),
        (1, "product_id_format", 2),
        (1, "product_id_repeats", 1),
        (1, "row_count", 3),
        (1, "type_prefix", 1),
        (1, "type_set", 2),
        (1, "udi_not_positive", 2),
        (1, "udi_repeats", 1),
        (2, "row_count", 7),
    ]


def test_file_integrity_audit(spark, tmp_path):
    valid, altered, emptied = (
        made_up.make_delivery(snapshot_id, b"abc") for snapshot_id in (1, 2, 3)
    )
    altered.files |= {"r.csv": b"abd", "R.csv": b"abc"}
    emptied.files["r.csv"] = b""
    del emptied.files["r.zip"]
    tables = made_up.deliveries_to_tables([valid, altered, emptied])
    assert result(file_integrity_audit, spark, tmp_path, **tables) == [
        (2, "R.csv", "none", "unpinned", 3, sha256("abc")),
        (2, "r.csv", "csv", "hash", 3, sha256("abd")),
        (3, "r.csv", "csv", "size", 0, sha256("")),
        (3, "r.zip", "archive", "missing", None, None),
    ]


def test_split_coverage_audit(spark, tmp_path):
    incomplete_row = make_row(1, torque_nm=math.nan, product_type=None)
    tables = {
        "source_rows": [
            incomplete_row,
            make_row(2),
            make_row(3),
            make_row(4, torque_nm=math.nan),
            make_row(5),
        ],
        "training_rows": [
            incomplete_row,
            make_row(2),
            make_row(4, torque_nm=None),
            make_row(6),
        ],
        "holdout_rows": [make_row(2), make_row(5, snapshot_id=2), make_row(6)],
    }
    assert result(split_coverage_audit, spark, tmp_path, **tables) == [
        (2, True, True, True, "overlap"),
        (3, True, False, False, "uncovered"),
        (4, True, True, False, "altered"),
        (5, True, False, True, "altered"),
        (6, False, True, True, "unknown"),
    ]


def test_fold_plan_hashes(spark, tmp_path):
    rows = [
        make_row(9, fold=4),
        make_row(-3, fold=None),
        make_row(5, fold=5),
        make_row(2, fold=0),
        make_row(7, 2, fold=1),
    ]
    assert result(fold_plan_hashes, spark, tmp_path, training_rows=rows) == [
        (1, 4, 2, sha256(bytes.fromhex("ffff 0000 ffff 0400"))),
        (2, 1, 0, sha256(bytes.fromhex("0100"))),
    ]


def test_fold_fitted_statistics(spark, tmp_path):
    cases = [
        (0, 10.0, 0),
        (0, 10.0, 0),
        (1, 30.0, 0),
        (1, 70.0, 1),
        (1, 81.0, 1),
        (None, 50.0, 1),
    ]
    rows = [
        make_row(n, fold=f, torque_nm=t, machine_failure=y)
        for n, (f, t, y) in enumerate(cases)
    ]
    actual = result(fold_fitted_statistics, spark, tmp_path, training_rows=rows)
    assert len(actual) == 25
    assert [row for row in actual if row[1] == "torque_nm"][:3] == [
        (0, "torque_nm", 2, 50, 20, 1, 1),
        (1, "torque_nm", 2, 10, 1, None, 0.5),
        (2, "torque_nm", 4, 30, pytest.approx(math.sqrt(600)), 2, 2 / 3),
    ]


def test_score_alignment_audit(spark, tmp_path):
    first = make_row(1, fold=None, machine_failure=0)
    second = make_row(2, fold=1, machine_failure=0)
    rows_by_candidate = {
        "dummy": [first, second, second, make_row(3)],
        "logistic_regression": [first | {"machine_failure": None}, second],
        "random_forest": [first | {"fold": 0, "machine_failure": 1}],
        "other": [make_row(4)],
    }
    scores = [
        row | {"candidate": name}
        for name, rows in rows_by_candidate.items()
        for row in rows
    ]
    tables = {"training_rows": [first, second], "candidate_scores": scores}
    assert result(score_alignment_audit, spark, tmp_path, **tables) == [
        (1, "logistic_regression", 1, "label_differs"),
        (1, "random_forest", 1, "fold_differs"),
        (2, "dummy", 2, "repeated"),
        (2, "random_forest", 0, "unscored"),
        (3, "dummy", 1, "unknown_row"),
    ]
