import json
import math
import random
import shutil
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow.csv import read_csv

from tests.awkward.readings import make_reading
from tests.support import (
    assert_rows_equal,
    get_file_states,
    read_input_rows,
    select_columns,
    collect_rows,
    tamper_with_file,
    read_parquet_rows,
    read_usable_rows,
    write_table,
)
from wearwise.errors import ContractError, IntegrityError
from wearwise.operators import splitting
from wearwise.plans.split import job, queries
from wearwise.readings import HEADERS, MODELLING_COLUMNS
from wearwise.session import get_checkpoint_dir
from wearwise.sources.storage import Location


def expected_holdout_counts(rows) -> Counter:
    size = math.ceil(len(rows) / 5)
    failures = math.ceil(
        Fraction(size * sum(row["machine_failure"] for row in rows), len(rows) or 1)
        - Fraction(1, 2)
    )
    return Counter({0: size - failures, 1: failures})


def held_out(rows) -> Counter:
    return Counter(
        row["machine_failure"] for row in rows if row["split_name"] == "holdout"
    )


def make_labelled_df(spark, row_count: int, failure_count: int):
    return spark.range(row_count).selectExpr(
        "id AS row_id", f"int(id < {failure_count}) AS machine_failure"
    )


def test_holdout_has_exact_class_counts(spark, tables):
    usable_rows = read_usable_rows(tables, "source_rows")
    actual = collect_rows(queries.stratified_holdout(spark, tables))
    assert_rows_equal(
        select_columns(actual, "row_id", "machine_failure"),
        select_columns(usable_rows, "row_id", "machine_failure"),
    )
    assert held_out(actual) == expected_holdout_counts(usable_rows)


def test_each_snapshot_has_exact_class_counts(spark, tables):
    actual = collect_rows(queries.stratified_holdout_per_snapshot(spark, tables))
    rows_by_snapshot = {}
    columns = ("row_id", "snapshot_id", "machine_failure")
    assert_rows_equal(
        select_columns(actual, *columns),
        select_columns(read_usable_rows(tables, "source_rows"), *columns),
    )
    for row in actual:
        rows_by_snapshot.setdefault(row["snapshot_id"], []).append(row)
    for rows in rows_by_snapshot.values():
        class_counts = Counter(row["machine_failure"] for row in rows)
        splittable = min(class_counts[0], class_counts[1]) >= 2
        assert {(row["splittable"], row["split_name"] is not None) for row in rows} == {
            (splittable, splittable)
        }
        assert not splittable or held_out(rows) == expected_holdout_counts(rows)


@pytest.mark.parametrize(
    ("rows", "failures", "due"),
    [(10_000, 339, {0: 1932, 1: 68}), (100, 10, {0: 18, 1: 2}), (8, 2, {0: 2})],
)
def test_known_holdout_sizes(spark, rows, failures, due):
    assert (
        held_out(
            collect_rows(
                splitting.with_holdout(make_labelled_df(spark, rows, failures))
            )
        )
        == due
    )


@pytest.mark.parametrize("assign", [splitting.with_holdout, splitting.with_folds])
def test_assignment_is_random_and_depends_only_on_seed(spark, assign):
    df = make_labelled_df(spark, 5000, 500)
    baseline = assign(df).orderBy("row_id").collect()
    assert assign(df.repartition(13)).orderBy("row_id").collect() == baseline
    assert assign(df, seed=1).orderBy("row_id").collect() != baseline
    assert (
        abs(
            np.corrcoef(range(5000), [row[2] == baseline[0][2] for row in baseline])[
                0, 1
            ]
        )
        < 0.05
    )


def test_other_snapshots_do_not_affect_a_split(spark):
    df = make_labelled_df(spark, 3000, 600).selectExpr("*", "row_id % 3 AS snapshot_id")
    single_snapshot_df = splitting.with_holdout_per_group(
        df.filter("snapshot_id = 1"), "snapshot_id"
    )
    assert_rows_equal(
        splitting.with_holdout_per_group(df, "snapshot_id").filter("snapshot_id = 1"),
        collect_rows(single_snapshot_df),
    )


def test_known_fold_sizes(spark):
    counts = Counter(
        (row.machine_failure, row.fold)
        for row in splitting.with_folds(make_labelled_df(spark, 8000, 271)).collect()
    )
    assert [counts[1, fold] for fold in range(5)] == [54, 54, 54, 54, 55]
    assert {counts[0, fold] + counts[1, fold] for fold in range(5)} == {1600}


def test_fold_plan_is_balanced_and_stored_under_its_fingerprint(
    spark, small_tables, out
):
    actual = collect_rows(queries.stratified_folds(spark, small_tables, out))
    labels = sorted(row["machine_failure"] for row in read_usable_rows(small_tables))
    expected_counts = Counter((label, index % 5) for index, label in enumerate(labels))
    assert (
        Counter((row["machine_failure"], row["new_fold"]) for row in actual)
        == expected_counts
    )
    (plan_dir,) = Path(out, "fold_plans").iterdir()
    assert (
        json.loads((plan_dir / "manifest.json").read_text())["sha256"] == plan_dir.name
    )


def test_folds_are_balanced_within_each_snapshot(spark, tables):
    actual = collect_rows(queries.stratified_folds_per_snapshot(spark, tables))
    assignments_by_snapshot = {}
    columns = ("row_id", "snapshot_id", "machine_failure")
    assert_rows_equal(
        select_columns(actual, *columns),
        select_columns(read_usable_rows(tables), *columns),
    )
    for row in actual:
        assignments_by_snapshot.setdefault(row["snapshot_id"], []).append(
            (row["machine_failure"], row["new_fold"])
        )
    for assignments in assignments_by_snapshot.values():
        labels = sorted(label for label, _ in assignments)
        has_enough_rows = min(labels.count(0), labels.count(1)) >= 5
        expected = [
            (label, index % 5 if has_enough_rows else None)
            for index, label in enumerate(labels)
        ]
        assert Counter(assignments) == Counter(expected)


def test_folds_require_five_rows_per_class(spark):
    with pytest.raises(ContractError, match="4 failures"):
        splitting.with_folds(make_labelled_df(spark, 100, 4))


def test_published_split(spark, small_tables, out):
    first_row_by_key = {}
    for row in sorted(
        read_usable_rows(small_tables, "source_rows"), key=lambda row: row["row_id"]
    ):
        if row["udi"] is not None and row["udi"] > 0:
            first_row_by_key.setdefault((row["snapshot_id"], row["udi"]), row)
    valid_rows = list(first_row_by_key.values())
    holdout_counts = expected_holdout_counts(first_row_by_key.values())

    summary = collect_rows(queries.materialize_split(spark, small_tables, out))
    failures = sum(row["machine_failure"] for row in valid_rows)
    assert [tuple(row.values())[:3] for row in summary] == [
        (
            "training",
            len(valid_rows) - holdout_counts.total(),
            failures - holdout_counts[1],
        ),
        ("holdout", holdout_counts.total(), None),
    ]
    assert_rows_equal(
        read_parquet_rows(out, "split", "partitions"),
        select_columns(valid_rows, "row_id", *MODELLING_COLUMNS),
    )
    for partition_dir in Path(out, "split", "partitions").glob("split_name=*"):
        ids = [
            row["row_id"]
            for file in sorted(partition_dir.glob("part-*"))
            for row in read_parquet_rows(file)
        ]
        assert ids == sorted(ids)
    quarantined = read_parquet_rows(out, "split", "quarantine")
    assert len(quarantined) == len(read_input_rows(small_tables, "source_rows")) - len(
        valid_rows
    )
    assert all(row["reasons"] for row in quarantined)
    assert (
        "failures"
        not in json.loads(Path(out, "split", "manifest.json").read_text())["holdout"]
    )

    before = get_file_states(out)
    assert_rows_equal(queries.materialize_split(spark, small_tables, out), summary)
    assert get_file_states(out) == before


@pytest.fixture
def source():
    rng = random.Random(3)
    return [make_reading(row_id, 1, rng) for row_id in range(200)]


def test_different_split_does_not_overwrite_published_split(
    spark, tmp_path, out, source
):
    queries.materialize_split(
        spark, write_table(tmp_path / "old", "source_rows", source), out
    )
    before = get_file_states(out)
    source[7]["tool_wear_min"] += 1
    with pytest.raises(IntegrityError, match="not replaced"):
        queries.materialize_split(
            spark, write_table(tmp_path / "new", "source_rows", source), out
        )
    assert get_file_states(out) == before


def test_interrupted_split_leaves_no_files(spark, tmp_path, out, source, monkeypatch):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    monkeypatch.setattr(job, "versions", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        queries.materialize_split(
            spark, write_table(tmp_path, "source_rows", source), out
        )
    assert not get_file_states(out)


def test_rejects_partition_with_label_leakage(spark, tmp_path, source):
    write_table(tmp_path, "source_rows", source)
    write_table(tmp_path, "holdout_rows", source)
    pq.write_table(
        pq.read_table(tmp_path / "source_rows.parquet"),
        tmp_path / "training_rows.parquet",
    )
    with pytest.raises(ContractError, match="leak the label: udi, product_id, twf"):
        queries.partition_contract_check(spark, str(tmp_path))


def test_exported_csv_contains_partitions_in_source_order(spark, tmp_path, out, source):
    source[3]["torque_nm"], source[4]["torque_nm"], source[5]["torque_nm"] = (
        1e-9,
        0.1 + 0.2,
        None,
    )
    input_dir = write_table(tmp_path, "source_rows", source[::-1])
    summary = collect_rows(queries.export_split_csv(spark, input_dir, out))
    for split_name, csv_dir in (("training", "train.csv"), ("holdout", "holdout.csv")):
        part_files = sorted(Path(out, "split_csv", csv_dir).glob("part-*"))
        exported = [
            row for part_file in part_files for row in read_csv(part_file).to_pylist()
        ]
        expected = sorted(
            read_parquet_rows(out, "split", "partitions", f"split_name={split_name}"),
            key=lambda row: row["row_id"],
        )
        assert exported == [
            {HEADERS[column]: row[column] for column in MODELLING_COLUMNS}
            for row in expected
        ]
    assert [row["row_count"] for row in summary] == [159, 40]

    before = get_file_states(out)
    assert_rows_equal(queries.export_split_csv(spark, input_dir, out), summary)
    assert get_file_states(out) == before
    tamper_with_file(part_files[0], part_files[0].read_text().replace("L,", "M,", 1))
    with pytest.raises(IntegrityError, match="holdout partition"):
        queries.export_split_csv(spark, input_dir, out)


def test_tampered_fold_plan_is_not_reused(spark, small_tables, out):
    queries.stratified_folds(spark, small_tables, out)
    part_file = next(Path(out).glob("fold_plans/*/rows/part-*"))
    shutil.copy(part_file, part_file.with_name("part-added.parquet"))
    with pytest.raises(IntegrityError, match="altered"):
        queries.stratified_folds(spark, small_tables, out)


def test_split_leaves_no_labelled_scratch_data_in_checkpoint_dir(
    spark, small_tables, out
):
    queries.materialize_split(spark, small_tables, out)
    assert not any(
        "scratch" in name for name in Location(spark, get_checkpoint_dir(spark)).names()
    )
