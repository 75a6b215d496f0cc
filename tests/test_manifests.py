import json
import math
from random import Random

import pytest

from tests.awkward.readings import make_reading, make_split_manifest
from tests.plain import runs as plain_runs
from tests.plain.deliveries import HEADER
from tests.plain.documents import (
    holds,
    integer,
    load_object,
    mapping,
    number,
    same,
    text,
)
from tests.support import (
    assert_rows_equal,
    get_file_states,
    read_input_rows,
    is_usable,
    select_columns,
    collect_rows,
    read_parquet_rows,
    write_table,
)
from wearwise.errors import IntegrityError
from wearwise.plans.split import queries

SECTIONS = ("source", "split", "training", "holdout")
PROTOCOL = {
    "random_state": 42,
    "holdout_fraction": 0.2,
    "stratified_by": "Machine failure",
    "rows_sorted_within_partitions": True,
}


def read_manifests(tables):
    return {
        row["snapshot_id"]: load_object(row["manifest_json"])
        for row in read_input_rows(tables, "split_manifests")
    }


def check_manifest(manifest, catalog_entry):
    def is_valid_partition(name, file_name):
        row_count = number(manifest["source"]["rows"])
        partition = manifest[name]
        expected_rows = (
            math.ceil(row_count / 5)
            if name == "holdout"
            else row_count - math.ceil(row_count / 5)
        )
        is_valid_hash = len(text(partition["sha256"])) == 64 and set(
            partition["sha256"]
        ) <= set("0123456789abcdef")
        return is_valid_hash and (
            partition["filename"],
            number(partition["rows"]),
            partition["columns"],
        ) == (file_name, expected_rows, HEADER[2:9])

    return {
        "keys_ok": holds(
            lambda: set(manifest) == {"schema_version", "versions", *SECTIONS}
            and same(manifest["schema_version"], 1)
        ),
        "source_ok": holds(
            lambda: all(
                manifest["source"][key] == catalog_entry[f"csv_{key}"]
                for key in ("filename", "sha256")
            )
            and (
                catalog_entry["expected_rows"] is None
                or same(manifest["source"]["rows"], catalog_entry["expected_rows"])
            )
        ),
        "split_ok": holds(
            lambda: all(
                same(manifest["split"][key], value) for key, value in PROTOCOL.items()
            )
        ),
        "training_ok": holds(lambda: is_valid_partition("training", "train.csv")),
        "holdout_ok": holds(lambda: is_valid_partition("holdout", "holdout.csv")),
        "versions_ok": holds(
            lambda: mapping(manifest["versions"])
            and all(text(v).strip() for v in manifest["versions"].values())
        ),
    }


def load_outcome(manifest, rows):
    def is_valid_manifest():
        training_section = manifest["training"]
        return integer(training_section["rows"]) is not None and (
            training_section["filename"],
            training_section["columns"],
        ) == ("train.csv", HEADER[2:9])

    if not holds(is_valid_manifest):
        return "bad_manifest"
    if len(rows) != manifest["training"]["rows"] or not rows:
        return "row_count" if rows else "no_rows"
    has_all_types_and_labels = (
        len({row["product_type"] for row in rows}) == 3
        and len({row["machine_failure"] for row in rows}) == 2
    )
    return (
        "loaded"
        if has_all_types_and_labels and all(map(is_usable, rows))
        else "contract"
    )


def test_manifest_audit(spark, tables):
    catalog = {
        entry["snapshot_id"]: entry for entry in read_input_rows(tables, "snapshots")
    }
    expected = [
        {
            "snapshot_id": snapshot_id,
            **check_manifest(manifest, catalog.get(snapshot_id)),
        }
        for snapshot_id, manifest in read_manifests(tables).items()
    ]
    assert_rows_equal(queries.split_manifest_audit(spark, tables), expected)


def test_differences_between_runs_and_manifests(spark, tables):
    manifests, expected = read_manifests(tables), []
    for run in plain_runs.read_all(tables).values():
        current_manifest = (
            None
            if run.manifest is None
            else manifests.get(run.files["run_manifest.json"]["snapshot_id"])
        )
        for section in () if current_manifest is None else SECTIONS:
            old, new = (
                fields if isinstance(fields := manifest.get(section), dict) else {}
                for manifest in (run.manifest, current_manifest)
            )
            differences = {
                key: "changed"
                for key in old.keys() & new.keys()
                if not same(old[key], new[key])
            }
            differences |= dict.fromkeys(
                old.keys() - new.keys(), "only_run"
            ) | dict.fromkeys(new.keys() - old.keys(), "only_split")
            expected += [
                {
                    "run_id": run.id,
                    "section_name": section,
                    "field_name": key,
                    "difference": change_type,
                }
                for key, change_type in differences.items()
            ]
    assert_rows_equal(queries.split_identity_diff(spark, tables), expected)


def test_only_verified_snapshots_are_loaded(spark, tables, out):
    manifests = read_manifests(tables)
    rows_by_snapshot = {}
    for row in read_input_rows(tables, "training_rows"):
        rows_by_snapshot.setdefault(row["snapshot_id"], []).append(row)
    expected = [
        {
            "snapshot_id": snapshot_id,
            "row_count": len(rows),
            "unusable_rows": len(rows) - sum(map(is_usable, rows)),
            "outcome": (
                load_outcome(manifests[snapshot_id], rows)
                if snapshot_id in manifests
                else "no_manifest"
            ),
        }
        for snapshot_id, rows in (
            dict.fromkeys(manifests, []) | rows_by_snapshot
        ).items()
    ]
    assert_rows_equal(queries.verified_training_load(spark, tables, out), expected)
    loaded_rows = [
        row
        for result in expected
        if result["outcome"] == "loaded"
        for row in rows_by_snapshot[result["snapshot_id"]]
    ]
    assert_rows_equal(read_parquet_rows(out, "verified_training"), loaded_rows)


def test_rebuild_writes_only_missing_partitions_and_is_idempotent(spark, tables, out):
    outcomes = collect_rows(queries.rebuild_training_partitions(spark, tables, out))
    rebuilt_snapshot_ids = {
        row["snapshot_id"] for row in outcomes if row["outcome"] == "written"
    }
    holdout_ids = {row["row_id"] for row in read_input_rows(tables, "holdout_rows")}
    expected = [
        row
        for row in read_input_rows(tables, "source_rows")
        if row["snapshot_id"] in rebuilt_snapshot_ids
        and row["row_id"] not in holdout_ids
    ]
    assert_rows_equal(
        select_columns(
            read_parquet_rows(out, "rebuilt_training"), "row_id", "torque_nm"
        ),
        select_columns(expected, "row_id", "torque_nm"),
    )

    before = get_file_states(out)
    assert_rows_equal(queries.rebuild_training_partitions(spark, tables, out), outcomes)
    assert get_file_states(out) == before


def test_reload_rejects_changed_snapshot(spark, tmp_path, out):
    rows = [
        make_reading(n, 1, Random(n), product_type="LMH"[n % 3], machine_failure=n % 2)
        for n in range(4)
    ]

    def run_load(training_rows, manifest_row_count, folder=out):
        manifest = make_split_manifest(1, 5)
        manifest["training"]["rows"] = manifest_row_count
        write_table(
            tmp_path,
            "split_manifests",
            [{"snapshot_id": 1, "manifest_json": json.dumps(manifest)}],
        )
        tables = write_table(tmp_path, "training_rows", training_rows)
        return queries.verified_training_load(spark, tables, folder).first().outcome

    assert run_load(rows, 10**20, folder=None) == "row_count"
    assert run_load(rows, 4) == run_load(rows[::-1], 4) == "loaded"
    for changed_args in [
        (rows, 10**20),
        ([rows[0] | {"torque_nm": 1.0}, *rows[1:]], 4),
    ]:
        with pytest.raises(IntegrityError, match="Snapshot 1 was loaded earlier"):
            run_load(*changed_args)
    assert len(read_parquet_rows(out, "verified_training")) == 4
