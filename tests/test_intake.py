import math
import random

import pytest

from tests.awkward import deliveries as made_up
from tests.plain import deliveries as plain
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
from wearwise.plans.intake import queries
from wearwise.plans.split.queries import materialize_split
from wearwise.readings import SOURCE_COLUMNS, SOURCE_FIELDS


def read_csv_files(tables):
    files = read_input_rows(tables, "snapshot_files")
    return {
        file["file_path"]: file["file_bytes"]
        for file in files
        if file["file_name"].endswith(".csv")
    }


def write_deliveries(input_dir, deliveries):
    for name, rows in made_up.deliveries_to_tables(deliveries).items():
        write_table(input_dir, name, rows)
    return str(input_dir)


@pytest.fixture
def grid():
    return made_up.make_valid_csv_rows(random.Random(1))


def test_provenance(spark, tables):
    expected = [
        {"snapshot_id": delivery.id, "outcome": delivery.provenance()}
        for delivery in plain.read_all(tables)
    ]
    assert_rows_equal(queries.provenance_audit(spark, tables), expected)


def test_headers(spark, tables):
    expected = [
        {
            "file_path": path,
            "column_count": len(names),
            "missing_columns": sorted(set(plain.HEADER) - set(names)),
            "unexpected_columns": sorted(set(names) - set(plain.HEADER)),
            "has_repeats": len(set(names)) < len(names),
            "wrong_order": set(names) == set(plain.HEADER) and names != plain.HEADER,
            "header_ok": names == plain.HEADER,
        }
        for path, content in read_csv_files(tables).items()
        for names in [plain.parse_header(content)]
    ]
    assert_rows_equal(queries.csv_header_check(spark, tables), expected)


def test_type_inference(spark, tables):
    expected = [
        {
            "file_path": path,
            "column_name": field.name,
            "missing_cells": sum(row[index] is None for row in rows),
            "inferred_type": plain.infer_column_kind(rows, index),
            "expected_type": plain.SQL_TYPE_TO_KIND[field.sql_type],
            "type_ok": plain.infer_column_kind(rows, index)
            == plain.SQL_TYPE_TO_KIND[field.sql_type],
        }
        for path, content in read_csv_files(tables).items()
        if isinstance(rows := plain.read_csv(content), list)
        for index, field in enumerate(SOURCE_FIELDS)
    ]
    assert_rows_equal(queries.csv_type_inference(spark, tables), expected)


def test_intake_stores_verified_files_with_provenance(spark, tables, out):
    deliveries = plain.read_all(tables)
    expected = [
        {"snapshot_id": delivery.id, "outcome": delivery.intake()}
        for delivery in deliveries
    ]
    assert_rows_equal(queries.snapshot_intake(spark, tables, out), expected)

    files_by_snapshot = {}
    for file in read_parquet_rows(out, "extracted"):
        files_by_snapshot.setdefault(file["snapshot_id"], {})[file["file_name"]] = file[
            "file_bytes"
        ]
    copies = [
        plain.Delivery(delivery.entry, files_by_snapshot.pop(delivery.id))
        for delivery in deliveries
        if delivery.intake() == "extracted"
    ]
    assert not files_by_snapshot
    assert all(
        copy.fits("csv", copy.csv) and copy.provenance() == "ok" for copy in copies
    )


def test_validation(spark, tables, out):
    assert_rows_equal(
        queries.validate_snapshots(spark, tables, out),
        [delivery.validation() for delivery in plain.read_all(tables)],
    )
    assert all(
        bool(row["violations"]) == (row["outcome"] != "valid")
        for row in read_parquet_rows(out, "validation")
    )


def test_ingest(spark, tables, out):
    deliveries_with_csv = [
        delivery
        for delivery in plain.read_all(tables, delivered_only=False)
        if delivery.csv is not None
    ]
    assert_rows_equal(
        queries.ingest_snapshot_csv(spark, tables, out),
        [row for delivery in deliveries_with_csv for row in delivery.typed_rows()],
    )
    outcomes = [
        {"snapshot_id": delivery.id, "reason": delivery.load_outcome()}
        for delivery in deliveries_with_csv
    ]
    assert_rows_equal(
        read_parquet_rows(out, "skipped"),
        [row for row in outcomes if row["reason"] != "loaded"],
    )


def test_validation_lists_all_snapshot_violations(spark, tmp_path, out, grid):
    grid[1][0], grid[2][6], grid[3][3], grid[4][8] = "0", "inf", "", "0.5"
    input_dir = write_deliveries(
        tmp_path,
        [made_up.make_delivery(1, made_up.to_csv_bytes(grid), expected_rows=8)],
    )
    queries.validate_snapshots(spark, input_dir, out)
    (result,) = read_parquet_rows(out, "validation")
    assert sorted(tuple(violation.values()) for violation in result["violations"]) == [
        ("column_type", "machine_failure", 1, None, None, ["float"]),
        ("infinite_values", "torque_nm", 1, None, None, []),
        ("missing_cells", "air_temperature_k", 1, None, None, []),
        (
            "out_of_range",
            "torque_nm",
            1,
            min(float(row[6]) for row in grid[1:]),
            math.inf,
            [],
        ),
        ("row_count", "*", 3, None, None, []),
        ("udi_not_positive", "udi", 1, None, None, []),
        ("unparsed_cells", "machine_failure", 1, None, None, []),
    ]


def test_failed_deliveries_report_violations_per_column(spark, tables):
    expected = [
        row for delivery in plain.read_all(tables) for row in delivery.explanation()
    ]
    assert_rows_equal(queries.explain_failed_deliveries(spark, tables), expected)


def test_duplicate_detection_compares_parsed_values(spark, tmp_path, grid):
    grid[1][6] = "0.0"
    grid.append(["+0" + grid[1][0], *grid[1][1:6], "-0e0", *grid[1][7:]])
    input_dir = write_deliveries(
        tmp_path, [made_up.make_delivery(1, made_up.to_csv_bytes(grid))]
    )
    violated_rules = {
        row.rule_name
        for row in queries.explain_failed_deliveries(spark, input_dir).collect()
    }
    assert violated_rules == {
        "row_count",
        "duplicate_rows",
        "udi_repeats",
        "product_id_repeats",
    }


def test_inferred_column_type_is_widest_cell_type(spark, tmp_path, grid):
    # Each case: column, value of the first four cells, last value, reported type mismatch (if any).
    cases = [
        ("torque_nm", "1", "0", "integer"),
        ("torque_nm", "1", "0.5", None),
        ("torque_nm", "1.5", "1.5 ", "string"),
        ("torque_nm", "", "NaN", "empty"),
        ("twf", "0", "9" * 30, None),
        ("twf", "0", "1e0", "float"),
        ("product_type", "1", "0", "integer"),
        ("product_type", "1", "inf", "float"),
        ("product_type", "1", "L", None),
    ]
    deliveries = []
    for snapshot_id, (column, fill_value, last_value, _) in enumerate(cases):
        csv_rows = [list(row) for row in grid]
        for row, cell in zip(
            csv_rows[1:], [fill_value] * 4 + [last_value], strict=True
        ):
            row[SOURCE_COLUMNS.index(column)] = cell
        deliveries.append(
            made_up.make_delivery(snapshot_id, made_up.to_csv_bytes(csv_rows))
        )
    violations_df = queries.explain_failed_deliveries(
        spark, write_deliveries(tmp_path, deliveries)
    )
    type_violations_df = violations_df.filter("rule_name = 'column_type'").select(
        "snapshot_id", "observed_values"
    )
    assert dict(type_violations_df.collect()) == {
        n: [type_name] for n, (*_, type_name) in enumerate(cases) if type_name
    }


def test_identical_rows_with_null_ids_are_duplicates(spark, tmp_path, grid):
    grid[1][0] = ""
    grid[2] = ["NaN", *grid[1][1:]]
    input_dir = write_deliveries(
        tmp_path, [made_up.make_delivery(1, made_up.to_csv_bytes(grid))]
    )
    violations_df = queries.explain_failed_deliveries(spark, input_dir).filter(
        "rule_name = 'duplicate_rows'"
    )
    assert [row.violations for row in violations_df.collect()] == [1]


def test_reruns_are_idempotent_and_append_only_new_snapshots(
    spark, tmp_path, out, grid
):
    first, second = (
        made_up.make_delivery(snapshot_id, made_up.to_csv_bytes(grid))
        for snapshot_id in (1, 2)
    )
    jobs = (
        queries.snapshot_intake,
        queries.validate_snapshots,
        queries.ingest_snapshot_csv,
    )
    input_dir = write_deliveries(tmp_path / "one", [first])
    results = [collect_rows(job(spark, input_dir, out)) for job in jobs]
    before = get_file_states(out)
    for job, result in zip(jobs, results):
        assert_rows_equal(job(spark, input_dir, out), result)
    assert get_file_states(out) == before

    input_dir = write_deliveries(tmp_path / "both", [first, second])
    queries.snapshot_intake(spark, input_dir, out)
    assert queries.ingest_snapshot_csv(spark, input_dir, out).count() == 10
    assert sorted(
        file["snapshot_id"] for file in read_parquet_rows(out, "extracted")
    ) == [1, 1, 2, 2]
    assert before.items() <= get_file_states(out).items()


def test_intake_does_not_overwrite_snapshot_with_changed_checksums(
    spark, tmp_path, out, grid
):
    queries.snapshot_intake(
        spark,
        write_deliveries(
            tmp_path / "old", [made_up.make_delivery(1, made_up.to_csv_bytes(grid))]
        ),
        out,
    )
    before = get_file_states(out)
    changed_input_dir = write_deliveries(
        tmp_path / "new", [made_up.make_delivery(1, made_up.to_csv_bytes(grid[:-1]))]
    )
    with pytest.raises(IntegrityError, match="snapshot 1"):
        queries.snapshot_intake(spark, changed_input_dir, out)
    assert get_file_states(out) == before


def test_valid_snapshots_load_with_row_ids_in_file_order(spark, tables):
    deliveries = sorted(plain.read_all(tables), key=lambda delivery: delivery.id)
    rows = [
        row
        for delivery in deliveries
        if delivery.validation()["outcome"] == "valid"
        for row in delivery.typed_rows()
    ]
    expected = [row | {"row_id": row_id} for row_id, row in enumerate(rows, start=1)]
    assert_rows_equal(
        queries.load_valid_snapshots(spark, tables),
        select_columns(expected, "row_id", "snapshot_id", *SOURCE_COLUMNS),
    )


def test_loaded_rows_keep_their_ids_and_can_be_split(spark, tmp_path, out, grid):
    earlier, later = (
        made_up.make_delivery(snapshot_id, made_up.to_csv_bytes(grid))
        for snapshot_id in (9, 2)
    )
    queries.load_valid_snapshots(
        spark, write_deliveries(tmp_path / "one", [earlier]), out
    )
    input_dir = write_deliveries(tmp_path / "both", [earlier, later])
    loaded_df = queries.load_valid_snapshots(spark, input_dir, out).select(
        "row_id", "snapshot_id"
    )
    assert sorted(loaded_df.collect()) == list(enumerate([9] * 5 + [2] * 5, start=1))

    before = get_file_states(out)
    queries.load_valid_snapshots(spark, input_dir, out)
    assert get_file_states(out) == before
    assert [
        partition.row_count for partition in materialize_split(spark, out).collect()
    ] == [8, 2]
