import pytest

from tests.plain import runs
from tests.plain import runtimes as plain
from tests.plain.requests import validate_requests
from tests.support import (
    assert_rows_equal,
    read_input_rows,
    select_columns,
    read_parquet_rows,
    write_table,
)
from wearwise.plans.registry.queries import runtime_compatibility_audit
from wearwise.plans.serving.queries import score_by_active_run


@pytest.mark.parametrize(
    ("files", "entries"),
    [("run_files", "holdout_ledger"), ("release_files", "release_ledger")],
)
def test_runtimes_may_load_only_servable_runs_with_compatible_versions(
    spark, tables, tmp_path, files, entries
):
    serving_runtimes = read_input_rows(tables, "serving_runtimes")
    ledger = read_input_rows(tables, entries)
    write_table(tmp_path, "serving_runtimes", serving_runtimes)
    write_table(tmp_path, "holdout_ledger", ledger)
    input_dir = write_table(tmp_path, "run_files", read_input_rows(tables, files))
    expected = [
        {
            "runtime_id": runtime["runtime_id"],
            "run_id": run.id,
            "snapshot_id": runtime["snapshot_id"],
            "mismatches": (
                mismatches := plain.find_version_mismatches(run, runtime["versions"])
            ),
            "compatible": not mismatches,
            "may_load": not mismatches and run.verdict(ledger) == "servable",
        }
        for run in runs.read_all(input_dir).values()
        for runtime in serving_runtimes
        if runtime["snapshot_id"]
        == min(file["snapshot_id"] for file in run.files.values())
    ]
    assert_rows_equal(runtime_compatibility_audit(spark, input_dir), expected)


def test_requests_are_scored_only_by_active_release(spark, tables, tmp_path, out):
    for name in (
        "serving_runtimes",
        "release_files",
        "release_ledger",
        "runtime_requests",
    ):
        tables_without_readings = write_table(
            tmp_path, name, read_input_rows(tables, name)
        )
    expected = plain.compute_outcomes(tables)
    assert_rows_equal(
        score_by_active_run(spark, tables_without_readings, out), expected
    )

    decided, undecided = (
        read_parquet_rows(out, "runtime_scoring", n) for n in ("decisions", "undecided")
    )
    columns = ("request_id", "outcome")
    validated_requests = validate_requests(read_input_rows(tables, "runtime_requests"))
    assert_rows_equal(
        select_columns(decided + undecided, *columns),
        select_columns(expected, *columns),
    )
    assert all(
        len(row["warnings"]) == len(validated_requests[row["request_id"]].outside)
        for row in decided
    )
    for row in undecided:
        validation_outcome = validated_requests[row["request_id"]].outcome
        assert row["reason"] == (
            validation_outcome if row["outcome"] == "rejected" else row["outcome"]
        )
