"""Test that streaming jobs with multi-file input recover correctly from a mid-batch failure."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward.runs import make_attempt
from tests.plain import deliveries, runtimes
from tests.plain.requests import validate_requests
from tests.support import (
    assert_rows_equal,
    read_input_rows,
    select_columns,
    collect_rows,
    run_sql,
    read_parquet_rows,
    write_table,
)
from wearwise.catalog import load_reference_sql
from wearwise.plans.serving.queries import score_requests_batch
from wearwise.sources.journal import Journal
from wearwise.sources.storage import Location
from wearwise.streaming.claims import stream_ledger_claims
from wearwise.streaming.history import CompactedHistory, compute_updated_totals
from wearwise.streaming.requests import score_requests_stream, stream_request_outcomes
from wearwise.streaming.runner import deduplicate_batch
from wearwise.streaming.runtimes import stream_runtime_serving
from wearwise.streaming.snapshots import stream_csv_intake, stream_snapshot_quality

REQUEST_OUTCOMES = ("rejected", "abstained", "within_envelope")


@pytest.fixture
def in_two_parts(spark, tmp_path, out, monkeypatch):
    """Process two batches, fail the second after writing only ``output_to_write``, then restart."""

    def run(job, table, first_batch, second_batch, output_to_write):
        append_batch = Journal.append_batch

        def write_one_output_and_fail(journal, df, batch_id):
            if Path(journal.location.path).name == output_to_write:
                append_batch(journal, df, batch_id)
            raise RuntimeError("stopped by the test")

        job(spark, write_table(tmp_path, table, first_batch, "first"), out)
        write_table(tmp_path, table, second_batch, "second")
        with (
            monkeypatch.context() as patched,
            pytest.raises(StreamingQueryException, match="stopped by the test"),
        ):
            patched.setattr(Journal, "append_batch", write_one_output_and_fail)
            job(spark, str(tmp_path), out)
        return collect_rows(job(spark, str(tmp_path), out))

    return run


def make_overlapping_batches(rows):
    """Shuffle rows into two overlapping batches, so the second has late rows and duplicates."""
    shuffled = random.Random(0).sample(rows, len(rows))
    return shuffled[: 2 * len(rows) // 3], shuffled[len(rows) // 2 :]


def test_each_csv_is_loaded_once(tables, tmp_path, out, in_two_parts):
    write_table(tmp_path, "snapshots", read_input_rows(tables, "snapshots"))
    first_batch, second_batch = make_overlapping_batches(
        read_input_rows(tables, "snapshot_files")
    )
    actual = in_two_parts(
        stream_csv_intake, "snapshot_files", first_batch, second_batch * 2, "readings"
    )
    csv_deliveries = [
        delivery
        for delivery in deliveries.read_all(tables, delivered_only=False)
        if delivery.csv is not None
    ]
    assert_rows_equal(
        actual,
        [
            {
                "snapshot_id": delivery.id,
                "outcome": delivery.load_outcome(),
                "loaded_rows": len(delivery.typed_rows()),
            }
            for delivery in csv_deliveries
        ],
    )
    assert_rows_equal(
        read_parquet_rows(out, "csv_intake", "readings"),
        [row for delivery in csv_deliveries for row in delivery.typed_rows()],
    )


def test_snapshot_summaries_do_not_double_count_rows(
    small_tables, tmp_path, in_two_parts
):
    write_table(tmp_path, "snapshots", read_input_rows(small_tables, "snapshots"))
    rows = read_input_rows(small_tables, "source_rows")
    actual = in_two_parts(
        stream_snapshot_quality,
        "source_rows",
        rows[:900:2],
        rows[1:900:2] + rows[900:],
        "summaries",
    )
    assert_rows_equal(
        actual, run_sql(small_tables, load_reference_sql(stream_snapshot_quality))
    )


def test_late_and_duplicate_requests_count_once_in_event_time_window(
    tables, out, in_two_parts
):
    rows = read_input_rows(tables, "predict_requests")
    counts_by_hour = {}
    validated = validate_requests(rows)
    for request_id, received_at in {
        row["request_id"]: row["received_at"] for row in rows
    }.items():
        counts_by_hour.setdefault(
            received_at.replace(minute=0, second=0, microsecond=0), Counter()
        )[validated[request_id].fate] += 1
    expected = [
        {
            "hour_start": hour,
            "requests": counts.total(),
            **{outcome: counts[outcome] for outcome in REQUEST_OUTCOMES},
        }
        for hour, counts in counts_by_hour.items()
    ]
    assert_rows_equal(
        in_two_parts(
            stream_request_outcomes,
            "predict_requests",
            *make_overlapping_batches(rows),
            "counted",
        ),
        expected,
    )
    assert all(
        row.keys() == {"request_id", "received_at", "fate"}
        for row in read_parquet_rows(out, "request_outcomes", "counted")
    )


def test_batch_and_stream_scoring_match_and_abstain_outside_envelope(
    spark, data_folder, tmp_path, out, in_two_parts
):
    tables = str(data_folder / "sf0.01")
    rows = read_input_rows(tables, "predict_requests")
    decisions = collect_rows(score_requests_batch(spark, tables, out))
    validated = validate_requests(rows)
    outcomes = dict(
        zip(
            REQUEST_OUTCOMES,
            ("rejected", "outside_reference_envelope", "within_reference_envelope"),
        )
    )
    expected = [
        {
            "request_id": request_id,
            "outcome": outcomes[request.fate],
            "outside_fields": list(request.outside),
        }
        for request_id, request in validated.items()
    ]
    assert_rows_equal(
        select_columns(decisions, "request_id", "outcome", "outside_fields"), expected
    )
    assert len({(row["run_id"], row["threshold"]) for row in decisions}) == 1
    for row in decisions:
        is_scored = validated[row["request_id"]].fate == "within_envelope"
        assert (
            row["decision_applicable"] == is_scored == (row["risk_score"] is not None)
        )
        assert row["predicted_failure"] == (
            row["risk_score"] >= row["threshold"] if is_scored else None
        )
    risk_and_torque = np.array(
        [
            (row["risk_score"], validated[row["request_id"]].value("torque_nm"))
            for row in decisions
            if row["decision_applicable"]
        ]
    )
    assert (
        risk_and_torque[:, 0].mean() < 0.3
        and risk_and_torque[risk_and_torque[:, 1] > 65, 0].mean() > 0.5
    )

    requests_only_dir = write_table(tmp_path / "batch", "predict_requests", rows)
    assert_rows_equal(score_requests_batch(spark, requests_only_dir, out), decisions)
    stream_rows = in_two_parts(
        score_requests_stream,
        "predict_requests",
        *make_overlapping_batches(rows),
        "decisions",
    )
    for name in ("rejected", "decisions"):
        batch_rows = read_parquet_rows(out, "scoring", decisions[0]["run_id"], name)
        assert_rows_equal(read_parquet_rows(out, "scoring_stream", name), batch_rows)
    assert_rows_equal(stream_rows, select_columns(batch_rows, *stream_rows[0]))
    assert all(len(row["warnings"]) == len(row["outside_fields"]) for row in batch_rows)


def test_every_unused_holdout_is_claimed_by_an_eligible_attempt(
    tables, tmp_path, in_two_parts
):
    ledger = read_input_rows(tables, "holdout_ledger")
    rows = read_input_rows(tables, "evaluation_attempts")
    eligible_by_holdout = {}
    used_holdouts = {entry["holdout_sha256"] for entry in ledger}
    for row in rows:
        if (
            row["gate_passed"]
            and row["confirmed"]
            and row["holdout_sha256"] not in used_holdouts
        ):
            eligible_by_holdout.setdefault(row["holdout_sha256"], {})[
                row["attempt_id"]
            ] = row["run_id"]
    write_table(tmp_path, "holdout_ledger", ledger)
    for claim in in_two_parts(
        stream_ledger_claims,
        "evaluation_attempts",
        *make_overlapping_batches(rows),
        "claims",
    ):
        run_by_attempt = eligible_by_holdout.pop(claim["holdout_sha256"])
        assert (claim["eligible_attempts"], claim["contending_runs"]) == (
            len(run_by_attempt),
            len(set(run_by_attempt.values())),
        )
        assert run_by_attempt[claim["attempt_id"]] == claim["run_id"]
    assert not eligible_by_holdout


def test_late_arriving_earlier_attempt_does_not_override_claim(
    tmp_path, out, in_two_parts
):
    write_table(tmp_path, "holdout_ledger", [])
    first_batch = [
        make_attempt(7, "h", "b", hours=50),
        make_attempt(5, "h", "a", hours=50),
    ]
    late_batch = [make_attempt(1, "h", "c")]
    (claim,) = in_two_parts(
        stream_ledger_claims, "evaluation_attempts", first_batch, late_batch, "attempts"
    )
    assert claim == {
        "holdout_sha256": "h",
        "eligible_attempts": 3,
        "contending_runs": 3,
        "attempt_id": 5,
        "run_id": "a",
    }
    assert [
        row["access_status"]
        for row in read_parquet_rows(out, "ledger_claims", "claims")
    ] == ["holdout_access_started"]


def test_runtime_totals_match_deduplicated_outcomes(
    tables, tmp_path, out, in_two_parts
):
    for name in ("serving_runtimes", "release_files", "release_ledger"):
        write_table(tmp_path, name, read_input_rows(tables, name))
    batches = make_overlapping_batches(read_input_rows(tables, "runtime_requests"))
    actual = in_two_parts(
        stream_runtime_serving, "runtime_requests", *batches, "decisions"
    )
    outcomes = runtimes.compute_outcomes(tables)
    expected = []
    for runtime_id, (run, refusal_reason, _) in runtimes.states(tables).items():
        runtime_rows = [row for row in outcomes if row["runtime_id"] == runtime_id]
        counts = Counter(row["outcome"] for row in runtime_rows)
        scores = [
            row["risk_score"] for row in runtime_rows if row["risk_score"] is not None
        ]
        expected.append(
            {
                "runtime_id": runtime_id,
                "run_id": run and run.id,
                "model_loaded": refusal_reason is None,
                "requests": len(runtime_rows),
                "unserved": counts[refusal_reason],
                "rejected": counts["rejected"],
                "abstained": counts["outside_reference_envelope"],
                "scored": len(scores),
                "flagged": sum(
                    row["predicted_failure"] is True for row in runtime_rows
                ),
                "mean_score": sum(scores) / len(scores) if scores else None,
            }
        )
    assert_rows_equal(actual, expected)
    root = Path(out, "runtime_serving")
    written_rows = read_parquet_rows(root, "decisions") + read_parquet_rows(
        root, "undecided"
    )
    assert_rows_equal(
        select_columns(written_rows, "request_id", "outcome"),
        select_columns(outcomes, "request_id", "outcome"),
    )


def test_long_history_is_read_from_few_files_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    def make_table(*batch_ids):
        timestamps = pa.array(batch_ids, pa.timestamp("us", "UTC"))
        return pa.table(
            {
                "key": [n % 100 for n in batch_ids],
                "total": list(batch_ids),
                "at": timestamps,
            }
        )

    for batch_id in range(139):
        (tmp_path / f"instalment={batch_id}").mkdir()
        pq.write_table(
            make_table(batch_id), tmp_path / f"instalment={batch_id}" / "part.parquet"
        )
    late_df = spark.createDataFrame(make_table(3, 70, 138, 139, 139))
    journal = Journal(Location(spark, str(tmp_path)), late_df.schema)
    with monkeypatch.context() as patched:
        patched.setattr(
            Location, "names", lambda _: pytest.fail("The journal was listed.")
        )
        history_df = CompactedHistory(journal, ["at", "total", "key"]).before(139)
        assert len(history_df.inputFiles()) == 2 + 1 + 3
        assert sorted(row.total for row in history_df.collect()) == list(range(139))
        deduplicated_df = deduplicate_batch(late_df, 139, [journal], "total", "at")
        assert [row.total for row in deduplicated_df.collect()] == [139]
        increments_df = spark.createDataFrame(
            pa.table({"key": [5, 99, 100], "total": [1, 1, 1]})
        )
        assert dict(compute_updated_totals(increments_df, journal, 139).collect()) == {
            5: 106,
            99: 100,
            100: 1,
        }
    assert journal.read().count() == 139
