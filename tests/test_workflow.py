"""Workflow tests. The stages before evaluation run once, and tests resume from a copy of that state."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pytest

from tests.plain.requests import validate_requests
from tests.plain.runs import COMPLETE, STARTED, read_folder
from tests.support import (
    assert_rows_equal,
    get_file_states,
    read_input_rows,
    collect_rows,
    tamper_with_file,
    read_usable_rows,
    write_table,
)
from wearwise import cli
from wearwise.errors import HoldoutAccessError, IntegrityError
from wearwise.plans.confirmed import evaluate_holdout_confirmed, run_workflow_confirmed
from wearwise.plans.evaluation import job as evaluation
from wearwise.plans.evaluation.queries import evaluate_holdout_once
from wearwise.plans.workflow import Workflow, run_workflow
from wearwise.plans.workspace import Workspace
from wearwise.sources.journal import Journal
from wearwise.sources.storage import Location
from wearwise.sources.tables import create_local_df, read_usable_training_rows
from wearwise.streaming.requests import score_requests_stream


@pytest.fixture(scope="module")
def trained(spark, small_tables, tmp_path_factory):
    workspace_dir = tmp_path_factory.mktemp("trained")
    with pytest.raises(HoldoutAccessError, match="confirmed"):
        run_workflow(spark, small_tables, str(workspace_dir))
    assert not (workspace_dir / "ledger").exists()
    return workspace_dir


@pytest.fixture
def workflow(spark, small_tables, trained, out):
    shutil.copytree(trained, out)
    return Workflow(small_tables, Workspace(Location(spark, out)), confirmed=True)


def run_folder(workflow) -> Path:
    return Path(workflow.workspace.run_folder(workflow.workspace.active_run_id()).path)


def get_access_statuses(workflow) -> list[str]:
    return [
        entry.access_status for entry in workflow.workspace.ledger_entries().collect()
    ]


def evaluate_without_holdout(workflow) -> dict:
    training_df = read_usable_training_rows(workflow.workspace.spark, workflow.tables)
    return evaluation.evaluate(
        workflow.workspace,
        training_df,
        lambda: pytest.fail("The holdout was opened."),
        confirmed=True,
    )


def stop(*_):
    raise KeyboardInterrupt


def test_workflow_resumes_and_rerun_is_idempotent(
    spark, small_tables, workflow, tmp_path, out, capsys
):
    before = get_file_states(out)
    (result,) = collect_rows(run_workflow_confirmed(spark, small_tables, out))
    assert before.items() <= get_file_states(out).items()

    expected_counts = Counter(
        request.fate
        for request in validate_requests(
            read_input_rows(small_tables, "predict_requests")
        ).values()
    )
    actual_counts = [
        result[f"{outcome}_requests"] for outcome in ("rejected", "abstained", "scored")
    ]
    assert actual_counts == [
        expected_counts["rejected"],
        expected_counts["abstained"],
        expected_counts["within_envelope"],
    ]
    assert 0 < result["flagged_requests"] < result["scored_requests"]
    assert result["source_count"] == len(read_input_rows(small_tables, "source_rows"))
    assert result["training_count"] + result["holdout_count"] == result["kept_count"]
    assert result["roc_auc"] >= 0.75
    assert (
        read_folder(run_folder(workflow)).verdict(
            collect_rows(workflow.workspace.ledger_entries())
        )
        == "servable"
    )

    before = get_file_states(out)
    assert cli.main(["workflow", "--tables", small_tables, "--out", out]) == 0
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [report["stage"] for report in reports] == [
        "split",
        "profile",
        "train",
        "evaluate",
        "score",
    ]
    assert (
        result.items()
        <= {name: value for report in reports for name, value in report.items()}.items()
    )
    assert get_file_states(out) == before

    requests_only_dir = write_table(
        tmp_path, "predict_requests", read_input_rows(small_tables, "predict_requests")
    )
    streamed_df = score_requests_stream(
        spark, requests_only_dir, out, use_active_run=True
    )
    assert streamed_df.filter("predicted_failure").count() == result["flagged_requests"]


def test_scoring_requires_an_evaluated_run(small_tables, workflow, out, capsys):
    assert (
        cli.main(
            ["workflow", "--stage", "score", "--tables", small_tables, "--out", out]
        )
        == 1
    )
    assert "not_evaluated" in capsys.readouterr().err


def test_interrupt_before_receipt_blocks_holdout(workflow, monkeypatch):
    monkeypatch.setattr(evaluation, "_measure", stop)
    with pytest.raises(KeyboardInterrupt):
        workflow.evaluate()
    with pytest.raises(HoldoutAccessError, match="stays blocked"):
        evaluate_without_holdout(workflow)
    assert get_access_statuses(workflow) == [STARTED]


def test_interrupt_after_receipt_recovers_without_reading_holdout(
    workflow, monkeypatch
):
    append = Journal.append
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(
            Journal,
            "append",
            lambda self, df, sequence_number: (
                stop() if sequence_number else append(self, df, sequence_number)
            ),
        )
        workflow.evaluate()
    assert get_access_statuses(workflow) == [STARTED]
    assert evaluate_without_holdout(workflow) == read_folder(run_folder(workflow)).final
    assert get_access_statuses(workflow) == [COMPLETE]


def test_rejects_holdout_used_by_another_run(spark, workflow):
    ledger = workflow.workspace.ledger
    holdout = workflow.workspace.active_manifest()["holdout"]
    ledger.append(
        create_local_df(
            spark,
            [{"holdout_sha256": holdout["sha256"], "run_id": "earlier"}],
            ledger.schema,
        ),
        0,
    )
    with pytest.raises(HoldoutAccessError, match="used by run earlier"):
        evaluate_without_holdout(workflow)


def test_tampered_receipt_fails_evaluation_before_holdout_access(workflow):
    receipt = run_folder(workflow) / "threshold_selection.json"
    tamper_with_file(
        receipt, json.dumps(json.loads(receipt.read_text()) | {"value": 0.01})
    )
    with pytest.raises(IntegrityError, match="threshold, hashes"):
        evaluate_without_holdout(workflow)
    assert get_access_statuses(workflow) == []


@pytest.mark.parametrize(
    ("partition", "stage"), [("training", "profile"), ("holdout", "evaluate")]
)
def test_tampered_partition_fails_downstream_stage(workflow, out, partition, stage):
    part_file = next(
        Path(out, "split", "partitions", f"split_name={partition}").glob("part-*")
    )
    shutil.copy(part_file, part_file.with_name("part-added.parquet"))
    with pytest.raises(IntegrityError, match="not those that its manifest describes"):
        getattr(workflow, stage)()
    assert get_access_statuses(workflow) == []


def test_changed_source_does_not_resume_stale_split(
    spark, small_tables, workflow, tmp_path, out
):
    changed_source_dir = write_table(
        tmp_path, "source_rows", read_input_rows(small_tables, "source_rows")[1:]
    )
    with pytest.raises(IntegrityError, match="other source rows"):
        run_workflow(spark, changed_source_dir, out)


def test_stored_holdout_is_evaluated_once_and_reruns_reuse_receipt(
    spark, small_tables, tmp_path, out
):
    with pytest.raises(HoldoutAccessError, match="confirmed"):
        evaluate_holdout_once(spark, small_tables, out)
    (result,) = collect_rows(evaluate_holdout_confirmed(spark, small_tables, out))
    training_rows = read_input_rows(small_tables, "training_rows")
    training_ids = {row["row_id"] for row in training_rows}
    labels = [
        row["machine_failure"]
        for row in read_usable_rows(small_tables, "holdout_rows")
        if row["row_id"] not in training_ids
    ]
    assert (result["row_count"], result["failures"], result["holdout_reads"]) == (
        len(labels),
        sum(labels),
        1,
    )
    assert result["tn"] + result["fp"] + result["fn"] + result["tp"] == len(labels)
    assert (
        result["roc_auc"] >= 0.75
        and result["average_precision"] >= 4 * result["prevalence"]
    )

    before = get_file_states(out)
    training_only_dir = write_table(tmp_path, "training_rows", training_rows)
    assert_rows_equal(
        evaluate_holdout_once(spark, training_only_dir, out, confirmed=False), [result]
    )
    assert get_file_states(out) == before

    holdout_rows = read_input_rows(small_tables, "holdout_rows")
    leaked_row = next(
        row
        for row in read_usable_rows(small_tables, "holdout_rows")
        if row["row_id"] not in training_ids
    )
    write_table(tmp_path, "holdout_rows", holdout_rows)
    with pytest.raises(
        HoldoutAccessError, match=f"already been used by run {result['run_id']}"
    ):
        evaluate_holdout_confirmed(
            spark,
            write_table(tmp_path, "training_rows", [*training_rows, leaked_row]),
            out,
        )


def test_holdout_reads_are_counted_from_ledger(spark, out):
    workspace = Workspace(Location(spark, out))
    for sequence_number, (holdout, status) in enumerate(
        zip("aaab", [STARTED, COMPLETE, STARTED, STARTED])
    ):
        entry = {"holdout_sha256": holdout, "access_status": status}
        workspace.ledger.append(
            create_local_df(spark, [entry], workspace.ledger.schema), sequence_number
        )
    assert [evaluation.holdout_reads(workspace, holdout) for holdout in "abc"] == [
        2,
        1,
        0,
    ]
