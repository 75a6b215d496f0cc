"""End-to-end pipeline from source rows to predictions, in five resumable stages.

Stages share data only through published outputs, which are verified against their manifests before
use. If a stage's output already exists, the stage verifies it instead of recomputing it.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wearwise.errors import BaselineGateError, IntegrityError
from wearwise.functions.sql import literal, to_named_columns
from wearwise.operators import requests
from wearwise.operators.manifests import SECTIONS
from wearwise.plans.evaluation.job import evaluate
from wearwise.plans.profile.job import publish_profile
from wearwise.plans.serving.job import load_active_model, score_requests
from wearwise.plans.split import job as split_job
from wearwise.plans.training.job import train
from wearwise.plans.workspace import Workspace
from wearwise.sources.storage import output_location
from wearwise.sources.tables import read_as_stored, read_table, create_local_df

STAGES = ("split", "profile", "train", "evaluate", "score")

_RESULT_SCHEMA = """source_count bigint, kept_count bigint,
    training_count bigint, holdout_count bigint,
    selected_model string, threshold double, average_precision double, roc_auc double,
    rejected_requests bigint, abstained_requests bigint,
    scored_requests bigint, flagged_requests bigint"""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workflow:
    """Pipeline runner with one method per stage, each returning that stage's metrics."""

    tables: str
    workspace: Workspace
    confirmed: bool = False

    def run(self, stages: Sequence[str] = STAGES) -> Iterator[tuple[str, dict]]:
        """Run the stages in order, yielding each stage's name and metrics as it completes."""
        for stage in stages:
            metrics = getattr(self, stage)()
            _log.info("Stage %s finished: %s", stage, metrics)
            yield stage, metrics

    def _is_trained_on_split(self) -> bool:
        if self.workspace.active_run_id() is None:
            return False
        run_manifest = self.workspace.active_manifest()
        split_manifest = split_job.read_manifest(self.workspace)
        return all(
            run_manifest.get(section) == split_manifest[section] for section in SECTIONS
        )

    def split(self) -> dict:
        """Validate the source and publish the split, reserving the holdout for final evaluation."""
        source_df = read_as_stored(self.workspace.spark, self.tables, "source_rows")
        manifest = split_job.resume_split(source_df, self.workspace)
        return {
            "source_count": manifest["source"]["rows"],
            "kept_count": manifest["source"]["kept_rows"],
            **{
                f"{name}_count": manifest[name]["rows"] for name in split_job.PARTITIONS
            },
        }

    def profile(self) -> dict:
        """Profile the training partition."""
        training_df = split_job.verified_training(self.workspace)
        return {"figures": publish_profile(training_df, self.workspace.root).count()}

    def train(self) -> dict:
        """Select a model and its threshold using the training partition."""
        if not self._is_trained_on_split():
            split_manifest = split_job.read_manifest(self.workspace)
            train(
                split_job.read_partition(self.workspace, "training"),
                self.workspace,
                split_manifest,
            )
        manifest = self.workspace.active_manifest()
        if not manifest["baseline_gate_passed"]:
            raise BaselineGateError(
                f"No model of run {manifest['run_id']} beat the baseline."
            )
        return {key: manifest[key] for key in ("run_id", "selected_model", "threshold")}

    def evaluate(self) -> dict:
        """Run the one-time holdout evaluation for the active run."""
        if not self._is_trained_on_split():
            raise IntegrityError(
                "There is no active run that was trained on the published split."
            )
        receipt = evaluate(
            self.workspace,
            split_job.verified_training(self.workspace),
            lambda: split_job.read_partition(self.workspace, "holdout"),
            confirmed=self.confirmed,
        )
        return receipt["metrics"]

    def score(self) -> dict:
        """Score the prediction requests with the evaluated run's model."""
        model = load_active_model(self.workspace)
        requests_df = read_table(
            self.workspace.spark, self.tables, "predict_requests", spread=True
        )
        count_columns = to_named_columns(
            rejected_requests="count_if(outcome = 'rejected')",
            abstained_requests=f"count_if(outcome = {literal(requests.OUTSIDE_ENVELOPE)})",
            scored_requests="count(risk_score)",
            flagged_requests="count_if(predicted_failure)",
        )
        return (
            score_requests(requests_df, model, self.workspace.root)
            .select(*count_columns)
            .first()
            .asDict()
        )


def run_workflow(
    spark: SparkSession, tables: str, out: str | None = None, confirmed: bool = False
) -> DataFrame:
    """Split, profile, train, evaluate once and score, resuming from existing outputs in ``out``.

    Returns one row of summary metrics, or no rows if no model beats the baseline. Unless
    ``confirmed`` is set, the workflow fails before the one-time holdout evaluation.
    """
    workflow = Workflow(
        tables, Workspace(output_location(spark, out, "workflow")), confirmed
    )
    try:
        summary_rows = [
            {
                name: value
                for _, metrics in workflow.run()
                for name, value in metrics.items()
            }
        ]
    except BaselineGateError:
        summary_rows = []
    return create_local_df(spark, summary_rows, _RESULT_SCHEMA)
