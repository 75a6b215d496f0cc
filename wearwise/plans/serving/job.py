"""Batch scoring of prediction requests."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwise.errors import IntegrityError
from wearwise.models.bundle import ScoringModel, load_bundle
from wearwise.operators import requests, verification
from wearwise.operators.runtimes import Fleet
from wearwise.plans.training.job import store_forest
from wearwise.plans.workspace import Workspace
from wearwise.session import run_concurrently, materialize, ensure_parallelism
from wearwise.sources.journal import Journal
from wearwise.sources.storage import Location
from wearwise.sources.tables import read_table, read_usable_training_rows


def load_active_model(workspace: Workspace) -> ScoringModel:
    """Load the active run's model. The run must be intact, evaluated and complete in the ledger."""
    run_id = workspace.active_manifest()["run_id"]
    eligibility = verification.check_serving_eligibility(
        workspace.run_files(run_id), workspace.ledger_entries()
    )
    if (verdict := eligibility.first().verdict) != "servable":
        raise IntegrityError(f"Run {run_id} may not score requests: {verdict}.")
    return load_bundle(workspace.run_folder(run_id), run_id)


def model_for_scoring(
    tables: str, root: Location, use_active_run: bool
) -> ScoringModel:
    """Load the evaluated active run's model or the stored forest.

    Training rows are read only if the forest does not exist yet and must be fitted.
    """
    if use_active_run:
        return load_active_model(Workspace(root))
    if (root / "forest").exists():
        return load_bundle(root / "forest")
    return store_forest(read_usable_training_rows(root.spark, tables), root / "forest")


def load_serving_runtimes(spark: SparkSession, tables: str) -> Fleet:
    """Load all serving runtimes with the verified active releases of their snapshots."""
    table_names = ("serving_runtimes", "release_files", "release_ledger")
    return Fleet.load(*(read_table(spark, tables, name) for name in table_names))


def parse_and_deduplicate(raw_requests: DataFrame) -> DataFrame:
    """Parse and deduplicate requests. Parsing first avoids shuffling raw request bodies."""
    return materialize(requests.parse(raw_requests.drop("caller")).distinct())


def append_new_requests(
    root: Location, keys: Sequence[str] = ("request_id",), **outputs: DataFrame
) -> list[DataFrame]:
    """Append requests with new keys to each named output table, and return the updated tables."""

    def append_and_read(name: str, df: DataFrame) -> DataFrame:
        journal = Journal(root / name, df.schema)
        journal.insert_absent(df, keys)
        return journal.read()

    return run_concurrently(
        root.spark,
        *(partial(append_and_read, name, df) for name, df in outputs.items()),
    )


def score_requests(
    raw_requests: DataFrame, model: ScoringModel, root: Location
) -> DataFrame:
    """Write each request's decision or rejection under the model's run ID; return all outcomes."""
    parsed = parse_and_deduplicate(raw_requests)
    batch_decisions = requests.decide(ensure_parallelism(parsed, "request_id"), model)
    decisions, rejected = append_new_requests(
        root / "scoring" / model.run_id,
        decisions=batch_decisions,
        rejected=requests.filter_rejected(parsed),
    )
    return requests.union_outcomes(decisions, rejected, model)
