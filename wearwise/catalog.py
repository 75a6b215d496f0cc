"""Registry of all jobs and reports, keyed by name, for the CLI and tests."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from wearwise.plans import workflow
from wearwise.plans.evaluation import queries as evaluation
from wearwise.plans.intake import queries as intake
from wearwise.plans.profile import queries as profile
from wearwise.plans.quality import queries as quality
from wearwise.plans.registry import queries as registry
from wearwise.plans.serving import queries as serving
from wearwise.plans.split import queries as split
from wearwise.plans.training import queries as training
from wearwise.streaming import claims, requests, runtimes, snapshots

_MODULES = (
    intake,
    quality,
    split,
    profile,
    training,
    evaluation,
    serving,
    registry,
    workflow,
    snapshots,
    requests,
    claims,
    runtimes,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
}


def load_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB reference query in ``<job name>.sql`` next to the job's module, if any."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text() if sql_path.exists() else None
