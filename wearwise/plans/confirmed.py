"""Pre-confirmed wrappers for jobs that consume a holdout, for schedulers that pass no options.

These are excluded from the catalog, so ``--spend-holdout`` is the only way to confirm from the CLI.
"""

from pyspark.sql import DataFrame, SparkSession

from wearwise.plans.evaluation.queries import evaluate_holdout_once
from wearwise.plans.workflow import run_workflow


def evaluate_holdout_confirmed(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Call ``evaluate_holdout_once`` with ``confirmed=True``."""
    return evaluate_holdout_once(spark, tables, out, confirmed=True)


def run_workflow_confirmed(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Call ``run_workflow`` with ``confirmed=True``."""
    return run_workflow(spark, tables, out, confirmed=True)
