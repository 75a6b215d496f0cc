"""Streaming job that serves incoming requests for all runtimes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwise.operators import requests, runtimes
from wearwise.plans.serving.job import load_serving_runtimes
from wearwise.session import run_concurrently, materialize
from wearwise.sources.journal import Journal
from wearwise.sources.storage import output_location
from wearwise.sources.tables import read_stream, create_local_df
from wearwise.streaming import runner
from wearwise.streaming.history import compute_updated_totals
from wearwise.streaming.runner import TriggerConfig

_OUTCOME_SCHEMA = """request_id bigint, received_at timestamp, runtime_id bigint, run_id string,
    outcome string, threshold double, risk_score double, predicted_failure boolean,
    warnings array<string>, reason string"""


def stream_runtime_serving(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming requests exactly once with the active releases and return per-runtime totals.

    The releases are verified and loaded before the first request. Writes the ``decisions``, the
    ``undecided`` requests with their reasons, and the running ``totals`` to
    ``<out>/runtime_serving``. Request bodies are not stored.
    """
    root = output_location(spark, out, "stream") / "runtime_serving"
    serving_runtimes = load_serving_runtimes(spark, tables)
    empty_df = create_local_df(spark, [], _OUTCOME_SCHEMA)
    journals = {
        name: Journal(root / name, df.schema)
        for name, df in runtimes.split_outcomes(empty_df).items()
    }
    totals = Journal(root / "totals", runtimes.aggregate_totals(empty_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = runner.deduplicate_batch(
            batch_df, batch_id, journals.values(), "request_id", "received_at"
        )
        outcomes_df = materialize(serving_runtimes.decide(deduped_df))
        batch_totals_df = runtimes.aggregate_totals(outcomes_df).join(
            serving_runtimes.states, "runtime_id", "left_semi"
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(
                totals.append_batch,
                compute_updated_totals(batch_totals_df, totals, batch_id),
                batch_id,
            ),
            *(
                partial(journals[name].append_batch, df, batch_id)
                for name, df in runtimes.split_outcomes(outcomes_df).items()
            ),
        )

    requests_df = read_stream(spark, tables, "runtime_requests", pace.files_per_batch)
    runner.run(requests.parse(requests_df), root, pace, process_batch)
    counters = [
        name for name in totals.schema.names if name not in ("runtime_id", "score_sum")
    ]
    runtime_totals_df = serving_runtimes.states.join(
        totals.latest(["runtime_id"]), "runtime_id", "left"
    )
    return runtime_totals_df.fillna(0, counters).selectExpr(
        "runtime_id",
        "run_id",
        "refusal IS NULL AS model_loaded",
        *counters,
        "try_divide(double(score_sum), scored) AS mean_score",
    )
