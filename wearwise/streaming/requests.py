"""Streaming jobs that score and count requests, handling late and duplicate arrivals."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.functions.sql import first_matching_label, literal, to_named_columns
from wearwise.models.bundle import ScoringModel
from wearwise.operators import requests
from wearwise.plans.serving.job import model_for_scoring
from wearwise.session import run_concurrently, ensure_parallelism
from wearwise.sources.journal import Journal
from wearwise.sources.storage import Location, output_location
from wearwise.sources.tables import read_stream
from wearwise.streaming import runner
from wearwise.streaming.history import compute_updated_totals
from wearwise.streaming.runner import TriggerConfig

_HOUR_MICROS = 3600 * 10**6
_OUTCOME_CONDITIONS = {
    "rejected": f"NOT {requests.IS_ACCEPTED}",
    "abstained": "size(outside_fields) > 0",
    "within_envelope": "true",
}


def _read_parsed_stream(
    spark: SparkSession, tables: str, pace: TriggerConfig
) -> DataFrame:
    return requests.parse(
        read_stream(spark, tables, "predict_requests", pace.files_per_batch).drop(
            "caller"
        )
    )


def score_stream(
    parsed_df: DataFrame,
    model: ScoringModel,
    root: Location,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write each request once to ``<root>/rejected`` or ``<root>/decisions``; return the latter."""
    decisions = Journal(root / "decisions", requests.decide(parsed_df, model).schema)
    rejected = Journal(root / "rejected", requests.filter_rejected(parsed_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = runner.deduplicate_batch(
            batch_df, batch_id, [decisions, rejected], "request_id", "received_at"
        )
        decisions_df = requests.decide(
            ensure_parallelism(deduped_df, "request_id"), model
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: decisions.append_batch(decisions_df, batch_id),
            lambda: rejected.append_batch(
                requests.filter_rejected(deduped_df), batch_id
            ),
        )

    runner.run(parsed_df, root, pace, process_batch)
    return decisions.read()


def score_requests_stream(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    use_active_run: bool = False,
) -> DataFrame:
    """Score incoming requests exactly once with the random forest in ``<out>/forest``.

    The forest is trained first if it is missing. Set ``use_active_run`` to use the evaluated active
    run in ``out`` instead. The model is loaded and verified once. Writes decisions and rejections
    to ``<out>/scoring_stream`` and returns the decisions.
    """
    root = output_location(spark, out, "stream")
    model = model_for_scoring(tables, root, use_active_run)
    decisions_df = score_stream(
        _read_parsed_stream(spark, tables, pace), model, root / "scoring_stream", pace
    )
    return decisions_df.select(
        "request_id",
        "received_at",
        "domain_status",
        "threshold",
        "risk_score",
        "predicted_failure",
    )


def _aggregate_hourly(outcomes_df: DataFrame) -> DataFrame:
    # Truncate to the hour in epoch time so the result is independent of the session time zone.
    hour_expr = (
        "timestamp_micros(unix_micros(received_at) - pmod(unix_micros(received_at), "
        f"{_HOUR_MICROS}))"
    )
    count_exprs = {
        outcome: f"count_if(fate = {literal(outcome)})"
        for outcome in _OUTCOME_CONDITIONS
    }
    return outcomes_df.groupBy(*to_named_columns(hour_start=hour_expr)).agg(
        *to_named_columns(requests="count(*)", **count_exprs)
    )


def stream_request_outcomes(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count rejected, abstained and scorable requests per UTC hour as they arrive.

    A late request updates the counts for its event-time hour in ``<out>/request_outcomes/hourly``.
    Only the ID, timestamp and outcome of each request are stored.
    """
    root = output_location(spark, out, "stream") / "request_outcomes"
    outcomes_df = _read_parsed_stream(spark, tables, pace).select(
        "request_id",
        "received_at",
        *to_named_columns(fate=first_matching_label(_OUTCOME_CONDITIONS)),
    )
    counted_requests = Journal(root / "counted", outcomes_df.schema)
    hourly_totals = Journal(root / "hourly", _aggregate_hourly(outcomes_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = runner.deduplicate_batch(
            batch_df, batch_id, [counted_requests], "request_id", "received_at"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: hourly_totals.append_batch(
                compute_updated_totals(
                    _aggregate_hourly(deduped_df), hourly_totals, batch_id
                ),
                batch_id,
            ),
            lambda: counted_requests.append_batch(deduped_df, batch_id),
        )

    runner.run(outcomes_df, root, pace, process_batch)
    return hourly_totals.latest(["hour_start"])
