"""Streaming job that reserves holdouts for incoming evaluation attempts."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.functions.sql import to_named_columns
from wearwise.operators import ledger
from wearwise.session import run_concurrently
from wearwise.sources.journal import Journal
from wearwise.sources.storage import output_location
from wearwise.sources.tables import read_stream, read_table
from wearwise.streaming import runner
from wearwise.streaming.history import CompactedHistory
from wearwise.streaming.runner import TriggerConfig


def stream_ledger_claims(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Reserve each unclaimed holdout for the first eligible attempt that arrives.

    Claims are stored in ``<out>/ledger_claims/claims``. A late-arriving attempt with an earlier
    timestamp never replaces a claim, because the claiming run may already be reading the holdout.
    Returns the claims with the number of attempts and runs that contended for each.
    """
    root = output_location(spark, out, "stream") / "ledger_claims"
    eligible_df = (
        read_stream(spark, tables, "evaluation_attempts", pace.files_per_batch)
        .filter(ledger.IS_ELIGIBLE)
        .select("attempt_id", "requested_at", "run_id", "holdout_sha256")
    )
    used_holdouts_df = read_table(spark, tables, "holdout_ledger").select(
        "holdout_sha256"
    )
    attempts = Journal(root / "attempts", eligible_df.schema)
    claims = Journal(
        root / "claims", ledger.reserve_earliest_attempts(eligible_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = runner.deduplicate_batch(
            batch_df, batch_id, [attempts], "attempt_id", "requested_at"
        )
        reserved_df = used_holdouts_df.union(
            CompactedHistory(claims, ["holdout_sha256"]).matching(deduped_df, batch_id)
        )
        # Reduce to one attempt per holdout before the join to avoid skew from hot keys.
        new_claims_df = ledger.reserve_earliest_attempts(deduped_df).join(
            reserved_df, "holdout_sha256", "left_anti"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: claims.append_batch(new_claims_df, batch_id),
            lambda: attempts.append_batch(deduped_df, batch_id),
        )

    runner.run(eligible_df, root, pace, process_batch)
    contention_aggs = to_named_columns(
        eligible_attempts="count(*)", contending_runs="count(DISTINCT run_id)"
    )
    claims_df = claims.read().select("holdout_sha256", "attempt_id", "run_id")
    return (
        attempts.read()
        .groupBy("holdout_sha256")
        .agg(*contention_aggs)
        .join(claims_df, "holdout_sha256")
    )
