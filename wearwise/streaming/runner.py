"""Shared helpers for running streaming queries and deduplicating micro-batches."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wearwise.functions.sql import literal
from wearwise.session import get_broadcast_threshold, materialize
from wearwise.sources.journal import Journal
from wearwise.sources.storage import Location
from wearwise.streaming.history import CompactedHistory

# Size in bytes of a row containing only a 64-bit key.
_KEY_BYTES = 24


@dataclass(frozen=True)
class TriggerConfig:
    """Streaming trigger settings. By default, a job processes all available data and stops.

    With an ``interval`` such as '1 minute', it keeps running until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def run(
    stream_df: DataFrame,
    root: Location,
    trigger_config: TriggerConfig,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` for each micro-batch, resuming from the checkpoint under ``root``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", (root / "checkpoint").path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_batch(
    batch_df: DataFrame,
    batch_id: int,
    outputs: Iterable[Journal],
    key: str,
    time_column: str,
) -> DataFrame:
    """Return a batch's distinct rows, excluding keys that previous batches wrote to ``outputs``.

    A watermark would drop rows that arrive too late, and state without one grows unbounded, so keys
    are looked up in the existing output instead. Duplicates share an event time, so only the
    batch's event-time range is read and Parquet statistics skip the rest.
    """
    distinct_df = materialize(batch_df.distinct())
    if batch_id == 0:
        return distinct_df
    bound_exprs = (f"unix_micros({agg}({time_column}))" for agg in ("min", "max"))
    row_count, start, end = distinct_df.selectExpr("count(*)", *bound_exprs).first()
    in_time_range = f"{time_column} BETWEEN timestamp_micros({literal(start)}) AND timestamp_micros({literal(end)})"
    history_dfs = (
        CompactedHistory(output, [time_column, key]).before(batch_id)
        for output in outputs
    )
    seen_keys_df = (
        reduce(DataFrame.union, history_dfs).filter(in_time_range).select(key)
    )
    if row_count * _KEY_BYTES <= get_broadcast_threshold(batch_df.sparkSession):
        # Prefilter the history with a broadcast semi join so only this batch's keys are shuffled.
        seen_keys_df = seen_keys_df.join(
            broadcast(distinct_df.select(key)), key, "left_semi"
        )
    return materialize(distinct_df.join(seen_keys_df, key, "left_anti"))
