"""Streaming ingestion of snapshot files and snapshot data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.functions.sql import first_matching_label, to_named_columns
from wearwise.operators import csv_files, deliveries, validation
from wearwise.readings import LABEL, SOURCE_CONTRACT, USABLE
from wearwise.session import materialize
from wearwise.sources.journal import Journal
from wearwise.sources.storage import output_location
from wearwise.sources.tables import read_stream, read_table
from wearwise.streaming import runner
from wearwise.streaming.history import CompactedHistory
from wearwise.streaming.runner import TriggerConfig


def stream_csv_intake(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate each pinned CSV on arrival and load all its rows into ``<out>/csv_intake/readings``.

    Returns the ingestion log from ``<out>/csv_intake/log``, with each file's outcome and loaded row
    count. Snapshots that are already loaded are skipped if their files are redelivered.
    """
    root = output_location(spark, out, "stream") / "csv_intake"
    files_df = read_stream(spark, tables, "snapshot_files", pace.files_per_batch)
    parsed_df = deliveries.read_pinned_csvs(
        read_table(spark, tables, "snapshots"), files_df
    )

    def extract_typed_records(batch_df: DataFrame) -> DataFrame:
        return csv_files.explode_typed_records(
            batch_df, ["snapshot_id"], SOURCE_CONTRACT
        )

    def build_log_entries(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "snapshot_id",
            "outcome",
            "bigint(coalesce(array_size(records), 0)) AS loaded_rows",
        )

    readings = Journal(root / "readings", extract_typed_records(parsed_df).schema)
    ingestion_log = Journal(root / "log", build_log_entries(parsed_df).schema)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_expr = (
            "max_by(struct(outcome, records), struct(outcome = 'loaded', outcome))"
        )
        incoming_df = materialize(
            batch_df.groupBy("snapshot_id")
            .agg(*to_named_columns(copy=dedup_expr))
            .select("snapshot_id", "copy.*")
        )
        history_df = CompactedHistory(
            ingestion_log, ["snapshot_id", "outcome"]
        ).matching(incoming_df, batch_id)
        incoming_df = incoming_df.join(
            history_df.filter("outcome = 'loaded'"), "snapshot_id", "left_anti"
        )
        readings.append_batch(extract_typed_records(incoming_df), batch_id)
        ingestion_log.append_batch(build_log_entries(incoming_df), batch_id)

    runner.run(parsed_df, root, pace, load_batch)
    return ingestion_log.latest(["snapshot_id"])


def stream_snapshot_quality(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain running data quality metrics for each snapshot as its rows arrive.

    ``completeness`` compares the row count with the catalog's expected count and is 'short',
    'complete', 'over' or 'unknown'. The state is four counters per snapshot, and each batch upserts
    only the updated snapshots into ``<out>/snapshot_quality/summaries``.
    """
    root = output_location(spark, out, "stream") / "snapshot_quality"
    counter_exprs = {
        "row_count": "count(*)",
        "missing_cells": f"sum({validation.missing_cells(SOURCE_CONTRACT)})",
        "usable_rows": f"count_if({USABLE})",
        "failures": f"count_if({USABLE} AND {LABEL} = 1)",
    }
    comparison_ops = {"short": "<", "complete": "=", "over": ">"}
    completeness = first_matching_label(
        {
            status: f"row_count {op} expected_rows"
            for status, op in comparison_ops.items()
        },
        "unknown",
    )
    updates_df = (
        read_stream(spark, tables, "source_rows", pace.files_per_batch)
        .groupBy("snapshot_id")
        .agg(*to_named_columns(**counter_exprs))
        .join(read_table(spark, tables, "snapshots"), "snapshot_id", "left")
        .select(
            "snapshot_id",
            *counter_exprs,
            *to_named_columns(
                prevalence="try_divide(failures, usable_rows)",
                completeness=completeness,
            ),
        )
    )
    summaries = Journal(root / "summaries", updates_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize a replayed batch even if the write is skipped, so that its state is committed.
        summaries.append_batch(materialize(batch_df), batch_id)

    runner.run(updates_df, root, pace, upsert_batch, output_mode="update")
    return summaries.latest(["snapshot_id"])
