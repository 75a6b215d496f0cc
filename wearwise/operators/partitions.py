"""Audits of stored training and holdout partitions and of their fold plans."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wearwise.functions.sql import (
    all_of,
    first_matching_label,
    count_true,
    to_named_columns,
)
from wearwise.operators.skew import salt_bitmask
from wearwise.protocol import FOLDS
from wearwise.readings import KNOWN_LABEL, LABEL, MODELLING_COLUMNS
from wearwise.sources.tables import HAS_FOLD

_CONTENT_STRUCT = f"struct(snapshot_id, {', '.join(MODELLING_COLUMNS)})"
# Row ids are unique, so a chunk of 2 ** 16 ids holds at most that many rows.
_CHUNK_BITS = 16


def find_coverage_violations(
    source: DataFrame, training: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return rows that are absent from the source, in both partitions, in neither, or altered."""
    datasets = {"source": source, "training": training, "holdout": holdout}
    source_rows, training_rows, holdout_rows = (
        df.selectExpr("row_id", f"{_CONTENT_STRUCT} AS {name}")
        for name, df in datasets.items()
    )
    # One shuffle by row_id; a chain of full joins would shuffle again after each join.
    combined = (
        source_rows.unionByName(training_rows, allowMissingColumns=True)
        .unionByName(holdout_rows, allowMissingColumns=True)
        .repartition("row_id")
        .groupBy("row_id")
        .agg(
            *to_named_columns(**{name: f"any_value({name}, true)" for name in datasets})
        )
    )
    violation = first_matching_label(
        {
            "unknown": "source IS NULL",
            "overlap": "training IS NOT NULL AND holdout IS NOT NULL",
            "uncovered": "training IS NULL AND holdout IS NULL",
            "altered": "source != coalesce(training, holdout)",
        }
    )
    presence_flags = {f"in_{name}": f"{name} IS NOT NULL" for name in datasets}
    return combined.select(
        "row_id", *to_named_columns(**presence_flags, problem=violation)
    ).filter("problem IS NOT NULL")


def compare_partitions(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare rebuilt and stored partitions, returning diff counts and an outcome per snapshot.

    Use ``salts`` to join the outcome back to the rebuilt rows.
    """
    join_keys = ["snapshot_id", "row_id"]
    joined = rebuilt.selectExpr(*join_keys, f"{_CONTENT_STRUCT} AS rebuilt").join(
        stored.selectExpr(*join_keys, f"{_CONTENT_STRUCT} AS stored"), join_keys, "full"
    )
    counts = joined.groupBy("snapshot_id").agg(
        *to_named_columns(
            rebuilt_rows="count(rebuilt)",
            stored_rows="count(stored)",
            only_rebuilt="count(rebuilt) - count_if(rebuilt = stored)",
            only_stored="count(stored) - count_if(rebuilt = stored)",
            salts=salt_bitmask(),
        )
    )
    outcomes = {
        "written": "stored_rows = 0",
        "unchanged": "only_rebuilt + only_stored = 0",
    }
    return counts.select(
        "*", *to_named_columns(outcome=first_matching_label(outcomes, "drift"))
    )


def validate_fold_plan(df: DataFrame) -> DataFrame:
    """Check per snapshot that every row has a fold and folds are stratified with both classes."""
    folds = range(FOLDS)
    negative_columns, positive_columns = (
        [f"class_{label}_fold_{fold}" for fold in folds] for label in (0, 1)
    )
    class_counts = {
        names[fold]: f"count_if({LABEL} = {label} AND fold = {fold})"
        for label, names in enumerate([negative_columns, positive_columns])
        for fold in folds
    }
    row_counts = {
        "row_count": "count(*)",
        "unassigned_rows": f"count_if(NOT {all_of(HAS_FOLD)})",
        "bad_labels": f"count_if(NOT {all_of(KNOWN_LABEL)})",
    }
    spreads = [
        f"greatest({', '.join(names)}) - least({', '.join(names)})"
        for names in (negative_columns, positive_columns)
    ]
    balance_metrics = to_named_columns(
        smallest_class=f"least({' + '.join(negative_columns)}, {' + '.join(positive_columns)})",
        incomplete_folds=count_true(
            f"least({negative_columns[fold]}, {positive_columns[fold]}) = 0"
            for fold in folds
        ),
        class_spread=f"greatest({', '.join(spreads)})",
    )
    return (
        df.groupBy("snapshot_id")
        .agg(*to_named_columns(**row_counts, **class_counts))
        .select("snapshot_id", *row_counts, *balance_metrics)
        .selectExpr(
            "*",
            "unassigned_rows + bad_labels + incomplete_folds = 0 AS plan_ok",
            "class_spread <= 1 AS stratified",
        )
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's bytes with the running SHA-256 of its snapshot, including that chunk."""
    current_snapshot_id = hasher = None
    for batch in batches:
        digests = []
        for snapshot_id, packed in zip(
            batch["snapshot_id"].to_pylist(), batch["packed"]
        ):
            if snapshot_id != current_snapshot_id:
                current_snapshot_id = snapshot_id
                hasher = hashlib.sha256()
            hasher.update(packed.as_buffer())
            digests.append(hasher.hexdigest())
        yield batch.drop_columns("packed").append_column(
            "digest", pa.array(digests, pa.string())
        )


def hash_fold_sequences(df: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each snapshot's folds in row order, as 16-bit little-endian integers.

    Partial SHA-256 digests cannot be merged, so rows are sorted and packed in parallel in bounded
    chunks, and only the packed bytes (two per row) are hashed sequentially.
    Runs trained by this library use the mergeable ``fingerprint`` instead.
    """
    encoded = df.selectExpr(
        "snapshot_id", "row_id", f"if({HAS_FOLD}, fold, -1) AS fold"
    )
    sorted_folds = "sort_array(collect_list(struct(row_id, fold))).fold"
    folds_hex = f"array_join(transform({sorted_folds}, f -> if(f < 0, 'FFFF', concat('0', f, '00'))), '')"
    chunks = (
        encoded.selectExpr("*", f"shiftright(row_id, {_CHUNK_BITS}) AS stretch")
        .groupBy("snapshot_id", "stretch")
        .agg(
            *to_named_columns(
                size="count(*)",
                unassigned="count_if(fold < 0)",
                packed=f"unhex({folds_hex})",
            )
        )
    )
    schema = "snapshot_id bigint, stretch bigint, size bigint, unassigned bigint, digest string"
    aggregates = to_named_columns(
        row_count="sum(size)",
        unassigned_rows="sum(unassigned)",
        fold_plan_sha256="max_by(digest, stretch)",
    )
    return (
        chunks.repartition("snapshot_id")
        .sortWithinPartitions("snapshot_id", "stretch")
        .mapInArrow(_hash_chunks, schema)
        .groupBy("snapshot_id")
        .agg(*aggregates)
    )
