"""Duplicate detection for rows, readings, identifiers and entire snapshots.

Null equals null and NaN equals NaN throughout, matching Spark's grouping semantics. Duplicates are
found with aggregations rather than windows, so hot keys are pre-aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wearwise.functions.digests import fingerprint
from wearwise.functions.sql import (
    explode_structs,
    literal,
    to_named_columns,
    named_struct,
    total,
)
from wearwise.operators.skew import Lookup, salt_bitmask
from wearwise.readings import TableContract
from wearwise.session import materialize, get_rows_per_task

# 65,536 registers give a standard error of 0.4%.
_SKETCH_BITS = 16
# Adjacent rows share a salt, which still spreads a hot key and compresses well in a shuffle.
_ROW_BLOCK = "row_id div 4096"


def _filter_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose hash of ``columns`` is not unique, which includes all true duplicates.

    A large table of mostly candidates is returned unfiltered, since a copy would save little.
    """
    hashed_df = df.selectExpr("*", f"xxhash64({', '.join(columns)}) AS content_hash")
    aggregates = to_named_columns(copies="count(*)", salts=salt_bitmask(_ROW_BLOCK))
    hash_counts_df = hashed_df.groupBy("content_hash").agg(*aggregates)
    duplicate_hashes = Lookup.of(hash_counts_df.filter("copies > 1"), _ROW_BLOCK)
    candidate_count = duplicate_hashes.groups.selectExpr(total("copies")).first()[0]
    if (
        candidate_count > get_rows_per_task(df.sparkSession)
        and 2 * candidate_count > df.count()
    ):
        return df
    return materialize(
        duplicate_hashes.join(hashed_df, ["content_hash"], "left_semi").drop(
            "content_hash"
        )
    )


def find_duplicate_rows(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return each duplicate of an earlier row, with its first occurrence and group size.

    Hashes are only used to filter out unique rows. The remaining rows are compared on all columns.
    """
    id_columns = ["row_id", "snapshot_id"]
    candidates_df = _filter_duplicate_candidates(
        df.select(*id_columns, *contract.columns), contract.columns
    )
    keyed_df = candidates_df.selectExpr(
        *id_columns, f"struct({', '.join(contract.columns)}) AS content"
    )
    groups_df = keyed_df.groupBy("content").agg(
        *to_named_columns(
            first_row_id="min(row_id)",
            first_snapshot_id="min_by(snapshot_id, row_id)",
            copies="count(*)",
            salts=salt_bitmask(),
        )
    )
    matched_df = Lookup.of(groups_df.filter("copies > 1")).join(keyed_df, ["content"])
    return matched_df.filter("row_id > first_row_id").drop("content")


def find_duplicate_readings(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return feature combinations that occur more than once, with their label counts."""
    aggregates = {
        "row_count": "count(*)",
        "snapshot_count": "count(DISTINCT snapshot_id)",
        "failures": f"count_if({contract.label} = 1)",
        "non_failures": f"count_if({contract.label} = 0)",
    }
    groups_df = df.groupBy(*contract.features).agg(
        *to_named_columns(first_row_id="min(row_id)", **aggregates)
    )
    return groups_df.filter("row_count > 1").select(
        "first_row_id", *contract.features, *aggregates
    )


def find_duplicate_identifiers(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return identifier values that occur more than once within a snapshot."""
    id_columns = ["snapshot_id", "row_id"]
    return (
        df.selectExpr(
            *id_columns, *(f"string({name}) AS {name}" for name in contract.identifiers)
        )
        .unpivot(id_columns, list(contract.identifiers), "column_name", "id_value")
        .filter("id_value IS NOT NULL")
        .groupBy("snapshot_id", "column_name", "id_value")
        .agg(
            *to_named_columns(
                row_count="count(*)",
                first_row_id="min(row_id)",
                last_row_id="max(row_id)",
            )
        )
        .filter("row_count > 1")
    )


def find_duplicate_snapshots(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return each snapshot's fingerprint and the lowest snapshot id with the same content."""
    fingerprints_df = materialize(
        df.groupBy("snapshot_id").agg(
            *to_named_columns(
                row_count="count(*)", fingerprint=fingerprint(contract.columns)
            )
        )
    )
    first_snapshots_df = fingerprints_df.groupBy("fingerprint").agg(
        *to_named_columns(
            first_equal_snapshot="min(snapshot_id)", salts=salt_bitmask("snapshot_id")
        )
    )
    matched_df = Lookup.of(first_snapshots_df, row_key="snapshot_id").join(
        fingerprints_df, ["fingerprint"]
    )
    return matched_df.select(*fingerprints_df.columns, "first_equal_snapshot")


def estimate_distinct(
    df: DataFrame, columns_by_subject: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each subject's column set with HyperLogLog, in one scan."""

    def estimate_sql(subject: str) -> str:
        hash_inputs = ", ".join(
            f"isnull({column}), {column}" for column in columns_by_subject[subject]
        )
        sketch = f"hll_sketch_agg(xxhash64({hash_inputs}), {_SKETCH_BITS})"
        return named_struct(
            subject=literal(subject),
            row_count="count(*)",
            distinct_estimate=f"least(count(*), hll_sketch_estimate({sketch}))",
        )

    totals_df = df.agg(
        *to_named_columns(
            **{f"of_{subject}": estimate_sql(subject) for subject in columns_by_subject}
        )
    )
    estimates_df = totals_df.select(explode_structs(totals_df.columns))
    return estimates_df.selectExpr(
        "*", "row_count - distinct_estimate AS duplicate_estimate"
    )
