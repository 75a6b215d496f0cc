"""Data quality reports on ``source_rows``. Invalid rows are included in every report's input."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.operators import duplicates, validation
from wearwise.readings import (
    FEATURES,
    IDENTIFIERS,
    MODELLING_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_CONTRACT,
)
from wearwise.sources.storage import output_location
from wearwise.sources.tables import read_table


def _read_source_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "source_rows")


def source_contract_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Count source contract violations in each loaded snapshot.

    Returns one row per snapshot and violated rule, so a supplier sees all errors at once. The rules
    cover row count, missing, blank and infinite values, types, labels, guardrails, identifiers
    and duplicate rows.
    """
    return validation.snapshot_violations(
        _read_source_rows(spark, tables), read_table(spark, tables, "snapshots")
    )


def source_row_quarantine(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Split the source into valid modelling rows and quarantined rows.

    ``<out>/screened/passed`` holds only the row ID, features and label, to prevent target leakage.
    ``<out>/screened/quarantined`` holds the invalid rows with their original values. Returns all
    rules violated by each quarantined row.
    """
    validated = validation.with_rule_violations(_read_source_rows(spark, tables))
    published = (output_location(spark, out, "quarantine") / "screened").publish_tables(
        passed=validated.filter("size(broken_rules) = 0").select(
            "row_id", *MODELLING_COLUMNS
        ),
        quarantined=validated.filter("size(broken_rules) > 0"),
    )
    return published["quarantined"].select("row_id", "snapshot_id", "broken_rules")


def source_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize row, missing value, duplicate, type, class and label mismatch counts per snapshot.

    Duplicate counts exclude the first occurrence and are computed both over all source columns and
    over the features alone.
    """
    return validation.snapshot_summaries(_read_source_rows(spark, tables))


def column_quality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count null, NaN, infinite and blank values in each source column.

    ``affected_snapshots`` distinguishes an issue in one delivery from one common to all deliveries.
    """
    return validation.column_quality(_read_source_rows(spark, tables), SOURCE_CONTRACT)


def guardrail_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each snapshot's min and max values with the guardrails to catch unit errors.

    Returns one row per snapshot and measure. Null and NaN are ignored; infinities are included.
    """
    return validation.observed_ranges(
        _read_source_rows(spark, tables), SOURCE_CONTRACT, ["snapshot_id"]
    )


def category_domain_check(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows per value of the type and binary columns, and check against the declared domains.

    ``finding`` is 'unexpected' for an undeclared value, 'absent' for a type or class that never
    occurs, and otherwise 'ok'. Failure modes are not required to occur.
    """
    return validation.category_domains(
        _read_source_rows(spark, tables), SOURCE_CONTRACT
    )


def duplicate_source_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Find rows that duplicate an earlier row on all source columns, across all snapshots.

    Each row references the first occurrence, which is included in the ``copies`` count.
    """
    return duplicates.find_duplicate_rows(
        _read_source_rows(spark, tables), SOURCE_CONTRACT
    )


def duplicate_feature_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate feature vectors. These are valid and are reported for information only.

    Returns one row per combination of the six features, with its rows, snapshots and labels. No
    model can correctly classify every row in a group with conflicting labels.
    """
    return duplicates.find_duplicate_readings(
        _read_source_rows(spark, tables), SOURCE_CONTRACT
    )


def duplicate_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Find identifiers that are duplicated within a snapshot.

    Returns one row per snapshot, identifier column and value, with its first and last occurrence.
    """
    return duplicates.find_duplicate_identifiers(
        _read_source_rows(spark, tables), SOURCE_CONTRACT
    )


def failure_mode_disagreements(spark: SparkSession, tables: str) -> DataFrame:
    """Find rows whose label is inconsistent with their failure modes.

    ``derived_failure`` is the label implied by the modes. The stored label remains the ground truth
    and is not corrected.
    """
    return validation.mode_disagreements(_read_source_rows(spark, tables))


def snapshot_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a digest of each snapshot's rows to detect duplicate deliveries.

    The digest ignores row IDs and row order. ``first_equal_snapshot`` is the lowest snapshot ID
    with the same digest.
    """
    return duplicates.find_duplicate_snapshots(
        _read_source_rows(spark, tables), SOURCE_CONTRACT
    )


def distinct_features_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of duplicate rows, feature vectors and identifiers.

    Uses a single scan without shuffling input rows. The standard error is 0.4%.
    """
    column_groups = {"source_columns": SOURCE_COLUMNS, "features": FEATURES}
    column_groups |= {name: ("snapshot_id", name) for name in IDENTIFIERS}
    return duplicates.estimate_distinct(_read_source_rows(spark, tables), column_groups)
