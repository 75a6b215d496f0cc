"""Statistics of the usable training rows."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.operators import correlation, density, distributions
from wearwise.plans.profile.job import publish_profile
from wearwise.readings import LABEL
from wearwise.sources.storage import output_location
from wearwise.sources.tables import read_as_stored, read_usable_training_rows


def _value_counts(spark: SparkSession, tables: str) -> DataFrame:
    return distributions.value_counts(read_usable_training_rows(spark, tables))


def _coarse_counts(spark: SparkSession, tables: str) -> DataFrame:
    return distributions.binned_value_counts(read_usable_training_rows(spark, tables))


def profile_training(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Publish the full profile and its chart tables to ``<out>/profiles``; return all statistics.

    The sections are 'target', 'quality', 'type', 'numeric', 'spearman' and 'quintile'. The holdout
    is never read, and an existing profile of the same rows is reused.
    """
    return publish_profile(
        read_as_stored(spark, tables, "training_rows"),
        output_location(spark, out, "profile"),
    )


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Return each class's count and proportion per snapshot, with zero for a missing class."""
    return distributions.class_balance(
        read_usable_training_rows(spark, tables), ["snapshot_id"]
    )


def failure_rate_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Return the failure rate per product type, with 95% Wilson confidence intervals.

    All three types get a row, and ``is_highest`` flags the one with the highest rate.
    """
    return distributions.failure_rates_by_type(read_usable_training_rows(spark, tables))


def five_number_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact min, max and quartiles of each measure, overall and by class.

    Quartiles are interpolated linearly between neighbouring values.
    """
    return distributions.five_numbers(_value_counts(spark, tables))


def five_number_summary_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact min and max and approximate quartiles of each measure, overall and by class.

    Quartile rank error is at most 0.1% of the row count. Shuffle size does not grow with the
    number of distinct values.
    """
    return distributions.approx_five_number_summary(_coarse_counts(spark, tables))


def failure_rate_by_quintile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the failure rate per quintile of each measure.

    One row per non-empty bin, with 95% Wilson confidence intervals. Bin edges are exact quantiles
    and equal values share a bin, so a measure with many ties has fewer bins.
    """
    return distributions.failure_rates_by_quintile(_value_counts(spark, tables))


def failure_rate_by_quintile_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return the failure rate per approximate quintile of each measure, using a single scan.

    Bin edge rank error is at most 0.1% of the row count. Counts within each bin are exact.
    """
    return distributions.failure_rates_by_approx_quintile(_coarse_counts(spark, tables))


def ecdf_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Return the empirical CDF of each measure for failures and non-failures.

    One row per distinct value. A larger gap between the curves indicates a more predictive measure.
    """
    return distributions.cumulative_distribution(_value_counts(spark, tables))


def average_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each row's global rank on each measure; tied rows share their average rank."""
    ranked = correlation.with_average_ranks(
        read_usable_training_rows(spark, tables), _value_counts(spark, tables)
    )
    return ranked.select("row_id", *correlation.RANK_COLUMNS.values())


def spearman_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the Spearman rank correlation of every ordered pair of measures.

    ``rho`` is null for a constant measure. ``is_strongest`` flags the most strongly correlated pair
    in only one of its two orderings.
    """
    return correlation.compute_correlation_matrix(average_ranks(spark, tables))


def hexagon_density(spark: SparkSession, tables: str) -> DataFrame:
    """Return hexbin counts of non-failure readings for two feature pairs.

    The pairs are air vs. process temperature, and speed vs. torque.
    """
    return density.count_by_hexbin(
        read_usable_training_rows(spark, tables).filter(f"{LABEL} = 0")
    )


def failure_points(spark: SparkSession, tables: str) -> DataFrame:
    """Return failure counts per point for air vs. process temperature and speed vs. torque.

    Intended as a scatter overlay on ``hexagon_density``.
    """
    return density.count_by_point(
        read_usable_training_rows(spark, tables).filter(f"{LABEL} = 1"), "failures"
    )


def snapshot_failure_rate_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Return the failure rate per snapshot and product type, with 95% Wilson confidence intervals.

    A type missing from a snapshot has no rate, and both of its bounds are 0.
    """
    return distributions.failure_rates_by_type(
        read_usable_training_rows(spark, tables), ["snapshot_id"]
    )


def snapshot_class_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Return the median of each measure per snapshot, overall and by class."""
    return distributions.compute_class_medians(
        read_usable_training_rows(spark, tables), "snapshot_id"
    )


def snapshot_strongest_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pair of measures with the strongest rank correlation in each snapshot."""
    ranks = correlation.rank_within_groups(
        read_usable_training_rows(spark, tables), "snapshot_id"
    )
    return correlation.find_strongest_pairs(ranks, "snapshot_id")
