"""Build and publish the training profile summary and its chart tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row

from wearwise.errors import IntegrityError
from wearwise.functions.digests import fingerprint
from wearwise.functions.json_text import to_canonical_json
from wearwise.functions.sql import (
    explode_structs,
    literal,
    to_named_columns,
    named_struct,
)
from wearwise.operators import correlation, density, distributions, validation
from wearwise.plans.split.job import (
    PARTITION_COLUMNS,
    PARTITION_IDENTITY,
    compute_partition_identity,
)
from wearwise.protocol import SCHEMA_VERSION
from wearwise.readings import (
    FEATURES,
    LABEL,
    MEASURE_NAMES,
    PARTITION_CONTRACT,
    TYPE,
    TYPES,
    USABLE,
)
from wearwise.session import run_concurrently, materialize
from wearwise.sources.storage import Location
from wearwise.sources.tables import create_local_df

SUMMARY_SCHEMA = "section_name string, subject string, detail string, statistic string, figure double"

_MANIFEST = "manifest.json"

# Map each summary statistic to its source column.
_RATE_STATS = {
    "rows": "row_count",
    "positive": "failures",
    "positive_rate": distributions.FAILURE_RATE,
}
_RATE_CI_STATS = {
    **_RATE_STATS,
    "wilson_95_low": "wilson_low",
    "wilson_95_high": "wilson_high",
}
_BIN_STATS = {
    **_RATE_CI_STATS,
    "lower_bound": "lower_bound",
    "upper_bound": "upper_bound",
}
_FIVE_NUMBER_STATS = dict(
    zip(("min", "q1", "median", "q3", "max"), distributions.SUMMARY_STATISTICS)
)


def _build_section(
    name: str, df: DataFrame, subject: str, detail: str, statistics: Mapping[str, str]
) -> DataFrame:
    stat_structs = (
        named_struct(statistic=literal(key), figure=f"double({sql})")
        for key, sql in statistics.items()
    )
    return df.select(
        *to_named_columns(
            section_name=literal(name), subject=subject, detail=f"string({detail})"
        ),
        explode_structs(stat_structs),
    )


def build_summary(
    usable_rows: DataFrame, value_counts: DataFrame, type_counts: DataFrame
) -> DataFrame:
    """Return one row per profile statistic, given usable rows and their value and type counts."""
    first_measure_counts = value_counts.filter(f"feature = {literal(MEASURE_NAMES[0])}")
    class_counts = first_measure_counts.agg(
        *to_named_columns(row_count="sum(overall)", failures="sum(failure)")
    ).dropna()
    duplicate_count = (
        usable_rows.groupBy(*FEATURES)
        .count()
        .selectExpr("sum(count - 1) AS repeats")
        .dropna()
    )
    rates_by_type = distributions.failure_rates_from_type_counts(type_counts).filter(
        "row_count > 0"
    )
    matrix = correlation.compute_correlation_matrix(
        correlation.with_average_ranks(usable_rows, value_counts)
    )
    sections = [
        _build_section("target", class_counts, literal(LABEL), "'all'", _RATE_STATS),
        _build_section(
            "quality",
            duplicate_count,
            "'features'",
            "'all'",
            {"duplicate_feature_rows": "repeats"},
        ),
        _build_section("type", rates_by_type, literal(TYPE), TYPE, _RATE_CI_STATS),
        _build_section(
            "numeric",
            distributions.five_numbers(value_counts),
            "feature",
            "group_name",
            _FIVE_NUMBER_STATS,
        ),
        _build_section("spearman", matrix, "feature_a", "feature_b", {"rho": "rho"}),
        _build_section(
            "quintile",
            distributions.failure_rates_by_quintile(value_counts),
            "feature",
            "quintile",
            _BIN_STATS,
        ),
    ]
    return reduce(DataFrame.union, sections)


def _compute_initial_stats(training: DataFrame) -> tuple[Row, DataFrame]:
    """Return identity, contract stats, type counts and hexbin bounds as a Row and a DataFrame."""
    type_count_structs = (
        named_struct(
            product_type=literal(product_type),
            overall=f"count_if({USABLE} AND {TYPE} = {literal(product_type)})",
            failure=f"count_if({USABLE} AND {TYPE} = {literal(product_type)} AND {LABEL} = 1)",
        )
        for product_type in TYPES
    )
    extra_aggregates = PARTITION_IDENTITY | density.build_bounds_aggregates(
        f"{USABLE} AND {LABEL} = 0"
    )
    extra_aggregates["per_type"] = f"array({', '.join(type_count_structs)})"
    stats_df = validation.compute_partition_stats(
        {"training": training}, PARTITION_CONTRACT, extra_aggregates
    )
    stats_df = stats_df.drop("distinct_features")
    (stats_row,) = stats_df.collect()
    return stats_row, create_local_df(
        training.sparkSession, [stats_row.asDict(recursive=True)], stats_df.schema
    )


def _output_digest(folder: Location) -> str:
    """Compute a fingerprint of the raw bytes of the tables in a folder."""
    table_paths = [(folder / name).path for name in folder.names() if name != _MANIFEST]
    files = folder.spark.read.format("binaryFile").load(table_paths)
    hashes = files.selectExpr(
        "split_part(path, '/', -2) AS name", "sha2(content, 256) AS sha256"
    )
    return hashes.selectExpr(fingerprint(hashes.columns)).first()[0]


def publish_profile(training: DataFrame, root: Location) -> DataFrame:
    """Publish the profile of a training partition under its fingerprint, and return the summary.

    The partition is validated first and rejected if its columns differ from the modelling columns.
    Other findings are published with the profile, and only usable rows are profiled. An existing
    profile is verified against its manifest instead of being recomputed.
    """
    stats_row, stats_df = _compute_initial_stats(training)
    identity = (
        {key: stats_row[key] for key in PARTITION_IDENTITY}
        if stats_row.rows
        else compute_partition_identity(training)
    )
    folder = root / "profiles" / identity["sha256"]

    def build_manifest(tables_folder: Location) -> dict:
        return {
            "schema_version": SCHEMA_VERSION,
            "scope": "training_only",
            "training": identity,
            "output_sha256": _output_digest(tables_folder),
        }

    if not folder.exists():
        usable_rows = training.filter(USABLE).select(*PARTITION_COLUMNS)
        with folder.publishing() as staging:

            def write_distributions() -> None:
                value_counts = materialize(distributions.value_counts(usable_rows))
                summary = build_summary(
                    usable_rows, value_counts, stats_df.selectExpr("inline(per_type)")
                )
                ecdf_by_class = distributions.cumulative_distribution(value_counts)
                staging.write_tables(
                    {"summary": summary, "distributions_by_class": ecdf_by_class}
                )

            def write_density_tables() -> None:
                hexbins = density.count_by_hexbin(
                    usable_rows.filter(f"{LABEL} = 0"), stats_row
                )
                points = density.count_by_point(
                    usable_rows.filter(f"{LABEL} = 1"), "failures"
                )
                staging.write_tables(
                    {"hexagon_density": hexbins, "failure_points": points}
                )

            def write_findings() -> None:
                staging.write_tables(
                    {
                        "findings": validation.validate_partition_stats(
                            stats_df, PARTITION_CONTRACT
                        )
                    }
                )

            run_concurrently(
                root.spark, write_distributions, write_density_tables, write_findings
            )
            (staging / _MANIFEST).write_text(to_canonical_json(build_manifest(staging)))
    elif (folder / _MANIFEST).read_json() != build_manifest(folder):
        raise IntegrityError(f"The profile in {folder.path} has been altered.")
    return (folder / "summary").read_table(SUMMARY_SCHEMA)
