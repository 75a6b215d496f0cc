"""Feature encoding: one-hot product types, standardized measures and balanced class weights."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from wearwise.functions.sql import (
    explode_structs,
    literal,
    to_named_columns,
    named_struct,
)
from wearwise.protocol import FOLDS
from wearwise.readings import KNOWN_TYPE, LABEL, MEASURE_NAMES, MEASURES, TYPE, TYPES
from wearwise.sources.tables import create_local_df

# Sentinel held-out fold for the final model, which is trained on all rows.
NO_FOLD = -1
UNKNOWN_TYPE_ERROR = (
    f"raise_error('Unknown product type: ' || coalesce({TYPE}, 'null'))"
)


class Encoding(NamedTuple):
    """Statistics fitted on the training rows and applied unchanged to any other data."""

    means: list[float]
    scales: list[float]
    non_failures: int
    failures: int

    @classmethod
    def of(cls, statistics: Row) -> "Encoding":
        """Build an encoding from a row of ``compute_encoding_statistics``.

        Values are rounded because their last digits depend on the merge order of partial sums.
        """
        means, scales = (
            [float(f"{value:.10g}") for value in statistics[key]]
            for key in ("means", "scales")
        )
        return cls(means, scales, statistics.non_failures, statistics.failures)

    def is_close_to(self, other: "Encoding") -> bool:
        """Return whether the encodings match up to floating-point error from summation order."""
        return all(
            np.allclose(left, right, rtol=1e-11, atol=0)
            for left, right in zip(self, other)
        )

    @property
    def row_count(self) -> int:
        return self.non_failures + self.failures

    @property
    def has_both_classes(self) -> bool:
        return min(self.non_failures, self.failures) > 0

    @property
    def class_weights(self) -> list[float]:
        """Balanced class weights, indexed by label."""
        return [
            self.row_count / (2 * size) if size else 1.0
            for size in (self.non_failures, self.failures)
        ]

    def inputs(self) -> dict[str, str]:
        """Return a SQL expression for each model input. An unknown product type fails the job."""
        validated_type = f"if({KNOWN_TYPE}, {TYPE}, {UNKNOWN_TYPE_ERROR})"
        one_hot = {
            f"type_{kind.lower()}": f"double({validated_type} = {literal(kind)})"
            for kind in TYPES
        }
        standardized = {
            f"{measure.short_name}_z": f"(({measure.name} - {literal(mean)}) / {literal(scale)})"
            for measure, mean, scale in zip(MEASURES, self.means, self.scales)
        }
        return one_hot | standardized

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode labelled rows as model inputs and add their class weight."""
        weight = f"{literal(self.class_weights)}[{LABEL}]"
        return df.select(
            "row_id", LABEL, *to_named_columns(**self.inputs(), class_weight=weight)
        )


def compute_encoding_statistics(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, means and population standard deviations per group.

    A constant measure gets scale 1. MLlib's ``StandardScaler`` would use the sample standard
    deviation and need one job per group.
    """
    means = ", ".join(f"coalesce(avg({name}), 0D)" for name in MEASURE_NAMES)
    scales = ", ".join(
        f"if(min({name}) < max({name}), stddev_pop({name}), 1D)"
        for name in MEASURE_NAMES
    )
    return df.groupBy(*group_cols).agg(
        *to_named_columns(
            means=f"array({means})",
            scales=f"array({scales})",
            non_failures=f"count_if({LABEL} = 0)",
            failures=f"count_if({LABEL} = 1)",
        )
    )


def _compute_out_of_fold_statistics(
    df: DataFrame, held_out_folds: Sequence[int]
) -> DataFrame:
    """Compute statistics excluding each fold. Exploded rows are pre-aggregated before the shuffle."""
    exploded_df = df.selectExpr("*", f"explode({literal(held_out_folds)}) AS left_out")
    return compute_encoding_statistics(
        exploded_df.filter("fold != left_out"), ["left_out"]
    )


def fit_encodings(df: DataFrame, held_out_folds: Sequence[int]) -> dict[int, Encoding]:
    """Fit one encoding per held-out fold on the remaining folds, in a single scan."""
    default_encoding = Encoding([0.0] * len(MEASURES), [1.0] * len(MEASURES), 0, 0)
    encodings = {
        row.left_out: Encoding.of(row)
        for row in _compute_out_of_fold_statistics(df, held_out_folds).collect()
    }
    return {fold: encodings.get(fold, default_encoding) for fold in held_out_folds}


def compute_fold_statistics(df: DataFrame) -> DataFrame:
    """Return the scaling and class weights per fold and measure, fitted on the remaining folds."""
    folds_df = create_local_df(
        df.sparkSession, [{"left_out": fold} for fold in range(FOLDS)], "left_out int"
    )
    measure_structs = (
        named_struct(
            feature=literal(name),
            fitted_rows="coalesce(non_failures + failures, 0)",
            mean_value=f"means[{index}]",
            scale_value=f"scales[{index}]",
            failure_weight="try_divide(non_failures + failures, 2 * failures)",
            no_failure_weight="try_divide(non_failures + failures, 2 * non_failures)",
        )
        for index, name in enumerate(MEASURE_NAMES)
    )
    stats_df = folds_df.join(
        _compute_out_of_fold_statistics(df, range(FOLDS)), "left_out", "left"
    )
    return stats_df.select(
        *to_named_columns(fold="left_out"), explode_structs(measure_structs)
    )
