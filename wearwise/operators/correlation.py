"""Average ranks of the measures and their Spearman correlations."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations, product

from pyspark.sql import DataFrame

from wearwise.functions.sql import (
    explode_structs,
    literal,
    to_named_columns,
    named_struct,
)
from wearwise.operators.distributions import value_counts
from wearwise.operators.skew import Lookup, split_by_group_size
from wearwise.protocol import TIE_TOLERANCE
from wearwise.readings import MEASURE_NAMES, MEASURES

RANK_COLUMNS = {measure.name: f"{measure.short_name}_rank" for measure in MEASURES}


def with_average_ranks(
    df: DataFrame, counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's rank, given the ``value_counts`` of ``df``. Ties get their average rank.

    Sensors have a finite resolution, so the distinct values are usually few enough to broadcast,
    which avoids shuffling the rows. Otherwise, each measure requires a salted join.
    """
    join_keys, ranked_df = [*group_cols, "value"], df
    average_rank = "overall_so_far - (overall - 1) / 2 AS rank"
    ranks = Lookup.of(
        counts_df.selectExpr(*join_keys, "feature", "salts", average_rank)
    )
    for measure, rank_col in RANK_COLUMNS.items():
        measure_df = ranks.groups.filter(f"feature = {literal(measure)}")
        lookup = replace(
            ranks,
            groups=measure_df.selectExpr(*join_keys, "salts", f"rank AS {rank_col}"),
        )
        left_df, base_df = (
            t.selectExpr("*", f"double({measure}) AS value") for t in (ranked_df, df)
        )
        ranked_df = lookup.join(left_df, join_keys, same_keys=base_df).drop("value")
    return ranked_df


def rank_within_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Compute average ranks per group: windows (one shuffle) for small groups, a join for large."""

    def build_rank_expr(measure: str) -> str:
        window = f"(PARTITION BY {group_col} ORDER BY {measure})"
        return f"(rank() OVER {window} + count(*) OVER {window}) / 2 AS {RANK_COLUMNS[measure]}"

    small_df, large_df = split_by_group_size(df, group_col)
    ranks_df = small_df.selectExpr(group_col, *map(build_rank_expr, MEASURE_NAMES))
    if large_df is None:
        return ranks_df
    return ranks_df.union(
        with_average_ranks(
            large_df, value_counts(large_df, [group_col]), [group_col]
        ).select(*ranks_df.columns)
    )


def _rho_column(measure_a: str, measure_b: str) -> str:
    return "rho_{}_{}".format(*sorted([measure_a, measure_b]))


def _compute_correlations(ranks_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return a row per group with each pair's rho (null for constant measures) and ``strongest``."""

    def rho_expr(measure_a: str, measure_b: str) -> str:
        a = RANK_COLUMNS[measure_a]
        b = RANK_COLUMNS[measure_b]
        if measure_a == measure_b:
            return f"if(var_pop({a}) > 0, 1D, NULL)"
        corr_expr = f"covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b}))"
        return f"if(var_pop({a}) * var_pop({b}) > 0, least(1D, greatest(-1D, {corr_expr})), NULL)"

    pairs = list(combinations(MEASURE_NAMES, 2))
    rhos = {
        _rho_column(*pair): rho_expr(*pair)
        for pair in [*pairs, *zip(MEASURE_NAMES, MEASURE_NAMES)]
    }
    max_abs_rho = (
        f"greatest({', '.join(f'abs({_rho_column(*pair)})' for pair in pairs)})"
    )
    when_clauses = " ".join(
        f"WHEN abs({_rho_column(a, b)}) >= peak - {literal(TIE_TOLERANCE)} "
        f"THEN {named_struct(feature_a=literal(a), feature_b=literal(b), rho=_rho_column(a, b))}"
        for a, b in pairs
    )
    return (
        ranks_df.groupBy(*group_cols)
        .agg(*to_named_columns(row_count="count(*)", **rhos))
        .selectExpr("*", f"{max_abs_rho} AS peak")
        .selectExpr("*", f"CASE {when_clauses} END AS strongest")
    )


def compute_correlation_matrix(ranks_df: DataFrame) -> DataFrame:
    """Compute Spearman's rho for every ordered pair of measures, flagging the strongest once."""
    entries = (
        named_struct(feature_a=literal(a), feature_b=literal(b), rho=_rho_column(a, b))
        for a, b in product(MEASURE_NAMES, repeat=2)
    )
    is_strongest = (
        "feature_a <=> strongest.feature_a AND feature_b <=> strongest.feature_b"
    )
    matrix_df = _compute_correlations(ranks_df, []).select(
        "strongest", explode_structs(entries)
    )
    return matrix_df.select(
        "feature_a", "feature_b", "rho", *to_named_columns(is_strongest=is_strongest)
    )


def find_strongest_pairs(ranks_df: DataFrame, group_col: str) -> DataFrame:
    """Return the pair with the largest absolute rho per group, breaking ties by column order."""
    return _compute_correlations(ranks_df, [group_col]).select(
        group_col, "row_count", "strongest.*"
    )
