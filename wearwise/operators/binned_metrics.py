"""Approximate ranking metrics and thresholds from a score histogram, with guaranteed error bounds.

The histogram has a fixed number of bins, which avoids a full-table shuffle. Only the ordering
within each bin is lost, so the best-case and worst-case orderings bound the error. Groups whose
bound exceeds the tolerance fall back to the exact computation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wearwise.functions.sql import literal, to_named_columns
from wearwise.operators import metrics
from wearwise.operators.skew import Lookup, salt_bitmask
from wearwise.session import materialize

AP_TOLERANCE = 0.005
AUC_TOLERANCE = 0.001
F1_TOLERANCE = 0.005

# Bins have equal width in log-odds, so they are narrowest near 0 and 1, where scores cluster.
_LOG_ODDS_LIMIT = 32
_BINS_PER_UNIT = 512


def _compute_binned_curve(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute a binned ``compute_score_curve`` with one row per bin, at most 32,769 per group.

    ``threshold`` is the bin's minimum score; ``blurred`` flags bins with multiple distinct scores.
    """
    log_odds = f"""CASE WHEN score = 0 THEN -{_LOG_ODDS_LIMIT} WHEN score = 1 THEN {_LOG_ODDS_LIMIT}
        ELSE least({_LOG_ODDS_LIMIT}, greatest(-{_LOG_ODDS_LIMIT}, ln(score / (1 - score)))) END"""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    agg_exprs = to_named_columns(
        **metrics.CLASS_COUNTS,
        threshold="min(score)",
        blurred="min(score) < max(score)",
        salts=salt_bitmask(),
    )
    return (
        scores_df.groupBy(
            *group_cols,
            *to_named_columns(bin=f"floor(({log_odds}) * {_BINS_PER_UNIT})"),
        )
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"sum(bad) OVER ({partition_clause} ORDER BY bin DESC) AS tp",
            f"sum(good) OVER ({partition_clause} ORDER BY bin DESC) AS fp",
            f"sum(bad) OVER ({partition_clause}) AS all_bad",
            f"sum(good) OVER ({partition_clause}) AS all_good",
        )
    )


def _apply_exact_fallback(
    estimates_df: DataFrame,
    scores_df: DataFrame,
    group_cols: Sequence[str],
    compute_exact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep estimates within tolerance and apply ``compute_exact`` to other groups' full curves."""
    estimates_df = materialize(estimates_df)
    accepted_df = estimates_df.filter("proven").drop("proven", "salts")
    fallback_df = estimates_df.filter("NOT proven").select(*group_cols, "salts")
    if fallback_df.isEmpty():
        return accepted_df
    curve_df = metrics.compute_score_curve(
        Lookup.of(fallback_df).join(scores_df, group_cols), group_cols
    )
    return accepted_df.union(compute_exact(curve_df).select(*accepted_df.columns))


def compute_ranking_metrics(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute average precision within ``AP_TOLERANCE`` and ROC-AUC within ``AUC_TOLERANCE``."""
    precision = "tp / (tp + fp)"
    upper_bound = "tp / (tp + fp - good)"
    lower_bound = "(tp - bad + 1) / (tp - bad + 1 + fp)"

    def mean_over_failures(value_expr: str, condition: str = "true") -> str:
        weighted_sum = f"sum(if(bad > 0 AND {condition}, bad * ({value_expr}), 0))"
        return f"if(sum(good) > 0, try_divide({weighted_sum}, sum(bad)), NULL)"

    ap_error = mean_over_failures(
        f"greatest({upper_bound} - {precision}, {precision} - {lower_bound})", "blurred"
    )
    auc_error = mean_over_failures("try_divide(good / 2, all_good)", "blurred")
    in_tolerance = f"{ap_error} < {literal(AP_TOLERANCE)} AND {auc_error} < {literal(AUC_TOLERANCE)}"
    agg_exprs = to_named_columns(
        row_count="sum(bad + good)",
        failures="sum(bad)",
        average_precision=mean_over_failures(precision),
        roc_auc=mean_over_failures("try_divide(all_good - fp + good / 2, all_good)"),
        proven=f"coalesce({in_tolerance}, true)",
        salts="bit_or(salts)",
    )
    estimates_df = (
        _compute_binned_curve(scores_df, group_cols)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )
    return _apply_exact_fallback(
        estimates_df,
        scores_df,
        group_cols,
        lambda df: metrics.ranking_metrics(df, group_cols),
    )


def find_best_thresholds(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find a threshold per group with F1 within ``F1_TOLERANCE`` of optimal. Counts are exact."""
    f1 = "2 * tp / (tp + fp + all_bad)"
    f1_upper_bound = "2 * tp / (tp + fp - if(blurred, good, 0) + all_bad)"
    agg_exprs = to_named_columns(
        row_count="sum(bad + good)",
        failures="sum(bad)",
        best=f"max_by(struct(threshold, tp, fp, {f1} AS f1), struct({f1}, -threshold))",
        proven=f"max({f1_upper_bound}) - max({f1}) < {literal(F1_TOLERANCE)}",
        salts="bit_or(salts)",
    )
    estimates_df = (
        _compute_binned_curve(scores_df, group_cols)
        .filter("all_bad > 0 AND all_good > 0")
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .select(*group_cols, "row_count", "failures", "best.*", "proven", "salts")
    )

    def compute_exact(curve_df: DataFrame) -> DataFrame:
        thresholds_df = metrics.best_thresholds(curve_df, group_cols)
        return thresholds_df.selectExpr(
            "*", "tn + fp + fn + tp AS row_count", "fn + tp AS failures"
        )

    return _apply_exact_fallback(estimates_df, scores_df, group_cols, compute_exact)
