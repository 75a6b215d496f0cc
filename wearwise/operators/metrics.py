"""Exact ranking metrics, threshold selection and model selection, for any number of groups at once.

MLlib's evaluator takes one group per job, bins the scores and interpolates the precision-recall
curve. These functions use every distinct score and the step-wise average precision. Their input has
the columns ``score`` and ``machine_failure``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wearwise.functions import rates
from wearwise.functions.sql import (
    explode_structs,
    is_in,
    literal,
    to_named_columns,
    named_struct,
    total,
)
from wearwise.operators.ordering import running_totals
from wearwise.operators.skew import repartition_small_groups
from wearwise.protocol import BASELINE, CANDIDATES, FOLDS, TIE_TOLERANCE
from wearwise.readings import KNOWN_LABEL, LABEL

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
# Denominator of each rate; the numerator is the true positive count.
TRIALS = {"precision": "tp + fp", "recall": "tp + fn"}
IS_EVALUABLE = f"{KNOWN_LABEL} AND {rates.is_probability('score')}"
CLASS_COUNTS = {"bad": f"count_if({LABEL} = 1)", "good": f"count_if({LABEL} = 0)"}


def _sum_over_failures(value_expr: str, fraction_digits: int) -> str:
    """Build a failure-weighted SQL sum over a score curve; null unless both classes occur.

    Terms are summed as decimals, which is exact, so results do not depend on task order.
    """
    term = f"if(bad > 0, CAST(bad * ({value_expr}) AS DECIMAL(38, {fraction_digits})), NULL)"
    return f"if(sum(good) > 0, double(sum({term})), NULL)"


_PRECISION_SUM = _sum_over_failures("tp / (tp + fp)", fraction_digits=22)
_DISCORDANT_PAIRS = _sum_over_failures("fp - good / 2", fraction_digits=1)
RANKING_METRICS = {
    "average_precision": f"try_divide({_PRECISION_SUM}, sum(bad))",
    "roc_auc": f"1 - try_divide({_DISCORDANT_PAIRS}, double(sum(bad)) * sum(good))",
}


def compute_score_curve(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    counts: Mapping[str, str] = CLASS_COUNTS,
    small_groups: bool = False,
) -> DataFrame:
    """Compute confusion counts per group, using each distinct score as an inclusive threshold.

    ``bad`` and ``good`` count the failures and non-failures with exactly that score. For weighted
    or pre-aggregated rows, pass their aggregate expressions in ``counts``. ``small_groups`` is
    forwarded to ``running_totals``.
    """
    totals_df = running_totals(
        scores_df,
        group_cols,
        "score",
        counts,
        descending=True,
        small_groups=small_groups,
    )
    return totals_df.selectExpr(
        *group_cols,
        "slice",
        "score AS threshold",
        "bad",
        "good",
        "good_total - good_so_far AS tn",
        "good_so_far AS fp",
        "bad_total - bad_so_far AS fn",
        "bad_so_far AS tp",
    )


def compute_precision_recall(
    curve_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return curve_df.select(
        *group_cols, "threshold", "tp", "fp", *to_named_columns(**rates.DECISION_RATES)
    )


def ranking_metrics(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute average precision and ROC-AUC per group. Tied pairs get half weight."""
    count_exprs = {
        "row_count": "sum(bad + good)",
        "failures": "sum(bad)",
        "distinct_scores": "count(*)",
    }
    return curve_df.groupBy(*group_cols).agg(
        *to_named_columns(**count_exprs, **RANKING_METRICS)
    )


def best_thresholds(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the threshold with the highest F1 in each group that has both classes.

    Ties are broken by the smallest precision-recall gap, then by the lowest threshold. Each slice
    of the curve is first filtered to its local best points, so the per-group shuffle stays small.
    """
    group_cols_sql = ", ".join(group_cols)
    tolerance = literal(TIE_TOLERANCE)

    def filter_near_max(
        df: DataFrame, metric_expr: str, partition_by: str
    ) -> DataFrame:
        with_max_df = df.selectExpr(
            "*", f"max({metric_expr}) OVER (PARTITION BY {partition_by}) AS best"
        )
        return with_max_df.filter(f"{metric_expr} >= best - {tolerance}").drop("best")

    points_df = curve_df.filter("tp > 0 AND tn + fp > 0").select(
        "*", *to_named_columns(**rates.DECISION_RATES)
    )
    # A score without failures lowers F1 by more than this bound, so most points can be pruned early.
    min_f1_drop = "f1 * good / (2 * tp + fp + fn)"
    points_df = filter_near_max(
        points_df.filter(f"bad > 0 OR {min_f1_drop} <= 2 * {tolerance}"),
        "f1",
        f"{group_cols_sql}, slice",
    )
    points_df = filter_near_max(points_df, "f1", group_cols_sql)
    points_df = filter_near_max(
        points_df, "-abs(precision_rate - recall_rate)", group_cols_sql
    )
    min_threshold_expr = f"min(struct(threshold, {', '.join([*CONFUSION_COLUMNS, *rates.DECISION_RATES])}))"
    return (
        points_df.groupBy(*group_cols)
        .agg(*to_named_columns(lowest=min_threshold_expr))
        .select(*group_cols, "lowest.*")
    )


def fold_metrics(
    scores_df: DataFrame,
    group_cols: Sequence[str] = (),
    counts: Mapping[str, str] = CLASS_COUNTS,
) -> DataFrame:
    """Compute ranking metrics per candidate and fold, with the AP gain over that fold's baseline.

    Groups that fit in a single task have their scores shuffled only once.
    """
    fold_keys = [*group_cols, "candidate", "fold"]

    def compute_metrics_per_fold(
        df: DataFrame, small_groups: bool = False
    ) -> DataFrame:
        curve_df = compute_score_curve(df, fold_keys, counts, small_groups)
        return ranking_metrics(curve_df, fold_keys).drop("distinct_scores")

    if group_cols:
        small_groups_df, large_groups_df = repartition_small_groups(
            scores_df, group_cols, fold_keys
        )
        fold_metrics_df = compute_metrics_per_fold(small_groups_df, small_groups=True)
        if large_groups_df is not None:
            fold_metrics_df = fold_metrics_df.union(
                compute_metrics_per_fold(large_groups_df)
            )
        # Repartition once so the gains, fold means and model selection share a single shuffle.
        fold_metrics_df = fold_metrics_df.repartition(*group_cols)
    else:
        fold_metrics_df = compute_metrics_per_fold(scores_df)
    baseline_ap_expr = (
        f"max(if(candidate = {literal(BASELINE)}, average_precision, NULL))"
    )
    gain_expr = f"average_precision - {baseline_ap_expr} OVER (PARTITION BY {', '.join([*group_cols, 'fold'])})"
    return fold_metrics_df.select("*", *to_named_columns(ap_gain=gain_expr))


def choose_model(
    fold_metrics_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with a struct of fold means per candidate and the ``chosen`` model.

    Folds are weighted equally. A candidate's means are null unless all its folds have both classes.
    """

    def build_fold_array(metric: str) -> str:
        fold_exprs = (
            f"max(if(fold = {fold}, {metric}, NULL))" for fold in range(FOLDS)
        )
        return f"array({', '.join(fold_exprs)})"

    means_expr = named_struct(
        mean_ap=rates.array_mean("aps"),
        std_ap=rates.array_deviation("aps"),
        mean_roc_auc=rates.array_mean("aucs"),
    )
    pivot_exprs = {
        name: f"max(if(candidate = {literal(name)}, means, NULL))"
        for name in CANDIDATES
    }
    return (
        fold_metrics_df.filter(is_in("candidate", CANDIDATES))
        .groupBy(*group_cols, "candidate")
        .agg(
            *to_named_columns(
                aps=build_fold_array("average_precision"),
                aucs=build_fold_array("roc_auc"),
            )
        )
        .select("*", *to_named_columns(means=means_expr))
        .groupBy(*group_cols)
        .agg(*to_named_columns(**pivot_exprs))
        .select(
            "*",
            *to_named_columns(
                chosen=rates.select_best_model(
                    *(f"{name}.mean_ap" for name in CANDIDATES)
                )
            ),
        )
    )


def unpivot_candidates(selection_df: DataFrame) -> DataFrame:
    """Unpivot an ungrouped ``choose_model`` result to one row per candidate."""
    candidate_structs = (
        named_struct(candidate=literal(name), means=name) for name in CANDIDATES
    )
    exploded_df = selection_df.select("chosen", explode_structs(candidate_structs))
    return exploded_df.selectExpr(
        "candidate", "means.*", "candidate <=> chosen AS selected"
    )


def compute_confusion_counts(
    scores_df: DataFrame, threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute tn, fp, fn and tp, predicting failure when the score is at least the threshold."""
    predicted_negative, predicted_positive = (
        f"score {operator} {literal(threshold)}" for operator in ("<", ">=")
    )
    return scores_df.groupBy(*group_cols).agg(
        *to_named_columns(
            tn=f"count_if({LABEL} = 0 AND {predicted_negative})",
            fp=f"count_if({LABEL} = 0 AND {predicted_positive})",
            fn=f"count_if({LABEL} = 1 AND {predicted_negative})",
            tp=f"count_if({LABEL} = 1 AND {predicted_positive})",
        )
    )


def compute_final_metrics(
    scores_df: DataFrame, threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics per group at a fixed threshold, in a single scan of the scores."""
    predicted_positive = f"threshold >= {literal(threshold)}"
    confusion_expr = named_struct(
        tn=total(f"if({predicted_positive}, 0, good)"),
        fp=total(f"if({predicted_positive}, good, 0)"),
        fn=total(f"if({predicted_positive}, 0, bad)"),
        tp=total(f"if({predicted_positive}, bad, 0)"),
    )
    derived_cols = to_named_columns(
        predicted_positive="fp + tp",
        **rates.DECISION_RATES,
        accuracy=rates.ACCURACY,
        prevalence=rates.PREVALENCE,
        majority_accuracy=rates.MAJORITY_ACCURACY,
    )
    return (
        compute_score_curve(
            scores_df.selectExpr(*group_cols, "score", LABEL, "true AS everything"),
            group_cols or ["everything"],
        )
        .groupBy(*group_cols)
        .agg(
            *to_named_columns(
                row_count=total("bad + good"),
                confusion=confusion_expr,
                **RANKING_METRICS,
            )
        )
        .select("*", "confusion.*")
        .select(
            *group_cols,
            "row_count",
            *CONFUSION_COLUMNS,
            *derived_cols,
            *RANKING_METRICS,
        )
    )


def compute_wilson_intervals(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall with 95% Wilson intervals from ``compute_confusion_counts``.

    The rate and its bounds are null when there are no trials.
    """
    metric_structs = (
        named_struct(metric=literal(name), successes="tp", trials=trials)
        for name, trials in TRIALS.items()
    )
    bounds = rates.wilson_bounds("successes", "trials", rates.EXACT_Z)
    counts_df = confusion_df.select(*group_cols, explode_structs(metric_structs))
    return counts_df.select(
        "*", *to_named_columns(rate="try_divide(successes, trials)", **bounds)
    )
