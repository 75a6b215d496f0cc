"""SQL expressions for classification metrics, confidence intervals and model selection."""

from wearwise.functions.sql import first_matching_label, literal
from wearwise.protocol import FOREST, LOGISTIC, PROBABILITY_TOLERANCE, TIE_TOLERANCE

# The 97.5% standard normal quantile: rounded for profiles, full precision for final metrics.
PROFILE_Z = 1.96
EXACT_Z = 1.959963984540054


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


# Metrics derived from the confusion matrix columns tn, fp, fn and tp.
PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
ACCURACY = safe_divide("tp + tn", "tn + fp + fn + tp")
PREVALENCE = safe_divide("tp + fn", "tn + fp + fn + tp")
MAJORITY_ACCURACY = f"greatest({PREVALENCE}, 1 - {PREVALENCE})"
DECISION_RATES = {"precision_rate": PRECISION, "recall_rate": RECALL, "f1": F1}


def wilson_bounds(
    successes: str, trials: str, z: float, undefined: float | None = None
) -> dict[str, str]:
    """Return the Wilson score interval as ``wilson_low`` and ``wilson_high`` expressions.

    With zero trials, both take the value of ``undefined``. Successes outside [0, trials] fail the job.
    """
    k = f"double({successes})"
    n = f"double({trials})"
    z2 = literal(z * z)
    margin = f"{literal(z)} * sqrt({k} * ({n} - {k}) / {n} + {z2} / 4)"

    def build_bound(sign: str, at_limit: str, limit: str) -> str:
        return (
            f"CASE WHEN {k} < 0 OR {k} > {n} THEN raise_error('Impossible number of successes') "
            f"WHEN {n} = 0 THEN {literal(undefined)} WHEN {at_limit} THEN {limit} "
            f"ELSE ({k} + {z2} / 2 {sign} {margin}) / ({n} + {z2}) END"
        )

    return {
        "wilson_low": build_bound("-", f"{k} = 0", "0D"),
        "wilson_high": build_bound("+", f"{k} = {n}", "1D"),
    }


def is_probability(value: str) -> str:
    return f"({value} >= 0 AND {value} <= 1)"


def is_close(left: str, right: str, tolerance: float) -> str:
    return f"(abs(({left}) - ({right})) <= {literal(tolerance)})"


def probability_error(first: str, second: str) -> str:
    """Return the error code for a pair of class probabilities, or null if they are valid."""
    return first_matching_label(
        {
            "missing": f"{first} IS NULL OR {second} IS NULL",
            "not_finite": f"greatest(abs({first}), abs({second})) >= double('inf')",
            "out_of_range": f"NOT ({is_probability(first)} AND {is_probability(second)})",
            "bad_sum": "NOT "
            + is_close(f"{first} + {second}", "1", PROBABILITY_TOLERANCE),
        }
    )


def array_mean(values: str) -> str:
    """Return the mean of an array, summed in array order, or null if any element is null."""
    return f"try_divide(aggregate({values}, 0D, (so_far, x) -> so_far + x), size({values}))"


def array_deviation(values: str) -> str:
    """Return the population standard deviation of an array."""
    squared_deviations = f"transform({values}, y -> pow(y - {array_mean(values)}, 2))"
    return f"sqrt({array_mean(squared_deviations)})"


def select_best_model(baseline_ap: str, logistic_ap: str, forest_ap: str) -> str:
    """Select the model with higher average precision, or null if it does not beat the baseline.

    Ties go to the simpler logistic model.
    """
    forest_is_better = f"({forest_ap} - {logistic_ap} > {literal(TIE_TOLERANCE)})"
    return first_matching_label(
        {
            FOREST: f"{forest_is_better} AND {forest_ap} > {baseline_ap}",
            LOGISTIC: f"NOT {forest_is_better} AND {logistic_ap} > {baseline_ap}",
        }
    )
