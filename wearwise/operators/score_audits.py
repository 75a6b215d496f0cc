"""Validate logged scores and join them to their ground-truth labels."""

from pyspark.sql import DataFrame

from wearwise.functions.rates import probability_error
from wearwise.functions.sql import (
    explode_structs,
    first_matching_label,
    is_in,
    literal,
    to_named_columns,
    named_struct,
)
from wearwise.operators.metrics import IS_EVALUABLE
from wearwise.protocol import CANDIDATES
from wearwise.readings import LABEL


def join_scores_with_labels(
    probabilities: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Join each valid failure probability, as ``score``, to the known label of its row.

    Nothing downstream depends on this join's partitioning, so adaptive query execution can split
    a skewed partition caused by a row that was logged many times.
    """
    scores = probabilities.selectExpr("row_id", "p_failure AS score")
    return scores.join(
        labels_df.select("row_id", "snapshot_id", LABEL), "row_id"
    ).filter(IS_EVALUABLE)


def find_invalid_probabilities(probabilities: DataFrame) -> DataFrame:
    """Count invalid logged probability pairs by ``row_id`` and ``problem``."""
    return (
        probabilities.select(
            "row_id",
            *to_named_columns(problem=probability_error("p_no_failure", "p_failure")),
        )
        .filter("problem IS NOT NULL")
        .groupBy("row_id", "problem")
        .agg(*to_named_columns(row_count="count(*)"))
    )


def find_misaligned_scores(scores: DataFrame, training_df: DataFrame) -> DataFrame:
    """Find each candidate's missing, orphaned or duplicate scores and fold or label mismatches."""

    def score_summary_sql(candidate: str) -> str:
        is_candidate = f"candidate = {literal(candidate)}"
        return named_struct(
            rows=f"count_if({is_candidate})",
            fold=f"max(if({is_candidate}, fold, NULL))",
            label=f"max(if({is_candidate}, {LABEL}, NULL))",
        )

    # Group by row_id only, so the scores are already partitioned by the join key.
    scores_by_row = (
        scores.filter(is_in("candidate", CANDIDATES))
        .groupBy("row_id")
        .agg(
            *to_named_columns(**{name: score_summary_sql(name) for name in CANDIDATES})
        )
    )
    joined_df = scores_by_row.join(
        training_df.selectExpr("row_id", "fold", LABEL, "true AS known"),
        "row_id",
        "full",
    )
    candidate_structs = (
        named_struct(
            candidate=literal(name), score_rows=f"coalesce({name}.rows, 0)", logged=name
        )
        for name in CANDIDATES
    )
    problem = first_matching_label(
        {
            "unscored": "score_rows = 0",
            "unknown_row": "known IS NULL",
            "repeated": "score_rows > 1",
            "fold_differs": "NOT logged.fold <=> fold",
            "label_differs": f"NOT logged.label <=> {LABEL}",
        }
    )
    return (
        joined_df.select("*", explode_structs(candidate_structs))
        .filter("known OR score_rows > 0")
        .select("row_id", "candidate", "score_rows", *to_named_columns(problem=problem))
        .filter("problem IS NOT NULL")
    )
