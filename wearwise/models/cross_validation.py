"""Out-of-fold scoring of the candidate models on a shared fold plan."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from wearwise.errors import IntegrityError
from wearwise.functions.digests import fingerprint
from wearwise.functions.rates import is_probability
from wearwise.functions.sql import all_of, is_in, literal, to_named_columns
from wearwise.models import forest, logistic
from wearwise.models.bundle import Model
from wearwise.models.encoding import NO_FOLD, Encoding, fit_encodings
from wearwise.operators import metrics
from wearwise.operators.score_steps import STEP_COUNTS, score_steps
from wearwise.protocol import BASELINE, CANDIDATES, FOLDS, FOREST, LOGISTIC
from wearwise.readings import LABEL
from wearwise.session import run_concurrently, materialize

_LEARNERS = {LOGISTIC: logistic, FOREST: forest}


class CrossValidationResult(NamedTuple):
    """``scores`` has ``row_id``, ``fold``, the label and one score column per candidate."""

    scores: DataFrame
    final_models: dict[str, Model]
    has_unscored_folds: bool

    def compare(self) -> DataFrame:
        """Run ``fold_metrics`` for all candidates. Unscored folds get null metrics."""
        metrics_df = metrics.fold_metrics(
            score_steps(self.scores, CANDIDATES), counts=STEP_COUNTS
        )
        if not self.has_unscored_folds:
            return metrics_df
        unpivoted_df = self.scores.unpivot(
            ["fold", LABEL], list(CANDIDATES), "candidate", "score"
        )
        count_cols = to_named_columns(
            row_count="count(*)", failures=f"count_if({LABEL} = 1)"
        )
        unscored_df = (
            unpivoted_df.filter("score IS NULL")
            .groupBy("candidate", "fold")
            .agg(*count_cols)
        )
        return metrics_df.unionByName(unscored_df, allowMissingColumns=True)


def _baseline_risk(encodings: Mapping[int, Encoding]) -> Column:
    """Return the failure rate of the training folds, or null if they are empty."""
    fold_encodings = (encodings[fold] for fold in range(FOLDS))
    failure_rates = [
        enc.failures / enc.row_count if enc.row_count else None
        for enc in fold_encodings
    ]
    return expr(f"double({literal(failure_rates)}[fold])")


def _require_one_score_per_row(
    df: DataFrame, scores_df: DataFrame, scored_folds: Mapping[str, list[int]]
) -> None:
    is_valid = all_of(
        *(
            f"{is_probability(name)} OR NOT {is_in('fold', folds)}"
            for name, folds in scored_folds.items()
        )
    )
    digest = fingerprint(["row_id"])
    expected, actual = (
        df.selectExpr(digest)
        .union(scores_df.filter(is_valid).selectExpr(digest))
        .collect()
    )
    if expected != actual:
        raise IntegrityError(
            "Cross-validation did not give every row exactly one score from 0 to 1."
        )


def cross_validate(
    df: DataFrame, candidates: Sequence[str] = CANDIDATES, fit_final: bool = False
) -> CrossValidationResult:
    """Score each row using models, scaling and class weights fitted with its fold held out.

    ``fit_final`` also fits each model on all rows, in the same passes. A score is null only where
    the training folds have insufficient data to fit that candidate.
    """
    encodings = fit_encodings(df, [*range(FOLDS), *([NO_FOLD] if fit_final else [])])
    learners = {name: _LEARNERS[name] for name in candidates if name != BASELINE}
    fit_tasks = (
        partial(learner.fit_without_folds, df, encodings)
        for learner in learners.values()
    )
    fold_models = dict(zip(learners, run_concurrently(df.sparkSession, *fit_tasks)))

    risks = {
        name: learner.out_of_fold_risk(fold_models[name])
        for name, learner in learners.items()
    }
    scored_folds = {name: list(models) for name, models in fold_models.items()}
    if BASELINE in candidates:
        risks[BASELINE] = _baseline_risk(encodings)
        scored_folds[BASELINE] = [
            fold for fold, encoding in encodings.items() if encoding.row_count
        ]
    scores_df = materialize(
        df.select(
            "row_id", "fold", LABEL, *(risks[name].alias(name) for name in candidates)
        )
    )
    _require_one_score_per_row(df, scores_df, scored_folds)
    return CrossValidationResult(
        scores_df,
        final_models={
            name: models[NO_FOLD]
            for name, models in fold_models.items()
            if NO_FOLD in models
        },
        has_unscored_folds=any(
            set(range(FOLDS)) - set(folds) for folds in scored_folds.values()
        ),
    )


def fit_final_model(df: DataFrame, candidate: str) -> Model | None:
    """Fit the candidate on all rows, or return None if either class is missing."""
    single_fold_df = df.withColumn("fold", lit(0))
    encodings = fit_encodings(single_fold_df, [NO_FOLD])
    if not encodings[NO_FOLD].has_both_classes:
        return None
    return _LEARNERS[candidate].fit_without_folds(single_fold_df, encodings)[NO_FOLD]
