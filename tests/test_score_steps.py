import pytest

from wearwise.models.cross_validation import CrossValidationResult
from wearwise.operators import metrics, ordering
from wearwise.operators.score_steps import score_steps
from wearwise.protocol import BASELINE, CANDIDATES, FOREST, LOGISTIC


@pytest.fixture
def scores(spark):
    """Return constant, all-distinct and heavily tied score columns. Fold 3 has no failures."""
    return spark.range(0, 10_000, 1, 3).selectExpr(
        "int(id % 5) AS fold",
        "int(id % 101 = 0 AND id % 5 != 3) AS machine_failure",
        f"0.01D AS {BASELINE}",
        f"if(id % 5 = 4, NULL, pmod(xxhash64(id), 1000003) / 1000003) AS {LOGISTIC}",
        f"pmod(xxhash64(id), 201) / 200 AS {FOREST}",
    )


def test_candidate_comparison_is_exact_without_sorting_all_scores(
    scores, tight_limits, monkeypatch
):
    unpivoted_df = scores.unpivot(
        ["fold", "machine_failure"], list(CANDIDATES), "candidate", "score"
    )
    expected_df = metrics.fold_metrics(unpivoted_df.dropna())
    original_accumulate = ordering.accumulate
    row_counts = []

    def accumulate_spy(df, *args):
        row_counts.append(df.count())
        return original_accumulate(df, *args)

    monkeypatch.setattr(ordering, "accumulate", accumulate_spy)
    actual = (
        CrossValidationResult(scores, {}, has_unscored_folds=True).compare().collect()
    )
    unscored_fold_row = (LOGISTIC, 4, 2000, 20, None, None, None)
    assert sorted(actual) == sorted([*expected_df.collect(), unscored_fold_row])
    assert max(row_counts) < 500


def test_merges_only_scores_between_consecutive_failures(spark):
    rows = [
        (0.1, 0),
        (0.2, 0),
        (0.3, 0),
        (0.3, 1),
        (0.4, 1),
        (0.5, 0),
        (0.5, 0),
        (1.0, 0),
    ]
    df = spark.createDataFrame(rows, "model double, machine_failure int")
    steps_df = score_steps(df.selectExpr("*", "0 AS fold"), ["model"]).drop(
        "candidate", "fold"
    )
    assert sorted(steps_df.collect()) == [
        (0.2, 0, 2),
        (0.3, 1, 1),
        (0.4, 1, 0),
        (1.0, 0, 3),
    ]


def test_empty_input_returns_no_steps(scores):
    assert score_steps(scores.limit(0), CANDIDATES).isEmpty()
