"""Tests for per-snapshot fold metrics and model selection. All scores are synthetic."""

import math
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows_equal, collect_rows, run_sql, write_table
from wearwise.catalog import load_reference_sql
from wearwise.operators import metrics, skew
from wearwise.plans.evaluation.queries import snapshot_candidate_selection
from wearwise.protocol import CANDIDATES


@pytest.fixture
def scores(spark):
    """Return constant, distinct and tied scores: 400 readings in snapshot 0, 30 each in ten others."""
    score_exprs = (
        "0.25D",
        "pmod(xxhash64(id), 1000003) / 1000003",
        "pmod(xxhash64(id), 4) / 3",
    )
    readings_df = spark.range(0, 700, 1, 2).selectExpr(
        "if(id < 300, 1 + id div 30, 0) AS snapshot_id",
        "int(id % 5) AS fold",
        "int(id % 3 = 0) AS machine_failure",
        *(f"{expr} AS {name}" for expr, name in zip(score_exprs, CANDIDATES)),
    )
    return readings_df.unpivot(
        readings_df.columns[:3], list(CANDIDATES), "candidate", "score"
    )


def test_small_snapshot_scores_are_shuffled_and_sorted_once(
    spark, small_tables, plan_of
):
    plan = plan_of(snapshot_candidate_selection(spark, small_tables))
    assert "ExistingRDD" not in plan and "bad_before" not in plan
    assert len(re.findall(r"hashpartitioning\(.*candidate#", plan)) == 1
    assert len(re.findall(r"\) Sort\n.*\nArguments: .*score#", plan)) == 1


def test_fold_metrics_match_curve_metrics_for_small_and_large_snapshots(
    scores, tight_limits
):
    keys = ["snapshot_id", "candidate", "fold"]
    expected_df = metrics.ranking_metrics(
        metrics.compute_score_curve(scores, keys), keys
    ).drop("distinct_scores")
    actual_df = metrics.fold_metrics(scores, ["snapshot_id"]).drop("ap_gain")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_hot_key_is_excluded_from_small_group_partitions(spark, tight_limits, hot):
    df = spark.range(2000).selectExpr(f"if(id % 5 = 0, {hot}, id div 5) AS key")
    small_df, large_df = skew.repartition_small_groups(df, ["key"], ["key"])
    partition_sizes = [
        row["count"] for row in small_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (sum(partition_sizes), large_df.count()) == (1600, 400) and max(
        partition_sizes
    ) <= 100


def test_edge_case_and_duplicate_scores_match_reference_sql(spark, scores, tmp_path):
    rows = [row | {"row_id": 1} for row in collect_rows(scores)]
    overrides = [{"score": score} for score in (None, math.nan, -0.0, 0.0, 1.5)]
    overrides += [
        {name: None} for name in ("snapshot_id", "candidate", "fold", "machine_failure")
    ]
    overrides += [{}, {"candidate": "other"}, {"snapshot_id": 99, "fold": 5}]
    edge_case_rows = [row | override for override in overrides for row in rows[:200]]
    tables = write_table(tmp_path, "candidate_scores", rows + edge_case_rows)
    expected = run_sql(tables, load_reference_sql(snapshot_candidate_selection))
    assert {
        row["snapshot_id"] for row in expected if row["outcome"] == "incomplete"
    } == {None, 99}
    assert_rows_equal(snapshot_candidate_selection(spark, tables), expected)


def test_empty_scores_return_no_metrics(scores):
    assert metrics.fold_metrics(scores.limit(0), ["snapshot_id"]).isEmpty()
