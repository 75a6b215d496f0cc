"""Check the query plan properties that jobs need for performance and correctness on a cluster."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tests.support import assert_rows_equal, collect_rows
from wearwise.catalog import JOBS
from wearwise.operators import ordering, skew, validation
from wearwise.readings import PARTITION_CONTRACT
from wearwise.session import BROADCAST_BYTES
from wearwise.sources.tables import read_table


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows and other keys have a few each."""
    return spark.range(60_000).selectExpr(
        "id AS row_id", "if(id % 3 = 0, 0, id div 20) AS key"
    )


def test_single_partition_validation_avoids_nested_loop_join(
    spark, small_tables, plan_of
):
    partitions = {"training": read_table(spark, small_tables, "training_rows")}
    assert "NestedLoop" not in plan_of(
        validation.validate_partitions(partitions, PARTITION_CONTRACT)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    class_balance_plan = plan_of(JOBS["class_balance"](spark, small_tables))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(torque_nm,80.0\)", class_balance_plan
    )
    assert "torque_nm" not in plan_of(
        JOBS["holdout_wilson_intervals"](spark, small_tables)
    )


def test_holdout_assignment_avoids_shuffle(spark, small_tables, plan_of):
    assert "Exchange" not in plan_of(JOBS["stratified_holdout"](spark, small_tables))


def test_running_totals_split_hot_key_into_small_slices(skewed, tight_limits):
    totals_df = ordering.accumulate(
        skewed.withColumn("n", lit(1)), ["key"], "row_id", ["n"]
    )
    max_slice_size = (
        totals_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 60_000 / 3 / 10
    expected_df = skewed.selectExpr(
        "row_id",
        "count(*) OVER (PARTITION BY key ORDER BY row_id) AS n_so_far",
        "count(*) OVER (PARTITION BY key) AS n_total",
    )
    assert totals_df.select(*expected_df.columns).exceptAll(expected_df).isEmpty()
    assert totals_df.count() == 60_000


def test_slice_size_depends_on_rows_per_task_not_shuffle_partitions(
    spark, tight_limits
):
    df = spark.range(80_000).selectExpr("0 AS key", "xxhash64(id) AS value", "1 AS n")
    totals = ordering.accumulate(df, ["key"], "value", ["n"]).toArrow().sort_by("value")
    slice_sizes = np.bincount(totals["slice"])
    assert np.quantile(slice_sizes, 0.99) <= 100 and slice_sizes.max() <= 150
    assert totals["n_so_far"].to_pylist() == list(range(1, 80_001))


@pytest.mark.parametrize("row_key", ["row_id", "attempt_id"])
def test_hot_key_is_split_further_when_salting_is_insufficient(
    spark, tight_limits, monkeypatch, row_key
):
    df = spark.range(90_000).selectExpr(
        f"id AS {row_key}", "if(id % 3 = 0, id % 7, 9) AS key"
    )
    agg_exprs = expr(skew.salt_bitmask(row_key)).alias("salts"), F.max(row_key).alias(
        "last"
    )
    lookup = skew.Lookup.of(df.groupBy("key").agg(*agg_exprs), row_key)
    original_join, rows_per_key = skew.join_salted, []

    def join_spy(probe_df, lookup_df, join_keys, *args):
        rows_per_key.extend(
            row["count"] for row in probe_df.groupBy(*join_keys).count().collect()
        )
        return original_join(probe_df, lookup_df, join_keys, *args)

    monkeypatch.setattr(skew, "join_salted", join_spy)
    actual_df = lookup.join(df, ["key"]).groupBy("key").agg(count("*"), F.min("last"))
    assert set(actual_df.collect()) == set(
        df.groupBy("key").agg(count("*"), F.max(row_key)).collect()
    )
    assert max(rows_per_key) / 64 < 150


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, skewed, plan_of):
    def join_lookup(width: int):
        agg_exprs = expr(skew.salt_bitmask()).alias("salts"), lit("x" * width).alias(
            "note"
        )
        return skew.Lookup.of(skewed.groupBy("key").agg(*agg_exprs)).join(
            skewed, ["key"]
        )

    spark.conf.set(BROADCAST_BYTES, 500_000)
    try:
        narrow_df = join_lookup(1)
        wide_df = join_lookup(1000)
    finally:
        spark.conf.unset(BROADCAST_BYTES)
    assert "xxhash64" not in plan_of(narrow_df) and "xxhash64" in plan_of(wide_df)
    assert_rows_equal(
        wide_df.groupBy("key").count(), collect_rows(narrow_df.groupBy("key").count())
    )


def test_measured_map_size_includes_keys_and_values(spark):
    map_expr = "map(repeat('k', 300), repeat('v', 700), 'empty', NULL)"
    maps_df = spark.range(11).selectExpr(f"if(id = 0, NULL, {map_expr}) AS fields")
    assert 10_000 < skew.measure_size_bytes(maps_df) < 12_000


@pytest.mark.parametrize(
    "name", ["fold_metrics", "average_ranks", "logistic_out_of_fold_scores"]
)
def test_result_survives_loss_of_executor_cache_and_shuffle_output(
    spark, small_tables, name
):
    result_df = JOBS[name](spark, small_tables)
    expected = collect_rows(result_df)
    jsc = spark.sparkContext._jsc
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df, expected)
