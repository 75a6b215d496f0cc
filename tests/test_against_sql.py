"""Check that every job with reference SQL matches DuckDB and has a scalable query plan."""

import ast
import re

import pytest

from tests.support import assert_rows_equal, run_sql
from wearwise.catalog import JOBS, load_reference_sql

SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"
UNPARTITIONED_WINDOW_PATTERN = r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specified)"


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, tables, plan_of, name):
    result_df = JOBS[name](spark, tables)
    plan = plan_of(result_df)
    assert not re.search(SLOW_OPERATOR_PATTERN, plan)
    assert not re.search(UNPARTITIONED_WINDOW_PATTERN, plan)
    assert_rows_equal(result_df, run_sql(tables, load_reference_sql(JOBS[name])))


@pytest.mark.parametrize("window", ["", "ORDER BY id"])
def test_pattern_detects_unpartitioned_window(spark, plan_of, window):
    plan = plan_of(spark.range(9).selectExpr(f"sum(id) OVER ({window})"))
    assert re.search(UNPARTITIONED_WINDOW_PATTERN, plan)
