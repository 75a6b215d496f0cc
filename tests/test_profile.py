import json
import random
import shutil
from pathlib import Path

import numpy as np
import pytest

from tests.awkward.readings import make_reading
from tests.support import (
    MEASUREMENT_LIMITS,
    assert_rows_equal,
    get_file_states,
    read_input_rows,
    collect_rows,
    run_sql,
    read_parquet_rows,
    read_usable_rows,
    write_table,
)
from wearwise.catalog import load_reference_sql
from wearwise.errors import IntegrityError
from wearwise.plans.profile import queries
from wearwise.readings import FEATURES

RATE_COLUMNS = {
    "rows": "row_count",
    "positive": "failures",
    "positive_rate": "failure_rate",
}
RATE_INTERVAL_COLUMNS = RATE_COLUMNS | {
    "wilson_95_low": "wilson_low",
    "wilson_95_high": "wilson_high",
}
BIN_COLUMNS = RATE_INTERVAL_COLUMNS | {
    "lower_bound": "lower_bound",
    "upper_bound": "upper_bound",
}
QUARTILE_COLUMNS = {
    "min": "min_value",
    "q1": "q1",
    "median": "median_value",
    "q3": "q3",
    "max": "max_value",
}


def run_reference_sql(tables, query):
    return run_sql(tables, load_reference_sql(query))


def expected_summary(tables):
    entries = [
        ("type", "product_type", r["product_type"], r, RATE_INTERVAL_COLUMNS)
        for r in run_reference_sql(tables, queries.failure_rate_by_type)
    ]
    entries += [
        ("numeric", r["feature"], r["group_name"], r, QUARTILE_COLUMNS)
        for r in run_reference_sql(tables, queries.five_number_summary)
    ]
    entries += [
        ("spearman", r["feature_a"], r["feature_b"], r, {"rho": "rho"})
        for r in run_reference_sql(tables, queries.spearman_matrix)
    ]
    entries += [
        ("quintile", r["feature"], str(r["quintile"]), r, BIN_COLUMNS)
        for r in run_reference_sql(tables, queries.failure_rate_by_quintile)
    ]
    if rows := read_usable_rows(tables):
        failures = sum(row["machine_failure"] for row in rows)
        distinct_feature_rows = {tuple(row[name] for name in FEATURES) for row in rows}
        overall_stats = {
            "row_count": len(rows),
            "failures": failures,
            "failure_rate": failures / len(rows),
            "repeats": len(rows) - len(distinct_feature_rows),
        }
        entries += [
            ("target", "machine_failure", "all", overall_stats, RATE_COLUMNS),
            (
                "quality",
                "features",
                "all",
                overall_stats,
                {"duplicate_feature_rows": "repeats"},
            ),
        ]
    return [
        {
            "section_name": section,
            "subject": subject,
            "detail": detail,
            "statistic": name,
        }
        | {"figure": None if row[column] is None else float(row[column])}
        for section, subject, detail, row, statistics in entries
        for name, column in statistics.items()
        if row.get("row_count") != 0
    ]


def is_near_quantile(values, estimate, probability):
    rank_tolerance = 0.001 * len(values) + 1
    return (
        np.sum(values < estimate) - rank_tolerance
        <= probability * len(values)
        <= np.sum(values <= estimate) + rank_tolerance
    )


def test_published_profile(spark, tables, tmp_path, out):
    tables_without_holdout = write_table(
        tmp_path, "training_rows", read_input_rows(tables, "training_rows")
    )
    assert_rows_equal(
        queries.profile_training(spark, tables_without_holdout, out),
        expected_summary(tables),
    )

    (profile_dir,) = Path(out, "profiles").iterdir()
    assert (
        json.loads((profile_dir / "manifest.json").read_text())["scope"]
        == "training_only"
    )
    assert_rows_equal(
        read_parquet_rows(profile_dir, "distributions_by_class"),
        run_reference_sql(tables, queries.ecdf_by_class),
    )
    assert_rows_equal(
        read_parquet_rows(profile_dir, "hexagon_density"),
        run_reference_sql(tables, queries.hexagon_density),
    )
    assert_rows_equal(
        read_parquet_rows(profile_dir, "failure_points"),
        run_reference_sql(tables, queries.failure_points),
    )

    before = get_file_states(out)
    queries.profile_training(spark, tables_without_holdout, out)
    assert get_file_states(out) == before

    part_file = next(profile_dir.glob("summary/part-*"))
    shutil.copy(part_file, part_file.with_name("part-added.parquet"))
    with pytest.raises(IntegrityError, match="altered"):
        queries.profile_training(spark, tables_without_holdout, out)


def check_approximate_quartiles(spark, tables):
    rows = read_usable_rows(tables)
    groups = {
        (name, group): np.array(values)
        for name in MEASUREMENT_LIMITS
        for group, labels in {
            "overall": (0, 1),
            "no_failure": (0,),
            "failure": (1,),
        }.items()
        if (values := [row[name] for row in rows if row["machine_failure"] in labels])
    }
    for row in collect_rows(queries.five_number_summary_approx(spark, tables)):
        values, quartiles = (
            groups.pop((row["feature"], row["group_name"])),
            [row[column] for column in QUARTILE_COLUMNS.values()],
        )
        assert (row["row_count"], quartiles[0], quartiles[4]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert quartiles == sorted(quartiles)
        assert all(is_near_quantile(values, quartiles[i], i / 4) for i in (1, 2, 3))
    assert not groups


def check_approximate_quintiles(spark, tables):
    rows = read_usable_rows(tables)
    actual = collect_rows(queries.failure_rate_by_quintile_approx(spark, tables))
    assert len(actual) == (25 if rows else 0)
    labels = np.array([row["machine_failure"] for row in rows])
    for row in actual:
        values = np.array([reading[row["feature"]] for reading in rows])
        quintile = row["quintile"]
        in_bin = ((values > row["lower_bound"]) | (quintile == 1)) & (
            values <= row["upper_bound"]
        )
        assert (row["row_count"], row["failures"], row["total_rows"]) == (
            in_bin.sum(),
            labels[in_bin].sum(),
            len(rows),
        )
        assert row["failure_rate"] == (labels[in_bin].mean() if in_bin.any() else None)
        assert is_near_quantile(values, row["lower_bound"], (quintile - 1) / 5)
        assert is_near_quantile(values, row["upper_bound"], quintile / 5)


def test_approximate_quartiles_are_within_rank_error_bound(spark, tables):
    check_approximate_quartiles(spark, tables)


def test_failure_rates_are_exact_within_approximate_bins(spark, tables):
    check_approximate_quintiles(spark, tables)


@pytest.mark.parametrize(
    "spread", [20, 1e-4], ids=["a few values per cell", "all in one cell"]
)
def test_rank_error_bound_holds_for_unrounded_values(spark, tmp_path, spread):
    rng = random.Random(4)
    rows = [
        make_reading(
            n, 1, rng, torque_nm=40 + rng.random() * spread, machine_failure=n % 2
        )
        for n in range(24_000)
    ]
    input_dir = write_table(tmp_path, "training_rows", rows)
    check_approximate_quartiles(spark, input_dir)
    check_approximate_quintiles(spark, input_dir)
