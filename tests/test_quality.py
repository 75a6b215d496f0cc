from collections import Counter

import pytest

from tests.support import (
    assert_rows_equal,
    read_input_rows,
    select_columns,
    collect_rows,
    read_parquet_rows,
)
from wearwise.errors import ContractError
from wearwise.functions.digests import fingerprint
from wearwise.operators import validation
from wearwise.plans.quality import queries
from wearwise.readings import (
    FEATURES,
    MODELLING_COLUMNS,
    PARTITION_CONTRACT,
    SOURCE_COLUMNS,
    Field,
    Range,
    TableContract,
)
from wearwise.sources.tables import ddl, create_local_df


def to_comparison_key(row, columns):
    """Return a key for the given columns in which NaN equals NaN and -0.0 equals 0.0."""
    return tuple(
        repr(row[name] + 0.0) if isinstance(row[name], float) else row[name]
        for name in columns
    )


def test_every_row_is_either_passed_or_quarantined(spark, tables, out):
    violations = {
        row["row_id"]: row["broken_rules"]
        for row in collect_rows(queries.source_row_quarantine(spark, tables, out))
    }
    source_rows = read_input_rows(tables, "source_rows")
    quarantined = [
        row | {"broken_rules": violations[row["row_id"]]}
        for row in source_rows
        if row["row_id"] in violations
    ]
    assert_rows_equal(read_parquet_rows(out, "screened", "quarantined"), quarantined)
    passed = [row for row in source_rows if row["row_id"] not in violations]
    assert_rows_equal(
        read_parquet_rows(out, "screened", "passed"),
        select_columns(passed, "row_id", *MODELLING_COLUMNS),
    )


def test_snapshot_fingerprints_match_iff_rows_are_equal(spark, tables):
    rows_by_snapshot = {}
    first_snapshot_by_content = {}
    for row in read_input_rows(tables, "source_rows"):
        rows_by_snapshot.setdefault(row["snapshot_id"], Counter())[
            to_comparison_key(row, SOURCE_COLUMNS)
        ] += 1
    expected = [
        {
            "snapshot_id": snapshot_id,
            "row_count": row_counts.total(),
            "first_equal_snapshot": first_snapshot_by_content.setdefault(
                frozenset(row_counts.items()), snapshot_id
            ),
        }
        for snapshot_id, row_counts in sorted(rows_by_snapshot.items())
    ]
    actual = collect_rows(queries.snapshot_fingerprints(spark, tables))
    assert_rows_equal(
        select_columns(actual, "snapshot_id", "row_count", "first_equal_snapshot"),
        expected,
    )
    assert len({row["fingerprint"] for row in actual}) == len(first_snapshot_by_content)


def test_fingerprint_is_sensitive_to_null_position_and_duplicate_rows(spark):
    nan = float("nan")
    datasets = [
        [("a", None, 1.0)],
        [(None, "a", 1.0)],
        [("", "a", 1.0)],
        [("a", "", None)],
        [("a", "", nan)],
        [("a", "", nan)] * 3,
        [("a", "b", 1.0), ("c", "d", 1.0)],
        [("a", "d", 1.0), ("c", "b", 1.0)],
    ]
    records = [
        dict(zip("gxyz", (group, *row)))
        for group, rows in enumerate(datasets)
        for row in rows
    ]
    df = create_local_df(spark, records, "g int, x string, y string, z double")
    fingerprints_df = spark.sql(
        f"SELECT DISTINCT {fingerprint(['x', 'y', 'z'])} FROM {{table}} GROUP BY g",
        table=df,
    )
    assert fingerprints_df.count() == len(datasets)


def test_approximate_distinct_counts_are_within_tolerance(spark, tables):
    source_rows = read_input_rows(tables, "source_rows")
    columns_by_subject = {"source_columns": SOURCE_COLUMNS, "features": FEATURES}
    columns_by_subject |= {
        name: ("snapshot_id", name) for name in ("udi", "product_id")
    }
    actual = collect_rows(queries.distinct_features_approx(spark, tables))
    assert [row["subject"] for row in actual] == list(columns_by_subject)
    for row in actual:
        exact_count = len(
            {
                to_comparison_key(reading, columns_by_subject[row["subject"]])
                for reading in source_rows
            }
        )
        assert abs(row["distinct_estimate"] - exact_count) <= max(2, 0.03 * exact_count)
        assert (
            0
            <= row["duplicate_estimate"]
            == len(source_rows) - row["distinct_estimate"]
        )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["*", "1 AS hdf"], "leak the label: hdf"),
        (["*", "1 AS shift"], "unexpected columns: shift"),
        (["* EXCEPT (torque_nm)"], "missing columns: torque_nm"),
        (["*", "torque_nm"], "repeated columns: torque_nm"),
        ([*FEATURES, "double(machine_failure)"], "wrong types: machine_failure double"),
        (MODELLING_COLUMNS[::-1], "wrong order"),
    ],
)
def test_schema_mismatch_raises_contract_error(spark, columns, complaint):
    df = create_local_df(spark, [], ddl(PARTITION_CONTRACT.fields))
    validation.require_columns(df, PARTITION_CONTRACT)
    with pytest.raises(ContractError, match=complaint):
        validation.require_columns(df.selectExpr(*columns), PARTITION_CONTRACT)


def test_validation_rules_apply_to_custom_contract(spark):
    fields = (
        Field("site", "string", "Site"),
        Field("bar", "double", "Pressure"),
        Field("leak", "int", "Leak"),
    )
    pump_contract = TableContract(
        fields,
        ("site", "bar"),
        "leak",
        "site",
        ("north", "south"),
        {"bar": Range(0, 9.5)},
    )
    rows = [
        {"site": "north", "bar": 9.5, "leak": 0},
        {"site": "it's east", "bar": 9.6, "leak": 0},
        {"site": "north"},
    ]
    failed_rules_df = validation.validate_partitions(
        {"pumps": create_local_df(spark, rows, ddl(fields))}, pump_contract
    ).filter("NOT passed")
    expected = {"missing_cells": 2, "out_of_range": 1, "type_set": 2, "both_classes": 1}
    assert dict(failed_rules_df.select("rule_name", "findings").collect()) == expected
