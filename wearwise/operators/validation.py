"""Data contract validation. Every rule is evaluated, so a single run reports all violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wearwise.errors import ContractError
from wearwise.functions import cells
from wearwise.functions.sql import (
    all_matching_labels,
    any_of,
    with_pushdown_barrier,
    explode_structs,
    first_matching_label,
    count_true,
    is_in,
    literal,
    to_named_columns,
    named_struct,
    total,
)
from wearwise.operators.skew import find_duplicate_keys, with_duplicate_flag
from wearwise.readings import (
    IMPLIED_LABEL,
    LABEL,
    LEAKAGE_COLUMNS,
    FAILURE_MODES,
    SOURCE_CONTRACT,
    TableContract,
)
from wearwise.sources.journal import SEGMENT_COLUMN
from wearwise.sources.tables import create_local_df

# Columns that identify or locate a row and are never used as model features.
METADATA_COLUMNS = ("row_id", "snapshot_id", "fold", SEGMENT_COLUMN)
MODE_DISAGREEMENTS = {"mode_disagreements": f"count_if({LABEL} != {IMPLIED_LABEL})"}
DUPLICATE_FEATURE_ROWS = "row_count - distinct_features"


def require_columns(df: DataFrame, contract: TableContract) -> None:
    """Raise if column names, order or types differ from the contract. Does not read any data."""
    actual_dtypes = [
        (name, dtype) for name, dtype in df.dtypes if name not in METADATA_COLUMNS
    ]
    names = [name for name, _ in actual_dtypes]
    expected = {column.name: column.sql_type for column in contract.fields}
    unexpected = [name for name in names if name not in expected]
    is_reordered = names != list(expected) and sorted(names) == sorted(expected)
    errors = {
        "columns that leak the label": [
            name for name in unexpected if name in LEAKAGE_COLUMNS
        ],
        "unexpected columns": [
            name for name in unexpected if name not in LEAKAGE_COLUMNS
        ],
        "missing columns": [name for name in expected if name not in names],
        "repeated columns": sorted({name for name in names if names.count(name) > 1}),
        "wrong types": [
            f"{name} {dtype}"
            for name, dtype in actual_dtypes
            if expected.get(name, dtype) != dtype
        ],
        "wrong order": names if is_reordered else [],
    }
    if any(errors.values()):
        messages = (
            f"{error}: {', '.join(items)}" for error, items in errors.items() if items
        )
        raise ContractError("; ".join(messages))


def missing_cells(contract: TableContract) -> str:
    """Return a SQL expression that counts the null or NaN values in a row."""
    return count_true(map(cells.is_missing, contract.fields))


def _out_of_range_conditions(contract: TableContract) -> list[str]:
    bounded = (column for column in contract.fields if column.name in contract.ranges)
    return [
        cells.is_out_of_range(column, contract.ranges[column.name])
        for column in bounded
    ]


def _non_binary_conditions(contract: TableContract) -> list[str]:
    return [f"{name} NOT IN (0, 1)" for name in contract.binary_columns]


def category_count_columns(contract: TableContract) -> dict[str, str]:
    """Map each declared category to its row count column in ``compute_table_stats``."""
    return {
        value: f"category_{index}" for index, value in enumerate(contract.categories)
    }


def _count_duplicates(df: DataFrame, contract: TableContract, by: str) -> DataFrame:
    """Count duplicate rows and duplicate values of the first identifier per group.

    Only rows whose first identifier is duplicated or null can be exact duplicates, so only those
    are compared on all columns.
    """
    key = contract.identifiers[0]
    if "row_id" not in df.columns:
        df = df.selectExpr("*", "xxhash64(*) AS row_id")
    flagged_df = find_duplicate_keys(df, [by, key]).join(df, [by, key], "left")
    candidates_df = flagged_df.filter(f"first_row_id IS NOT NULL OR {key} IS NULL")
    row_counts_df = candidates_df.groupBy(by, *contract.columns).count()
    key_counts_df = row_counts_df.groupBy(by, key).agg(
        *to_named_columns(rows="sum(count)", versions="count(*)")
    )
    duplicate_key_aggs = {f"{key}_repeats": f"sum(if({key} IS NULL, 0, rows - 1))"}
    return key_counts_df.groupBy(by).agg(
        *to_named_columns(duplicate_rows="sum(rows - versions)", **duplicate_key_aggs)
    )


def compute_table_stats(
    df: DataFrame,
    contract: TableContract,
    by: str,
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the counts used by contract rules and summaries, with one row per group.

    Spark prunes any counts the caller does not use. Distinct counts are aggregated separately so
    that their shuffle, which has as many rows as the table, does not include all the other
    counters.
    """
    count_aggs = {
        "row_count": "count(*)",
        "missing_cells": total(missing_cells(contract)),
        "blank_strings": total(count_true(map(cells.is_blank, contract.fields))),
        "infinite_values": total(count_true(map(cells.is_infinite, contract.fields))),
        "non_binary": total(count_true(_non_binary_conditions(contract))),
        "out_of_range": total(count_true(_out_of_range_conditions(contract))),
        "non_failures": f"count_if({contract.label} = 0)",
        "failures": f"count_if({contract.label} = 1)",
        **{
            name: f"count_if({contract.category} = {literal(value)})"
            for value, name in category_count_columns(contract).items()
        },
        **{f"filled_{name}": f"count({name})" for name in contract.identifiers[1:]},
        **{
            name: f"count_if({violation})"
            for name, violation in contract.row_rules.items()
        },
        **(extra_aggs or {}),
    }
    distinct_keys = {
        "distinct_features": f"struct({', '.join(contract.features)})",
        **{f"distinct_{name}": name for name in contract.identifiers[1:]},
    }
    distinct_aggs = {
        name: f"count(DISTINCT {key})" for name, key in distinct_keys.items()
    }
    grouped = df.groupBy(by)
    grouped_undeclared = df.filter(
        "NOT " + is_in(contract.category, contract.categories)
    ).groupBy(by)
    stats_df = (
        grouped.agg(*to_named_columns(**count_aggs))
        .join(grouped.agg(*to_named_columns(**distinct_aggs)), by, "left")
        .join(
            grouped_undeclared.agg(
                *to_named_columns(strangers=f"count(DISTINCT {contract.category})")
            ),
            by,
            "left",
        )
        .fillna(0, ["strangers"])
    )
    if not contract.identifiers:
        return stats_df
    duplicates_df = _count_duplicates(df, contract, by)
    duplicate_id_exprs = {
        f"{n}_repeats": f"filled_{n} - distinct_{n}" for n in contract.identifiers[1:]
    }
    stats_df = stats_df.join(duplicates_df, by, "left").fillna(
        0, duplicates_df.columns[1:]
    )
    return stats_df.select("*", *to_named_columns(**duplicate_id_exprs))


def contract_rules(contract: TableContract) -> dict[str, str]:
    """Map each rule to a SQL expression for its violation count over ``compute_table_stats``.

    Duplicate rows are a violation only if the contract defines identifiers.
    """
    present_count = count_true(
        f"{name} > 0" for name in category_count_columns(contract).values()
    )
    count_columns = (
        "missing_cells",
        "blank_strings",
        "infinite_values",
        "non_binary",
        "out_of_range",
    )
    return {
        **{name: name for name in (*count_columns, *contract.row_rules)},
        "type_set": f"strangers + {len(contract.categories)} - {present_count}",
        "both_classes": count_true(["failures = 0", "non_failures = 0"]),
        **({"duplicate_rows": "duplicate_rows"} if contract.identifiers else {}),
        **{f"{name}_repeats": f"{name}_repeats" for name in contract.identifiers},
    }


def count_rule_violations(
    stats_df: DataFrame, by: str, rules: Mapping[str, str]
) -> DataFrame:
    """Return the violation count for each group and rule, including zero counts."""
    counts = (
        named_struct(rule_name=literal(name), violations=f"bigint({sql})")
        for name, sql in rules.items()
    )
    return stats_df.select(by, explode_structs(counts))


def snapshot_violations(df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the source contract rules each snapshot violates, with violation counts."""
    stats_df = compute_table_stats(df, SOURCE_CONTRACT, "snapshot_id")
    snapshots_df = stats_df.join(catalog_df, "snapshot_id", "full").filter(
        "row_count > 0 OR load_stage = 'loaded'"
    )
    rules = {
        "row_count": "abs(coalesce(row_count, 0) - expected_rows)",
        **contract_rules(SOURCE_CONTRACT),
    }
    return count_rule_violations(snapshots_df, "snapshot_id", rules).filter(
        "violations > 0"
    )


def snapshot_summaries(df: DataFrame) -> DataFrame:
    """Count rows, missing values, duplicates, types, classes and label mismatches per snapshot."""
    type_columns = {
        f"type_{value.lower()}": name
        for value, name in category_count_columns(SOURCE_CONTRACT).items()
    }
    return compute_table_stats(
        df, SOURCE_CONTRACT, "snapshot_id", MODE_DISAGREEMENTS
    ).select(
        "snapshot_id",
        "row_count",
        "missing_cells",
        "duplicate_rows",
        *to_named_columns(
            duplicate_feature_rows=DUPLICATE_FEATURE_ROWS, **type_columns
        ),
        "non_failures",
        "failures",
        "mode_disagreements",
    )


def compute_partition_stats(
    partitions: Mapping[str, DataFrame],
    contract: TableContract,
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``compute_table_stats`` for each named partition, including empty ones."""
    union_df = None
    for name, df in partitions.items():
        require_columns(df, contract)
        # A plain literal would be constant-folded, leaving the joins below without a join key.
        tagged_df = with_pushdown_barrier(df, split_name=literal(name))
        union_df = (
            tagged_df if union_df is None else union_df.unionByName(tagged_df, True)
        )
    split_rows = [{"split_name": name} for name in partitions]
    return (
        create_local_df(union_df.sparkSession, split_rows, "split_name string")
        .join(
            compute_table_stats(union_df, contract, "split_name", extra_aggs),
            "split_name",
            "left",
        )
        .fillna(0)
    )


def validate_partitions(
    partitions: Mapping[str, DataFrame], contract: TableContract
) -> DataFrame:
    """Validate each named partition and return one result per partition and rule."""
    return validate_partition_stats(
        compute_partition_stats(partitions, contract), contract
    )


def validate_partition_stats(stats_df: DataFrame, contract: TableContract) -> DataFrame:
    """Evaluate every rule against the output of ``compute_partition_stats``.

    Duplicate feature rows are reported but do not fail validation. Counting them is the only step
    that shuffles the rows, and is skipped if ``distinct_features`` was dropped from ``stats_df``.
    """
    rules = contract_rules(contract)
    if "distinct_features" in stats_df.columns:
        rules["duplicate_feature_rows"] = DUPLICATE_FEATURE_ROWS
    return count_rule_violations(stats_df, "split_name", rules).selectExpr(
        "split_name",
        "rule_name",
        "violations AS findings",
        "violations = 0 OR rule_name = 'duplicate_feature_rows' AS passed",
    )


def with_rule_violations(df: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the row-level rules each source row violates."""
    contract, flagged_df = SOURCE_CONTRACT, df
    for name in contract.identifiers:
        keys = ["snapshot_id", name]
        duplicate_keys_df = find_duplicate_keys(df.filter(f"{name} IS NOT NULL"), keys)
        flagged_df = with_duplicate_flag(
            flagged_df, duplicate_keys_df, keys, f"repeated_{name}"
        )
    rules = {
        "missing": any_of(*map(cells.is_missing, contract.fields)),
        "type": "NOT " + is_in(contract.category, contract.categories),
        "range": any_of(*_out_of_range_conditions(contract)),
        "binary": any_of(*_non_binary_conditions(contract)),
        "udi": contract.row_rules["udi_not_positive"],
        "product_id": f"product_id IS NOT NULL AND {contract.row_rules['product_id_format']}",
        "prefix": contract.row_rules["type_prefix"],
        **{f"repeated_{name}": f"repeated_{name}" for name in contract.identifiers},
    }
    return with_pushdown_barrier(
        flagged_df, broken_rules=all_matching_labels(rules)
    ).select(*df.columns, "broken_rules")


def column_quality(df: DataFrame, contract: TableContract) -> DataFrame:
    """Count null, NaN, infinite and blank values per column, and the snapshots affected."""
    checks = {
        "null_cells": lambda column: f"{column.name} IS NULL",
        "nan_cells": cells.is_nan,
        "infinite_cells": cells.is_infinite,
        "blank_cells": cells.is_blank,
    }

    def count_if_expr(condition: str) -> str:
        return "0L" if condition == "false" else f"count_if({condition})"

    column_aggs = {
        column.name: named_struct(
            **{metric: count_if_expr(check(column)) for metric, check in checks.items()}
        )
        for column in contract.fields
    }
    snapshot_stats_df = df.groupBy("snapshot_id").agg(
        *to_named_columns(row_count="count(*)", **column_aggs)
    )

    def column_totals_expr(name: str) -> str:
        return named_struct(
            column_name=literal(name),
            row_count=total("row_count"),
            **{metric: total(f"{name}.{metric}") for metric in checks},
            affected_snapshots=f"count_if({' + '.join(f'{name}.{metric}' for metric in checks)} > 0)",
        )

    totals_df = snapshot_stats_df.agg(
        *to_named_columns(
            **{f"of_{name}": column_totals_expr(name) for name in contract.columns}
        )
    )
    return totals_df.select(explode_structs(totals_df.columns))


def observed_ranges(
    df: DataFrame, contract: TableContract, by: Sequence[str]
) -> DataFrame:
    """Return each bounded column's min, max and counts of values below and above its range."""

    def range_stats_expr(name: str) -> str:
        value, (low, high) = f"nanvl(double({name}), NULL)", contract.ranges[name]
        return named_struct(
            feature=literal(name),
            value_count=f"count({value})",
            observed_min=f"min({value})",
            observed_max=f"max({value})",
            below_count=f"count_if({value} < {literal(low)})",
            above_count=f"count_if({value} > {literal(high)})",
        )

    column_aggs = {f"of_{name}": range_stats_expr(name) for name in contract.ranges}
    return (
        df.groupBy(*by)
        .agg(*to_named_columns(**column_aggs))
        .select(*by, explode_structs(column_aggs))
        .selectExpr("*", "below_count + above_count = 0 AS within_guardrail")
    )


def category_domains(df: DataFrame, contract: TableContract) -> DataFrame:
    """Count the rows for each observed or expected value of the categorical and binary columns."""
    domains = {
        contract.category: contract.categories,
        **dict.fromkeys(contract.binary_columns, ("0", "1")),
    }
    observed_df = (
        df.groupBy(*domains)
        .count()
        .selectExpr("count", *(f"string({name}) AS {name}" for name in domains))
        .unpivot("count", list(domains), "column_name", "cell_value")
        .filter("cell_value IS NOT NULL")
    )
    declared_df = create_local_df(
        df.sparkSession,
        [
            {"column_name": name, "cell_value": value, "declared": True}
            for name, values in domains.items()
            for value in values
        ],
        "column_name string, cell_value string, declared boolean",
    )
    is_required = is_in("column_name", [contract.category, contract.label])
    finding = first_matching_label(
        {
            "unexpected": "count(declared) = 0",
            "absent": f"count(count) = 0 AND {is_required}",
        },
        "ok",
    )
    return (
        observed_df.unionByName(declared_df, allowMissingColumns=True)
        .groupBy("column_name", "cell_value")
        .agg(*to_named_columns(row_count=total("count"), finding=finding))
    )


def mode_disagreements(df: DataFrame) -> DataFrame:
    """Return rows whose label is inconsistent with their failure modes, without correcting it."""
    active_modes = all_matching_labels({mode: f"{mode} = 1" for mode in FAILURE_MODES})
    return df.filter(f"{LABEL} != {IMPLIED_LABEL}").select(
        "row_id",
        "snapshot_id",
        LABEL,
        *to_named_columns(derived_failure=IMPLIED_LABEL, active_modes=active_modes),
    )
