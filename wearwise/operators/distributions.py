"""Distribution statistics and machine failure rates for each measure.

Exact statistics are derived from ``value_counts``, so a full profile computes them in one scan.
All functions expect input that is already filtered to usable rows.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wearwise.functions.rates import PROFILE_Z, wilson_bounds
from wearwise.functions.sql import (
    any_of,
    explode_structs,
    count_true,
    literal,
    to_named_columns,
    named_struct,
    total,
)
from wearwise.operators.ordering import quantile, running_totals
from wearwise.operators.skew import salt_bitmask, split_by_group_size
from wearwise.readings import LABEL, MEASURE_NAMES, PARTITION_CONTRACT, TYPE, TYPES
from wearwise.session import materialize

_GROUP_PREDICATES = {
    "overall": "true",
    "failure": f"{LABEL} = 1",
    "no_failure": f"{LABEL} = 0",
}
# Row count aggregate for each group that a measure is summarized by.
GROUP_COUNTS = {
    name: f"count_if({predicate})" for name, predicate in _GROUP_PREDICATES.items()
}
SUMMARY_STATISTICS = ("min_value", "q1", "median_value", "q3", "max_value")
BINS = 5
FAILURE_RATE = "try_divide(failures, row_count)"
# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_TOLERANCE = 0.001

_RATE_WITH_BOUNDS = {
    "failure_rate": FAILURE_RATE,
    **wilson_bounds("failures", "row_count", PROFILE_Z, undefined=0.0),
}
_GRID_CELLS = 2**14


def unpivot_measures(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the measures into ``feature`` and ``value``, with one row per reading and measure.

    Unlike ``unpivot``, ``stack`` preserves Spark's partitioning information.
    """
    pairs = ", ".join(f"{literal(name)}, double({name})" for name in MEASURE_NAMES)
    return df.selectExpr(
        *id_columns, f"stack({len(MEASURE_NAMES)}, {pairs}) AS (feature, value)"
    )


def value_counts(df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute running totals of ``GROUP_COUNTS`` over each measure's distinct values."""
    unpivoted_df = unpivot_measures(df, [*group_keys, "row_id", LABEL])
    return running_totals(
        unpivoted_df,
        [*group_keys, "feature"],
        "value",
        GROUP_COUNTS,
        carried={"salts": salt_bitmask()},
    )


def class_balance(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the row count and share of both classes per group, including empty classes."""
    classes = (
        named_struct(
            machine_failure=str(label),
            row_count=count_column,
            class_share=f"{count_column} / overall",
        )
        for label, count_column in enumerate(["no_failure", "failure"])
    )
    return (
        df.groupBy(*group_keys)
        .agg(*to_named_columns(**GROUP_COUNTS))
        .select(*group_keys, explode_structs(classes))
    )


def failure_rates_by_type(df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute failure rates and Wilson bounds per product type, flagging the first highest rate."""
    return failure_rates_from_type_counts(
        df.groupBy(*group_keys, TYPE).agg(*to_named_columns(**GROUP_COUNTS)), group_keys
    )


def failure_rates_from_type_counts(
    type_counts_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``failure_rates_by_type`` from each type's ``overall`` and ``failure`` counts."""
    type_structs = (
        named_struct(
            product_type=literal(product_type),
            display_order=str(order),
            row_count=total(f"if({TYPE} = {literal(product_type)}, overall, 0)"),
            failures=total(f"if({TYPE} = {literal(product_type)}, failure, 0)"),
        )
        for order, product_type in enumerate(TYPES, start=1)
    )
    rates = "transform(types, t -> try_divide(t.failures, t.row_count))"
    is_highest = "display_order <=> array_position(rates, array_max(rates))"
    return (
        type_counts_df.groupBy(*group_keys)
        .agg(*to_named_columns(types=f"array({', '.join(type_structs)})"))
        .selectExpr(*group_keys, "inline(types)", f"{rates} AS rates")
        .select("*", *to_named_columns(**_RATE_WITH_BOUNDS, is_highest=is_highest))
        .drop("rates")
    )


def _unpivot_groups(
    counts_df: DataFrame, groups: Sequence[str], extra_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``value_counts`` into ``n*`` columns, with one row per value and non-empty group."""
    suffixes = ("", "_so_far", "_total", *extra_suffixes)
    group_structs = (
        named_struct(
            group_name=literal(name),
            **{f"n{suffix}": name + suffix for suffix in suffixes},
        )
        for name in groups
    )
    return counts_df.select("feature", "value", explode_structs(group_structs)).filter(
        "n > 0"
    )


def five_numbers(counts_df: DataFrame) -> DataFrame:
    """Compute the exact five-number summary of each measure, overall and by class."""
    aggregates = {
        name: quantile("value", "n", quartile, 4)
        for quartile, name in enumerate(SUMMARY_STATISTICS)
    }
    grouped = _unpivot_groups(counts_df, list(GROUP_COUNTS)).groupBy(
        "feature", "group_name"
    )
    return grouped.agg(*to_named_columns(row_count="sum(n)", **aggregates))


def compute_class_medians(df: DataFrame, group_key: str) -> DataFrame:
    """Compute exact medians of each measure per group, overall and by class.

    Groups that fit in a single task are sorted in memory. Larger groups use running totals.
    """
    small_groups_df, large_groups_df = split_by_group_size(df, group_key)

    def in_memory_median_sql(measure: str, predicate: str) -> str:
        values = f"sort_array(collect_list(if({predicate}, double({measure}), NULL)))"
        middle_values = (
            f"get({values}, int((count_if({predicate}) - {offset}) div 2))"
            for offset in (1, 0)
        )
        return f"({' + '.join(middle_values)}) / 2"

    measure_structs = {
        f"of_{measure}": named_struct(
            feature=literal(measure),
            failures=GROUP_COUNTS["failure"],
            non_failures=GROUP_COUNTS["no_failure"],
            **{
                f"{name}_median": in_memory_median_sql(measure, predicate)
                for name, predicate in _GROUP_PREDICATES.items()
            },
        )
        for measure in MEASURE_NAMES
    }
    medians_df = (
        small_groups_df.groupBy(group_key)
        .agg(*to_named_columns(**measure_structs))
        .select(group_key, explode_structs(measure_structs))
    )
    if large_groups_df is None:
        return medians_df
    median_exprs = {
        f"{name}_median": quantile("value", name, 1, 2) for name in _GROUP_PREDICATES
    }
    aggregates = to_named_columns(
        failures="sum(failure)", non_failures="sum(no_failure)", **median_exprs
    )
    return medians_df.union(
        value_counts(large_groups_df, [group_key])
        .groupBy(group_key, "feature")
        .agg(*aggregates)
    )


def cumulative_distribution(counts_df: DataFrame) -> DataFrame:
    """Compute the empirical CDF of each measure by class, with one row per distinct value."""
    return _unpivot_groups(counts_df, ["no_failure", "failure"]).selectExpr(
        "feature",
        f"int(group_name = 'failure') AS {LABEL}",
        "value AS feature_value",
        "n AS row_count",
        "n_so_far AS cumulative_rows",
        "n_so_far / n_total AS cumulative_share",
    )


def failure_rates_by_quintile(counts_df: DataFrame) -> DataFrame:
    """Compute failure rates in right-inclusive, equal-frequency bins.

    Duplicate edges are dropped, so equal values always share a bin. ``axis_ceiling`` is a common
    upper limit for the rate axis across all measures' charts.
    """
    edge_exprs = ", ".join(
        quantile("value", "overall", index, BINS) for index in range(BINS + 1)
    )
    measure_edges_df = counts_df.groupBy("feature").agg(
        *to_named_columns(edges=f"array_distinct(array({edge_exprs}))")
    )
    edges_below = count_true(f"get(edges, {index}) < value" for index in range(1, BINS))
    bins_df = (
        counts_df.join(broadcast(measure_edges_df), "feature")
        .selectExpr("*", f"1 + {edges_below} AS quintile")
        .groupBy(
            "feature",
            "quintile",
            *to_named_columns(
                lower_bound="edges[quintile - 1]",
                upper_bound="coalesce(get(edges, quintile), edges[0])",
                lower_inclusive="quintile = 1",
            ),
        )
        .agg(*to_named_columns(row_count="sum(overall)", failures="sum(failure)"))
        .select("*", *to_named_columns(**_RATE_WITH_BOUNDS))
    )
    # collect_list is safe here: there are at most five bins for each of the five measures.
    axis_limit = "greatest(0.1D, ceil(max(wilson_high) * 1.08D * 50) / 50)"
    collected_df = bins_df.agg(
        *to_named_columns(bins="collect_list(struct(*))", axis_ceiling=axis_limit)
    )
    return collected_df.selectExpr("inline(bins)", "axis_ceiling")


def binned_value_counts(df: DataFrame) -> DataFrame:
    """Compute ``value_counts`` over fixed-width bins, so the output does not grow with the input.

    Each bin's ``value`` is its maximum; ``<group>_min`` and ``<group>_max`` are each group's bounds
    within it. Only the order within a bin is lost, so the rank error is at most the bin's row
    count. Falls back to exact counts if that error exceeds ``RANK_TOLERANCE``.
    """
    stack_args = ", ".join(
        f"{index}, double({name}), int(({name} - {low}) * {literal(_GRID_CELLS / (high - low))})"
        for index, (name, (low, high)) in enumerate(PARTITION_CONTRACT.ranges.items())
    )
    class_counts_df = (
        df.selectExpr(
            LABEL, f"stack({len(MEASURE_NAMES)}, {stack_args}) AS (place, exact, cell)"
        )
        .groupBy("place", "cell", LABEL)
        .agg(*to_named_columns(size="count(*)", min="min(exact)", max="max(exact)"))
    )
    group_bounds = list(product(GROUP_COUNTS, ("min", "max")))
    aggregates = to_named_columns(
        value="max(max)",
        **{
            name: f"sum(if({predicate}, size, 0))"
            for name, predicate in _GROUP_PREDICATES.items()
        },
        **{
            f"{name}_{bound}": f"{bound}(if({_GROUP_PREDICATES[name]}, {bound}, NULL))"
            for name, bound in group_bounds
        },
    )
    running_window = "OVER (PARTITION BY place ORDER BY cell)"
    total_window = "OVER (PARTITION BY place)"
    counts_df = materialize(
        class_counts_df.repartition("place")
        .groupBy("place", "cell")
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"{literal(MEASURE_NAMES)}[place] AS feature",
            *(
                f"sum({name}) {running_window} AS {name}_so_far"
                for name in GROUP_COUNTS
            ),
            *(f"sum({name}) {total_window} AS {name}_total" for name in GROUP_COUNTS),
        )
    )
    exceeds_tolerance = any_of(
        *(f"{name} > {name}_total * {RANK_TOLERANCE} + 1" for name in GROUP_COUNTS)
    )
    if counts_df.filter(f"overall_min < overall_max AND {exceeds_tolerance}").isEmpty():
        return counts_df
    exact_bounds = {
        f"{name}_{bound}": f"if({name} > 0, value, NULL)"
        for name, bound in group_bounds
    }
    return value_counts(df).select("*", *to_named_columns(**exact_bounds))


def approx_five_number_summary(counts_df: DataFrame) -> DataFrame:
    """Approximate ``five_numbers`` from ``binned_value_counts``. Counts, min and max are exact."""
    aggregates = {
        name: quantile("n_max", "n", quartile, 4)
        for quartile, name in enumerate(SUMMARY_STATISTICS)
    }
    aggregates["min_value"] = "min(n_min)"
    grouped = _unpivot_groups(counts_df, list(GROUP_COUNTS), ["_min", "_max"]).groupBy(
        "feature", "group_name"
    )
    return grouped.agg(*to_named_columns(row_count="sum(n)", **aggregates))


def failure_rates_by_approx_quintile(counts_df: DataFrame) -> DataFrame:
    """Compute exact failure rates per quintile of ``binned_value_counts``, keeping empty quintiles.

    Each quintile edge is the maximum of an input bin, so the bin counts give exact quintile counts.
    """
    first_edge = named_struct(edge="min(overall_min)", rows="0L", failures="0L")
    candidate_edge = named_struct(
        edge="value", rows="overall_so_far", failures="failure_so_far"
    )
    upper_edges = (
        f"min(if(overall_so_far * {BINS} >= overall_total * {quintile}, {candidate_edge}, NULL))"
        for quintile in range(1, BINS + 1)
    )
    lower = "marks[quintile - 1]"
    upper = "marks[quintile]"
    output_columns = to_named_columns(
        lower_bound=f"{lower}.edge",
        upper_bound=f"{upper}.edge",
        row_count=f"{upper}.rows - {lower}.rows",
        failures=f"{upper}.failures - {lower}.failures",
        failure_rate=FAILURE_RATE,
        total_rows=f"marks[{BINS}].rows",
    )
    return (
        counts_df.groupBy("feature")
        .agg(*to_named_columns(marks=f"array({first_edge}, {', '.join(upper_edges)})"))
        .selectExpr("*", f"explode(sequence(1, {BINS})) AS quintile")
        .select("feature", "quintile", *output_columns)
    )
