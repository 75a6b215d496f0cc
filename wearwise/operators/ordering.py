"""Exact running totals in value order, without processing any large group in a single task.

Ranks, quantiles, precision-recall curves and exact stratified splits all need cumulative row
counts. A plain window would sort each group in one task. Instead, large groups are range-partitioned
into slices. Each slice is summed independently and then offset by the totals of the preceding
slices. Slice boundaries affect only load balancing, never the result.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from wearwise.functions.sql import to_named_columns
from wearwise.operators.skew import broadcast_if_small
from wearwise.protocol import SEED
from wearwise.session import materialize, get_shuffle_partitions, get_rows_per_task

_UNSLICED = -1
_SLICES_PER_PARTITION = 16
_SAMPLES_PER_SLICE = 32


def _with_range_slices(
    rows: DataFrame, by: Sequence[str], value: str, small_groups: bool
) -> tuple[DataFrame, float]:
    """Add a ``slice`` column that splits large groups into ``value`` ranges of similar row count.

    Like a range partitioner, this samples a fixed number of rows per slice to detect large groups
    and choose boundaries. The slice count targets about half a task's rows per slice, and only the
    boundaries are collected. Slicing is skipped if the input fits in one task or ``small_groups``
    is set. Also returns the estimated fraction of rows in large groups.
    """
    spark = rows.sparkSession
    unsliced = rows.selectExpr("*", f"{_UNSLICED} AS slice")
    if small_groups or (row_count := rows.count()) <= get_rows_per_task(spark):
        return unsliced, 0
    group_key_expr = f"xxhash64({', '.join(by)}) AS group_key"
    num_slices = max(
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        2 * row_count // get_rows_per_task(spark),
    )
    sample_size = min(_SAMPLES_PER_SLICE * num_slices, row_count)
    sample = materialize(
        rows.sample(sample_size / row_count, SEED).selectExpr(group_key_expr, value)
    )
    sample_counts = sample.groupBy("group_key").agg(*to_named_columns(hits="count(*)"))
    large_groups = broadcast_if_small(
        sample_counts.filter(f"hits >= {_SAMPLES_PER_SLICE / 2}")
    )
    sorted_sample = sample.join(large_groups, "group_key").select(value).orderBy(value)
    boundaries = sorted_sample.filter(
        f"monotonically_increasing_id() % {_SAMPLES_PER_SLICE} = 0"
    ).collect()
    if not boundaries:
        return unsliced, 0
    splits = sorted({-inf, *(float(boundary) for (boundary,) in boundaries), inf})
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol="bucket").transform(
        rows
    )
    slice_expr = f"if(hits IS NULL, {_UNSLICED}, int(bucket)) AS slice"
    sliced = bucketed.selectExpr("*", group_key_expr).join(
        large_groups, "group_key", "left"
    )
    return (
        sliced.selectExpr(*rows.columns, slice_expr),
        len(boundaries) * _SAMPLES_PER_SLICE / sample_size,
    )


def accumulate(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    weights: Sequence[str],
    descending: bool = False,
    small_groups: bool = False,
) -> DataFrame:
    """Add an inclusive running total ``<weight>_so_far`` and ``<weight>_total`` for each weight.

    ``value`` must be finite and unique within a group, and group keys must be non-null. The result
    is partitioned by the keys and ``slice``. Set ``small_groups`` if every group fits in one task.
    """
    sliced, large_group_fraction = _with_range_slices(rows, by, value, small_groups)
    group_keys = ", ".join(by)
    direction = "DESC" if descending else "ASC"
    slice_window = (
        f"PARTITION BY {group_keys}, slice ORDER BY {value} {direction} ROWS BETWEEN"
    )
    group_window = f"PARTITION BY {group_keys} ORDER BY slice {direction} ROWS BETWEEN"

    def window_sums_sql(window: str, frame_end: str, suffix: str) -> list[str]:
        frame = f"{window} UNBOUNDED PRECEDING AND {frame_end}"
        return [
            f"sum({weight}) OVER ({frame}) AS {weight}_{suffix}" for weight in weights
        ]

    offsets = (
        sliced.filter(f"slice != {_UNSLICED}")
        .groupBy(*by, "slice")
        .agg(*to_named_columns(**{weight: f"sum({weight})" for weight in weights}))
        .selectExpr(
            *by,
            "slice",
            *window_sums_sql(group_window, "1 PRECEDING", "before"),
            *window_sums_sql(group_window, "UNBOUNDED FOLLOWING", "in_group"),
        )
    )
    if large_group_fraction > 0.5:
        # Pre-sorting on one numeric column uses radix sort, giving the window sort long sorted runs.
        sliced = sliced.repartition(*by, "slice").sortWithinPartitions(
            value, ascending=not descending
        )
    local_totals = sliced.selectExpr(
        "*",
        *window_sums_sql(slice_window, "CURRENT ROW", "local"),
        *window_sums_sql(slice_window, "UNBOUNDED FOLLOWING", "in_slice"),
    )
    return local_totals.join(offsets, [*by, "slice"], "left").selectExpr(
        *sliced.columns,
        *(f"{w}_local + coalesce({w}_before, 0) AS {w}_so_far" for w in weights),
        *(f"coalesce({w}_in_group, {w}_in_slice) AS {w}_total" for w in weights),
    )


def _sort_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    figures: Mapping[str, str],
    descending: bool,
) -> DataFrame:
    """Aggregate to one row per group and distinct value, sharing the sort ``accumulate`` needs.

    A ``groupBy`` would build hash tables in addition to that sort.
    """
    window = f"PARTITION BY {', '.join(by)} ORDER BY {value} {'DESC' if descending else 'ASC'}"
    peer_aggregates = {
        name: f"{sql} OVER ({window} RANGE CURRENT ROW)"
        for name, sql in figures.items()
    }
    is_first = f"{value} IS DISTINCT FROM lag({value}) OVER ({window})"
    windowed = rows.select(
        *by, value, *to_named_columns(**peer_aggregates, is_first=is_first)
    )
    return windowed.filter("is_first").drop("is_first")


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    weights: Mapping[str, str],
    descending: bool = False,
    carried: Mapping[str, str] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Return each weight, its running total and its group total per group and distinct value.

    ``weights`` and ``carried`` map column names to aggregate expressions; only ``weights`` are
    accumulated. Equal values are combined before the first shuffle, so hot values cause no skew,
    and ``rows`` is scanned once.

    Set ``small_groups`` for input from ``repartition_small_groups`` to sum it without another
    shuffle. Each aggregate must then be a single function call, such as ``sum(x)``.
    """
    agg_exprs = {**weights, **(carried or {})}
    if small_groups:
        aggregated = _sort_aggregate(rows, by, value, agg_exprs, descending)
    else:
        aggregated = materialize(
            rows.groupBy(*by, value).agg(*to_named_columns(**agg_exprs))
        )
    return accumulate(aggregated, by, value, list(weights), descending, small_groups)


def quantile(value: str, weight: str, part: int, parts: int) -> str:
    """Build a SQL aggregate for the exact ``part / parts`` quantile over ascending running totals.

    It uses linear interpolation and is null for a group with zero total weight. Positions use
    integer arithmetic, so a quantile that falls on a value returns exactly that value.
    """
    position = f"{part} * ({weight}_total - 1)"
    lower, upper = (
        f"min(if({weight} > 0 AND {weight}_so_far > ({position} + {rounding_offset}) div {parts}, "
        f"{value}, NULL))"
        for rounding_offset in (0, parts - 1)
    )
    return f"({lower} + ({upper} - {lower}) * (max({position}) % {parts} / {parts}))"
