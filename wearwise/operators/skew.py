"""Join rows to per-key aggregates while keeping partitions balanced under key skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from wearwise.functions.sql import to_named_columns, total
from wearwise.protocol import SEED
from wearwise.session import (
    get_broadcast_threshold,
    materialize,
    get_rows_per_task,
    get_task_slots,
)

_SALTS = 64
_PROBES_PER_LANE = 16


def _salt_expr(row_key: str) -> str:
    return f"int(pmod(xxhash64({row_key}), {_SALTS}))"


def salt_bitmask(row_key: str = "row_id") -> str:
    """Build a SQL aggregate that encodes the salts used by a group's rows as a bitmask."""
    return f"bit_or(shiftleft(1L, {_salt_expr(row_key)}))"


def join_salted(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_key: str = "row_id",
) -> DataFrame:
    """Join ``rows`` to ``groups``, salting the join key to spread hot keys across tasks.

    ``groups`` has one row per key and a ``salts`` column from ``salt_bitmask(row_key)``. A group is
    replicated only for the salts its rows use, so replicas never outnumber the rows. Each side gets
    its own shuffle, which also lets adaptive query execution split a salt that is still skewed.
    """
    single_salt = "array(length(bin(salts)) - 1)"
    all_salts = f"sequence(0, {_SALTS - 1})"
    candidate_salts = f"if(bit_count(salts) = 1, {single_salt}, {all_salts})"
    replicated_df = groups.selectExpr("*", f"explode({candidate_salts}) AS salt")
    replicated_df = replicated_df.filter("bit_get(salts, salt) = 1").drop("salts")
    salted_df = rows.selectExpr("*", f"{_salt_expr(row_key)} AS salt")
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def _byte_size_expr(value: str, kind: DataType) -> str:
    """Build SQL for the size in bytes of a value within a row."""
    if isinstance(kind, StructType):
        return " + ".join(
            ["16L", *(_byte_size_expr(f"{value}.{f.name}", f.dataType) for f in kind)]
        )
    if isinstance(kind, ArrayType):
        element_size = _byte_size_expr("element", kind.elementType)
        return f"coalesce(aggregate({value}, 24L, (bytes, element) -> bytes + {element_size}), 8)"
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _byte_size_expr(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({value}), 0) + 16"
    if isinstance(kind, NumericType | BooleanType | TimestampType | NullType):
        return "8"
    raise TypeError(f"The size of a {kind.simpleString()} cannot be measured.")


def measure_size_bytes(materialized_df: DataFrame) -> int:
    """Measure a DataFrame's in-memory size in bytes with a scan rather than a planner estimate."""
    size_expr = total(_byte_size_expr("entry", materialized_df.schema))
    return (
        materialized_df.selectExpr("struct(*) AS entry")
        .selectExpr(size_expr)
        .first()[0]
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the measured size is within the threshold."""
    materialized_df = materialize(rows)
    can_broadcast = measure_size_bytes(materialized_df) <= get_broadcast_threshold(
        rows.sparkSession
    )
    return broadcast(materialized_df) if can_broadcast else materialized_df


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table in the format ``join_salted`` expects, with its measured size."""

    groups: DataFrame
    size_bytes: int
    row_key: str = "row_id"

    @classmethod
    def of(cls, groups: DataFrame, row_key: str = "row_id") -> "Lookup":
        materialized_df = materialize(groups)
        return cls(materialized_df, measure_size_bytes(materialized_df), row_key)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        same_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Use a broadcast join to avoid a shuffle if the lookup is small, otherwise a salted join.

        A key too skewed for salting alone is also split into buckets, their number estimated from a
        sample. If ``rows`` is expensive to compute, pass ``same_keys`` to sample that table instead.
        """
        if self.size_bytes <= get_broadcast_threshold(rows.sparkSession):
            return rows.join(broadcast(self.groups.drop("salts")), list(keys), how)
        if self.groups.filter(f"bit_count(salts) = {_SALTS}").isEmpty():
            return join_salted(rows, self.groups, keys, how, self.row_key)
        sample_fraction = (
            _PROBES_PER_LANE / _SALTS / get_rows_per_task(rows.sparkSession)
        )
        sampled_keys = (
            (rows if same_keys is None else same_keys)
            .select(*keys)
            .sample(sample_fraction, SEED)
        )
        agg_cols = to_named_columns(salt_lanes=f"ceil(count(*) / {_PROBES_PER_LANE})")
        hot_keys = broadcast_if_small(
            sampled_keys.groupBy(*keys).agg(*agg_cols).filter("salt_lanes > 1")
        )

        def with_salt_bucket(df: DataFrame, bucket_expr: str) -> DataFrame:
            joined_df = df.join(hot_keys, list(keys), "left").fillna({"salt_lanes": 1})
            return joined_df.selectExpr(
                "* EXCEPT (salt_lanes)", f"{bucket_expr} AS salt_lane"
            )

        rows = with_salt_bucket(rows, f"pmod(hash({self.row_key}), salt_lanes)")
        groups = with_salt_bucket(self.groups, "explode(sequence(0L, salt_lanes - 1))")
        return join_salted(rows, groups, [*keys, "salt_lane"], how, self.row_key).drop(
            "salt_lane"
        )


def split_by_group_size(
    rows: DataFrame, group_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and larger groups (``None`` if there are none)."""
    group_sizes = rows.groupBy(group_col).agg(
        *to_named_columns(size="count(*)", salts=salt_bitmask())
    )
    large_groups = Lookup.of(
        group_sizes.filter(f"size > {get_rows_per_task(rows.sparkSession)}")
    )
    if large_groups.size_bytes == 0:
        return rows, None
    return large_groups.join(rows, [group_col], "left_anti"), large_groups.join(
        rows, [group_col], "left_semi"
    )


def repartition_small_groups(
    rows: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the groups that fit in one task, repartitioned by ``keys``, and the rest or ``None``.

    Each partition gets about half the target rows per task. The lookup holds only the large groups,
    so it has at most (total rows / rows per task) entries.
    """
    spark = rows.sparkSession
    rows_per_task = get_rows_per_task(rows.sparkSession)
    keyed_df = rows.selectExpr("*", f"xxhash64({', '.join(group_cols)}) AS group_key")
    group_sizes = materialize(
        keyed_df.groupBy("group_key").agg(*to_named_columns(size="count(*)"))
    )
    is_large = f"size > {rows_per_task}"
    agg_exprs = total(f"if({is_large}, 0, size)"), f"any({is_large})"
    small_row_count, has_large_groups = group_sizes.selectExpr(*agg_exprs).first()
    num_partitions = max(get_task_slots(spark), 2 * small_row_count // rows_per_task)
    if not has_large_groups:
        return rows.repartition(num_partitions, *keys), None
    large_groups = broadcast_if_small(group_sizes.filter(is_large))
    return (
        keyed_df.join(large_groups, "group_key", "left_anti")
        .drop("group_key")
        .repartition(num_partitions, *keys),
        keyed_df.join(large_groups, "group_key", "left_semi").drop("group_key"),
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return a lookup of duplicate keys, each with its ``first_row_id``."""
    agg_cols = to_named_columns(
        first_row_id="min(row_id)", copies="count(*)", salts=salt_bitmask()
    )
    return Lookup.of(
        rows.groupBy(*keys).agg(*agg_cols).filter("copies > 1").drop("copies")
    )


def with_duplicate_flag(
    rows: DataFrame, repeated: Lookup, keys: Sequence[str], name: str
) -> DataFrame:
    """Flag every row after the first for each key returned by ``find_duplicate_keys``."""
    flag_expr = f"coalesce(row_id > first_row_id, false) AS {name}"
    return repeated.join(rows, keys, "left").selectExpr(*rows.columns, flag_expr)
