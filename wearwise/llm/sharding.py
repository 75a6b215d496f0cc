"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Rows are assigned in ring order, each to the first virtual node clockwise from its position whose
shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). A row's assignment follows from
its rank on the ring and the row count of every arc, so rows need not be processed sequentially.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from wearwise.llm.arrays import lengths_to_offsets
from wearwise.llm.frames import unique_column_name, with_struct_fields
from wearwise.session import get_rows_per_task

# A ring position is 46 bits of the key's hash, followed by tie-breaker bits for duplicate keys.
_KEY_BITS, _TIE_BITS = 46, 16


@dataclass(frozen=True)
class Ring:
    """A hash ring: the sorted virtual node positions and the shard that owns each."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, n_shards: int, virtual_nodes: int) -> "Ring":
        names = (
            f"{shard}/{node}"
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(name.encode()) % 2**_KEY_BITS for name in names]
        )
        order = np.argsort(hashes, kind="stable")
        return cls(((hashes[order] + 1) << _TIE_BITS) - 1, order // virtual_nodes)

    def fill(self, arc_counts: Sequence[int], capacities: Sequence[int]) -> np.ndarray:
        """Assign runs of consecutive rows, returning each run's first rank, shard and first slot."""
        loads = [0] * len(capacities)
        assignments = []
        rank = 0
        node = 0
        for arc, n_remaining in enumerate(arc_counts):
            node = max(node, arc)
            while n_remaining:
                shard = self.owners[node % len(self.owners)]
                n_assigned = min(n_remaining, capacities[shard] - loads[shard])
                if n_assigned:
                    assignments.append((rank, shard, loads[shard]))
                    loads[shard] += n_assigned
                    rank = rank + n_assigned
                    n_remaining = n_remaining - n_assigned
                else:
                    node += 1
        return np.array(assignments, np.int64).reshape(-1, 3).T


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def ring_position(key: str, ties: Sequence[str] = ()) -> Column:
    key_hash = shiftrightunsigned(xxhash64(key), 64 - _KEY_BITS)
    return shiftleft(key_hash, _TIE_BITS) + pmod(
        xxhash64(key, *ties), lit(2**_TIE_BITS)
    )


def _range_bucket(boundaries: np.ndarray, position: Column) -> Column:
    @arrow_udf("long")
    def find_bucket(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, positions.to_numpy()))

    return find_bucket(position)


def _split_and_count_buckets(
    positions: DataFrame, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split range buckets until each fits in a task, and return the boundaries and row counts."""
    rows_per_task = get_rows_per_task(positions.sparkSession)
    while True:
        bucketed = positions.withColumn(
            "cell", _range_bucket(boundaries, col("position"))
        )
        aggregates = count("*"), F.min("position"), F.max("position")
        counts = np.zeros(len(boundaries) + 1, np.int64)
        new_boundaries = []
        for bucket, n_rows, low, high in (
            bucketed.groupBy("cell").agg(*aggregates).collect()
        ):
            counts[bucket] = n_rows
            if n_rows > rows_per_task:
                new_boundaries.extend(
                    range(
                        low, high, max(1, (high - low) * rows_per_task // (4 * n_rows))
                    )
                )
        if not new_boundaries:
            return boundaries, counts
        boundaries = np.union1d(boundaries, new_boundaries)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    ties: Sequence[str] = ("text",),
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, contiguous ``slot`` in that shard, and first-choice ``home_shard``.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. Without slack, the
    counts differ by at most one. More slack or virtual nodes keep more rows in their home shard, so
    fewer are reassigned when the data or the number of shards changes.

    Null keys are treated like any other key. Rows with the same key are ordered, and spread across
    tasks, by the tie-breaker columns ``ties``. Remaining ties get distinct slots in arbitrary order.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative."
        )
    ring = Ring.of(n_shards, virtual_nodes)
    position = ring_position(key, ties)
    boundaries, bucket_counts = _split_and_count_buckets(
        df.select(position.alias("position")), ring.points
    )
    arcs = np.append(np.searchsorted(ring.points, boundaries), len(ring.points))
    arc_counts = np.zeros(len(ring.points) + 1, np.int64)
    np.add.at(arc_counts, arcs, bucket_counts)
    capacities = compute_shard_capacities(int(bucket_counts.sum()), n_shards, slack)
    first_ranks, run_shards, first_slots = ring.fill(arc_counts.tolist(), capacities)
    bucket_offsets = lengths_to_offsets(bucket_counts)
    home_shards = ring.owners[arcs % len(ring.owners)]

    @arrow_udf("shard int, slot long, home_shard int")
    def compute_assignment(bucket: pa.Array, row_number: pa.Array) -> pa.Array:
        rank = bucket_offsets[bucket.to_numpy()] + row_number.to_numpy() - 1
        run = np.searchsorted(first_ranks, rank, "right") - 1
        shard = run_shards[run].astype(np.int32)
        home_shard = home_shards[bucket.to_numpy()].astype(np.int32)
        slot = first_slots[run] + rank - first_ranks[run]
        return pa.StructArray.from_arrays(
            [shard, slot, home_shard], ["shard", "slot", "home_shard"]
        )

    bucket_col = unique_column_name(df, "cell")
    row_number_col = unique_column_name(df, "number")
    bucket_window = Window.partitionBy(bucket_col).orderBy(position, key, *ties)
    ranked = df.withColumn(bucket_col, _range_bucket(boundaries, position))
    ranked = ranked.withColumn(row_number_col, F.row_number().over(bucket_window))
    return with_struct_fields(
        ranked, compute_assignment(bucket_col, row_number_col)
    ).drop(bucket_col, row_number_col)


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Files read by name yield slots in order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
