"""Spark job for level-wise tree training, based on PLANET (Panda et al., 2009).

At each level, tasks build histograms from their shard of a forest's rows, a shuffle sums them per
tree group (``Grove``), and each group selects its splits. A task reads its shard in chunks of
similar rows and emits only the aggregate. Between levels, only the trees are broadcast and
collected, a few kilobytes each. Their histograms stay on the executors for histogram subtraction
at the next level.

Large tables are partitioned by fold instead of by forest. Each row is then stored and read once,
and aggregated jointly for all forests that train on it.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wearwise.functions.sql import is_in, literal, to_named_columns
from wearwise.models import trees
from wearwise.models.trees import (
    BLOCK_ROWS,
    MAX_BINS,
    Block,
    BinEdges,
    Grid,
    Grove,
    Histogram,
)
from wearwise.readings import FEATURES, LABEL
from wearwise.session import materialize, get_rows_per_task, get_task_slots

# Maximum number of shard histograms merged by one task; larger merges run in multiple stages.
FAN_IN = 32

# Rows-per-task multiplier for sorting. The rows are narrow, so a task can handle more of them.
_SORT_FACTOR = 8
# Rows-per-task multiplier for building histograms. Limits the work lost when a task fails.
_COUNT_FACTOR = 64
# Minimum rows per core at which aggregating forests jointly outweighs the cost of each task
# emitting histograms for every forest.
_SHARING_ROWS = 300_000
# Maximum number of 8-byte histogram cells for the trees of one task.
_TALLY_CELLS = 2**25
_HISTOGRAM_SCHEMA = "grove int, shard int, counts binary"
# Sentinel shard ID for a tree group's parent-level histogram.
_PARENT_SHARD = -1
# Step of a low-discrepancy sequence, which spreads any number of points evenly over [0, 1).
_GOLDEN_RATIO_STEP = (math.sqrt(5) - 1) / 2


class _ForestGroup(NamedTuple):
    """Forests that share the rows of ``folds``, or of all other folds if ``takes_others``."""

    grid: Grid
    folds: Sequence[int]
    takes_others: bool
    row_count: int


class _Layout(NamedTuple):
    """Assignment of forest groups to contiguous task ranges, proportional to their row counts.

    Each task gets equal work from as few groups as possible, because every shard (one task's part
    of a group) produces its own histograms. ``ranges`` is the number of sort partitions.
    """

    ranges: int
    tasks: int
    bounds: Sequence[float]

    @classmethod
    def of(cls, row_counts: Sequence[int], slots: int, rows_per_task: int) -> "_Layout":
        def get_task_count(rows: int, factor: int) -> int:
            return slots * math.ceil(rows / (slots * factor * rows_per_task))

        sizes = [max(count, 1) for count in row_counts]
        num_tasks = get_task_count(sum(sizes), _COUNT_FACTOR)
        bounds = [num_tasks * end / sum(sizes) for end in accumulate(sizes, initial=0)]
        return cls(get_task_count(max(sizes), _SORT_FACTOR), num_tasks, bounds)

    @property
    def most_shards(self) -> int:
        return max(
            math.ceil(end) - math.floor(start) for start, end in pairwise(self.bounds)
        )

    def place(self, team: int, partition_id: int, chunk_id: int) -> tuple[int, int]:
        """Return a chunk's task and shard. Adjacent chunks have similar cost, so spread them."""
        start, end = self.bounds[team : team + 2]
        fraction = (
            (partition_id + 0.5) / self.ranges + chunk_id * _GOLDEN_RATIO_STEP
        ) % 1
        task = math.floor(start + fraction * (end - start))
        return task, task - math.floor(start)


def _serialize_tree_group(grove: Grove) -> bytes:
    return pickle.dumps(tuple(grove._replace(parents=None)))


def _deserialize_tree_group(frozen: bytes) -> Grove:
    return Grove(*pickle.loads(frozen))


def _plan_forest_groups(
    rows: DataFrame, edges: Mapping[int, BinEdges], row_counts: Sequence[int]
) -> list[_ForestGroup]:
    """Create one group per forest or, for large tables, group the forests trained on each fold."""
    folds = list(edges)
    edges_by_forest = dict(enumerate(edges.values()))
    if len(folds) == 1 or max(row_counts) < _SHARING_ROWS * get_task_slots(
        rows.sparkSession
    ):
        return [
            _ForestGroup(
                Grid.of({forest: bin_edges}), [folds[forest]], True, row_counts[forest]
            )
            for forest, bin_edges in edges_by_forest.items()
        ]
    grouping_cols = to_named_columns(part=f"if({is_in('fold', folds)}, fold, NULL)")
    forest_groups = []
    for fold, row_count in sorted(
        rows.groupBy(*grouping_cols).count().collect(), key=str
    ):
        grid = Grid.of(
            {
                forest: bin_edges
                for forest, bin_edges in edges_by_forest.items()
                if folds[forest] != fold
            }
        )
        forest_groups.append(
            _ForestGroup(
                grid, folds if fold is None else [fold], fold is None, row_count
            )
        )
    return forest_groups


def _count_groups_per_forest(teams: Sequence[_ForestGroup]) -> int:
    return len(teams) if any(not group.takes_others for group in teams) else 1


def _pack_rows(
    teams: Sequence[_ForestGroup], layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each group's rows into roughly batch-sized chunks, which Spark stores and reads faster."""
    groups_per_forest = _count_groups_per_forest(teams)
    for chunk_id, chunk_batches in enumerate(batched(batches, groups_per_forest)):
        folds, *columns = (
            np.concatenate([batch[name].to_numpy() for batch in chunk_batches])
            for name in ("fold", *FEATURES, LABEL, "ticket")
        )
        for group_id, group in enumerate(teams):
            row_indices = np.flatnonzero(
                np.isin(folds, group.folds, invert=group.takes_others)
            )
            *features, labels, tickets = (column[row_indices] for column in columns)
            encoded = np.column_stack(
                [trees.encode(features, group.grid.edges, labels), tickets]
            )
            task, shard = layout.place(
                group_id, TaskContext.get().partitionId(), chunk_id
            )
            shard = shard * groups_per_forest + group_id % groups_per_forest
            keys = {"task": np.int32([task]), "shard": [shard], "team": [group_id]}
            yield pa.record_batch(
                {**keys, "words": [encoded.shape[1]], "pairs": [encoded.tobytes()]}
            )


def _sort_by_z_order(
    rows: DataFrame, edges: BinEdges, ranges: int | None = None
) -> DataFrame:
    """Sort rows in Z-order (interleaved feature bits) to cluster similar rows.

    This only affects how fast histograms are built. ``ticket`` is the tie-breaker, so identical
    readings can span several range partitions and a retried task produces the same bytes.
    """
    morton_codes = [
        sum((n >> bit & 1) << bit * len(FEATURES) for bit in range(4))
        for n in range(16)
    ]
    bucketed_df = rows
    terms = ["shiftrightunsigned(ticket, 25)"]
    for shift, (name, feature_edges) in enumerate(zip(FEATURES, edges), 64 - 25):
        starts = [
            math.nextafter(edge, math.inf)
            for edge in feature_edges
            if math.isfinite(edge)
        ] or [0.0]
        thresholds = [starts[step * len(starts) // 16] for step in range(1, 16)]
        splits = sorted({-math.inf, *thresholds, math.inf})
        bucketizer = Bucketizer(
            splits=splits, inputCol=name, outputCol=f"{name}_at", handleInvalid="keep"
        )
        bits = [
            morton_codes[rank] << shift
            for rank in np.searchsorted(thresholds, splits, "right")
        ]
        bucketed_df = bucketizer.transform(bucketed_df)
        terms.append(f"{literal(bits)}[int({name}_at)]")
    keyed_df = bucketed_df.select(*rows.columns, expr(" | ".join(terms)).alias("place"))
    partitioned_df = keyed_df.repartitionByRange(
        ranges or get_task_slots(rows.sparkSession), "place"
    )
    return partitioned_df.sortWithinPartitions("place", "ticket").drop("place")


def _partition_rows(
    rows: DataFrame, teams: Sequence[_ForestGroup], layout: _Layout
) -> DataFrame:
    """Materialize one partition per task in the layout, with chunks sorted by forest group."""
    chunks_df = _sort_by_z_order(rows, teams[0].grid.edges, layout.ranges).mapInArrow(
        partial(_pack_rows, teams, layout),
        "task int, shard bigint, team bigint, words bigint, pairs binary",
    )
    return materialize(
        chunks_df.repartitionById(layout.tasks, "task").sortWithinPartitions("team")
    )


def _iter_blocks(pairs: np.ndarray, width: int) -> Iterator[Block]:
    """Build blocks lazily, since each uses over ten times the memory of its encoded rows."""
    slices = (
        np.array_split(pairs, math.ceil(len(pairs) / BLOCK_ROWS)) if len(pairs) else []
    )
    return (Block(encoded[:, :-1], encoded[:, -1].copy(), width) for encoded in slices)


def _pack_counts(histogram: Histogram) -> bytes:
    """Serialize a histogram as a bitmask of populated cells, uint8 counts and overflow counts."""
    is_populated = np.zeros(histogram.cells.max(initial=0) + 1, bool)
    is_populated[histogram.cells] = True
    clipped = np.minimum(histogram.counts, 255).astype(np.uint8)
    overflow = histogram.counts.take(np.flatnonzero(clipped == 255))
    downcast_overflow = overflow.astype(np.min_scalar_type(overflow.max(initial=0)))
    return pickle.dumps([np.packbits(is_populated), clipped, downcast_overflow])


def _unpack_counts(packed: bytes | pa.Buffer) -> Histogram:
    mask, clipped, overflow = pickle.loads(packed)
    counts = clipped.astype(np.int64)
    counts.put(np.flatnonzero(clipped == 255), overflow)
    return Histogram(np.flatnonzero(np.unpackbits(mask).view(bool)), counts)


def _total(counted: pa.Table) -> Histogram:
    """Deserialize and sum the given shard histograms of one tree group."""
    return Histogram.total(
        [_unpack_counts(packed.as_buffer()) for packed in counted["counts"]]
    )


def _build_forest_histograms(
    groves: Mapping[int, Grove], chunks: Iterable[np.ndarray], grid: Grid | None = None
) -> dict[int, bytes]:
    """Build each tree group's packed histogram over all chunks. Multiple forests require a grid."""
    width = grid.width if grid else MAX_BINS
    blocks = (block for chunk in chunks for block in _iter_blocks(chunk, width))
    histograms = trees.histograms(list(groves.values()), blocks, grid)
    return dict(zip(groves, map(_pack_counts, histograms), strict=True))


def _build_shard_histograms(
    groves: Broadcast,
    band: Sequence[int],
    grids: Sequence[Grid],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tree_groups = {
        group_id: _deserialize_tree_group(groves.value[group_id]) for group_id in band
    }
    records = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for forest_group_id, shard_records in groupby(records, itemgetter("team")):
        grid, first = grids[forest_group_id], next(shard_records)
        matching_groups = {
            group_id: group
            for group_id, group in tree_groups.items()
            if group.forest in grid.own_bins
        }
        chunks = (
            np.frombuffer(record["pairs"], np.int64).reshape(-1, record["words"])
            for record in chain([first], shard_records)
        )
        for group_id, counts in _build_forest_histograms(
            matching_groups, chunks, grid
        ).items():
            keys = {"grove": np.int32([group_id]), "shard": np.int32([first["shard"]])}
            yield pa.record_batch({**keys, "counts": [counts]})


def _batch_tree_groups(
    groves: Sequence[Grove], grids: Sequence[Grid], num_tasks: int
) -> list[list[int]]:
    """Batch tree groups to fit the cell limit. A batch takes the same trees from each forest.

    All forests have the same number of groups. Nodes of ``n`` forests form at most ``2n - 1`` regions.
    """
    group_ids = np.arange(len(groves)).reshape(groves[-1].forest + 1, -1)
    feature_counts = np.stack(
        [group.needed_features().sum(axis=(0, 1)) for group in groves]
    )
    max_cells = max(
        (feature_counts @ grid.sizes).max() * (2 * len(grid.own_bins) - 1)
        for grid in grids
    )
    min_batches = math.ceil(
        group_ids.shape[1] / max(_TALLY_CELLS // max(max_cells, 1), 1)
    )
    num_batches = next(
        (n for n in range(min_batches, 2 * min_batches) if num_tasks % n == 0),
        min_batches,
    )
    return [
        batch.ravel().tolist()
        for batch in np.array_split(group_ids, num_batches, axis=1)
        if batch.size
    ]


def _count(
    partitioned_df: DataFrame, groves: Broadcast, grids: Sequence[Grid], num_tasks: int
) -> DataFrame:
    """Build one level's histograms, dividing tasks among batches so each has fewer shards."""
    group_batches = _batch_tree_groups(
        list(map(_deserialize_tree_group, groves.value)), grids, num_tasks
    )
    shards_df = partitioned_df.coalesce(
        num_tasks // math.gcd(num_tasks, len(group_batches))
    )
    mappers = (
        partial(_build_shard_histograms, groves, batch, grids)
        for batch in group_batches
    )
    return reduce(
        DataFrame.union,
        (shards_df.mapInArrow(mapper, _HISTOGRAM_SCHEMA) for mapper in mappers),
    )


def _merge_shard_histograms(counted: pa.Table) -> pa.Table:
    keys = counted.slice(0, 1).select(["grove", "shard"])
    return keys.append_column("counts", pa.array([_pack_counts(_total(counted))]))


def _split_groves(counted: DataFrame, groves: Broadcast) -> DataFrame:
    """Grow each tree group in ``counted`` by one level, keeping the split level's ``counts``."""

    def split_tree_group(histograms: pa.Table) -> pa.Table:
        is_parent = histograms["shard"].to_numpy() == _PARENT_SHARD
        group = _deserialize_tree_group(groves.value[histograms["grove"][0].as_py()])
        group = group._replace(parents=_total(histograms.filter(is_parent)))
        updated = group.split(_total(histograms.filter(~is_parent)))
        result = {
            "counts": [_pack_counts(updated.parents)],
            "grown": [_serialize_tree_group(updated)],
        }
        return pa.table(
            {
                "grove": histograms["grove"][:1],
                "shard": np.int32([_PARENT_SHARD]),
                **result,
            }
        )

    num_tasks = min(get_task_slots(counted.sparkSession), len(groves.value))
    grouped = counted.repartitionById(num_tasks, "grove").groupBy("grove")
    return materialize(
        grouped.applyInArrow(split_tree_group, f"{_HISTOGRAM_SCHEMA}, grown binary")
    )


def grow_trees(
    rows: DataFrame,
    edges: Mapping[int, BinEdges],
    row_counts: Sequence[int],
    initial_groups: Sequence[Grove],
    depth: int,
    fan_in: int,
) -> list[Grove]:
    """Grow tree groups with one pass over the data per level.

    ``rows`` must contain ``fold``, ``ticket``, the numeric features and the label.
    ``edges`` maps each forest's held-out fold to its bin edges, in forest order.
    ``row_counts`` gives each forest's training row count, which is used to allocate tasks.
    """
    spark, serialized_groups = rows.sparkSession, list(
        map(_serialize_tree_group, initial_groups)
    )
    forest_groups = _plan_forest_groups(rows, edges, row_counts)
    layout = _Layout.of(
        [group.row_count for group in forest_groups],
        get_task_slots(spark),
        get_rows_per_task(spark),
    )
    partitioned_df = _partition_rows(rows, forest_groups, layout)
    parents_df = None
    for _ in range(depth):
        broadcast_groups = spark.sparkContext.broadcast(serialized_groups)
        histograms_df = _count(
            partitioned_df,
            broadcast_groups,
            [group.grid for group in forest_groups],
            layout.tasks,
        )
        num_shards = layout.most_shards * _count_groups_per_forest(forest_groups)
        while num_shards > fan_in:
            num_shards = math.ceil(num_shards / fan_in)
            rekeyed_df = histograms_df.withColumn(
                "shard", expr(f"int(shard div {fan_in})")
            )
            histograms_df = rekeyed_df.groupBy("grove", "shard").applyInArrow(
                _merge_shard_histograms, _HISTOGRAM_SCHEMA
            )
        level_df = _split_groves(
            histograms_df if parents_df is None else histograms_df.union(parents_df),
            broadcast_groups,
        )
        parents_df, updated_groups = level_df.drop("grown"), dict(
            level_df.select("grove", "grown").collect()
        )
        # Tree groups with no rows are left unchanged.
        serialized_groups = [
            updated_groups.get(group_id, group)
            for group_id, group in enumerate(serialized_groups)
        ]
        broadcast_groups.unpersist()
    return list(map(_deserialize_tree_group, serialized_groups))
