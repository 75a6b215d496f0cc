"""NumPy kernels that the tasks of a random forest job run on their rows.

Each reading is encoded as a 64-bit code with one byte per feature bin and one for the label.
Forests that are trained together share a common bin grid, which may need two bytes per value.

Trees are stored in level order. On a level of ``n`` nodes, node ``i`` has the children ``i`` and
``n + i``. Its split test is ``feature * MAX_BINS + cut``, where ``cut`` is the last bin sent left.

Only the smaller of two siblings is counted; the other is derived by histogram subtraction.
Most splits are unbalanced, so most rows are not counted at all below the root.

Nodes that hold a large share of a block take a dense path: each row has a count for every such
node, and the rows of a bin are summed as vectors. Other nodes take a sparse, row-by-row path. Both
paths give the same counts, and the dense one handles most rows if a block's rows are similar.

No index ever wraps around; ``take(..., mode="wrap")`` is used because it is the fastest gather.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wearwise.models.boxes import Pieces, extents
from wearwise.readings import FEATURES

MAX_BINS = 256
# Sentinel test for a node that is not split: all of its rows go left.
NO_SPLIT = MAX_BINS - 1
# Rows per block, small enough for a block to stay in the CPU cache.
BLOCK_ROWS = 10 * 2**10
_WORD_BATCH_SIZE = 2**11
_NODE_BATCH_SIZE = 2**7
_MASK_BATCH_SIZE = 2**8
_BOOTSTRAP_BATCH_SIZE = 2**15
_TRAVERSAL_BATCH_SIZE = 2**15
_CELL_BATCH_SIZE = 2**17
# The dense path is faster than the sparse one for nodes above this share of a block's rows.
_LARGE_SHARE = 1 / 4

_CELLS_PER_NODE = len(FEATURES) * MAX_BINS
_LABEL_INDEX = len(FEATURES)

# Lookup table from 16 random bits to a row's bootstrap weight, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_POISSON_WEIGHTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.int8)
_MAX_BOOTSTRAP_WEIGHT = int(_POISSON_WEIGHTS.max())
_ZERO_WEIGHT_CUTOFF = np.count_nonzero(_POISSON_WEIGHTS == 0)
# A uint16 packs a row's weight (low bits) and in-bag flag; up to _RUN_ROWS can be summed safely.
_SHORT_BITS = 9
_SHORT_PACKED_COUNTS = (
    _POISSON_WEIGHTS + (_POISSON_WEIGHTS > 0) * 2**_SHORT_BITS
).astype(np.uint16)
_RUN_ROWS = (2**_SHORT_BITS - 1) // _MAX_BOOTSTRAP_WEIGHT

# A cell counts weighted non-failures, weighted failures and distinct in-bag rows. During
# accumulation, the three are packed into one integer, which is flushed before a field can overflow.
_FIELD_BITS = 21
_HALF_FIELD_RANGE = 2 ** (_FIELD_BITS - 1)
_OVERFLOW_GUARD_MASK = sum(
    _HALF_FIELD_RANGE << _FIELD_BITS * field for field in range(3)
)
_PACKED_COUNTS = np.array(
    [
        (weight << _FIELD_BITS * label) + (min(weight, 1) << 2 * _FIELD_BITS)
        for label in (0, 1)
        for weight in range(16)
    ]
)

BinEdges = Sequence[Sequence[float]]


class TreeSettings(NamedTuple):
    depth: int = 8
    min_leaf_rows: int = 5
    features_per_split: int = math.isqrt(len(FEATURES))
    bins: int = MAX_BINS


def generate_bootstrap_keys(seed: int, tree_count: int) -> np.ndarray:
    """Generate a random odd hash multiplier for each tree."""
    return (
        np.random.default_rng(seed).integers(2**64, size=tree_count, dtype=np.uint64)
        | 1
    )


def _lots(tickets: np.ndarray, keys: np.ndarray | np.uint64) -> np.ndarray:
    hashes = tickets.view(np.uint64) * keys
    hashes >>= 48
    return hashes.view(np.int64)


def compute_bootstrap_weights(tickets: np.ndarray, key: np.uint64) -> np.ndarray:
    """Return each row's bootstrap weight, which depends only on its ticket and the tree's key."""
    return _POISSON_WEIGHTS.take(_lots(tickets, key), mode="wrap")


def encode(
    features: Sequence[np.ndarray], edges: BinEdges, labels: np.ndarray | int = 0
) -> np.ndarray:
    """Bin readings and pack them into codes. Each edge is the inclusive upper bound of a bin."""
    is_wide = max(map(len, edges)) >= MAX_BINS
    lanes = np.zeros((len(features[0]), 8), "<u2" if is_wide else "u1")
    for lane, (values, feature_edges) in enumerate(zip(features, edges, strict=True)):
        lanes[:, lane] = np.searchsorted(feature_edges, values)
    lanes[:, _LABEL_INDEX] = labels
    return lanes.view("<i8") if is_wide else lanes.view("<i8").ravel()


def _unpack_codes(codes: np.ndarray) -> np.ndarray:
    """Unpack codes into one bin column per feature, followed by a label column."""
    words = math.prod(codes.shape[1:])
    return np.ascontiguousarray(codes, "<i8").view(f"<u{words}").reshape(-1, 8)


class Grid(NamedTuple):
    """Shared bins formed by the union of several forests' edges, at most ``width`` per feature.

    ``own_bins`` maps each forest, feature and shared bin to the forest's bin that contains it.
    """

    edges: BinEdges
    width: int
    own_bins: Mapping[int, np.ndarray]

    @classmethod
    def of(cls, forests: Mapping[int, BinEdges]) -> "Grid":
        edges = [
            np.unique(np.concatenate(edge_lists))
            for edge_lists in zip(*forests.values())
        ]
        width = max(MAX_BINS, 1 + max(map(len, edges)))

        def map_bins(local: Sequence[float], union: np.ndarray) -> np.ndarray:
            return np.uint8(
                [*np.searchsorted(local, union), *[len(local)] * (width - len(union))]
            )

        bins = {
            key: np.stack(list(map(map_bins, local, edges)))
            for key, local in forests.items()
        }
        return cls(edges, width, bins)

    @property
    def sizes(self) -> list[int]:
        return [len(feature_edges) + 1 for feature_edges in self.edges]


def _build_split_masks(bins: np.ndarray, cuts: int) -> np.ndarray:
    """Build a bitmask of the rows above each of the first ``cuts`` bins, from the lowest bit up."""
    widths = [2**bit for bit in range(cuts.bit_length())]
    masks = np.zeros((1 + sum(widths), len(bins) // 64), np.uint64)
    for width in widths:
        has_bit = np.packbits(bins & width > 0).view(np.uint64)
        np.bitwise_and(masks[:width], has_bit, out=masks[width : 2 * width])
        masks[:width] |= has_bit
    return masks[:cuts]


class _Runs(NamedTuple):
    """A block's rows grouped per feature into runs of equal bin and label, longest run first.

    ``steps[i]`` holds the row at offset ``i`` of every run that is long enough to have one.
    """

    features: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    steps: list[np.ndarray]

    @classmethod
    def of(cls, lanes: np.ndarray, width: int, row_indices: np.ndarray) -> "_Runs":
        key_count = 2 * len(FEATURES) * width
        sort_keys = np.arange(0, key_count, 2 * width, np.min_scalar_type(key_count))[
            :, None
        ]
        sort_keys = sort_keys + lanes[:, _LABEL_INDEX].astype(sort_keys.dtype) * width
        sort_keys += lanes.T[:_LABEL_INDEX]
        order = row_indices.take(sort_keys.argsort(kind="stable").ravel(), mode="wrap")
        totals = np.bincount(sort_keys.ravel())
        run_counts = -(-totals // _RUN_ROWS)
        groups = np.repeat(np.arange(len(totals)), run_counts)
        offsets = _RUN_ROWS * (
            np.arange(len(groups)) - (run_counts.cumsum() - run_counts)[groups]
        )
        sizes = np.minimum(totals[groups] - offsets, _RUN_ROWS)
        starts = (totals.cumsum() - totals)[groups] + offsets
        groups, sizes, starts = _at(
            np.argsort(-sizes, kind="stable"), groups, sizes, starts
        )
        runs_per_step = np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()
        steps = [
            order[step:].take(starts[:count])
            for step, count in enumerate(runs_per_step)
        ]
        return cls(groups // (2 * width), groups // width % 2, groups % width, steps)


class Block:
    """A batch of rows with precomputed left and right bitmasks for every cut of ``width`` bins."""

    def __init__(
        self,
        codes: np.ndarray,
        tickets: np.ndarray | None = None,
        width: int = MAX_BINS,
    ) -> None:
        self.lanes = _unpack_codes(codes)
        self.tickets = tickets
        self._width = width
        self._words = math.ceil(len(codes) / 64)
        bins = np.resize(self.lanes, (64 * self._words, 8)).T[:_LABEL_INDEX].copy()
        min_bins = bins.min(axis=1, keepdims=True, initial=width - 1)
        bins -= min_bins
        spans = bins.max(axis=1, keepdims=True, initial=0).astype(int)
        self._box = np.vstack(
            [min_bins + spans + 1, width - min_bins.astype(int)]
        ).astype(np.int16)
        self._everyone = np.packbits(np.arange(64 * self._words) < len(codes)).view(
            np.uint64
        )
        count = 1 + spans.sum()
        self._masks = np.empty((2 * count, self._words), np.uint64)
        split_masks = map(_build_split_masks, bins, spans.ravel().tolist())
        right_masks = np.concatenate(
            [[self._everyone & 0], *split_masks], out=self._masks[:count]
        )
        np.bitwise_xor(right_masks[::-1], self._everyone, out=self._masks[count:])
        # Cuts that do not split the block share two masks: the first (empty) and the last (full).
        cuts = np.arange(-1, width) - min_bins
        mask_ids = np.where(cuts < 0, len(self._masks) - 1, 0)
        mask_ids[(cuts >= 0) & (cuts < spans)] = np.arange(1, count)
        self._mask_of_test = mask_ids[:, 1:].ravel()
        self._mask_of_side = np.int32(
            np.vstack([len(self._masks) - 1 - mask_ids, mask_ids[:, ::-1]])
        )

    def __len__(self) -> int:
        return len(self.lanes)

    def _nodes(self, tests: np.ndarray) -> np.ndarray:
        tree_count, split_count = tests.shape
        widths = [2**depth for depth in range(split_count.bit_length())]
        masks = self._masks.view(np.uint8)
        mask_ids = self._mask_of_test.take(tests.T, mode="wrap")
        node_masks = np.empty((split_count + 1, tree_count, masks.shape[1]), np.uint8)
        node_masks[0] = 0xFF
        path_bits = np.empty_like(node_masks[: len(widths)])
        for width, goes_right in zip(widths, path_bits):
            left = node_masks[:width]
            right = node_masks[width : 2 * width]
            masks.take(
                mask_ids[width - 1 : 2 * width - 1], axis=0, out=right, mode="wrap"
            )
            right &= left
            left ^= right
            np.bitwise_or.reduce(right, out=goes_right)
        bit_values = np.array(widths, np.min_scalar_type(split_count))[:, None, None]
        return np.bitwise_or.reduce(
            np.unpackbits(path_bits, axis=2, count=len(self)) * bit_values
        )

    def nodes(self, tests: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the node that every row reaches after applying its ``tests``.

        Each node's rows are held as a bitmask, which its test splits in two. A row's path, with one
        bit per level that is set when it goes right, is the index of its node.
        """
        batch_size = 1 + _TRAVERSAL_BATCH_SIZE // max(len(self), 1)
        for start in range(0, len(tests), batch_size):
            yield from self._nodes(tests[start : start + batch_size])

    def _parting_masks(self, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mask indices of each box's bounds and how many leading ones exclude rows."""
        offsets = np.arange(0, self._mask_of_side.size, self._width + 1)
        mask_ids = self._mask_of_side.take(
            np.add(boxes.T, offsets, order="C"), mode="wrap"
        )
        mask_ids.sort(axis=1)
        mask_ids = mask_ids.T.astype(np.intp, order="C")
        return mask_ids, (mask_ids < len(self._masks) - 1).sum(axis=0, dtype=np.uint8)

    def _in_all(self, mask_ids: np.ndarray) -> np.ndarray:
        row_masks = self._masks.take(mask_ids[0], axis=0, mode="wrap")
        for bound_ids in mask_ids[1:]:
            row_masks &= self._masks.take(bound_ids, axis=0, mode="wrap")
        return row_masks

    def members(self, pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pieces that may have rows here, with their row masks, batched by bound count."""
        clipped = np.minimum(pieces.boxes, self._box)
        outside = clipped > pieces.holes
        candidates = np.flatnonzero(
            extents(clipped, self._width).all(axis=0) & outside.any(axis=0)
        )
        clipped, holes, outside = _at(candidates, clipped, pieces.holes, outside)
        box_bounds, box_counts = self._parting_masks(clipped)
        hole_bounds, hole_counts = self._parting_masks(
            np.where(outside, holes, self._width)
        )
        hole_counts *= hole_bounds[0] > 0
        order = np.lexsort([box_counts, hole_counts])
        for batch in (
            order[chunk] for chunk in _split_evenly(len(order), _MASK_BATCH_SIZE)
        ):
            masks = self._in_all(
                box_bounds[: box_counts[batch].max(initial=1)].take(batch, axis=1)
            )
            if count := hole_counts[batch].max():
                masks &= ~self._in_all(hole_bounds[:count].take(batch, axis=1))
            masks[:, -1:] &= self._everyone[-1:]
            yield candidates[batch], masks

    @cached_property
    def _tickets_by_bit(self) -> np.ndarray:
        """Tickets in bit-plane order: the first bit of each mask byte, then the second, etc."""
        return np.resize(self.tickets, (8 * self._words, 8)).T.reshape(-1, 1)

    @cached_property
    def runs(self) -> _Runs:
        row_indices = np.arange(64 * self._words).reshape(8, -1).T.ravel()
        return _Runs.of(self.lanes, self._width, row_indices)

    def run_tallies(self, keys: np.ndarray, row_masks: np.ndarray) -> np.ndarray:
        """Return packed counts of the masked rows by node and run, bootstrapped with ``keys``."""
        shifts = np.arange(8, dtype=np.uint16)[::-1, None, None]
        counts = row_masks.view(np.uint8).T.astype(np.uint16, order="C") >> shifts
        counts = counts.reshape(-1, len(keys))
        for batch in _split_evenly(len(counts), _BOOTSTRAP_BATCH_SIZE // len(keys)):
            hashes = _lots(self._tickets_by_bit[batch], keys)
            counts[batch] &= 1
            counts[batch] *= _SHORT_PACKED_COUNTS.take(hashes, mode="wrap")
        sums = np.zeros((len(self.runs.bins), len(keys)), np.uint16)
        for rows in self.runs.steps:
            sums[: len(rows)] += counts.take(rows, axis=0, mode="wrap")
        packed = sums.T.astype(np.int64, order="C")
        weights = packed & 2**_SHORT_BITS - 1
        weights <<= _FIELD_BITS * self.runs.labels
        packed >>= _SHORT_BITS
        packed <<= 2 * _FIELD_BITS
        packed += weights
        return packed


def _split_evenly(count: int, max_size: int) -> Iterator[slice]:
    """Split ``count`` items into roughly equal slices of at most ``max_size`` items."""
    parts = math.ceil(count / max_size)
    return (
        slice(count * part // parts, count * (part + 1) // parts)
        for part in range(parts)
    )


def _at(indices: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    return [column.take(indices, axis=-1, mode="wrap") for column in columns]


def _concat_ranges(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[end - size, end)``."""
    return np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())


class Histogram(NamedTuple):
    """A sparse histogram for nodes of one level, sorted by node, tree, feature and bin.

    ``counts`` has three rows: bootstrap-weighted non-failures and failures, and distinct in-bag rows.
    """

    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def total(cls, parts: Sequence["Histogram"]) -> "Histogram":
        return parts[0] if len(parts) == 1 else cls.merged(parts)

    @classmethod
    def merged(cls, parts: Sequence["Histogram"]) -> "Histogram":
        """Sum partial histograms whose cells may be duplicated or unsorted."""
        is_present = np.zeros(
            max((part.cells.max(initial=0) for part in parts), default=0) + 1, bool
        )
        for part in parts:
            is_present[part.cells] = True
        cells = np.flatnonzero(is_present)
        cell_to_index = np.empty(len(is_present), np.intp)
        cell_to_index[cells], counts = np.arange(len(cells)), np.zeros(
            (3, len(cells)), np.int64
        )
        for part in parts:
            indices = cell_to_index.take(part.cells, mode="wrap")
            for total, part_counts in zip(counts, part.counts):
                np.add.at(total, indices, part_counts)
        return cls(cells, counts)


class Grove(NamedTuple):
    """The training state of a batch of trees from the forest with the ID ``forest``.

    The arrays from ``keys`` on have one row per tree: its bootstrap key, each node's candidate
    features (``offered``), and its tests. ``risks``, ``is_open`` and ``is_counted`` describe the
    deepest level. ``parents`` is the previous level's histogram and is far larger than the rest.
    """

    forest: int
    min_leaf_rows: int
    class_weights: Sequence[float]
    keys: np.ndarray
    offered: np.ndarray
    tests: np.ndarray
    risks: np.ndarray
    is_open: np.ndarray
    is_counted: np.ndarray
    parents: Histogram | None = None

    @classmethod
    def of_roots(
        cls,
        forest: int,
        keys: np.ndarray,
        settings: TreeSettings,
        class_weights: Sequence[float],
        prior: float,
    ) -> "Grove":
        """Create root-only trees. ``prior`` is the risk used if a bootstrap sample is empty."""
        shape = len(FEATURES), 2**settings.depth - 1
        random_values = np.stack(
            [np.random.default_rng(key).random(shape) for key in keys]
        )
        candidates = random_values.argsort(axis=1)[
            :, : settings.features_per_split
        ].astype(np.int16)
        tests = np.empty((len(keys), 0), np.int16)
        roots = np.ones((len(keys), 1), bool)
        level = roots * prior, roots, roots
        return cls(
            forest,
            settings.min_leaf_rows,
            class_weights,
            keys,
            candidates,
            tests,
            *level,
        )

    def offers(self) -> np.ndarray:
        """Return the deepest level's candidate features, indexed by tree, candidate and node."""
        width = self.is_open.shape[1]
        return self.offered[:, :, width - 1 : 2 * width - 1]

    @property
    def tally_shape(self) -> tuple[int, int, int, int]:
        """Histogram shape: (sibling pairs, trees, features, bins). A root counts as one pair."""
        return (self.is_open.shape[1] + 1) // 2, len(self.keys), len(FEATURES), MAX_BINS

    def needed_features(self) -> np.ndarray:
        """Flag, by pair, tree and feature, the candidates in the subtrees of each counted pair."""
        pairs = self.tally_shape[0]
        start = self.is_open.shape[1] - 1
        subtree = (
            self.offered[:, :, start:]
            .reshape(len(self.keys), -1, pairs)
            .transpose(2, 0, 1)
        )
        is_candidate = np.stack(
            [(subtree == i).any(axis=2) for i in range(len(FEATURES))], axis=2
        )
        return is_candidate & self.is_counted.T.reshape(
            -1, pairs, len(self.keys), 1
        ).any(axis=0)

    def boxes(self, trees: np.ndarray, nodes: np.ndarray, grid: Grid) -> np.ndarray:
        """Return the bounding boxes, in ``grid`` bins, of the given nodes of the deepest level."""
        root = np.int16([*grid.sizes, *[grid.width] * len(FEATURES)])
        boxes = np.repeat(root[:, None], len(nodes), axis=1)
        columns = np.arange(len(nodes))
        cuts = np.arange(MAX_BINS)
        ends = np.hstack(
            [bins.searchsorted(cuts, "right") for bins in grid.own_bins[self.forest]]
        )
        for width in (2**depth for depth in range(self.tests.shape[1].bit_length())):
            tests = self.tests[trees, width - 1 + nodes % width]
            is_right = nodes & width > 0
            bound_indices = tests // MAX_BINS + len(FEATURES) * is_right, columns
            bounds = np.where(is_right, grid.width - ends[tests], ends[tests])
            boxes[bound_indices] = np.minimum(boxes[bound_indices], bounds)
        return boxes

    def histogram(self, blocks: Iterable[Block]) -> Histogram:
        """Build the counted nodes' histogram, indexed by parent. Shard histograms can be summed."""
        return next(histograms([self], blocks))

    def _with_siblings(self, counted: Histogram) -> Histogram:
        """Complete the deepest level's histogram by subtracting counted nodes from their parents."""
        if not self.tests.size:
            return counted
        (cells, totals), pairs = self.parents, self.is_open.shape[1] // 2
        left = np.zeros_like(totals)
        cell_to_index = np.empty(math.prod(self.tally_shape), np.int32)
        cell_to_index[cells] = np.arange(len(cells))
        indices = cell_to_index.take(counted.cells, mode="wrap").astype(np.intp)
        for counts, child_counts in zip(left, counted.counts):
            counts[indices] = child_counts
        is_right = self.is_counted[:, pairs:].T.take(
            cells // _CELLS_PER_NODE, mode="wrap"
        )
        np.subtract(totals, left, out=left, where=is_right)
        children = (cells, left), (cells + math.prod(self.tally_shape), totals - left)
        nonempty = (
            _at(np.flatnonzero(counts[2] > 0), ids, counts) for ids, counts in children
        )
        return Histogram(*map(np.hstack, zip(*nonempty)))

    def _on_offer(self, histogram: Histogram) -> tuple[np.ndarray, np.ndarray]:
        """Select the cells of candidate features, reindexed by open node, candidate and bin."""
        tree, node = np.nonzero(self.is_open)
        offsets = (node * len(self.keys) + tree) * len(FEATURES)
        slots = (offsets[:, None] + self.offers()[tree, :, node]).ravel()
        starts, ends = np.searchsorted(
            histogram.cells, [slots * MAX_BINS, (slots + 1) * MAX_BINS]
        )
        sizes = ends - starts
        cells, counts = _at(_concat_ranges(ends, sizes), *histogram)
        return (
            cells + np.repeat((np.arange(len(slots)) - slots) * MAX_BINS, sizes),
            counts,
        )

    def _with_parents(self, parents: Histogram) -> "Grove":
        """Keep only the parent cells that are needed for histogram subtraction."""
        needed = np.flatnonzero(
            self.needed_features().take(parents.cells // MAX_BINS, mode="wrap")
        )
        return self._replace(parents=Histogram(*_at(needed, *parents)))

    def _mass(self, counts: np.ndarray) -> np.ndarray:
        return counts[0] * self.class_weights[0] + counts[1] * self.class_weights[1]

    def _risk(self, counts: np.ndarray) -> np.ndarray:
        return counts[1] * self.class_weights[1] / self._mass(counts)

    def _merit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each split's decrease in weighted Gini impurity, up to a per-node factor.

        A split that leaves too few distinct rows in either child has a gain of 0.
        """
        cross_diff = left[1] * right[0] - left[0] * right[1]
        cross_diff *= np.minimum(left[2], right[2]) >= self.min_leaf_rows
        return cross_diff * cross_diff / (self._mass(left) * self._mass(right) + 1e-300)

    def split(self, histogram: Histogram) -> "Grove":
        """Grow one level using each open node's best split, given the histogram of all rows."""
        histogram = self._with_siblings(histogram)
        (cells, counts), subset_size = self._on_offer(histogram), self.offered.shape[1]
        slots = cells // MAX_BINS
        starts = np.flatnonzero(np.diff(slots, prepend=-1) > 0)
        sizes = np.diff(starts, append=len(cells))
        cumulative = counts.cumsum(axis=1).astype(float)
        left = cumulative - np.repeat(
            cumulative[:, starts] - counts[:, starts], sizes, axis=1
        )
        right = np.repeat(cumulative[:, starts + sizes - 1], sizes, axis=1) - cumulative
        gain = self._merit(left, right)
        node_starts = starts[::subset_size]
        best_gain = np.maximum.reduceat(gain, node_starts)
        max_indices = np.flatnonzero(
            gain == np.repeat(best_gain, np.diff(node_starts, append=len(cells)))
        )
        best = max_indices[np.searchsorted(max_indices, node_starts)][best_gain > 0]

        tree, node = (
            ids[slots[node_starts] // subset_size] for ids in np.nonzero(self.is_open)
        )
        risks = self.risks.copy()
        risks[tree, node] = self._risk(left[:, node_starts] + right[:, node_starts])
        tree = tree[best_gain > 0]
        node = node[best_gain > 0]
        # If empty bins separate the two children, cut at the midpoint of the gap.
        cut = (cells[best] + cells[best + 1] - 1) // 2 % MAX_BINS
        splits = np.full(self.is_open.shape, NO_SPLIT, np.int16)
        splits[tree, node] = (
            self.offers()[tree, slots[best] % subset_size, node] * MAX_BINS + cut
        )
        risks = np.tile(risks, 2)
        is_open = np.zeros(risks.shape, bool)
        for child, stats in (
            (node, left[:, best]),
            (node + splits.shape[1], right[:, best]),
        ):
            risks[tree, child] = self._risk(stats)
            is_open[tree, child] = stats[:2].all(axis=0) & (
                stats[2] >= 2 * self.min_leaf_rows
            )
        is_counted = np.zeros_like(is_open)
        smaller = node + splits.shape[1] * (right[2, best] < left[2, best])
        is_counted[tree, smaller] = (
            is_open[tree, node] | is_open[tree, node + splits.shape[1]]
        )
        tests = np.hstack([self.tests, splits])
        updated = self._replace(
            tests=tests, risks=risks, is_open=is_open, is_counted=is_counted
        )
        return updated._with_parents(histogram)


@contextmanager
def _limit_numpy_buffer() -> Iterator[None]:
    """Shrink NumPy's buffer: broadcast operands are copied unless it is shorter than their rows."""
    with np.errstate():
        np.setbufsize(32)
        yield


def _unpack_fields(packed: np.ndarray) -> np.ndarray:
    fields = packed >> _FIELD_BITS * np.arange(3)[:, None]
    fields &= 2**_FIELD_BITS - 1
    return fields


class _HistogramAccumulator:
    """Accumulates counts for groves of equal depth, in memory independent of the block count.

    The counted nodes are partitioned into pieces, which are shared by trees with the same key. A
    piece has a buffer slot holding its bins for each feature that is still needed. Counts for the
    other features go to a scratch slot at the start of the buffer.
    """

    def __init__(self, groves: Sequence[Grove], grid: Grid) -> None:
        counted = []
        for grove in groves:
            trees, nodes = np.nonzero(grove.is_counted)
            needed = grove.needed_features()
            slots = np.where(needed, np.arange(needed.size).reshape(needed.shape), -1)
            node_slots = slots[nodes % len(slots), trees].T
            counted.append(
                (grove.keys[trees], nodes, grove.boxes(trees, nodes, grid), node_slots)
            )
        keys, nodes, boxes, self._lines = map(np.hstack, zip(*counted))
        group_ids = np.unique(keys, return_inverse=True)[1] + len(keys) * nodes
        self._pieces = pieces = Pieces.of(boxes, group_ids, grid.width)
        node_counts = [0, *(np.count_nonzero(grove.is_counted) for grove in groves)]
        self._first_uses = pieces.users.searchsorted(np.cumsum(node_counts))
        self._own_bins = [grid.own_bins[grove.forest] for grove in groves]

        self._keys = np.zeros(pieces.boxes.shape[1], np.uint64)
        self._keys[pieces.used] = keys[pieces.users]
        features, piece_refs = np.nonzero(self._lines[:, pieces.users] >= 0)
        needed = (features, pieces.used[piece_refs])
        spans = extents(pieces.boxes, grid.width)
        self._sizes = np.zeros(spans.shape, np.intp)
        self._sizes[needed] = spans[needed]
        self._firsts = (
            grid.width + self._sizes.cumsum().reshape(spans.shape) - self._sizes
        )
        self._starts = self._firsts - grid.width + pieces.boxes[len(FEATURES) :]
        self._starts[self._sizes == 0] = 0
        # Bins outside a piece add zeros outside its slot, so the last slot needs trailing padding.
        self._packed = np.zeros(self._sizes.sum() + 2 * grid.width, np.int64)
        self._emptied = Histogram.total([])
        self._room = _HALF_FIELD_RANGE

    def add(self, block: Block) -> None:
        self._make_room(_MAX_BOOTSTRAP_WEIGHT * len(block))
        dense = []
        for pieces, row_masks in block.members(self._pieces):
            bit_counts = np.bitwise_count(row_masks)
            is_dense = bit_counts.sum(axis=1, dtype=np.uint32) > _LARGE_SHARE * len(
                block
            )
            dense.extend(zip(pieces[is_dense], row_masks[is_dense]))
            bit_counts[is_dense] = 0
            sparse = np.flatnonzero(bit_counts > 0)
            for batch in (
                sparse[chunk] for chunk in _split_evenly(len(sparse), _WORD_BATCH_SIZE)
            ):
                piece_indices = batch // row_masks.shape[1]
                words = batch - piece_indices * row_masks.shape[1]
                self._add_row_by_row(
                    block, pieces[piece_indices], words, row_masks.take(batch)
                )
        for batch in _split_evenly(len(dense), _NODE_BATCH_SIZE):
            self._add_side_by_side(block, *map(np.array, zip(*dense[batch])))

    def _make_room(self, max_increment: int) -> None:
        if max_increment > self._room:
            if near_overflow := [
                batch.start
                + np.flatnonzero((self._packed[batch] & _OVERFLOW_GUARD_MASK) > 0)
                for batch in _split_evenly(len(self._packed), _CELL_BATCH_SIZE)
                if np.bitwise_or.reduce(self._packed[batch]) & _OVERFLOW_GUARD_MASK
            ]:
                cells = np.union1d(self._emptied.cells, np.hstack(near_overflow))
                counts = _unpack_fields(self._packed[cells])
                counts[
                    :, cells.searchsorted(self._emptied.cells)
                ] += self._emptied.counts
                self._emptied, self._packed[cells] = Histogram(cells, counts), 0
            self._room = _HALF_FIELD_RANGE
        self._room -= max_increment

    def _add_side_by_side(
        self, block: Block, pieces: np.ndarray, row_masks: np.ndarray
    ) -> None:
        with _limit_numpy_buffer():
            counts = block.run_tallies(self._keys[pieces], row_masks)
            cells = self._starts.T[pieces].take(
                block.runs.features, axis=1, mode="wrap"
            )
            cells += block.runs.bins
        np.add.at(self._packed, cells.ravel(), counts.ravel())

    def _add_row_by_row(
        self, block: Block, pieces: np.ndarray, words: np.ndarray, row_masks: np.ndarray
    ) -> None:
        rows = np.flatnonzero(np.unpackbits(row_masks.view(np.uint8)).view(bool))
        word_ids = rows >> 6
        rows += (64 * (words - np.arange(len(words)))).take(word_ids, mode="wrap")
        hashes = _lots(*_at(rows, block.tickets), *_at(word_ids, self._keys[pieces]))
        rows, word_ids, hashes = _at(
            np.flatnonzero(hashes >= _ZERO_WEIGHT_CUTOFF), rows, word_ids, hashes
        )
        lanes = block.lanes.take(rows, axis=0, mode="wrap").T
        lookup_indices = lanes[_LABEL_INDEX].astype(np.int8)
        lookup_indices *= 16
        lookup_indices += _POISSON_WEIGHTS.take(hashes, mode="wrap")
        # add.at is many times slower with the copied dtype of an unpickled array.
        counts = _PACKED_COUNTS.view(np.int64).take(lookup_indices, mode="wrap")
        for starts, bins in zip(self._starts.take(pieces, axis=1, mode="wrap"), lanes):
            cells = starts.take(word_ids, mode="wrap")
            cells += bins
            np.add.at(self._packed, cells, counts)

    def _by_grove(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each grove's indices into ``positions`` and the histogram cells they map to."""
        slot_bounds = positions.searchsorted([self._firsts, self._firsts + self._sizes])
        for bin_map, (start, end) in zip(self._own_bins, pairwise(self._first_uses)):
            slots = self._lines[:, self._pieces.users[start:end]].T
            piece_refs, features = np.nonzero(slots >= 0)
            pieces = self._pieces.used[start + piece_refs]
            starts, ends = slot_bounds[:, features, pieces]
            indices = _concat_ranges(ends, sizes := ends - starts)
            bins = np.repeat(
                features * bin_map.shape[1] - self._starts[features, pieces], sizes
            )
            bins += positions.take(indices, mode="wrap")
            cells = np.repeat(slots[piece_refs, features] * MAX_BINS, sizes)
            cells += bin_map.take(bins, mode="wrap")
            yield indices, cells

    def histograms(self) -> Iterator[Histogram]:
        nonzero = np.flatnonzero(self._packed > 0)
        flushed = self._by_grove(self._emptied.cells)
        for indices, cells in self._by_grove(nonzero):
            packed = self._packed.take(nonzero.take(indices, mode="wrap"), mode="wrap")
            parts = [Histogram(cells, _unpack_fields(packed))]
            if len(self._emptied.cells):
                indices, cells = next(flushed)
                parts.append(Histogram(cells, self._emptied.counts[:, indices]))
            yield Histogram.merged(parts)


def histograms(
    groves: Sequence[Grove], blocks: Iterable[Block], grid: Grid | None = None
) -> Iterator[Histogram]:
    """Compute ``Grove.histogram`` for groves of equal depth in a single pass over the blocks.

    The blocks must be encoded with the bins of ``grid``, or with the groves' bins if it is omitted.
    """
    identity_edges = {
        grove.forest: [range(MAX_BINS - 1)] * len(FEATURES) for grove in groves
    }
    accumulator = _HistogramAccumulator(groves, grid or Grid.of(identity_edges))
    for block in blocks:
        accumulator.add(block)
    return accumulator.histograms()
