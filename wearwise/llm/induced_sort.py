"""Build suffix and LCP arrays by induced sorting in external memory (Bingmann et al., 2016).

A suffix is L-type if it is larger than its successor and S-type if it is smaller. An LMS (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. Given sorted LMS suffixes, an ascending
pass induces the order of the L-type suffixes from their successors, and a descending pass does the
same for the S-type suffixes. Running both passes on unsorted LMS suffixes assigns lexicographic
names to the LMS substrings. These names form a reduced string, at most half as long, which is sorted
recursively to rank the LMS suffixes. Recursion stops once it can be sorted within the memory budget.

Suffixes are stored in disk-backed priority queues as tuples that cache their preceding symbols, so
reads of the text are mostly sequential. Tuples are popped one block at a time. Longest common prefix
(LCP) lengths are capped, so those of LMS suffixes are computed directly from stored prefixes, and
the final two passes induce the rest.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wearwise.llm.arrays import run_start_mask, runs, stable_argsort
from wearwise.llm.spill import (
    MemoryBudget,
    PriorityQueue,
    external_sort_by_key,
    make_records,
    concat_with_spill,
)

MAX_LCP = 2**15 - 2

# Number of preceding symbols cached in each tuple.
_CARRIED_BYTES, _CARRIED_NAMES = 8, 3
# Memory used by prefix doubling per symbol of the reduced string.
_DOUBLING_BYTES = 96
_PAIR_DTYPE = np.dtype([("key", "i8"), ("value", "i8")])
_QUEUED, _CHAINED, _SEED = range(3)

Blocks = Iterator[np.ndarray]


def _concat_blocks(blocks: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid copying field by field."""
    return np.concatenate([block.view(np.uint8) for block in blocks]).view(
        blocks[0].dtype
    )


def _count_smaller(values: np.ndarray) -> np.ndarray:
    """Return the number of strictly smaller elements for each value."""
    order = stable_argsort(values)
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(*runs(values[order]))
    return counts


def _rank_by_prefix_doubling(names: np.ndarray) -> np.ndarray:
    """Rank the suffixes of a reduced string by prefix doubling (Larsson and Sadakane, 2007)."""
    ranks = np.append(names.astype(np.int64), -1)
    tied = np.arange(len(names))
    prefix_len = 1
    while len(tied):
        keys = ranks[tied] * len(ranks) + ranks.take(tied + prefix_len, mode="clip") + 1
        order = stable_argsort(keys)
        tied, (run_starts, counts) = tied[order], runs(keys[order])
        prev_ranks = ranks[tied[run_starts]]
        run_ends = run_starts + counts
        group_starts, n_runs = runs(prev_ranks)
        ranks[tied] = np.repeat(
            prev_ranks
            + run_ends
            - np.repeat(run_ends[group_starts + n_runs - 1], n_runs),
            counts,
        )
        tied = tied[np.repeat(counts > 1, counts)]
        prefix_len = 2 * prefix_len
    return ranks[:-1]


def _get_prefixes(text: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Return the first ``width`` bytes of the suffixes at ``positions``, padded with zeros."""
    prefixes = np.zeros((len(positions), width), np.uint8)
    in_bounds = positions + width <= len(text)
    if in_bounds.any():
        prefixes[in_bounds] = sliding_window_view(text, width)[positions[in_bounds]]
    for row in np.flatnonzero(~in_bounds):
        prefixes[row, : len(text) - positions[row]] = text[positions[row] :]
    return prefixes


def _compute_lcp(prefixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of adjacent suffixes."""
    differs = prefixes[1:] != prefixes[:-1]
    first_mismatch = differs.argmax(axis=1)
    lcp = np.where(
        differs[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        prefixes.shape[1],
    )
    return np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))


class _Level:
    """One recursion level: a string of bytes or names with its alphabet bucketed by ``pivots``.

    Each pivot has an odd-numbered bucket of unbounded size. Symbols between two pivots share an
    even-numbered bucket with at most one block of occurrences. A name is the highest rank in its
    group of ties. In a reduced string, the pivots are the names covering each block's first rank.
    """

    def __init__(self, text: np.ndarray, pivots: np.ndarray, budget: MemoryBudget):
        self.text = text
        self.budget = budget
        self.last_bucket = 2 * len(pivots)
        pivot_indices = np.searchsorted(
            pivots, np.arange(0, pivots[-1] + 1, budget.block)
        )
        self._pivots = pivots[pivot_indices].astype(text.dtype)
        self._pivot_buckets = (2 * pivot_indices + 1).astype(
            np.min_scalar_type(4 * len(pivots) + 1)
        )
        self._carried = _CARRIED_BYTES if text.dtype == np.uint8 else _CARRIED_NAMES
        symbol_fields = [
            ("carried", text.dtype, self._carried),
            ("symbol", text.dtype),
            ("before", text.dtype),
        ]
        index_dtype = "i4" if len(text) < 2**30 else "i8"
        fields = [
            ("position", index_dtype),
            ("rank", index_dtype),
            *symbol_fields,
            ("common", "i2"),
            ("used", "u1"),
        ]
        self.dtype = np.dtype(fields, align=True)

    def bucket(self, symbols: np.ndarray) -> np.ndarray:
        if self.text.dtype == np.uint8:
            return 2 * symbols.astype(self._pivot_buckets.dtype) + 1
        blocks = (symbols // self.budget.block).astype(np.intp)
        return self._pivot_buckets.take(blocks) + (symbols > self._pivots.take(blocks))

    def _preceding(self, positions: np.ndarray) -> np.ndarray:
        return self.text.take(
            positions - np.arange(1, self._carried + 1)[:, None], mode="clip"
        ).T

    def tuples(self, positions: np.ndarray, ranks: np.ndarray | int = 0) -> np.ndarray:
        preceding = self._preceding(positions)
        fields = {
            "carried": preceding,
            "symbol": self.text[positions],
            "before": preceding[:, 0],
        }
        return make_records(self.dtype, position=positions, rank=ranks, **fields)

    def predecessors(self, tuples: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Extend the selected suffixes one symbol to the left, keeping each successor's rank."""
        predecessors = tuples.take(indices)
        predecessors["position"] -= 1
        predecessors["symbol"] = predecessors["before"]
        used = predecessors["used"] + 1
        if len(exhausted := np.flatnonzero(used == self._carried)):
            predecessors["carried"][exhausted], used[exhausted] = (
                self._preceding(predecessors["position"][exhausted]),
                0,
            )
        predecessors["used"] = used
        # Gathering from a flat view is several times faster than indexing by row and column.
        symbols = predecessors.view(self.text.dtype)
        itemsize = self.text.itemsize
        offset = self.dtype.fields["carried"][1] // itemsize
        stride = self.dtype.itemsize // itemsize
        predecessors["before"] = symbols.take(
            np.arange(offset, len(symbols), stride) + used
        )
        return predecessors


class _InductionPass:
    """One induced sorting pass. Within each bucket, induced suffixes are processed before seeds."""

    def __init__(self, level: _Level, ascending: bool, max_lcp: int):
        self._level = level
        self._ascending = ascending
        self._max_common = max_lcp
        self._queue = PriorityQueue(level.dtype, level.budget)
        # For each byte, the minimum LCP since a suffix starting with that byte was last induced.
        self._least_common = np.full(256, -1, np.int16)

    def _in_turn(self, buckets):
        return buckets if self._ascending else self._level.last_bucket - buckets

    def _priority(self, symbols: np.ndarray) -> np.ndarray:
        return 2 * self._in_turn(self._level.bucket(symbols))

    def _induces(self, tuples: np.ndarray, is_induced: np.ndarray | bool) -> np.ndarray:
        prev_symbol = tuples["before"].copy()
        symbol = tuples["symbol"].copy()
        sorts_after = prev_symbol > symbol if self._ascending else prev_symbol < symbol
        return (sorts_after | (prev_symbol == symbol) & is_induced) & (
            tuples["position"] > 0
        )

    def _pop_if(self, priority: int) -> np.ndarray:
        is_next = self._queue.lowest() == priority
        return self._queue.pop() if is_next else np.zeros(0, self._level.dtype)

    def _settle(self, priority: int) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-symbol bucket in memory, including suffixes induced into the same bucket."""
        level = self._level
        queued = self._pop_if(priority)
        seeds = self._pop_if(priority + 1)
        frontiers = [_concat_blocks([queued, seeds])]
        kinds = np.repeat([_QUEUED, _SEED], [len(queued), len(seeds)])
        successors = [np.arange(len(kinds))]
        offset = 0
        is_induced = kinds != _SEED
        while len(frontier := frontiers[-1]):
            indices = np.flatnonzero(self._induces(frontier, is_induced))
            indices = indices[self._priority(frontier["before"][indices]) == priority]
            frontiers.append(level.predecessors(frontier, indices))
            successors.append(offset + indices)
            offset, is_induced = offset + len(frontier), True
        tuples = _concat_blocks(frontiers)
        chained = slice(len(kinds), None)
        successors = np.concatenate(successors)
        kinds = np.append(kinds, np.full(len(tuples) - len(kinds), _CHAINED))
        symbols = tuples["symbol"].astype(np.int64) * (1 if self._ascending else -1)
        leading_keys = 3 * (symbols - symbols.min()) + kinds
        ranks = _count_smaller(
            leading_keys * (len(level.text) + 1) + tuples["rank"] * (kinds != _CHAINED)
        )
        # Break ties between chained suffixes by successor rank, using pointer doubling.
        for _ in range((len(frontiers) - 2).bit_length()):
            prev_ranks = ranks[chained]
            successor_ranks = ranks[successors[chained]]
            ranks[chained] = (
                prev_ranks
                + _count_smaller(prev_ranks * len(ranks) + successor_ranks)
                - _count_smaller(prev_ranks)
            )
            successors = successors[successors]
        tuples["rank"], order = ranks, stable_argsort(ranks)
        return tuples.take(order), kinds[order] != _SEED

    def _induced_common(
        self, lcp: np.ndarray, indices: np.ndarray, symbols: np.ndarray
    ):
        """Induce the LCP of adjacent suffixes with the same first byte: their successors' LCP + 1."""
        lcp = np.append(lcp, np.int16(self._max_common))
        min_lcp = np.roll(np.minimum.reduceat(lcp, indices + 1), 1)
        prefix_min = np.minimum.accumulate(lcp)
        suffix_min = np.minimum.accumulate(lcp[::-1])[::-1]
        run_starts, counts = runs(symbols)
        min_lcp[run_starts] = np.minimum(
            self._least_common[symbols[run_starts]], prefix_min[indices[run_starts]]
        )
        self._least_common = np.minimum(self._least_common, prefix_min[-1])
        self._least_common[symbols[run_starts]] = suffix_min[
            indices[run_starts + counts - 1] + 1
        ]
        return np.minimum(min_lcp + 1, self._max_common)

    def _push_predecessors(
        self, tuples: np.ndarray, is_induced, min_priority: int
    ) -> None:
        indices = np.flatnonzero(self._induces(tuples, is_induced))
        priorities = self._priority(tuples["before"][indices])
        order = np.argsort(priorities, kind="stable")[
            np.count_nonzero(priorities < min_priority) :
        ]
        predecessors = self._level.predecessors(tuples, indices := indices[order])
        if self._max_common:
            predecessors["common"] = self._induced_common(
                tuples["common"], indices, predecessors["symbol"]
            )
        self._queue.push_runs(predecessors, priorities[order])

    def run(
        self, seeds: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray | bool]]:
        """Yield ``(tuples, is_induced)`` blocks in sorted order. Tied tuples share a rank."""
        text, queue = self._level.text, self._queue
        with closing(queue):
            if self._ascending:
                last_suffix = self._level.tuples(np.array([len(text) - 1]))
                queue.push(last_suffix, self._priority(last_suffix["symbol"]))
                if self._max_common:
                    self._least_common[text[-1]] = 0
            for tuples in seeds:
                queue.push(tuples, self._priority(tuples["symbol"]) + 1)
            rank, last_key, last_position = 0, None, None
            while (priority := queue.lowest()) is not None:
                bucket, is_seed = divmod(priority, 2)
                if bucket % 2:
                    tuples, is_induced, min_priority = queue.pop(), not is_seed, 0
                else:
                    (tuples, is_induced), min_priority = (
                        self._settle(2 * bucket),
                        2 * bucket + 1,
                    )
                is_new = run_start_mask(tuples["rank"])
                is_new[0] = (priority, tuples["rank"][0]) != last_key
                last_key = priority, tuples["rank"][-1]
                tuples["rank"] = rank + np.cumsum(is_new)
                if self._max_common and is_seed and last_position is not None:
                    boundary_positions = np.array(
                        [last_position, tuples["position"][0]]
                    )
                    prefixes = _get_prefixes(text, boundary_positions, self._max_common)
                    tuples["common"][:1] = _compute_lcp(
                        prefixes, len(text) - boundary_positions
                    )
                rank, last_position = tuples["rank"][-1], tuples["position"][-1]
                self._push_predecessors(tuples, is_induced, min_priority)
                yield tuples, is_induced


def _induce_l_suffixes(
    level: _Level, lms_blocks: Iterable[np.ndarray], max_lcp: int
) -> Blocks:
    """Run the ascending pass and yield its L-type suffixes in reverse to seed the descending pass."""
    ascending_pass = _InductionPass(level, True, max_lcp).run(lms_blocks)
    induced = (
        tuples if is_induced is True else tuples.compress(is_induced)
        for tuples, is_induced in ascending_pass
        if is_induced is not False
    )
    l_suffixes = concat_with_spill(induced, level.dtype, level.budget)
    boundary_lcp = 0
    for block in reversed(level.budget.blocks(len(l_suffixes))):
        tuples = l_suffixes.take(np.arange(block.stop - 1, block.start - 1, -1))
        tuples["rank"] = len(level.text) - tuples["rank"]
        shifted = np.append(boundary_lcp, tuples["common"])
        tuples["common"], boundary_lcp = shifted[:-1], shifted[-1]
        yield tuples


def _induce(
    level: _Level, lms_blocks: Iterable[np.ndarray], max_lcp: int = 0
) -> Iterator[tuple]:
    return _InductionPass(level, False, max_lcp).run(
        _induce_l_suffixes(level, lms_blocks, max_lcp)
    )


def _find_lms_positions(text: np.ndarray, budget: MemoryBudget) -> Blocks:
    starts, symbols = np.zeros(0, np.int64), text[:0]
    for block in budget.blocks(len(text)):
        starts = np.concatenate([starts[-2:], np.arange(block.start, block.stop)])
        symbols = np.concatenate([symbols[-2:], text[block]])
        starts, symbols = starts[is_new := run_start_mask(symbols)], symbols[is_new]
        yield starts[1:-1][
            (symbols[:-2] > symbols[1:-1]) & (symbols[1:-1] < symbols[2:])
        ]


def _sort_values_by_key(pairs: Blocks, count: int, budget: MemoryBudget) -> np.ndarray:
    sorted_values = (
        records["value"] for records in external_sort_by_key(pairs, _PAIR_DTYPE, budget)
    )
    return concat_with_spill(
        sorted_values, np.uint32 if count < 2**32 else np.int64, budget
    )


def _rank_lms_suffixes(level: _Level, lms_positions: np.ndarray) -> np.ndarray:
    """Return the relative ranks of the LMS suffixes in text order."""
    budget, pivots, n_distinct = level.budget, set(), 0

    def name_lms_substrings() -> Blocks:
        nonlocal n_distinct
        remaining, last_rank, last_name = len(lms_positions), -1, -1
        seeds = (
            level.tuples(lms_positions[block])
            for block in budget.blocks(len(lms_positions))
        )
        for tuples, is_induced in _induce(level, seeds):
            indices = np.flatnonzero((tuples["before"] > tuples["symbol"]) & is_induced)
            if len(indices):
                ranks, sorted_indices = tuples["rank"][
                    indices
                ], remaining - 1 - np.arange(len(indices))
                is_new = np.diff(ranks, prepend=last_rank) != 0
                names = np.append(last_name, sorted_indices[is_new])[np.cumsum(is_new)]
                pivots.update(names[sorted_indices % budget.block == 0].tolist())
                n_distinct += np.count_nonzero(is_new)
                remaining, last_rank, last_name = (
                    sorted_indices[-1],
                    ranks[-1],
                    names[-1],
                )
                yield make_records(
                    _PAIR_DTYPE, key=tuples["position"][indices], value=names
                )

    def rank_reduced_suffixes(reduced_level: _Level) -> Blocks:
        for tuples in _sort_suffix_tuples(reduced_level):
            yield make_records(
                _PAIR_DTYPE,
                key=tuples["position"],
                value=len(lms_positions) - tuples["rank"],
            )

    reduced_text = _sort_values_by_key(
        name_lms_substrings(), len(lms_positions), budget
    )
    if n_distinct == len(lms_positions):
        return reduced_text
    if len(reduced_text) * _DOUBLING_BYTES <= budget.memory_bytes:
        return _rank_by_prefix_doubling(reduced_text)
    reduced_level = _Level(reduced_text, np.array(sorted(pivots)), budget)
    return _sort_values_by_key(
        rank_reduced_suffixes(reduced_level), len(lms_positions), budget
    )


def _sort_lms_suffixes(level: _Level, max_lcp: int) -> Blocks:
    text, budget = level.text, level.budget
    lms_positions = concat_with_spill(
        _find_lms_positions(text, budget), np.int64, budget
    )
    ranks = (
        _rank_lms_suffixes(level, lms_positions)
        if len(lms_positions)
        else lms_positions
    )
    record_dtype = np.dtype(
        [("key", "i8"), ("tuple", f"V{level.dtype.itemsize}"), ("head", "u1", max_lcp)]
    )

    def iter_unsorted_records() -> Blocks:
        for block in budget.blocks(len(lms_positions)):
            tuples = level.tuples(lms_positions[block], ranks[block]).view(
                record_dtype["tuple"]
            )
            prefixes = (
                _get_prefixes(text, lms_positions[block], max_lcp) if max_lcp else 0
            )
            yield make_records(
                record_dtype, key=ranks[block], tuple=tuples, head=prefixes
            )

    prefixes, lengths = np.zeros((1, max_lcp), np.uint8), np.zeros(1, np.int64)
    for records in external_sort_by_key(iter_unsorted_records(), record_dtype, budget):
        tuples = records["tuple"].copy().view(level.dtype)
        if max_lcp:
            prefixes = np.concatenate([prefixes[-1:], records["head"]])
            lengths = np.concatenate([lengths[-1:], len(text) - tuples["position"]])
            tuples["common"] = _compute_lcp(prefixes, lengths)
        yield tuples


def _sort_suffix_tuples(level: _Level, max_lcp: int = 0) -> Blocks:
    return (
        tuples
        for tuples, _ in _induce(level, _sort_lms_suffixes(level, max_lcp), max_lcp)
    )


def sort_suffixes(
    text: np.ndarray, max_lcp: int, budget: MemoryBudget = MemoryBudget()
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of a byte array in descending order, one block at a time.

    Each block contains the suffix positions and each suffix's LCP length with the previous one,
    capped at ``max_lcp``. ``text`` may be a memory-mapped file of any size.
    """
    if len(text):
        for tuples in _sort_suffix_tuples(
            _Level(text, np.arange(256), budget), max_lcp
        ):
            yield tuples["position"], tuples["common"]
