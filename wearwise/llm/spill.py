"""Arrays and priority queues that spill to disk when they exceed their memory budget.

Data spills to anonymous temporary files in Spark's local directory. The files are private to the
task and deleted when it ends. They are never used for recovery: a failed task reruns from its input.
"""

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from wearwise.llm.arrays import runs


@dataclass(frozen=True)
class MemoryBudget:
    """Memory limit, in bytes, for a single spillable array or queue."""

    memory_bytes: int = 32 * 2**20

    @property
    def block(self) -> int:
        """Number of records processed per block."""
        return max(2, self.memory_bytes // 512)

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


class SpillableArray:
    """An append-only array that spills to disk."""

    def __init__(self, dtype, budget: MemoryBudget):
        self._dtype = dtype
        self._budget = budget
        self._held = bytearray()
        self._file = None

    def append(self, values: np.ndarray) -> None:
        self._held += np.ascontiguousarray(values, self._dtype).view(np.uint8).data
        if len(self._held) > self._budget.memory_bytes:
            self._file = self._file or _create_spill_file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all values, memory-mapped from disk if they were spilled."""
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.write(self._held)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


def concat_with_spill(
    blocks: Iterable[np.ndarray], dtype, budget: MemoryBudget
) -> np.ndarray:
    array = SpillableArray(dtype, budget)
    for block in blocks:
        array.append(block)
    return array.finish()


class PriorityQueue:
    """A spillable queue of records: lowest integer priority first, FIFO within each priority."""

    def __init__(self, dtype, budget: MemoryBudget):
        self._dtype = np.dtype(dtype)
        self._budget = budget
        self._file = None
        self._heap: list[int] = []
        self._held: dict[int, bytearray] = {}
        self._spilled: dict[int, deque[tuple[int, int]]] = {}
        self._held_bytes = 0

    def lowest(self) -> int | None:
        return self._heap[0] if self._heap else None

    def push(self, records: np.ndarray, priorities: np.ndarray) -> None:
        order = np.argsort(priorities, kind="stable")
        self.push_runs(records.take(order), priorities[order])

    def push_runs(self, records: np.ndarray, priorities: np.ndarray) -> None:
        """Push records that already form long runs of equal priority, skipping the sort."""
        raw_bytes = records.view(np.uint8).data
        record_size = self._dtype.itemsize
        starts, lengths = runs(priorities)
        extents = (starts * record_size).tolist(), (
            (starts + lengths) * record_size
        ).tolist()
        for priority, start, end in zip(priorities[starts].tolist(), *extents):
            if priority not in self._held:
                heapq.heappush(self._heap, priority)
                self._held[priority], self._spilled[priority] = bytearray(), deque()
            self._held[priority] += raw_bytes[start:end]
        self._held_bytes += len(raw_bytes)
        if self._held_bytes > self._budget.memory_bytes:
            self._spill()

    def _spill(self) -> None:
        """Spill the buffers that will be popped last until half the memory budget is free."""
        self._file = self._file or _create_spill_file()
        offset = self._file.seek(0, os.SEEK_END)
        for priority in sorted(self._held, reverse=True):
            buffer = self._held[priority]
            if buffer and 2 * self._held_bytes > self._budget.memory_bytes:
                self._spilled[priority].append((offset, len(buffer)))
                offset += self._file.write(buffer)
                self._held_bytes -= len(buffer)
                buffer.clear()

    def pop(self) -> np.ndarray:
        """Remove and return up to one block of the oldest records with the lowest priority."""
        priority, result = self._heap[0], bytearray()
        buffer = self._held[priority]
        spilled = self._spilled[priority]
        remaining_bytes = self._budget.block * self._dtype.itemsize
        while spilled and remaining_bytes:
            start, size = spilled.popleft()
            if size > remaining_bytes:
                spilled.appendleft((start + remaining_bytes, size - remaining_bytes))
            self._file.seek(start)
            result += self._file.read(min(size, remaining_bytes))
            remaining_bytes -= min(size, remaining_bytes)
        self._held_bytes -= min(remaining_bytes, len(buffer))
        if result or len(buffer) > remaining_bytes:
            result += memoryview(buffer)[:remaining_bytes]
            del buffer[:remaining_bytes]
        else:
            result, buffer = buffer, result
        if not buffer and not spilled:
            del self._held[heapq.heappop(self._heap)], self._spilled[priority]
        return np.frombuffer(result, self._dtype)

    def close(self) -> None:
        if self._file:
            self._file.close()


def external_sort_by_key(
    blocks: Iterable[np.ndarray], dtype, budget: MemoryBudget
) -> Iterator[np.ndarray]:
    """Sort records by their ``key`` field, whose values must be unique and non-negative."""

    def downcast(values: np.ndarray) -> np.ndarray:
        return values.astype(np.min_scalar_type(values.max(initial=0)))

    with closing(PriorityQueue(dtype, budget)) as queue:
        for records in blocks:
            queue.push(records, downcast(records["key"] // budget.block))
        while (block_index := queue.lowest()) is not None:
            records = queue.pop()
            keys = downcast(records["key"] - block_index * budget.block)
            yield records.take(np.argsort(keys, kind="stable"))


def make_records(dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
