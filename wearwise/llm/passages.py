"""Partition a corpus so that identical byte windows from different texts land in the same shard.

The *anchor* of a window is a substring of over half its length, selected by content so that
adjacent windows usually share it (mod-sampling, Groot Koerkamp and Pibiri, 2024). Identical windows
have identical anchors, so a window whose anchor occurs in no other text is unique and needs no
sorting. For all other windows, the partition key (``route``) is the minimum content hash among the
texts with that anchor. Adjacent windows of a duplicated passage get the same key, so the passage is
shuffled as one contiguous span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wearwise.llm.arrays import (
    build_binary_array,
    run_start_mask,
    mix64,
    unpack_binary_array,
    lengths_to_offsets,
    ranges,
    runs,
)
from wearwise.llm.frames import row_key, slice_batch, text_bytes
from wearwise.session import get_shuffle_partitions, get_rows_per_task

# A run of consecutive windows with the same anchor: 32-bit anchor hash, content hash of the text,
# first window offset and window count. Hash collisions between anchors or texts only add candidate
# passages, because the suffix sort compares the actual bytes.
_RUN_DTYPES = {
    "check": np.uint32,
    "content": np.int64,
    "start": np.int32,
    "windows": np.uint16,
}
_WINDOWS_PER_BATCH = 2**15
_SLICE_BYTES = 8 * 2**20
_BUCKET_TASK_ROWS = 4
_SAMPLES_PER_HOT_ANCHOR = 32
_MAX_HOT_ANCHORS = 2**20
_LONG_ANCHOR_CHOICES = 8


def _count_anchor_choices(width: int) -> int:
    """Return the number of possible anchor start positions in a window."""
    return max(1, (width - 4) // 2)


def _hash_substrings(
    data: np.ndarray, starts: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the substrings of ``size`` bytes that begin at ``starts``."""
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = np.uint64(0)
    for offset in [*range(0, size - 8, 8), max(0, size - 8)]:
        hashes = mix64(
            hashes + (words[offset:][starts] << np.uint64(8 * max(0, 8 - size)))
        )
    return hashes


def _hash_window_anchors(data: np.ndarray, width: int, n_choices: int) -> np.ndarray:
    """Hash each window's anchor, whose start is derived from the window's minimum-hash t-mer."""
    tmer_size = covered = width - 2 * n_choices + 1 or 1
    minimizers = (
        _hash_substrings(data, slice(len(data) - tmer_size + 1), tmer_size) << 16
    )
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    while step := min(covered - tmer_size + 1, width - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    window_starts = np.arange(len(minimizers), dtype=np.uint16)
    anchor_starts = (
        window_starts + (minimizers.astype(np.uint16) - window_starts) % n_choices
    )
    run_starts, run_lengths = runs(anchor_starts)
    return np.repeat(
        _hash_substrings(data, anchor_starts[run_starts], width - n_choices + 1),
        run_lengths,
    )


def _find_anchor_runs(
    batch: pa.RecordBatch, width: int, n_choices: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the high anchor hash bits (for bucketing) and the columns of a batch's anchor runs."""
    offsets, data = unpack_binary_array(batch["text"])
    boundaries = np.union1d(offsets, offsets - width + 1)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_window_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + width - 1],
            width,
            n_choices,
        )
        is_start = run_start_mask(hashes)
        low, high = np.searchsorted(
            boundaries, [chunk_start, chunk_start + len(hashes)]
        )
        is_start[boundaries[low:high] - chunk_start] = True
        starts.append(chunk_start + np.flatnonzero(is_start))
        anchors.append(hashes[is_start])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    window_counts = np.diff(starts, append=len(data) - width + 1)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + width <= offsets[rows + 1]
    columns = (
        anchors,
        batch["content"].to_numpy()[rows],
        starts - offsets[rows],
        window_counts,
    )
    anchor_runs = {
        name: values[in_bounds].astype(_RUN_DTYPES[name])
        for name, values in zip(_RUN_DTYPES, columns)
    }
    return anchors[in_bounds] >> 32, anchor_runs


def split_passages(passages: pa.Array, width: int) -> Iterator[tuple]:
    """Split passages into short segments, yielding batches of (passage index, start, route, bytes).

    Each window belongs to exactly one segment, and identical windows share a route. The route is
    the hash of an anchor nearly as long as the window, so even the different contexts around a very
    common passage are spread across partitions.
    """
    indexed_batch = pa.record_batch(
        {"text": passages, "content": np.arange(len(passages))}
    )
    _, anchor_runs = _find_anchor_runs(
        indexed_batch, width, min(_LONG_ANCHOR_CHOICES, _count_anchor_choices(width))
    )
    offsets, data = unpack_binary_array(passages)
    for batch_start in range(0, len(anchor_runs["check"]), _WINDOWS_PER_BATCH):
        routes, rows, starts, window_counts = (
            anchor_runs[name][batch_start : batch_start + _WINDOWS_PER_BATCH].astype(
                np.int64
            )
            for name in _RUN_DTYPES
        )
        lengths = window_counts + width - 1
        segments = build_binary_array(
            lengths_to_offsets(lengths), data[ranges(offsets[rows] + starts, lengths)]
        )
        yield rows, starts, routes, segments.cast("binary")


def _find_hot_anchors(
    texts: DataFrame, width: int, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of anchors frequent enough to cause skew, and a route for each.

    Hot anchors are detected from a sample. Their routes are fixed up front, so their runs need not
    share a bucket. This only affects load balancing: any route is valid as long as all windows of
    an anchor use it, and all other anchors are routed normally.
    """
    rows_per_task = get_rows_per_task(texts.sparkSession)
    if n_texts <= rows_per_task:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, _SLICE_BYTES):
                _, anchor_runs = _find_anchor_runs(
                    chunk, width, _count_anchor_choices(width)
                )
                yield pa.record_batch(
                    {
                        "check": anchor_runs["check"].astype("i8"),
                        "content": anchor_runs["content"],
                    }
                )

    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / rows_per_task)
    sampled_anchors = texts.sample(fraction, seed=0).mapInArrow(
        extract_anchors, "check long, content long"
    )
    anchor_counts = sampled_anchors.groupBy("check").agg(
        count("*").alias("runs"), F.min("content").alias("route")
    )
    hot_anchors = anchor_counts.filter(
        col("runs") >= fraction * rows_per_task / 2
    ).orderBy(desc("runs"))
    hot_anchors = hot_anchors.limit(_MAX_HOT_ANCHORS).toArrow().sort_by("check")
    return (
        hot_anchors["check"].to_numpy().astype(np.uint32),
        hot_anchors["route"].to_numpy(),
    )


def find_shared_runs(
    docs: DataFrame, width: int, n_texts: int, n_bytes: int
) -> DataFrame:
    """Return (content, start, end, route) for each run of windows that may occur in another text.

    ``content`` is the high half of ``row_key("text")``, and ``end`` is an exclusive window offset.
    The number of buckets scales with the corpus size, as a task holds a whole bucket in memory.
    """
    spark = docs.sparkSession
    texts = docs.select(
        text_bytes().alias("text"), row_key("text")["high"].alias("content")
    )
    n_runs = 3 * n_bytes // (2 * _count_anchor_choices(width) + 1)
    n_buckets = max(
        get_shuffle_partitions(spark),
        n_runs // (_BUCKET_TASK_ROWS * get_rows_per_task(spark)),
    )
    hot_hashes, hot_routes = _find_hot_anchors(texts, width, n_texts)

    def bucket_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, _SLICE_BYTES):
                bucket_hashes, anchor_runs = _find_anchor_runs(
                    chunk, width, _count_anchor_choices(width)
                )
                salt = anchor_runs["content"].view(np.uint64) * np.isin(
                    anchor_runs["check"], hot_hashes
                )
                bucket_ids = ((bucket_hashes + salt) % n_buckets).astype(
                    np.min_scalar_type(n_buckets)
                )
                order = np.argsort(bucket_ids, kind="stable")
                offsets = np.append(runs(bucket_ids[order])[0], len(order))
                packed = {
                    name: build_binary_array(offsets, anchor_runs[name][order]).cast(
                        "binary"
                    )
                    for name in anchor_runs
                }
                yield pa.record_batch(
                    {"bucket": bucket_ids[order[offsets[:-1]]].astype("i8"), **packed}
                )

    def assign_routes(bucket: pa.Table) -> pa.Table:
        anchor_hashes, content_hashes, starts, window_counts = (
            unpack_binary_array(bucket[name].combine_chunks())[1].view(dtype)
            for name, dtype in _RUN_DTYPES.items()
        )
        order = np.argsort(anchor_hashes)
        anchor_hashes = anchor_hashes[order]
        content_hashes = content_hashes[order]
        group_starts, group_sizes = runs(anchor_hashes)
        routes = np.minimum.reduceat(content_hashes, group_starts)
        is_hot = np.isin(anchor_hashes[group_starts], hot_hashes)
        is_shared = is_hot | (
            routes != np.maximum.reduceat(content_hashes, group_starts)
        )
        routes[is_hot] = hot_routes[
            np.searchsorted(hot_hashes, anchor_hashes[group_starts[is_hot]])
        ]
        shared_mask = np.repeat(is_shared, group_sizes)
        starts = starts[order[shared_mask]]
        window_counts = window_counts[order[shared_mask]]
        columns = (
            content_hashes[shared_mask],
            starts,
            starts + window_counts,
            np.repeat(routes, group_sizes)[shared_mask],
        )
        return pa.table(columns, ["content", "start", "end", "route"])

    bucketed_runs = texts.mapInArrow(
        bucket_runs,
        ", ".join(["bucket long", *(f"{name} binary" for name in _RUN_DTYPES)]),
    )
    return bucketed_runs.groupBy("bucket").applyInArrow(
        assign_routes, "content long, start int, end int, route long"
    )
