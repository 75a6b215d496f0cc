"""Exact substring deduplication across documents, using external-memory suffix arrays.

Identical texts are first reduced to their earliest occurrence. Candidate passages that different
texts may share are shuffled into shards (``passages``), and each task sorts its shard's suffixes in
bounded memory (``induced_sort``). Adjacent suffixes with a long common prefix are occurrences of
the same substring, and only those in the smallest doc_id are kept. A partition key (``route``) too
large for one shard is split into salt buckets (counted by ``lanes``). The earliest occurrences in
each bucket are then compared across buckets in a second sort.

The texts are joined twice: to extract passages and to remove duplicates. Both joins are in the same
plan and use the same key, so they reuse a single shuffle of the texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
)

from wearwise.llm.arrays import run_start_mask, unpack_binary_array, runs
from wearwise.llm.frames import (
    apply_batch_udf,
    document_key,
    row_key,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from wearwise.llm.induced_sort import MAX_LCP, sort_suffixes
from wearwise.llm.passages import split_passages, find_shared_runs
from wearwise.llm.spill import (
    MemoryBudget,
    SpillableArray,
    external_sort_by_key,
    make_records,
)
from wearwise.operators.skew import Lookup, salt_bitmask
from wearwise.session import materialize, get_shuffle_partitions

_MIN_BUCKET_BYTES = 2**15
_MAX_SHARDS_PER_PARTITION = 8
_LOCATION_COLUMNS = ["high", "low", "doc_id", "start", "lanes"]
_RANGE_DTYPE = np.dtype([(name, "i8") for name in ("high", "low", "start", "end")])
_RANGE_BATCH_SIZE = 2**16
_DUPLICATE_RANGE_SCHEMA = "high long, low long, start long, end long"
_SHARD_RESULT_SCHEMA = "high long, low long, doc_id long, start long, end long, undecided binary, route long"
_WINDOW_STATUS_DTYPE = np.dtype([("key", "i8"), ("is_repeat", "?")])


def _join_key() -> Column:
    """Return ``document_key`` with nullable fields. An implicit cast would block shuffle reuse."""
    return document_key().cast("struct<high: long, low: long>")


def _merge_ranges(ranges: DataFrame, key: str) -> DataFrame:
    """Collect ``ranges`` per key, merging overlapping or adjacent ones with the same ``route``."""

    def merge_batch(batch: pa.RecordBatch) -> list:
        row_indices = pc.list_parent_indices(batch["ranges"]).to_numpy()
        route, start, end = (
            field.to_numpy() for field in batch["ranges"].flatten().flatten()
        )
        order = np.lexsort((start, route, row_indices))
        row_indices = row_indices[order]
        route = route[order]
        start = start[order]
        end = end[order]
        group_offset = np.cumsum(run_start_mask(row_indices, route)) << 32
        running_max_end = np.maximum.accumulate(group_offset + end)
        run_starts = np.flatnonzero(
            group_offset + start > np.append(0, running_max_end[:-1])
        )
        fields = (
            route[run_starts],
            start[run_starts],
            np.maximum.reduceat(end, run_starts),
        )
        merged = pa.StructArray.from_arrays(fields, ["route", "start", "end"])
        offsets = np.append(runs(row_indices[run_starts])[0], len(run_starts)).astype(
            np.int32
        )
        return [pa.ListArray.from_arrays(offsets, merged)]

    range_struct = struct(
        col("route").cast("long"), col("start").cast("int"), col("end").cast("int")
    )
    grouped = ranges.groupBy(key).agg(collect_set(range_struct).alias("ranges"))
    schema = "ranges array<struct<route: long, start: int, end: int>>"
    return grouped.select(
        key,
        apply_batch_udf(schema, merge_batch, ranges=col("ranges"))["ranges"].alias(
            "ranges"
        ),
    )


def _extract_passages(
    docs: DataFrame, candidate_ranges: DataFrame, width: int
) -> DataFrame:
    """Extract the bytes covered by each candidate range of windows, once per distinct row."""

    def slice_passage(text: bytes, route: int, start: int, end: int) -> tuple:
        return route, start, text[start : end + width - 1]

    def extract_batch(batch: pa.RecordBatch) -> list:
        rows = zip(batch["text"].to_pylist(), batch["ranges"].to_pylist())
        return [
            [[slice_passage(text, **span) for span in ranges] for text, ranges in rows]
        ]

    schema = "passages array<struct<route: long, start: long, passage: binary>>"
    passages = apply_batch_udf(
        schema, extract_batch, text=text_bytes(), ranges=col("ranges")
    ).alias("cut")
    keyed_docs = docs.select("doc_id", "text", _join_key().alias("row_key"))
    rows = keyed_docs.join(candidate_ranges.hint("merge"), "row_key").dropDuplicates(
        ["row_key"]
    )
    rows = rows.select("row_key", "doc_id", passages)
    return rows.selectExpr(
        "row_key.*", "bigint(doc_id) AS doc_id", "inline(cut.passages)"
    )


def _shards(
    docs: DataFrame, candidate_ranges: DataFrame, width: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Partition the passages into shards and return them with the shard count.

    A ``route`` too large for one shard is split into ``lanes`` salt buckets.
    """
    ranges = candidate_ranges.selectExpr("row_key.low AS row_id", "inline(ranges)")
    passage_bytes = expr(f"sum(end - start + {width - 1})")
    total_bytes = ranges.select(passage_bytes).first()[0] or 0
    shuffle_partitions = get_shuffle_partitions(docs.sparkSession)
    num_shards = min(
        total_bytes // shard_bytes + 1, _MAX_SHARDS_PER_PARTITION * shuffle_partitions
    )
    num_shards = max(
        num_shards, min(shuffle_partitions, total_bytes // _MIN_BUCKET_BYTES)
    )
    num_buckets = ceil(passage_bytes / (total_bytes // num_shards + 1)).alias("lanes")
    route_stats = ranges.groupBy("route").agg(
        num_buckets, expr(salt_bitmask()).alias("salts")
    )
    passages = _extract_passages(docs, candidate_ranges, width).withColumn(
        "row_id", col("low")
    )
    skewed_routes = Lookup.of(route_stats.filter("lanes > 1"))
    routed = skewed_routes.join(passages, ["route"], "left", same_keys=ranges).fillna(
        {"lanes": 1}
    )
    sharded = routed.repartition(num_shards, "route", pmod("low", "lanes"))
    return sharded.select("passage", *_LOCATION_COLUMNS), num_shards


def _classify_windows(
    suffixes: Iterable[tuple], locations: dict, width: int
) -> Iterator[np.ndarray]:
    """Yield windows that also occur in a smaller doc_id in this shard or need a cross-bucket check."""
    pending = np.zeros(0, np.int64)
    has_salted_keys = locations["lanes"].max(initial=1) > 1
    for positions, lcp in suffixes:
        positions = np.concatenate([pending, positions])
        matches_previous = np.concatenate([np.ones(len(pending), bool), lcp >= width])
        group_ids = np.cumsum(~matches_previous)
        is_candidate = (
            has_salted_keys | matches_previous | np.append(matches_previous[1:], True)
        )
        positions, group_ids, last_group_id = (
            positions[is_candidate],
            group_ids[is_candidate],
            group_ids[-1],
        )
        passage_indices = np.searchsorted(locations["end"], positions, "right")
        in_bounds = positions + width <= locations["end"][passage_indices]
        positions = positions[in_bounds]
        group_ids = group_ids[in_bounds]
        passage_indices = passage_indices[in_bounds]
        doc_ids, (run_starts, counts) = locations["doc_id"][passage_indices], runs(
            group_ids
        )
        is_repeat = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, run_starts), counts
        )
        # Carry over the last group: it may continue in the next block with a smaller doc_id.
        is_pending = (group_ids == last_group_id) & ~is_repeat
        should_emit = (
            is_repeat | (locations["lanes"][passage_indices] > 1) & ~is_pending
        )
        pending = positions[is_pending]
        yield make_records(
            _WINDOW_STATUS_DTYPE,
            key=positions[should_emit],
            is_repeat=is_repeat[should_emit],
        )
    num_buckets = locations["lanes"][
        np.searchsorted(locations["end"], pending, "right")
    ]
    yield make_records(_WINDOW_STATUS_DTYPE, key=pending[num_buckets > 1])


def _find_shard_duplicates(
    batches: Iterator[pa.RecordBatch], width: int, budget: MemoryBudget
) -> Iterator:
    """Yield byte ranges that duplicate an earlier document, and undecided ranges with their bytes."""
    text, total_bytes = SpillableArray(np.uint8, budget), 0
    locations = {
        name: SpillableArray(np.int64, budget)
        for name in [*_LOCATION_COLUMNS, "offset", "end"]
    }
    for batch in batches:
        offsets, data = unpack_binary_array(batch["passage"])
        text.append(data)
        for name in _LOCATION_COLUMNS:
            locations[name].append(batch[name].to_numpy())
        locations["offset"].append(total_bytes + offsets[:-1])
        locations["end"].append(total_bytes + offsets[1:])
        total_bytes += len(data)
    text, locations = text.finish(), {
        name: array.finish() for name, array in locations.items()
    }
    window_statuses = _classify_windows(
        sort_suffixes(text, width, budget), locations, width
    )
    for block in external_sort_by_key(window_statuses, _WINDOW_STATUS_DTYPE, budget):
        passage_indices = np.searchsorted(locations["end"], block["key"], "right")
        run_starts, counts = runs(
            block["key"] - np.arange(len(block)), block["is_repeat"], passage_indices
        )
        block, passage_indices, lengths = (
            block[run_starts],
            passage_indices[run_starts],
            counts + width - 1,
        )
        start = (
            locations["start"][passage_indices]
            + block["key"]
            - locations["offset"][passage_indices]
        )
        undecided = [
            None if is_repeat else text[offset : offset + length].tobytes()
            for (offset, is_repeat), length in zip(block.tolist(), lengths.tolist())
        ]
        doc_columns = {
            name: locations[name][passage_indices] for name in ("high", "low", "doc_id")
        }
        range_columns = {
            "start": start,
            "end": start + lengths,
            "undecided": pa.array(undecided, "binary"),
        }
        yield pa.record_batch(doc_columns | range_columns)


def _find_and_route_duplicates(
    batches: Iterator[pa.RecordBatch], width: int, budget: MemoryBudget
) -> Iterator:
    """Yield a shard's results with a new partition key that colocates equal undecided windows."""
    for results in _find_shard_duplicates(batches, width, budget):
        duplicates = results.filter(results["undecided"].is_null())
        yield duplicates.append_column(
            "route", pc.bit_wise_xor(duplicates["low"], duplicates["start"])
        )
        if len(undecided := results.drop_null()):
            for row_indices, offsets, route, passages in split_passages(
                undecided["undecided"], width
            ):
                doc_columns = {
                    name: undecided[name].take(row_indices)
                    for name in ("high", "low", "doc_id")
                }
                start = undecided["start"].to_numpy()[row_indices] + offsets
                range_columns = {
                    "start": start,
                    "end": start + pc.binary_length(passages).to_numpy(),
                }
                yield pa.record_batch(
                    doc_columns
                    | range_columns
                    | {"undecided": passages, "route": route}
                )


def _resolve_cross_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], width: int, budget: MemoryBudget
) -> Iterator:
    """Yield duplicate ranges found across salt buckets, plus those already confirmed in a shard."""
    confirmed_ranges = SpillableArray(_RANGE_DTYPE, budget)

    def iter_undecided_passages() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            duplicates, passages = (
                batch.filter(batch["undecided"].is_null()),
                batch.drop_null(),
            )
            confirmed_ranges.append(
                make_records(
                    _RANGE_DTYPE,
                    **{
                        name: duplicates[name].to_numpy() for name in _RANGE_DTYPE.names
                    },
                )
            )
            if len(passages):
                passages = passages.rename_columns({"undecided": "passage"})
                yield passages.append_column("lanes", pa.repeat(1, len(passages)))

    for results in _find_shard_duplicates(iter_undecided_passages(), width, budget):
        yield results.select(_RANGE_DTYPE.names)
    ranges = confirmed_ranges.finish()
    for offset in range(0, len(ranges), _RANGE_BATCH_SIZE):
        block = ranges[offset : offset + _RANGE_BATCH_SIZE]
        yield pa.record_batch(
            {name: np.array(block[name]) for name in _RANGE_DTYPE.names}
        )


def _find_duplicate_ranges(
    docs: DataFrame, width: int, shard_bytes: int, budget: MemoryBudget
) -> DataFrame:
    """Return the row_key and merged duplicate byte ranges of each row with duplicate substrings."""
    eligible_docs = docs.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {width}")
    columns = document_key(), row_key("text"), "doc_id", octet_length("text")
    rows = materialize(
        eligible_docs.select(*columns).toDF("row_key", "text_key", "doc_id", "end")
    )
    rows = rows.withColumn("row_id", col("row_key.low"))
    aggregations = (
        F.min(struct("doc_id", "row_key")),
        F.max("doc_id"),
        expr(salt_bitmask()),
    )
    distinct_texts = (
        rows.groupBy("text_key")
        .agg(*aggregations)
        .toDF("text_key", "first", "last_id", "salts")
    )
    duplicated_texts = Lookup.of(distinct_texts.filter("last_id > first.doc_id"))
    exact_duplicates = duplicated_texts.join(rows, ["text_key"]).filter(
        "doc_id > first.doc_id"
    )

    num_texts, total_bytes = rows.selectExpr(
        "count(*)", "coalesce(sum(end), 0)"
    ).first()
    shared_ranges = _merge_ranges(
        find_shared_runs(eligible_docs, width, num_texts, total_bytes), "content"
    )
    originals = distinct_texts.selectExpr(
        "text_key.high AS content", "first.row_key AS row_key"
    )
    candidate_ranges = materialize(
        originals.join(shared_ranges, "content").drop("content")
    )
    find_duplicates, resolve_duplicates = (
        partial(func, width=width, budget=budget)
        for func in (_find_and_route_duplicates, _resolve_cross_bucket_duplicates)
    )
    passages, num_shards = _shards(docs, candidate_ranges, width, shard_bytes)
    shard_results = passages.mapInArrow(
        find_duplicates, _SHARD_RESULT_SCHEMA
    ).repartition(num_shards, "route")
    ranges = shard_results.mapInArrow(resolve_duplicates, _DUPLICATE_RANGE_SCHEMA)
    ranges = ranges.selectExpr("struct(high, low) AS row_key", "start", "end")
    ranges = ranges.union(exact_duplicates.select("row_key", lit(0), "end"))
    return _merge_ranges(ranges.withColumn("route", lit(0)), "row_key")


def _remove_spans(batch: pa.RecordBatch) -> list:
    spans = [
        [(span["start"], span["end"]) for span in ranges or ()]
        for ranges in batch["ranges"].to_pylist()
    ]
    deduplicated_texts = []
    for text, removed_spans in zip(batch["text"].to_pylist(), spans):
        bounds = [0, *(offset for span in removed_spans for offset in span), len(text)]
        deduplicated_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return [spans, deduplicated_texts]


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    shard_bytes: int = 2**21,
    budget: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur in a smaller doc_id.

    Adds ``removed_spans``, the sorted and merged (start, end) UTF-8 byte ranges, and
    ``kept_bytes``, which may contain partial characters. Matches are evaluated against the original
    input and never span documents. Duplicates within a single doc_id are kept, so identical rows
    get the same result. Rows with a null doc_id are excluded from matching. Null text is treated as
    empty.

    ``shard_bytes`` is the target mean shard size per task. The shard count is capped at eight per
    shuffle partition, after which shards grow. ``budget`` limits the memory of each of a task's few
    queues and spillable arrays; the excess spills to disk. Neither setting affects the result.
    """
    if not 1 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be from 1 to {MAX_LCP}.")
    key_col = unique_column_name(docs, "row_key")
    ranges_col = unique_column_name(docs, "ranges")
    duplicate_ranges = _find_duplicate_ranges(
        docs, min_bytes, shard_bytes, budget
    ).toDF(key_col, ranges_col)
    docs = docs.withColumn(key_col, _join_key()).join(
        duplicate_ranges.hint("merge"), key_col, "left"
    )
    schema = "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    fields = apply_batch_udf(
        schema, _remove_spans, text=text_bytes(), ranges=col(ranges_col)
    )
    return with_struct_fields(docs, fields).drop(key_col, ranges_col)
