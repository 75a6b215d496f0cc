"""Deduplicate lines across documents using a sharded minimal perfect hash.

A single aggregation computes the document frequency of each line hash. Each shard of duplicate
hashes is stored as a perfect hash with arrays of fingerprints, counts and the doc_ids that keep each
line, about 20 bytes per line. Documents probe these arrays, so lines are never joined or shuffled.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from wearwise.llm.frames import (
    apply_batch_udf,
    document_key,
    with_struct_fields,
    join_by_row_key,
)
from wearwise.llm.perfect_hash import PerfectHash
from wearwise.operators.skew import broadcast_if_small, measure_size_bytes
from wearwise.session import get_broadcast_threshold, materialize, get_rows_per_task

# Dtypes of the arrays in a shard. Each array is serialized as one binary value.
_ARRAY_DTYPES = {
    "level_words": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_MIN_SHARDS = 16


@dataclass(frozen=True)
class LineIndex:
    """A materialized index with one row of serialized arrays per shard, and its build parameters."""

    shards: DataFrame
    n_shards: int
    min_chars: int
    min_documents: int


def _hash_lines(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """Return the 128-bit hash of each normalized line, or None if shorter than ``min_chars``."""
    keys = (line.strip() for line in (text or b"").lower().split(b"\n"))
    return [
        (
            xxhash.xxh3_128_digest(key)
            if len(key) >= 4 * min_chars
            or len(key.decode(errors="replace")) >= min_chars
            else None
        )
        for key in keys
    ]


def _split_hashes(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), ">u8").astype(np.uint64).reshape(-1, 2)


def _shard_id(n_shards: int) -> Column:
    return expr(f"bigint(conv(hex(substring(line_hash, 1, 4)), 16, 10)) % {n_shards}")


def _dedup_priority() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(-(2**63)))


def _get_distinct_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def compute_distinct_hashes(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        return [[sorted(set(_hash_lines(text, min_chars)) - {None}) for text in texts]]

    hashes_col = apply_batch_udf(
        "hashes array<binary>", compute_distinct_hashes, text=col("text").cast("binary")
    )
    hashes_df = docs.select(document_key(), _dedup_priority(), hashes_col).toDF(
        "row_key", "doc_id", "found"
    )
    return hashes_df.select(
        "row_key", "doc_id", explode("found.hashes").alias("line_hash")
    )


def _pack_shard(lines: pa.Table) -> pa.Table:
    keys = _split_hashes(lines["line_hash"].to_pylist())
    perfect_hash = PerfectHash.of(keys)
    order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(lines["documents"].to_numpy(), np.iinfo(np.uint32).max)
    by_slot = (
        values[order] for values in (keys[:, 1], counts, lines["keeper"].to_numpy())
    )
    arrays = zip(
        _ARRAY_DTYPES.items(), (perfect_hash.level_words, perfect_hash.words, *by_slot)
    )
    packed = {
        name: [values.astype(dtype).tobytes()] for (name, dtype), values in arrays
    }
    return pa.table({"shard": lines["shard"][:1], **packed})


class _IndexShard:
    def __init__(self, packed: dict):
        level_words, words, self.fingerprints, self.counts, self.keepers = (
            np.frombuffer(packed[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        self.perfect = PerfectHash(level_words, words)

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the (line key, doc_id) pairs to drop as duplicates."""
        slots = self.perfect.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


def build_line_index(
    docs: DataFrame, *, min_chars: int = 40, min_documents: int = 2
) -> LineIndex:
    """Index normalized lines of at least ``min_chars`` code points in ``min_documents`` or more rows.

    Less frequent lines need no slot because the fingerprint check rejects them. The index supports
    any threshold of at least ``min_documents``. The shard count is sized so each fits in one task.
    """
    aggregations = count("*").alias("documents"), F.max("doc_id").alias("keeper")
    lines = (
        _get_distinct_line_hashes(docs, min_chars)
        .groupBy("line_hash")
        .agg(*aggregations)
    )
    lines = materialize(lines.filter(col("documents") >= min_documents))
    n_shards = max(
        _MIN_SHARDS, lines.count() // get_rows_per_task(docs.sparkSession) + 1
    )
    schema = ", ".join(["shard long", *(f"{name} binary" for name in _ARRAY_DTYPES)])
    by_shard = lines.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
    shards = materialize(by_shard.applyInArrow(_pack_shard, schema))
    return LineIndex(shards, n_shards, min_chars, min_documents)


def _rewrite_texts(texts: list, hashes: list[list], drop_sets: list[set]) -> list[list]:
    deduped_texts, n_dropped = [], []
    for text, line_hashes, drop_hashes in zip(texts, hashes, drop_sets):
        n_dropped.append(sum(line_hash in drop_hashes for line_hash in line_hashes))
        if text and drop_hashes:
            lines = zip(text.split(b"\n"), line_hashes)
            text = b"\n".join(
                line for line, line_hash in lines if line_hash not in drop_hashes
            )
        deduped_texts.append(text)
    return [deduped_texts, [len(line_hashes) for line_hashes in hashes], n_dropped]


_REWRITE_SCHEMA = "text binary, n_lines long, n_dropped long"


@dataclass(frozen=True)
class _BroadcastProbe:
    """Remove duplicate lines map-side using a broadcast index."""

    packed: Broadcast
    n_shards: int
    min_chars: int
    min_documents: int

    @cached_property
    def _shards(self) -> dict[int, _IndexShard]:
        return {row["shard"]: _IndexShard(row) for row in self.packed.value}

    def __call__(self, batch: pa.RecordBatch) -> list[list]:
        texts = batch["text"].to_pylist()
        hashes = [_hash_lines(text, self.min_chars) for text in texts]
        probes = [
            (row, key)
            for row, line_hashes in enumerate(hashes)
            for key in line_hashes
            if key
        ]
        keys = _split_hashes([key for _, key in probes])
        doc_ids = batch["doc_id"].to_numpy()[[row for row, _ in probes]]
        shard_ids = (keys[:, 0] >> 32) % self.n_shards
        drop_sets = [set() for _ in texts]
        for shard_id, shard in self._shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            for probe_index in indices[
                shard.drops(keys[indices], doc_ids[indices], self.min_documents)
            ].tolist():
                row, key = probes[probe_index]
                drop_sets[row].add(key)
        return _rewrite_texts(texts, hashes, drop_sets)


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Find the line hashes to drop from each document by shuffling hashes to their index shards.

    Probes are salted, and each shard is replicated across enough salts for each group to fit in one
    task. This prevents skew even when a line appears in every document.
    """
    probes = _get_distinct_line_hashes(docs, index.min_chars)
    probes = materialize(probes.withColumn("shard", _shard_id(index.n_shards)))
    n_salts = ceil(count("*") / get_rows_per_task(docs.sparkSession)).alias("lanes")
    salt_counts = broadcast_if_small(probes.groupBy("shard").agg(n_salts))
    salt = pmod(xxhash64("row_key", "line_hash"), col("lanes"))
    salted_probes = probes.join(salt_counts, "shard").withColumn("lane", salt)
    replicated_shards = index.shards.join(salt_counts, "shard")
    replicated_shards = replicated_shards.withColumn(
        "lane", expr("explode(sequence(0L, lanes - 1))")
    )

    def probe_shard(probe_table: pa.Table, packed: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probe_table), bool)
        if len(probe_table) and len(packed):
            keys = _split_hashes(probe_table["line_hash"].to_pylist())
            doc_ids = probe_table["doc_id"].to_numpy()
            drop_mask = _IndexShard(packed.to_pylist()[0]).drops(
                keys, doc_ids, min_documents
            )
        return probe_table.select(["row_key", "line_hash"]).filter(drop_mask)

    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        replicated_shards.groupBy("shard", "lane")
    )
    duplicates_df = cogrouped.applyInArrow(
        probe_shard, probes.select("row_key", "line_hash").schema
    )
    return duplicates_df.groupBy("row_key").agg(collect_set("line_hash").alias("lost"))


def drop_duplicate_lines(
    docs: DataFrame, index: LineIndex, *, min_documents: int = 5
) -> DataFrame:
    """Remove indexed lines found in at least ``min_documents`` rows, except from the largest doc_id.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. Replaces ``text`` and adds ``n_lines`` (the original line count) and
    ``n_dropped``.

    A null text counts as one empty line and stays null. A text with all lines removed becomes empty.
    Duplicate rows are counted separately, and all rows with the largest doc_id keep the line. A null
    doc_id sorts lowest. If the index is too large to broadcast, it is probed with a shuffle instead,
    with the same result.
    """
    if min_documents < index.min_documents:
        raise ValueError(
            f"The index lacks lines of fewer than {index.min_documents} documents."
        )
    spark = docs.sparkSession
    text = col("text").cast("binary")
    min_chars = index.min_chars

    def rewrite_batch(batch: pa.RecordBatch) -> list[list]:
        texts = batch["text"].to_pylist()
        drop_lists = batch["lost"].to_pylist()
        hashes = [_hash_lines(text, min_chars) for text in texts]
        return _rewrite_texts(
            texts, hashes, [set(line_hashes or ()) for line_hashes in drop_lists]
        )

    if measure_size_bytes(index.shards) <= get_broadcast_threshold(spark):
        packed = spark.sparkContext.broadcast(index.shards.toArrow().to_pylist())
        probe = _BroadcastProbe(packed, index.n_shards, min_chars, min_documents)
        docs = with_struct_fields(
            docs,
            apply_batch_udf(
                _REWRITE_SCHEMA, probe, text=text, doc_id=_dedup_priority()
            ),
        )
    else:
        duplicates_df = _probe_with_shuffle(docs, index, min_documents)
        docs, result_col = join_by_row_key(docs, document_key(), duplicates_df)
        fields = apply_batch_udf(
            _REWRITE_SCHEMA, rewrite_batch, text=text, lost=col(result_col)["lost"]
        )
        docs = with_struct_fields(docs, fields).drop(result_col)
    return docs.withColumn("text", col("text").cast("string"))
