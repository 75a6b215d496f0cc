"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is always low between a short item and a long document.
Items are therefore partitioned by size, and each partition is compared with document windows twice
the size of its smallest item. At containment t, each item MinHash matches some window with
probability at least t / 3, regardless of document length or the position of the shared shingles.
This bound determines the number of hashes. Every candidate is verified by exact shingle comparison.

An anchor is a shingle that produced one of an item's MinHashes. A window can only match a MinHash
if it contains that anchor, so windows without anchors are skipped with no loss of recall.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from wearwise.llm.arrays import (
    find_matching_indices,
    mix64,
    lengths_to_offsets,
    ranges,
    runs,
)
from wearwise.llm.frames import (
    apply_batch_udf,
    decode_texts,
    document_key,
    text_bytes,
    join_by_row_key,
)
from wearwise.session import get_broadcast_threshold, materialize

_ASCII_SEPARATORS = re.sub(rb"\w", b"", bytes(range(128)))
_TO_SPACES = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS))
_OTHER_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)
_SLICE_BYTES = 2**18
_MIN_BLOCK_BYTES = 2**14
# Compute several MinHashes per batch as long as their products and matches stay within this limit.
_VALUES_PER_BATCH = 2**16


@dataclass(frozen=True)
class ContainmentRule:
    """Flag a leak when a document contains at least ``threshold`` of an item's distinct shingles.

    ``miss_rate`` bounds the false negative probability for a leak at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range.")

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per MinHash, used to permute the shingle hashes."""
        n_hashes = math.ceil(
            math.log(self.miss_rate) / math.log(1 - self.threshold / 3)
        )
        return mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)

    @cached_property
    def inverses(self) -> np.ndarray:
        """Modular inverses of the multipliers, used to recover a shingle hash from its MinHash."""
        return np.array(
            [pow(factor, -1, 2**64) for factor in self.multipliers.tolist()], np.uint64
        )

    def shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        offsets = range(min(self.shingle_words, len(words)))
        return set(zip(*(islice(words, offset, None) for offset in offsets)))

    def hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes in input order and the shingle count per text."""
        word_hashes, lengths = _hash_words(texts)
        # Left-pad short texts with zeros to one full shingle. Padding does not affect the hash.
        padding = np.where(lengths > 0, np.maximum(self.shingle_words - lengths, 0), 0)
        hashes = word_hashes = np.insert(
            word_hashes, np.repeat(lengths_to_offsets(lengths)[:-1], padding), 0
        )
        for offset in range(1, self.shingle_words):
            hashes = hashes[:-1] * self.multipliers[0] + word_hashes[offset:]
        sizes = np.maximum(lengths + padding - self.shingle_words + 1, 0)
        return (
            mix64(hashes[ranges(lengths_to_offsets(lengths + padding)[:-1], sizes)]),
            sizes,
        )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, replace non-word characters with spaces and return trimmed UTF-8."""
    lower = text.lower()
    if not lower.isascii():
        lower = _OTHER_SEPARATOR.sub(" ", lower)
    return lower.encode().translate(_TO_SPACES).strip()


def _words(text: str) -> list[bytes]:
    return _normalize_text(text).split()


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and the word count per text, hashing each distinct word once."""
    # Use the system pool because Arrow's default pool would retain memory that later steps need.
    pool = pa.system_memory_pool()
    normalized = pa.array(
        [_normalize_text(text) or None for text in texts], pa.string(), memory_pool=pool
    )
    words = pc.ascii_split_whitespace(normalized, memory_pool=pool)
    encoded = pc.dictionary_encode(words.flatten().cast(pa.binary()), memory_pool=pool)
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()],
        words.value_lengths().fill_null(0).to_numpy(),
    )


def _compute_item_signatures(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute the MinHash signature and window width of each distinct item that contains words."""

    def compute_signatures(batch: pa.RecordBatch) -> list:
        shingles, sizes = rule.hashes(decode_texts(batch["text"]))
        shingle_sets = [
            np.unique(hashes)
            for hashes in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        ]
        signatures = [
            np.array(
                [(hashes * factor).min() for factor in rule.multipliers if len(hashes)]
            ).tobytes()
            for hashes in shingle_sets
        ]
        return [[2 ** len(hashes).bit_length() for hashes in shingle_sets], signatures]

    signature_col = apply_batch_udf(
        "width long, signature binary", compute_signatures, text=col("text")
    ).alias("signed")
    distinct_items = items.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    signatures_df = distinct_items.select("*", signature_col).select(
        "item_id", "text", "signed.*"
    )
    return signatures_df.filter("length(signature) > 0")


class _AnchorIndex:
    """Sorted anchor hashes with a Bloom-style prefilter that avoids most binary searches."""

    def __init__(self, hashes: np.ndarray):
        self.values = np.unique(hashes)
        self.mask = 2 ** (len(self.values).bit_length() + 5) - 1
        self.filter = np.zeros(self.mask + 1, bool)
        self.filter[self.values.view(np.int64) & self.mask] = True

    def likely(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all anchors in ``hashes``, with possible false positives."""
        return np.flatnonzero(self.filter.take(hashes.view(np.int64) & self.mask))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of exact anchor matches in ``hashes``."""
        candidates = self.likely(hashes)
        nearest = self.values.take(
            self.values.searchsorted(hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]


class _SizePartition:
    """Inverted index from MinHash to item for one size partition."""

    def __init__(self, item_indices: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self.values = signatures.ravel()[order]
        self.items = item_indices[order // signatures.shape[1]]
        self.most_matches = int(runs(self.values)[1].max())

    def find(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``minhashes`` and their matching item indices."""
        entries, query_indices = find_matching_indices(self.values, minhashes)
        return query_indices, self.items[entries]


@dataclass(frozen=True)
class _LeakSearcher:
    block: Broadcast
    rule: ContainmentRule

    def _signatures(self) -> np.ndarray:
        packed = b"".join(self.block.value["signature"].to_pylist())
        return np.frombuffer(packed, np.uint64).reshape(-1, len(self.rule.multipliers))

    @cached_property
    def _anchors(self) -> _AnchorIndex:
        return _AnchorIndex(self._signatures() * self.rule.inverses)

    @cached_property
    def _partitions(self) -> dict[int, _SizePartition]:
        widths = self.block.value["width"].to_numpy()
        signatures = self._signatures()
        return {
            width: _SizePartition(
                np.flatnonzero(widths == width), signatures[widths == width]
            )
            for width in np.unique(widths).tolist()
        }

    def _stretches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingle hashes, sizes and row indices of max-width windows with an anchor.

        Widths are powers of two, so every narrower window is nested in a max-width window.
        """
        hashes, sizes = self.rule.hashes(texts)
        anchors = self._anchors.find(hashes)
        offsets = lengths_to_offsets(sizes)
        rows = offsets.searchsorted(anchors, "right") - 1
        width = max(self._partitions, default=1)
        starts, unique_indices = np.unique(
            anchors - (anchors - offsets[rows]) % width, return_index=True
        )
        rows = rows[unique_indices]
        sizes = np.minimum(offsets[rows + 1] - starts, width)
        return hashes[ranges(starts, sizes)], sizes, rows

    def _windows(
        self, sizes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[_SizePartition, np.ndarray, np.ndarray]]:
        """Yield (partition, window offsets into the previous width's windows, row indices)."""
        prev_width = 1
        for width, partition in self._partitions.items():
            step = width // prev_width
            offsets = lengths_to_offsets(sizes)[:-1]
            sizes, prev_width = -(-sizes // step), width
            starts = np.repeat(offsets, sizes) + step * ranges(
                np.zeros_like(sizes), sizes
            )
            yield partition, starts, np.repeat(rows, sizes)

    def _candidates(self, texts: list[str]) -> set[tuple[int, int]]:
        hashes, sizes, rows = self._stretches(texts)
        if not len(hashes):
            return set()
        windows = list(self._windows(sizes, rows))
        pairs = set()
        max_matches = max(
            len(starts) * partition.most_matches for partition, starts, _ in windows
        )
        batch_size = max(_VALUES_PER_BATCH // max(len(hashes), max_matches), 1)
        for batch_start in range(0, len(self.rule.multipliers), batch_size):
            batch_slice = slice(batch_start, batch_start + batch_size)
            minhashes = hashes * self.rule.multipliers[batch_slice, None]
            for partition, starts, rows in windows:
                minhashes = np.minimum.reduceat(minhashes, starts, axis=1)
                candidates = self._anchors.likely(
                    minhashes * self.rule.inverses[batch_slice, None]
                )
                matches, items = partition.find(minhashes.take(candidates))
                pairs.update(
                    zip(rows[candidates[matches] % len(rows)].tolist(), items.tolist())
                )
        return pairs

    def __call__(self, batch: pa.RecordBatch) -> list:
        texts = decode_texts(batch["text"])
        items = self.block.value
        leaks = [[] for _ in texts]
        for row, pairs in groupby(sorted(self._candidates(texts)), itemgetter(0)):
            doc_shingles = self.rule.shingles(_words(texts[row]))
            candidates = items.take([item for _, item in pairs])
            for item_id, text in zip(
                candidates["item_id"].to_pylist(), decode_texts(candidates["text"])
            ):
                item_shingles = self.rule.shingles(_words(text))
                if (n_shared := len(item_shingles & doc_shingles)) / len(
                    item_shingles
                ) >= self.rule.threshold:
                    leaks[row].append((item_id, n_shared, len(item_shingles)))
        return [leaks]


def _scan_for_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Split the items into blocks small enough to broadcast and scan the corpus once per block."""
    spark = docs.sparkSession
    signatures_df = materialize(_compute_item_signatures(items, rule))
    size_bytes = (
        signatures_df.selectExpr("sum(length(text) + length(signature) + 24)").first()[
            0
        ]
        or 0
    )
    n_blocks = (
        size_bytes // max(get_broadcast_threshold(spark) // 2, _MIN_BLOCK_BYTES) + 1
    )
    leak_dfs = []
    for block_id in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        block = spark.sparkContext.broadcast(
            signatures_df.filter(in_block).toArrow().combine_chunks()
        )
        leaks_col = apply_batch_udf(
            _LEAKS_SCHEMA, _LeakSearcher(block, rule), _SLICE_BYTES, text=text_bytes()
        )
        scanned_df = docs.select(
            document_key().alias("row_key"), "doc_id", leaks_col.alias("found")
        )
        leak_dfs.append(
            materialize(scanned_df.select("row_key", "doc_id", inline("found.leaks")))
        )
        block.unpersist()
    return reduce(DataFrame.union, leak_dfs)


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row for each benchmark item (``item_id``, ``text``) found in each document.

    Output columns are doc_id, item_id, shared_shingles, item_shingles and containment (the exact
    ratio of the two counts). Words are case-insensitive runs of letters, digits and underscores.
    A text shorter than one shingle is treated as a single shingle, so such an item only matches a
    document with exactly the same words. Texts without words never match. Items are deduplicated,
    duplicate documents are reported separately, and null IDs are preserved.
    """
    containment = col("shared_shingles") / col("item_shingles")
    return (
        _scan_for_leaks(docs, items, rule)
        .drop("row_key")
        .withColumn("containment", containment)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``. Rows sharing a doc_id are checked independently."""
    leaks_df = _scan_for_leaks(docs, items, rule).groupBy("row_key").count()
    joined_df, result_col = join_by_row_key(docs, document_key(), leaks_df)
    return joined_df.filter(col(result_col).isNull()).drop(result_col)
