"""Near-duplicate clustering with SimHash and multi-index hashing (Norouzi et al., 2012).

If two fingerprints are within the Hamming distance threshold, at least one of their segments is
within a smaller radius. Each distinct fingerprint therefore probes the index over a small Hamming
ball around each segment, and the candidates are then filtered by their full Hamming distance.
"""

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    min_by,
    struct,
    to_json,
)

from wearwise.llm.components import find_component_roots
from wearwise.llm.frames import (
    apply_batch_udf,
    document_key,
    text_bytes,
    join_by_row_key,
)
from wearwise.operators.skew import Lookup, salt_bitmask
from wearwise.session import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class SimHashRule:
    """Match texts whose word-shingle fingerprints differ in at most ``max_bits`` bits.

    ``segments`` and ``bucket_rows`` only affect performance. A probe returns at most
    ``bucket_rows`` entries; fingerprints in larger buckets are matched by a separate exact search.
    """

    shingle_words: int = 3
    max_bits: int = 2
    segments: int = 2
    bucket_rows: int = 64

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_bits < 0 or not 1 <= self.segments <= 64:
            raise ValueError(f"{self} is out of range.")

    def balls(self) -> list[tuple[range, int]]:
        """Return the bit range and search radius of each segment.

        Every matching pair is within the radius of at least one segment.
        """
        radius, remainder = divmod(self.max_bits, self.segments)
        bounds = [64 * segment // self.segments for segment in range(self.segments + 1)]
        return [
            (
                range(bounds[segment], bounds[segment + 1]),
                radius - (segment > remainder),
            )
            for segment in range(min(self.segments, self.max_bits + 1))
        ]


def _compute_simhash(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
        num_shingles = num_shingles + len(batch)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words is
    treated as one shingle. A text with no words has fingerprint zero.
    """

    def hash_batch(batch: pa.RecordBatch) -> list:
        return [
            np.array(
                [
                    _compute_simhash(text, shingle_words)
                    for text in batch["text"].to_pylist()
                ]
            )
        ]

    return apply_batch_udf("fingerprint long", hash_batch, text=text_bytes())[
        "fingerprint"
    ]


def _bitmask_literal(bits) -> str:
    value = sum(1 << bit for bit in bits)
    return f"{value - (value >> 63 << 64)}L"


def _bit_flip_masks(bits: range, radius: int) -> str:
    """Build a SQL array of all masks with at most ``radius`` of the given bits set."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return f"array({', '.join(map(_bitmask_literal, subsets))})"


def _find_midpoint_edges(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Connect all matching fingerprints with a bounded number of edges each, regardless of density.

    Every matching pair has a midpoint in Hamming space. All fingerprints within half the threshold
    of that point are linked to a single hub fingerprint, which matches each of them.
    """
    flip_masks = _bit_flip_masks(range(64), (max_bits + 1) // 2)
    probes = fingerprints.selectExpr("fingerprint", f"explode({flip_masks}) AS flip")
    hub = expr(f"min(if(bit_count(flip) <= {max_bits // 2}, fingerprint, NULL)) AS hub")
    neighbors = collect_list("fingerprint").alias("near")
    midpoints = probes.groupBy(expr("fingerprint ^ flip")).agg(hub, neighbors)
    return midpoints.filter("hub IS NOT NULL AND size(near) > 1").select(
        explode("near"), "hub"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return enough edges between matching fingerprints to connect every matching pair.

    The input ``fingerprint`` column must be distinct.
    """
    hamming_balls = rule.balls()
    segment_values = ", ".join(
        f"fingerprint & {_bitmask_literal(bits)}" for bits, _ in hamming_balls
    )
    entries = fingerprints.selectExpr(
        "fingerprint",
        "fingerprint AS row_id",
        f"posexplode(array({segment_values})) AS (segment, value)",
    )
    aggregations = F.count("*").alias("crowd"), expr(salt_bitmask()).alias("salts")
    buckets = entries.groupBy("segment", "value").agg(*aggregations)
    oversized_buckets = Lookup.of(buckets.filter(col("crowd") > rule.bucket_rows))
    entries = oversized_buckets.join(entries, ["segment", "value"], "left")
    index = entries.filter("crowd IS NULL").selectExpr(
        "segment", "value", "fingerprint AS other"
    )
    flip_masks = ", ".join(
        _bit_flip_masks(bits, radius) for bits, radius in hamming_balls
    )
    # Indexed entries only probe equal or lower values, since each pair needs to be found just once.
    probes = entries.selectExpr("*", f"explode(array({flip_masks})[segment]) AS flip")
    probes = probes.filter("crowd IS NOT NULL OR value ^ flip <= value")
    probes = probes.selectExpr("fingerprint", "segment", "value ^ flip AS value")
    candidates = probes.join(index, ["segment", "value"]).select("fingerprint", "other")
    edges = candidates.filter(
        f"bit_count(fingerprint ^ other) BETWEEN 1 AND {rule.max_bits}"
    )
    if not oversized_buckets.size_bytes:
        return edges
    dense_fingerprints = (
        entries.filter("crowd IS NOT NULL").select("fingerprint").distinct()
    )
    return edges.union(_find_midpoint_edges(dense_fingerprints, rule.max_bits))


def _cluster_documents(docs: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return each row's key, doc_id and fingerprint, with its cluster's ``root`` fingerprint."""
    columns = document_key(), "doc_id", fingerprint(rule.shingle_words)
    rows = materialize(docs.select(*columns).toDF("row_key", "doc_id", "fingerprint"))
    rows = rows.withColumn("row_id", col("row_key.low"))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(expr(salt_bitmask()).alias("salts"))
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, rule)
    ).withColumnRenamed("node", "fingerprint")
    rows = Lookup.of(fingerprints.join(roots, "fingerprint")).join(
        rows, ["fingerprint"], "left"
    )
    return rows.withColumn("root", coalesce("root", "fingerprint"))


def _with_cluster_minimum(clusters: DataFrame, value: Column) -> DataFrame:
    """Add ``least``, the minimum ``value`` in the row's cluster, or null for a singleton."""
    aggregations = F.min(value).alias("least"), expr(salt_bitmask()).alias("salts")
    cluster_stats = (
        clusters.groupBy("root")
        .agg(*aggregations, F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return Lookup.of(cluster_stats.drop("rows")).join(clusters, ["root"], "left")


def find_near_duplicate_clusters(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return each row's doc_id, ``fingerprint`` and ``component_id`` (its cluster's lowest doc_id).

    Exact duplicates are searched as a single fingerprint. Texts with no words are matched like any
    other. Rows with a null doc_id are clustered too but never supply the cluster ID, so a cluster
    containing only such rows has a null ``component_id``.
    """
    clusters = _with_cluster_minimum(_cluster_documents(docs, rule), col("doc_id"))
    return clusters.selectExpr(
        "doc_id", "fingerprint", "coalesce(least, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest doc_id, ordering nulls last.

    Ties are broken by content, and identical rows are deduplicated.
    """
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    near_duplicates = _with_cluster_minimum(
        _cluster_documents(docs, rule), sort_key
    ).filter("least IS NOT NULL")
    decisions = near_duplicates.groupBy(
        "row_key", expr("row_key = least.row_key AS wins")
    ).count()
    decisions = materialize(decisions.filter("NOT wins OR count > 1").drop("count"))
    flagged_docs, decision_col = join_by_row_key(docs, document_key(), decisions)
    unique_docs = flagged_docs.filter(col(decision_col).isNull()).drop(decision_col)
    if not decisions.filter("wins").count():
        return unique_docs
    tied_docs = flagged_docs.filter(col(decision_col)["wins"]).drop(decision_col)
    keyed_rows = tied_docs.select(
        document_key().alias("row_key"), struct("*").alias("row")
    )
    deduplicated = keyed_rows.groupBy("row_key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
