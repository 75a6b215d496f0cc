import bisect
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.corpora import (
    make_documents_df,
    read_corpus_texts,
    collect_and_check_passthrough,
)
from tests.support import collect_rows, read_parquet_rows
from wearwise.llm.queries import balanced_shards
from wearwise.llm.sharding import (
    Ring,
    assign_shards,
    ring_position,
    compute_shard_capacities,
    write_shards,
)


def assign_shards_sequentially(positions, ring, capacities):
    loads = [0] * len(capacities)
    assignments = []
    points = ring.points.tolist()
    for position in sorted(positions):
        node = home_node = bisect.bisect_left(points, position) % len(points)
        while loads[shard := ring.owners[node % len(points)]] == capacities[shard]:
            node += 1
        assignments.append((position, shard, loads[shard], ring.owners[home_node]))
        loads[shard] += 1
    return sorted(assignments)


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignments_match_sequential_consistent_hashing(spark, any_limits, slack):
    hot_key_rows = [(7, f"text {i}") for i in range(400)]
    edge_case_rows = [(None, None), (None, ""), (1, "x" * 10**6), *[(3, "same")] * 150]
    docs_df = make_documents_df(
        spark, [(doc_id, "t") for doc_id in range(650)] + hot_key_rows + edge_case_rows
    )
    assigned_df = assign_shards(docs_df, 5, virtual_nodes=3, slack=slack)
    rows = collect_and_check_passthrough(
        assigned_df.withColumn("at", ring_position("doc_id", ["text"]))
    )
    capacities = compute_shard_capacities(1203, 5, slack)
    expected = assign_shards_sequentially(
        [row["at"] for row in rows], Ring.of(5, 3), capacities
    )
    assert (
        sorted((r["at"], r["shard"], r["slot"], r["home_shard"]) for r in rows)
        == expected
    )
    assert len(rows) == 1203 and any(row["shard"] != row["home_shard"] for row in rows)


def test_adding_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(
            assign_shards(docs_df, num_shards, ties=[])
            .select("doc_id", "shard")
            .collect()
        )
        for num_shards in (16, 17)
    )
    assert (
        1 / 18 < sum(before[key] != after[key] for key in before) / len(before) < 2 / 17
    )


def test_corpus_shards_are_balanced_with_contiguous_slots(spark, corpus):
    rows = collect_rows(balanced_shards(spark, corpus))
    texts = read_corpus_texts(corpus)
    expected_digests = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in texts.items()
    ]
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected_digests
    )
    loads = Counter(row["shard"] for row in rows)
    assert (
        set(loads) == set(range(16)) and max(loads.values()) - min(loads.values()) == 1
    )
    expected_slots = [
        (shard, slot) for shard in range(16) for slot in range(loads[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_written_shards_are_sorted_by_slot(spark, out):
    write_shards(assign_shards(spark.range(90).toDF("doc_id"), 3, ties=[]), out)
    for shard in range(3):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        assert [
            row["slot"] for file in files for row in read_parquet_rows(file)
        ] == list(range(30))


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert (
        collect_and_check_passthrough(assign_shards(make_documents_df(spark, []), 4))
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)
