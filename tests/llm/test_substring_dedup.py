import os
import re
import tracemalloc
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    sha256,
    read_corpus_texts,
    collect_and_check_passthrough,
)
from tests.support import assert_rows_equal, select_columns
from wearwise.llm.arrays import stable_argsort
from wearwise.llm.induced_sort import sort_suffixes
from wearwise.llm.passages import split_passages
from wearwise.llm.queries import deduplicated_substrings
from wearwise.llm.spill import MemoryBudget, PriorityQueue, concat_with_spill
from wearwise.llm.substring_dedup import remove_repeated_substrings


def test_priority_queue_preserves_order_after_spill():
    priorities = np.random.default_rng(1).integers(9, size=5000)
    popped = []
    with closing(PriorityQueue(np.int64, MemoryBudget(4096))) as queue:
        for batch in np.split(np.arange(5000), 50):
            queue.push(batch, priorities[batch])
        while queue.lowest() is not None:
            popped += queue.pop().tolist()
    assert popped == np.argsort(priorities, kind="stable").tolist()


@settings(max_examples=120, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"abaab", b"cccc", b"\x00", b"\xff"]),
        max_size=40,
    ),
    st.integers(1, 4),
    st.sampled_from([1, 3, 50]),
    st.sampled_from([64, 4096, 2**20]),
)
def test_suffix_array_and_lcp_match_naive_sort(parts, repeats, max_lcp, memory):
    text = b"".join(parts) * repeats
    blocks = sort_suffixes(np.frombuffer(text, np.uint8), max_lcp, MemoryBudget(memory))
    actual = [
        pair for block in blocks for pair in zip(*(column.tolist() for column in block))
    ]
    suffixes = sorted((text[offset:] for offset in range(len(text))), reverse=True)
    assert actual == [
        (
            len(text) - len(suffix),
            min(max_lcp, len(os.path.commonprefix([previous, suffix]))),
        )
        for previous, suffix in zip([b"", *suffixes], suffixes)
    ]


@pytest.mark.parametrize("memory", [2**13, 2**16, 2**18, 2**25])
def test_suffix_order_is_independent_of_recursion_depth(memory):
    text = (
        make_random_text(2, 300) * 3
        + "ab" * 400
        + make_random_text(2, 200)
        + "abaab" * 90
    ).encode()
    blocks = sort_suffixes(np.frombuffer(text, np.uint8), 50, MemoryBudget(memory))
    actual = np.concatenate([positions for positions, _ in blocks]).tolist()
    assert actual == sorted(
        range(len(text)), key=lambda offset: text[offset:], reverse=True
    )


@pytest.mark.parametrize("scale", [1, 2**58])
def test_argsort_is_stable_for_small_and_large_values(scale):
    values = np.random.default_rng(2).integers(16, size=999) * scale
    assert stable_argsort(values).tolist() == sorted(range(999), key=values.__getitem__)


def test_sort_peak_memory_is_below_suffix_array_size():
    text = (make_random_text(1, 40_000) * 3).encode()
    budget = MemoryBudget(2**20)
    mapped_text = concat_with_spill(
        [np.frombuffer(text, np.uint8)], np.uint8, MemoryBudget(2**10)
    )
    sampled_suffixes, position_sum = [], 0
    tracemalloc.start()
    try:
        for positions, _ in sort_suffixes(mapped_text, 50, budget):
            sampled_suffixes.append(text[positions[0] :][:60])
            position_sum += int(positions.sum())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sampled_suffixes == sorted(
        sampled_suffixes, reverse=True
    ) and position_sum == sum(range(len(text)))
    assert peak_bytes < 8 * len(text)


@pytest.mark.parametrize("width", [50, 7])
def test_substring_dedup_matches_brute_force(spark, any_limits, width):
    shared_text = make_random_text(-1, 40)
    boundary_text = "0123456789" * 5
    rows = [
        (
            i,
            f"{make_random_text(i, 9)} {shared_text[i % 7 :]} {make_random_text(1000 + i, 9)}",
        )
        for i in range(10, 260)
    ]
    rows += [
        (1, boundary_text[:width]),
        (2, f"<{boundary_text[:width]}>"),
        (3, f"<{boundary_text[: width - 1]}>"),
    ]
    rows += [
        (4, make_random_text(-2, 30) * 3),
        (5, "x" * 900),
        (6, "x" * 60),
        (-8, "é" * 40),
        (7, "a" + "é" * 30),
    ]
    rows += [
        (300, make_random_text(-3, 12_000)),
        (301, make_random_text(-3, 12_000).replace("ab", "ba")),
    ]
    rows += [
        (400, shared_text),
        (400, shared_text),
        (400, make_random_text(-4, 30)),
        (401, make_random_text(-4, 30)),
        (None, shared_text),
    ]
    rows += [
        (None, make_random_text(-5, 30)),
        *[(402, make_random_text(-5, 30))] * 2,
        (402, make_random_text(-5, 31)),
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS * 2, 500))
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows),
        min_bytes=width,
        shard_bytes=30_000,
        budget=MemoryBudget(2**18),
    )
    expected = [
        {
            "doc_id": i,
            "removed_spans": [{"start": start, "end": end} for start, end in spans],
            "kept_bytes": kept_bytes,
        }
        for (i, _), (spans, kept_bytes) in zip(
            rows, brute_force.remove_duplicate_substrings(rows, width)
        )
    ]
    assert_rows_equal(
        select_columns(collect_and_check_passthrough(result_df), *expected[0]), expected
    )


@pytest.mark.parametrize("width", [50, 7, 1])
def test_passages_cover_each_window_once_with_consistent_routing_keys(width):
    shared_text = make_random_text(-1, 60)
    texts = [
        f"{make_random_text(i, 9)} {shared_text[i % 7 :]} {'x' * 70}".encode()
        for i in range(90)
    ]
    window_positions, routing_keys = [], {}
    for *metadata_columns, passages in split_passages(pa.array(texts), width):
        for row_index, start, routing_key, passage in zip(
            *metadata_columns, passages.to_pylist()
        ):
            assert texts[row_index].startswith(passage, start)
            for offset in range(len(passage) - width + 1):
                assert (
                    routing_keys.setdefault(
                        passage[offset : offset + width], routing_key
                    )
                    == routing_key
                )
                window_positions.append((row_index, start + offset))
    assert window_positions == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - width + 1)
    ]


def test_deduplicates_near_duplicates_without_exploding_windows(spark, plan_of):
    shared_text = make_random_text(-1, 150)
    rows = [
        (i, f"{shared_text[: 3 * i]}<{i}>{shared_text[3 * i :]}") for i in range(300)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), shard_bytes=30_000
    )
    assert "explode(sequence(0, coalesce((length(" not in plan_of(result_df)
    expected = [
        {"doc_id": i, "kept_bytes": kept_bytes}
        for i, (_, kept_bytes) in enumerate(
            brute_force.remove_duplicate_substrings(rows, 50)
        )
    ]
    assert_rows_equal(
        select_columns(collect_and_check_passthrough(result_df), *expected[0]), expected
    )


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert (
        collect_and_check_passthrough(
            remove_repeated_substrings(make_documents_df(spark, []))
        )
        == []
    )
    with pytest.raises(ValueError):
        remove_repeated_substrings(make_documents_df(spark, []), min_bytes=0)


def test_corpus_dedup_matches_brute_force_and_shuffles_text_once(
    spark, corpus, plan_of
):
    rows = list(read_corpus_texts(corpus).items())
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": sha256(kept_bytes),
        }
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force.remove_duplicate_substrings(rows, 50)
        )
    ]
    result_df = deduplicated_substrings(spark, corpus)
    assert_rows_equal(result_df, expected)
    assert re.search(
        r"ReusedExchange.*\nOutput \[3\]: \[doc_id\S+ text\S+ row_key",
        plan_of(result_df),
    )
