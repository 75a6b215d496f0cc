import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    query_documents,
    collect_and_check_passthrough,
)
from tests.support import assert_rows_equal, select_columns
from wearwise.catalog import load_reference_sql
from wearwise.llm.line_dedup import build_line_index, drop_duplicate_lines
from wearwise.llm.perfect_hash import PerfectHash
from wearwise.llm.queries import deduplicated_lines

FOOTER = "All rights reserved by nobody in particular."


@pytest.mark.parametrize("size", [0, 1, 2, 63, 50_000])
def test_perfect_hash_assigns_contiguous_slots(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 1
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) < 4 * size + 512
    assert all(-1 <= slot < size for slot in perfect_hash.slots(keys + np.uint64(1)))


def test_line_dedup_matches_brute_force(spark, any_limits):
    rows = [
        (i, f"{make_random_text(i, 12)}\n{FOOTER}\n{make_random_text(i % 60 - 99, 12)}")
        for i in range(270)
    ]
    rows += [
        (300 + i, f"\t{FOOTER.upper()} \r\n{'é' * 39}\n{'É' * 40}\n{FOOTER}\n")
        for i in range(5)
    ]
    rows += [
        (310, "é" * 40),
        (311, FOOTER),
        (None, FOOTER),
        *[(999, f"{FOOTER}\n{FOOTER}")] * 2,
    ]
    rows += [(None, make_random_text(-1, 20))] * 5 + [
        (312, "\n".join([FOOTER, "short"] * 20_000))
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS, 400))
    docs_df = make_documents_df(spark, rows)
    actual = collect_and_check_passthrough(
        drop_duplicate_lines(docs_df, build_line_index(docs_df))
    )
    expected = [
        {
            "doc_id": doc_id,
            "text": text and "\n".join(retained_lines),
            "n_lines": (text or "").count("\n") + 1,
            "n_dropped": (text or "").count("\n") + 1 - len(retained_lines),
        }
        for (doc_id, text), retained_lines in zip(
            rows, brute_force.deduplicate_lines(rows)
        )
    ]
    assert_rows_equal(select_columns(actual, *expected[0]), expected)


def test_index_is_reusable_only_for_higher_thresholds(spark):
    docs_df = make_documents_df(spark, [(doc_id, FOOTER) for doc_id in range(3)])
    index = build_line_index(docs_df)
    for threshold, expected_empty_count in [(3, 2), (4, 0)]:
        deduped_df = drop_duplicate_lines(docs_df, index, min_documents=threshold)
        assert deduped_df.filter("text = ''").count() == expected_empty_count
    with pytest.raises(ValueError):
        drop_duplicate_lines(docs_df, index, min_documents=1)


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        collect_and_check_passthrough(
            drop_duplicate_lines(docs_df, build_line_index(docs_df))
        )
        == []
    )


def test_corpus_matches_reference_sql_without_join(spark, corpus, plan_of):
    result_df = deduplicated_lines(spark, corpus)
    assert "Join" not in plan_of(result_df)
    assert_rows_equal(
        result_df, query_documents(corpus, load_reference_sql(deduplicated_lines))
    )
