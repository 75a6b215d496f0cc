import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_corpus_texts,
    collect_and_check_passthrough,
)
from tests.support import assert_rows_equal
from wearwise.llm import token_counts
from wearwise.llm.prefix_bpe import PrefixCounter
from wearwise.llm.queries import COUNTING_TOKENIZER, token_totals

FRAGMENTS = [
    *"aelrstvdmAÉéß''!.<|>1٣½ \n\xa0İΣ漢😀̸̣́한ཱིÅ",
    *["the", "ing", "<|endoftext|>", "<|startoftext|", "<|ENDOFTEXT|>"],
]
# Combining marks of several classes: Latin, Thai, Arabic, decomposable and recent Unicode additions.
COMBINING_MARKS = [
    "\u0301\u0316\u0334",
    "\u0300\u0307\u0323\u0327\u0345\u0361",
    "\u0e38\u0e39\u0e48\u0e49",
    "\u064e\u064f\u0650\u0651",
    "\u0344\u0f73\u0f74\u0316",
    "\u0301\u0316" * 40 + "\u1df9\u1ac1",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_folder):
    return tokenizer_folder / COUNTING_TOKENIZER


@pytest.fixture(scope="module")
def count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module", params=[1, 256])
def counter(tokenizer_file, request):
    return PrefixCounter(tokenizer_file.read_text(), remembered=request.param)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(max_size=8)
)
def test_prefix_counts_match_reference_tokenizer(counter, count, text):
    actual = np.frombuffer(counter.steps(text), np.int16).cumsum().tolist()
    assert actual == [count(text[: end + 1]) for end in range(len(text))]


def test_long_word_has_low_memory_overhead(counter):
    word = "漢字と東京，" * 2000
    tracemalloc.start()
    counter.steps(word)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**20


@pytest.mark.parametrize("marks", COMBINING_MARKS, ids=range(len(COMBINING_MARKS)))
@pytest.mark.parametrize("base", ["", "e", "İ", "it'"])
def test_prefix_counts_match_reference_tokenizer_for_combining_marks(
    counter, count, base, marks
):
    # Synthetic text, deliberately corrupted for this test.
    text = base + "".join(random.Random(base).choices(marks, k=300)) + "'s" + marks
    actual = np.frombuffer(counter.steps(text), np.int16).cumsum().tolist()
    assert actual == [count(text[: end + 1]) for end in range(len(text))]


def test_counting_scales_linearly_with_mixed_combining_marks(
    counter, count, monkeypatch
):
    original_append, call_counts = counter._append, []

    def spy_append(prefix, char):
        call_counts[-1] += 1
        return original_append(prefix, char)

    monkeypatch.setattr(counter, "_append", spy_append)
    for size in (1000, 4000):
        call_counts.append(0)
        text = "e" + "".join(random.Random(size).choices(COMBINING_MARKS[1], k=size))
        assert np.frombuffer(counter.steps(text), np.int16).sum() == count(text)
    assert call_counts[1] < 5 * call_counts[0]


def test_prefix_counts_support_lookup_and_budget_truncation(
    spark, tokenizer_file, count
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 40),
        "internationalization, e.g.'s",
        "twice",
        "twice",
    ]
    docs_df = make_documents_df(spark, [(None, text) for text in texts])
    counts_df = token_counts.with_prefix_counts(docs_df, tokenizer_file)
    annotated_df = counts_df.withColumns(
        {
            "whole": counts_df.text,
            "all": counts_df.prefix_tokens,
            "of_9": token_counts.tokens_in_prefix(9),
        }
    )
    rows = collect_and_check_passthrough(
        token_counts.truncate_to_budget(annotated_df, 2)
    )
    assert len(rows) == len(texts)
    for row in rows:
        full_text = row["whole"] or ""
        expected_counts = [count(full_text[:end]) for end in range(len(full_text) + 1)]
        max_prefix_length = max(
            end for end, num_tokens in enumerate(expected_counts) if num_tokens <= 2
        )
        assert (row["all"], row["of_9"]) == (expected_counts[1:], count(full_text[:9]))
        assert row["text"] == (row["whole"] and full_text[:max_prefix_length])
        assert row["prefix_tokens"] == expected_counts[1 : max_prefix_length + 1]


def test_counts_tokens_in_very_long_words_and_texts(spark, tokenizer_file, count):
    texts = [
        "a" * 50_000,
        make_random_text(2, 8000).replace(" ", "") + "é",
        make_random_text(3, 500) * 200,
    ]
    texts.append("e" + "\N{COMBINING ACUTE ACCENT}" * 50_000)
    counts_df = token_counts.with_prefix_counts(
        make_documents_df(spark, enumerate(texts)), tokenizer_file
    )
    totals = dict(counts_df.select("doc_id", token_counts.total_tokens()).collect())
    assert totals == dict(enumerate(map(count, texts)))


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tokenizer_file):
    docs_df = make_documents_df(spark, [])
    assert (
        collect_and_check_passthrough(
            token_counts.with_prefix_counts(docs_df, tokenizer_file)
        )
        == []
    )
    with pytest.raises(ValueError):
        token_counts.with_prefix_counts(
            docs_df, tokenizer_file.with_name("byte_bpe_50k.json")
        )


def test_corpus_totals_match_reference_tokenizer(spark, corpus, count):
    expected = [
        {
            "doc_id": i,
            "n_bytes": len(text.encode()),
            "n_tokens": n,
            "over_limit": n > 2048,
        }
        for i, text, n in (
            (i, text, count(text)) for i, text in read_corpus_texts(corpus).items()
        )
    ]
    assert any(row["over_limit"] for row in expected)
    assert_rows_equal(token_totals(spark, corpus), expected)
