import base64
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    sha256,
    read_corpus_texts,
    collect_and_check_passthrough,
)
from tests.support import assert_rows_equal
from wearwise.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    split_into_chunks,
)
from wearwise.llm.queries import RANK_FILE, bpe_round_trip


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return Vocabulary.read(tokenizer_folder / RANK_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    lines = map(bytes.split, vocabulary.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab'sl 1.!_\n\t\x1c\xa0漢。́", max_size=40), st.integers(1, 6))
def test_chunking_preserves_pretokenization(text, chunk_chars):
    chunk_matches = [
        regex.findall(SPLIT_PATTERN, chunk)
        for chunk in split_into_chunks(text, chunk_chars)
    ]
    assert sum(chunk_matches, []) == regex.findall(SPLIT_PATTERN, text)


def test_chunked_encoding_matches_unchunked_tiktoken(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 20_000),
        "z" * 5000,
        "漢字" * 900,
        "twice",
        "twice",
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "token_ids", lit("old")
    )
    rows = collect_and_check_passthrough(encode(docs, vocabulary, chunk_chars=16))
    assert len(rows) == len(texts)
    assert all(
        row["token_ids"] == library.encode_ordinary(row["text"] or "") for row in rows
    )


def test_long_texts_without_chunk_boundaries_round_trip(spark, vocabulary):
    docs = make_documents_df(spark, [(1, " " * 1_100_000 + "x"), (2, "ab" * 100_000)])
    decoded = decode(col("token_ids"), vocabulary)
    assert (
        encode(docs, vocabulary).filter(decoded == col("text").cast("binary")).count()
        == 2
    )


def test_decode_returns_raw_bytes_for_partial_utf8_character(
    spark, vocabulary, library
):
    partial_ids = library.encode_ordinary("𓀀")[:1]
    df = spark.createDataFrame([(partial_ids,), (None,), ([],)], "ids array<int>")
    actual = [
        decoded for (decoded,) in df.select(decode(col("ids"), vocabulary)).collect()
    ]
    assert actual == [b"\xf0", b"", b""]


def test_empty_table(spark, vocabulary):
    assert (
        collect_and_check_passthrough(encode(make_documents_df(spark, []), vocabulary))
        == []
    )


def test_corpus_round_trip(spark, corpus, library):
    def make_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)),
            "decoded_sha256": sha256(text.encode()),
        }

    assert_rows_equal(
        bpe_round_trip(spark, corpus),
        [make_expected_row(*row) for row in read_corpus_texts(corpus).items()],
    )
