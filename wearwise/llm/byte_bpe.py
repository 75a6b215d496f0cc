"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from wearwise.llm.arrays import lengths_to_offsets
from wearwise.llm.frames import (
    apply_batch_udf,
    decode_texts,
    text_bytes,
    with_struct_fields,
)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a character that ends a SPLIT_PATTERN match in any context: the last character before
# whitespace, or a letter or digit before punctuation.
SAFE_BOUNDARY = r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@\[-`{-~、。，！？])"

CHUNK_CHARS = 2**15


@dataclass(frozen=True)
class Vocabulary:
    """BPE rank file contents and text splitting patterns, serialized with the job.

    A custom ``pattern`` requires a ``boundary`` that is safe for that pattern.
    """

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN
    boundary: str = SAFE_BOUNDARY

    @classmethod
    def read(cls, path: str | Path, **split_options: str) -> "Vocabulary":
        return cls(Path(path).read_bytes(), **split_options)


def split_into_chunks(
    text: str, chunk_chars: int, boundary: str = SAFE_BOUNDARY
) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_chars`` characters."""
    start, search = 0, re.compile(boundary).search
    while boundary_match := search(text, start + chunk_chars - 1):
        yield text[start : boundary_match.end()]
        start = boundary_match.end()
    yield text[start:]


@dataclass(frozen=True)
class _Codec:
    vocabulary: Vocabulary

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = self.vocabulary.rank_file.split(b"\n")
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self.vocabulary.pattern)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encode_chunk(self, chunk: str, chunk_chars: int) -> np.ndarray:
        if len(chunk) <= 2 * chunk_chars:
            return self._splitting.encode_to_numpy(chunk, disallowed_special=())
        # tiktoken's regex engine overflows its stack on very long runs of one character class.
        pretokens = regex.findall(self.vocabulary.pattern, chunk)
        return np.concatenate(
            [self._unsplit.encode_to_numpy(pretoken) for pretoken in pretokens]
        )

    def encode(self, texts: list[str], chunk_chars: int) -> pa.Array:
        encoded_chunks, token_counts = [], []
        for text in texts:
            chunks = split_into_chunks(text, chunk_chars, self.vocabulary.boundary)
            ids = [self._encode_chunk(chunk, chunk_chars) for chunk in chunks]
            encoded_chunks += ids
            token_counts.append(sum(map(len, ids)))
        offsets = pa.array(lengths_to_offsets(token_counts), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(encoded_chunks).astype(np.int32)
        )

    def decode(self, ids: np.ndarray) -> bytes:
        return self._splitting.decode_bytes(ids.tolist())


def _to_id_arrays(id_lists: pa.Array) -> list[np.ndarray]:
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return np.split(id_lists.flatten().to_numpy(), offsets[1:-1])


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, *, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each document into a ``token_ids`` column. Null or empty text yields an empty array.

    Special-token strings are treated as ordinary text. Long texts are encoded in chunks of about
    ``chunk_chars`` characters, which does not affect the token IDs. No shuffle is required.
    """
    codec = _Codec(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [codec.encode(decode_texts(batch["text"]), chunk_chars)]

    return with_struct_fields(
        docs_df,
        apply_batch_udf("token_ids array<int>", encode_batch, text=text_bytes()),
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to raw bytes, which may start or end mid-character.

    A null array yields empty bytes. An out-of-vocabulary ID fails the job.
    """
    codec = _Codec(vocabulary)

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [[codec.decode(ids) for ids in _to_id_arrays(batch["ids"])]]

    return apply_batch_udf("raw binary", decode_batch, ids=token_ids)["raw"]


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, so each task needs only one Python worker and one vocabulary.

    Adds ``token_ids``, ``packed_ids`` (the IDs as little-endian uint32, the format that training
    jobs memory-map) and ``decoded`` (the decoded bytes).
    """
    codec = _Codec(vocabulary)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        id_lists = codec.encode(decode_texts(batch["text"]), CHUNK_CHARS)
        packed = [ids.astype("<u4") for ids in _to_id_arrays(id_lists)]
        return [
            id_lists,
            [ids.tobytes() for ids in packed],
            [codec.decode(ids) for ids in packed],
        ]

    schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_struct_fields(
        docs_df, apply_batch_udf(schema, round_trip_batch, text=text_bytes())
    )
