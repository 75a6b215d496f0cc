"""Exact token counts for every prefix of a text, with truncation and token budget helpers.

Tokens never span whitespace, so a prefix's count is the sum over its complete words and its
trailing partial word. ``prefix_bpe`` processes each distinct word once. Truncation and budget
queries then run on the stored counts in plain SQL, without a tokenizer.
"""

import string
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from wearwise.llm.arrays import build_binary_array, unpack_binary_array
from wearwise.llm.frames import apply_batch_udf, text_bytes, with_struct_fields
from wearwise.llm.prefix_bpe import PrefixCounter, check_supported

# Larger slices contain more words with common prefixes.
_SLICE_BYTES = 8 * 2**20
_CACHE_BYTES = 64 * 2**20
_BYTES_PER_CACHE_ENTRY = 120


def _find_word_starts(text_starts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Find offsets where tokenization can restart: whitespace, and punctuation after a letter."""

    def is_any_of(chars: str) -> np.ndarray:
        return np.isin(np.arange(256), list(chars.encode()))[data]

    is_start = np.append(is_any_of(string.whitespace), True)
    is_start[1:-1] |= is_any_of(".,;:!?")[1:] & is_any_of(string.ascii_letters)[:-1]
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


@dataclass
class _PrefixTokenCounter:
    tokenizer_json: str
    known: dict[bytes, bytes] = field(default_factory=dict)
    known_bytes: int = 0

    @cached_property
    def _counter(self) -> PrefixCounter:
        return PrefixCounter(self.tokenizer_json)

    def _steps(self, words: list[bytes]) -> pa.Array:
        if self.known_bytes > _CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        cache = self.known
        compute_deltas = self._counter.steps
        for word in sorted(word for word in words if word not in cache):
            cache[word] = compute_deltas(word.decode(errors="replace"))
            self.known_bytes += _BYTES_PER_CACHE_ENTRY + 3 * len(word)
        return pa.array([cache[word] for word in words], pa.large_binary())

    def __call__(self, batch: pa.RecordBatch) -> list:
        text_starts, data = unpack_binary_array(batch["text"])
        word_starts = _find_word_starts(text_starts, data)
        words = build_binary_array(word_starts, data).dictionary_encode()
        deltas = self._steps(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        delta_starts, deltas = unpack_binary_array(deltas.take(words.indices))
        offsets = delta_starts[np.searchsorted(word_starts, text_starts)] // 2
        counts = deltas.view(np.int16).astype(np.int32)
        for text_counts in np.split(counts, offsets[1:-1]):
            np.cumsum(text_counts, dtype=np.int32, out=text_counts)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), counts)]


def with_prefix_counts(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``prefix_tokens``, whose i-th element is the token count of the first i code points.

    Each count matches the tokenizers library's output for that prefix alone, without added special
    tokens. Counts are not monotonic, as a complete word often has fewer tokens than its prefixes.
    Null or empty text produces an empty array. No shuffle is required.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    check_supported(tokenizer_json)
    counter = _PrefixTokenCounter(tokenizer_json)
    counts = apply_batch_udf(
        "prefix_tokens array<int>", counter, _SLICE_BYTES, text=text_bytes()
    )
    return with_struct_fields(docs, counts)


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Count the tokens in the first ``num_chars`` code points, or in the whole text if shorter."""
    last_index = least(lit(num_chars), size("prefix_tokens")).cast("int") - 1
    return coalesce(get("prefix_tokens", last_index), lit(0)).cast("long")


def total_tokens() -> Column:
    return tokens_in_prefix(size("prefix_tokens"))


def chars_within_budget(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens."""
    lengths = transform("prefix_tokens", lambda count, i: when(count <= budget, i + 1))
    return coalesce(array_max(lengths), lit(0))


def truncate_to_budget(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate ``text`` and ``prefix_tokens`` to the longest prefix within the token budget.

    Nulls are preserved.
    """
    num_chars = chars_within_budget(budget)
    return docs.withColumns(
        {
            "text": left(col("text"), num_chars),
            "prefix_tokens": F.slice("prefix_tokens", 1, num_chars),
        }
    )
