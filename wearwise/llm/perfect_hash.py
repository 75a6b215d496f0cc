"""A minimal perfect hash of 128-bit keys in about three bits per key (Limasset et al., 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wearwise.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


def _hash_to_bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A multi-level bitmap. Each key sets its bit on the first level where it has no collision."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct ``keys``, each a row of two unsigned 64-bit halves."""
        levels = []
        while len(keys):
            n_words = _BITS_PER_KEY * len(keys) // 64 + 1
            bit_indices = _hash_to_bit_index(keys, len(levels), n_words)
            is_unique = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_indices]]
        level_sizes = np.array([len(level) for level in levels], np.int64)
        return cls(level_sizes, np.concatenate([np.zeros(0, "<u8"), *levels]))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map the n known keys to slots 0 to n - 1. Unknown keys get -1 or an arbitrary slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            bit_indices = _hash_to_bit_index(keys[pending], level, n_words)
            word_indices = level_offset + bit_indices // 64
            mask = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
            is_set = self.words[word_indices] & mask != 0
            ranks = self._ones_before[word_indices] + np.bitwise_count(
                self.words[word_indices] & (mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots
