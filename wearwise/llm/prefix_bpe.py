"""Compute the token count of every prefix of a word with dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if BPE leaves every adjacent pair
unchanged (Berglund and van der Merwe, 2023). The encoding of a prefix is therefore that of a
shorter prefix plus the only compatible next token, and each additional byte costs a few lookups.
"""

import json
import math
import unicodedata
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, lru_cache, reduce
from itertools import groupby

from tokenizers import Tokenizer, pre_tokenizers

# Normalizers and pre-tokenization rules of the supported tokenizers.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PRETOKENIZE_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_SPACE, _DIGIT, _LETTER, _SIGN = range(4)
# Characters below this code point never combine with preceding characters.
_FIRST_COMBINING = "\N{COMBINING GRAVE ACCENT}"
# Marks with the lowest and highest combining classes.
_LOWEST_MARK = "\N{COMBINING TILDE OVERLAY}"
_HIGHEST_MARK = "\N{COMBINING GREEK YPOGEGRAMMENI}"

# Prefix states and byte nodes are both linked lists of tuples:
#   prefix: (token count, current pre-token kind, last byte node, last character, previous prefix)
#   node: (token count, last token, last byte, previous node)
_EMPTY = (0, _SPACE, None, "", None)


def check_supported(tokenizer_json: str) -> None:
    """Raise unless the tokenizer is a lowercasing byte-level BPE with an end-of-word suffix."""
    config = json.loads(tokenizer_json)
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizer = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    if (
        not config["model"].get("end_of_word_suffix")
        or [step["type"] for step in normalizers] != _NORMALIZERS
        or pre_tokenizer.get("pattern") != {"Regex": _PRETOKENIZE_PATTERN}
    ):
        raise ValueError(
            "Prefix counts need a lower-casing byte-level BPE with word ends."
        )


@dataclass
class _CombiningRun:
    """A run of characters of one combining class, with progress memoized by entry state."""

    mark_class: int
    chars: list[str]
    solved: dict[tuple, tuple[int, tuple]] = field(default_factory=dict)


@dataclass
class _CombiningSequence:
    """A normalized base character and its marks, sorted into one run per combining class."""

    normalize: Callable[[str], str]
    mark_class: Callable[[str], int]
    start: int
    end: int
    runs: list[_CombiningRun] = field(default_factory=list)

    def extend(self, word: str, end: int) -> None:
        """Consume ``word`` up to ``end``, appending marks to existing runs where possible."""
        # Skip single-mark runs: the mark may be the dot produced by lowercasing a dotted capital I.
        extendable_runs = {
            run.mark_class: run
            for run in self.runs
            if run.mark_class and run.chars[1:2]
        }
        new_chars, self.end = self.normalize(word[self.end : end]), end
        if all(self.mark_class(char) in extendable_runs for char in new_chars):
            for char in new_chars:
                extendable_runs[self.mark_class(char)].chars.append(char)
        else:
            normalized = (
                self.normalize(word[self.start : end]) if self.runs else new_chars
            )
            self.runs = [
                _CombiningRun(mark_class, list(chars))
                for mark_class, chars in groupby(normalized, self.mark_class)
            ]


def _truncate_chain(chain: tuple | None, depth: int) -> tuple | None:
    """Copy a prefix state or byte node, keeping at most ``depth`` predecessors."""
    return chain and (
        *chain[:-1],
        _truncate_chain(chain[-1], depth - 1) if depth else None,
    )


class PrefixCounter:
    """Counts tokens word by word, reusing states for the prefix shared with the previous word.

    States are retained for the first ``remembered`` characters of a word and about as many of the
    most recent ones, so for text without word breaks only the counts keep growing in memory.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 256):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._origins = {
            "".join(pair): (rank, *pair) for pair, rank in self._ranks.items()
        }
        self._tokens = set(model["vocab"])
        self._word_end = model["end_of_word_suffix"]
        self._specials = tuple(token["content"] for token in config["added_tokens"])
        self._special_ends = {special[-1] for special in self._specials}
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._normal_form, self._describe = cache(self._normalize), cache(
            self._kind_and_bytes
        )
        self._may_follow = lru_cache(2**17)(self._stays_apart)
        self._mark_class = cache(self._combining_class)
        self._contractions = {
            contraction: len(tokenizer.encode(contraction, add_special_tokens=False))
            for contraction in _CONTRACTIONS
        }
        self._remembered, self._longest_token = remembered, max(map(len, self._tokens))
        # Each entry is (prefix, start of its last combining sequence, prefix at that start).
        self._word = ""
        self._states = [(_EMPTY, 0, _EMPTY)]
        self._steps = array("h")

    def _stays_apart(self, left: str, right: str) -> bool:
        """Return whether BPE preserves the boundary between two tokens.

        Undoes their merges in reverse order, checking for an earlier merge across the boundary.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, inner_left = self._origins.get(left, (-1, "", ""))
            right_rank, inner_right, _ = self._origins.get(right, (-1, "", ""))
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False

    def _kind_and_bytes(self, char: str) -> tuple[int, str]:
        """Return a character's kind and byte-level symbols.

        Uses the tokenizer, since its Unicode tables may differ from Python's.
        """
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        kind = {0: _SPACE, 1: _SIGN, 2: _DIGIT}[len(self._split(char * 2))]
        if kind == _SIGN and len(self._split("x" + char)) == 1:
            kind = _LETTER
        return kind, byte_level.pre_tokenize_str(char)[0][0]

    def _extend(self, node: tuple, byte: str) -> tuple:
        token, prev_node = byte, node
        while (
            token not in self._tokens
            or prev_node[1]
            and not self._may_follow(prev_node[1], token)
        ):
            token = prev_node[2] + token
            prev_node = prev_node[3]
        return prev_node[0] + 1, token, byte, node

    def _append(self, prefix: tuple, char: str) -> tuple:
        """Return the prefix state after appending one normalized character."""
        count, current_kind, node, last_char, prev_prefix = prefix
        kind, symbols = self._describe(char)
        if kind == _SPACE:
            return count, kind, None, char, prefix
        if last_char == "'" or prev_prefix and prev_prefix[3] == "'":
            candidate = last_char + char
            base_prefix = prev_prefix
            if last_char != "'":
                candidate = "'" + candidate
                base_prefix = prev_prefix[4]
            if candidate in self._contractions and base_prefix[1] != _SIGN:
                return (
                    base_prefix[0] + self._contractions[candidate],
                    _SPACE,
                    None,
                    char,
                    prefix,
                )
        if kind != current_kind or kind == _DIGIT:
            node = (count, "", "", None)
        else:
            # The pre-token continues, so re-encode its last byte without the end-of-word suffix.
            node = self._extend(node[3], node[2][0])
        for byte in symbols[:-1]:
            node = self._extend(node, byte)
        node = self._extend(node, symbols[-1] + self._word_end)
        return node[0], kind, node, char, prefix

    def _shifted(self, prefix: tuple, delta: int) -> tuple:
        """Copy a prefix that ends in marks, pruning history and adding ``delta`` to its counts."""

        def shift_counts(node: tuple | None, depth: int) -> tuple | None:
            return node and (
                node[0] + delta,
                *node[1:3],
                shift_counts(node[3], depth - 1) if depth else None,
            )

        count, kind, node, char, _ = prefix
        return (
            count + delta,
            kind,
            shift_counts(node, self._longest_token + 1),
            char,
            None,
        )

    def _append_run(self, prefix: tuple, run: _CombiningRun) -> tuple:
        """Return the prefix state after a run, resuming from progress memoized for an equal state.

        Normalization inserts a mark of a lower class before the run. Beyond the run's first few
        marks, this usually changes only the counts, so the rest need not be recomputed.
        """
        stride = self._longest_token
        prefix = reduce(self._append, run.chars[:stride], prefix)
        if len(run.chars) <= stride:
            return prefix
        entry_state = self._shifted(prefix, -prefix[0])
        n_processed, state = run.solved.get(entry_state, (stride, entry_state))
        for pos in range(n_processed, len(run.chars), stride):
            state = self._shifted(
                reduce(self._append, run.chars[pos : pos + stride], state), 0
            )
        run.solved[entry_state] = len(run.chars), state
        return self._shifted(state, prefix[0])

    def _combining_class(self, char: str) -> int:
        """Return the first NFD code point's combining class; 0 if not a mark to the tokenizer."""
        mark = unicodedata.normalize("NFD", char)[0]
        probe = _HIGHEST_MARK + mark + _LOWEST_MARK
        return unicodedata.combining(mark) if self._normalize(probe) != probe else 0

    def _is_blocked(self, prev_char: str, marks: str) -> bool:
        """Return whether marks follow one of the same class, and so cannot reorder or compose."""
        classes = set(map(self._mark_class, prev_char + marks))
        return bool(prev_char) and len(classes) == 1 and classes != {0}

    def _merges(self, sequence: str, char: str) -> bool:
        return self._normalize(sequence + char) != self._normalize(
            sequence
        ) + self._normal_form(char)

    def _without_history(self, prefix: tuple) -> tuple:
        """Prune a prefix's history to the lookback needed by the longest token and contraction."""
        count, kind, node, char, prev_prefix = prefix
        return (
            count,
            kind,
            _truncate_chain(node, self._longest_token + 1),
            char,
            _truncate_chain(prev_prefix, 1),
        )

    def steps(self, word: str) -> bytes:
        """Return the token count delta for each character, packed as 16-bit integers."""
        states = self._states
        deltas = self._steps
        max_cached_chars = self._remembered
        common_length = 0
        for char, cached_char in zip(word, self._word):
            if char != cached_char:
                break
            common_length += 1
        del states[common_length + 1 :], deltas[common_length:]
        (prefix, start, start_prefix), sequence = states[-1], None
        for pos in range(common_length, len(word)):
            char, count = word[pos], prefix[0]
            normalized = self._normal_form(char)
            if char < _FIRST_COMBINING:
                start, start_prefix = pos, prefix
            elif not self._mark_class(char) and not self._merges(word[start:pos], char):
                start, start_prefix = pos, prefix
            elif not self._is_blocked(prefix[3], normalized):
                if sequence is None or sequence.start != start:
                    sequence = _CombiningSequence(
                        self._normalize, self._mark_class, start, start
                    )
                sequence.extend(word, pos + 1)
                normalized = ""
                prefix = reduce(self._append_run, sequence.runs, start_prefix)
            for normalized_char in normalized:
                prefix = self._append(prefix, normalized_char)
            for special in self._specials if char in self._special_ends else ():
                if word.endswith(special, 0, pos + 1):
                    prefix = (
                        count - sum(deltas[pos + 1 - len(special) :]) + 1,
                        *_EMPTY[1:],
                    )
                    start, start_prefix = pos + 1, prefix
            deltas.append(prefix[0] - count)
            if pos < max_cached_chars:
                states.append((prefix, start, start_prefix))
            elif pos % max_cached_chars == 0:
                prefix = self._without_history(prefix)
        self._word = word[:max_cached_chars]
        return deltas.tobytes()
