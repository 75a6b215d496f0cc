"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on sentences.

A sentence's margin is the maximum of its word margins, so the model is trained as a
multiple-instance SVM (Andrews et al., 2002): each sentence is represented by its highest-margin
word (the witness), and training alternates between fitting the SVM and selecting witnesses. A
text's score is a logistic function of its largest margins and its length.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    length,
    lit,
    struct,
    xxhash64,
    zip_with,
)

from wearwise.llm.arrays import lengths_to_offsets
from wearwise.llm.frames import (
    apply_batch_udf,
    decode_texts,
    text_bytes,
    with_struct_fields,
)
from wearwise.llm.string_kernel import KernelSVM, fit_kernel_svm
from wearwise.session import materialize

_NOT_LETTERS = re.compile(r"[^\w\s]+|[\d_]+")
_SPACED_LETTERS = re.compile(r" [^ ] [^ ](?: [^ ])+(?= )")
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_MAX_PIECE_LENGTH = 20
_STEM_LENGTH = 6
_TOP_MARGINS = 3
_HARD_WORDS_PER_PASS = 800
_WORD_CACHE_SIZE = 2**19


@dataclass(frozen=True)
class Training:
    """Training configuration.

    The SVM is fitted on a sample of at most ``max_texts`` distinct texts per label, taken in hash
    order until they reach ``max_bytes``. ``decay`` is the kernel's decay factor per skipped
    character, and ``cost`` is the penalty for a sentence that violates the margin.
    """

    max_texts: int = 4000
    max_bytes: int = 12 * 2**20
    landmarks: int = 512
    passes: int = 5
    decay: float = 0.6
    cost: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelSVM
    calibration: list[float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        payload = json.loads(text)
        return cls(KernelSVM(**payload["machine"]), payload["calibration"])


def words_of(text: str) -> list[str]:
    """Tokenize into lowercase, letter-only words. Join spaced-out letters and chunk long words."""
    normalized = f" {' '.join(_NOT_LETTERS.sub('', text.lower()).split())} "
    words = _SPACED_LETTERS.sub(
        lambda match: " " + match[0].replace(" ", ""), normalized
    ).split()
    if max(map(len, words), default=0) <= _MAX_PIECE_LENGTH:
        return words
    stride = _MAX_PIECE_LENGTH // 2
    return [
        word[start : start + _MAX_PIECE_LENGTH]
        for word in words
        for start in range(0, max(1, len(word) - stride), stride)
    ]


def _extract_stems(word: str) -> list[str]:
    padded = f" {word} "
    return [
        padded[i : i + _STEM_LENGTH]
        for i in range(max(1, len(padded) - _STEM_LENGTH + 1))
    ]


def _tokenize_sentences(text: str) -> list[tuple[str, ...]]:
    """Return the words of each sentence, interned to reduce the sample's memory usage."""
    sentences = map(words_of, _SENTENCE_END.split(text))
    return [tuple(map(sys.intern, words)) for words in sentences if words]


def _count_stems(texts: Iterable[list[tuple]], among: Counter | None = None) -> Counter:
    counts = Counter()
    for word, doc_freq in Counter(
        chain.from_iterable(set(chain(*text)) for text in texts)
    ).items():
        for stem in _extract_stems(word):
            if among is None or stem in among:
                counts[stem] += doc_freq
    return counts


def _label_sentences(
    toxic: Sequence[str], clean: Sequence[str]
) -> tuple[list, list[str], list]:
    """Return the toxic sentences, their initial witness words, and the clean sentences.

    Every sentence of a clean text is labelled clean. In a toxic text, only the few sentences whose
    words are most specific to toxic texts are labelled toxic. A one-sentence text keeps its label.
    """
    toxic, clean = list(map(_tokenize_sentences, toxic)), list(
        map(_tokenize_sentences, clean)
    )
    toxic_counts = _count_stems(toxic)
    clean_counts = _count_stems(clean, among=toxic_counts)
    scores = {
        word: max(
            toxic_counts[stem] / (clean_counts[stem] + 1)
            for stem in _extract_stems(word)
        )
        for word in set(chain.from_iterable(chain(*toxic)))
    }
    witnesses = {}
    for sentences in toxic:
        candidates = {words: max(words, key=scores.get) for words in sentences}
        top_k = sorted(candidates.items(), key=lambda item: -scores[item[1]])[
            :_TOP_MARGINS
        ]
        witnesses |= {
            words: word
            for words, word in top_k
            if 2 * scores[word] >= scores[top_k[0][1]]
        }
    return list(witnesses), list(witnesses.values()), list(chain(*clean))


class _SentenceIndex:
    def __init__(self, sentences: Sequence[Sequence[str]]):
        encoded = pa.array(
            chain.from_iterable(sentences), pa.string()
        ).dictionary_encode()
        self._words = encoded.dictionary.to_pylist()
        self._numbers = encoded.indices.to_numpy()
        self._starts = lengths_to_offsets([len(words) for words in sentences])[:-1]

    def worst_words(self, svm: KernelSVM) -> dict[str, int]:
        """Return the sentence count per witness word, in descending order of margin."""
        order = np.argsort(-svm.margins(self._words), kind="stable")
        witness_ranks = np.minimum.reduceat(
            np.argsort(order)[self._numbers], self._starts
        )
        ranks, counts = np.unique(witness_ranks, return_counts=True)
        return dict(
            zip((self._words[word_id] for word_id in order[ranks]), counts.tolist())
        )


def _fit_sentence_classifier(
    toxic: list, seed_words: list[str], clean: list, config: Training
) -> KernelSVM:
    svm = KernelSVM([], [], -1.0, config.decay)
    if not toxic or not clean:
        return svm
    witnesses, hard_negatives = Counter(seed_words), {}
    toxic = _SentenceIndex(toxic)
    clean = _SentenceIndex(clean)
    svm = KernelSVM(list(witnesses), list(witnesses.values()), 0.0, config.decay)
    for _ in range(config.passes):
        hard_negatives |= list(clean.worst_words(svm).items())[:_HARD_WORDS_PER_PASS]
        hardest = [
            word
            for _, word in sorted(
                zip(-svm.margins(list(hard_negatives)), hard_negatives)
            )
        ]
        top_witnesses = [
            word for word, _ in witnesses.most_common(config.landmarks // 2)
        ]
        landmarks = list(dict.fromkeys(top_witnesses + hardest))[: config.landmarks]
        labels = np.repeat([1, -1], [len(witnesses), len(hard_negatives)])
        costs = config.cost * np.array([*witnesses.values(), *hard_negatives.values()])
        svm = fit_kernel_svm(
            [*witnesses, *hard_negatives], labels, costs, landmarks, config.decay
        )
        witnesses = Counter(toxic.worst_words(svm))
    return svm


@dataclass
class _MarginFeatureExtractor:
    """Extract each text's top word margins, log length and bias term. Word margins are cached."""

    machine: KernelSVM
    known: dict[str, float] = field(default_factory=dict)

    def __call__(self, batch: pa.RecordBatch) -> list:
        texts = [words_of(text) for text in decode_texts(batch["text"])]
        encoded = pa.array(
            chain.from_iterable(texts), pa.large_string()
        ).dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known.clear()
        uncached = [word for word in words if word not in self.known]
        self.known.update(zip(uncached, self.machine.margins(uncached).tolist()))
        margins = np.array([self.known[word] for word in words])[
            encoded.indices.to_numpy()
        ]
        features = []
        for text_margins in np.split(
            margins.clip(-1, 1), lengths_to_offsets(list(map(len, texts)))[1:-1]
        ):
            top = np.sort(
                np.append(text_margins[text_margins > -1], [-1] * _TOP_MARGINS)
            )[-_TOP_MARGINS:]
            features.append([*top.tolist(), np.log1p(len(text_margins)) / 4, 1.0])
        return [features]


def _extract_margin_features(svm: KernelSVM) -> Column:
    svm_copy = KernelSVM(**asdict(svm))
    return apply_batch_udf(
        "evidence array<double>",
        _MarginFeatureExtractor(svm_copy),
        2**21,
        text=text_bytes(),
    )["evidence"]


def _sample_by_label(
    labelled_df: DataFrame, sizes_df: DataFrame, seed: int, config: Training
) -> DataFrame:
    """Sample the texts of each label in hash order, up to the configured count and byte limits."""
    sort_key = xxhash64(lit(seed), "content")
    is_sampled = lit(False)
    for label in (True, False):
        candidates = sizes_df.filter(col("toxic") == label).select(
            sort_key.alias("turn"), "bytes"
        )
        candidates = candidates.orderBy("turn").limit(config.max_texts).collect()
        byte_offsets = lengths_to_offsets([row.bytes for row in candidates])[:-1]
        if n_sampled := np.count_nonzero(byte_offsets < config.max_bytes):
            is_sampled |= (col("toxic") == label) & (
                sort_key <= candidates[n_sampled - 1].turn
            )
    return labelled_df.filter(is_sampled).select("text", "toxic").distinct()


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit Platt scaling: logistic regression on smoothed labels with balanced class weights."""
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    targets = np.where(is_toxic, class_sizes + 1, 1) / (class_sizes + 2)
    sample_weights = len(is_toxic) / (2 * class_sizes)
    coefs = np.zeros(_TOP_MARGINS + 2)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.eye(len(coefs))
        coefs -= np.linalg.solve(
            hessian, (sample_weights * (probs - targets)) @ features + coefs
        )
    return coefs.tolist()


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, rows_per_label: int = 8000
) -> DataFrame:
    """Sample texts for ``train``: at most ``rows_per_label`` doc_ids per label, in hash order.

    The ids are sampled first and broadcast, so a corpus of any size is scanned once, not shuffled.
    """
    ids_df = labels_df.select("doc_id", col("toxic").cast("int")).distinct()
    toxic_df, clean_df = (
        ids_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (1, 0)
    )
    sampled_df = docs_df.select("doc_id", "text").join(
        broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    return materialize(sampled_df.select("text", "toxic"))


def train(labelled_df: DataFrame, config: Training = Training()) -> ToxicityModel:
    """Fit a model to sentences or longer texts (``text``) labelled 1 or 0 (``toxic``).

    Other labels and nulls are ignored, and rows are deduplicated. Scores are calibrated on a second
    sample with the same limits. If either class is missing, the model scores every text with the
    smoothed toxic class prior, which is 0.5 for an empty table.
    """
    label = col("toxic").cast("int")
    labelled_df = labelled_df.filter(label.isin(0, 1)).select(
        "text", (label == 1).alias("toxic")
    )
    labelled_df = labelled_df.withColumn("content", xxhash64(text_bytes()))
    sizes_df = labelled_df.select(
        "toxic", "content", length(text_bytes()).alias("bytes")
    )
    sizes_df = materialize(sizes_df.distinct())
    n_toxic, n_clean = sizes_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not n_toxic or not n_clean:
        prior = [0.0] * (_TOP_MARGINS + 1) + [
            float(np.log((n_toxic + 1) / (n_clean + 1)))
        ]
        return ToxicityModel(KernelSVM([], [], -1.0, config.decay), prior)

    sample = (
        _sample_by_label(labelled_df, sizes_df, 0, config)
        .select(text_bytes().alias("text"), "toxic")
        .toArrow()
    )
    texts = sorted(zip(decode_texts(sample["text"]), sample["toxic"].to_pylist()))
    texts_by_label = (
        [text for text, is_toxic in texts if is_toxic == target]
        for target in (True, False)
    )
    svm = _fit_sentence_classifier(*_label_sentences(*texts_by_label), config)
    calibration_rows = sorted(
        _sample_by_label(labelled_df, sizes_df, 1, config)
        .select(_extract_margin_features(svm), "toxic")
        .collect()
    )
    return ToxicityModel(svm, _calibrate(*map(np.array, zip(*calibration_rows))))


def with_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1], computed from all words of ``text`` and no other column.

    A null or empty text is scored as containing no toxic words. Does not trigger a shuffle.
    """
    terms = zip_with(
        _extract_margin_features(model.machine),
        lit(model.calibration),
        lambda a, b: a * b,
    )
    logit = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return with_struct_fields(
        docs_df, struct(F.round(1 / (1 + exp(-logit)), 6).alias("score"))
    )
