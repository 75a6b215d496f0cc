"""A support vector machine with a gap-weighted subsequence kernel (Lodhi et al., 2002).

Two words are similar if they contain the same characters in the same order, adjacent or not. Each
gap decays a match by a constant factor, so a word with inserted characters stays similar to the
original. The SVM is fitted on a Nystroem approximation built from a few hundred landmark words
(Williams and Seeger, 2001).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wearwise.llm.arrays import find_matching_indices

# Code points are compared modulo this prime, which avoids collisions within a single alphabet.
_NUM_CHAR_CLASSES = 97
_WORD_BOUNDARY = "{"
_FEATURE_BATCH_SIZE = 2**17


def _iter_subsequence_features(words: Sequence[str], decay: float) -> Iterator[tuple]:
    """Yield (word indices, length-3 subsequence keys, weights, norms), batched by word length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    for length in np.unique(lengths).tolist():
        positions = np.arange(length)
        gap_weights = np.triu(
            decay ** np.abs(positions - positions[:, None] - 1.0), 1
        ).astype(np.float32)
        first, second, third = np.nonzero(
            gap_weights[:, :, None] * gap_weights[None, :, :]
        )
        weights = gap_weights[first, second] * gap_weights[second, third]
        group_indices = np.flatnonzero(lengths == length)
        num_batches = len(group_indices) * len(weights) // _FEATURE_BATCH_SIZE + 1
        for word_indices in np.array_split(group_indices, num_batches):
            padded_words = [
                f"{_WORD_BOUNDARY}{words[i]}{_WORD_BOUNDARY}"
                for i in word_indices.tolist()
            ]
            codes = (
                np.array(padded_words).view(np.int32).reshape(-1, length)
                % _NUM_CHAR_CLASSES
            )
            char_matches = self_kernel = (
                codes[:, :, None] == codes[:, None, :]
            ).astype(np.float32)
            for _ in range(2):
                self_kernel = char_matches * (gap_weights.T @ self_kernel @ gap_weights)
            codes = np.ascontiguousarray(codes.T)
            keys = (
                (codes * _NUM_CHAR_CLASSES**2)[first]
                + (codes * _NUM_CHAR_CLASSES)[second]
                + codes[third]
            )
            yield word_indices, keys, weights, np.sqrt(self_kernel.sum(axis=(1, 2)))


def _to_sparse_features(
    word_indices: np.ndarray, keys: np.ndarray, weights: np.ndarray, norms: np.ndarray
) -> tuple:
    """Convert a feature batch to COO arrays of subsequence key, word index and normalized value."""
    packed_coords, inverse = np.unique(
        keys.astype(np.int64) << 32 | word_indices, return_inverse=True
    )
    values = np.bincount(inverse.ravel(), (weights[:, None] / norms).ravel())
    return packed_coords >> 32, packed_coords & 0xFFFFFFFF, values


def compute_kernel_matrix(
    words: Sequence[str], landmarks: Sequence[str], decay: float
) -> np.ndarray:
    """Compute the normalized kernel between each word and landmark. Words must be non-empty."""
    landmark_features = [
        _to_sparse_features(*batch)
        for batch in _iter_subsequence_features(landmarks, decay)
    ]
    landmark_keys, columns, landmark_values = map(
        np.concatenate, zip(*landmark_features)
    )
    order = np.argsort(landmark_keys)
    matrix = np.zeros(len(words) * len(landmarks))
    landmark_keys = landmark_keys[order]
    columns = columns[order]
    landmark_values = landmark_values[order]
    for batch in _iter_subsequence_features(words, decay):
        keys, rows, values = _to_sparse_features(*batch)
        landmark_matches, word_matches = find_matching_indices(landmark_keys, keys)
        np.add.at(
            matrix,
            rows[word_matches] * len(landmarks) + columns[landmark_matches],
            values[word_matches] * landmark_values[landmark_matches],
        )
    return matrix.reshape(len(words), len(landmarks))


@dataclass(frozen=True)
class KernelSVM:
    """A fitted SVM. A word's margin is the weighted sum of its landmark kernel values plus bias."""

    landmarks: list[str]
    coefficients: list[float]
    bias: float
    decay: float

    @cached_property
    def _subsequence_weights(self) -> np.ndarray:
        """Weighted sum of landmark features, making scoring cost independent of landmark count."""
        feature_weights = np.zeros(_NUM_CHAR_CLASSES**3)
        coefficients = np.array(self.coefficients)
        for word_indices, keys, weights, norms in _iter_subsequence_features(
            self.landmarks, self.decay
        ):
            np.add.at(
                feature_weights,
                keys.ravel(),
                (weights[:, None] * coefficients[word_indices] / norms).ravel(),
            )
        return feature_weights

    def margins(self, words: Sequence[str]) -> np.ndarray:
        margins = np.full(len(words), self.bias)
        for word_indices, keys, weights, norms in _iter_subsequence_features(
            words, self.decay
        ):
            margins[word_indices] += (
                weights @ self._subsequence_weights.take(keys) / norms
            )
        return margins


def _minimize_squared_hinge(
    signed_features: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the primal squared hinge objective with Newton's method (Chapelle, 2007).

    ``signed_features`` holds the features multiplied by their labels.
    """

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - signed_features @ weights) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        is_support = signed_features @ weights < 1
        sqrt_costs = np.sqrt(costs[is_support])
        support = signed_features[is_support] * sqrt_costs[:, None]
        newton_weights = np.linalg.solve(
            support.T @ support + np.eye(len(weights)), sqrt_costs @ support
        )
        best_weights = min(
            (weights + (newton_weights - weights) / 2**i for i in range(8)),
            key=objective,
        )
        if objective(best_weights) > 0.999 * objective(weights):
            return best_weights
        weights = best_weights


def fit_kernel_svm(
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: list[str],
    decay: float,
) -> KernelSVM:
    """Fit an SVM on words labeled 1 or -1, with per-sample ``costs`` for margin violations."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks, decay)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = compute_kernel_matrix(words, landmarks, decay) @ whitening
    signed_features = np.column_stack([features, np.ones(len(words))]) * labels[:, None]
    *weights, bias = _minimize_squared_hinge(signed_features, costs).tolist()
    return KernelSVM(landmarks, (whitening @ weights).tolist(), bias, decay)
