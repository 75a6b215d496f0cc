import numpy as np

from tests.support import MEASUREMENT_LIMITS


def compute_ranking_metrics(labels, scores) -> tuple[float, float]:
    """Compute average precision and ROC-AUC from the score ranks of the positive examples."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos = np.sort(scores[labels == 1])
    neg = np.sort(scores[labels == 0])
    tp, fp = (
        len(class_scores) - np.searchsorted(class_scores, pos)
        for class_scores in (pos, neg)
    )
    negatives_below = (
        np.searchsorted(neg, pos) + np.searchsorted(neg, pos, side="right")
    ) / 2
    return float(np.mean(tp / (tp + fp))), float(np.mean(negatives_below) / len(neg))


def _to_measurement_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([[row[name] for name in MEASUREMENT_LIMITS] for row in rows], float)


class LogisticProblem:
    """L2-regularized logistic regression on the given rows, with balanced class weights."""

    def __init__(self, rows: list[dict]) -> None:
        measurements = _to_measurement_matrix(rows)
        self.mean = measurements.mean(axis=0)
        self.scale = np.where(np.ptp(measurements, axis=0), measurements.std(axis=0), 1)
        self.x = self.design(rows)
        self.y = np.array([row["machine_failure"] for row in rows])
        self.weights = len(rows) / (2 * np.bincount(self.y)[self.y])

    def design(self, rows: list[dict]) -> np.ndarray:
        one_hot = [
            [row["product_type"] == category for category in "LMH"] for row in rows
        ]
        return np.hstack(
            [
                one_hot,
                (_to_measurement_matrix(rows) - self.mean) / self.scale,
                np.ones((len(rows), 1)),
            ]
        )

    def objective(self, beta) -> float:
        return float(
            np.dot(beta, beta) / 2
            + self.weights @ np.log1p(np.exp((1 - 2 * self.y) * (self.x @ beta)))
        )

    def minimizer(self) -> np.ndarray:
        """Fit the coefficients with damped Newton steps and assert the gradient is near zero."""
        beta = np.zeros(9)
        for _ in range(80):
            probabilities = 1 / (1 + np.exp(-self.x @ beta))
            gradient = beta + self.x.T @ (self.weights * (probabilities - self.y))
            hessian = np.eye(9) + self.x.T @ (
                self.x * (self.weights * probabilities * (1 - probabilities))[:, None]
            )
            beta = beta - np.linalg.solve(hessian, gradient) / 2
        assert np.abs(gradient).max() < 1e-6
        return beta

    def scores(self, rows: list[dict]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.design(rows) @ self.minimizer()))
