"""Brute-force NumPy reference implementations of the model and its evaluation metrics."""

import numpy as np


def standardized(
    values: np.ndarray, train_rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Standardize each column using the mean and standard deviation of the training rows."""
    train_values = values[train_rows]
    return (values - train_values.mean(0)) / np.where(
        np.ptp(train_values, axis=0) == 0, 1, train_values.std(0)
    )


def compute_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log odds. The last element of ``weights`` is the intercept."""
    return features @ weights[:-1] + weights[-1]


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability of label 1 for each row."""
    return np.exp(-np.logaddexp(0, -compute_logits(features, weights)))


def regularized_log_loss(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the summed log loss plus half the squared weights, excluding the intercept."""
    logits = compute_logits(features, weights)
    return (
        np.logaddexp(0, logits).sum()
        - labels @ logits
        + weights[:-1] @ weights[:-1] / 2
    )


def fit_optimal_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Find the weights that minimize ``regularized_log_loss`` using damped Newton steps."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        probs = predict_probabilities(features, weights)
        gradient = design_matrix.T @ (probs - labels) + penalty @ weights
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + penalty
        step = np.linalg.solve(hessian, gradient)
        candidates = (weights - step / 2**halvings for halvings in range(20))
        weights = min(
            candidates,
            key=lambda candidate: regularized_log_loss(features, labels, candidate),
        )
    return weights


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positive_scores = scores[labels == 1][:, None]
    negative_scores = scores[labels == 0]
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        )
    )


def average_precision(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean precision, using each positive row's score as an inclusive threshold."""
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )
