"""Logistic regression on sparse binary features."""

from collections import deque

import numpy as np

from fleettune.llm.arrays import row_sums

MAX_ITERATIONS = 200
# Number of recent steps that L-BFGS uses to approximate the curvature.
_LBFGS_HISTORY_SIZE = 10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the summed log loss plus ``l2_penalty`` times half their squared norm.

    ``features`` and ``offsets`` hold each row's feature indices in CSR layout. A feature that is present has the value
    ``scales[feature]``.
    """
    row_lengths = np.diff(offsets)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = row_sums((params[:-1] * scales).take(features), offsets) + params[-1]
        errors = sigmoid(logits) - labels
        gradient = np.append(
            np.bincount(features, errors.repeat(row_lengths), len(scales)) * scales,
            errors.sum(),
        )
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + l2_penalty * params @ params / 2,
            gradient + l2_penalty * params,
        )

    params, history = np.zeros(len(scales) + 1), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        improvement = loss - trial[0]
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-6 * loss:
            break
    return params[:-1], float(params[-1])


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over a history of (step, gradient difference) pairs."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
