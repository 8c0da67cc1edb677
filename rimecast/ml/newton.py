"""Newton's method for L2-regularized linear classifiers.

The objective is the summed loss plus half the squared norm of the weights, excluding the intercept.

Moving averages make the features nearly collinear, so gradient methods need hundreds of passes over the data.
With about a hundred features the Hessian is small, and Newton's method converges in fewer than ten passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

# Maps (margins, labels) to the per-row loss and its first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_PASSES = 200
_TOLERANCE = 1e-5


def probability(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


def log_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    probs = probability(margins)
    return (
        np.logaddexp(0.0, margins) - labels * margins,
        probs - labels,
        probs * (1 - probs),
    )


def squared_hinge(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge loss and its derivatives (Chapelle, Training a Support Vector Machine in the Primal)."""
    signs = 2 * labels - 1
    slack = np.maximum(1 - signs * margins, 0.0)
    return slack**2, -2 * signs * slack, 2.0 * (slack > 0)


def derivatives(
    loss: Loss, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and Hessian as one vector, additive across batches. The intercept is the last weight."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    losses, gradients, hessians = loss(design @ weights, labels)
    weighted = design * np.sqrt(hessians)[:, None]
    return np.concatenate(
        [[losses.sum()], gradients @ design, (weighted.T @ weighted).ravel()]
    )


def objective(totals: np.ndarray, weights: np.ndarray) -> float:
    """Return the regularized loss, given the summed ``derivatives`` at these weights."""
    return float(totals[0] + weights[:-1] @ weights[:-1] / 2)


def minimise(
    evaluate: Callable[[dict[int, np.ndarray]], dict[int, np.ndarray]],
    problem_ids: Iterable[int],
    n_inputs: int,
) -> dict[int, np.ndarray]:
    """Minimize several objectives at once. ``evaluate`` returns the summed ``derivatives`` at each one's weights."""
    n_params = n_inputs + 1
    # A tiny penalty on the intercept keeps the Hessian invertible when every row's second derivative is zero.
    penalty = np.append(np.ones(n_inputs), 1e-12)
    trial_weights = {problem_id: np.zeros(n_params) for problem_id in problem_ids}
    best = {
        problem_id: (np.inf, weights) for problem_id, weights in trial_weights.items()
    }
    solutions = {}
    for _ in range(_MAX_PASSES):
        if not trial_weights:
            return solutions
        for problem_id, totals in evaluate(dict(trial_weights)).items():
            weights, (best_loss, best_weights) = (
                trial_weights[problem_id],
                best[problem_id],
            )
            current_loss = objective(totals, weights)
            if current_loss > best_loss:
                trial_weights[problem_id] = (weights + best_weights) / 2
                continue
            best[problem_id] = (current_loss, weights)
            gradient = totals[1 : n_params + 1] + penalty * weights
            step = np.linalg.solve(
                totals[n_params + 1 :].reshape(n_params, n_params) + np.diag(penalty),
                gradient,
            )
            trial_weights[problem_id] = weights - step
            if gradient @ step <= _TOLERANCE * current_loss:
                solutions[problem_id] = trial_weights.pop(problem_id)
    raise ArithmeticError(f"no convergence after {_MAX_PASSES} passes")
