"""L-BFGS minimisation of a smooth loss whose value and gradient are aggregated by Spark."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    passes: int = 100,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Return the best point found by L-BFGS (Liu and Nocedal, 1989) in at most ``passes`` calls to ``objective``.

    Stops early once the relative decrease in loss over the last three steps is within ``tolerance``.
    """
    point, (loss, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=_HISTORY_SIZE)
    losses = [loss]
    step_size = 1.0
    for _ in range(passes - 1):
        if not gradient.any() or (
            len(losses) > 3 and losses[-4] - loss <= tolerance * abs(loss)
        ):
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        trial_loss, trial_gradient = objective(point + step)
        if not trial_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step_size /= 3
            continue
        if step @ (gradient_delta := trial_gradient - gradient) > 0:
            history.append((step, gradient_delta))
            step_size = 1.0
        else:
            step_size *= 2
        point = point + step
        loss = trial_loss
        gradient = trial_gradient
        losses.append(loss)
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Approximate the inverse Hessian times ``gradient`` by two-loop recursion over recent steps and gradient deltas."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
