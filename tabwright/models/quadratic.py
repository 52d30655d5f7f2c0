"""L1-penalised quadratic solver shared by the lasso and the proximal Newton step."""

import numpy as np

from tabwright.errors import ConvergenceError

# Collinear features make the Hessian singular. This damping makes it invertible and changes
# the result by far less than any tolerance in use.
_DAMPING = 1e-10


def minimize_with_l1(
    curvature: np.ndarray, slope: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise `slope @ d + d @ curvature @ d / 2 + sum(l1 * |w|)` over `w = start + d`.

    Uses an active-set method: solve for the active weights with their signs fixed, stop at the
    first zero crossing, and activate the zero weight with the largest KKT violation. Unlike
    coordinate descent, it does not slow down on the collinear columns of a full one-hot encoding.
    """
    diagonal = np.diag(curvature)
    curvature = curvature + np.diag(
        _DAMPING * (diagonal + _DAMPING * (diagonal.max() or 1.0))
    )
    rhs = curvature @ start - slope
    weights, signs = start.copy(), np.sign(start)
    active = (weights != 0) | (l1 == 0)
    for _ in range(50 * len(start)):
        candidate = np.zeros_like(weights)
        candidate[active] = np.linalg.solve(
            curvature[active][:, active], (rhs - l1 * signs)[active]
        )
        crossings = np.flatnonzero((l1 > 0) & (candidate * signs < 0))
        if len(crossings):
            step_sizes = weights[crossings] / (
                weights[crossings] - candidate[crossings]
            )
            leaving_idx = crossings[step_sizes.argmin()]
            weights += step_sizes.min() * (candidate - weights)
            weights[leaving_idx], signs[leaving_idx], active[leaving_idx] = (
                0.0,
                0.0,
                False,
            )
            continue
        weights = candidate
        neg_gradient = rhs - curvature @ weights
        violations = np.where(active, 0.0, np.abs(neg_gradient) - l1 * (1 + 1e-7))
        entering_idx = violations.argmax()
        if violations[entering_idx] <= 0:
            return weights
        signs[entering_idx], active[entering_idx] = (
            np.sign(neg_gradient[entering_idx]),
            True,
        )
    raise ConvergenceError("the set of non-zero weights has not settled")
