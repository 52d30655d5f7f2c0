"""Ordinary least squares, ridge and lasso regression from one scan of the training rows.

The scan yields the means and cross products of the features and the target. Every penalty and
every feature subset is then solved without reading the rows again. MLlib would scan once per
fit, and on collinear features it returns an arbitrary minimiser rather than the minimum-norm one.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.functions.names import column
from tabwright.functions.vectors import FEATURES
from tabwright.models.linear import LinearModel
from tabwright.models.quadratic import minimize_with_l1
from tabwright.runtime.arrays import reduce_batches, to_matrix

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class LeastSquares:
    """Row count, means and centred cross products. The target comes after the features."""

    names: list[str]
    n: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def scan(
        cls,
        train: DataFrame,
        names: Sequence[str],
        target: str,
        features_col: str = FEATURES,
    ) -> LeastSquares:
        df = train.select(features_col, column(target).cast("double"))
        size = len(names) + 2
        moments = reduce_batches(
            df, _compute_batch_moments, (size, size), _merge_moments
        )
        return cls(list(names), int(moments[0, 0]), moments[0, 1:], moments[1:, 1:])

    def ols(self, only: Collection[str] | None = None) -> LinearModel:
        """Fit ordinary least squares, returning the minimum-norm solution."""
        return self.ridge(0.0, only)

    def ridge(self, alpha: float, only: Collection[str] | None = None) -> LinearModel:
        """Minimise `sum(error^2) + alpha * sum(weight^2)`. Features outside `only` get weight 0."""
        indices = self._usable(only)
        if not len(indices):
            return self._model(indices, 0.0)
        gram = self.products[np.ix_(indices, indices)]
        # The minimum-norm solution has no null-space component, so any penalty there is harmless.
        null_projector = _collinearity_projector(gram)
        system = (
            gram
            + alpha * np.eye(len(indices))
            + np.median(np.diag(gram)) * null_projector
        )
        weights = np.linalg.solve(system, self.products[indices, -1])
        return self._model(indices, weights - null_projector @ weights)

    def lasso(self, alpha: float) -> LinearModel:
        """Minimise `sum(error^2) / (2n) + alpha * sum(|weight|)`."""
        indices = self._usable(None)
        if not len(indices):
            return self._model(indices, 0.0)
        weights = minimize_with_l1(
            curvature=self.products[np.ix_(indices, indices)] / self.n,
            slope=-self.products[indices, -1] / self.n,
            l1=np.full(len(indices), float(alpha)),
            start=np.zeros(len(indices)),
        )
        return self._model(indices, weights)

    def _usable(self, only: Collection[str] | None) -> np.ndarray:
        """Return the indices of the selected features with non-zero variance."""
        if unknown := set(only or ()) - set(self.names):
            raise ValueError(f"unknown features: {sorted(unknown)}")
        is_selected = np.array(
            [only is None or name in only for name in self.names], dtype=bool
        )
        return np.flatnonzero(is_selected & (np.diag(self.products)[:-1] > 0))

    def _model(self, indices: np.ndarray, values: np.ndarray | float) -> LinearModel:
        weights = np.zeros(len(self.names))
        weights[indices] = values
        return LinearModel(
            self.names, float(self.means[-1] - self.means[:-1] @ weights), weights
        )


def _collinearity_projector(gram: np.ndarray) -> np.ndarray:
    """Return the projector onto the null space, where weights don't affect training predictions."""
    scale = np.sqrt(np.diag(gram))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    null_vectors = (
        eigenvectors[:, eigenvalues < _RANK_TOLERANCE * eigenvalues[-1]]
        / scale[:, None]
    )
    basis = np.linalg.qr(null_vectors).Q
    return basis @ basis.T


def _pack_moments(n: float, means: np.ndarray, products: np.ndarray) -> np.ndarray:
    packed = np.zeros((len(means) + 1, len(means) + 1))
    packed[0, 0], packed[0, 1:], packed[1:, 1:] = n, means, products
    return packed


def _compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
    values = np.column_stack([to_matrix(batch[0]), batch[1].to_numpy()])
    # Shifting by the first row keeps the variance of a constant column at exactly 0.
    means = values[0] + (values - values[0]).mean(axis=0)
    centred = values - means
    return _pack_moments(len(values), means, centred.T @ centred)


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_left, n_right = left[0, 0], right[0, 0]
    if not n_left or not n_right:
        return left + right
    n = n_left + n_right
    delta = right[0, 1:] - left[0, 1:]
    products = (
        left[1:, 1:] + right[1:, 1:] + np.outer(delta, delta) * n_left * n_right / n
    )
    return _pack_moments(n, left[0, 1:] + delta * n_right / n, products)
