"""Least squares on a few numeric features plus any encoding of one categorical column.

An encoding is constant within a level, so the per-level sums from a single aggregation are
sufficient statistics. Further encodings can be fitted without rescanning the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import quoted, sql_number
from tabwright.models.least_squares import LeastSquares
from tabwright.operators.lookup import ENTRY_OVERHEAD_BYTES
from tabwright.runtime.storage import freeze

# Centred sums of squares below this fraction of the uncentred ones are rounding noise.
_NOISE_TOLERANCE = 1e-11


class GroupedFit(NamedTuple):
    """A fit that predicts the weighted sum of the numeric features plus the row's level effect."""

    n_features: int
    weights: list[float]
    effect: str
    """SQL expression over the fitted `levels` table; null for levels without their own effect."""
    default_effect: float


@dataclass(frozen=True, eq=False)
class GroupedMoments:
    """Sufficient statistics for least squares, grouped by a categorical column.

    `levels` has one row per `level`, including null, with its row count `n` and the sums
    `s0, s1, ...` of the numeric features and then the target, each minus its entry in `origins`.
    """

    levels: DataFrame
    origins: np.ndarray
    products: np.ndarray
    """Cross products of a constant 1, the shifted features and the target, over all rows."""
    size_bytes: int

    @classmethod
    def scan(
        cls, train: DataFrame, category_col: str, offsets: dict[str, float], target: str
    ) -> GroupedMoments:
        """Aggregate the training rows by `category_col`.

        `offsets` maps each imputed numeric column to a typical value, subtracted to keep sums small.
        """
        offsets = offsets | {target: 0.0}
        shifted = [
            f"({quoted(name)} - {sql_number(offset)})"
            for name, offset in offsets.items()
        ]
        levels = freeze(
            train.groupBy(F.col(quoted(category_col)).alias("level")).agg(
                F.count("*").alias("n"),
                *[F.expr(f"sum({expr}) AS s{i}") for i, expr in enumerate(shifted)],
                _sum_cross_products(["1D", *shifted], "1").alias("products"),
            )
        )
        sums_sql = ", ".join(
            f"sum(products[{i}])" for i in range(_triangle_size(len(shifted) + 1))
        )
        entry_bytes = f"coalesce(octet_length(level), 0) + {2 * ENTRY_OVERHEAD_BYTES}"
        products, size_bytes = levels.selectExpr(
            f"array({sums_sql})", f"sum({entry_bytes})"
        ).first()
        return cls(
            levels,
            np.array(list(offsets.values())),
            _triangle_to_symmetric(products),
            size_bytes or 0,
        )

    @property
    def n(self) -> int:
        return round(self.products[0, 0])

    @property
    def target_mean(self) -> float | None:
        return float(self.products[0, -1] / self.n) if self.n else None

    @property
    def sums(self) -> list[str]:
        return [f"s{i}" for i in range(len(self.origins))]

    def fit_as_number(self, encoding_sql: str, fallback: float | None) -> GroupedFit:
        """Fit with the category encoded as one additional numeric feature.

        `encoding_sql` is evaluated over `levels`; null and unseen levels use `fallback`.
        """
        encoded = f"IF(level IS NULL, {sql_number(fallback)}, {encoding_sql})"
        terms = [
            f"sum({encoded} * {total})" for total in ("n", *self.sums, f"n * {encoded}")
        ]
        encoded_products = np.array(
            [total or 0.0 for total in self.levels.selectExpr(*terms).first()]
        )
        augmented = np.block(
            [[self.products, encoded_products[:-1, None]], [encoded_products]]
        )
        order = [*range(1, len(self.sums)), -1, len(self.sums)]
        means = augmented[0, order] / max(self.n, 1)
        uncentred = augmented[np.ix_(order, order)]
        centred = _zero_constant_columns(
            uncentred - self.n * np.outer(means, means), uncentred
        )

        model = LeastSquares([*self.sums[:-1], "encoded"], self.n, means, centred).ols()
        *weights, slope = model.weights.tolist()
        intercept = model.intercept - float(self.origins[:-1] @ weights)
        effect = f"{sql_number(intercept)} + {sql_number(slope)} * {encoded}"
        return GroupedFit(
            len(model.weights), weights, effect, intercept + slope * (fallback or 0.0)
        )

    def fit_as_indicators(self, predicate_sql: str) -> GroupedFit:
        """Fit with an indicator per level matching `predicate_sql`, and one for all other rows.

        Returns the minimum-norm solution when the fit is not unique.
        """
        groups = self.levels.groupBy(
            F.expr(f"IF({predicate_sql}, level, NULL) AS own")
        ).agg(*[F.sum(name).alias(name) for name in ("n", *self.sums)])
        means = [f"({name} / n)" for name in self.sums]
        explained, between, pooled_means = groups.agg(
            _sum_cross_products(means, "n"),
            _sum_cross_products(["1D", *means], "1"),
            F.expr(f"max(IF(own IS NULL, array({', '.join(means)}), NULL))"),
        ).first()
        uncentred = self.products[1:, 1:]
        between = _triangle_to_symmetric(between)
        n_groups = round(between[0, 0])
        centroid = between[0, 1:] / max(between[0, 0], 1)
        weights = _solve_min_norm(
            within=_zero_constant_columns(
                uncentred - _triangle_to_symmetric(explained), uncentred
            ),
            between=between[1:, 1:] - n_groups * np.outer(centroid, centroid),
        )

        effect_weights = np.append(-weights, 1)
        offset = float(self.origins[:-1] @ weights)
        terms = " + ".join(
            f"{sql_number(w)} * {mean}" for w, mean in zip(effect_weights, means)
        )
        effect = f"IF({predicate_sql}, {terms} - {sql_number(offset)}, NULL)"
        default = (
            float(effect_weights @ (centroid if pooled_means is None else pooled_means))
            - offset
        )
        return GroupedFit(len(weights) + n_groups, weights.tolist(), effect, default)


def _solve_min_norm(within: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Solve the within-group normal equations for the numeric weights.

    Any null-space component is chosen to minimise the joint norm of the weights and group effects.
    """
    scale = np.sqrt(np.where(np.diag(within) > 0, np.diag(within), 1))[:-1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        within[:-1, :-1] / np.outer(scale, scale)
    )
    eigenvectors = eigenvectors / scale[:, None]
    is_zero = eigenvalues <= _NOISE_TOLERANCE
    range_basis = eigenvectors[:, ~is_zero]
    null_basis = eigenvectors[:, is_zero]
    weights = range_basis @ (range_basis.T @ within[:-1, -1] / eigenvalues[~is_zero])
    norm_matrix = np.eye(len(scale)) + between[:-1, :-1]
    rhs = null_basis.T @ (between[:-1, -1] - norm_matrix @ weights)
    return weights + null_basis @ np.linalg.solve(
        null_basis.T @ norm_matrix @ null_basis, rhs
    )


def _zero_constant_columns(centred: np.ndarray, uncentred: np.ndarray) -> np.ndarray:
    has_variance = np.diag(centred) > _NOISE_TOLERANCE * np.diag(uncentred)
    return centred * np.outer(has_variance, has_variance)


def _sum_cross_products(exprs: Sequence[str], weight: str) -> Column:
    """Return an aggregate for the flattened upper triangle of the weighted cross-product matrix."""
    sums = [
        f"sum({weight} * {a} * {b})" for i, a in enumerate(exprs) for b in exprs[i:]
    ]
    return F.expr(f"array({', '.join(sums)})")


def _triangle_size(width: int) -> int:
    return width * (width + 1) // 2


def _triangle_to_symmetric(triangle: list[float | None]) -> np.ndarray:
    width = int(np.sqrt(2 * len(triangle)))
    upper = np.zeros((width, width))
    upper[np.triu_indices(width)] = [value or 0.0 for value in triangle]
    return upper + np.triu(upper, 1).T
