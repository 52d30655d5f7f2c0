"""Penalised logistic regression, fitted for a whole hyperparameter grid at once.

Fitting a hundred settings one by one with a quasi-Newton method scans the training rows about ten
thousand times. Here one pass computes the loss, gradient and Hessian of every unconverged fit,
and Newton's method converges in under ten passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import ConvergenceError
from tabwright.functions.names import column
from tabwright.functions.vectors import FEATURES
from tabwright.models.linear import LinearModel
from tabwright.models.quadratic import minimize_with_l1
from tabwright.runtime.arrays import reduce_batches, to_matrix
from tabwright.runtime.memory import use_small_batches
from tabwright.runtime.small import collect_sorted
from tabwright.runtime.storage import cached, stored_for_passes

MAX_CLASSES = 256
# Small enough that a block and its reweighted copy fit in the CPU cache.
_BLOCK_ROWS = 1024
_MAX_WARM_UP_FRACTION = 0.1
_WARM_UP_TOLERANCE = 1e-3
# Well below exp() overflow. Above this, a row's loss equals its log-odds to machine precision.
_MAX_LOG_ODDS = 100.0


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for elastic-net logistic regression.

    The objective is `mean loss + strength * (l1_ratio * sum(|w|) + (1 - l1_ratio) / 2 * sum(w^2))`.
    """

    strength: float
    l1_ratio: float = 0.0
    balanced: bool = False
    """Weight the rows so that both classes count equally."""
    standardized: bool = False
    """Scale each weight by its feature's sample standard deviation in the penalty."""
    against_total: bool = False
    """Use the summed loss instead of the mean, so the penalty weakens as the row count grows."""

    @classmethod
    def from_c(
        cls, c: float, l1_ratio: float = 0.0, balanced: bool = False
    ) -> LogisticParams:
        """Build parameters for `C * summed loss + penalty`, on unstandardised features."""
        return cls(1 / c, l1_ratio, balanced=balanced, against_total=True)

    @classmethod
    def glm(cls, alpha: float, lambda_value: float) -> LogisticParams:
        """Build parameters for `mean loss + lambda * penalty`, on standardised features."""
        return cls(lambda_value, alpha, standardized=True)


class LogisticFitResult(NamedTuple):
    """One model per setting, and the total number of full passes over the training rows."""

    models: list[LinearModel]
    deviations: np.ndarray
    """Each feature's sample standard deviation in the training data."""
    passes: int


def balanced_class_weight(train: DataFrame, label: str) -> Column:
    """Return the row weight `n / (n_classes * class_count)`; the weights sum to n."""
    class_counts = collect_sorted(
        train.groupBy(label).count(), [label], MAX_CLASSES, "classes"
    )
    total = sum(n for _, n in class_counts)
    weights = [
        F.when(column(label).eqNullSafe(c), total / (len(class_counts) * n))
        for c, n in class_counts
    ]
    return F.coalesce(*weights, F.lit(None).cast("double"))


def fit_logistic(
    train: DataFrame,
    names: Sequence[str],
    label: str,
    settings: Sequence[LogisticParams],
    tolerance: float = 1e-7,
    max_passes: int = 100,
    warm_up_rows: int = 150_000,
) -> LogisticFitResult:
    """Fit one model per setting to the 0/1 `label`. The intercept is never penalised.

    A fit converges once a step's expected relative decrease in the objective is within
    `tolerance`. Large tables are warm-started on a sample of about `warm_up_rows` rows to save
    full passes. Raises `ConvergenceError` if any fit needs more than `max_passes`.
    """
    use_small_batches(train.sparkSession)
    with stored_for_passes(_to_blocks(train, label)) as blocks:
        moments = _ClassMoments.scan(blocks, len(names) + 1)
        solvers = [_NewtonSolver(params, moments, tolerance) for params in settings]
        fraction = warm_up_rows / max(moments.class_rows.sum(), 1)
        if fraction <= _MAX_WARM_UP_FRACTION:
            # The sample only provides a warm start; the full passes determine the final fit.
            warm_up_solvers = [solver.rehearsal(warm_up_rows) for solver in solvers]
            with cached(_sample_blocks(blocks, fraction, len(names) + 2)) as sample:
                _run_solvers(
                    sample, warm_up_solvers, max_passes, row_weight=1 / fraction
                )
            for solver, warm_up_solver in zip(solvers, warm_up_solvers):
                solver.restart_from(warm_up_solver.result)
        passes = 1 + _run_solvers(blocks, solvers, max_passes)
    if n_unconverged := sum(not solver.finished for solver in solvers):
        raise ConvergenceError(
            f"{n_unconverged} logistic fits are unfinished after {passes} passes"
        )
    models = [
        LinearModel(list(names), float(s.result[0]), s.result[1:]) for s in solvers
    ]
    return LogisticFitResult(models, moments.deviations[1:], passes)


def _run_solvers(
    blocks: DataFrame,
    solvers: list[_NewtonSolver],
    max_passes: int,
    row_weight: float = 1.0,
) -> int:
    """Iterate until all solvers converge or `max_passes` is reached; return the pass count."""
    for passes in range(max_passes):
        active = [solver for solver in solvers if not solver.finished]
        if not active:
            return passes
        candidates = np.array([solver.trial for solver in active])
        class_weights = row_weight * np.array(
            [solver.class_weights for solver in active]
        )
        for solver, sums in zip(
            active, _compute_loss_and_derivatives(blocks, candidates, class_weights)
        ):
            solver.advance(
                loss=sums[-1, -1], slope=sums[-1, :-1], curvature=sums[:-1, :-1]
            )
    return max_passes


@dataclass(frozen=True, eq=False)
class _ClassMoments:
    """Gram matrices of a constant 1 and the features, for class 0 and class 1."""

    products: np.ndarray

    @classmethod
    def scan(cls, blocks: DataFrame, width: int) -> _ClassMoments:
        # With zero weights every probability is 1/2, so the Hessian is 1/4 of the Gram matrix.
        return cls(
            4
            * _compute_loss_and_derivatives(blocks, np.zeros((2, width)), np.eye(2))[
                :, :-1, :-1
            ]
        )

    @property
    def class_rows(self) -> np.ndarray:
        return self.products[:, 0, 0]

    @property
    def deviations(self) -> np.ndarray:
        gram = self.products.sum(axis=0)
        n = max(self.class_rows.sum(), 1)
        sum_squares = np.diag(gram) - gram[0] ** 2 / n
        is_constant = sum_squares <= 1e-12 * np.diag(gram)
        return np.sqrt(np.where(is_constant, 0.0, sum_squares) / max(n - 1, 1))


class _NewtonSolver:
    """Solver state for one setting. `trial` holds the intercept and weights to evaluate next."""

    def __init__(
        self, params: LogisticParams, moments: _ClassMoments, tolerance: float
    ):
        class_counts = moments.class_rows
        stddevs = moments.deviations
        n = max(class_counts.sum(), 1)
        balanced_weights = 1 / np.maximum(
            np.count_nonzero(class_counts) * class_counts, 1
        )
        self.class_weights = balanced_weights if params.balanced else np.full(2, 1 / n)

        # Fit only the intercept and non-constant features; the others keep weight 0.
        self._used = np.concatenate([[0], np.flatnonzero(stddevs)])
        scale = stddevs if params.standardized else np.sign(stddevs)
        strength = params.strength / n if params.against_total else params.strength
        self._l1 = strength * params.l1_ratio * scale
        self._l2 = strength * (1 - params.l1_ratio) * scale**2
        self._tolerance = tolerance

        # Start from the intercept-only fit, whose gradient and Hessian follow from the moments.
        negative_gram, positive_gram = (
            self.class_weights[:, None, None] * moments.products
        )
        base_rate = np.clip(positive_gram[0, 0], 1e-15, 1 - 1e-15)
        self.trial = np.zeros(len(stddevs))
        self.trial[0] = np.log(base_rate / (1 - base_rate))
        self._best, self._objective = self.trial, np.inf
        self.finished = not class_counts.all()
        if not self.finished:
            self.advance(
                loss=-base_rate * np.log(base_rate)
                - (1 - base_rate) * np.log1p(-base_rate),
                slope=base_rate * negative_gram[0] - (1 - base_rate) * positive_gram[0],
                curvature=base_rate * (1 - base_rate) * (negative_gram + positive_gram),
            )

    @property
    def result(self) -> np.ndarray:
        return self.trial if self.finished else self._best

    def rehearsal(self, sample_rows: int) -> _NewtonSolver:
        """Return a copy with a looser tolerance for warm-starting on a sample.

        A small extra L2 penalty regularises levels that are rare in the sample.
        """
        solver = copy(self)
        solver._l2 = self._l2 + (np.arange(len(self.trial)) > 0) / sample_rows
        solver._tolerance = _WARM_UP_TOLERANCE
        solver.restart_from(self.trial)
        return solver

    def restart_from(self, initial_weights: np.ndarray) -> None:
        if not self.finished:
            self.trial, self._objective = initial_weights, np.inf

    def advance(self, loss: float, slope: np.ndarray, curvature: np.ndarray) -> None:
        """Take a proximal Newton step from `trial`, or backtrack if the objective got worse."""
        current = self.trial
        objective = loss + self._penalty(current)
        if not objective <= self._objective:
            self.trial = (current + self._best) / 2
            return
        self._best, self._objective = current, objective
        indices = self._used
        self.trial = np.zeros_like(current)
        self.trial[indices] = minimize_with_l1(
            (curvature + np.diag(self._l2))[np.ix_(indices, indices)],
            (slope + self._l2 * current)[indices],
            self._l1[indices],
            current[indices],
        )
        step = self.trial - current
        expected = (
            loss
            + slope @ step
            + step @ curvature @ step / 2
            + self._penalty(self.trial)
        )
        self.finished = objective - expected <= self._tolerance * max(
            objective, self._tolerance
        )

    def _penalty(self, weights: np.ndarray) -> float:
        return self._l1 @ np.abs(weights) + self._l2 @ weights**2 / 2


def _to_blocks(train: DataFrame, label: str) -> DataFrame:
    """Pack `1, features, label` into binary blocks to avoid row conversion in later passes."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _pack(
                np.vstack([np.ones(len(batch)), to_matrix(batch[0]).T, batch[1]])
            )

    outcome = F.when(column(label).isin(0, 1), column(label).cast("double")).otherwise(
        F.raise_error(f"{label} must be 0 or 1 in every train row")
    )
    return train.select(FEATURES, outcome.alias("outcome")).mapInArrow(
        pack_batches, "block binary"
    )


def _sample_blocks(blocks: DataFrame, fraction: float, n_columns: int) -> DataFrame:
    """Randomly sample a fraction of the rows and repack them into blocks."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        unpacked = (
            _unpack(block, n_columns) for batch in batches for block in batch["block"]
        )
        if sampled := [
            columns[:, rng.random(columns.shape[1]) < fraction] for columns in unpacked
        ]:
            yield _pack(np.hstack(sampled))

    return blocks.mapInArrow(sample_partition, blocks.schema)


def _pack(columns: np.ndarray) -> pa.RecordBatch:
    starts = range(0, columns.shape[1], _BLOCK_ROWS)
    blocks = [columns[:, start : start + _BLOCK_ROWS].tobytes() for start in starts]
    return pa.record_batch({"block": pa.array(blocks, pa.binary())})


def _unpack(block: pa.BinaryScalar, n_columns: int) -> np.ndarray:
    return np.frombuffer(block.as_buffer()).reshape(n_columns, -1)


def _compute_loss_and_derivatives(
    blocks: DataFrame, candidates: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted loss, gradient and Hessian for each candidate coefficient vector.

    Returns one square array per candidate: the Hessian in the top-left block, and the gradient
    followed by the loss in the last row.
    """
    n_models, width = candidates.shape
    shape = (n_models, width + 1, width + 1)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        for block in batch["block"]:
            columns = _unpack(block, width + 1)
            labels = columns[-1]
            weights = class_weights @ np.stack([1 - labels, labels])
            # Flip the sign for class 1 so each candidate gives the log-odds of the incorrect class.
            features = columns[:-1] * (1 - 2 * labels)
            log_odds = candidates @ features
            odds = np.exp(np.minimum(log_odds, _MAX_LOG_ODDS))
            p_correct = 1 / (1 + odds)
            weighted_error = weights * odds * p_correct
            sums[:, -1, -1] += np.einsum(
                "ij,ij->i", weights, np.maximum(np.log1p(odds), log_odds)
            )
            sums[:, -1, :-1] += weighted_error @ features.T
            sums[:, :-1, :-1] += _weighted_gram_matrices(
                features, weighted_error * p_correct
            )
        return sums

    return reduce_batches(blocks, aggregate_batch, shape)


def _weighted_gram_matrices(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `features @ diag(w) @ features.T` for each row `w` of `weights`."""
    n_models, width = len(weights), len(features)
    if 4 * n_models < width:
        return (features * weights[:, None, :]) @ features.T
    # With many models, it is faster to compute each pairwise feature product once and reuse it.
    products = np.empty((n_models, width, width))
    for i, feature in enumerate(features):
        products[:, i, i:] = products[:, i:, i] = weights @ (features[i:] * feature).T
    return products
