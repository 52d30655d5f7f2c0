"""Ridge regression that gives every level of every category column its own coefficient.

The train rows are read into sparse normal equations (see `models.factor_equations`), which are
solved by preconditioned conjugate gradients. The preconditioner is the exact solution of the
equations without the links between rare levels. Where no row has two rare levels, that is already
the minimum; otherwise the iterations work on the links alone and never read the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import ConvergenceError
from tabwright.features.levels import LevelMap, count_levels
from tabwright.features.stages import FittedStage
from tabwright.functions.names import column
from tabwright.functions.vectors import vector_literal
from tabwright.models.factor_equations import MAX_COMMON_LEVELS, FactorEquations
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.storage import freeze, materialize

# Stands in for no penalty: of the many exact fits it picks the one with the smallest coefficients.
_NEGLIGIBLE_PENALTY = 1e-11


@dataclass(eq=False)
class FactorModels(FittedStage):
    """One model per penalty. Each level's `encoded` value lists its coefficient in every model.

    Adds `predictions`, an array with every model's, and the number of the row's `unseen_levels`,
    which add nothing to them.
    """

    numeric: list[str]
    factors: list[str]
    baselines: list[list[float]]
    """Per model, the intercept and the weights of the `numeric` columns."""
    effects: LevelMap
    n_features: int

    @property
    def names(self) -> list[str]:
        return self.numeric + self.factors

    def _transform(self, rows: DataFrame) -> DataFrame:
        outputs = {
            factor: f"_effects_{place}" for place, factor in enumerate(self.factors)
        }
        effects = [F.col(name) for name in outputs.values()]
        predictions = [
            sum(
                (column(name) * w for name, w in zip(self.numeric, weights)),
                F.lit(intercept),
            )
            + sum(F.coalesce(effect[model], F.lit(0.0)) for effect in effects)
            for model, (intercept, *weights) in enumerate(self.baselines)
        ]
        return self.effects.attach(rows, outputs).select(
            *map(column, rows.columns),
            F.array(*predictions).alias("predictions"),
            sum(effect.isNull().cast("int") for effect in effects).alias(
                "unseen_levels"
            ),
        )


def fit_factor_models(
    train: DataFrame,
    numeric: Sequence[str],
    factors: Sequence[str],
    target: str,
    penalties: Sequence[float],
    common_levels: int = MAX_COMMON_LEVELS,
    tolerance: float = 1e-3,
    max_steps: int = 500,
) -> FactorModels:
    """Minimise `Σ error² / (2n) + penalty / 2 · Σ coefficient²` for each penalty.

    The inputs must be filled, the factors be text, and the numbers be on the scale at which they
    are to be penalised. The intercept is free. A fit ends when its gradient, scaled by the
    preconditioner to a change of predictions, is within `tolerance` of the target's deviation. If
    that takes more than `max_steps`, no model is returned.
    """
    counts = count_levels(train, factors)
    equations = FactorEquations.scan(train, numeric, target, counts, common_levels)
    ridges = max(counts.n_rows, 1) * np.maximum(penalties, _NEGLIGIBLE_PENALTY)
    solvers = map(
        partial(_Solver, equations), ridges.tolist(), equations.reduced(ridges)
    )
    solutions = run_concurrently(
        train.sparkSession,
        *[partial(solver.solve, tolerance, max_steps) for solver in solvers],
    )
    by_model = [
        equations.effect_table(weights, rare).withColumn("model", F.lit(model))
        for model, (weights, rare) in enumerate(solutions)
    ]
    listed = F.array(
        *[F.expr(f"max(IF(model = {n}, effect, NULL))") for n in range(len(ridges))]
    )
    effects = reduce(DataFrame.union, by_model).groupBy("input_column", "level_name")
    return FactorModels(
        numeric=list(numeric),
        factors=list(factors),
        baselines=[weights[: 1 + len(numeric)].tolist() for weights, _ in solutions],
        effects=LevelMap(freeze(effects.agg(listed.alias("encoded"))), counts.sizes),
        n_features=len(numeric) + sum(counts.n_levels.values()),
    )


@dataclass(frozen=True, eq=False)
class _Solver:
    """One penalty's fit. A vector is an array of common weights and a column over rare levels."""

    equations: FactorEquations
    ridge: float
    reduced: np.ndarray

    @property
    def diagonal(self) -> Column:
        return F.col("load") + self.ridge

    def solve(self, tolerance: float, max_steps: int) -> tuple[np.ndarray, DataFrame]:
        """The common weights, and the rare levels with their `effect`."""
        weights = self._common_part(self.reduced[:-1, -1])
        state = self.equations.rare.withColumn(
            "effect", self._rare_part("target_sum", weights)
        )
        if self.equations.links.isEmpty():
            return weights, state

        # The preconditioner leaves out only the links, so they alone make up the gradient.
        state = materialize(
            self._with_pull(state, "effect").withColumnRenamed("pull", "gradient")
        )
        state = state.withColumns({"direction": F.lit(0.0), "curved": F.lit(0.0)})
        direction = np.zeros_like(weights)
        previous = np.inf
        stride = 1.0
        for _ in range(max_steps):
            step = self._common_part(-self._spread_to_common(state))
            state = state.withColumn("step", self._rare_part("gradient", step))
            # A written table, unlike a checkpoint, also starts from fresh size estimates.
            state = materialize(self._with_pull(state, "step"))
            size, curvature = state.selectExpr(
                "sum(gradient * step)", "sum((gradient - pull) * step)"
            ).first()
            if size <= tolerance**2 * self.equations.target_squares:
                return weights, state
            carried = size / previous
            previous = size
            stride = size / (curvature - carried * size / stride)
            direction = step + carried * direction
            weights = weights + stride * direction
            state = _apply_conjugate_gradient_step(state, carried, stride)
        raise ConvergenceError(f"the factor fit is unfinished after {max_steps} steps")

    def _common_part(self, right_side: np.ndarray) -> np.ndarray:
        if not right_side.any():
            return np.zeros_like(right_side)
        ridge = np.diag([0.0] + [self.ridge] * (len(right_side) - 1))
        return np.linalg.solve(self.reduced[:-1, :-1] + ridge, right_side)

    def _rare_part(self, right_side: str, weights: np.ndarray) -> Column:
        """What the common weights leave of a level's right side, shrunk by the penalty."""
        common = vector_literal([*weights, 0.0])
        left = F.aggregate(
            "totals", right_side, lambda rest, t: rest - t.total * common[t.place]
        )
        return left / self.diagonal

    def _spread_to_common(self, state: DataFrame) -> np.ndarray:
        """How the rare levels, each following its own gradient, would move the common sums."""
        moves = state.select(
            (F.col("gradient") / self.diagonal).alias("move"), F.inline("totals")
        )
        sums = np.zeros(len(self.reduced))
        for place, amount in (
            moves.groupBy("place").agg(F.expr("sum(move * total)")).collect()
        ):
            sums[place] = amount
        return sums[:-1]

    def _with_pull(self, state: DataFrame, name: str) -> DataFrame:
        """Add `pull`: over a level's links, the summed excess of its `name` over the other's."""
        others = state.select(F.col("level").alias("other"), name)
        linked = self.equations.links.join(others, "other").groupBy("level")
        sums = linked.agg(F.sum(F.col("total") * F.col(name)).alias("pull"))
        pull = F.col("linked_rows") * F.col(name) - F.coalesce("pull", F.lit(0.0))
        return state.join(sums, "level", "left").withColumn("pull", pull)


def _apply_conjugate_gradient_step(
    state: DataFrame, carried: float, stride: float
) -> DataFrame:
    """The rare levels after one conjugate step; `curved` is the equations' image of `direction`."""
    direction = F.col("step") + carried * F.col("direction")
    curved = F.col("gradient") - F.col("pull") + carried * F.col("curved")
    return state.withColumns(
        {
            "direction": direction,
            "curved": curved,
            "effect": F.col("effect") + stride * direction,
            "gradient": F.col("gradient") - stride * curved,
        }
    ).drop("step", "pull")
