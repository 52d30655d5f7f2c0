"""Logistic and GLM hyperparameter grids for the loan default model, and their result tables."""

from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabwright.features.matrix import FeatureMatrix
from tabwright.models.logistic import LogisticParams
from tabwright.models.tuning import Trial, argsort_best_first, tune_logistic
from tabwright.plans.loan.records import TARGET
from tabwright.runtime.small import create_local_df
from tabwright.sources.reports import Reports

# Hyperparameter values to search. Order matters: earlier values win ties.
C_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
CLASS_WEIGHTS = ("none", "balanced")
PENALTIES = {
    0.0: "l2",
    1.0: "l1",
    0.2: "elasticnet",
    0.5: "elasticnet",
    0.8: "elasticnet",
}
GLM_ALPHAS = (0.0, 0.25, 0.5, 0.75, 1.0)
GLM_LAMBDAS = tuple(10 ** (-6 + step / 2) for step in range(11))


class ParamGrid(NamedTuple):
    """A model family's hyperparameter combinations, keyed by their values in the result table."""

    model_name: str
    schema: str
    settings: dict[tuple, LogisticParams]


LOGISTIC_GRID = ParamGrid(
    "logistic",
    "c_value double, class_weight string, penalty string, l1_ratio double",
    {
        (c, weight, penalty, l1_ratio): LogisticParams.from_c(
            c, l1_ratio, weight == "balanced"
        )
        for c in C_VALUES
        for weight in CLASS_WEIGHTS
        for l1_ratio, penalty in PENALTIES.items()
    },
)
GLM_GRID = ParamGrid(
    "glm",
    "alpha double, lambda_value double",
    {
        (alpha, reg_param): LogisticParams.glm(alpha, reg_param)
        for alpha in GLM_ALPHAS
        for reg_param in GLM_LAMBDAS
    },
)


class GridSearchResult(NamedTuple):
    """A grid with one trial per combination, ranked by descending validation average precision."""

    grid: ParamGrid
    trials: list[Trial]

    @property
    def ranking(self) -> list[int]:
        return argsort_best_first(
            [trial.avg_precision for trial in self.trials], highest=True
        )

    @property
    def winner(self) -> Trial:
        return self.trials[self.ranking[0]]

    @property
    def winner_no(self) -> int:
        """The 1-based `grid_no` of the best trial."""
        return self.ranking[0] + 1

    def write(self, spark: SparkSession, reports: Reports) -> DataFrame:
        """Write the tuning table, best first, and return it."""
        ranks = {index: rank for rank, index in enumerate(self.ranking, start=1)}
        results_df = create_local_df(
            spark,
            [
                (
                    index + 1,
                    *param_values,
                    trial.avg_precision,
                    trial.log_loss,
                    ranks[index],
                )
                for index, (param_values, trial) in enumerate(
                    zip(self.grid.settings, self.trials)
                )
            ],
            f"grid_no int, {self.grid.schema},"
            " avg_precision double, log_loss double, grid_rank int",
        )
        return reports.summary(
            f"{self.grid.model_name}_tuning", results_df, "grid_rank"
        )


def run_grid_search(
    matrix: FeatureMatrix, grids: Sequence[ParamGrid]
) -> list[GridSearchResult]:
    """Fit all grid combinations in shared data passes and evaluate each on the validation set."""
    all_params = [params for grid in grids for params in grid.settings.values()]
    trials = iter(
        tune_logistic(matrix.train, matrix.validation, matrix.names, TARGET, all_params)
    )
    return [
        GridSearchResult(grid, list(islice(trials, len(grid.settings))))
        for grid in grids
    ]
