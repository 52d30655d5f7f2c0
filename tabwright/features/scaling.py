"""Standardization of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.features.imputation import Fill
from tabwright.features.stages import FittedStage, DataclassEstimator
from tabwright.functions.names import quoted, sql_number
from tabwright.operators.distributions import Moments, compute_distributions
from tabwright.operators.reshaping import unpivot_numeric

# A standard deviation at or below this is rounding noise: the column is centered but not scaled.
STDDEV_TOLERANCE = 1e-12


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column's non-null values in a single scan."""
    moments = dict.fromkeys(columns, Moments())
    if columns:
        by_column = unpivot_numeric(df, columns).groupBy("place")
        agg_exprs = [
            agg_fn("value") for agg_fn in (F.count, F.avg, F.var_pop, F.min, F.max)
        ]
        for index, n, mean, variance, min_value, max_value in by_column.agg(
            *agg_exprs
        ).collect():
            # Rounding error can give a large constant value a non-negligible variance.
            is_constant = min_value == max_value
            moments[columns[index]] = (
                Moments(n, min_value) if is_constant else Moments(n, mean, n * variance)
            )
    return moments


def get_scaling_params(moments: Moments, ddof: int) -> tuple[float, float]:
    """Return the mean (0 if undefined) and standard deviation (1 if undefined or negligible)."""
    stddev = moments.deviation(ddof) or 0.0
    return moments.mean or 0.0, stddev if stddev > STDDEV_TOLERANCE else 1.0


@dataclass(eq=False)
class Scale(FittedStage):
    """Replaces each column with `(value - center) / spread`."""

    scales: dict[str, tuple[float, float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(
                    f"({quoted(name)} - {sql_number(center)}) / {sql_number(spread)}"
                )
                for name, (center, spread) in self.scales.items()
            }
        )


@dataclass(eq=False)
class Standardizer(DataclassEstimator):
    """Fits column means and population (`ddof=0`) or sample (`ddof=1`) standard deviations."""

    columns: Sequence[str]
    ddof: int = 0

    def _fit(self, train: DataFrame) -> Scale:
        moments = column_moments(train, self.columns)
        return Scale(
            {
                name: get_scaling_params(moments[name], self.ddof)
                for name in self.columns
            }
        )


@dataclass(eq=False)
class ImputingStandardizer(DataclassEstimator):
    """Equivalent to `MedianImputer` then `Standardizer`, without an extra scan for scaling."""

    columns: Sequence[str]
    ddof: int = 0

    def _fit(self, train: DataFrame) -> PipelineModel:
        distributions = compute_distributions(train, self.columns)
        imputer = Fill.with_medians(distributions)
        scales = {}
        for name, stats in distributions.items():
            imputed_moments = stats.moments.with_copies(
                imputer.values[name], stats.n_null
            )
            scales[name] = get_scaling_params(imputed_moments, self.ddof)
        return PipelineModel([imputer, Scale(scales)])
