"""Missing value imputation with a constant, the training median or the training mode."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.features.stages import FittedStage, DataclassEstimator
from tabwright.functions.names import (
    quoted,
    category_level_sql,
    sql_number,
    sql_string_literal,
)
from tabwright.operators.distributions import Distribution, compute_distributions
from tabwright.operators.reshaping import unpivot_categorical


@dataclass(eq=False)
class Fill(FittedStage):
    """Imputes nulls per column, casting each column to string or double to match its fill value."""

    values: dict[str, str | float]

    @classmethod
    def with_medians(cls, distributions: Mapping[str, Distribution]) -> Fill:
        return cls(
            {name: dist.quantile(0.5) or 0.0 for name, dist in distributions.items()}
        )

    def n_filled(self) -> Column:
        """Return the per-row count of values that `transform` would impute."""
        return F.expr(
            " + ".join(f"int({self._cell(name)} IS NULL)" for name in self.values)
        )

    def _cell(self, name: str) -> str:
        if isinstance(self.values[name], str):
            return f"string({quoted(name)})"
        return f"nanvl(double({quoted(name)}), NULL)"

    def _transform(self, df: DataFrame) -> DataFrame:
        def impute(name: str, value: str | float) -> Column:
            if isinstance(value, str):
                return F.expr(
                    f"coalesce({category_level_sql(df, name)}, {sql_string_literal(value)})"
                )
            return F.expr(f"coalesce({self._cell(name)}, {sql_number(value)})")

        return df.withColumns(
            {name: impute(name, value) for name, value in self.values.items()}
        )


@dataclass(eq=False)
class MedianImputer(DataclassEstimator):
    """Fits exact medians, averaging the middle two values for even counts and using 0 if empty."""

    columns: Sequence[str]

    def _fit(self, train_df: DataFrame) -> Fill:
        return Fill.with_medians(compute_distributions(train_df, self.columns))


@dataclass(eq=False)
class ModeImputer(DataclassEstimator):
    """Fits each column's mode, taking the lowest value on ties and `default` if all are null."""

    columns: Sequence[str]
    default: str = "Unknown"

    def _fit(self, train_df: DataFrame) -> Fill:
        counts_df = (
            unpivot_categorical(train_df, self.columns)
            .groupBy("column_name", "level_name")
            .count()
        )
        # Rank nulls last, since filtering them out would re-evaluate the cleaning expressions.
        sort_key = F.struct(F.isnull("level_name"), -F.col("count"), "level_name")
        mode_rows = (
            counts_df.groupBy("column_name")
            .agg(F.min(sort_key)["level_name"])
            .collect()
        )
        modes = {name: level for name, level in mode_rows if level is not None}
        return Fill(dict.fromkeys(self.columns, self.default) | modes)
