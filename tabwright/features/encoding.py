"""Categorical encoders that map each level to a single value, for columns of any cardinality."""

from abc import abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.features.levels import LevelCounts, LevelMap, count_levels
from tabwright.features.stages import FittedStage, DataclassEstimator
from tabwright.functions.names import column
from tabwright.functions.numbers import smoothed_mean
from tabwright.operators.reshaping import add_row_index

RARE_LEVEL = "__RARE__"


@dataclass(eq=False)
class Encode(FittedStage):
    """Fitted encoder that writes each level's encoding, or `fallback`, to the output column."""

    levels: LevelMap
    outputs: dict[str, str]
    fallback: float | str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.levels.attach(df, self.outputs).withColumns(
            {
                name: F.coalesce(column(name), F.lit(self.fallback))
                for name in self.outputs.values()
            }
        )


@dataclass(eq=False)
class LevelEncoder(DataclassEstimator):
    """Base class for categorical encoders.

    `outputs` maps input to output columns. Nulls are treated as unseen unless imputed first.
    """

    outputs: dict[str, str]

    @property
    def target_column(self) -> str | None:
        """The target column to sum per level, if the encoder needs one."""
        return None

    @abstractmethod
    def from_counts(self, counts: LevelCounts) -> Encode:
        """Build the fitted encoder from training counts, which can be shared across encoders."""

    def _fit(self, train_df: DataFrame) -> Encode:
        return self.from_counts(
            count_levels(train_df, list(self.outputs), self.target_column)
        )


@dataclass(eq=False)
class TargetEncoder(LevelEncoder):
    """Encodes each level as its target mean, shrunk towards the global mean.

    `smoothing` is the pseudo-count given to the global mean, which is also used for unseen levels.
    A training row's own target leaks into its encoding, so evaluate models on held-out data only.
    """

    target: str
    smoothing: float = 0.0

    @property
    def target_column(self) -> str:
        return self.target

    def from_counts(self, counts: LevelCounts) -> Encode:
        mean = smoothed_mean(
            F.col("target_sum"), F.col("n"), counts.target_mean, self.smoothing
        )
        return Encode(counts.level_map(mean), self.outputs, counts.target_mean)


@dataclass(eq=False)
class FrequencyEncoder(LevelEncoder):
    """Encodes each level as its relative frequency in the training data, or 0 if unseen."""

    def from_counts(self, counts: LevelCounts) -> Encode:
        return Encode(
            counts.level_map(F.try_divide("n", F.lit(counts.n_rows))), self.outputs, 0.0
        )


@dataclass(eq=False)
class CountEncoder(LevelEncoder):
    """Encodes each level as its training row count, or 0 if unseen."""

    def from_counts(self, counts: LevelCounts) -> Encode:
        return Encode(counts.level_map(F.col("n")), self.outputs, 0)


@dataclass(eq=False)
class RareLevelGrouper(LevelEncoder):
    """Keeps levels with at least `min_rows` training rows; all others become `RARE_LEVEL`."""

    min_rows: int = 50

    def from_counts(self, counts: LevelCounts) -> Encode:
        frequent_counts = replace(
            counts, table=counts.table.filter(F.col("n") >= self.min_rows)
        )
        return Encode(
            frequent_counts.level_map(F.col("level_name")), self.outputs, RARE_LEVEL
        )


@dataclass(eq=False)
class OneHotLevelIndexer(LevelEncoder):
    """Encodes each level as its index in a sparse one-hot vector, or null if unseen.

    Indices start at 0 and are ordered by input column, then by level in code point order.
    """

    def from_counts(self, counts: LevelCounts) -> Encode:
        column_position = F.array_position(
            F.lit(list(self.outputs)), F.col("column_name")
        )
        levels_df = counts.table.filter(column_position > 0)
        indexed_counts = replace(
            counts,
            table=add_row_index(levels_df, [column_position, "level_name"], "place"),
        )
        return Encode(
            indexed_counts.level_map(F.col("place").cast("int")), self.outputs, None
        )
