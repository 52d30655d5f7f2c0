"""Fixed feature vector layouts and vector assembly."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabwright.features.levels import LevelMap
from tabwright.features.stages import FittedStage
from tabwright.functions.names import (
    quoted,
    category_level_sql,
    sql_number,
    sql_string_literal,
)
from tabwright.functions.vectors import FEATURE_NAMES, FEATURES, large_sql_expr
from tabwright.operators.cleaning import add_missing_columns

NUMERIC = "numeric"
ONE_HOT = "one_hot"
TARGET = "target"
# Columns with more one-hot indicators than this use a loop instead of one expression each.
_MAX_UNROLLED_INDICATORS = 64


class Feature(NamedTuple):
    """A single feature vector element, computed as `(value - center) / spread`.

    Depending on `kind`, the value is the numeric input (`fill_value` if null), a one-hot indicator
    for `level_name`, or the input's target encoding (`fill_value` if unseen).
    """

    name: str
    kind: str
    input_column: str
    level_name: str | None = None
    fill_value: float | None = None
    center: float | None = 0.0
    spread: float | None = 1.0

    @property
    def is_defined(self) -> bool:
        has_scale = self.center is not None and bool(self.spread)
        return has_scale and self.kind in (NUMERIC, ONE_HOT, TARGET)

    def scaled(self, value: float) -> float:
        return (value - self.center) / self.spread


@dataclass(eq=False)
class FeatureLayout(FittedStage):
    """Assembles the `features` vector column from a fixed, ordered list of features.

    Missing input columns are treated as null, and null categories as `missing_level`. Null,
    undefined or infinite feature values are replaced with 0.
    """

    features: list[Feature]
    levels: LevelMap | None = None
    missing_level: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        self.features = [Feature(*feature) for feature in self.features]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def unscaled(self) -> FeatureLayout:
        """Return a copy of this layout without centring or scaling."""
        unscaled_features = [
            feature._replace(center=0.0, spread=1.0) for feature in self.features
        ]
        return replace(self, features=unscaled_features)

    def _transform(self, df: DataFrame) -> DataFrame:
        input_df = add_missing_columns(
            df, {f.input_column: "string" for f in self.features}
        )
        encoded_cols = {
            feature.input_column: f"_encoded_{index}"
            for index, feature in enumerate(self.features)
            if feature.kind == TARGET
        }
        if encoded_cols:
            input_df = self.levels.attach(input_df, encoded_cols, self.missing_level)
        vector = large_sql_expr(
            f"CAST({self._vector(input_df, encoded_cols)} AS array<double>)"
        )
        passthrough_cols = [quoted(name) for name in df.columns if name != FEATURES]
        return input_df.select(
            *passthrough_cols,
            vector.alias(FEATURES, metadata={FEATURE_NAMES: self.names}),
        )

    def _vector(self, df: DataFrame, encoded_cols: dict[str, str]) -> str:
        """Build the vector as SQL, which is much cheaper than creating hundreds of Columns."""

        def get_one_hot_column(feature: Feature) -> str | None:
            return (
                feature.input_column
                if feature.kind == ONE_HOT and feature.is_defined
                else None
            )

        array_exprs, element_exprs = [], []
        for name, group in groupby(self.features, get_one_hot_column):
            features = list(group)
            if name is None or len(features) <= _MAX_UNROLLED_INDICATORS:
                element_exprs += [
                    self._entry(feature, df, encoded_cols) for feature in features
                ]
            else:
                array_exprs += [
                    f"array({', '.join(element_exprs)})",
                    self._indicator_loop(features, df),
                ]
                element_exprs = []
        last_array = f"array({', '.join(element_exprs)})"
        return (
            f"concat({', '.join(array_exprs)}, {last_array})"
            if array_exprs
            else last_array
        )

    def _level(self, df: DataFrame, name: str) -> str:
        return f"coalesce({category_level_sql(df, name)}, {sql_string_literal(self.missing_level)})"

    def _indicator_loop(self, features: list[Feature], df: DataFrame) -> str:
        indicators = [
            {"level": f.level_name, "hit": f.scaled(1), "miss": f.scaled(0)}
            for f in features
        ]
        schema = "array<struct<level: string, hit: double, miss: double>>"
        indicators_sql = (
            f"from_json({sql_string_literal(json.dumps(indicators))}, '{schema}')"
        )
        level_sql = self._level(df, features[0].input_column)
        return f"transform({indicators_sql}, _one -> IF({level_sql} = _one.level, _one.hit, _one.miss))"

    def _entry(
        self, feature: Feature, df: DataFrame, encoded_cols: dict[str, str]
    ) -> str:
        _, kind, name, level_name, fill_value, center, spread = feature
        if not feature.is_defined:
            return "0D"
        if kind == ONE_HOT:
            on_value = sql_number(feature.scaled(1))
            off_value = sql_number(feature.scaled(0))
            return f"IF({self._level(df, name)} = {sql_string_literal(level_name)}, {on_value}, {off_value})"
        source_col = quoted(encoded_cols[name] if kind == TARGET else name)
        value_sql = (
            f"coalesce(try_cast({source_col} AS double), {sql_number(fill_value)})"
        )
        scaled_sql = f"({value_sql} - {sql_number(center)}) / {sql_number(spread)}"
        return f"IF(abs({scaled_sql}) < double('inf'), {scaled_sql}, 0D)"
