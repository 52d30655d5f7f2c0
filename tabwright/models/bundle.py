"""Save and load scoring artifacts as three Parquet tables and a JSON file.

`saved_features` holds the feature layout, `saved_levels` the target encodings, and `saved_models`
the coefficients and thresholds. Each save adds a numbered version to the bundle's folder, and
loading reads the latest complete one. A new bundle therefore replaces the old one atomically,
without affecting scoring jobs that are still reading the old version.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError
from tabwright.features.layout import NUMERIC, Feature, FeatureLayout
from tabwright.features.levels import LevelMap
from tabwright.models.linear import LinearModel
from tabwright.runtime.folders import Folder
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.small import collect_sorted, create_local_df
from tabwright.sources.tables import read_table

MAX_FEATURES = 20_000
MAX_MODELS = 256
DEFAULT_MISSING_LEVEL = "MISSING"

_METADATA_FILE = "metadata.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{6}")
_FEATURES_SCHEMA = (
    "feature string, ordinal int, kind string, input_column string, level_name string,"
    " fill_value double, center double, spread double"
)
_PREDICTION_TYPE = (
    "struct<model_name: string, probability_1: double, threshold: double>"
)
_LEVELS_SCHEMA = "input_column string, level_name string, encoded double"
_MODELS_SCHEMA = (
    "model_name string, intercept double, own_threshold double, shared_threshold double,"
    " coefficients array<struct<feature: string, weight: double>>"
)


class Classifier(NamedTuple):
    """A logistic model with an optional decision threshold that overrides the shared one."""

    model: LinearModel
    own_threshold: float | None
    shared_threshold: float

    @property
    def threshold(self) -> float:
        return (
            self.shared_threshold if self.own_threshold is None else self.own_threshold
        )


@dataclass(frozen=True)
class ModelBundle:
    """A feature layout and the named classifiers fitted on its feature vectors."""

    layout: FeatureLayout
    classifiers: dict[str, Classifier]
    metadata: dict[str, Any] = field(default_factory=dict)

    def model_names(self, model_name: str | None = None) -> list[str]:
        """Return all model names, or only `model_name` if given. Raise if it is unknown."""
        if model_name is None:
            return list(self.classifiers)
        if model_name not in self.classifiers:
            known = list(self.classifiers)
            raise MissingInputError(
                f"unknown model {model_name!r}; choose from {known}"
            )
        return [model_name]

    def score(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        model_name: str | None = None,
    ) -> DataFrame:
        """Score every row with the named model, or with all models, without refitting.

        Returns `model_name, *passthrough_cols, label, probability_0, probability_1, threshold`.
        A probability equal to the threshold gives label 1.
        """
        return self.score_vectors(
            self.layout.transform(df), passthrough_cols, model_name
        )

    def score_vectors(
        self,
        features_df: DataFrame,
        passthrough_cols: Sequence[str],
        model_name: str | None = None,
    ) -> DataFrame:
        """Score rows that already have this bundle's `features` column. See `score`."""
        probabilities, predictions = [], []
        for i, name in enumerate(self.model_names(model_name)):
            classifier = self.classifiers[name]
            probabilities.append(classifier.model.probability().alias(f"_p{i}"))
            prediction = F.struct(F.lit(name), f"_p{i}", F.lit(classifier.threshold))
            predictions.append(prediction.cast(_PREDICTION_TYPE))
        predictions_df = features_df.select(*passthrough_cols, *probabilities).select(
            *passthrough_cols,
            F.inline(F.array(*predictions).cast(f"array<{_PREDICTION_TYPE}>")),
        )
        probability = F.col("probability_1")
        return predictions_df.select(
            "model_name",
            *passthrough_cols,
            (probability >= F.col("threshold")).cast("int").alias("label"),
            (1.0 - probability).alias("probability_0"),
            probability,
            "threshold",
        )


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> str:
    """Save the bundle as a new version under `path` and return that version's path."""
    root = Folder(spark, path)
    existing_versions = [
        int(name[1:]) for name in root.names() if _VERSION_PATTERN.fullmatch(name)
    ]
    version = root.subfolder(f"v{max(existing_versions, default=0) + 1:06d}")
    writes = [
        partial(df.write.parquet, version.child(f"{name}.parquet"))
        for name, df in _bundle_to_tables(spark, bundle).items()
    ]
    run_concurrently(spark, *writes)
    layout = {
        "feature_order": bundle.layout.names,
        "missing_level": bundle.layout.missing_level,
    }
    version.write_json(_METADATA_FILE, bundle.metadata | layout)
    return version.path


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load the latest complete version under `path`, falling back to unversioned tables there."""
    folder = _find_latest_version(Folder(spark, path), "saved_models")
    layout, models = run_concurrently(
        spark,
        lambda: _read_layout(folder),
        lambda: _collect_small_table(
            folder, "saved_models", ["model_name"], MAX_MODELS
        ),
    )
    classifiers = {
        row.model_name: _classifier_from_row(row, layout.names) for row in models
    }
    return ModelBundle(layout, classifiers, _read_metadata(folder))


def load_layout(spark: SparkSession, path: str) -> FeatureLayout:
    """Like `load_bundle`, but load only the feature layout. Saved models are not required."""
    return _read_layout(_find_latest_version(Folder(spark, path), "saved_features"))


def _read_layout(folder: Folder) -> FeatureLayout:
    features, levels = run_concurrently(
        folder.spark,
        lambda: _collect_small_table(
            folder, "saved_features", ["ordinal", "feature"], MAX_FEATURES
        ),
        lambda: LevelMap.measured(
            read_table(folder.spark, folder.path, "saved_levels")
        ),
    )
    missing_level = _read_metadata(folder).get("missing_level", DEFAULT_MISSING_LEVEL)
    return FeatureLayout(
        [_feature_from_row(row) for row in features], levels, missing_level
    )


def _read_metadata(folder: Folder) -> dict[str, Any]:
    return folder.read_json(_METADATA_FILE) if folder.has(_METADATA_FILE) else {}


def _collect_small_table(
    folder: Folder, name: str, sort_cols: list[str], limit: int
) -> list[Row]:
    df = read_table(folder.spark, folder.path, name)
    return collect_sorted(df, sort_cols, limit, f"rows in {name}")


def _bundle_to_tables(spark: SparkSession, bundle: ModelBundle) -> dict[str, DataFrame]:
    features = [
        (
            f.name,
            ordinal,
            f.kind,
            f.input_column,
            f.level_name,
            f.fill_value,
            *_serialize_scale(f),
        )
        for ordinal, f in enumerate(bundle.layout.features, start=1)
    ]
    models = [
        (
            name,
            model.intercept,
            own_threshold,
            shared_threshold,
            list(zip(model.names, model.weights.tolist())),
        )
        for name, (model, own_threshold, shared_threshold) in bundle.classifiers.items()
    ]
    levels = bundle.layout.levels
    return {
        "saved_features": create_local_df(spark, features, _FEATURES_SCHEMA).coalesce(
            1
        ),
        "saved_models": create_local_df(spark, models, _MODELS_SCHEMA).coalesce(1),
        "saved_levels": (
            levels.table if levels else create_local_df(spark, [], _LEVELS_SCHEMA)
        ),
    }


def _serialize_scale(feature: Feature) -> tuple[float | None, float | None]:
    if feature.kind == NUMERIC:
        return feature.center, feature.spread
    if (feature.center, feature.spread) != (0, 1):
        raise ValueError(f"a bundle scales only numeric features, not {feature.name!r}")
    return None, None


def _find_latest_version(root: Folder, required_table: str) -> Folder:
    versions = [
        root.subfolder(name)
        for name in root.names()
        if _VERSION_PATTERN.fullmatch(name)
    ]
    for version in reversed(versions):
        if version.has(_METADATA_FILE):
            return version
    if not root.has(f"{required_table}.parquet"):
        raise MissingInputError(f"no saved bundle in {root.path}")
    return root


def _feature_from_row(row: Row) -> Feature:
    feature = Feature(
        row.feature, row.kind, row.input_column, row.level_name, row.fill_value
    )
    if row.kind == NUMERIC:
        return feature._replace(center=row.center, spread=row.spread)
    return feature


def _classifier_from_row(row: Row, feature_names: list[str]) -> Classifier:
    """Build a classifier, matching weights by feature name. Skip nulls and unknown features."""
    weights = dict.fromkeys(feature_names, 0.0)
    for feature, weight in filter(None, row.coefficients):
        if feature in weights and weight is not None:
            weights[feature] += weight
    model = LinearModel(
        feature_names,
        row.intercept,
        np.array([weights[name] for name in feature_names]),
    )
    return Classifier(model, row.own_threshold, row.shared_threshold)
