"""Car-price feature vector: twelve scaled numerics, then one-hot make, fuel and province."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.features.encoding import FrequencyEncoder, LevelEncoder, TargetEncoder
from tabwright.features.imputation import Fill
from tabwright.features.matrix import FeatureMatrix
from tabwright.features.stages import FittedStage, DataclassEstimator
from tabwright.features.vectorizers import Vectorizer
from tabwright.functions.numbers import clip, safe_ratio
from tabwright.operators.distributions import compute_distributions
from tabwright.operators.splitting import SPLIT
from tabwright.plans.listing.adverts import (
    CATEGORIES,
    HIGH_CARDINALITY,
    KEY,
    LOW_CARDINALITY,
    NUMERIC,
    PRICE,
)

MISSING_LEVEL = "__MISSING__"
MAKE_MEAN_PRICE = "mark_price_mean"
ENGINEERED = (
    "car_age",
    "log_mileage",
    "engine_liters",
    "age_x_liters",
    "mileage_per_year",
    MAKE_MEAN_PRICE,
)
FREQUENCY_COLUMNS = {name: f"{name}_freq" for name in HIGH_CARDINALITY}


@dataclass(eq=False)
class CarFeatureTransformer(FittedStage):
    """Adds age, mileage and engine features to imputed rows. Age is relative to `newest_year`."""

    newest_year: float

    def _transform(self, df: DataFrame) -> DataFrame:
        age = clip(self.newest_year - F.col("prod_year"), low=0.0)
        mileage = F.col("mileage")
        liters = F.col("vol_engine") / 1000.0
        return df.withColumns(
            {
                "car_age": age,
                "log_mileage": F.log1p(clip(mileage, low=0.0)),
                "engine_liters": liters,
                "age_x_liters": age * liters,
                "mileage_per_year": safe_ratio(mileage, age),
            }
        )


@dataclass(eq=False)
class CarFeatureEstimator(DataclassEstimator):
    """Computes the numeric column medians and the latest production year from the same scans."""

    def _fit(self, train: DataFrame) -> PipelineModel:
        distributions = compute_distributions(train, NUMERIC)
        newest_year = distributions["prod_year"].quantile(1) or 0.0
        return PipelineModel(
            [Fill.with_medians(distributions), CarFeatureTransformer(newest_year)]
        )


def missing_category_imputer() -> Fill:
    """Return an imputer giving null categories their own level, as missingness is informative."""
    return Fill(dict.fromkeys(CATEGORIES, MISSING_LEVEL))


def make_price_encoder() -> LevelEncoder:
    """Return a target encoder that maps each car make to its mean price."""
    return TargetEncoder({"mark": MAKE_MEAN_PRICE}, PRICE)


def preprocessing_stages() -> list[Estimator | Transformer]:
    """Return stages to impute nulls, derive and scale numerics, and add unscaled indicators."""
    numeric = [*NUMERIC, *ENGINEERED, *FREQUENCY_COLUMNS.values()]
    estimators = [
        CarFeatureEstimator(),
        make_price_encoder(),
        FrequencyEncoder(FREQUENCY_COLUMNS),
    ]
    return [
        missing_category_imputer(),
        Vectorizer(numeric, LOW_CARDINALITY, numeric_from=estimators),
    ]


def feature_matrix(adverts: DataFrame, keys: Sequence[str] = (KEY,)) -> FeatureMatrix:
    """Build the feature matrix from deduplicated adverts with assigned splits."""
    return FeatureMatrix.learn(adverts, preprocessing_stages(), [*keys, SPLIT, PRICE])
