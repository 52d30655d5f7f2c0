"""Base classes for preprocessing stages, and the fitted preprocessing pipeline."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame


class DataclassEstimator(Estimator):
    """Base class for estimators configured through dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStage(Model):
    """Base class for transformers that keep all state in dataclass fields for serialization."""

    def __post_init__(self) -> None:
        Model.__init__(self)


class Preprocessor(PipelineModel):
    """Fitted pipeline that transforms cleaned rows into a `features` vector column."""

    @classmethod
    def learn(
        cls, train: DataFrame, stages: Sequence[Estimator | Transformer]
    ) -> Preprocessor:
        """Fit `stages` as a pipeline. The last stage must produce a `FeatureLayout`."""
        return cls(list(_flatten_stages(Pipeline(stages=list(stages)).fit(train))))

    @property
    def feature_names(self) -> list[str]:
        return self.stages[-1].names


def _flatten_stages(stage: Transformer) -> Iterator[Transformer]:
    if isinstance(stage, PipelineModel):
        for nested_stage in stage.stages:
            yield from _flatten_stages(nested_stage)
    else:
        yield stage
