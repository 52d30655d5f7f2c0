"""Concurrent fitting of independent estimators."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame

from tabwright.features.encoding import LevelEncoder
from tabwright.features.levels import LevelCounts, count_levels
from tabwright.features.stages import DataclassEstimator
from tabwright.runtime.parallel import run_concurrently


@dataclass(eq=False)
class SharedScanEstimator(DataclassEstimator):
    """Fits independent estimators concurrently, sharing one scan across all level encoders.

    Encoders that use a target must all use the same target column.
    """

    learners: Sequence[Estimator]

    def fit_and_count(
        self, train: DataFrame, extra_cols: Sequence[str] = ()
    ) -> tuple[PipelineModel, LevelCounts]:
        """Return the fitted pipeline and level counts for the encoder inputs and `extra_cols`."""
        encoders = [
            estimator
            for estimator in self.learners
            if isinstance(estimator, LevelEncoder)
        ]
        other_estimators = [
            estimator for estimator in self.learners if estimator not in encoders
        ]
        input_cols = [name for encoder in encoders for name in encoder.outputs]
        columns = list(dict.fromkeys([*input_cols, *extra_cols]))
        targets = sorted({encoder.target_column for encoder in encoders} - {None})
        if len(targets) > 1:
            raise ValueError(
                f"encoders that share a scan need one target, not {targets}"
            )
        counts, *models = run_concurrently(
            train.sparkSession,
            partial(count_levels, train, columns, *targets),
            *[partial(estimator.fit, train) for estimator in other_estimators],
        )
        return (
            PipelineModel(
                models + [encoder.from_counts(counts) for encoder in encoders]
            ),
            counts,
        )

    def _fit(self, train: DataFrame) -> PipelineModel:
        return self.fit_and_count(train)[0]
