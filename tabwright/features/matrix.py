"""Feature vectors for all splits of a dataset, with preprocessing fitted on the train split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from tabwright.features.persistence import save_preprocessor
from tabwright.features.stages import Preprocessor
from tabwright.functions.vectors import FEATURES
from tabwright.operators.splitting import SPLIT, TRAIN, VALIDATION, filter_splits
from tabwright.operators.validation import matrix_checks, require_valid_matrix
from tabwright.runtime.storage import freeze, materialize
from tabwright.sources.reports import Reports


@dataclass(frozen=True)
class FeatureMatrix:
    """Feature vectors and the fitted preprocessor that produced them.

    `rows` has `split_name` and `features` columns. Use `preprocessor` to vectorize new data.
    """

    preprocessor: Preprocessor
    rows: DataFrame

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        stages: Sequence[Estimator | Transformer],
        passthrough_cols: Sequence[str],
    ) -> FeatureMatrix:
        """Fit `stages` on the train split only, then transform all rows of `df`."""
        preprocessor = Preprocessor.learn(filter_splits(df, TRAIN), stages)
        return cls(
            preprocessor, preprocessor.transform(df).select(*passthrough_cols, FEATURES)
        )

    @property
    def names(self) -> list[str]:
        return self.preprocessor.feature_names

    @property
    def train(self) -> DataFrame:
        return filter_splits(self.rows, TRAIN)

    @property
    def validation(self) -> DataFrame:
        return filter_splits(self.rows, VALIDATION)

    def frozen(self) -> FeatureMatrix:
        """Compute the vectors once, for jobs that repeatedly scan most of the matrix."""
        return replace(self, rows=freeze(self.rows))

    def stored(self) -> FeatureMatrix:
        """Materialize the vectors partitioned by split, for jobs that read one split at a time."""
        return replace(self, rows=materialize(self.rows, partition_by=SPLIT))

    def save_state(self, reports: Reports) -> None:
        """Save the fitted preprocessor and ordered feature names for later transforms."""
        path = reports.folder.child("preprocessor")
        save_preprocessor(self.rows.sparkSession, self.preprocessor, path)

    def check(self, reports: Reports) -> DataFrame:
        """Write and return each split's shape; raise on mismatched columns or missing values."""
        checks = reports.summary("matrix_shapes", matrix_checks(self.rows, self.names))
        require_valid_matrix(checks)
        return checks
