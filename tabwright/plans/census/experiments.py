"""k-NN experiments on the census feature matrix. Neighbours come only from the training split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabwright.evaluation.classification import confusion_counts, with_scores
from tabwright.features.matrix import FeatureMatrix
from tabwright.features.stages import Preprocessor
from tabwright.functions.vectors import FEATURES
from tabwright.neighbours.blocks import EUCLIDEAN, MANHATTAN
from tabwright.neighbours.index import NeighbourIndex
from tabwright.neighbours.probes import distance_profile
from tabwright.neighbours.voting import binary_votes
from tabwright.operators.reshaping import fill_missing_counts, global_row_number
from tabwright.operators.sampling import sampling_hash
from tabwright.operators.splitting import TRAIN, VALIDATION, filter_splits
from tabwright.plans.census.preparation import COUNTRY_STRATEGIES, feature_matrices
from tabwright.plans.census.records import KEY, LABEL
from tabwright.runtime.parallel import run_concurrently, time_action
from tabwright.runtime.small import create_local_df

BASELINE_K = 5
# Hyperparameter grid: neighbour counts and distance metrics.
SWEEP_KS = (1, 3, 5, 7, 9, 11, 15, 21, 31, 51)
SWEEP_PS = (EUCLIDEAN, MANHATTAN)


@dataclass(frozen=True)
class IncomeClassifier:
    """A k-NN classifier holding a feature matrix and a neighbour index of its training rows."""

    matrix: FeatureMatrix
    index: NeighbourIndex

    @classmethod
    def fit(cls, matrix: FeatureMatrix, max_k: int = BASELINE_K) -> IncomeClassifier:
        return cls(matrix, NeighbourIndex.build(matrix.train, KEY, LABEL, max_k))

    def neighbours(
        self, splits: Sequence[str], k: int = BASELINE_K, p: int = EUCLIDEAN
    ) -> DataFrame:
        return self.index.search(filter_splits(self.matrix.rows, *splits), KEY, k, p)

    def scores(self, split: str, ks: Sequence[int], p: int) -> DataFrame:
        """Compute confusion counts and metrics per `(p, k)` on one split, using a single search."""
        predictions_df = binary_votes(
            self.neighbours([split], max(ks), p), ks
        ).withColumn("p", F.lit(p))
        param_grid_df = create_local_df(
            predictions_df.sparkSession, [(p, k) for k in ks], "p int, k int"
        )
        return with_scores(
            fill_missing_counts(
                confusion_counts(predictions_df, ["p", "k"], LABEL), param_grid_df
            )
        )

    def sweep(
        self, ks: Sequence[int] = SWEEP_KS, ps: Sequence[int] = SWEEP_PS
    ) -> DataFrame:
        """Grid search `(p, k)` on the validation split and flag the best pair as `selected`.

        Rank by F1, then accuracy, both rounded to four decimals; ties go to Euclidean, then lower k.
        Distance metrics are searched sequentially so that each has its own `search_seconds`.
        """
        timed_results = [
            time_action(lambda: self.scores(VALIDATION, ks, p).toArrow()) for p in ps
        ]
        tables = [
            table.append_column("search_seconds", [[seconds] * len(ks)])
            for table, seconds in timed_results
        ]
        scores_df = self.matrix.rows.sparkSession.createDataFrame(
            pa.concat_tables(tables)
        )
        order_by = [
            F.round("f1", 4).desc(),
            F.round("accuracy", 4).desc(),
            F.desc("p"),
            "k",
        ]
        return scores_df.coalesce(1).withColumn(
            "selected", global_row_number(*order_by) == 1
        )


class EncodingTrial(NamedTuple):
    """The baseline classifier and its validation metrics for one country encoding strategy."""

    strategy: str
    classifier: IncomeClassifier
    scores: Row
    seconds: float
    """Time to vectorize, index and search for this strategy, measured in isolation."""
    shared_seconds: float
    """Time to fit the preprocessing shared by all strategies."""


def evaluate_encodings(
    records_df: DataFrame,
    strategies: Sequence[str] = COUNTRY_STRATEGIES,
    max_k: int = BASELINE_K,
) -> list[EncodingTrial]:
    """Evaluate the baseline classifier on the validation split with each country encoding."""
    matrices, shared_seconds = time_action(
        lambda: feature_matrices(records_df, strategies)
    )

    def evaluate_baseline(matrix: FeatureMatrix) -> tuple[IncomeClassifier, Row]:
        classifier = IncomeClassifier.fit(matrix, max_k)
        return (
            classifier,
            classifier.scores(VALIDATION, [BASELINE_K], EUCLIDEAN).first(),
        )

    runs = {
        name: time_action(partial(evaluate_baseline, matrix))
        for name, matrix in matrices.items()
    }
    return [
        EncodingTrial(name, *result, seconds, shared_seconds)
        for name, (result, seconds) in runs.items()
    ]


def summarize_encoding_trials(
    spark: SparkSession, trials: Sequence[EncodingTrial]
) -> DataFrame:
    """Return one row per trial, flagging the highest validation F1 as `best`."""
    best_strategy = max(trials, key=lambda trial: trial.scores.f1).strategy
    return create_local_df(
        spark,
        [
            (
                name,
                len(classifier.matrix.names),
                scores.accuracy,
                scores.f1,
                *timings,
                name == best_strategy,
            )
            for name, classifier, scores, *timings in trials
        ],
        "strategy string, n_features int, accuracy double, f1 double, seconds double,"
        " shared_seconds double, best boolean",
    )


def distance_diagnostics(
    records_df: DataFrame,
    preprocessor: Preprocessor,
    n_queries: int = 25,
    nearest_rank: int = 2,
) -> DataFrame:
    """Profile distances from sampled validation rows to training rows, before and after scaling."""
    *encoders, layout = preprocessor.stages
    layouts = {"before_scaling": layout.unscaled(), "after_scaling": layout}

    def profile_distances(setting: str) -> tuple:
        vectorize = PipelineModel([*encoders, layouts[setting]]).transform
        sample_df = (
            filter_splits(records_df, VALIDATION)
            .orderBy(sampling_hash([KEY]))
            .limit(n_queries)
        )
        query_vectors = [
            vector for (vector,) in vectorize(sample_df).select(FEATURES).collect()
        ]
        return setting, *distance_profile(
            vectorize(filter_splits(records_df, TRAIN)), query_vectors, nearest_rank
        )

    return create_local_df(
        records_df.sparkSession,
        run_concurrently(
            records_df.sparkSession,
            *[partial(profile_distances, setting) for setting in layouts],
        ),
        "setting string, n_queries int, mean_nearest double, mean_median double,"
        " mean_farthest double, mean_ratio double",
    )
