"""Distances from a few probe vectors to every training row."""

from collections.abc import Sequence
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.vectors import FEATURES
from tabwright.neighbours.blocks import EUCLIDEAN, minkowski_norm
from tabwright.operators.distributions import compute_distributions
from tabwright.runtime.arrays import to_matrix, to_vectors
from tabwright.runtime.storage import freeze


class DistanceProfile(NamedTuple):
    """Distance statistics averaged over the probes.

    A nearest-to-farthest ratio near 1 means that all rows are roughly equidistant from a probe.
    """

    n_queries: int
    mean_nearest: float | None = None
    mean_median: float | None = None
    mean_farthest: float | None = None
    mean_ratio: float | None = None


def probe_distances(
    probes: Sequence[Sequence[float]], p: int = EUCLIDEAN, vector: str = FEATURES
) -> Column:
    """Return an array column with the row's distance to each probe."""
    probe_matrix = np.array(probes, dtype=float)

    @F.arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        return to_vectors(
            np.column_stack(
                [minkowski_norm(points - probe, p) for probe in probe_matrix]
            )
        )

    return compute_distances(vector)


def distance_profile(
    train: DataFrame,
    probes: Sequence[Sequence[float]],
    nearest_rank: int = 1,
    vector: str = FEATURES,
) -> DistanceProfile:
    """Summarise each probe's nearest, exact median and farthest Euclidean distance to `train`.

    With `nearest_rank=2`, "nearest" is the second smallest distance, which excludes a self-match.
    """
    if not probes:
        return DistanceProfile(0)
    names = [f"probe_{i}" for i in range(len(probes))]
    distances_df = freeze(
        train.select(probe_distances(probes, vector=vector).alias("distances"))
    )
    wide_df = distances_df.selectExpr(
        *[f"distances[{i}] AS {name}" for i, name in enumerate(names)]
    )
    stats = [
        (
            distribution.ranked(nearest_rank - 1),
            distribution.quantile(0.5),
            distribution.quantile(1),
        )
        for distribution in compute_distributions(
            wide_df, names, ranks=[nearest_rank - 1]
        ).values()
        if distribution.moments.n
    ]
    per_probe = [
        (near, median, far, near / far if far else 0.0) for near, median, far in stats
    ]
    return DistanceProfile(len(probes), *map(fmean, zip(*per_probe)))
