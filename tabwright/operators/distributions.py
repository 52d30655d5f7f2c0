"""Exact quantiles for multiple columns without sorting or shuffling the input rows.

Spark's exact `percentile` holds every distinct value of a column in one task. This module instead
builds a bounded histogram on each pass, then refines only the buckets that contain a target rank.
Each pass narrows the search range by a factor of thousands, so a million rows need two or three
passes and a trillion about four. Skew is not a problem: a frequent value occupies a single bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numbers import finite_or_null
from tabwright.functions.vectors import vector_literal
from tabwright.operators.reshaping import unpivot_numeric

BUCKETS_PER_WINDOW = 8192
MAX_LISTED_VALUES = 1 << 18
# The value range is unknown on the first pass, so it uses logarithmic buckets about 2% wide.
# Fewer than 70,000 of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 48


@dataclass(frozen=True)
class Moments:
    """Count, mean and sum of squared deviations from the mean."""

    n: int = 0
    mean: float | None = None
    squares: float = 0.0

    def deviation(self, ddof: int) -> float | None:
        """Return the standard deviation, or None if there are too few values.

        Use `ddof=0` for a population and `ddof=1` for a sample.
        """
        return math.sqrt(self.squares / (self.n - ddof)) if self.n > ddof else None

    def with_copies(self, value: float, count: int) -> Moments:
        """Return the moments after adding `count` occurrences of `value`, as in imputation."""
        if not self.n:
            return Moments(count, value) if count else self
        n, delta = self.n + count, value - self.mean
        mean_shift = delta * count / n
        return Moments(
            n, self.mean + mean_shift, self.squares + delta * mean_shift * self.n
        )


@dataclass(frozen=True)
class Distribution:
    """Summary statistics for one column. NaN and infinite values are treated as null."""

    moments: Moments = Moments()
    n_null: int = 0
    by_rank: dict[int, float] = field(default_factory=dict)

    def ranked(self, rank: int) -> float | None:
        """Return the value at a precomputed 0-based rank, or the maximum if `rank` is too large."""
        return self.by_rank[min(rank, self.moments.n - 1)] if self.moments.n else None

    def quantile(self, q: float) -> float | None:
        """Return a linearly interpolated quantile. `q` must be 0, 1 or a precomputed quantile."""
        if not self.moments.n:
            return None
        position = q * (self.moments.n - 1)
        low = self.by_rank[math.floor(position)]
        high = self.by_rank[math.ceil(position)]
        return low + (high - low) * (position - math.floor(position))


class _SearchRange(NamedTuple):
    """A range of one column's values that contains unresolved ranks."""

    name: str
    low: float
    high: float
    n: int
    below: int
    ranks: list[int]


def compute_distributions(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = (0.5,),
    ranks: Sequence[int] = (),
) -> dict[str, Distribution]:
    """Compute moments, min, max and the requested exact quantiles and ranks for each column.

    `rows` is scanned multiple times and must be deterministic.
    """
    result = {name: Distribution() for name in columns}
    if not columns:
        return result
    pending_ranges = []
    for col_index, buckets in _build_initial_histogram(rows, columns).groupby("place"):
        name, non_null_buckets = columns[col_index], buckets.dropna(subset="low")
        moments = _pooled_moments(non_null_buckets)
        result[name] = Distribution(moments, int(buckets.n.sum()) - moments.n)
        if moments.n:
            target_ranks = _required_ranks(moments.n, quantiles, ranks)
            pending_ranges += _narrow_search_ranges(
                name, non_null_buckets, 0, target_ranks, result[name].by_rank
            )
    while pending_ranges:
        current_ranges = pending_ranges
        pending_ranges = []
        for range_index, buckets in _refine_histogram(rows, current_ranges).groupby(
            "place"
        ):
            name, _, _, _, rank_offset, target_ranks = current_ranges[range_index]
            pending_ranges += _narrow_search_ranges(
                name, buckets, rank_offset, target_ranks, result[name].by_rank
            )
    return result


def _required_ranks(
    n: int, quantiles: Sequence[float], ranks: Sequence[int]
) -> set[int]:
    positions = [q * (n - 1) for q in (0, *quantiles, 1)] + [
        min(rank, n - 1) for rank in ranks
    ]
    return {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }


def _narrow_search_ranges(
    name: str,
    buckets: pd.DataFrame,
    rank_offset: int,
    ranks: Iterable[int],
    by_rank: dict[int, float],
) -> list[_SearchRange]:
    """Store the values of resolved ranks in `by_rank` and return search ranges for the rest."""
    sorted_buckets = buckets.sort_values("low")
    lows = sorted_buckets.low.to_numpy()
    highs = sorted_buckets.high.to_numpy()
    counts = sorted_buckets.n.to_numpy()
    start_ranks = rank_offset + np.cumsum(counts) - counts
    search_ranges: dict[int, _SearchRange] = {}
    for rank in ranks:
        i = int(np.searchsorted(start_ranks, rank, side="right")) - 1
        low = float(lows[i])
        high = float(highs[i])
        n = int(counts[i])
        start = int(start_ranks[i])
        if low == high or rank == start:
            by_rank[rank] = low
        elif rank == start + n - 1:
            by_rank[rank] = high
        else:
            search_ranges.setdefault(
                i, _SearchRange(name, low, high, n, start, [])
            ).ranks.append(rank)
    return list(search_ranges.values())


def _pooled_moments(buckets: pd.DataFrame) -> Moments:
    if buckets.empty:
        return Moments()
    # Center on an observed value so a constant column has a standard deviation of exactly 0.
    origin = buckets.low.iloc[0]
    offsets = buckets.average.clip(buckets.low, buckets.high) - origin
    mean_offset = np.average(offsets, weights=buckets.n)
    within_variance = buckets.variance.where(buckets.low < buckets.high, 0.0)
    sum_of_squares = (
        buckets.n * (within_variance + (offsets - mean_offset) ** 2)
    ).sum()
    return Moments(
        int(buckets.n.sum()), float(origin + mean_offset), float(sum_of_squares)
    )


def _build_initial_histogram(rows: DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    value = F.col("value")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    histogram = (
        unpivot_numeric(rows, columns)
        .withColumn("value", finite_or_null(value))
        .groupBy("place", bucket.alias("bucket"))
        .agg(
            *_bucket_aggregates(),
            F.avg(value).alias("average"),
            F.var_pop(value).alias("variance"),
        )
    )
    return histogram.toArrow().to_pandas().sort_values(["n", "bucket"], ascending=False)


def _refine_histogram(
    rows: DataFrame, search_ranges: list[_SearchRange]
) -> pd.DataFrame:
    """Build a finer histogram per search range, with one bucket per value once few rows remain."""
    value = F.col("value")
    range_index = F.col("place")
    low = vector_literal(search_range.low for search_range in search_ranges)[
        range_index
    ]
    high = vector_literal(search_range.high for search_range in search_ranges)[
        range_index
    ]
    use_exact_values = (
        sum(search_range.n for search_range in search_ranges) <= MAX_LISTED_VALUES
    )
    bucket = (
        value
        if use_exact_values
        else F.floor((value - low) / (high - low) * BUCKETS_PER_WINDOW)
    )
    histogram = (
        unpivot_numeric(rows, [search_range.name for search_range in search_ranges])
        .filter(value.between(low, high))
        .groupBy(range_index, bucket.alias("bucket"))
        .agg(*_bucket_aggregates())
    )
    return histogram.toArrow().to_pandas()


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
