"""Numeric expressions for feature engineering. Nulls propagate unless stated otherwise."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(value: Column) -> Column:
    """Cast to double and replace null with 0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clip(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clip a value to a range. `greatest` and `least` alone would replace a null with a bound."""
    clipped = value if low is None else F.greatest(value, F.lit(low))
    clipped = clipped if high is None else F.least(clipped, F.lit(high))
    return F.when(value.isNotNull(), clipped)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / (denominator + 1)`. A zero denominator is safe; -1 gives null."""
    return F.try_divide(numerator, denominator + 1.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return null_to_zero(F.try_divide(numerator, denominator))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Count the edges strictly below the value, so a value on an edge falls in the lower bin."""
    return reduce(lambda acc, edge: acc + (value > edge).cast("int"), edges, F.lit(0))


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the zero-based bin index of a value in `[low, high]`. The last bin includes `high`."""
    bin_index = F.floor(ratio_or_zero(n_bins * (value - low), high - low))
    return F.when(value.isNotNull(), F.least(bin_index, F.lit(n_bins - 1))).cast("int")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability, saturating at exactly 0 or 1 for extreme inputs."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def smoothed_mean(
    total: Column, n: Column, prior: float | None, weight: float
) -> Column:
    """Return the mean of `n` values, smoothed with `weight` pseudo-observations of `prior`."""
    prior_mean = F.lit(prior).cast("double")
    return F.coalesce(F.try_divide(total + weight * prior_mean, n + weight), prior_mean)
