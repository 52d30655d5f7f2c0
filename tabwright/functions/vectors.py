"""Expressions over feature vectors, which are columns of type array<double>."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.names import quoted, sql_number
from tabwright.functions.numbers import is_finite

FEATURES = "features"
# Column metadata key that holds a vector's feature names.
FEATURE_NAMES = "feature_names"


def vector_literal(values: Iterable[float]) -> Column:
    """Build a constant vector, sent to the JVM as one JSON string to stay fast at any length."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def large_sql_expr(sql: str) -> Column:
    """Wrap a SQL expression with hundreds of terms so that the JVM can JIT-compile it.

    Whole-stage codegen fuses a stage into one Java method, and HotSpot interprets methods over
    8,000 bytes instead of compiling them, which is several times slower. A projection containing
    a lambda is split into many short methods, so the expression is guarded by an always-true one.
    """
    return F.expr(f"IF(forall(array(0), _ -> true), {sql}, NULL)")


def weighted_sum(
    vector: str, weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Compute `intercept + dot(weights, vector)`.

    The summation order is fixed so that equal vectors produce identical results.
    """
    terms = [sql_number(intercept)] + [
        f"get({quoted(vector)}, {index}) * {sql_number(weight)}"
        for index, weight in enumerate(weights)
        if weight != 0
    ]
    # Pairwise summation keeps the expression tree shallow, even for wide vectors.
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return large_sql_expr(terms[0])


def distance_to(vector: str, reference: Iterable[float], p: int) -> Column:
    """Compute the Euclidean (`p=2`) or Manhattan (`p=1`) distance to a constant vector."""
    terms = F.zip_with(
        vector, vector_literal(reference), lambda a, b: F.pow(F.abs(a - b), p)
    )
    return F.pow(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term), 1 / p)


def count_non_finite(vector: Column) -> Column:
    """Count the elements that are null, NaN or infinite."""
    # Fast path so most rows skip the slow count: NaN sorts highest in `array_max`, and a null
    # element makes `array_contains` return null instead of false.
    all_finite = is_finite(F.array_max(vector)) & ~F.array_contains(
        vector, float("-inf")
    )
    non_finite = F.filter(vector, lambda x: ~is_finite(x).eqNullSafe(True))
    return F.when(all_finite, 0).otherwise(F.array_size(non_finite))
