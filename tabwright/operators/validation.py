"""Validation for schemas, feature matrices and scoring output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabwright.errors import ValidationError
from tabwright.functions.vectors import FEATURE_NAMES, FEATURES, count_non_finite
from tabwright.operators.splitting import SPLIT

PROBABILITIES = ("probability_0", "probability_1")
PROBABILITY_TOLERANCE = 1e-6


def validate_schema(
    df: DataFrame,
    required: Sequence[str] = (),
    numeric: Sequence[str] = (),
    forbidden: Sequence[str] = (),
) -> None:
    """Check the required, numeric and forbidden column constraints.

    Raises a single `ValidationError` listing all violations, if there are any.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{name} is absent" for name in (*required, *numeric) if name not in dtypes
    ]
    errors += [
        f"{name} is not numeric"
        for name in numeric
        if name in dtypes and not isinstance(dtypes[name], NumericType)
    ]
    errors += [f"{name} must not be present" for name in forbidden if name in dtypes]
    if errors:
        raise ValidationError("unexpected columns: " + "; ".join(errors))


def require_all(checks_df: DataFrame, condition: str, check_name: str) -> None:
    """Raise `ValidationError` with sample failures unless every row satisfies the SQL condition."""
    failures = checks_df.filter(~F.expr(condition).eqNullSafe(True)).take(10)
    if failures:
        raise ValidationError(
            f"{check_name} failed: {[row.asDict() for row in failures]}"
        )


def score_checks(
    scores_df: DataFrame,
    expected_rows: int,
    label_col: str = "label",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Check the row count, labels and probabilities of scoring output.

    Returns `*groups, check_name, observed, passed`, where `observed` is the difference from the
    expected row count or the number of invalid rows.
    """
    validate_schema(scores_df, required=[*groups, label_col], numeric=PROBABILITIES)
    probability_sum = F.col(PROBABILITIES[0]) + F.col(PROBABILITIES[1])
    counts = scores_df.groupBy(*groups).agg(
        (F.count("*") - expected_rows).alias("row_count"),
        F.count_if(~F.col(label_col).isin(0, 1).eqNullSafe(True)).alias("labels"),
        F.count_if(probability_sum.isNull()).alias("probabilities_present"),
        F.count_if(F.abs(probability_sum - 1) >= PROBABILITY_TOLERANCE).alias(
            "probability_sum"
        ),
    )
    checks_df = counts.unpivot(list(groups), None, "check_name", "observed")
    return checks_df.withColumn("passed", F.col("observed") == 0)


def matrix_checks(
    matrix_df: DataFrame, train_feature_names: Sequence[str]
) -> DataFrame:
    """Report each split's shape, consistency with the training features and non-finite count."""
    field = matrix_df.schema[FEATURES]
    names_match = field.metadata.get(FEATURE_NAMES) == list(train_feature_names)
    num_features = F.array_size(FEATURES)
    return matrix_df.groupBy(SPLIT).agg(
        F.count("*").alias("n_rows"),
        F.max(num_features).alias("n_columns"),
        (
            F.bool_and(num_features.eqNullSafe(len(train_feature_names))) & names_match
        ).alias("same_columns"),
        F.sum(count_non_finite(F.col(FEATURES))).alias("n_missing"),
        F.lit(isinstance(field.dataType.elementType, NumericType)).alias("all_numeric"),
    )


def require_valid_matrix(checks_df: DataFrame) -> None:
    """Raise `ValidationError` unless `matrix_checks` found matching columns and only finite numbers."""
    require_all(
        checks_df,
        "same_columns AND all_numeric AND n_missing = 0",
        "feature matrix checks",
    )
