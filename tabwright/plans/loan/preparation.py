"""Build feature vectors from raw loan predictors, identically for training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import ValidationError
from tabwright.features.matrix import FeatureMatrix
from tabwright.features.stages import FittedStage
from tabwright.features.vectorizers import AutoVectorizer
from tabwright.functions.codes import decode_codes, normalize_yes_no
from tabwright.functions.numbers import bucketize, clip, flag, null_to_zero, safe_ratio
from tabwright.operators.cleaning import add_missing_columns
from tabwright.operators.splitting import SPLIT
from tabwright.plans.loan.records import KEY, PREDICTOR_TYPES, PREDICTORS, TARGET

MISSING_LEVEL = "MISSING"
SMOOTHING = 50.0
LARGE_EMPLOYER_THRESHOLD = 50
# Upper bounds of the approved amount buckets.
APPROVAL_LIMITS = (50_000, 150_000, 350_000, 1_000_000)


def cleaned_codes() -> dict[str, Column]:
    """Return expressions that normalize flags and numeric codes to non-null category levels."""
    return {
        "new_exist": decode_codes(F.col("new_exist"), {1: "EXISTING", 2: "NEW"}, "UNK"),
        "urban_rural": decode_codes(
            F.floor("urban_rural"), {1: "URBAN", 2: "RURAL"}, "UNDEF"
        ),
        "rev_line_cr": normalize_yes_no(F.col("rev_line_cr"), MISSING_LEVEL),
        "low_doc": normalize_yes_no(F.col("low_doc"), MISSING_LEVEL),
    }


def risk_features() -> dict[str, Column]:
    """Return row-level risk feature expressions. Ratios and logarithms propagate nulls."""
    approved = F.col("gr_appv")
    guaranteed = F.col("guar_appv")
    disbursed = F.col("disbursement_gross")
    employees = F.col("no_emp")
    total_jobs = null_to_zero(F.col("create_job")) + null_to_zero(F.col("retained_job"))
    sector = F.floor(F.col("naics") / 10_000)
    return {
        "guarantee_ratio": clip(safe_ratio(guaranteed, approved), 0.0, 1.0),
        "bank_exposure_amt": clip(approved - guaranteed, low=0.0),
        "disb_to_appv_ratio": safe_ratio(disbursed, approved),
        "appv_per_employee": safe_ratio(approved, employees),
        "total_jobs": total_jobs,
        "appv_per_job": safe_ratio(approved, total_jobs),
        "log_gross_appv": F.log1p(clip(approved, low=0.0)),
        "log_disbursement": F.log1p(clip(disbursed, low=0.0)),
        "has_outstanding_balance": flag(F.col("balance_gross") > 0),
        "same_state_lender": flag(F.upper("state") == F.upper("bank_state")),
        "naics_sector": F.when(sector != 0, sector.cast("string")).otherwise("UNK"),
        "is_franchise": flag(F.col("franchise_code") > 1),
        "creates_jobs": flag(F.col("create_job") > 0),
        "is_large_employer": flag(employees >= LARGE_EMPLOYER_THRESHOLD),
        "appv_size_bucket": bucketize(null_to_zero(approved), APPROVAL_LIMITS),
    }


@dataclass(eq=False)
class LoanFeatureTransformer(FittedStage):
    """Normalizes codes and adds risk features. Missing predictor columns are treated as null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        predictors_df = add_missing_columns(df, PREDICTOR_TYPES)
        return predictors_df.withColumns(cleaned_codes() | risk_features())


def build_vectorizer(categorical_columns: Sequence[str] = ()) -> AutoVectorizer:
    """Build an unfitted vectorizer over the predictors, followed by the risk features.

    `categorical_columns` are target-encoded regardless of type; risk features still use their
    original numeric values.
    """
    input_columns = [*PREDICTORS, *risk_features()]
    if unknown_columns := set(categorical_columns) - set(input_columns):
        raise ValidationError(f"no such model inputs: {sorted(unknown_columns)}")
    return AutoVectorizer(
        input_columns,
        TARGET,
        smoothing=SMOOTHING,
        missing_level=MISSING_LEVEL,
        as_target_encoded=categorical_columns,
    )


def feature_matrix(
    loans_df: DataFrame,
    keys: Sequence[str] = (KEY,),
    categorical_columns: Sequence[str] = (),
) -> FeatureMatrix:
    """Build the feature matrix for labelled loans that are already assigned to splits."""
    stages = [LoanFeatureTransformer(), build_vectorizer(categorical_columns)]
    return FeatureMatrix.learn(loans_df, stages, [*keys, SPLIT, TARGET])
