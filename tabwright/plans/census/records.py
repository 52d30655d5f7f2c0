"""Census column definitions, ingestion, cleaning and split assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.text import (
    binarize_label,
    markers_to_null,
    parse_number,
    strip,
    normalize_label,
)
from tabwright.operators.cleaning import transform_columns
from tabwright.operators.splitting import SPLIT, TEST, stratified_split
from tabwright.runtime.parallel import run_concurrently, spread
from tabwright.sources.delimited import parse_delimited_lines
from tabwright.sources.reports import Reports

# Raw column names, in source file order.
RAW_COLUMNS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
)
PREDICTORS = RAW_COLUMNS[:-1]
INCOME = RAW_COLUMNS[-1]
NUMERIC = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
CATEGORIES = tuple(name for name in PREDICTORS if name not in NUMERIC)
COUNTRY = "native_country"

KEY = "record_id"
ROLE = "file_role"
LABEL = "label"
DEVELOPMENT_ROLE, TEST_ROLE = "dev", "test"
HIGH_INCOME = ">50K"
MISSING_MARKER = "?"
VALIDATION_FRACTION = 0.25


def filter_development(records_df: DataFrame) -> DataFrame:
    """Return the development set, the only records that may be used for fitting."""
    return records_df.filter(F.col(ROLE) == DEVELOPMENT_ROLE)


def typed(raw_df: DataFrame) -> DataFrame:
    """Trim fields, parse numbers and add the binary `label`. Missing-value markers stay as text."""
    return raw_df.withColumns(
        {name: strip(F.col(name)) for name in CATEGORIES}
        | {name: parse_number(strip(F.col(name))) for name in NUMERIC}
        | {
            INCOME: normalize_label(F.col(INCOME)),
            LABEL: binarize_label(F.col(INCOME), HIGH_INCOME),
        }
    )


def clean_records(records_df: DataFrame) -> DataFrame:
    """Replace categorical missing-value markers in typed records with null and drop `income`."""
    cleaned_df = transform_columns(
        records_df, CATEGORIES, lambda col: markers_to_null(col, [MISSING_MARKER])
    )
    return cleaned_df.drop(INCOME)


def with_split(records_df: DataFrame) -> DataFrame:
    """Assign development records to a stratified 75/25 train/validation split, the rest to test."""
    split_expr = stratified_split(
        filter_development(records_df), [KEY], LABEL, VALIDATION_FRACTION
    )
    return records_df.withColumn(
        SPLIT, F.when(F.col(ROLE) == DEVELOPMENT_ROLE, split_expr).otherwise(TEST)
    )


def ingest_lines(lines_df: DataFrame, reports: Reports) -> DataFrame:
    """Write and return typed records parsed from headerless files, quarantining malformed lines.

    The first line of a test file is a comment rather than a record, so it is skipped.
    """
    is_comment = (F.col(ROLE) == TEST_ROLE) & (F.col("line_no") == 1)
    data_lines_df = spread(lines_df.filter(~is_comment), "line_id")
    parsed_df, malformed_df = parse_delimited_lines(
        data_lines_df, "line_text", RAW_COLUMNS
    )
    records_df, _ = run_concurrently(
        lines_df.sparkSession,
        lambda: reports.table(
            "records", typed(parsed_df).select("line_id", ROLE, *RAW_COLUMNS, LABEL)
        ),
        lambda: reports.table("malformed_lines", malformed_df),
    )
    return records_df
