"""Normalize inconsistent flags and numeric codes to categorical labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.text import strip


def normalize_yes_no(
    text: Column, missing: str = "MISSING", other: str = "OTHER"
) -> Column:
    """Map y/1 to 'Y' and n/0 to 'N', ignoring case and surrounding whitespace."""
    flag_map = F.expr("map('Y', 'Y', 'y', 'Y', '1', 'Y', 'N', 'N', 'n', 'N', '0', 'N')")
    fallback = F.when(text.isNull(), missing).otherwise(other)
    return F.coalesce(flag_map[strip(text.cast("string"))], fallback)


def decode_codes(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map numeric codes to labels, using `default` for null or unmapped codes."""
    cases = [F.when(code == value, label) for value, label in labels.items()]
    return F.coalesce(*cases, F.lit(default))
