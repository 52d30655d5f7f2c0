"""Helpers for safely escaping SQL identifiers and literals."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType


def quoted(name: str) -> str:
    """Quote a column name for SQL so that dots, spaces and hyphens are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def category_level_sql(df: DataFrame, name: str) -> str:
    """Return SQL that casts a column to string category levels.

    Whole numbers are formatted identically across numeric types, so 1 and 1.0 share a level.
    """
    value = quoted(name)
    if not isinstance(df.schema[name].dataType, FractionalType):
        return f"string({value})"
    bigint_sql = f"try_cast({value} AS bigint)"
    return f"IF({value} = {bigint_sql}, string({bigint_sql}), string({value}))"


def sql_number(value: float | None) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def sql_string_literal(value: str | None) -> str:
    """Format a string as SQL, hex-encoded rather than quoted because levels come from data."""
    return "string(NULL)" if value is None else f"string(X'{value.encode().hex()}')"
