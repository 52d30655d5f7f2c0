"""Clean raw string columns and parse them into numbers and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.numbers import is_finite

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers used in spreadsheet and DataFrame exports.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    # Trimming is slower with a larger character set, so use a fast path for the common ASCII case.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.btrim(text, F.when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def markers_to_null(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    return F.when(~text.isin(*markers), text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, returning null for invalid input.

    A plain cast would also accept '1d', '0x1p3', 'NaN' and 'Infinity'.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no fraction or exponent, returning null for invalid input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def parse_whole_number(text: Column) -> Column:
    """Parse like `parse_integer`, but also accept whole numbers such as '12.0' and '1.2e1'."""
    number = parse_number(text)
    return F.coalesce(
        parse_integer(text), F.when(number % 1 == 0, number.try_cast("bigint"))
    )


def normalize_label(text: Column) -> Column:
    """Remove periods and surrounding whitespace from a class label."""
    return strip(F.replace(text, F.lit(".")))


def binarize_label(text: Column, positive_label: str) -> Column:
    """Return 1 if the normalized label equals `positive_label`, otherwise 0 (also for null)."""
    return normalize_label(text).eqNullSafe(positive_label).cast("int")
