"""Parse headerless, unquoted delimited text using declared column names."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import column
from tabwright.functions.text import strip


class ParsedLines(NamedTuple):
    """Parsed lines, split into valid and malformed records by field count."""

    records: DataFrame
    """The remaining input columns plus one untrimmed string column per declared name."""
    malformed: DataFrame
    """The input rows with too few or too many fields, with the field count in `n_fields`."""


def parse_delimited_lines(
    lines: DataFrame, text_col: str, names: Sequence[str], separator: str = ","
) -> ParsedLines:
    """Split each line on every separator, treating quotes as literals. Blank lines are skipped."""
    split_df = lines.filter(strip(column(text_col)) != "").withColumn(
        "_fields", F.split(column(text_col), re.escape(separator))
    )
    fields = F.col("_fields")
    is_valid = F.size(fields) == len(names)
    columns = {name: F.get(fields, index) for index, name in enumerate(names)}
    return ParsedLines(
        records=split_df.filter(is_valid)
        .withColumns(columns)
        .drop(text_col, "_fields"),
        malformed=split_df.filter(~is_valid)
        .withColumn("n_fields", F.size(fields))
        .drop("_fields"),
    )
