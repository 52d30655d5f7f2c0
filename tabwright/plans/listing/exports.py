"""Ingest advert exports from a `file_id, file_name, csv_text` table with one CSV file per row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.text import markers_to_null
from tabwright.operators.lookup import LookupTable, join_lookups
from tabwright.plans.listing.adverts import CATEGORIES, COLUMNS, NUMERIC, PRICE
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.storage import freeze
from tabwright.sources.csv_files import read_csv_records
from tabwright.sources.reports import Reports

RECORD_KEY = ("file_id", "row_no")


def ingest_exports(
    files: DataFrame, reports: Reports, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Write and return the typed adverts. The first column of each file is a row index.

    An entire file is rejected if it is unreadable, is missing a column or has a non-numeric
    price. Rejected files and malformed records are quarantined in `set_aside` with the reason.
    `aliases` maps alternative header names to the advert columns.
    """
    parsed = freeze(_parse_exports(files, aliases))
    quarantined = parsed.filter("set_aside IS NOT NULL").select(
        *RECORD_KEY, "rejects_file", "set_aside.*"
    )
    adverts, _ = run_concurrently(
        files.sparkSession,
        lambda: reports.table("adverts", _filter_accepted(parsed)),
        lambda: reports.table("set_aside", quarantined),
    )
    return adverts


def _parse_exports(files: DataFrame, aliases: Mapping[str, str] | None) -> DataFrame:
    csv_df = files.select("file_id", "file_name", "csv_text")
    records = read_csv_records(
        csv_df, "csv_text", COLUMNS, skip_columns=1, aliases=aliases
    )
    missing = records.absent(COLUMNS)
    is_invalid_price = (
        markers_to_null(records.field(PRICE)).isNotNull() & F.col(PRICE).isNull()
    )
    file_error = F.coalesce(
        "file_problem",
        F.when(
            records.is_file_row & (missing != ""),
            F.concat(F.lit("absent columns: "), missing),
        ),
        F.when(records.is_well_formed & is_invalid_price, "a price is not a number"),
    )
    rejection_reason = F.coalesce("file_problem", records.record_problem)
    typed = records.typed(CATEGORIES, [*NUMERIC, PRICE]).withColumn(
        "file_problem", file_error
    )
    return typed.select(
        *RECORD_KEY,
        *COLUMNS,
        records.is_well_formed.alias("well_formed"),
        F.col("file_problem").isNotNull().alias("rejects_file"),
        records.set_aside(rejection_reason, "file_name").alias("set_aside"),
    )


def _filter_accepted(parsed: DataFrame) -> DataFrame:
    rejected_files = parsed.filter("rejects_file").select("file_id").distinct()
    lookup = LookupTable.measured(rejected_files, F.col("file_id"), F.lit(True))
    flagged = join_lookups(
        parsed.filter("well_formed"), {"rejected": (F.col("file_id"), lookup)}
    )
    return flagged.filter("rejected IS NULL").select(*RECORD_KEY, *COLUMNS)
