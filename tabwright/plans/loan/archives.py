"""Ingest zipped loan CSV files from a table of `archive_id, file_name, file_role, zip_bytes`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.text import parse_whole_number
from tabwright.plans.loan.records import NUMERIC_COLUMNS, PREDICTORS, TARGET
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.storage import freeze
from tabwright.sources.csv_files import CsvRecords, read_csv_records
from tabwright.sources.reports import Reports

ROLE = "file_role"
LABELLED_ROLE = "labelled"
HOLDOUT_ROLE = "holdout"
RECORD_KEY = ("archive_id", "row_no")
_INDEX = "index"


@dataclass(frozen=True)
class ParsedArchives:
    """Typed archive records, extracted and parsed once for reuse."""

    parsed: DataFrame

    @classmethod
    def read(
        cls, archives_df: DataFrame, aliases: Mapping[str, str] | None = None
    ) -> ParsedArchives:
        """Parse the archives. `aliases` maps alternative header names to the loan columns."""
        records = _read_records(archives_df, aliases)
        source_index = F.when(
            records.has(_INDEX), parse_whole_number(records.field(_INDEX))
        ).otherwise(F.col("row_no") - 1)
        string_columns = [name for name in PREDICTORS if name not in NUMERIC_COLUMNS]
        rejection_reason = F.coalesce("file_problem", records.record_problem)
        parsed_df = records.typed(string_columns, [*NUMERIC_COLUMNS, TARGET]).select(
            *RECORD_KEY,
            ROLE,
            source_index.alias("source_index"),
            *PREDICTORS,
            TARGET,
            records.is_well_formed.alias("well_formed"),
            records.has(TARGET).alias("has_target"),
            F.when(records.is_file_row, F.col("file_name")).alias("file_name"),
            records.set_aside(rejection_reason, "file_name").alias("set_aside"),
        )
        return cls(freeze(parsed_df))

    def loans(self) -> DataFrame:
        """Return one typed row per well-formed record, with nulls for missing columns."""
        well_formed_df = self.parsed.filter("well_formed")
        return well_formed_df.select(
            *RECORD_KEY, ROLE, "source_index", *PREDICTORS, TARGET
        )

    def set_aside(self) -> DataFrame:
        """Return unreadable archives (`row_no` 0) and malformed records, with rejection reasons."""
        return self.parsed.filter("set_aside IS NOT NULL").select(
            *RECORD_KEY, "set_aside.*"
        )

    def files_with_target(self) -> DataFrame:
        return self.parsed.filter("row_no = 0 AND has_target").select(
            "archive_id", "file_name"
        )

    def without_target(self) -> ParsedArchives:
        """Return only the archives whose header lacks the target column."""
        return ParsedArchives(self.parsed.filter("NOT has_target"))


def filter_by_role(archives_df: DataFrame, role: str) -> DataFrame:
    """Return the archives with the given role: labelled (training) or holdout (scoring)."""
    return archives_df.filter(F.col(ROLE) == role)


def ingest_archives(
    archives_df: DataFrame, reports: Reports, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Write typed loans (partitioned by role) and quarantined records, and return the loans."""
    parsed_archives = ParsedArchives.read(archives_df, aliases)
    loans_df, _ = run_concurrently(
        archives_df.sparkSession,
        lambda: reports.table("loans", parsed_archives.loans(), partition_by=ROLE),
        lambda: reports.table("set_aside", parsed_archives.set_aside()),
    )
    return loans_df


def check_archives(
    archives_df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate each archive against the schema expected for its role.

    Returns the columns `archive_id, status, missing_columns, n_rows, n_malformed`.
    """
    records = _read_records(archives_df, aliases)
    missing_columns = records.absent(PREDICTORS)
    role = F.col(ROLE)
    status = (
        F.when(F.col("file_problem").isNotNull(), "unreadable")
        .when((role == LABELLED_ROLE) & ~records.has(TARGET), "label_missing")
        .when((role == HOLDOUT_ROLE) & records.has(TARGET), "label_present")
        .when(missing_columns != "", "columns_missing")
        .otherwise("ok")
    )
    checks_df = records.rows.select(
        "archive_id",
        F.when(records.is_file_row, status).alias("status"),
        F.when(records.is_file_row, missing_columns).alias("absent"),
        records.is_well_formed.alias("well_formed"),
        records.is_malformed.alias("malformed"),
    )
    is_readable = F.max("status") != "unreadable"
    return checks_df.groupBy("archive_id").agg(
        F.max("status").alias("status"),
        F.when(is_readable, F.max("absent")).alias("missing_columns"),
        F.when(is_readable, F.count_if("well_formed")).alias("n_rows"),
        F.when(is_readable, F.count_if("malformed")).alias("n_malformed"),
    )


def _read_records(
    archives_df: DataFrame, aliases: Mapping[str, str] | None
) -> CsvRecords:
    files_df = archives_df.select("archive_id", "file_name", ROLE, "zip_bytes")
    columns = (_INDEX, *PREDICTORS, TARGET)
    return read_csv_records(
        files_df, "zip_bytes", columns, zipped=True, aliases=aliases
    )
