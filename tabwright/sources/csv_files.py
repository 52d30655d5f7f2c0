"""Parse plain or zipped CSV files stored in a DataFrame column into one row per record.

Spark's CSV reader supports neither zip archives nor files stored in a column, and it applies one
column order to all files. Python is only used to decompress and tokenize, as a stream, so a task
holds at most one batch of records. Null markers, number parsing and validation are handled by
column expressions.
"""

import csv
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.text import (
    NULL_MARKERS,
    markers_to_null,
    parse_integer,
    parse_number,
)

LARGE_FILE_BYTES = 1 << 20
# The `csv` module treats a CR without a following LF as a record terminator. During parsing, it is
# replaced with a placeholder: an unpaired surrogate, which cannot occur in valid UTF-8.
_LONE_RETURN, _STAND_IN = re.compile(r"\r(?!\n)"), "\udc0d"
_RECORD_SCHEMA = "row_no bigint, fields array<string>, header_width int, places array<int>, file_problem string"
_RECORDS_PER_BATCH = 8192
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class CsvRecords:
    """Records parsed from multiple CSV files, with `names` resolved against each file's header.

    `rows` contains the non-content input columns, `row_no` and the raw `fields`. Every file has
    exactly one row with `row_no` 0, holding its header, or its `file_problem` if it is unreadable.
    """

    rows: DataFrame
    names: tuple[str, ...]

    @property
    def is_file_row(self) -> Column:
        return F.col("row_no") == 0

    @property
    def is_well_formed(self) -> Column:
        return (F.col("row_no") > 0) & (F.size("fields") == F.col("header_width"))

    @property
    def is_malformed(self) -> Column:
        return (F.col("row_no") > 0) & (F.size("fields") != F.col("header_width"))

    @property
    def record_problem(self) -> Column:
        """The error message for a malformed record, or null for all other rows."""
        reason = F.format_string(
            "%d fields instead of %d", F.size("fields"), "header_width"
        )
        return F.when(self.is_malformed, reason)

    def set_aside(self, reason: Column, *context_cols: str) -> Column:
        """Build a quarantine struct of `context_cols`, `reason` and raw fields; null if no reason."""
        return F.when(
            reason.isNotNull(),
            F.struct(*context_cols, reason.alias("reason"), "fields"),
        )

    def has(self, name: str) -> Column:
        """Return whether the source file's header contains this column."""
        return self._place(name).isNotNull()

    def absent(self, names: Sequence[str]) -> Column:
        """Return the `names` missing from the header as a sorted, comma-separated string."""
        return F.concat_ws(
            ",", *[F.when(~self.has(name), name) for name in sorted(names)]
        )

    def field(self, name: str) -> Column:
        """Return the raw field value, or null if the file has no such column."""
        return F.get("fields", self._place(name))

    def typed(
        self, string_cols: Sequence[str], numeric_cols: Sequence[str]
    ) -> DataFrame:
        """Return `rows` with typed columns added. Null markers and invalid numbers become null."""

        # One loop per type keeps the generated code small enough for the JVM to compile.
        def convert_fields(
            names: Sequence[str], convert: Callable[[Column], Column]
        ) -> Column:
            return F.transform(
                F.array(*map(self.field, names)), lambda field: convert(field)
            )

        arrays = {
            "_texts": convert_fields(string_cols, markers_to_null),
            "_numbers": convert_fields(numeric_cols, parse_number),
        }
        columns = {
            name: F.get("_texts", index) for index, name in enumerate(string_cols)
        }
        columns |= {
            name: F.get("_numbers", index) for index, name in enumerate(numeric_cols)
        }
        return self.rows.withColumns(arrays).withColumns(columns).drop(*arrays)

    def _place(self, name: str) -> Column:
        return F.get("places", self.names.index(name))


def read_csv_records(
    files: DataFrame,
    content: str,
    names: Sequence[str] = (),
    zipped: bool = False,
    skip_columns: int = 0,
    aliases: Mapping[str, str] | None = None,
) -> CsvRecords:
    """Parse the UTF-8 CSV file in each row's `content` column into records.

    A zip archive must contain exactly one file. Lines end with LF or CRLF, and empty lines are
    skipped. The first `skip_columns` columns, such as an exported row index, are never matched
    to a name. `aliases` maps alternative header names to entries in `names`.
    """
    names, aliases = tuple(names), dict(aliases or {})
    metadata_schema = files.drop(content).schema
    record_schema = StructType.fromDDL(_RECORD_SCHEMA)
    record_fields = list(to_arrow_schema(record_schema))

    def resolve_indices(header: list[str]) -> list[int | None]:
        index_by_name = {}
        for index, header_name in islice(enumerate(header), skip_columns, None):
            index_by_name.setdefault(aliases.get(header_name, header_name), index)
        return [index_by_name.get(name) for name in names]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            records = (
                (file_index, *record)
                for file_index, cell in enumerate(batch[content])
                for record in _parse_file_rows(cell.as_py(), zipped, resolve_indices)
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                file_indices, *columns = zip(*chunk)
                output = batch.select(metadata_schema.names).take(
                    pa.array(file_indices)
                )
                for field, values in zip(record_fields, columns):
                    output = output.append_column(field, pa.array(values, field.type))
                yield output

    schema = StructType(metadata_schema.fields + record_schema.fields)
    records_df = _parse_in_parallel(
        files, content, lambda df: df.mapInArrow(parse_batches, schema)
    )
    return CsvRecords(records_df, names)


def infer_file_schemas(records: CsvRecords, file_key: str) -> DataFrame:
    """Infer each file's schema, returning one row per file and header field.

    The output columns are `file_key, ordinal, column_name, inferred_type, n_rows, n_null`.
    A column is 'bigint' if every field is an integer, 'double' if every field is a number or a
    null marker, and otherwise 'string'. Malformed records are ignored.
    """
    cells = records.rows.filter(records.is_file_row | records.is_well_formed).select(
        file_key,
        records.is_file_row.alias("is_header"),
        F.posexplode("fields").alias("place", "cell"),
    )
    cell = F.col("cell")
    is_data_row = ~F.col("is_header")
    # Counting by type first keeps the large aggregation hash-based; only headers retain their text.
    cell_type = (
        F.when(~is_data_row, "header")
        .when(cell.isin(*NULL_MARKERS), "null")
        .when(parse_integer(cell).isNotNull(), "integer")
        .when(parse_number(cell).isNotNull(), "number")
        .otherwise("text")
    )
    type_counts = cells.groupBy(
        file_key,
        "place",
        cell_type.alias("kind"),
        F.when(~is_data_row, cell).alias("header"),
    ).count()

    def count_cells(*cell_types: str) -> Column:
        return F.sum(
            F.when(F.col("kind").isin(*cell_types), F.col("count")).otherwise(0)
        )

    n_rows = count_cells("null", "integer", "number", "text")
    header = F.max("header")
    column_stats = type_counts.groupBy(file_key, "place").agg(
        F.when(header == "", F.format_string("Unnamed: %d", "place"))
        .otherwise(header)
        .alias("column_name"),
        F.when((n_rows == 0) | (count_cells("text") > 0), "string")
        .when(count_cells("integer") == n_rows, "bigint")
        .otherwise("double")
        .alias("inferred_type"),
        n_rows.alias("n_rows"),
        count_cells("null").alias("n_null"),
    )
    return column_stats.withColumn("place", F.col("place") + 1).withColumnRenamed(
        "place", "ordinal"
    )


def _parse_in_parallel(
    files: DataFrame, content: str, cut: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse each file once with `cut`, shuffling only if there are fewer partitions than cores.

    In that case, files are repartitioned before parsing. Zip streams and quoted text are not
    splittable, so if any file is large, the parsed records are repartitioned instead, ahead of
    the expensive downstream steps.
    """
    files = files.withColumn(content, F.col(content).cast("binary"))
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    keys = files.drop(content).columns
    if files.rdd.getNumPartitions() >= num_cores:
        return cut(files)
    if files.filter(F.octet_length(content) > LARGE_FILE_BYTES).isEmpty():
        return cut(files.repartition(num_cores, *keys))
    return cut(files).repartition(num_cores, *keys, "row_no")


def _parse_file_rows(
    content: bytes | None,
    zipped: bool,
    resolve_indices: Callable[[list[str]], list[int | None]],
) -> Iterator[tuple]:
    """Yield the rows of one file as tuples matching `_RECORD_SCHEMA`."""
    error = _find_file_error(content, zipped)
    records = iter(()) if error else _iter_records(_open_text(content, zipped))
    header = next(records, None)
    if header is None:
        yield 0, None, None, None, error or "no header line"
        return
    column_indices = resolve_indices(header)
    yield 0, header, len(header), column_indices, None
    for row_no, fields in enumerate(records, start=1):
        yield row_no, fields, len(header), column_indices, None


def _iter_records(text: io.TextIOWrapper) -> Iterator[list[str]]:
    has_placeholders = False

    def iter_escaped_lines() -> Iterator[str]:
        nonlocal has_placeholders
        for line in text:
            if line.count("\r") > line.endswith("\r\n"):
                line, has_placeholders = _LONE_RETURN.sub(_STAND_IN, line), True
            yield line

    for fields in filter(None, csv.reader(iter_escaped_lines())):
        yield (
            [field.replace(_STAND_IN, "\r") for field in fields]
            if has_placeholders
            else fields
        )
        has_placeholders = False


def _find_file_error(content: bytes | None, zipped: bool) -> str | None:
    """Read the entire file to detect corruption before any of its records are emitted."""
    if content is None:
        return "no content"
    try:
        if (
            zipped
            and len(_list_file_members(zipfile.ZipFile(io.BytesIO(content)))) != 1
        ):
            return "not exactly one file in the archive"
        text = _open_text(content, zipped)
        while text.read(1 << 20):
            pass
    except UnicodeDecodeError:
        return "not UTF-8"
    except _CORRUPT_FILE_ERRORS:
        return "damaged archive"
    return None


def _open_text(content: bytes, zipped: bool) -> io.TextIOWrapper:
    stream = io.BytesIO(content)
    if zipped:
        archive = zipfile.ZipFile(stream)
        stream = archive.open(_list_file_members(archive)[0])
    return io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n")


def _list_file_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [member for member in archive.infolist() if not member.is_dir()]
