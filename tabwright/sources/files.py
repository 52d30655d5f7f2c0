"""Read folders of raw files into DataFrames with one row per file, line or record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.names import column
from tabwright.functions.text import markers_to_null, parse_integer, parse_number
from tabwright.operators.cleaning import transform_columns
from tabwright.operators.reshaping import unpivot_categorical
from tabwright.runtime.storage import freeze


def read_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read each matching file, up to 2 GB in size, as a `file_id, file_name, content` row.

    The ID is a hash of the file path, so it is stable across runs.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name"), "content"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of any size as one `line_id, file_name, line_no, line_text` row per line.

    Large files are read in parallel blocks; line numbers are derived from per-block line counts.
    """
    lines = freeze(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n"), F.max("serial").alias("last_serial"))
        .withColumn("shift", cumulative_lines - F.col("last_serial"))
    )
    line_no = F.col("serial") + F.col("shift")
    return lines.join(block_offsets, ["file_name", "block"]).select(
        F.xxhash64("file_name", line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )


def read_inferred_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files of any size with a common header, converting null markers and inferring types.

    A column is `bigint` if all its values are integers, `double` if all are numeric, and otherwise
    `string`. Unnamed columns get positional names such as `_c0`. Quoted line breaks require
    `multi_line`, in which case each file is read by a single task.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=multi_line)
    cleaned_df = transform_columns(raw_df, raw_df.columns, markers_to_null)
    value = F.col("level_name")
    types_df = (
        unpivot_categorical(cleaned_df, cleaned_df.columns)
        .groupBy("column_name")
        .agg(
            F.when(F.count(parse_number(value)) < F.count(value), "string")
            .when(F.count(parse_integer(value)) < F.count(value), "double")
            .otherwise("bigint")
        )
    )
    return cleaned_df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in types_df.collect()}
    )
