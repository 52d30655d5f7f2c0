"""The only conversion points between DataFrames and local Python values. For small data only."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.errors import TooLargeError


def collect_sorted(
    df: DataFrame, order_by: Sequence[str], limit: int, description: str
) -> list[Row]:
    """Collect all rows in sorted order, raising `TooLargeError` if there are more than `limit`."""
    rows = df.orderBy(*order_by).limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that Spark can scan without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
