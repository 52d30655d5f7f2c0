"""Test helpers for comparing DataFrames, inspecting query plans and reading job output."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda r: [(v is not None, v) for v in r]
    )


def assert_same_table(
    actual_df: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    actual = actual_df.toArrow()
    assert [(f.name, _format_type(f.type)) for f in actual.schema] == [
        (f.name, _format_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def read_report(folder: Path) -> pd.DataFrame:
    """Read a directory of CSV files with headers into one pandas DataFrame."""
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value()
        for shuffle in _execute_and_get_shuffles(df)
    )


def get_shuffle_schemas(df: DataFrame) -> list[dict[str, str]]:
    """Execute the query and return a mapping of column names to types for each shuffle."""
    schemas = [
        StructType.fromDDL(shuffle.schema().toDDL())
        for shuffle in _execute_and_get_shuffles(df)
    ]
    return [
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in schemas
    ]


def iter_shuffle_exchanges(plan) -> Iterator:
    """Yield the shuffle exchanges of an executed physical plan."""
    if plan.nodeName() == "Exchange":
        yield plan
    elif plan.nodeName().endswith("QueryStage"):
        yield from iter_shuffle_exchanges(plan.plan())
    for i in range(plan.children().size()):
        yield from iter_shuffle_exchanges(plan.children().apply(i))


def make_zip(**members: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _execute_and_get_shuffles(df: DataFrame) -> Iterator:
    df.collect()
    return iter_shuffle_exchanges(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )


def _format_type(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
