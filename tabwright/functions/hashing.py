"""Deterministic sampling keys and row fingerprints, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import column

DEFAULT_SEED = 42


def draw(keys: Sequence[str], seed: int | str) -> Column:
    """Return a pseudorandom sort key: the hex MD5 of the colon-separated seed and key values.

    Sorting by this hash gives the same row order in any engine.
    """
    key_values = [column(key).cast("string") for key in keys]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *key_values))


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 row hash over `columns`, treating nulls as equal."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    # Adding zero normalizes -0.0 to 0.0 so that both produce the same hash.
    values = [
        (column(name) + 0.0 if name in float_cols else column(name)).alias(str(index))
        for index, name in enumerate(columns)
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
