"""Deterministic sampling with exact sample sizes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.hashing import DEFAULT_SEED, draw
from tabwright.functions.names import column
from tabwright.operators.draws import StratifiedHashOrder


def sampling_hash(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Return a row hash seeded differently from the split hash, to avoid bias toward any split."""
    return draw(keys, f"sample:{seed}")


def sample_n(
    df: DataFrame, keys: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `n` rows uniformly without replacement, or all rows if there are fewer.

    The result is a filter on the input, so `n` may be as large as the table.
    """
    hash_order = StratifiedHashOrder(df, sampling_hash(keys, seed))
    (is_sampled,) = hash_order.among_first(dict.fromkeys(hash_order.sizes, n))
    return df.filter(is_sampled)


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    sample_sizes: Mapping[str, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `sample_sizes[group]` rows from each listed group, with a 1-based `ordinal` per group."""
    row_hash = sampling_hash(keys, seed)
    filtered_df = df.filter(column(group_col).isin(*sample_sizes))
    (is_sampled,) = StratifiedHashOrder(
        filtered_df, row_hash, column(group_col)
    ).among_first(sample_sizes)
    ordinal = F.row_number().over(
        Window.partitionBy(column(group_col)).orderBy(row_hash)
    )
    return filtered_df.filter(is_sampled).withColumn("ordinal", ordinal)
