"""Train, validation and test splits.

Each split function returns a Column expression for the split name, which can be used in any
downstream projection or filter without a join.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.hashing import DEFAULT_SEED, draw
from tabwright.functions.names import column
from tabwright.operators.draws import StratifiedHashOrder, Stratum
from tabwright.operators.reshaping import fill_missing_counts, create_names_df

SPLIT = "split_name"
TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(F.col(SPLIT).isin(*splits))


def with_split_hashes(
    df: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the hash column used by exact splits. Persisting it avoids rehashing on every scan."""
    return df.withColumn(_hash_column_name(keys, seed), draw(keys, seed))


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float,
    validation_fraction: float,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Hold out `test_fraction` of rows, then `validation_fraction` of the rest, each rounded up."""
    hash_order = StratifiedHashOrder(df, _ticket(df, keys, seed))
    test_counts = allocate_stratum_counts(hash_order.sizes, test_fraction)
    val_counts = allocate_stratum_counts(
        {s: n - test_counts[s] for s, n in hash_order.sizes.items()},
        validation_fraction,
    )
    return _split_name(
        *hash_order.among_first(
            test_counts, {s: test_counts[s] + val_counts[s] for s in test_counts}
        )
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    holdout_fraction: float,
    test_fraction: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Hold out a fraction of rows and assign `test_fraction` of them to test, stratified by label."""
    hash_order = StratifiedHashOrder(df, _ticket(df, keys, seed), column(label_col))
    holdout_counts = allocate_stratum_counts(hash_order.sizes, holdout_fraction)
    return _split_name(
        *hash_order.among_first(
            allocate_stratum_counts(holdout_counts, test_fraction), holdout_counts
        )
    )


def hash_split(
    columns: Sequence[str],
    test_fraction: float,
    validation_fraction: float,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Split like `random_split`, but using only each row's own values, so sizes are approximate.

    Duplicate rows get the same split, and assignments stay stable as the table grows.
    """
    num_buckets = 1 << 32
    normalized_hash = (
        F.pmod(F.xxhash64(F.lit(seed), *map(column, columns)), F.lit(num_buckets))
        / num_buckets
    )
    holdout_fraction = test_fraction + (1 - test_fraction) * validation_fraction
    return _split_name(
        normalized_hash < test_fraction, normalized_hash < holdout_fraction
    )


def allocate_stratum_counts(
    sizes: Mapping[Stratum, int], fraction: float
) -> dict[Stratum, int]:
    """Allocate `ceil(fraction * total)` rows across strata in proportion to their sizes.

    Uses the largest remainder method. Ties go to the stratum that sorts last.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    total = sum(sizes.values())
    target_count = math.ceil(Fraction(str(fraction)) * total)
    exact_quotas = {
        stratum: Fraction(target_count * size, total or 1)
        for stratum, size in sizes.items()
    }
    quotas = {stratum: math.floor(value) for stratum, value in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda s: (exact_quotas[s] - quotas[s], s or ""), reverse=True
    )
    for stratum in by_remainder[: target_count - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def split_summary(df: DataFrame, label_col: str) -> DataFrame:
    """Return `split_name, n, positives, row_share, positive_share` for all three splits."""
    counts = df.groupBy(SPLIT).agg(
        F.count("*").alias("n"), F.count_if(column(label_col) == 1).alias("positives")
    )
    return fill_missing_counts(counts, create_names_df(df, SPLITS, SPLIT)).withColumns(
        {
            "row_share": F.try_divide("n", F.expr("sum(n) OVER ()")),
            "positive_share": F.try_divide("positives", "n"),
        }
    )


def _hash_column_name(keys: Sequence[str], seed: int) -> str:
    return ":".join(["_ticket", str(seed), *keys])


def _ticket(df: DataFrame, keys: Sequence[str], seed: int) -> Column:
    hash_col = _hash_column_name(keys, seed)
    return column(hash_col) if hash_col in df.columns else draw(keys, seed)


def _split_name(is_test: Column, is_holdout: Column) -> Column:
    return F.when(~is_holdout, TRAIN).when(is_test, TEST).otherwise(VALIDATION)
