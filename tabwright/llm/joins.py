"""Join and ranking helpers that keep tasks balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.runtime.parallel import get_shuffle_partitions
from tabwright.runtime.storage import materialize

# Keys above this row count are salted into buckets of about this size, as parallelism allows.
HOT_KEY_ROWS = 256
# Salt only this many of the most frequent keys. Any other key has at most 1/HOT_KEYS of the rows.
HOT_KEYS = 10_000
# Maximum row count for broadcasting a table with a few numeric columns.
BROADCAST_ROWS = 500_000
MIN_RANK_BUCKETS = 128
ROWS_PER_RANK_BUCKET = 1_000_000


def store_with_row_keys(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with a retry-stable `row_key` that is unique even for duplicate rows."""
    return materialize(rows.withColumn("row_key", F.monotonically_increasing_id()))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    weight: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup` on `join_keys`, which must have the same types on both sides.

    Rows with a hot key are salted by their `spread_by` column, and the matching lookup rows are
    replicated for each salt. `weight` names a column of `lookup` holding the row count per key;
    if omitted, counts are computed from `rows`. The table that supplies the counts is read twice.
    """
    key_hash = F.xxhash64(*join_keys)
    if weight is None:
        key_counts = rows.groupBy(key_hash.alias("_hot")).agg(
            F.count("*").alias("_rows")
        )
    else:
        key_counts = lookup.select(key_hash.alias("_hot"), F.col(weight).alias("_rows"))
    max_salts = F.lit(4 * get_shuffle_partitions(rows.sparkSession))
    hot_keys = (
        key_counts.filter(F.col("_rows") > HOT_KEY_ROWS)
        .orderBy(F.desc("_rows"), "_hot")
        .limit(HOT_KEYS)
        .groupBy("_hot")
        .agg(
            F.least(F.ceil(F.max("_rows") / HOT_KEY_ROWS), max_salts)
            .cast("int")
            .alias("_parts")
        )
    )

    def add_salt(df: DataFrame, salt) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_parts")

    n_salts = F.coalesce("_parts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.hash(spread_by), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Broadcast `narrow` if it is small enough, to avoid shuffling document text in a join.

    Triggers a count. `narrow` should be materialized and have only a few numeric columns.
    """
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow


def exclude_doc_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `dropped`, using a null-safe anti join."""
    excluded_ids = materialize(dropped.select("doc_id"))
    join_condition = docs["doc_id"].eqNullSafe(excluded_ids["doc_id"])
    return docs.join(broadcast_if_small(excluded_ids), join_condition, "left_anti")


def rank_within_key(
    rows: DataFrame, key: str, id_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Add a consecutive, zero-based `rank` within each `key`, in pseudorandom order.

    `rows` must be materialized, with `n_rows` rows and a `row_key` column. Rows are hashed into
    buckets by `id_cols` and ranked per bucket, so no task processes all rows of a key and the
    ranks are independent of partitioning and cluster size.
    """
    n_buckets = max(MIN_RANK_BUCKETS, n_rows // ROWS_PER_RANK_BUCKET)
    bucketed = rows.withColumn(
        "_bucket", F.pmod(F.xxhash64(*id_cols), F.lit(n_buckets))
    )
    running_total = F.sum("count").over(Window.partitionBy(key).orderBy("_bucket"))
    offsets = (
        bucketed.groupBy(key, "_bucket")
        .count()
        .select(key, "_bucket", (running_total - F.col("count")).alias("_start"))
    )
    row_num = F.row_number().over(
        Window.partitionBy(key, "_bucket").orderBy(*id_cols, "row_key")
    )
    ranked = bucketed.join(offsets, [key, "_bucket"]).withColumn(
        "rank", F.col("_start") + row_num - 1
    )
    return ranked.drop("_bucket", "_start")
