"""Class voting over the `neighbours` array added by a search. No shuffle is required."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.neighbours.partitioned import NEIGHBOURS


def binary_votes(neighbours_df: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Return one row per query and `k`, with `positive_votes` and the majority as `predicted`.

    A tied or empty vote predicts 0. One search with the largest `k` covers all smaller values.
    """
    top_k_labels = F.slice("_labels", 1, F.col("k"))
    positives = F.array_size(top_k_labels) - F.array_size(
        F.array_remove(top_k_labels, 1)
    )
    return (
        neighbours_df.withColumn("_labels", F.col(f"{NEIGHBOURS}.label"))
        .drop(NEIGHBOURS)
        .withColumn("k", F.explode(F.lit(list(k_values))))
        .withColumn("positive_votes", positives)
        .withColumn(
            "predicted",
            (2 * F.col("positive_votes") > F.array_size(top_k_labels)).cast("int"),
        )
        .drop("_labels")
    )


def plurality_vote(neighbours_df: DataFrame) -> DataFrame:
    """Add the most frequent label as `predicted` and its count as `votes`.

    Ties go to the smallest label.
    """
    labels = F.col(f"{NEIGHBOURS}.label")

    def build_sort_key(label: Column) -> Column:
        votes_against = F.array_size(F.array_remove(labels, label))
        return F.struct(votes_against.alias("against"), label.alias("label"))

    winner = F.col("_winner")
    return (
        neighbours_df.withColumn(
            "_winner", F.array_min(F.transform(labels, build_sort_key))
        )
        .withColumn("predicted", winner.label)
        .withColumn(
            "votes", F.coalesce(F.array_size(labels) - winner.against, F.lit(0))
        )
        .drop("_winner")
    )
