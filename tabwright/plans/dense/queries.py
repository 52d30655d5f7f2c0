"""Queries over the `embeddings` table: `vec_id, embedding, label`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.vectors import FEATURES, count_non_finite
from tabwright.neighbours.index import NEIGHBOURS, NeighbourIndex
from tabwright.neighbours.voting import plurality_vote
from tabwright.runtime.parallel import spread
from tabwright.sources.tables import read_table


def dense_knn_classify(
    spark: SparkSession, data_dir: str, k: int = 5, width: int = 64
) -> DataFrame:
    """Classify each complete, finite vector by leave-one-out k-NN over the labelled vectors."""
    vector = F.col("embedding").cast("array<double>")
    valid_df = (
        read_table(spark, data_dir, "embeddings")
        .filter((F.array_size("embedding") == width) & (count_non_finite(vector) == 0))
        .select("vec_id", "label", vector.alias(FEATURES))
    )
    index = NeighbourIndex.build(
        valid_df.dropna(subset="label"), "vec_id", "label", max_k=k + 1
    )
    predictions = plurality_vote(
        index.search_others(spread(valid_df, "vec_id"), "vec_id", k)
    )
    nearest_distance = F.get(NEIGHBOURS, 0).distance.alias("nearest_distance")
    return predictions.select("vec_id", "label", "predicted", "votes", nearest_distance)
