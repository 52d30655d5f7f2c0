from pyspark.sql import functions as F

from tabwright.llm import joins
from tabwright.llm.joins import (
    rank_within_key,
    salted_join,
    store_with_row_keys,
    exclude_doc_ids,
)
from tests.support import physical_plan, rows

LARGE_TABLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def max_partition_rows(df) -> int:
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings(LARGE_TABLE_SETTINGS)
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by="id", how="left")
    assert joined_df.count() == 30_000
    assert joined_df.filter("NOT value <=> if(key < 20000, -key, NULL)").isEmpty()
    assert max_partition_rows(joined_df) < 4000


def test_ranking_spreads_hot_key_across_partitions(spark, settings):
    settings(LARGE_TABLE_SETTINGS)
    skewed_df = store_with_row_keys(
        spark.range(10_000).selectExpr("id", "int(id < 9000) AS key")
    )
    ranked_df = rank_within_key(skewed_df, "key", ["id"], 10_000)
    expected = [(key, rank) for key, n in enumerate((1000, 9000)) for rank in range(n)]
    assert rows(ranked_df, "key", "rank") == expected
    assert max_partition_rows(ranked_df) < 2000


def test_exclude_doc_ids_uses_shuffle_join_above_broadcast_limit(
    documents, settings, monkeypatch
):
    settings(LARGE_TABLE_SETTINGS)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    docs_df = documents("abc")
    filtered_df = exclude_doc_ids(docs_df, docs_df.filter("doc_id != 1"))
    assert rows(filtered_df) == [(1, "b")] and "Broadcast" not in physical_plan(
        filtered_df
    )
