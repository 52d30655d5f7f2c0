import pytest
from pyspark.sql import functions as F

from tabwright.features.vectorizers import AutoVectorizer
from tabwright.models.bundle import ModelBundle, load_layout, save_bundle
from tabwright.operators import lookup
from tabwright.operators.lookup import LookupTable, join_lookups
from tabwright.runtime.folders import Folder
from tabwright.runtime.storage import materialize
from tabwright.streaming.jobs import create_append_job, read_file_stream
from tests.support import physical_plan, rows


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)


def get_repeated_lookup_plan(table):
    keys = ["hot"] * 9 + ["hot and unknown"] * 8 + ["cold", "unknown", None]
    values = {"hot": 1, "cold": 2, None: 3, "unused": 4}
    lookup_df = table("k string, v int", values.items())
    lookup_table = LookupTable.measured(lookup_df, lookup_df.k, lookup_df.v)
    df = table("id int, a string, b string", zip(range(99), keys, reversed(keys)))
    joined_df = join_lookups(
        df, {"x": (F.col("a"), lookup_table), "b": (F.col("b"), lookup_table)}
    )
    assert rows(joined_df, "id", "x", "b") == [
        (i, values.get(a), values.get(b))
        for i, (a, b) in enumerate(zip(keys, reversed(keys)))
    ]
    return physical_plan(joined_df)


def test_small_table_is_broadcast(table):
    assert "SortMergeJoin" not in get_repeated_lookup_plan(table)


def test_large_table_uses_sort_merge_join_with_same_results(
    table, too_large_to_broadcast
):
    assert "SortMergeJoin" in get_repeated_lookup_plan(table)


def test_hot_key_does_not_skew_partitions(spark, too_large_to_broadcast, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df = spark.range(0, 16_000, 1, 64).selectExpr("IF(id % 2 = 0, 0, id) AS k", "id")
    lookup_table = LookupTable.measured(spark.range(16_000), F.col("id"), F.col("id"))
    joined_df = join_lookups(df, {"v": (F.col("k"), lookup_table)}).filter("v <=> k")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) < 3000


def test_shuffle_lookup_preserves_predicate_pushdown(spark, too_large_to_broadcast):
    df = materialize(spark.range(100).selectExpr("id", "id % 7 AS k"))
    lookup_table = LookupTable.measured(spark.range(5), F.col("id"), F.col("id"))
    plan = physical_plan(
        join_lookups(df, {"v": (F.col("k"), lookup_table)}).filter("id > 90")
    )
    assert "SortMergeJoin" in plan and "GreaterThan(id,90)" in plan


def test_streaming_lookup_avoids_skew_on_hot_keys_from_training(
    spark, too_large_to_broadcast, settings, tmp_path
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df = spark.range(16_000).selectExpr(
        "id", "string(id * (id % 2)) AS bank", "id % 2 AS y"
    )
    loans_df = materialize(df, str(tmp_path / "landing"))
    bundle = ModelBundle(AutoVectorizer(["bank"], "y").fit(loans_df), {})
    save_bundle(spark, bundle, str(tmp_path / "bundle"))
    layout = load_layout(spark, str(tmp_path / "bundle"))

    stream_df = read_file_stream(
        spark, str(tmp_path / "landing"), dict(loans_df.dtypes)
    )
    features_df = layout.transform(stream_df).withColumn("task", F.spark_partition_id())
    job = create_append_job(features_df, Folder(spark, str(tmp_path / "out")))
    job.catch_up()
    assert rows(job.result().drop("task")) == rows(layout.transform(loans_df))
    assert max(n for _, n in job.result().groupBy("task").count().collect()) < 3000
