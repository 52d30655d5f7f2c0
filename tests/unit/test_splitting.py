import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.errors import TooLargeError
from tabwright.operators import draws
from tabwright.operators.sampling import sample_per_group, sample_n
from tabwright.operators.splitting import (
    allocate_stratum_counts,
    random_split,
    split_summary,
    hash_split,
    stratified_split,
)
from tests.support import physical_plan, rows


def sort_by_hash(ids, prefix):
    return sorted(
        ids, key=lambda key: hashlib.md5(f"{prefix}:{key}".encode()).hexdigest()
    )


def test_random_split_produces_exact_sizes_without_shuffle(spark):
    df = spark.range(111_454)
    split_df = df.select(random_split(df, ["id"], 0.2, 0.2).alias("split_name"))
    assert "Exchange" not in physical_plan(split_df)
    assert rows(split_df.groupBy("split_name").count()) == [
        ("test", 22_291),
        ("train", 71_330),
        ("validation", 17_833),
    ]


def test_sample_cutoff_is_exact_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(draws, "DIGITS_PER_PASS", 1)
    sample_df = sample_n(spark.range(20_000).repartition(7), ["id"], 6543)
    assert {key for (key,) in sample_df.collect()} == set(
        sort_by_hash(range(20_000), "sample:42")[:6543]
    )


def test_stratified_split_preserves_class_proportions(table):
    labels = ["a"] * 100 + ["b"] * 60 + [None] * 40
    df = table("id long, label string", enumerate(labels))
    split_df = df.select("label", stratified_split(df, ["id"], "label", 0.3, 0.5))
    counts = Counter(map(tuple, split_df.collect()))
    for label, sizes in {"a": [70, 15, 15], "b": [42, 9, 9], None: [28, 6, 6]}.items():
        assert [
            counts[label, name] for name in ("train", "validation", "test")
        ] == sizes


def test_stratified_split_rejects_high_cardinality_label(spark):
    with pytest.raises(TooLargeError):
        stratified_split(spark.range(1000), ["id"], "id", 0.3)


@given(st.integers(0, 10**12), st.integers(1, 10**12))
def test_binary_allocation_rounds_positive_class_half_up(negatives, positives):
    total = negatives + positives
    holdout_size = -(-3 * total // 10)
    stratum_counts = allocate_stratum_counts({"0": negatives, "1": positives}, 0.3)
    assert stratum_counts["1"] == (2 * holdout_size * positives + total) // (2 * total)
    assert sum(stratum_counts.values()) == holdout_size


@pytest.mark.parametrize(
    "n, expected", [(0, []), (1, ["test"]), (2, ["test", "validation"])]
)
def test_random_split_handles_empty_and_tiny_tables(spark, n, expected):
    df = spark.range(n)
    assert [
        name for (name,) in rows(df.select(random_split(df, ["id"], 0.2, 0.2)))
    ] == expected


def test_sample_n_handles_oversized_and_empty_samples(spark):
    assert sample_n(spark.range(5), ["id"], 40).count() == 5
    assert sample_n(spark.range(5), ["id"], 0).count() == 0


def test_sample_per_group_numbers_rows_in_hash_order(table):
    df = table("id long, part string", [(key, "abc"[key % 3]) for key in range(30)])
    result = rows(
        sample_per_group(df, ["id"], "part", {"a": 3, "b": 50}), "part", "ordinal", "id"
    )
    a = sort_by_hash(range(0, 30, 3), "sample:42")[:3]
    b = sort_by_hash(range(1, 30, 3), "sample:42")
    assert result == [
        (p, i, key) for p, ids in zip("ab", (a, b)) for i, key in enumerate(ids, 1)
    ]


def test_hash_split_does_not_depend_on_other_rows(spark):
    split_col = hash_split(["id"], 0.2, 0.2)
    small_df = spark.range(100)
    large_df = spark.range(1000).repartition(3)
    assert (
        rows(small_df.select("id", split_col))
        == rows(large_df.select("id", split_col))[:100]
    )


def test_summary_lists_empty_splits(table):
    summary_df = split_summary(
        table("split_name string, y int", [("test", 1), ("test", 0)]), "y"
    )
    assert rows(summary_df) == [
        ("test", 2, 1, 1, 0.5),
        ("train", 0, 0, 0, None),
        ("validation", 0, 0, 0, None),
    ]
