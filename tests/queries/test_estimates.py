"""Check that approximate or partially specified query results stay within documented bounds."""

import numpy as np
from pytest import approx

from tabwright.plans.backtest import queries as backtest
from tabwright.plans.backtest import sql as backtest_sql
from tabwright.plans.census import queries as census
from tabwright.plans.census import sql as census_sql
from tabwright.plans.listing import queries as listing
from tabwright.plans.loan import queries as loan
from tests.support import assert_same_table


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir, duck):
    result = loan.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(result) == 10
    for name, n, *estimates in result:
        values = duck(f"SELECT {name} FROM loans")[0].drop_null().to_numpy()
        assert n == len(values)
        for q, estimate in zip((0.25, 0.5, 0.75), estimates):
            assert np.sum(values < estimate) <= (q + 0.001) * n + 1
            assert np.sum(values <= estimate) >= (q - 0.001) * n - 1


def test_approx_cardinality_is_within_tolerance(spark, data_dir, duck):
    result = loan.approx_cardinality(spark, data_dir).collect()
    assert len(result) == 9
    for name, n_unique, n_missing in result:
        values = duck(f"SELECT {name} FROM loans")[0]
        assert n_missing == values.null_count
        assert n_unique == approx(len(values.drop_null().unique()), rel=0.05)


def test_approx_ranking_metrics_are_within_tolerance(spark, data_dir, duck):
    expected = duck(
        f"""SELECT model_name, split_name, n, positives, auc, avg_precision
        FROM ({backtest_sql.ROC_AREA}) NATURAL JOIN ({backtest_sql.AVERAGE_PRECISION})"""
    )
    assert_same_table(
        backtest.approx_ranking_metrics(spark, data_dir), expected, tolerance=0.0025
    )


def test_approx_knn_join_has_high_recall(spark, data_dir, duck):
    matrix = duck(census_sql.FEATURE_MATRIX).to_pandas().set_index("record_id")
    train = matrix[matrix.split_name == "train"]
    points = np.stack(train.features)
    result = (
        census.knn_join_approx(spark, data_dir).orderBy("neighbour_rank").toPandas()
    )
    assert set(result.query_id) == set(matrix.index) - set(train.index)
    hits = []
    for query_id, top_k in result.groupby("query_id"):
        distances = np.linalg.norm(points - matrix.features[query_id], axis=1)
        assert (
            list(top_k.neighbour_rank) == [1, 2, 3, 4, 5] and top_k.train_id.is_unique
        )
        assert list(top_k.distance) == approx(
            distances[train.index.get_indexer(top_k.train_id)]
        )
        hits += list(top_k.distance <= np.sort(distances)[4] + 1e-9)
    assert 0.9 <= np.mean(hits) < 1


def test_sample_has_exact_size_and_is_representative(spark, data_dir, duck):
    n = 1000
    sample = loan.loan_sample(spark, data_dir, n).toPandas()
    loans = duck("FROM loans").to_pandas()
    assert len(sample) == sample.loan_id.nunique() == n
    for name, value in {"mis_status": 1, "bank": loans.bank.mode()[0]}.items():
        expected_fraction = np.mean(loans[name] == value)
        assert np.mean(sample[name] == value) == approx(
            expected_fraction, abs=2.5 / np.sqrt(n)
        )
    assert np.mean(sample.loan_id < loans.loan_id.median()) == approx(
        0.5, abs=2.5 / np.sqrt(n)
    )


def test_stable_split_keeps_duplicates_together_and_matches_ratios(
    spark, data_dir, duck
):
    listings = duck("FROM listings").to_pandas()
    split = listings.merge(listing.listing_stable_split(spark, data_dir).toPandas())
    assert len(split) == len(listings)
    adverts = split.drop(columns="listing_id").drop_duplicates()
    assert len(adverts) == len(listings.drop(columns="listing_id").drop_duplicates())
    assert adverts.split_name.value_counts(normalize=True).to_dict() == approx(
        {"train": 0.64, "validation": 0.16, "test": 0.2},
        abs=2.5 / np.sqrt(len(adverts)),
    )


def test_streaming_deduplication_keeps_one_source_row_per_advert(spark, data_dir, duck):
    result = listing.stream_listing_dedup(spark, data_dir)
    expected = duck("SELECT DISTINCT * EXCLUDE listing_id FROM listings")
    assert_same_table(result.drop("listing_id"), expected)
    assert result.exceptAll(
        spark.read.parquet(f"{data_dir}/listings.parquet")
    ).isEmpty()
