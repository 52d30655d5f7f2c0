import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tabwright.operators import distributions as module
from tabwright.operators.distributions import Moments, compute_distributions
from tabwright.runtime.small import create_local_df

QUANTILES = (0, 0.25, 0.5, 0.75, 1)


def test_quartiles_interpolate_and_ignore_null_and_non_finite_values(table):
    values = [1, 2, 3, 10, None, float("nan"), float("inf")]
    df = table("`a.b` double, empty double", [(value, None) for value in values])
    result = compute_distributions(df, ["a.b", "empty"], QUANTILES, ranks=[1, 99])
    assert [result["a.b"].quantile(q) for q in QUANTILES] == [1, 1.75, 2.5, 4.75, 10]
    assert (
        result["a.b"].ranked(1),
        result["a.b"].ranked(99),
        result["a.b"].n_null,
    ) == (2, 10, 3)
    assert result["a.b"].moments.deviation(0) == approx(3.535534)
    assert result["a.b"].moments.deviation(1) == approx(4.082483)
    assert result["empty"].quantile(0.5) is None and result["empty"].n_null == 7


def test_empty_input(table):
    assert compute_distributions(table("x double", []), ["x"])["x"].moments == Moments()


@pytest.mark.parametrize("buckets", [4, 4096])
def test_edge_case_quantiles_are_exact_regardless_of_bucket_count(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(module, "MAX_LISTED_VALUES", buckets)
    monkeypatch.setattr(module, "BUCKETS_PER_WINDOW", buckets)
    rng, n = np.random.default_rng(0), 3000
    pdf = pd.DataFrame(
        {
            "narrow": 1e9 + rng.random(n) * 1e-3,
            "hot": np.where(rng.random(n) < 0.4, 0.001, rng.normal(size=n) / 100),
            "wide": rng.choice([-1, 1], n) * 10 ** rng.uniform(-5, 100, n),
            "constant": 0.1,
        }
    )
    result = compute_distributions(spark.createDataFrame(pdf), list(pdf), QUANTILES)
    for name, values in pdf.items():
        assert [result[name].quantile(q) for q in QUANTILES] == approx(
            list(np.quantile(values, QUANTILES)), rel=1e-15
        )
        assert result[name].moments.deviation(1) == approx(values.std(), rel=1e-2)
    assert result["constant"].moments == Moments(n, 0.1, 0.0)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=40), st.floats(0, 1))
def test_arbitrary_quantile_matches_numpy(spark, values, q):
    df = create_local_df(spark, [(value,) for value in values], "x double")
    result = compute_distributions(df, ["x"], [q])["x"]
    assert result.quantile(q) == approx(np.quantile(values, q), abs=1e-3)


def test_moments_after_imputation():
    imputed = Moments(2, 2.0, 2.0).with_copies(10.0, 3)
    assert (imputed.mean, imputed.deviation(0)) == approx(
        (6.8, np.std([1, 3, 10, 10, 10]))
    )
