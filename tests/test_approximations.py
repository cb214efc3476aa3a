"""Check that approximate statistics stay within their documented error bounds."""

import math

import numpy as np
import pytest

from marketlens.exploration import distribution, queries
from marketlens.exploration.profiles import QUANTILES, QUARTILES
from marketlens.exploration.sql import SPEARMAN_MATRIX
from marketlens.operators.correlation import approximate_spearman
from marketlens.operators.quantiles import value_counts
from marketlens.operators.staging import stage
from tests.plain import models as plain
from tests.support import group_rows, collect_dicts, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def priced(any_dir):
    return plain.load_observations(any_dir, "priced")


def sorted_prices(rows):
    return np.sort([row["price"] for row in rows])


def assert_ranks_are_close(actual, prices, probabilities):
    n = len(prices)
    assert actual["n"] == n
    for name, p in probabilities.items():
        low, high = np.clip(
            [math.floor((p - 0.005) * n), math.ceil((p + 0.005) * n) + 1], 1, n
        )
        assert prices[low - 1] <= actual[name] <= prices[high - 1]


def test_approx_quantiles_are_within_rank_error(spark, any_dir, priced):
    groups = {("global", None): priced}
    for scope in ("product", "district"):
        groups |= {
            (scope, k): rows
            for k, rows in group_rows(priced, scope).items()
            if k is not None
        }
    actual = collect_dicts(queries.approx_price_quantiles(spark, any_dir))
    assert len(actual) == len(groups)
    for row in actual:
        prices = sorted_prices(groups[row["scope"], row["group_name"]])
        assert (row["price_min"], row["price_max"]) == (prices[0], prices[-1])
        assert_ranks_are_close(row, prices, QUANTILES)


def test_approx_outlier_share_follows_iqr_rule(spark, any_dir, priced):
    products = group_rows(priced, "product")
    actual_df = queries.approx_outlier_share(spark, any_dir)
    for row in collect_dicts(actual_df):
        prices = sorted_prices(products.pop(row["product"]))
        margin = 1.5 * (row["q3"] - row["q1"])
        assert_ranks_are_close(row, prices, QUARTILES)
        is_outlier = (prices < row["q1"] - margin) | (prices > row["q3"] + margin)
        assert row["n_outliers"] == is_outlier.sum()
        assert row["outlier_pct"] == pytest.approx(100 * is_outlier.mean())
    assert not products


def test_approx_spearman_is_close_to_exact(spark, any_dir):
    exact = group_rows(run_sql(SPEARMAN_MATRIX, any_dir), "var_a", "var_b")
    actual = collect_dicts(queries.approx_spearman_matrix(spark, any_dir))
    assert len(actual) == 10
    for row in actual:
        assert row == pytest.approx(exact[row["var_a"], row["var_b"]][0], abs=0.001)


def test_approx_spearman_is_accurate_when_bins_are_too_coarse(spark):
    df = spark.range(50_000).selectExpr(
        "double(id) AS x", "if(id BETWEEN 30010 AND 30030, -x, null) AS y", "1D AS flat"
    )
    actual_df = approximate_spearman(df, [("x", "y"), ("x", "flat")])
    assert collect_sorted_tuples(actual_df, "var_b", "n", "rho") == [
        ("flat", 50_000, None),
        ("y", 21, -1.0),
    ]


def assert_true_density(density_df, prices):
    grid, bandwidths, densities = np.array(
        collect_sorted_tuples(density_df, "price", "bandwidth", "density")
    ).T
    bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
    kernels = np.exp(-(((grid[:, None] - prices) / bandwidth) ** 2) / 2)
    exact_kde = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert grid == pytest.approx(np.linspace(prices.min(), prices.max(), 200))
    assert bandwidths == pytest.approx(bandwidth)
    assert densities == pytest.approx(exact_kde, abs=0.001 * exact_kde.max())


def test_density_matches_exact_kde(spark, any_dir, priced):
    assert_true_density(queries.price_density(spark, any_dir), sorted_prices(priced))


def test_density_matches_exact_kde_with_extreme_outliers(spark):
    df = spark.range(20_000).selectExpr("if(id < 2, 3e7 * id - 1e7, id % 700) AS price")
    assert_true_density(
        distribution.price_density(df), sorted_prices(collect_dicts(df))
    )


def test_constant_prices_yield_single_bin_and_empty_density(spark):
    df = spark.range(4).selectExpr("7D AS price")
    counts = stage(value_counts(df, [], "price"))
    assert distribution.price_histogram(counts).collect() == [(0, 6.5, 7.5, 4, 1.0)]
    assert distribution.price_density(df).isEmpty()
