"""Summary of the exploratory analysis, with one row per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.exploration.collinearity import compute_spearman_by_product
from marketlens.exploration.profiles import describe, count_prices, rank_products
from marketlens.functions.numbers import percent_of, round_even

_CORRELATION_FEATURES = ["temperature", "rainfall"]


def build_product_overview(observations: DataFrame) -> DataFrame:
    """Summarize price level, volatility, outliers, weather correlations and commercial weight.

    ``weight`` is the sum of a product's prices. Products are ranked by mean price.
    """
    correlations = compute_spearman_by_product(observations, _CORRELATION_FEATURES)
    correlations = (
        correlations.groupBy("product")
        .pivot("feature", _CORRELATION_FEATURES)
        .max("rho")
    )
    product_stats = describe(count_prices(observations)).join(correlations, "product")
    rounded = product_stats.select(
        "product",
        "n",
        round_even("price_mean").alias("price_mean"),
        round_even("price_median").alias("price_median"),
        round_even("cv_pct", 1).alias("cv_pct"),
        round_even(percent_of(F.col("n_outliers"), F.col("n")), 1).alias("outlier_pct"),
        *(round_even(name, 2).alias(f"rho_{name}") for name in _CORRELATION_FEATURES),
        round_even("price_sum").alias("weight"),
    )
    return rank_products(rounded, "price_mean")


def master_table(overview: DataFrame, scan: DataFrame) -> DataFrame:
    """Add ``k`` and the silhouette score of each product's selected clustering, if any, to the overview."""
    silhouette = round_even("silhouette", 3).alias("silhouette")
    return overview.join(
        scan.filter("chosen").select("product", "k", silhouette), "product", "left"
    )
