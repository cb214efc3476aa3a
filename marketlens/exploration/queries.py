"""Descriptive statistics queries over the price archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.exploration import collinearity, distribution, overview, profiles
from marketlens.models.segments import FeatureSpace
from marketlens.observations import deduplicate, load_dated, load_priced
from marketlens.operators.quantiles import value_counts
from marketlens.operators.staging import run_concurrently, stage
from marketlens.sources.tables import load


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations that differ only by ID."""
    deduped = deduplicate(load(spark, data_dir, "market_prices"))
    return deduped.select(
        "obs_id", "product", "district", "obs_date", "price", "n_copies"
    )


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive price statistics and outlier counts, overall and per product."""
    counts = profiles.count_prices(load_priced(spark, data_dir), overall=True)
    return profiles.price_profile(profiles.describe(counts))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations priced outside their product's IQR fences."""
    return profiles.find_price_outliers(load_priced(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per product, ranked by descending median price."""
    counts = profiles.count_prices(load_priced(spark, data_dir))
    return profiles.box_summary(profiles.describe(counts))


def seasonal_cv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of variation of price by product and calendar month."""
    return profiles.seasonal_cv_matrix(load_priced(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles overall, per product and per district."""
    return profiles.approximate_quantiles(load_priced(spark, data_dir))


def approx_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's outlier percentage using approximate IQR fences."""
    return profiles.approximate_outlier_share(load_priced(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density histogram of all prices, choosing the bin count automatically."""
    counts = stage(value_counts(load_priced(spark, data_dir), [], "price"))
    return distribution.price_histogram(counts)


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve of all prices."""
    return distribution.price_density(load_priced(spark, data_dir))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Spearman correlations among the weather features and log price."""
    return collinearity.compute_spearman_matrix(load_priced(spark, data_dir))


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`spearman_matrix` to within 0.01 using quantile bins."""
    return collinearity.compute_approx_spearman_matrix(load_priced(spark, data_dir))


def spearman_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of price with each weather feature, per product."""
    return collinearity.compute_spearman_by_product(load_dated(spark, data_dir))


def prune_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weather features to keep, and list the collinear features chosen over the rest."""
    return collinearity.prune_collinear(spearman_matrix(spark, data_dir))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its statistics and segmentation quality."""
    observations = load_dated(spark, data_dir)
    steps = {
        "overview": lambda: overview.build_product_overview(observations),
        "scan": lambda: FeatureSpace(observations).scan(),
    }
    return overview.master_table(**run_concurrently(spark, steps))
