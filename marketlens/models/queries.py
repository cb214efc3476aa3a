"""Queries that run the models on the price archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.cleaning.queries import enrich_prices
from marketlens.exploration.collinearity import get_selected_features
from marketlens.exploration.queries import prune_collinear
from marketlens.models import segments, splits, weather
from marketlens.observations import load_dated, load_priced
from marketlens.operators.staging import work_folder
from marketlens.sources.tables import Table
from marketlens.vocabulary import WEATHER


def _materialize(frame: DataFrame, name: str) -> DataFrame:
    spark = frame.sparkSession
    return Table(spark, work_folder(spark, name)).replace(frame).read()


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's complete observations into train (oldest 80%) and test (newest 20%)."""
    split_df = splits.temporal_split(weather.complete(load_dated(spark, data_dir)))
    return split_df.select("obs_id", "product", "obs_date", "seq_no", "split_name")


def shuffled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded random 80/20 split per product. Dates are not required."""
    split_df = splits.shuffled_split(
        load_priced(spark, data_dir).dropna(subset=WEATHER)
    )
    return split_df.select("obs_id", "product", "n_train", "split_name")


def weather_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test R-squared of each product's regression of log price on weather."""
    models = weather.fit_models(load_dated(spark, data_dir))
    return models.select("product", "n_train", "n_test", "r2_test")


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's OLS coefficient table."""
    return weather.build_coefficient_table(
        weather.fit_models(load_dated(spark, data_dir))
    )


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistically significant effects of weather on price."""
    return weather.compute_weather_effects(ols_coefficients(spark, data_dir))


def ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices for the holdout set."""
    observations = load_dated(spark, data_dir)
    return weather.holdout_predictions(observations, weather.fit_models(observations))


def ols_pruned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test R-squared before and after pruning collinear weather features."""
    selected_features = get_selected_features(prune_collinear(spark, data_dir))
    return weather.compare_with_pruned_models(
        weather.fit_models(load_dated(spark, data_dir)), selected_features
    )


def score_cleaned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models on the archive, save them, and use them to score the cleaned raw records."""
    models = _materialize(weather.fit_models(load_dated(spark, data_dir)), "models")
    return weather.score(enrich_prices(spark, data_dir), models)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of log price and weather within each product."""
    space = segments.FeatureSpace(load_dated(spark, data_dir))
    return space.points.select("obs_id", "product", *space.coordinates)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each observation onto its product's first two principal components."""
    space = segments.FeatureSpace(load_dated(spark, data_dir))
    projected = space.with_components(space.points)
    return projected.select("obs_id", "product", "pc1", "pc2", "pc1_pct", "pc2_pct")


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation to a cluster, selecting k by silhouette score."""
    space = segments.FeatureSpace(load_dated(spark, data_dir))
    segmented = space.with_segments(space.points)
    return segmented.select("obs_id", "product", "k", "cluster_no", "silhouette")


def silhouette_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted centroids and return inertia and silhouette for every product and k."""
    space = segments.FeatureSpace(load_dated(spark, data_dir))
    _materialize(space.centres(), "cluster_centres")
    return space.scan()


def _build_cluster_profiles(space: segments.FeatureSpace) -> DataFrame:
    columns = ["obs_id", "product", "price", *WEATHER, "cluster_no", "silhouette"]
    segmented = _materialize(
        space.with_segments(space.points).select(*columns), "segments"
    )
    return segments.cluster_profiles(segmented)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cluster assignments and return summary statistics for each cluster."""
    return _build_cluster_profiles(segments.FeatureSpace(load_dated(spark, data_dir)))


def climate_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cluster profiles and flag products whose high prices coincide with dry weather."""
    space = segments.FeatureSpace(load_dated(spark, data_dir))
    return segments.climate_reading(
        _materialize(_build_cluster_profiles(space), "cluster_profiles"), space.scan()
    )
