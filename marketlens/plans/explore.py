"""Profile prices, drop collinear weather features, then run clustering and PCA on the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.exploration import collinearity, distribution, profiles
from marketlens.models.segments import FeatureSpace, cluster_profiles
from marketlens.models.weather import complete
from marketlens.observations import priced, read_prices
from marketlens.operators.kmeans import KMeansSettings
from marketlens.operators.staging import run_concurrently, stage, stage_as_parquet
from marketlens.schemas import require_rows, weather_columns
from marketlens.sources.tables import Table, write_tables_concurrently

MAX_K = 5


def _describe(df: DataFrame, output_dir: str) -> DataFrame:
    counts = profiles.count_prices(df, overall=True)
    overall_counts = counts.derive(counts.frame.filter("product IS NULL"))
    stats_df = stage(profiles.describe(counts)).frame
    builders = {
        "price_profile": lambda: profiles.price_profile(stats_df),
        "price_histogram": lambda: distribution.price_histogram(overall_counts),
        "price_density": lambda: distribution.price_density(df),
        "box_summary": lambda: profiles.box_summary(stats_df),
        "seasonal_cv_matrix": lambda: profiles.seasonal_cv_matrix(df),
    }
    profile_df = write_tables_concurrently(df.sparkSession, builders, output_dir)[
        "price_profile"
    ]
    return profile_df.filter("scope = 'product'").select(
        "product", "n", "price_median", "n_outliers"
    )


def _segment(df: DataFrame, output_dir: str) -> tuple[list[str], DataFrame]:
    spark = df.sparkSession
    weather_cols = weather_columns(df)
    corr_df = stage(collinearity.compute_spearman_matrix(df, weather_cols)).frame
    features = collinearity.get_selected_features(
        collinearity.prune_collinear(corr_df, weather_cols)
    )
    selected_cols = [*features, "log_price"]

    space = FeatureSpace(df, features, KMeansSettings(max_k=MAX_K))
    projected_df = space.with_components(space.with_segments(space.points)).select(
        "obs_id",
        "product",
        "price",
        *features,
        "cluster_no",
        "silhouette",
        "pc1",
        "pc2",
    )
    segments_df = Table(spark, f"{output_dir}/segments").replace(projected_df).read()
    builders = {
        "correlations": lambda: corr_df.filter(
            F.col("var_a").isin(selected_cols) & F.col("var_b").isin(selected_cols)
        ),
        "cluster_means": lambda: cluster_profiles(segments_df, features),
    }
    write_tables_concurrently(spark, builders, output_dir)

    best_k_df = space.scan().filter("chosen").select("product", "k", "silhouette")
    counts_df = (
        complete(df, features).groupBy("product").agg(F.count("*").alias("n_segmented"))
    )
    return features, counts_df.join(
        best_k_df.join(space.explained(), "product"), "product", "left"
    )


def explore(spark: SparkSession, prices_path: str, output_dir: str) -> DataFrame:
    """Write the exploration tables under ``output_dir`` and return one summary row per product.

    Undated observations are included. The prices are read once. Empty input raises an error.
    """
    prices_df = priced(require_rows(read_prices(spark, prices_path)))
    input_cols = [
        "obs_id",
        "product",
        "obs_date",
        "price",
        "log_price",
        *weather_columns(prices_df),
    ]
    staged_df = stage_as_parquet(prices_df.select(*input_cols))
    steps = {
        "describe": lambda: _describe(staged_df, output_dir),
        "segment": lambda: _segment(staged_df, output_dir),
    }
    profile_df, (features, segmentation_df) = run_concurrently(spark, steps).values()
    return profile_df.join(segmentation_df, "product", "left").select(
        *profile_df.columns,
        F.lit(features).cast("array<string>").alias("features"),
        F.zeroifnull("n_segmented").alias("n_segmented"),
        "k",
        "silhouette",
        "explained_pct",
    )
