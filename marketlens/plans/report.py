"""Full report job that evaluates whether weather predicts prices, or at least segments them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import observations
from marketlens.exploration.overview import master_table, build_product_overview
from marketlens.functions.numbers import round_even
from marketlens.indicators import amplitude, channels, harvest, selling, stability
from marketlens.indicators.attractiveness import attractiveness, sort_by_score
from marketlens.indicators.summary import PriceSummary
from marketlens.models import segments, weather
from marketlens.operators.staging import run_concurrently, stage, stage_as_parquet
from marketlens.plans.dashboard import read_validated_prices
from marketlens.schemas import require_columns
from marketlens.sources.tables import Table, export_csv, write_tables_concurrently
from marketlens.vocabulary import WEATHER

# Below this mean test R², weather alone is insufficient to forecast prices.
SUFFICIENT_R2 = 0.15


def _write_indicators(
    prices: DataFrame, summary: PriceSummary, output_dir: str
) -> DataFrame:
    pooled_months = summary.months(by_year=False)
    table_builders = {
        "discard_ledger": summary.ledger,
        "channel_quality_gap": lambda: channels.channel_quality_gap(summary.grades()),
        "weekly_amplitude": lambda: amplitude.weekly_amplitude(summary.totals),
        "monthly_stability_all_years": lambda: stability.monthly_stability(
            pooled_months
        ),
        "sell_signal": lambda: selling.sell_signal(summary.totals),
        "harvest_window": lambda: harvest.harvest_window(observations.dated(prices)),
    }
    return write_tables_concurrently(prices.sparkSession, table_builders, output_dir)[
        "discard_ledger"
    ]


def _write_models(
    features_df: DataFrame, summary: PriceSummary, output_dir: str
) -> DataFrame:
    models = stage(weather.fit_models(features_df)).frame
    scores = attractiveness(features_df, months=summary.months(), models=models)
    export_csv(sort_by_score(scores), f"{output_dir}/attractiveness")
    fit_metrics = weather.fit_report(
        models, weather.holdout_predictions(features_df, models)
    )
    return (
        Table(features_df.sparkSession, f"{output_dir}/ols_fit_report")
        .replace(fit_metrics)
        .read()
    )


def _build_segments(features_df: DataFrame, output_dir: str) -> DataFrame:
    spark = features_df.sparkSession
    feature_space = segments.FeatureSpace(features_df)
    labels = feature_space.with_segments(feature_space.points).select(
        "obs_id", "product", "k", "cluster_no", "silhouette", "price", *WEATHER
    )
    stored_labels = (
        Table(spark, f"{output_dir}/segment_products").replace(labels).read()
    )
    profiles = segments.cluster_profiles(stored_labels)
    profiles = Table(spark, f"{output_dir}/cluster_profiles").replace(profiles).read()
    climate_summary = segments.climate_reading(profiles, feature_space.scan())
    Table(spark, f"{output_dir}/climate_reading").replace(climate_summary)
    return feature_space.scan()


def verdict(
    ledger: DataFrame, fit_metrics: DataFrame, silhouette_scores: DataFrame
) -> DataFrame:
    """Return one row with the mean test R², the mean silhouette and their threshold flags."""
    selected_k_df = silhouette_scores.filter("chosen")
    mean_r2 = fit_metrics.agg(F.avg(round_even("r2_test", 4))).scalar()
    mean_silhouette = selected_k_df.agg(F.avg("silhouette")).scalar()
    return ledger.select(
        F.col("n_final").alias("n_rows"),
        "n_products",
        fit_metrics.agg(F.count("*")).scalar().alias("n_models"),
        mean_r2.alias("mean_r2_test"),
        (mean_r2 < SUFFICIENT_R2).eqNullSafe(True).alias("weather_insufficient"),
        selected_k_df.agg(F.count("*")).scalar().alias("n_segmented"),
        mean_silhouette.alias("mean_silhouette"),
        (mean_silhouette >= segments.CLEAR_SILHOUETTE)
        .eqNullSafe(True)
        .alias("weather_segments"),
    )


def report(spark: SparkSession, prices_path: str, output_dir: str) -> DataFrame:
    """Write the report tables under ``output_dir`` and return a one-row summary of the conclusions.

    All tables share the same segmentation and the same set of models. The prices are scanned three
    times: for the price summary, for the models' shared input columns, and for the harvest table.
    """
    prices = require_columns(read_validated_prices(spark, prices_path), WEATHER)
    model_columns = ["obs_id", "product", "obs_date", "price", "log_price", *WEATHER]
    scans = {
        "summary": lambda: PriceSummary(prices),
        "rows": lambda: stage_as_parquet(
            observations.dated(prices).select(*model_columns)
        ),
    }
    summary, features_df = run_concurrently(spark, scans).values()
    steps = {
        "indicators": lambda: _write_indicators(prices, summary, output_dir),
        "models": lambda: _write_models(features_df, summary, output_dir),
        "segments": lambda: _build_segments(features_df, output_dir),
        "overview": lambda: build_product_overview(features_df),
    }
    ledger, fit_metrics, silhouette_scores, overview = run_concurrently(
        spark, steps
    ).values()
    Table(spark, f"{output_dir}/master_table").replace(
        master_table(overview, silhouette_scores)
    )
    return verdict(ledger, fit_metrics, silhouette_scores)
