"""Fit each product's weather model and report goodness of fit and holdout performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.models import weather
from marketlens.observations import dated, read_prices
from marketlens.schemas import require_rows, weather_columns
from marketlens.sources.tables import Table, write_tables_concurrently


def predict(
    spark: SparkSession, prices_path: str, output_dir: str, products: Sequence[str] = ()
) -> DataFrame:
    """Fit models for ``products`` (all by default) and return the written ``fit_report``.

    Also writes ``models``, ``coefficients``, the holdout ``predictions`` and ``thin_products``
    (products with too few rows) under ``output_dir``. Empty input raises an error.
    """
    prices_df = dated(require_rows(read_prices(spark, prices_path)))
    if products:
        prices_df = prices_df.filter(F.col("product").isin(*products))
    models_df = (
        Table(spark, f"{output_dir}/models")
        .replace(weather.fit_models(prices_df))
        .read()
    )
    builders = {
        "coefficients": lambda: weather.build_coefficient_table(
            models_df, weather_columns(prices_df)
        ),
        "predictions": lambda: weather.holdout_predictions(prices_df, models_df),
        "thin_products": lambda: weather.thin_products(prices_df),
    }
    report_df = weather.fit_report(
        models_df, write_tables_concurrently(spark, builders, output_dir)["predictions"]
    )
    return Table(spark, f"{output_dir}/fit_report").replace(report_df).read()
