"""Queries that run the cleaning steps on the raw records in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlens.cleaning import codes, conditions, records, series
from marketlens.sources.tables import load

log = logging.getLogger(__name__)

_RECORD_COLUMNS = ["record_id", "product", "district", "obs_date"]


def _load_normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.normalize(load(spark, data_dir, "raw_records"))


def normalize_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize legacy and current raw records to one typed schema with calendar features."""
    normalized = _load_normalized_records(spark, data_dir)
    log.info("repaired %d two-digit years", normalized.filter("year_repaired").count())
    return normalized.select(
        "record_id",
        "product",
        "price",
        "price_rounded",
        "open_rate",
        "high_rate",
        "low_rate",
        "year_num",
        "district",
        "obs_date",
        "captured_at",
        "month_num",
        "day_of_year",
        "iso_week",
        "season_index",
    )


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and price statistics per extractor."""
    return records.summarize_extraction(_load_normalized_records(spark, data_dir))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weather measurements per day and district."""
    return conditions.aggregate_daily_weather(_load_normalized_records(spark, data_dir))


def daily_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean exchange rate per day."""
    return conditions.aggregate_daily_fx_rate(_load_normalized_records(spark, data_dir))


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product records with daily weather and exchange rates, imputing missing values."""
    enriched = conditions.enrich(_load_normalized_records(spark, data_dir))
    return enriched.select(*_RECORD_COLUMNS, "price", *conditions.CONDITION_COLUMNS)


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product records with observed rather than imputed conditions, by district and month."""
    return conditions.compute_coverage(_load_normalized_records(spark, data_dir))


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percent price change between consecutive records per product and district."""
    changes = series.with_price_change(
        _load_normalized_records(spark, data_dir).filter(records.is_product())
    )
    return changes.select(*_RECORD_COLUMNS, "price_rounded", "variation")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integer codes for the districts, channels and varieties in the product records."""
    return codes.build_category_codes(
        _load_normalized_records(spark, data_dir).filter(records.is_product())
    )


def monthly_input_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly price series for diesel, the dollar and each fertilizer."""
    return series.compute_monthly_input_costs(_load_normalized_records(spark, data_dir))
