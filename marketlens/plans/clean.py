"""Rebuild the processed table from the raw table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.cleaning import codes, conditions, records, series
from marketlens.operators.staging import Staged, run_concurrently, stage
from marketlens.schemas import TABLE_SCHEMAS, align_to_schema
from marketlens.sources.tables import Table, read_table
from marketlens.vocabulary import WEATHER

log = logging.getLogger(__name__)

PROCESSED_TABLE = """
    record_id bigint, extractor string, product string, fertilizer string, variety string,
    quality string, channel string, district string, station string, obs_date date,
    year_num int, month_name string, month_num int, day_of_year int, iso_week int,
    season_index int, price double, price_rounded double, variation double, tax double,
    open_rate double, high_rate double, low_rate double, temperature double, humidity double,
    rainfall double, uv double, fx_rate double, district_index int, channel_index int,
    variety_index int
"""


@dataclass(frozen=True)
class CleanReport:
    """Counts of raw records (total and by type), repaired years and rows written."""

    n_raw: int = 0
    n_product: int = 0
    n_weather: int = 0
    n_rate: int = 0
    n_repaired_years: int = 0
    n_written: int = 0


def _with_price_changes(products: Staged) -> DataFrame:
    """Add price changes. Records without a district belong to no series and skip the sort."""
    has_district = F.col("district").isNotNull()
    changes_df = series.with_price_change(
        products.derive(products.frame.filter(has_district))
    )
    return changes_df.unionByName(
        products.frame.filter(~has_district), allowMissingColumns=True
    )


def _build_processed_table(staged_products: Staged, days: Staged) -> DataFrame:
    products_df = staged_products.frame
    steps = {
        "changes": lambda: _with_price_changes(staged_products),
        "conditions": lambda: conditions.impute_conditions(days),
        "codes": lambda: stage(codes.build_category_codes(products_df)),
    }
    df, imputed_conditions, category_codes = run_concurrently(
        products_df.sparkSession, steps
    ).values()
    df = conditions.with_conditions(df, imputed_conditions, key_source=products_df)
    return align_to_schema(
        codes.with_category_codes(df, category_codes, key_source=products_df),
        PROCESSED_TABLE,
    )


def clean(spark: SparkSession, raw_path: str, processed_path: str) -> CleanReport:
    """Overwrite the processed table with the raw table's cleaned and enriched product records.

    The raw table is parsed twice, for its daily summary and for its product records. If it is
    empty, the processed table is left unchanged.
    """
    normalized_df = records.normalize(
        read_table(spark, raw_path, TABLE_SCHEMAS["raw_records"])
    )
    products_df = normalized_df.filter(records.is_product()).drop(
        *WEATHER, "captured_at", "year_repaired"
    )
    scans = {
        "days": lambda: conditions.aggregate_district_days(normalized_df),
        "products": lambda: stage(products_df),
    }
    days, products = run_concurrently(spark, scans).values()
    if not days.rows:
        log.warning("the raw table is empty; the processed table is unchanged")
        return CleanReport()
    write_metrics = Observation()
    processed_df = _build_processed_table(products, days).observe(
        write_metrics, F.count("*").alias("n_written")
    )
    Table(spark, processed_path).replace(processed_df)
    report = CleanReport(**days.totals, **write_metrics.get)
    log.info("cleaned: %s", report)
    return report
