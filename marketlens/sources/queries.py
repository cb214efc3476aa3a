"""Query entry points that run the extractors against a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import rescue_whole_number
from marketlens.operators.staging import work_folder
from marketlens.sources import (
    bulletins,
    climate,
    diesel,
    exchange_rates,
    fertilizer,
    page_tables,
    price_reports,
    stations,
)
from marketlens.sources.extraction import is_http_ok
from marketlens.sources.tables import Table, load

PAGE_TABLES = ("diesel_pages", "fertilizer_pages", "station_pages", "climate_pages")


def extract_price_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed price records from the weekly consumer price exports."""
    return price_reports.extract(load(spark, data_dir, "report_lines")).records


def extract_price_reports_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract weekly consumer prices in whole pesos, tolerating extra text in the price field."""
    extraction = price_reports.extract(
        load(spark, data_dir, "report_lines"), rescue_whole_number
    )
    return extraction.records.drop("month_name", "year_num")


def extract_fx_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily dollar exchange rates from the downloaded history files."""
    return exchange_rates.extract(load(spark, data_dir, "fx_lines")).records


def extract_diesel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract weekly diesel prices with their tax and week-over-week change."""
    return diesel.extract(load(spark, data_dir, "diesel_pages")).records


def extract_fertilizer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monthly fertilizer prices for the years in the analysis period."""
    return fertilizer.extract(load(spark, data_dir, "fertilizer_pages")).records


def extract_fertilizer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monthly fertilizer prices for all years, in whole pesos."""
    return fertilizer.history(load(spark, data_dir, "fertilizer_pages"))


def extract_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily station weather from quarterly pages, append it to a table and read it back."""
    pages = load(spark, data_dir, "station_pages")
    daily_df = stations.extract(pages, load(spark, data_dir, "stations")).records
    return (
        Table(spark, work_folder(spark, "station_weather"))
        .append(daily_df, "pages")
        .read()
    )


def extract_climate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily UV and humidity from the yearly day-by-month pages."""
    return climate.extract(load(spark, data_dir, "climate_pages")).records


def hourly_to_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly weather feed by station and day."""
    hourly_df = load(spark, data_dir, "station_hours")
    return stations.hourly_to_daily(hourly_df, load(spark, data_dir, "stations"))


def _read_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    page_dfs = (
        load(spark, data_dir, name).select(
            F.lit(name).alias("page_table"), "page_id", "http_status", "html"
        )
        for name in PAGE_TABLES
    )
    return reduce(DataFrame.union, page_dfs)


def page_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text of every table row on successfully fetched pages."""
    ok_pages = _read_all_pages(spark, data_dir).filter(is_http_ok()).drop("http_status")
    return page_tables.table_rows(ok_pages)


def recover_damaged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cell text from tables with unclosed or misplaced tags, including on error pages."""
    return page_tables.damaged_table_rows(_read_all_pages(spark, data_dir))


def extract_bulletin_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prices from hand-edited local market bulletins, tolerating malformed HTML."""
    return bulletins.prices(load(spark, data_dir, "bulletin_pages"))
