"""Normalize raw records to a single typed schema and classify them by record type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import (
    expand_two_digit_year,
    parse_date,
    parse_timestamp,
    season_index,
)
from marketlens.functions.numbers import finite_or_null, parse_comma_decimal, round_even
from marketlens.functions.text import clean_text
from marketlens.schemas import TABLE_SCHEMAS, align_to_schema
from marketlens.vocabulary import DIESEL, DOLLAR, WEATHER


def normalize(raw: DataFrame) -> DataFrame:
    """Clean raw records and parse them into typed columns without adding or dropping rows.

    The legacy schema stored diesel and dollar prices in separate columns, which are merged
    into ``product`` and ``price``. These legacy columns are optional.
    ``year_repaired`` flags records that had a two-digit year.
    """
    price = finite_or_null("price")
    oil = finite_or_null("price_oil")
    dollar = finite_or_null("price_usd_clp")
    inferred_product = F.when(oil.isNotNull(), DIESEL).when(dollar.isNotNull(), DOLLAR)
    typed = align_to_schema(raw, TABLE_SCHEMAS["raw_records"]).select(
        "record_id",
        "extractor",
        F.coalesce("product", F.when(price.isNull(), inferred_product)).alias(
            "product"
        ),
        "fertilizer",
        "variety",
        "quality",
        "channel",
        clean_text("district").alias("district"),
        "station",
        parse_date("date_text").alias("obs_date"),
        parse_timestamp("captured_text").alias("captured_at"),
        expand_two_digit_year(F.col("year_num")).alias("year_num"),
        (F.col("year_num") < 100).alias("year_repaired"),
        "month_name",
        F.coalesce(price, oil, dollar).alias("price"),
        parse_comma_decimal(F.coalesce("open_text", "opening_text")).alias("open_rate"),
        parse_comma_decimal("high_text").alias("high_rate"),
        parse_comma_decimal("low_text").alias("low_rate"),
        *(finite_or_null(name).alias(name) for name in ("tax", *WEATHER)),
    )
    return typed.withColumns(
        {
            "price_rounded": round_even("price"),
            "month_num": F.month("obs_date"),
            "day_of_year": F.dayofyear("obs_date"),
            "iso_week": F.weekofyear("obs_date"),
            "season_index": season_index(F.month("obs_date")),
        }
    )


def is_product() -> Column:
    """Match normalized records for any product other than the dollar, including diesel."""
    return F.coalesce(F.col("product") != DOLLAR, F.lit(False))


def is_rate() -> Column:
    """Match normalized exchange rate records."""
    return F.col("product").eqNullSafe(DOLLAR)


def is_weather() -> Column:
    """Match normalized weather records, excluding those that only report rainfall."""
    return F.expr("product IS NULL AND coalesce(temperature, humidity, uv) IS NOT NULL")


def summarize_extraction(records: DataFrame) -> DataFrame:
    """Return record counts by type and the min, max and mean price for each extractor."""
    return records.groupBy("extractor").agg(
        F.count("*").alias("n_records"),
        F.count_if(is_product()).alias("n_product"),
        F.count_if(is_rate()).alias("n_rate"),
        F.count_if(is_weather()).alias("n_weather"),
        F.count_if(F.col("product").isNull() & ~is_weather()).alias("n_unused"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.avg("price").alias("price_mean"),
    )
