"""Weekly price range indicator: stagger sales in volatile weeks, concentrate them in stable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import week_start
from marketlens.functions.numbers import round_even
from marketlens.indicators.totals import PRODUCT_MONTH_KEYS, aggregate_price_totals

PRODUCT_WEEK_KEYS = [*PRODUCT_MONTH_KEYS, "week_start"]
MIN_WEEK_ROWS = 3

# Stagger sales in weeks at or above the product's median amplitude; concentrate them below it.
ADVICE_STAGGER = "Venta escalonada"
ADVICE_CONCENTRATE = "Concentrar venta"


def aggregate_weekly_totals(df: DataFrame) -> DataFrame:
    """Aggregate price totals per product and week, splitting weeks at month boundaries."""
    return aggregate_price_totals(
        df,
        "product",
        F.year("obs_date").alias("year_num"),
        F.month("obs_date").alias("month_num"),
        week_start("obs_date").alias("week_start"),
    )


def with_advice(weekly_totals: DataFrame) -> DataFrame:
    """Add ``amplitude`` and ``advice``; both are null for weeks with too few observations.

    The median's window partition has one row per week, so its size is bounded by the date range.
    """
    price_range = round_even(F.col("price_max") - F.col("price_min"))
    amplitude = F.when(F.col("n") >= MIN_WEEK_ROWS, price_range)
    is_volatile = amplitude >= F.median(amplitude).over(Window.partitionBy("product"))
    advice = F.when(is_volatile, ADVICE_STAGGER).when(
        amplitude.isNotNull(), ADVICE_CONCENTRATE
    )
    return weekly_totals.withColumns({"amplitude": amplitude, "advice": advice})


def weekly_amplitude(df: DataFrame) -> DataFrame:
    """Compute weekly amplitude and advice from observations or their daily totals.

    Weeks with fewer than ``MIN_WEEK_ROWS`` observations are dropped.
    """
    weeks = with_advice(aggregate_weekly_totals(df).filter(F.col("n") >= MIN_WEEK_ROWS))
    iso_week = F.weekofyear("week_start").alias("iso_week")
    return weeks.select(
        *PRODUCT_WEEK_KEYS,
        iso_week,
        "n",
        "price_min",
        "price_max",
        "amplitude",
        "advice",
    )
