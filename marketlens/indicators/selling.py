"""Sell/wait signals that compare a price to the product's reference price (its monthly mean)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import clamp
from marketlens.indicators.totals import (
    PRODUCT_MONTH_KEYS,
    mean_price,
    aggregate_price_totals,
)
from marketlens.operators.joins import lookup_join

PRODUCT_DAY_KEYS = ["product", "obs_date"]
SIGNAL_COLUMNS = [*PRODUCT_DAY_KEYS, "n", "day_price", "reference_price", "status"]

# Status values: SELL at or above the reference price, WAIT below it.
SELL = "Sobre precio referencial"
WAIT = "Bajo precio referencial"


def _sell_status(price_col: str) -> Column:
    return F.when(F.col(price_col) >= F.col("reference_price"), SELL).otherwise(WAIT)


def with_sell_signal(daily_df: DataFrame) -> DataFrame:
    """Add ``day_price``, ``reference_price`` and ``status`` to daily price totals.

    Each window partition has at most 31 rows, regardless of the number of observations.
    """
    month_window = Window.partitionBy("product", F.trunc("obs_date", "month"))
    reference_price = clamp(
        F.sum("price_sum").over(month_window) / F.sum("n").over(month_window),
        F.min("price_min").over(month_window),
        F.max("price_max").over(month_window),
    )
    priced_df = daily_df.withColumns(
        {"day_price": mean_price(), "reference_price": reference_price}
    )
    return priced_df.withColumn("status", _sell_status("day_price"))


def sell_signal(df: DataFrame) -> DataFrame:
    """Compute one signal per product and day from observations or their daily totals."""
    return with_sell_signal(aggregate_price_totals(df, *PRODUCT_DAY_KEYS)).select(
        *SIGNAL_COLUMNS
    )


def signal_per_observation(observations: DataFrame) -> DataFrame:
    """Compare each observed price to its product's monthly reference price."""
    monthly_df = aggregate_price_totals(observations, *PRODUCT_MONTH_KEYS)
    reference_df = monthly_df.select(
        *PRODUCT_MONTH_KEYS, mean_price().alias("reference_price")
    )
    return lookup_join(observations, reference_df, PRODUCT_MONTH_KEYS).select(
        "obs_id",
        *PRODUCT_DAY_KEYS,
        "price",
        "reference_price",
        _sell_status("price").alias("status"),
    )
