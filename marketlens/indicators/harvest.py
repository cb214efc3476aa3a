"""Check daily temperature and humidity against the limits for harvesting without quality loss."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.formatting import null_to_dash
from marketlens.functions.numbers import round_even
from marketlens.indicators.selling import PRODUCT_DAY_KEYS, SELL, sell_signal


class HarvestLimits(NamedTuple):
    """Inclusive limits for temperature (°C) and humidity (percent)."""

    temperature_min: int
    temperature_max: int
    humidity_max: int


# Agronomic limits per product, with a default for unlisted products.
PRODUCT_LIMITS = {
    "Palta": HarvestLimits(15, 20, 30),
    "Limón": HarvestLimits(12, 28, 75),
    "Naranja": HarvestLimits(10, 30, 75),
    "Tomate": HarvestLimits(18, 28, 70),
    "Papa": HarvestLimits(10, 25, 80),
    "Uva": HarvestLimits(15, 30, 65),
}
DEFAULT_LIMITS = HarvestLimits(10, 30, 80)

# Status values for when both, one or neither of the measurements are within limits.
OPTIMAL = "Óptimo"
PARTIAL = "Parcial"
NOT_OPTIMAL = "No óptimo"


def assess_harvest_conditions(
    df: DataFrame, limits: Mapping[str, HarvestLimits] = PRODUCT_LIMITS
) -> DataFrame:
    """Drop rows with null temperature or humidity; add limits, in-range flags and ``status``."""

    def get_limit(name: str) -> Column:
        product = F.col("product")
        cases = (
            F.when(product == key, getattr(value, name))
            for key, value in limits.items()
        )
        return F.coalesce(*cases, F.lit(getattr(DEFAULT_LIMITS, name)))

    temperature_ok = F.expr("temperature BETWEEN temperature_min AND temperature_max")
    humidity_ok = F.expr("humidity <= humidity_max")
    status = (
        F.when(temperature_ok & humidity_ok, OPTIMAL)
        .when(temperature_ok | humidity_ok, PARTIAL)
        .otherwise(NOT_OPTIMAL)
    )
    return (
        df.filter("temperature IS NOT NULL AND humidity IS NOT NULL")
        .withColumns({name: get_limit(name) for name in HarvestLimits._fields})
        .withColumns(
            {
                "temperature_ok": temperature_ok,
                "humidity_ok": humidity_ok,
                "status": status,
            }
        )
    )


def harvest_window(
    observations: DataFrame, limits: Mapping[str, HarvestLimits] = PRODUCT_LIMITS
) -> DataFrame:
    """Return each observation's status. Limits are checked before rounding to one decimal."""
    return assess_harvest_conditions(observations, limits).select(
        "obs_id",
        "product",
        null_to_dash(F.col("quality")).alias("quality"),
        "obs_date",
        round_even("temperature", 1).alias("temperature"),
        round_even("humidity", 1).alias("humidity"),
        "temperature_ok",
        "humidity_ok",
        "status",
    )


def harvest_and_sell_days(
    observations: DataFrame, limits: Mapping[str, HarvestLimits] = PRODUCT_LIMITS
) -> DataFrame:
    """Flag each product, district and day with a sell signal and only optimal harvest readings."""
    district_df = assess_harvest_conditions(
        observations.filter("district IS NOT NULL"), limits
    )
    district_df = district_df.groupBy("product", "district", "obs_date").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("status") == OPTIMAL).alias("n_optimal"),
    )
    signals_df = sell_signal(observations).select(
        *PRODUCT_DAY_KEYS, (F.col("status") == SELL).alias("sell")
    )
    harvest_and_sell = F.expr("sell AND n_optimal = n AS harvest_and_sell")
    return district_df.join(signals_df, PRODUCT_DAY_KEYS).select(
        *district_df.columns, "sell", harvest_and_sell
    )
