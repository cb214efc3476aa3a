"""Re-aggregatable price totals that indicators can share and update incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import clamp
from marketlens.vocabulary import STREET_MARKET, SUPERMARKET

PRODUCT_MONTH_KEYS = ["product", "year_num", "month_num"]
MIN_MONTH_ROWS = 5


def aggregate_price_totals(
    rows: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``n``, ``price_sum``, ``price_min``, ``price_max`` and any ``extra_aggs`` per key.

    ``rows`` may hold either raw observations or totals already aggregated at a finer grain.
    """
    is_aggregated = "price_sum" in rows.columns
    return rows.groupBy(*keys).agg(
        (F.sum("n") if is_aggregated else F.count("*")).alias("n"),
        F.sum("price_sum" if is_aggregated else "price").alias("price_sum"),
        F.min("price_min" if is_aggregated else "price").alias("price_min"),
        F.max("price_max" if is_aggregated else "price").alias("price_max"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def mean_price() -> Column:
    """Return the mean price from totals, clamped to [min, max] to guard against rounding error."""
    return clamp(
        F.col("price_sum") / F.col("n"), F.col("price_min"), F.col("price_max")
    )


def price_for_channel(channel: str) -> Column:
    """Return the observation's price if it was sold through ``channel``, otherwise null."""
    return F.when(F.col("channel") == channel, F.col("price"))


def aggregate_monthly_prices(
    observations: DataFrame, by_year: bool = True
) -> DataFrame:
    """Compute count, mean, sample stddev and both main channels' means per product and month.

    If ``by_year`` is false, each calendar month is aggregated across all years.
    """
    keys = PRODUCT_MONTH_KEYS if by_year else ["product", "month_num"]
    return observations.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("price").alias("price_mean"),
        F.expr("stddev_samp(price) * int(min(price) < max(price)) AS price_std"),
        F.avg(price_for_channel(STREET_MARKET)).alias("street_price"),
        F.avg(price_for_channel(SUPERMARKET)).alias("super_price"),
    )
