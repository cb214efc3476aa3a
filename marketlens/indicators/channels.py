"""Compare prices across sales channels by product and quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.vocabulary import STREET_MARKET, SUPERMARKET

CHANNEL_QUALITY_KEYS = ["product", "channel", "quality"]
MIN_GROUP_ROWS = 5


def channel_quality_prices(observations: DataFrame) -> DataFrame:
    """Average prices by product, channel and quality, dropping groups below ``MIN_GROUP_ROWS``."""
    grouped = observations.filter(
        "channel IS NOT NULL AND quality IS NOT NULL"
    ).groupBy(*CHANNEL_QUALITY_KEYS)
    means_df = grouped.agg(F.count("*").alias("n"), F.avg("price").alias("price_mean"))
    return means_df.filter(F.col("n") >= MIN_GROUP_ROWS)


def channel_quality_gap(channel_prices: DataFrame) -> DataFrame:
    """Compute the supermarket minus street-market mean price, where both are available.

    ``n_total`` counts observations across all channels in the input, not just those two.
    """

    def get_channel_mean(channel: str) -> Column:
        return F.max(F.when(F.col("channel") == channel, F.col("price_mean")))

    gaps_df = channel_prices.groupBy("product", "quality").agg(
        get_channel_mean(STREET_MARKET).alias("street_price"),
        get_channel_mean(SUPERMARKET).alias("super_price"),
        (get_channel_mean(SUPERMARKET) - get_channel_mean(STREET_MARKET)).alias("gap"),
        F.sum("n").alias("n_total"),
    )
    return gaps_df.filter("gap IS NOT NULL")
