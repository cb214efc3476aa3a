"""Indicators and models updated incrementally from incoming price observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.indicators import amplitude, harvest, selling
from marketlens.indicators.totals import (
    PRODUCT_MONTH_KEYS,
    price_for_channel,
    aggregate_price_totals,
)
from marketlens.models import weather
from marketlens.observations import dated
from marketlens.operators import moments, regression
from marketlens.streaming.base import MergedTable
from marketlens.vocabulary import STREET_MARKET, SUPERMARKET, WEATHER


class SellSignals(MergedTable):
    """Daily sell signals. A new observation changes the reference price for its entire month."""

    CLUSTER = "trunc(obs_date, 'month')"
    KEY = ("product", CLUSTER)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_price_totals(dated(batch_df), *selling.PRODUCT_DAY_KEYS)

    def combine(self, df: DataFrame) -> DataFrame:
        return selling.with_sell_signal(
            aggregate_price_totals(df, *selling.PRODUCT_DAY_KEYS)
        )

    def read(self) -> DataFrame:
        return self.stored.read().select(*selling.SIGNAL_COLUMNS)


class WeeklyAmplitudes(MergedTable):
    """Weekly price ranges. One week can shift the product median used for every week's advice."""

    KEY = amplitude.PRODUCT_WEEK_KEYS
    CLUSTER = "product"
    SCOPE = ("product",)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return amplitude.aggregate_weekly_totals(dated(batch_df))

    def combine(self, df: DataFrame) -> DataFrame:
        return amplitude.with_advice(
            aggregate_price_totals(df, *amplitude.PRODUCT_WEEK_KEYS)
        )

    def read(self) -> DataFrame:
        valid_df = self.stored.read().filter("amplitude IS NOT NULL")
        return valid_df.select(*amplitude.PRODUCT_WEEK_KEYS, "n", "amplitude", "advice")


class HarvestStatuses(MergedTable):
    """Harvest status per product and district, based on the latest observation."""

    KEY = ("product", "district")
    CLUSTER = "district"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return self._latest(
            dated(batch_df).dropna(subset=["district", "temperature", "humidity"])
        )

    def combine(self, df: DataFrame) -> DataFrame:
        latest_df = self._latest(df)
        return harvest.assess_harvest_conditions(latest_df).select(
            *latest_df.columns, "status"
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("obs_date", "obs_id", "temperature", "humidity")).alias(
            "latest"
        )
        fields = (
            f"latest.{name}"
            for name in ("obs_id", "obs_date", "temperature", "humidity")
        )
        group_keys = ["product", "district"]
        return df.groupBy(*group_keys).agg(latest).select(*group_keys, *fields)


class MonthlyStatistics(MergedTable):
    """Price statistics per product and month, with no minimum observation count."""

    KEY = PRODUCT_MONTH_KEYS
    CLUSTER = "year_num, month_num"
    _CHANNELS = {"street": STREET_MARKET, "super": SUPERMARKET}

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return moments.compute_moments(
            dated(batch_df),
            PRODUCT_MONTH_KEYS,
            ["price"],
            F.min("price").alias("price_min"),
            F.max("price").alias("price_max"),
            *(
                F.sum(price_for_channel(channel)).alias(f"{prefix}_sum")
                for prefix, channel in self._CHANNELS.items()
            ),
            *(
                F.count(price_for_channel(channel)).alias(f"{prefix}_n")
                for prefix, channel in self._CHANNELS.items()
            ),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        additive_cols = [
            f"{prefix}_{stat}" for stat in ("sum", "n") for prefix in self._CHANNELS
        ]
        return moments.merge_moments(
            df,
            PRODUCT_MONTH_KEYS,
            1,
            F.min("price_min").alias("price_min"),
            F.max("price_max").alias("price_max"),
            *(F.sum(name).alias(name) for name in additive_cols),
        )

    def read(self) -> DataFrame:
        return self.stored.read().selectExpr(
            *PRODUCT_MONTH_KEYS,
            "n",
            "means[0] AS price_mean",
            "sqrt(try_divide(products[0], n - 1)) AS price_std",
            "price_min",
            "price_max",
            *(
                f"try_divide({prefix}_sum, {prefix}_n) AS {prefix}_price"
                for prefix in self._CHANNELS
            ),
        )


class WeatherModels(MergedTable):
    """Per-product regression of log price on weather, refitted from running moments."""

    KEY = ("product",)
    CLUSTER = "product"
    _VARIABLES = (*WEATHER, "log_price")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return moments.compute_moments(
            weather.complete(dated(batch_df)), ["product"], self._VARIABLES
        )

    def combine(self, df: DataFrame) -> DataFrame:
        merged_df = moments.merge_moments(df, ["product"], len(self._VARIABLES))
        model = regression.least_squares(
            F.struct(*moments.COLUMNS), range(len(WEATHER))
        )
        return merged_df.withColumn("model", model)

    def read(self) -> DataFrame:
        terms = ["intercept", *(f"b_{name}" for name in WEATHER)]
        coefficients = (
            f"model.coefficients[{i}] AS {name}" for i, name in enumerate(terms)
        )
        eligible_df = self.stored.read().filter(F.col("n") >= weather.MIN_ROWS)
        return eligible_df.selectExpr("product", "n", *coefficients, "model.r2")
