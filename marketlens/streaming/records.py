"""Live tables maintained incrementally from incoming raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.cleaning.conditions import CONDITION_COLUMNS, DISTRICT_DAY_KEYS
from marketlens.cleaning.records import is_product, is_rate, is_weather, normalize
from marketlens.functions.numbers import percent_change
from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import Staged, stage
from marketlens.sources.tables import Table
from marketlens.streaming.base import LiveTable, MergedTable
from marketlens.streaming.keyed import KeyedTable
from marketlens.vocabulary import WEATHER

_SERIES_KEY = ["product", "district"]


class LatestPrices(MergedTable):
    """The latest capture of each price observation, with ties broken by the highest record ID."""

    CLUSTER = "obs_date"
    KEY = (*_SERIES_KEY, "variety", "quality", "channel", "obs_date")
    _CAPTURE = ("record_id", "price", "captured_at")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        valid_df = normalize(batch_df).dropna(subset=["product", "price", "obs_date"])
        return valid_df.select(*self.KEY, *self._CAPTURE)

    def combine(self, df: DataFrame) -> DataFrame:
        latest_capture = F.max(F.struct("captured_at", "record_id", "price")).alias(
            "winner"
        )
        latest_df = df.groupBy(*self.KEY).agg(latest_capture)
        return latest_df.select(
            *self.KEY, *(f"winner.{name}" for name in self._CAPTURE)
        )


class PriceChanges(MergedTable):
    """The two latest prices per product and district, and the percent change between them."""

    KEY = _SERIES_KEY
    CLUSTER = "district"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        valid_df = (
            normalize(batch_df)
            .filter(is_product())
            .dropna(subset=["district", "obs_date", "price"])
        )
        # Spark applies the row_number limit before the shuffle, so skewed keys shuffle few rows.
        latest_window = Window.partitionBy(*_SERIES_KEY).orderBy(
            F.desc("obs_date"), F.desc("record_id")
        )
        latest_df = valid_df.withColumn(
            "age", F.row_number().over(latest_window)
        ).filter("age <= 2")
        entry = F.array(F.struct("obs_date", "record_id", "price_rounded")).alias(
            "recent"
        )
        counts_df = valid_df.groupBy(*_SERIES_KEY).agg(F.count("*").alias("n_records"))
        return counts_df.unionByName(
            latest_df.select(*_SERIES_KEY, entry), allowMissingColumns=True
        )

    def combine(self, df: DataFrame) -> DataFrame:
        entries = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
        return df.groupBy(*_SERIES_KEY).agg(
            F.sum("n_records").alias("n_records"),
            F.slice(entries, 1, 2).alias("recent"),
        )

    def read(self) -> DataFrame:
        last = F.get("recent", 0)
        previous = F.get("recent", 1)
        return self.stored.read().select(
            *_SERIES_KEY,
            "n_records",
            last["record_id"].alias("record_id"),
            last["obs_date"].alias("obs_date"),
            last["price_rounded"].alias("last_price"),
            previous["price_rounded"].alias("previous_price"),
            percent_change(last["price_rounded"], previous["price_rounded"]).alias(
                "variation"
            ),
        )


class PricesWithWeather(LiveTable):
    """Product records joined to measured weather and exchange rates, regardless of arrival order.

    Running sums of the measurements are kept in a separate table. Each batch upserts its own price
    rows and recomputes the stored rows whose district or day received a new measurement.
    """

    _PRICE = ("record_id", *_SERIES_KEY, "obs_date", "price")
    _SUMS = tuple(
        f"{name}_{agg}" for name in CONDITION_COLUMNS for agg in ("sum", "count")
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._prices = KeyedTable(self.table, ["obs_date", "record_id"], "obs_date")
        self._sums = KeyedTable(
            Table(spark, f"{path}/measurements"), DISTRICT_DAY_KEYS, "obs_date"
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        if self.table.has_batch(batch_label):
            return
        relevant_df = normalize(batch_df).filter(
            F.col("product").isNotNull() | is_weather()
        )
        staged_records = self._prices.stage(relevant_df.select(*self._PRICE, *WEATHER))
        batch_sums_df = self._measured(staged_records.frame)
        self._sums.merge(batch_sums_df, DISTRICT_DAY_KEYS, self._add_up, batch_label)

        prices_df = staged_records.frame.filter(is_product()).select(*self._PRICE)
        if self.table.exists():
            rate_updates_df = batch_sums_df.filter("district IS NULL")
            weather_updates_df = batch_sums_df.join(
                rate_updates_df.select("obs_date"), "obs_date", "left_anti"
            )
            for updates_df, join_keys in (
                (rate_updates_df, ["obs_date"]),
                (weather_updates_df, DISTRICT_DAY_KEYS),
            ):
                existing_df = self._prices.matching(
                    staged_records.derive(updates_df), join_keys
                )
                prices_df = prices_df.union(existing_df.select(*self._PRICE))
        staged_sums = stage(self._sums.matching(staged_records, ["obs_date"]))
        self._prices.upsert(self._join(prices_df, staged_sums), batch_label)

    def read(self) -> DataFrame:
        return self._prices.read()

    def _measured(self, records_df: DataFrame) -> DataFrame:
        """Aggregate by day and district. Exchange rates are global, so their district is null."""
        is_district_weather = is_weather() & F.col("district").isNotNull()
        weather_columns = {
            name: F.when(is_district_weather, F.col(name))
            for name in ("district", *WEATHER)
        }
        df = records_df.filter(
            (is_district_weather | is_rate()) & F.col("obs_date").isNotNull()
        )
        df = df.withColumns(
            {**weather_columns, "fx_rate": F.when(is_rate(), F.col("price"))}
        )
        agg_exprs = (
            f"{agg}({c}) AS {c}_{agg}"
            for c in CONDITION_COLUMNS
            for agg in ("sum", "count")
        )
        return df.groupBy(*DISTRICT_DAY_KEYS).agg(*map(F.expr, agg_exprs))

    def _add_up(self, sums_df: DataFrame) -> DataFrame:
        return sums_df.groupBy(*DISTRICT_DAY_KEYS).agg(
            *(F.sum(name).alias(name) for name in self._SUMS)
        )

    def _join(self, prices_df: DataFrame, staged_sums: Staged) -> DataFrame:
        mean_exprs = {
            name: f"try_divide({name}_sum, {name}_count) AS {name}"
            for name in CONDITION_COLUMNS
        }
        rates_df = staged_sums.frame.filter("district IS NULL").selectExpr(
            "obs_date", mean_exprs.pop("fx_rate")
        )
        district_sums_df = staged_sums.frame.filter("district IS NOT NULL")
        weather_df = district_sums_df.selectExpr(
            *DISTRICT_DAY_KEYS, *mean_exprs.values()
        )
        joined_df = lookup_join(
            prices_df, staged_sums.derive(weather_df), DISTRICT_DAY_KEYS
        )
        joined_df = lookup_join(
            joined_df, staged_sums.derive(rates_df), ["obs_date"], key_source=prices_df
        )
        return joined_df.select(*self._PRICE, *CONDITION_COLUMNS)
