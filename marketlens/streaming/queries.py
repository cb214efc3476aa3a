"""Live table queries: each backfills a new table from a data directory and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.staging import work_folder
from marketlens.schemas import TABLE_SCHEMAS
from marketlens.sources.tables import load, table_path
from marketlens.streaming import market, records
from marketlens.streaming.base import LiveTable
from marketlens.streaming.landing import LandedRecords
from marketlens.streaming.replay import split_by_id_range, replay
from marketlens.streaming.stations import StationDays


def _replay_as_stream(live_table: LiveTable, data_dir: str, source: str) -> DataFrame:
    stream = replay(
        live_table.table.spark, table_path(data_dir, source), TABLE_SCHEMAS[source]
    )
    live_table.follow(stream).awaitTermination()
    return live_table.read()


def _replay_as_batches(
    live_table: LiveTable, data_dir: str, source: str, id_column: str
) -> DataFrame:
    for batch_df, batch_label in split_by_id_range(
        load(live_table.table.spark, data_dir, source), id_column
    ):
        live_table.apply(batch_df, batch_label)
    return live_table.read()


def load_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed messages into a raw table, quarantining malformed ones."""
    landing = LandedRecords(spark, work_folder(spark, "raw"))
    landing.apply(load(spark, data_dir, "landed_records"), "initial")
    return landing.read().drop("record_id", "landed_at", "source_file")


def upsert_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records in batches, keeping each observation's latest capture."""
    live_table = records.LatestPrices(spark, work_folder(spark, "latest_prices"))
    return _replay_as_batches(live_table, data_dir, "raw_records", "record_id")


def incremental_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly price statistics incrementally, writing only the affected product-months."""
    live_table = market.MonthlyStatistics(
        spark, work_folder(spark, "monthly_statistics")
    )
    return _replay_as_batches(live_table, data_dir, "market_prices", "obs_id")


def stream_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed messages into a raw table and return the ingestion ledger."""
    landing = LandedRecords(spark, work_folder(spark, "raw"))
    _replay_as_stream(landing, data_dir, "landed_records")
    return landing.ledger()


def stream_daily_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed hourly feed into daily station weather, applying corrections."""
    live_table = StationDays(spark, work_folder(spark, "station_days"))
    _replay_as_stream(live_table, data_dir, "station_hours")
    return live_table.read_with_districts(load(spark, data_dir, "stations"))


def stream_sell_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sell signals from streamed observations."""
    live_table = market.SellSignals(spark, work_folder(spark, "sell_signals"))
    return _replay_as_stream(live_table, data_dir, "market_prices")


def stream_weekly_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly price ranges and the resulting advice from streamed observations."""
    live_table = market.WeeklyAmplitudes(spark, work_folder(spark, "weekly_amplitudes"))
    return _replay_as_stream(live_table, data_dir, "market_prices")


def stream_harvest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current harvest status per product and district from streamed observations."""
    live_table = market.HarvestStatuses(spark, work_folder(spark, "harvest_statuses"))
    return _replay_as_stream(live_table, data_dir, "market_prices")


def stream_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each product's weather model after every micro-batch of streamed observations."""
    live_table = market.WeatherModels(spark, work_folder(spark, "weather_models"))
    return _replay_as_stream(live_table, data_dir, "market_prices")


def stream_price_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed price records to weather and exchange rates, regardless of arrival order."""
    live_table = records.PricesWithWeather(
        spark, work_folder(spark, "prices_with_weather")
    )
    return _replay_as_stream(live_table, data_dir, "raw_records")


def stream_latest_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest price and its change per product and district from streamed records."""
    live_table = records.PriceChanges(spark, work_folder(spark, "price_changes"))
    return _replay_as_stream(live_table, data_dir, "raw_records")
