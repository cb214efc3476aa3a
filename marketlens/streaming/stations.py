"""Daily weather aggregated incrementally from the hourly station feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_reading_time
from marketlens.functions.numbers import parse_comma_decimal
from marketlens.operators.staging import with_columns_evaluated_once
from marketlens.streaming.base import MergedTable

_STATION_DAY_KEY = ["station_id", "obs_date"]


class StationDays(MergedTable):
    """Daily mean temperature and total rainfall per station; resent readings replace earlier ones.

    Each row keeps its deduplicated readings, at most one per minute, to support late corrections.
    """

    KEY = _STATION_DAY_KEY
    CLUSTER = "obs_date"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        parsed_df = with_columns_evaluated_once(
            batch_df, time=parse_reading_time(F.col("hour_text"))
        )
        reading = F.struct("time", "received_at", "temperature_text", "rain_text")
        return parsed_df.filter("time IS NOT NULL").select(
            "station_id",
            F.to_date("time").alias("obs_date"),
            F.array(reading).alias("readings"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.select(*_STATION_DAY_KEY, F.explode("readings").alias("reading"))
            .groupBy(*_STATION_DAY_KEY, "reading.time")
            .agg(F.max("reading").alias("reading"))
            .groupBy(*_STATION_DAY_KEY)
            .agg(
                F.count("*").alias("n_hours"),
                F.avg(parse_comma_decimal("reading.temperature_text")).alias(
                    "temperature"
                ),
                F.zeroifnull(F.sum(parse_comma_decimal("reading.rain_text"))).alias(
                    "rainfall"
                ),
                F.collect_list("reading").alias("readings"),
            )
        )

    def read(self) -> DataFrame:
        return self.stored.read().drop("readings")

    def read_with_districts(self, stations_df: DataFrame) -> DataFrame:
        """Return daily weather with each station's current district (null for unknown stations)."""
        daily_df = self.read().join(stations_df, "station_id", "left")
        return daily_df.select(
            *_STATION_DAY_KEY, "district", "n_hours", "temperature", "rainfall"
        )
