"""Aggregate hourly weather station readings, from quarterly pages or the feed, by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import markup
from marketlens.functions.dates import month_name, parse_reading_date
from marketlens.functions.numbers import parse_comma_decimal
from marketlens.operators.staging import spread
from marketlens.sources.extraction import (
    Extraction,
    Issue,
    finalize_extraction,
    is_http_ok,
)

TABLE_CLASS = "tabla_paginada"

# Maps page header names to the corresponding columns of the hourly feed.
HEADER_TO_COLUMN = {
    "Fecha Hora": "hour_text",
    "Temp. promedio aire": "temperature_text",
    "Precipitación horaria": "rain_text",
}


def hourly_to_daily(
    readings: DataFrame, stations: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute daily mean temperature and total rainfall per station, with its name and district.

    Readings without a valid date are grouped under a null date so they are still counted. A day
    without temperatures has a null mean; a day without rainfall values has a total of 0.
    """
    obs_date = parse_reading_date("hour_text").alias("obs_date")
    daily_df = readings.groupBy("station_id", obs_date, *also_by).agg(
        F.count("*").alias("n_readings"),
        F.avg(parse_comma_decimal("temperature_text")).alias("temperature"),
        F.zeroifnull(F.sum(parse_comma_decimal("rain_text"))).alias("rainfall"),
    )
    return daily_df.join(stations, "station_id", "left").select(
        "station_id",
        "obs_date",
        "station",
        "district",
        "n_readings",
        "temperature",
        "rainfall",
        *also_by,
    )


def _parse_page_readings(pages: DataFrame) -> DataFrame:
    """Parse the table body rows of valid pages, and emit one ``issue`` row per invalid page."""
    table = F.col("table")
    candidates = F.filter(
        markup.tables("html"), lambda t: markup.has_class(t, TABLE_CLASS)
    )
    positions = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in HEADER_TO_COLUMN)
    )
    issue = (
        F.when(~is_http_ok(), Issue.REQUEST_FAILED)
        .when(table.isNull(), Issue.NO_TABLE)
        .when(
            F.col("names").isNull() | (F.array_min(positions) < 0), Issue.MISSING_COLUMN
        )
    )
    issue_location = F.expr("concat('page ', page_id, ' of ', quarter_label)")
    body_rows = F.when(
        F.col("issue").isNull(), markup.extract_body_rows(table)
    ).otherwise(F.array(F.lit("")))
    rows_df = (
        spread(
            pages.select(
                "page_id", "station_id", "quarter_label", "http_status", "html"
            )
        )
        .withColumn("table", F.when(is_http_ok(), F.get(candidates, 0)))
        .withColumn(
            "names",
            markup.extract_cell_texts(F.get(markup.extract_header_rows(table), 1)),
        )
        .withColumns({"positions": positions, "issue": issue})
        .withColumn("issue_at", F.when(F.col("issue").isNotNull(), issue_location))
        .select(
            "station_id",
            "issue",
            "issue_at",
            "positions",
            F.explode(body_rows).alias("row"),
        )
        .withColumn("cells", markup.cells(F.col("row")))
    )
    return rows_df.withColumns(
        {
            name: markup.cell_text(F.expr(f"get(cells, positions[{i}])"))
            for i, name in enumerate(HEADER_TO_COLUMN.values())
        }
    )


def extract(
    pages: DataFrame, stations: DataFrame, zero_fill: bool = True
) -> Extraction:
    """Extract one record per station and day across all pages.

    ``zero_fill`` replaces a missing temperature or year with 0; disable it to keep nulls.
    """
    daily_df = hourly_to_daily(
        _parse_page_readings(pages), stations, also_by=["issue", "issue_at"]
    )
    result_df = daily_df.select(
        "station_id",
        "obs_date",
        "station",
        "district",
        month_name(F.month("obs_date")).alias("month_name"),
        F.year("obs_date").alias("year_num"),
        "temperature",
        "rainfall",
        "issue",
        "issue_at",
    )
    if zero_fill:
        result_df = result_df.fillna(0, ["year_num", "temperature"])
    return finalize_extraction("station weather", result_df)
