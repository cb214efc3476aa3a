"""Table schemas and job input validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlens.vocabulary import WEATHER

# Record schema shared by all extractors; each populates a subset of the columns.
RECORD_SCHEMA = """
    extractor string, product string, fertilizer string, price double, date_text string,
    month_name string, year_num int, variation double, open_text string, high_text string,
    low_text string, tax double, district string, station string, variety string,
    quality string, channel string, temperature double, humidity double, rainfall double,
    uv double, captured_text string
"""
# ``message_id`` and ``landed_at`` are set on the records that arrived as messages, and
# ``source_file`` on those loaded from record files.
RAW_TABLE_SCHEMA = f"""
    record_id bigint, message_id bigint, landed_at timestamp_ntz, source_file string, {RECORD_SCHEMA}
"""
LEGACY_SCHEMA = (
    "price_oil double, price_usd_clp double, opening_text string, variation_pct double"
)

_LINES_SCHEMA = (
    "file_id bigint, line_no int, fetched_at timestamp_ntz, line_text string"
)
_PAGES_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
)

TABLE_SCHEMAS = {
    "market_prices": """
        obs_id bigint, product string, variety string, quality string, channel string,
        district string, obs_date date, obs_year int, day_of_year int, price double,
        temperature double, humidity double, rainfall double, uv double, fx_rate double
    """,
    "raw_records": f"record_id bigint, {RECORD_SCHEMA}, {LEGACY_SCHEMA}",
    "landed_records": "message_id bigint, landed_at timestamp_ntz, payload string",
    "report_lines": _LINES_SCHEMA,
    "fx_lines": _LINES_SCHEMA,
    "diesel_pages": _PAGES_SCHEMA,
    "fertilizer_pages": f"{_PAGES_SCHEMA}, fertilizer string",
    "station_pages": f"{_PAGES_SCHEMA}, station_id bigint, quarter_label string",
    "climate_pages": f"{_PAGES_SCHEMA}, kind string, district string, page_year int",
    "bulletin_pages": _PAGES_SCHEMA,
    "stations": "station_id bigint, station string, district string",
    "station_hours": """
        station_id bigint, hour_text string, temperature_text string, rain_text string,
        received_at timestamp_ntz
    """,
}


class InputError(ValueError):
    """Raised when the input does not meet a job's requirements."""


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``.

    Missing columns and values that fail to cast become null; extra columns are dropped.
    """
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({field.name if field.name in existing_columns else 'null'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schema)
        )
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``InputError`` if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"the input lacks required columns: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise ``InputError`` if it is empty."""
    if df.isEmpty():
        raise InputError("the input is empty")
    return df


def weather_columns(df: DataFrame) -> list[str]:
    """Return the weather columns present in ``df``, or raise ``InputError`` if there are none."""
    existing_columns = [name for name in WEATHER if name in df.columns]
    if not existing_columns:
        raise InputError(
            f"the input has none of the weather columns {', '.join(WEATHER)}"
        )
    return existing_columns
