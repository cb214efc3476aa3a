"""Extract historical dollar exchange rates from downloaded CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import month_name, parse_day_first
from marketlens.functions.numbers import parse_locale_number, parse_percent
from marketlens.functions.text import strip
from marketlens.operators.staging import with_columns_evaluated_once
from marketlens.sources.delimited import parse_fields_by_header
from marketlens.sources.extraction import (
    STUDY_YEARS,
    Extraction,
    Issue,
    finalize_extraction,
)
from marketlens.vocabulary import DOLLAR

# Maps CSV header names to output column names.
COLUMNS = {
    "Fecha": "date_text",
    "Último": "price_text",
    "Apertura": "open_text",
    "Máximo": "high_text",
    "Mínimo": "low_text",
    "% var.": "variation_text",
}


def extract(lines: DataFrame, years: Sequence[int] = STUDY_YEARS) -> Extraction:
    """Extract one record per line dated in ``years``. An unparseable rate or change defaults to 0."""
    fields_df = parse_fields_by_header(lines, 1, ",", COLUMNS).withColumn(
        "date_text", strip("date_text")
    )
    parsed_df = with_columns_evaluated_once(
        fields_df, obs_date=parse_day_first(F.col("date_text"), ".")
    )
    is_missing_date = F.col("obs_date").isNull()
    rows = parsed_df.filter(is_missing_date | F.year("obs_date").isin(*years)).select(
        "file_id",
        "line_no",
        F.lit(DOLLAR).alias("product"),
        "obs_date",
        month_name(F.month("obs_date")).alias("month_name"),
        F.year("obs_date").alias("year_num"),
        F.zeroifnull(parse_locale_number("price_text")).alias("price"),
        F.zeroifnull(parse_percent("variation_text")).alias("variation"),
        "open_text",
        "high_text",
        "low_text",
        F.coalesce("issue", F.when(is_missing_date, Issue.MALFORMED_DATE)).alias(
            "issue"
        ),
        "issue_at",
    )
    return finalize_extraction("exchange rates", rows)
