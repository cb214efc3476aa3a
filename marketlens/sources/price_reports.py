"""Parse weekly consumer price exports: four preamble lines, a header, semicolon-delimited data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import month_name, parse_day_first
from marketlens.functions.numbers import parse_locale_number
from marketlens.operators.staging import with_columns_evaluated_once
from marketlens.sources.delimited import parse_fields_by_header
from marketlens.sources.extraction import Extraction, Issue, finalize_extraction

HEADER_LINE = 5

# Maps export header names to column names.
COLUMNS = {
    "Fecha inicio": "date_text",
    "Producto": "product",
    "Sector": "district",
    "Variedad": "variety",
    "Calidad": "quality",
    "Tipo punto monitoreo": "channel",
    "Precio promedio": "price_text",
}


def extract(
    lines: DataFrame, parse_price: Callable[[Column], Column] = parse_locale_number
) -> Extraction:
    """Extract one record per data line with a valid date and price; report the rest as issues.

    Pass ``rescue_whole_number`` as ``parse_price`` to also accept prices such as '$ 980'.
    """
    parsed_df = with_columns_evaluated_once(
        parse_fields_by_header(lines, HEADER_LINE, ";", COLUMNS),
        obs_date=parse_day_first(F.col("date_text"), "-/"),
        price=parse_price(F.col("price_text")),
    )
    date_issue = F.when(F.col("obs_date").isNull(), Issue.MALFORMED_DATE)
    price_issue = F.when(F.col("price").isNull(), Issue.UNREADABLE_PRICE)
    result_df = parsed_df.select(
        "file_id",
        "line_no",
        "obs_date",
        month_name(F.month("obs_date")).alias("month_name"),
        F.year("obs_date").alias("year_num"),
        "product",
        "district",
        "variety",
        "quality",
        "channel",
        "price",
        F.coalesce("issue", date_issue, price_issue).alias("issue"),
        "issue_at",
    )
    return finalize_extraction("price reports", result_df)
