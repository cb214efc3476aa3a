"""Extract daily UV or humidity from yearly pages with a row per day and a column per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import markup
from marketlens.functions.dates import assemble_date, month_name
from marketlens.functions.numbers import parse_comma_decimal, parse_plain_integer
from marketlens.operators.staging import with_columns_evaluated_once, spread
from marketlens.sources.extraction import (
    Extraction,
    Issue,
    finalize_extraction,
    issue_location,
    is_http_ok,
)
from marketlens.vocabulary import MONTH_NAMES

_MONTH_HEADERS = [name.title() for name in MONTH_NAMES]
_PAGE_COLUMNS = ["page_id", "kind", "district", "page_year"]


def _month_positions(headers: Column) -> Column:
    """Return each month's cell index in calendar order, with null for a month without a column.

    If the header row starts with a month, the day header spans from the row above, so the indices
    are offset by one. Without headers, the month columns are assumed to be in calendar order.
    """
    offset = F.get(headers, 0).isin(_MONTH_HEADERS).cast("int")

    def find_position(month: Column) -> Column:
        header_position = F.array_position(headers, month).cast("int")
        return F.when(header_position > 0, header_position - 1 + offset)

    positions = F.transform(F.lit(_MONTH_HEADERS), find_position)
    return F.when(headers.isNull(), F.sequence(F.lit(1), F.lit(12))).otherwise(
        positions
    )


def _parse_page_rows(pages: DataFrame) -> DataFrame:
    """Explode each page into table rows with their ``cells`` and the page's month ``positions``.

    A placeholder row at index 0 carries the page-level ``issue``.
    """
    table, headers = F.col("table"), F.col("headings")
    header_texts = F.transform(
        markup.extract_header_rows(table), lambda row: markup.extract_cell_texts(row)
    )
    month_header_rows = F.filter(
        header_texts, lambda texts: F.arrays_overlap(texts, F.lit(_MONTH_HEADERS))
    )
    issue = (
        F.when(~is_http_ok(), Issue.REQUEST_FAILED)
        .when(table.isNull(), Issue.NO_TABLE)
        .when(headers.isNull(), Issue.READ_BY_POSITION)
    )
    rows = F.array_prepend(markup.rows(F.coalesce(table, F.lit(""))), "")
    return (
        spread(pages.select(*_PAGE_COLUMNS, "http_status", "html"))
        .withColumn("table", F.when(is_http_ok(), F.get(markup.tables("html"), 0)))
        .withColumn("headings", F.get(month_header_rows, 0))
        .withColumns({"positions": _month_positions(headers), "issue": issue})
        .select(
            *_PAGE_COLUMNS,
            "positions",
            "issue",
            F.posexplode(rows).alias("row_index", "row"),
        )
        .withColumn("cells", markup.extract_cell_texts(F.col("row"), "td"))
    )


def extract(pages: DataFrame) -> Extraction:
    """Unpivot each numeric day-month cell into a UV or humidity record, based on the page's ``kind``.

    A data row that does not start with a day is reported as an issue. Non-numeric cells are treated
    as missing values and skipped.
    """
    is_page_row = F.col("row_index") == 0
    is_missing_day = F.expr("size(cells) > 0 AND day_num IS NULL")
    issue = F.when(is_page_row, F.col("issue")).when(
        is_missing_day, Issue.MALFORMED_DATE
    )
    month_cells = (
        _parse_page_rows(pages)
        .withColumn("day_num", parse_plain_integer(F.get("cells", 0)))
        .select("*", F.posexplode("positions").alias("month_index", "position"))
        .withColumn("issue", F.when(F.col("month_index") == 0, issue))
    )
    parsed_df = with_columns_evaluated_once(
        month_cells, value=parse_comma_decimal(F.get("cells", "position"))
    )
    filtered_df = parsed_df.filter(
        "issue IS NOT NULL OR (day_num IS NOT NULL AND value IS NOT NULL)"
    )
    month = F.col("month_index") + 1
    rows = filtered_df.select(
        "page_id",
        "district",
        F.col("page_year").alias("year_num"),
        month_name(month).alias("month_name"),
        "day_num",
        assemble_date(F.col("page_year"), month, F.col("day_num")).alias("obs_date"),
        F.when(F.col("kind") == "uv", F.col("value")).alias("uv"),
        F.when(F.col("kind") == "humidity", F.col("value")).alias("humidity"),
        "issue",
        issue_location(F.when(~is_page_row, F.col("row_index"))),
    )
    return finalize_extraction("climate pages", rows)
