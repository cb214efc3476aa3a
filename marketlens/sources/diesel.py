"""Extract weekly diesel prices from fuel price pages, which list the latest week first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import markup
from marketlens.functions.dates import (
    assemble_date,
    expand_two_digit_year,
    month_name,
    month_number,
)
from marketlens.functions.numbers import parse_digits, parse_plain_integer
from marketlens.operators.staging import spread
from marketlens.sources.extraction import (
    Extraction,
    Issue,
    finalize_extraction,
    issue_location,
)
from marketlens.vocabulary import DIESEL, MONTH_ABBREVIATIONS

VALUE_ADDED_TAX = 0.19

_DATE_CELL, _PRICE_CELL = 0, 4
_DATE_PATTERN = rf"\A[^-]*-(?:[0-9]+|{'|'.join(MONTH_ABBREVIATIONS)})-[0-9]+\z"


def _parse_row(cells: Column, index: Column) -> Column:
    return F.struct(
        (index + 1).alias("row_no"),
        F.lower(markup.cell_text(F.get(cells, _DATE_CELL))).alias("date"),
        markup.cell_text(F.get(cells, _PRICE_CELL)).alias("price"),
    )


def _parse_weekly_rows(pages: DataFrame) -> DataFrame:
    """Pair each priced row (``week``) with the next priced row on the page (``week_before``).

    Adjacent rows are zipped within each page's array to avoid a window function and its shuffle.
    Rows without a price come last, and a page without rows yields one row with a null ``week``.
    """
    body_rows = F.transform(
        markup.tables("html"), lambda table: markup.extract_section_rows(table, "tbody")
    )
    cells = F.transform(F.flatten(body_rows), lambda row: markup.cells(row, "td"))
    priced_entries = F.filter("entries", lambda entry: entry["price"] != "")
    unpriced_entries = F.filter(
        "entries", lambda entry: F.coalesce(entry["price"] == "", F.lit(True))
    )
    return (
        spread(pages.select("page_id", "html"))
        .select("page_id", F.transform(cells, _parse_row).alias("entries"))
        .withColumn("week", F.concat(priced_entries, unpriced_entries))
        .withColumn("week_before", F.slice(priced_entries, 2, F.array_size("entries")))
        .select("page_id", F.inline_outer(F.arrays_zip("week", "week_before")))
    )


def extract(pages: DataFrame, tax_rate: float = VALUE_ADDED_TAX) -> Extraction:
    """Extract one record per priced row, with its tax and week-over-week price change.

    A row with a malformed date is reported as an issue and resets the series: the next week's
    change is 0. Rows without a price and pages without a table body are also reported.
    """
    day, month, year = (F.get(F.split("week.date", "-"), i) for i in range(3))
    weekly_df = _parse_weekly_rows(pages).withColumns(
        {
            "day_num": parse_plain_integer(day),
            "month_num": F.coalesce(
                month_number(month, MONTH_ABBREVIATIONS), parse_plain_integer(month)
            ),
            "year_num": expand_two_digit_year(parse_plain_integer(year)),
            "price": F.zeroifnull(parse_digits("week.price")),
        }
    )
    price = F.col("price")
    month_num = F.col("month_num")
    price_change = price - F.zeroifnull(parse_digits("week_before.price"))
    has_previous_week = F.col("week_before.date").rlike(_DATE_PATTERN)
    issue = (
        F.when(F.col("week").isNull(), Issue.NO_TABLE)
        .when(F.col("week.price").isNull(), Issue.SHORT_ROW)
        .when(F.col("week.price") == "", Issue.UNREADABLE_PRICE)
        .when(~F.col("week.date").rlike(_DATE_PATTERN), Issue.MALFORMED_DATE)
    )
    rows = weekly_df.select(
        "page_id",
        "week.row_no",
        F.lit(DIESEL).alias("product"),
        assemble_date(F.col("year_num"), month_num, F.col("day_num")).alias("obs_date"),
        month_name(month_num).alias("month_name"),
        "year_num",
        "price",
        F.when(has_previous_week, price_change).otherwise(0.0).alias("variation"),
        (price * tax_rate).alias("tax"),
        issue.alias("issue"),
        issue_location(F.col("week.row_no")),
    )
    return finalize_extraction("diesel prices", rows)
