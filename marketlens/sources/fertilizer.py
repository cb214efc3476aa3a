"""Extract monthly fertilizer prices from HTML tables with month, price and change columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import markup
from marketlens.functions.dates import month_name, month_number
from marketlens.functions.numbers import (
    parse_locale_number,
    parse_percent,
    parse_plain_integer,
)
from marketlens.operators.staging import with_columns_evaluated_once, spread
from marketlens.sources.extraction import (
    STUDY_YEARS,
    Extraction,
    Issue,
    finalize_extraction,
    issue_location,
)
from marketlens.vocabulary import MONTH_ABBREVIATIONS

_YEAR_SUFFIX_PATTERN = r"\p{IsWhite_Space}+([0-9]{4})"
_LENIENT_MONTH_PATTERN = rf"([a-z]{{3}})\.?{_YEAR_SUFFIX_PATTERN}"
_STRICT_MONTH_PATTERN = rf"\A({'|'.join(MONTH_ABBREVIATIONS)})\.{_YEAR_SUFFIX_PATTERN}"


def _extract_row_cells(pages: DataFrame, rows: Column, tags: str) -> DataFrame:
    """Explode ``rows`` and extract the first three cells; a page without rows yields null cells."""
    page_columns = ["page_id", "fertilizer"]
    return (
        spread(pages.select(*page_columns, "html"))
        .select(*page_columns, F.posexplode_outer(rows).alias("index", "row"))
        .withColumn("cells", markup.extract_cell_texts(F.col("row"), tags))
        .selectExpr(
            *page_columns,
            "index + 1 AS row_no",
            "get(cells, 0) AS month_text",
            "get(cells, 1) AS price_text",
            "get(cells, 2) AS variation_text",
        )
    )


def _parse(cells_df: DataFrame, month_text: Column, pattern: str) -> DataFrame:
    """Parse the year, month name, price and variation from the cell text.

    An unrecognized month falls back to its three-letter abbreviation followed by a dot.
    """
    abbreviation = F.regexp_extract(month_text, pattern, 1)
    full_month_name = month_name(month_number(abbreviation, MONTH_ABBREVIATIONS))
    return with_columns_evaluated_once(
        cells_df,
        year_num=parse_plain_integer(F.regexp_extract(month_text, pattern, 2)),
        month_name=F.coalesce(full_month_name, F.concat(abbreviation, F.lit("."))),
        price=parse_locale_number("price_text"),
        variation=parse_percent("variation_text"),
    )


def extract(pages: DataFrame, years: Sequence[int] = STUDY_YEARS) -> Extraction:
    """Extract monthly prices for ``years`` from all tables on each page, parsing months leniently.

    Rows from other years are dropped. Any remaining row that fails to parse is reported as an issue.
    """
    all_rows = F.flatten(F.transform(markup.tables("html"), markup.rows))
    cells_df = _extract_row_cells(pages, all_rows, markup.ANY_CELL)
    monthly_df = _parse(cells_df, F.lower("month_text"), _LENIENT_MONTH_PATTERN)
    issue = (
        F.when(F.col("row_no").isNull(), Issue.NO_TABLE)
        .when(F.col("variation_text").isNull(), Issue.SHORT_ROW)
        .when(F.col("year_num").isNull(), Issue.NO_MONTH)
        .when(F.col("price").isNull(), Issue.UNREADABLE_PRICE)
    )
    rows = monthly_df.filter(
        F.col("year_num").isNull() | F.col("year_num").isin(*years)
    ).select(
        "page_id",
        "row_no",
        "fertilizer",
        "year_num",
        "month_name",
        "price",
        F.rint("price").try_cast("bigint").alias("price_whole"),
        F.zeroifnull("variation").alias("variation"),
        issue.alias("issue"),
        issue_location(F.col("row_no")),
    )
    return finalize_extraction("fertilizer prices", rows)


def history(pages: DataFrame) -> DataFrame:
    """Return monthly prices from each page's first table, truncated to whole pesos.

    Only rows that match the strict month format are included.
    """
    first_table_rows = markup.rows(F.get(markup.tables("html"), 0))
    monthly_df = _parse(
        _extract_row_cells(pages, first_table_rows, "td"),
        F.col("month_text"),
        _STRICT_MONTH_PATTERN,
    )
    return monthly_df.dropna(subset=["year_num", "price", "variation_text"]).select(
        "page_id",
        "row_no",
        "fertilizer",
        "year_num",
        "month_name",
        F.col("price").try_cast("bigint").alias("price"),
        "variation",
    )
