"""Extract prices from hand-edited local market bulletins, whose HTML tables are often malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import parse_locale_number
from marketlens.operators.staging import with_columns_evaluated_once
from marketlens.sources.extraction import is_http_ok
from marketlens.sources.page_tables import table_rows


def prices(pages: DataFrame) -> DataFrame:
    """Parse the table rows of HTTP 200 pages into product, quality, price and an optional remark.

    Rows without a product or a parseable price are dropped.
    """
    rows = table_rows(
        pages.filter(is_http_ok()).select("page_id", "fetched_at", "html")
    )
    product, quality, price, remark = (
        F.nullif(F.get("cells", i), F.lit("")) for i in range(4)
    )
    parsed_df = with_columns_evaluated_once(
        rows, price=parse_locale_number(F.replace(price, F.lit("$")))
    )
    return parsed_df.filter(product.isNotNull() & F.col("price").isNotNull()).select(
        "page_id",
        "table_no",
        "row_no",
        "fetched_at",
        product.alias("product"),
        quality.alias("quality"),
        "price",
        remark.alias("remark"),
    )
