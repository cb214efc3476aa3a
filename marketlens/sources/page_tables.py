"""Parse all HTML tables on fetched pages into rows of cell text, as a base for new extractors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import markup
from marketlens.operators.staging import with_columns_evaluated_once, spread

# Maps each markup error to the regex that detects it in a table's tag structure.
_DAMAGE_PATTERNS = {
    "unclosed cell": r"<(t[dh])>(?!</\1>)",
    "unclosed row": r"<tr>(?:</?t[dh]>)*+(?!</tr>)",
    "unclosed section": r"<(thead|tbody|tfoot)>(?:</?t[dhr]>)*+(?!</\1>)",
    "cell outside a row": r"(?:\A|</tr>|</?t(?:head|body|foot)>)(?:</t[dh]>)*+<t[dh]>",
    "stray end tag": r"(?<!<td>)</td>|(?<!<th>)</th>|(?<!<tr>|t[dh]>)</tr>",
}


def _extract_tables(pages: DataFrame) -> DataFrame:
    """Return one row per table, replacing ``html`` with ``table_no`` and the ``table`` markup."""
    exploded_tables = F.posexplode(markup.tables("html")).alias("table_no", "table")
    tables = (
        spread(pages)
        .select("*", exploded_tables)
        .withColumn("table_no", F.col("table_no") + 1)
    )
    return tables.drop("html")


def _rows(tables: DataFrame, *extra_cols: Column) -> DataFrame:
    row = F.col("row")
    key_cols = [name for name in tables.columns if name != "table"]
    return (
        tables.select(
            *key_cols, F.posexplode(markup.rows(F.col("table"))).alias("index", "row")
        )
        .select(
            *key_cols,
            (F.col("index") + 1).alias("row_no"),
            (~markup.has_tag(row, "td")).alias("is_header"),
            markup.extract_cell_texts(row).alias("cells"),
            *extra_cols,
        )
        .filter(F.size("cells") > 0)
    )


def table_rows(pages: DataFrame) -> DataFrame:
    """Return every table row that has cells. Columns other than ``html`` are passed through."""
    return _rows(_extract_tables(pages))


def damaged_table_rows(pages: DataFrame) -> DataFrame:
    """Like :func:`table_rows`, but only for tables with unbalanced or improperly nested tags.

    ``damage`` lists the table's markup errors and ``n_unclosed_cells`` counts the row's
    cells whose end tag was inferred, so consumers can assess each row's reliability.
    """
    checks = (
        F.when(F.col("tags").rlike(pattern), kind)
        for kind, pattern in _DAMAGE_PATTERNS.items()
    )
    tags_df = _extract_tables(pages).withColumn(
        "tags", markup.extract_tag_structure(F.col("table"))
    )
    tables = with_columns_evaluated_once(
        tags_df, damage=F.array_compact(F.array(*checks))
    ).drop("tags")
    n_unclosed = F.regexp_count(
        markup.extract_tag_structure(F.col("row")),
        F.lit(_DAMAGE_PATTERNS["unclosed cell"]),
    )
    return _rows(
        tables.filter(F.size("damage") > 0), n_unclosed.alias("n_unclosed_cells")
    )
