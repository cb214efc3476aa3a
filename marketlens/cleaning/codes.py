"""Ordinal encoding of categorical columns, for tools that require numeric input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import with_row_number
from marketlens.operators.staging import Staged, stage

CATEGORICAL_COLUMNS = ("district", "channel", "variety")
NULL_CATEGORY_CODE = -1


def build_category_codes(
    products: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count each column's records per category and assign zero-based codes in code point order."""
    values = products.unpivot([], list(columns), "column_name", "category").dropna()
    counts = stage(
        values.groupBy("column_name", "category").agg(F.count("*").alias("n_records"))
    )
    codes = with_row_number(counts, ["column_name"], ["category"], "code", start=0)
    return codes.select(
        "column_name", "category", F.col("code").cast("int"), "n_records"
    )


def with_category_codes(
    products: DataFrame, codes: Staged, key_source: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_index`` columns using the staged output of :func:`build_category_codes`."""
    for name in CATEGORICAL_COLUMNS:
        lookup = codes.frame.filter(F.col("column_name") == name)
        lookup = lookup.selectExpr(f"category AS {name}", f"code AS {name}_index")
        products = lookup_join(
            products, codes.derive(lookup), [name], key_source=key_source
        )
    return products.fillna(
        NULL_CATEGORY_CODE, [f"{name}_index" for name in CATEGORICAL_COLUMNS]
    )
