"""Shared helpers for reading a corpus, handling text, assigning folds and building row keys."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import table_path

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["id", "text_hash"]
_NULL_ID = -(2**63)
_CHUNK = re.compile(rb"(?s).{1,65536}\S*")


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the ``doc_id`` string's CRC-32 modulo ``n_folds`` is ``fold``; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(False))


def sortable_id() -> Column:
    """Return ``doc_id`` with null mapped to the smallest possible id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("id")


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which distinguish texts that share an id."""
    return [sortable_id(), F.xxhash64(text_or_empty()).alias("text_hash")]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the input in a ``row`` struct to avoid column name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def iter_arrow_values(values: pa.Array) -> Iterator[Any]:
    """Iterate lazily over an Arrow array to avoid copying a whole batch of texts at once."""
    return (value.as_py() for value in values)


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield words in chunks of about 64 KiB, since Python objects use ten times the memory."""
    return (chunk[0].split() for chunk in _CHUNK.finditer(text))
