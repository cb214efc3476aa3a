"""Read downloaded files into the line and page tables used by the extractors."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ordering import with_row_number
from marketlens.operators.staging import stage
from marketlens.schemas import InputError

log = logging.getLogger(__name__)


def _read_parts(
    spark: SparkSession, paths: Sequence[str], whole_files: bool
) -> DataFrame:
    """Read text from ``paths`` with file metadata. Missing paths are logged and skipped."""
    dfs = []
    for path in dict.fromkeys(paths):
        try:
            text_df = spark.read.text(str(path), wholetext=whole_files)
        except AnalysisException as error:
            log.warning("skipping %s: %s", path, error.getCondition())
        else:
            dfs.append(
                text_df.select(
                    "*",
                    F.col("_metadata.file_path").alias("url"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.expr(
                        "cast(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at"
                    ),
                )
            )
    if not dfs:
        raise InputError(f"none of the paths exists: {', '.join(map(str, paths))}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read UTF-8 text files as numbered lines. Large files are split across tasks."""
    text_df = _read_parts(spark, paths, whole_files=False).select(
        F.xxhash64("url", "fetched_at").alias("file_id"),
        "block",
        F.monotonically_increasing_id().alias("position"),
        "fetched_at",
        F.col("value").alias("line_text"),
    )
    lines = with_row_number(
        stage(text_df), ["file_id"], ["block", "position"], "line_no"
    )
    return lines.select(
        "file_id", F.col("line_no").cast("int"), "fetched_at", "line_text"
    )


def read_pages(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read saved HTML files as pages with HTTP status 200.

    Partition directories such as ``kind=uv/district=Ovalle/page_year=2025`` become columns.
    """
    pages = _read_parts(spark, paths, whole_files=True).withColumnRenamed(
        "value", "html"
    )
    fetch_metadata = {
        "page_id": F.xxhash64("url", "fetched_at"),
        "http_status": F.lit(200),
    }
    return pages.drop("block").withColumns(fetch_metadata)
