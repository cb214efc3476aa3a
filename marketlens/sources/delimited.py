"""Extract columns by header name from delimited files stored as one row per line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import split_fields, unquote
from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import spread
from marketlens.sources.extraction import Issue


def parse_fields_by_header(
    lines: DataFrame,
    header_line: int,
    separator: str,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Parse each data line using ``column_mapping``, which maps header names to output columns.

    Column order may differ between files. Only the header positions are joined to the lines, so a
    file never has to be shuffled into one partition. A file that lacks a required column or ends
    before its header yields a single row with an ``issue``, as does each blank line.
    """
    header_names = F.transform(split_fields("line_text", separator), unquote)
    position_exprs = (
        F.array_position("names", name).cast("int") - 1 for name in column_mapping
    )
    header_positions = (
        lines.filter(F.col("line_no") == header_line)
        .select("file_id", header_names.alias("names"))
        .select("file_id", F.array(*position_exprs).alias("positions"))
    )
    line_no = F.col("line_no")
    has_valid_header = F.array_min("positions") >= 0
    body = lines.filter((line_no >= header_line) | (line_no == 1))
    body = body.select("file_id", "line_no", "line_text")
    line_filter = F.when(has_valid_header, line_no > header_line).when(
        ~has_valid_header, line_no == header_line
    )
    fields_df = (
        lookup_join(spread(body), header_positions, ["file_id"], key_source=body)
        .filter(line_filter.otherwise(True))
        .withColumn("fields", split_fields("line_text", separator))
    )
    issue = (
        F.when(has_valid_header.isNull(), Issue.NO_HEADER)
        .when(~has_valid_header, Issue.MISSING_COLUMN)
        .when(F.trim("line_text") == "", Issue.BLANK_LINE)
    )
    return fields_df.select(
        "file_id",
        "line_no",
        issue.alias("issue"),
        F.expr("concat('file ', file_id, ' line ', line_no) AS issue_at"),
        *(
            unquote(F.expr(f"get(fields, positions[{i}])")).alias(name)
            for i, name in enumerate(column_mapping.values())
        ),
    )
