"""Shared result type and helpers for extracted records and their data quality issues."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.staging import stage

log = logging.getLogger(__name__)

# Default year filter for the exchange-rate and fertilizer extractors.
STUDY_YEARS = (2024, 2025)


class Issue(Enum):
    """Reason a file, page or line was skipped or flagged for review."""

    REQUEST_FAILED = "request failed"
    NO_TABLE = "no table"
    NO_HEADER = "no header line"
    MISSING_COLUMN = "header lacks a required column"
    READ_BY_POSITION = "months read by position"
    BLANK_LINE = "blank line"
    SHORT_ROW = "too few cells"
    NO_MONTH = "row names no month"
    MALFORMED_DATE = "malformed date"
    UNREADABLE_PRICE = "unreadable price"


@dataclass(frozen=True)
class Extraction:
    """An extractor's records and issues, with their row counts.

    ``issues`` has one row (``issue``, ``issue_at``) per skipped or flagged file, page or line.
    """

    records: DataFrame
    issues: DataFrame
    n_records: int
    n_issues: int


def finalize_extraction(name: str, rows: DataFrame) -> Extraction:
    """Materialize an extractor's output once, log its issues and split them from the valid records.

    ``rows`` contains both; issue rows have a non-null ``issue`` column. An unreadable source
    fails fast here, before any downstream step uses it.
    """

    def summarize_issue(issue: Issue) -> Column:
        location_sql = f"if(issue = '{issue.value}', issue_at, null)"
        return F.expr(
            f"struct(count({location_sql}) AS n, min({location_sql}) AS example)"
        )

    annotated_df = rows.withColumn(
        "issue_at", F.expr("if(issue IS NULL, null, issue_at)")
    )
    staged = stage(
        annotated_df, **{issue.name: summarize_issue(issue) for issue in Issue}
    )
    for issue_name, (count, example) in staged.totals.items():
        if count:
            log.warning(
                "%s: %s at %s (%d in all)",
                name,
                Issue[issue_name].value,
                example,
                count,
            )
    n_issues = sum(count for count, _ in staged.totals.values())
    return Extraction(
        records=staged.frame.filter("issue IS NULL").drop("issue", "issue_at"),
        issues=staged.frame.filter("issue IS NOT NULL").select("issue", "issue_at"),
        n_records=staged.rows - n_issues,
        n_issues=n_issues,
    )


def is_http_ok() -> Column:
    """Return a null-safe predicate for pages with HTTP status 200."""
    return F.col("http_status").eqNullSafe(200)


def issue_location(row_no: Column) -> Column:
    """Build the ``issue_at`` column for a table row, or for the whole page if ``row_no`` is null."""
    location = F.concat_ws(
        " row ", F.concat(F.lit("page "), "page_id"), row_no.cast("string")
    )
    return location.alias("issue_at")
