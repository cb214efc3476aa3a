"""Run the six extractors and append their records to the raw table."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.staging import run_concurrently
from marketlens.schemas import InputError
from marketlens.sources import (
    climate,
    diesel,
    exchange_rates,
    fertilizer,
    price_reports,
    stations,
)
from marketlens.sources.extraction import Extraction
from marketlens.sources.raw_table import append_records
from marketlens.sources.tables import Table, load, preview

log = logging.getLogger(__name__)

# Each extractor with the source tables that it reads.
EXTRACTORS: dict[str, tuple[Callable[..., Extraction], list[str]]] = {
    "report": (price_reports.extract, ["report_lines"]),
    "fx": (exchange_rates.extract, ["fx_lines"]),
    "diesel": (diesel.extract, ["diesel_pages"]),
    "fertilizer": (fertilizer.extract, ["fertilizer_pages"]),
    "station": (stations.extract, ["station_pages", "stations"]),
    "climate": (climate.extract, ["climate_pages"]),
}

# Spark errors for input that is missing, unreadable or contains invalid values (SQLSTATE 22).
_SOURCE_ERROR_PATTERN = re.compile(
    r"PATH_NOT_FOUND|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|SQLSTATE: 22"
)


@dataclass(frozen=True)
class IngestReport:
    """Per-source record counts, issue counts and errors, plus a preview of the appended rows."""

    records: dict[str, int] = field(default_factory=dict)
    issues: dict[str, int] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)
    preview: str = ""

    @property
    def total(self) -> int:
        """Number of records appended from all sources."""
        return sum(self.records.values())


def extract_all(
    spark: SparkSession,
    source_dir: str,
    source_names: Iterable[str] = tuple(EXTRACTORS),
) -> tuple[dict[str, Extraction], dict[str, str]]:
    """Run the extractors concurrently and return their results and any source errors.

    Failures not caused by a source, such as a failed write or a cancelled job, are re-raised.
    Raises ``InputError`` if all six sources fail.
    """
    errors = {}

    def try_extract(name: str) -> Extraction | None:
        extract, tables = EXTRACTORS[name]
        try:
            return extract(*(load(spark, source_dir, table) for table in tables))
        except (PySparkException, Py4JJavaError) as error:
            if not _SOURCE_ERROR_PATTERN.search(str(error)):
                raise
            errors[name] = " ".join(str(error).splitlines()[:2])
            log.error("source %s failed and is left out: %s", name, errors[name])
            return None

    results = run_concurrently(
        spark, {name: partial(try_extract, name) for name in source_names}
    )
    if len(errors) == len(EXTRACTORS):
        raise InputError(f"no source could be read: {errors}")
    return {name: result for name, result in results.items() if result}, errors


def union_issues(extractions: Mapping[str, Extraction]) -> DataFrame:
    """Union the issues of one or more extractions, tagging each row with its ``extractor``."""
    issue_dfs = (
        result.issues.select(F.lit(name).alias("extractor"), "*")
        for name, result in extractions.items()
    )
    return reduce(DataFrame.union, issue_dfs)


def _with_ingest_metadata(source_name: str, records_df: DataFrame) -> DataFrame:
    metadata_cols = {
        "extractor": F.lit(source_name),
        "captured_text": F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss"),
    }
    return records_df.withColumns(metadata_cols).withColumnRenamed(
        "obs_date", "date_text"
    )


def _find_pending_sources(
    table: Table, run_id: str, source_names: Iterable[str]
) -> dict[str, str]:
    """Map each source that this run has not yet appended to ``table`` to its batch ID."""
    batch_ids = {name: f"{run_id}/{name}" for name in source_names}
    return {
        name: batch_id
        for name, batch_id in batch_ids.items()
        if not table.has_batch(batch_id)
    }


def ingest(
    spark: SparkSession,
    source_dir: str,
    raw_path: str,
    run_id: str,
    issues_path: str | None = None,
) -> IngestReport:
    """Extract the source tables in ``source_dir`` and append the records to the raw table.

    A source that cannot be read is reported and does not stop the others. If no source yields a
    record, the raw table is left unchanged. Rerunning with the same ``run_id`` appends only the
    sources that are still missing from that run. Skipped input is recorded at ``issues_path``.
    """
    raw_table = Table(spark, raw_path)
    pending_batches = _find_pending_sources(raw_table, run_id, EXTRACTORS)
    extractions, errors = extract_all(spark, source_dir, pending_batches)
    report = IngestReport(
        records={
            name: extractions[name].n_records if name in extractions else 0
            for name in EXTRACTORS
        },
        issues={name: result.n_issues for name, result in extractions.items()},
        errors=errors,
    )
    log.info("extracted %d records: %s", report.total, report.records)
    if issues_path and (
        issue_batches := _find_pending_sources(
            Table(spark, issues_path), run_id, extractions
        )
    ):
        issues_df = union_issues(
            {name: extractions[name] for name in issue_batches}
        ).hint("rebalance")
        run_issues_df = issues_df.withColumn("run_id", F.lit(run_id))
        Table(spark, issues_path).append(run_issues_df, *issue_batches.values())
    if not report.total:
        log.warning("no source has new records; the raw table is unchanged")
        return report

    batch_ids = [pending_batches[name] for name in extractions]
    append_records(
        raw_table,
        [
            _with_ingest_metadata(name, result.records)
            for name, result in extractions.items()
        ],
        *batch_ids,
    )
    report = replace(
        report, preview=preview(raw_table.read(batch_ids).orderBy("record_id"))
    )
    log.info("appended to the raw table:\n%s", report.preview)
    return report
