"""Incrementally load JSON Lines record files into the raw table and rebuild downstream tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import stage
from marketlens.plans.clean import clean
from marketlens.plans.dashboard import refresh_dashboard
from marketlens.sources.messages import parse_messages
from marketlens.sources.raw_table import append_records
from marketlens.sources.tables import Table

log = logging.getLogger(__name__)


def _filter_new_files(lines: DataFrame, table: Table) -> DataFrame:
    """Return the lines whose source file has not been loaded into ``table``."""
    if not table.exists() or "source_file" not in table.read().columns:
        return lines
    loaded_files = (
        table.read()
        .select("source_file")
        .dropna()
        .distinct()
        .withColumn("held", F.lit(True))
    )
    return (
        lookup_join(lines, loaded_files, ["source_file"])
        .filter("held IS NULL")
        .drop("held")
    )


def load_record_files(spark: SparkSession, records_dir: str, raw_path: str) -> None:
    """Append each line that parses as one JSON record to the raw table and quarantine the rest.

    The quarantine table is at ``<raw_path>/quarantine``. Both tables track each row's source file
    and commit a file's lines atomically, so reloading the directory is idempotent.
    """
    raw_table = Table(spark, raw_path)
    quarantine_table = Table(spark, f"{raw_path}/quarantine")
    text_df = spark.read.schema("payload string").text(
        str(records_dir), recursiveFileLookup=True
    )
    lines = text_df.select(F.col("_metadata.file_path").alias("source_file"), "payload")
    parsed_df = parse_messages(_filter_new_files(lines, raw_table))
    staged = stage(
        parsed_df.withColumn("payload", F.expr("nvl2(reason, payload, null)")),
        refused=F.count("reason"),
    )
    n_rejected = staged.totals["refused"]
    batch_id = f"files-{uuid.uuid4().hex}"

    # Write the quarantine table first, so any file present in the raw table is fully processed.
    rejected_df = staged.frame.filter("reason IS NOT NULL").select(
        *lines.columns, "reason"
    )
    rejected_df = _filter_new_files(rejected_df, quarantine_table)
    if not rejected_df.isEmpty():
        quarantine_table.append(rejected_df, batch_id)
    if staged.rows > n_rejected:
        append_records(raw_table, [staged.frame.filter("reason IS NULL")], batch_id)
    log.info("accepted %d lines and refused %d", staged.rows - n_rejected, n_rejected)


def top_up(
    spark: SparkSession,
    records_dir: str,
    raw_path: str,
    processed_path: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Load new record files, reprocess the full raw table and refresh the dashboard tables.

    Reprocessing backfills older prices with new weather and exchange rates. The job is safe to
    rerun after a failure.
    """
    load_record_files(spark, records_dir, raw_path)
    clean(spark, raw_path, processed_path)
    return refresh_dashboard(spark, processed_path, output_dir)
