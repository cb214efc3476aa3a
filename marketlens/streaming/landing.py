"""Ingest JSON messages from an at-least-once source into the raw table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.staging import stage
from marketlens.sources.messages import parse_messages
from marketlens.sources.raw_table import append_records
from marketlens.sources.tables import Table
from marketlens.streaming.base import LiveTable

_ID_SLICES = 64


def _build_id_range_filter(batch_df: DataFrame) -> str:
    """Build a SQL predicate of ID ranges covering a batch. Predicate pushdown skips most files.

    A late redelivery gets its own range instead of widening one to span all intervening IDs.
    """
    min_id, max_id = batch_df.agg(F.min("message_id"), F.max("message_id")).first()
    if min_id is None:
        return "false"
    buckets = batch_df.groupBy(
        F.expr(f"message_id DIV {(max_id - min_id) // _ID_SLICES + 1}")
    )
    ranges = buckets.agg(F.min("message_id"), F.max("message_id")).collect()
    return " OR ".join(
        f"message_id BETWEEN {first} AND {last}" for _, first, last in ranges
    )


def _sort_by_id(rows: DataFrame) -> DataFrame:
    return rows.orderBy("message_id")


class LandedRecords(LiveTable):
    """Write valid messages to the raw table and quarantine the rest with a rejection reason.

    Messages are deduplicated against both tables, so a redelivery is detected
    regardless of its arrival time or batch ID.
    """

    def __init__(
        self, spark: SparkSession, raw_path: str, quarantine_path: str | None = None
    ):
        super().__init__(spark, raw_path)
        self.quarantine = Table(spark, quarantine_path or f"{raw_path}/quarantine")

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        new_df = batch_df.dropDuplicates(["message_id"])
        tables = [table for table in (self.table, self.quarantine) if table.exists()]
        id_filter = _build_id_range_filter(batch_df) if tables else None
        for table in tables:
            existing_ids = table.read().select("message_id").filter(id_filter)
            new_df = new_df.join(existing_ids, "message_id", "left_anti")
        return new_df

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        parsed_df = parse_messages(self._unseen(batch_df))
        messages = stage(
            parsed_df.withColumn("payload", F.expr("nvl2(reason, payload, null)"))
        ).frame
        rejected_df = messages.filter("reason IS NOT NULL")
        self.quarantine.append(
            rejected_df.select(*batch_df.columns, "reason"),
            batch_id,
            compact=_sort_by_id,
        )
        append_records(
            self.table,
            [messages.filter("reason IS NULL")],
            batch_id,
            compact=_sort_by_id,
        )

    def read(self) -> DataFrame:
        """Return the raw records ingested from messages."""
        return self.table.read().filter("message_id IS NOT NULL")

    def ledger(self) -> DataFrame:
        """Aggregate message counts and prices by arrival date and extractor (null if rejected)."""
        messages = self.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return messages.groupBy(
            F.to_date("landed_at").alias("landed_date"), "extractor"
        ).agg(
            F.count("*").alias("n_messages"),
            F.count("price").alias("n_priced"),
            F.zeroifnull(F.sum("price")).alias("price_sum"),
        )
