"""Append records to the raw table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import RAW_TABLE_SCHEMA, align_to_schema
from marketlens.sources.tables import Table


def _next_id(table: Table) -> int:
    """Return the next record ID. IDs only increase, so the latest non-empty batch has the max."""
    for part in reversed(table.folders()):
        max_id = table.read([part]).agg(F.max("record_id")).first()[0]
        if max_id is not None:
            return max_id + 1
    return 1


def append_records(
    table: Table,
    dfs: Sequence[DataFrame],
    *batch_ids: str,
    compact: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Align staged ``dfs`` to the raw schema, assign record IDs, and append them idempotently.

    IDs are interleaved across partitions, which makes them unique without a shuffle or a count.
    The DataFrames must be staged so that ID assignment is deterministic across task retries.
    """
    records = reduce(
        DataFrame.union, (align_to_schema(df, RAW_TABLE_SCHEMA) for df in dfs)
    )
    n_partitions = records.rdd.getNumPartitions()
    row_offset = F.monotonically_increasing_id() % 2**33
    record_id = _next_id(table) + row_offset * n_partitions + F.spark_partition_id()
    table.append(
        records.withColumn("record_id", record_id), *batch_ids, compact=compact
    )
