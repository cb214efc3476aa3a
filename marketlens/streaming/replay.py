"""Replay a stored table as a stream or in batches to backfill a live table."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.staging import work_folder

DEFAULT_BATCHES = 3
_SAMPLES_PER_BATCH = 200


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``source_dir`` as a stream with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


def replay(
    spark: SparkSession, path: str, schema: str, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream the Parquet table at ``path`` in at least ``n_batches`` batches, given enough rows.

    The file source reads whole files, so a table with too few is first rewritten as smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(n_batches, 2):
        path = work_folder(spark, "replay")
        n_rows = df.count()
        rows_per_file = min(
            math.ceil(n_rows / n_batches), (n_rows - 1) // max(n_batches - 1, 1)
        )
        df.write.option("maxRecordsPerFile", max(rows_per_file, 1)).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, max(len(df.inputFiles()) // n_batches, 1)
    )


def split_by_id_range(
    df: DataFrame, id_column: str, n_batches: int = DEFAULT_BATCHES
) -> Iterator[tuple[DataFrame, str]]:
    """Split ``df`` into labelled batches by ascending ID range, using filters that push down.

    Yields ``n_batches`` batches of roughly equal size if there are enough distinct IDs. Boundaries
    come from a hash-based sample of the IDs, so a restart produces the same batches and labels.
    """
    hash_ordered_df = df.select(id_column).orderBy(F.xxhash64(id_column))
    sample_ids = sorted(
        {row[0] for row in hash_ordered_df.take(n_batches * _SAMPLES_PER_BATCH)}
    )
    boundaries = sorted(
        {
            sample_ids[idx]
            for i in range(n_batches)
            if (idx := len(sample_ids) * i // n_batches)
        }
    )
    for start, end in zip([-(2**63), *boundaries], [*boundaries, 2**63]):
        yield df.filter(
            F.col(id_column).between(start, end - 1)
        ), f"{id_column}-{start}-{end - 1}"
