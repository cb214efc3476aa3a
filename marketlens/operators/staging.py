"""Materialise intermediate tables in storage that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

Result = TypeVar("Result")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made the context's checkpoint folder.

    Only a local session that names none gets a temporary folder, removed again at exit.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketlens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if (
        current_dir is None
        or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir
    ):
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the tables of one job run."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Staged:
    """A checkpointed DataFrame with the metrics collected while it was written."""

    frame: DataFrame
    rows: int
    size: int
    totals: Mapping[str, Any]
    exact: bool = True

    def derive(self, frame: DataFrame) -> Staged:
        """Wrap a filter or projection of this table, keeping its metrics as upper bounds."""
        return replace(self, frame=frame, exact=False)


def _byte_size_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that estimates the size in bytes of ``expr`` in a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        item_size = _byte_size_sql(f"item{depth}", data_type.elementType, depth + 1)
        if item_size == "8":
            return f"24 + 8 * coalesce(array_size({expr}), 0)"
        return f"24 + coalesce(aggregate({expr}, 0L, (sum, item{depth}) -> sum + {item_size}), 0)"
    return "8"


def stage(frame: DataFrame, **totals: Column) -> Staged:
    """Checkpoint ``frame``, collecting its row count, byte size and any ``totals`` in one pass.

    Later steps use these metrics to choose a join or window strategy without running another job.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    field_sizes = (
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    observation = Observation()
    checkpointed_df = frame.observe(
        observation,
        F.expr("count(*) AS _rows"),
        F.expr(f"sum(16L + {' + '.join(field_sizes)}) AS _size"),
        *(total.alias(name) for name, total in totals.items()),
    ).checkpoint()
    metrics = observation.get
    return Staged(
        checkpointed_df, metrics.pop("_rows"), metrics.pop("_size") or 0, metrics
    )


def stage_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialise a large table as Parquet so downstream steps benefit from column pruning.

    A checkpoint stores whole, uncompressed rows, which every reader has to deserialise one by one.
    """
    spark = frame.sparkSession
    path = work_folder(spark, "columns")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before costly parsing; leave large ones as is."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() < 2 * parallelism
        else frame
    )


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are computed once per row, however often they are used.

    Catalyst inlines a projected expression into every filter that references it, which repeats
    costly work such as parsing. A generator acts as a barrier to that optimisation.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", F.inline_outer(F.array(struct_col)))


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
