"""Read input tables and write output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode cannot
distinguish a retry from a new run. Each write therefore goes to a new directory under ``data/``
and becomes visible only when a manifest under ``_commits/`` references it. Nothing is deleted.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import closing
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.operators.staging import run_concurrently
from marketlens.schemas import TABLE_SCHEMAS, InputError

# These options preserve accents, commas, quotes, line breaks and padding on a round trip.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Compaction merges this many parts of one tier into a single part of the next tier.
FOLDED_PARTS = 8


@dataclass
class _Manifest:
    """A table snapshot: its active parts, oldest first, and the batch IDs of this commit only."""

    number: int = 0
    file_format: str | None = None
    fields: list[dict] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    parts: dict[str, str] = field(default_factory=dict)
    tiers: dict[str, int] = field(default_factory=dict)


def _latest_parts_in_tier(manifest: _Manifest, tier: int) -> list[str]:
    return list(
        takewhile(
            lambda name: manifest.tiers.get(name) == tier, reversed(manifest.parts)
        )
    )


def _format_options(file_format: str) -> dict[str, str]:
    return CSV_OPTIONS if file_format == "csv" else {}


class Table:
    """A table at ``path`` on any Hadoop file system, written in ``file_format``."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._format = file_format
        self._number = 0
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version() > 0

    def version(self) -> int:
        """Return the number of commits, using exponential search to avoid a directory listing."""
        step = 1
        while step:
            if self._files.exists(self._manifest_path(self._number + step)):
                self._number, step = self._number + step, 2 * step
            else:
                step //= 2
        return self._number

    def has_batch(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has been committed."""
        marker = self._marker_path(batch_id)
        version = self._text_at(marker) if self._files.exists(marker) else ""
        return version.isdigit() and batch_id in self._manifest(int(version)).batches

    def folders(self) -> dict[str, str]:
        """Return the active data directories by part name, oldest first, for use by other tools."""
        return {
            name: f"{self.path}/{folder}"
            for name, folder in self._latest().parts.items()
        }

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories for a retention job to delete between writes."""
        active_dirs = {folder.split("/")[1] for folder in self._latest().parts.values()}
        all_dirs = {status.getPath().getName() for status in self._list("data/*")}
        return [f"{self.path}/data/{name}" for name in sorted(all_dirs - active_dirs)]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to the named ``parts``."""
        manifest = self._latest()
        if not manifest.number:
            raise InputError(f"no table has been written at {self.path}")
        part_names = (
            manifest.parts.keys()
            if parts is None
            else manifest.parts.keys() & set(parts)
        )
        folders = [f"{self.path}/{manifest.parts[name]}" for name in part_names]
        schema = StructType.fromJson({"fields": manifest.fields})
        file_format = manifest.file_format
        return self.spark.read.load(
            folders, file_format, schema, **_format_options(file_format)
        )

    def replace(self, frame: DataFrame) -> Table:
        """Overwrite the table with ``frame``. Readers see the previous version until the commit."""
        manifest = _Manifest(self._begin().number)
        manifest.parts["all"] = self._write(frame)
        self._commit(manifest, frame.schema, [])
        return self

    def append(
        self,
        frame: DataFrame,
        batch_id: str,
        *extra_batch_ids: str,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Table:
        """Append ``frame``, unless ``batch_id`` has already been committed.

        Columns are matched by name, and are null in batches that lack them. If ``compact`` is set,
        every eighth write unions the batch with the recent parts and applies ``compact`` before
        writing. The part count and write amplification then grow logarithmically.
        """
        if self.has_batch(batch_id):
            return self
        manifest, tier, to_compact = self._begin(), 0, []
        while (
            compact
            and len(recent := _latest_parts_in_tier(manifest, tier)) >= FOLDED_PARTS - 1
        ):
            to_compact, tier = to_compact + recent, tier + 1
            for name in recent:
                del manifest.parts[name], manifest.tiers[name]
        if to_compact:
            frame = compact(
                frame.unionByName(self.read(to_compact), allowMissingColumns=True)
            )
        manifest.parts[batch_id], manifest.tiers[batch_id] = self._write(frame), tier
        self._commit(manifest, frame.schema, [batch_id, *extra_batch_ids])
        return self

    def _list(self, pattern: str):
        return self._files.globStatus(self._as_path(f"{self.path}/{pattern}"))

    def _manifest_path(self, version: int):
        return self._as_path(f"{self.path}/_commits/{version:012d}.json")

    def _marker_path(self, batch_id: str):
        """Return the path of the marker file that records the batch's last attempted commit."""
        return self._as_path(
            f"{self.path}/_batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"
        )

    def _text_at(self, path) -> str:
        with closing(self._files.open(path)) as stream:
            return stream.readAllBytes().decode()

    def _put_text(self, path, text: str) -> None:
        with closing(self._files.create(path)) as stream:
            stream.write(text.encode())

    def _manifest(self, version: int) -> _Manifest:
        if not 0 < version <= self.version():
            return _Manifest()
        return _Manifest(**json.loads(self._text_at(self._manifest_path(version))))

    def _latest(self) -> _Manifest:
        return self._manifest(self.version())

    def _begin(self) -> _Manifest:
        manifest = self._latest()
        if not manifest.number and self._list(f"{{*.{self._format},*=*}}"):
            raise InputError(
                f"a new table at {self.path} would hide the plain files there"
            )
        return manifest

    def _write(self, frame: DataFrame) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        frame.write.save(
            f"{self.path}/{folder}", self._format, **_format_options(self._format)
        )
        return folder

    def _commit(
        self, manifest: _Manifest, schema: StructType, batch_ids: list[str]
    ) -> None:
        retained_fields = [f for f in manifest.fields if f["name"] not in schema.names]
        manifest.fields = schema.jsonValue()["fields"] + retained_fields
        manifest.file_format, manifest.batches = self._format, batch_ids
        manifest.number += 1
        for batch_id in batch_ids:
            self._put_text(self._marker_path(batch_id), str(manifest.number))
        temp_path = self._as_path(f"{self.path}/_commits/{uuid.uuid4().hex}.draft")
        final_path = self._manifest_path(manifest.number)
        self._put_text(temp_path, json.dumps(asdict(manifest)))
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(f"another writer changed {self.path}; run the job again")


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the :class:`Table` at ``path``, falling back to plain files in ``file_format``."""
    table = Table(spark, path)
    if table.exists():
        return table.read()
    try:
        return spark.read.load(
            str(path), file_format, schema, **_format_options(file_format)
        )
    except AnalysisException as error:
        raise InputError(
            f"cannot read a table at {path}: {error.getCondition()}"
        ) from error


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_tables_concurrently(
    spark: SparkSession,
    tables: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Build ``tables`` concurrently, overwrite each ``folder/<name>``, and read them back."""

    def write_table(name: str) -> DataFrame:
        return (
            Table(spark, f"{folder}/{name}", file_format).replace(tables[name]()).read()
        )

    return run_concurrently(
        spark, {name: partial(write_table, name) for name in tables}
    )


def export_csv(frame: DataFrame, path: str) -> Table:
    """Write UTF-8 CSV files with a header, preserving sort order across the files."""
    return Table(frame.sparkSession, path, "csv").replace(frame)


def preview(frame: DataFrame, n_rows: int = 5) -> str:
    """Format the schema and first rows of a DataFrame for logging."""
    return frame.schema.treeString() + "\n".join(str(row) for row in frame.take(n_rows))
