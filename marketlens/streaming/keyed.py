"""Upserts whose cost scales with the number of affected keys rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import Staged, stage
from marketlens.sources.tables import Table

_CLUSTERS = 1024


def _struct(expressions: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(expressions)})")


class KeyedTable:
    """A merge-on-read table: writes append new versions, and reads return the latest per key.

    ``key`` lists SQL expressions, and a key may have several rows. Files are clustered by the SQL
    expression ``cluster``, which must depend only on the key, so key lookups skip most files.
    """

    def __init__(self, table: Table, key: Sequence[str], cluster: str):
        self._table, self._key = table, _struct(key)
        self._cluster = F.expr(f"pmod(hash({cluster}), {_CLUSTERS})")

    def stage(self, changes: DataFrame) -> Staged:
        """Stage rows for :meth:`matching` and collect their cluster IDs."""
        return stage(changes, clusters=F.collect_set(self._cluster))

    def read(self) -> DataFrame:
        """Return the latest version of each key."""
        return self._current(self._table.read())

    def matching(self, changes: Staged, join_keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``changes`` on the SQL expressions ``join_keys``."""
        cluster_ids = ", ".join(map(str, changes.totals["clusters"])) or "null"
        pruned_df = self._table.read().filter(f"_cluster IN ({cluster_ids})")
        changed_keys = changes.derive(
            changes.frame.select(_struct(join_keys).alias("_on")).distinct()
        )
        matched_df = lookup_join(
            pruned_df.withColumn("_on", _struct(join_keys)),
            changed_keys,
            ["_on"],
            "inner",
        )
        return self._current(matched_df.drop("_on"))

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Upsert ``df``, replacing all existing rows for its keys. Idempotent per ``batch_id``."""
        metadata_cols = {
            "_cluster": self._cluster,
            "_version": F.lit(self._table.version()).cast("long"),
        }
        self._table.append(
            self._laid_out(df.withColumns(metadata_cols)),
            batch_id,
            compact=self._compact,
        )

    def merge(
        self,
        changes: DataFrame,
        join_keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        batch_id: str,
        only_changed: bool = False,
    ) -> None:
        """Apply ``combine`` to ``changes`` and stored rows matching on ``join_keys``, then upsert.

        With ``only_changed``, rows identical to their stored version are not rewritten.
        """
        if self._table.has_batch(batch_id):
            return
        if self._table.exists():
            staged = self.stage(changes)
            existing_df = self.matching(staged, join_keys)
            merged_df = combine(
                staged.frame.unionByName(existing_df, allowMissingColumns=True)
            )
            self.upsert(
                merged_df.subtract(existing_df) if only_changed else merged_df, batch_id
            )
        else:
            self.upsert(combine(changes), batch_id)

    def _current(self, df: DataFrame) -> DataFrame:
        has_multiple_parts = len(self._table.folders()) > 1
        return (self._newest(df) if has_multiple_parts else df).drop(
            "_cluster", "_version"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(self._key).orderBy(F.desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _compact(self, df: DataFrame) -> DataFrame:
        return self._laid_out(self._newest(df))

    @staticmethod
    def _laid_out(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "_cluster").sortWithinPartitions("_cluster")
