"""Base classes for incrementally updated tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.tables import Table
from marketlens.streaming.keyed import KeyedTable


class LiveTable(ABC):
    """An output table at ``path`` that processes each batch exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply ``batch_df`` to the table. Replaying the same ``batch_id`` is a no-op."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def follow(
        self, stream_df: DataFrame, interval: str | None = None, name: str = "stream"
    ) -> StreamingQuery:
        """Stream ``stream_df`` into the table every ``interval`` or, if unset, until caught up.

        The checkpoint is stored in the table directory so that the two stay in sync.
        Restarting with the same ``name`` resumes from the checkpoint.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda df, epoch: self.apply(df, f"{name}-{epoch}")
            )
            .option("checkpointLocation", f"{self.table.path}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


class MergedTable(LiveTable):
    """A live table defined by a per-batch aggregation and a merge of the partial aggregates.

    ``KEY`` and ``CLUSTER`` configure its :class:`KeyedTable`. ``SCOPE`` groups interdependent
    keys: all keys in an affected group are recomputed, and only the changed rows are written.
    """

    KEY: Sequence[str]
    CLUSTER: str
    SCOPE: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.stored = KeyedTable(self.table, self.KEY, self.CLUSTER)

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch of source rows to the partial aggregates stored as state."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge a batch's partial aggregates with the matching stored rows."""

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        join_keys = self.SCOPE or self.KEY
        only_changed = bool(self.SCOPE)
        self.stored.merge(
            self.summarise(batch_df), join_keys, self.combine, batch_id, only_changed
        )

    def read(self) -> DataFrame:
        return self.stored.read()
