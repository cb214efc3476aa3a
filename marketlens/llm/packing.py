"""Bin packing of token pieces into training sequences, certified optimal where possible.

Pieces are hashed into partitions of bounded size, each packed by best-fit decreasing.
A partition is certified optimal if it meets a lower bound derived from dual-feasible functions.
Partially filled sequences from the other partitions are reshuffled and their pieces repacked.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import sortable_id
from marketlens.operators.staging import stage
from marketlens.schemas import InputError

_ROUNDING_STEPS = 20
_PLACEMENT_SCHEMA = (
    "item long, id long, length long, sequence_id long, offset long, certified boolean"
)


def pack_best_fit(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Assign each item, in order, to the fullest bin it fits in, and return the bin ids."""
    open_bins: list[tuple[int, int]] = []
    bin_ids = np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths):
        best_idx = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_idx) if best_idx < len(open_bins) else (capacity, i)
        )
        bin_ids[i] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual-feasible function resizes items so that any set that fit in a bin still does. Those used
    here round sizes down to k-ths of a bin, after dropping all items under a threshold and giving
    a whole bin to each item that leaves less than that threshold free. Every threshold is tried.
    """
    counts = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(resized: np.ndarray, bin_size: int) -> int:
        cumulative_volume = np.cumsum(counts * resized)
        medium_volume = (
            cumulative_volume[capacity - thresholds] - cumulative_volume[thresholds - 1]
        )
        return int((n_large_items + -(-medium_volume // bin_size)).max())

    bounds = [compute_bound(sizes, capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        bounds.append(
            compute_bound(
                np.where(remainder == 0, k * sizes, capacity * quotient), k * capacity
            )
        )
    return max(bounds)


def _repack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping its current assignment if that uses fewer sequences."""
    pieces = pieces.sort_by(
        [("length", "descending"), ("id", "ascending"), ("item", "ascending")]
    )
    lengths, items, current_ids = (
        pieces[c].to_numpy() for c in ("length", "item", "sequence_id")
    )
    repacked_ids = items[pack_best_fit(lengths.tolist(), capacity)]
    sequence_ids = min(repacked_ids, current_ids, key=lambda ids: len(np.unique(ids)))

    loads, offsets = {}, []
    for sequence_id, length in zip(sequence_ids.tolist(), lengths.tolist()):
        offsets.append(loads.get(sequence_id, 0))
        loads[sequence_id] = offsets[-1] + length
    exceeds_bound = len(loads) > bin_count_lower_bound(lengths, capacity)
    certified = [
        not exceeds_bound or loads[sequence_id] == capacity
        for sequence_id in sequence_ids
    ]
    placements = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "certified": certified,
    }
    return pa.table(
        {"item": items, "id": pieces["id"], "length": lengths, **placements}
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 20_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign every row of ``pieces`` (``doc_id``, ``length``, ...) to a sequence.

    Adds or replaces ``sequence_id``, the contiguous ``offset`` in the sequence, and ``certified``:
    whether the sequence is full or belongs to a partition that met its lower bound. Exchange rounds
    never increase the sequence count, and stop once a round fails to reduce it. Rows with null or
    duplicate ids are packed normally. Raises ``InputError`` if a length is null or outside
    1 to ``capacity``.
    """
    staged = stage(
        pieces.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
        ),
        fitting=F.count_if(F.col("row.length").between(1, capacity)),
    )
    if staged.totals["fitting"] < staged.rows:
        raise InputError(f"every piece must be 1 to {capacity} tokens long")

    # A sequence takes the item id of its first piece. Each piece starts in its own sequence.
    sizes = staged.frame.selectExpr(
        "item", "row.doc_id", "bigint(row.length) AS length"
    )
    pending = sizes.select(
        "item", sortable_id(), "length", F.col("item").alias("sequence_id")
    )
    n_pieces = n_sequences = staged.rows
    certified_dfs = []
    for exchange in range(max_exchanges + 1):
        n_partitions = max(math.ceil(n_pieces / pieces_per_partition), 1)
        partition = F.pmod(
            F.xxhash64("sequence_id", F.lit(exchange)), F.lit(n_partitions)
        )
        partitioned = pending.withColumn("partition", partition).groupBy("partition")
        packed = stage(
            partitioned.applyInArrow(
                lambda part: _repack_partition(part, capacity), _PLACEMENT_SCHEMA
            ),
            sequences=F.expr("count_if(offset = 0)"),
            open_sequences=F.expr("count_if(offset = 0 AND NOT certified)"),
            open_pieces=F.expr("count_if(NOT certified)"),
        )
        certified_dfs.append(packed.frame.filter("certified"))
        pending = packed.frame.filter("NOT certified")
        n_saved = n_sequences - packed.totals["sequences"]
        n_pieces = packed.totals["open_pieces"]
        n_sequences = packed.totals["open_sequences"]
        if not n_pieces or not n_saved or n_partitions == 1:
            break

    placements = reduce(DataFrame.unionByName, certified_dfs, pending)
    row = F.col("row")
    for name in ("sequence_id", "offset", "certified"):
        row = row.withField(name, F.col(name))
    return (
        staged.frame.join(placements, "item").select(row.alias("row")).select("row.*")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
