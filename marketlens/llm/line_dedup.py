"""Line-level deduplication across documents, to remove menus, notices and copied passages.

Only 128-bit line hashes are sorted. They are range-partitioned by hash and document, so a line
that occurs in most documents is spread over many tasks, and each task streams its partition in
order. The result is one small keep bitmap per document, which can be stored and applied later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import (
    ROW_KEY,
    iter_arrow_values,
    wrap_with_row_key,
    row_key,
    text_or_empty,
)
from marketlens.operators.staging import stage

Batches = Iterator[pa.RecordBatch]

_HASH_COLUMNS = ["high", "low"]
_LINES_SCHEMA = "high long, low long, id long, text_hash long, line int"


def _hash_lines(batches: Batches, min_chars: int) -> Batches:
    for batch in batches:
        digests = bytearray()
        row_indices = []
        line_numbers = []
        for row_idx, text in enumerate(iter_arrow_values(batch["text"])):
            for line_number, line in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if (
                    len(line) >= 4 * min_chars
                    or len(line.decode(errors="replace")) >= min_chars
                ):
                    digests += xxhash.xxh3_128_digest(line)
                    row_indices.append(row_idx)
                    line_numbers.append(line_number)
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        row_keys = batch.select(ROW_KEY).take(pa.array(row_indices, pa.int32()))
        columns = [high, low, *row_keys.columns, pa.array(line_numbers, pa.int32())]
        yield pa.record_batch(columns, [*_HASH_COLUMNS, *ROW_KEY, "line"])


def _find_partition_duplicates(batches: Batches, min_docs: int) -> Batches:
    """Yield the duplicate lines in a sorted partition, plus unresolved lines at its boundaries.

    The first and last hash may span adjacent partitions. Their lines in the first ``min_docs``
    documents are emitted as ``undecided``; later ones are duplicates regardless of other
    partitions.
    """

    def flag_undecided(rows: pa.RecordBatch, undecided: np.ndarray) -> pa.RecordBatch:
        return rows.append_column("undecided", pa.array(undecided))

    carryover = first_hash = None
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        high, low, ids = (rows[name].to_numpy() for name in [*_HASH_COLUMNS, "id"])
        first_hash = first_hash or (high[0], low[0])
        is_new_hash = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        is_new_doc = is_new_hash | np.append(True, ids[1:] != ids[:-1])
        hash_idx = np.cumsum(is_new_hash) - 1
        doc_idx = np.cumsum(is_new_doc)
        doc_rank = doc_idx - doc_idx[is_new_hash][hash_idx]
        is_duplicate = (doc_rank > 0) & (
            np.bincount(hash_idx[is_new_doc])[hash_idx] >= min_docs
        )

        is_pending = (hash_idx == hash_idx[-1]) & (doc_rank < min_docs)
        undecided = (
            (high == first_hash[0]) & (low == first_hash[1]) & (doc_rank < min_docs)
        )
        carryover = rows.filter(is_pending)
        yield flag_undecided(rows, undecided).filter(
            (is_duplicate | undecided) & ~is_pending
        )
    if carryover is not None:
        yield flag_undecided(carryover, np.ones(len(carryover), bool))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return the row key and run-length encoded keep bitmap of each document with lines to drop.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least ``min_chars`` code points that occurs in at least
    ``min_docs`` documents is kept only in the one with the largest ``doc_id``, which retains every
    occurrence. Rows that share an id count as one document, and null is the smallest id.

    ``toggles`` lists the 0-based line numbers at which the bitmap flips, starting from "keep".
    """
    texts = docs.select(*row_key(), text_or_empty().cast("binary").alias("text"))
    # Stage the hashes because range partitioning reads its input twice.
    hashes = stage(
        texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), _LINES_SCHEMA)
    ).frame
    sort_keys = [*_HASH_COLUMNS, F.desc("id")]
    sorted_hashes = hashes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "line"
    )
    flagged = sorted_hashes.mapInArrow(
        partial(_find_partition_duplicates, min_docs=min_docs),
        f"{_LINES_SCHEMA}, undecided boolean",
    )
    candidates = stage(flagged).frame

    # These windows are bounded: each partition leaves only a few documents of two hashes undecided.
    by_hash = Window.partitionBy(*_HASH_COLUMNS)
    doc_rank = F.dense_rank().over(by_hash.orderBy(F.desc("id")))
    boundary_rows = candidates.filter("undecided").withColumn("doc_rank", doc_rank)
    boundary_rows = boundary_rows.withColumn("n_docs", F.max("doc_rank").over(by_hash))
    boundary_dups = boundary_rows.filter(
        (F.col("doc_rank") > 1) & (F.col("n_docs") >= min_docs)
    )
    duplicates = candidates.filter("NOT undecided").unionByName(
        boundary_dups.select(candidates.columns)
    )

    dropped = duplicates.groupBy(*ROW_KEY).agg(F.collect_set("line").alias("lines"))
    next_lines = F.transform("lines", lambda line: line + 1)
    toggles = F.concat(
        F.array_except("lines", next_lines), F.array_except(next_lines, "lines")
    )
    return dropped.select(*ROW_KEY, F.sort_array(toggles).alias("toggles"))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Filter the lines of ``text`` using the keep bitmaps, preserving every row of ``docs``.

    Null text stays null, and a text with all its lines dropped becomes empty. If ``count_col`` is
    set, the number of dropped lines is written to that column.
    """
    joined = wrap_with_row_key(docs).join(bitmaps, ROW_KEY, "left")
    lines, toggles = F.col("lines"), F.col("toggles")

    def slice_kept_run(run):
        start = F.coalesce(F.get(toggles, 2 * run - 1), F.lit(0))
        end = F.coalesce(F.get(toggles, 2 * run), F.size(lines))
        return F.slice(lines, start + 1, end - start)

    runs = F.sequence(F.lit(0), F.shiftright(F.array_size(toggles), 1))
    with_lines = joined.withColumn(
        "lines", F.when(toggles.isNotNull(), F.split("row.text", "\n"))
    )
    filtered = with_lines.withColumn(
        "kept", F.flatten(F.transform(runs, slice_kept_run))
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.array_join("kept", "\n"), "row.text")
    )
    if count_col:
        n_dropped = F.zeroifnull(F.array_size(lines) - F.array_size("kept"))
        row = row.withField(count_col, n_dropped.cast("long"))
    return filtered.select(row.alias("row")).select("row.*")
