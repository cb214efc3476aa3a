"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku et al., 2007).

Fingerprints within Hamming distance k differ in at most k of their blocks. They are self-joined on
every choice of all but k blocks, and distance is checked only for the resulting candidate pairs.
Fingerprints are deduplicated before the search, so any number of exact copies counts as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.corpus import (
    ROW_KEY,
    iter_arrow_values,
    wrap_with_row_key,
    row_key,
    text_or_empty,
    iter_word_chunks,
)
from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import stage

_BITS = 64
_SEED = 42
# Number of blocks in each join key. At distance 2 this gives 10 joins on about 38 bits each.
_MATCHING_BLOCKS = 3


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield each shingle once, in chunks, carrying trailing words across chunk boundaries."""
    words, n_words = [], 0
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        n_words += len(chunk)
        yield map(
            b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)))
        )
    if 0 < n_words < shingle_words:
        yield [b" ".join(words)]


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(bit_counts > n_shingles // 2).view(np.int64)[0]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    A-Z are lowercased and repeated shingles count each time. A text shorter than ``shingle_words``
    words forms one shingle, and a text without words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text or b"", shingle_words) for text in iter_arrow_values(texts)],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _build_bit_masks(bit_sets) -> Column:
    """Build an array column with one 64-bit mask per set of bit positions."""
    unsigned_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    )
    return F.from_json(
        F.lit(str(unsigned_masks.view(np.int64).tolist())), "array<long>"
    )


def _build_block_masks(max_distance: int) -> Column:
    n_blocks = max_distance + _MATCHING_BLOCKS
    return _build_bit_masks(
        [bit for bit in range(_BITS) if bit * n_blocks // _BITS in blocks]
        for blocks in combinations(range(n_blocks), _MATCHING_BLOCKS)
    )


def _find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges giving the same components as all close pairs, at a fixed cost per fingerprint.

    Two close fingerprints reach the same midpoint when each flips half of the differing bits.
    All fingerprints sharing a midpoint are close to the one nearest it, and are linked to that one.
    """
    radius = (max_distance + 1) // 2
    flip_masks = _build_bit_masks(
        bits for n in range(radius + 1) for bits in combinations(range(_BITS), n)
    )
    probes = fingerprints.select(
        F.col("fingerprint").alias("a"), F.explode(flip_masks).alias("flip")
    )
    midpoint_window = Window.partitionBy(F.expr("a ^ flip")).orderBy(
        F.bit_count("flip"), "a"
    )
    return probes.select("a", F.first("a").over(midpoint_window).alias("b"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 16
) -> DataFrame:
    """Find edges (a, b) connecting all distinct ``fingerprint`` values within ``max_distance`` bits.

    Only buckets of up to ``bucket_limit`` fingerprints are self-joined. Fingerprints in larger
    buckets are linked through midpoints instead, so the limit never changes a connected component.
    """
    bucket_keys = ["blocks", "bits"]
    masked = fingerprints.select(
        "fingerprint",
        F.posexplode(_build_block_masks(max_distance)).alias("blocks", "mask"),
    ).selectExpr("fingerprint", "blocks", "fingerprint & mask AS bits")
    bucket_sizes = (
        masked.groupBy(*bucket_keys).agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = stage(lookup_join(masked, bucket_sizes, bucket_keys, "inner")).frame

    small_buckets = collisions.filter(F.col("size") <= bucket_limit)
    left, right = (
        small_buckets.select(*bucket_keys, F.col("fingerprint").alias(side))
        for side in "ab"
    )
    pairs = left.join(right, bucket_keys).filter("a < b").select("a", "b")
    skewed_fingerprints = (
        collisions.filter(F.col("size") > bucket_limit).select("fingerprint").distinct()
    )
    candidates = pairs.unionByName(
        _find_edges_by_midpoints(skewed_fingerprints, max_distance)
    )
    return candidates.filter(F.expr("bit_count(a ^ b)").between(1, max_distance))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the ``root`` fingerprint of its component."""
    signature = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    rows = stage(docs.select(F.col("doc_id").cast("long"), *row_key(), signature)).frame
    roots = connected_components(
        find_near_duplicate_edges(rows.select("fingerprint").distinct(), max_distance)
    )
    with_roots = lookup_join(
        rows, roots.derive(roots.frame.toDF("fingerprint", "root")), ["fingerprint"]
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints at most
    ``max_distance`` bits apart. Null and blank texts share fingerprint zero. A row with a null
    id is grouped normally; its ``component_id`` is null only if every id in its group is null.
    """
    rows = _assign_components(docs, shingle_words, max_distance)
    groups = rows.groupBy("root").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("n")
    )
    with_groups = lookup_join(rows, groups.filter("n > 1"), ["root"])
    return with_groups.selectExpr(
        "doc_id", "fingerprint", "coalesce(smallest, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls first. Ties are broken by a hash of the
    text and then of the whole row, so exact duplicate rows are also reduced to one.
    """
    rows = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = (
        rows.groupBy("root").agg(F.min(F.struct(*ROW_KEY)).alias("key")).select("key.*")
    )
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = (
        wrap_with_row_key(docs)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return deduplicated.join(canonical_keys, ROW_KEY).select("row.*")
