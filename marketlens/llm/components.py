"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the lowest-hash node among itself and its neighbours.
This shrinks a component of any shape by a constant factor on average, so the number of
iterations is logarithmic, and each one processes only the remaining edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import Staged, stage


def connected_components(edges: DataFrame) -> Staged:
    """Map each ``node`` in ``edges`` (a, b) to the ``root`` node that represents its component."""
    remaining, mappings = _normalize_edges(edges), []
    while remaining.rows or not mappings:
        mappings.append(_contract_graph(remaining.frame, seed=len(mappings)))
        remaining = _normalize_edges(
            _replace_with_roots(
                _replace_with_roots(remaining.frame, "a", mappings[-1]),
                "b",
                mappings[-1],
            )
        )
    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = stage(_replace_with_roots(mapping.frame, "root", roots))
    return roots


def _normalize_edges(edges: DataFrame) -> Staged:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return stage(edges.filter("a != b").select(*endpoints).distinct())


def _contract_graph(edges: DataFrame, seed: int) -> Staged:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("root"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return stage(candidates.groupBy("node").agg(F.min_by("root", "draw").alias("root")))


def _replace_with_roots(df: DataFrame, column: str, roots: Staged) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df, roots.derive(roots.frame.toDF(column, "renamed")), [column]
    )
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
