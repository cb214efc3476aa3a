"""Counts, means and co-moments: the sufficient statistics for a linear model.

A moments row has ``n``, the array ``means`` and the array ``products``. The latter lists the
summed products of deviations from the means for the variable pairs of :func:`pairs`. Moments
are built by map-side aggregation and merge exactly, so they scale to any group size. Centring
preserves precision under large offsets, and a constant variable has exactly zero variance.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ("n", "means", "products")


def pairs(n_variables: int) -> list[tuple[int, int]]:
    """Return the variable indices for each entry of ``products`` (upper triangle, row-major)."""
    return list(combinations_with_replacement(range(n_variables), 2))


def compute_moments(
    df: DataFrame,
    group_cols: Sequence[str],
    variables: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the moments of non-null ``variables`` per group, plus any ``extra_aggs``."""
    varies = [f"min({name}) < max({name})" for name in variables]
    means = (
        f"if({varies[i]}, avg({name}), min({name}))" for i, name in enumerate(variables)
    )
    products = (
        f"if({varies[i]} AND {varies[j]}, count(*) * covar_pop({variables[i]}, {variables[j]}), 0)"
        for i, j in pairs(len(variables))
    )
    return df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"),
        F.expr(f"array({', '.join(means)}) AS means"),
        F.expr(f"array({', '.join(products)}) AS products"),
        *extra_aggs,
    )


def merge_moments(
    moments_df: DataFrame,
    group_cols: Sequence[str],
    n_variables: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge partial moments from disjoint subsets of each group, such as days or batches."""
    reference_means = F.max_by("means", "n").over(Window.partitionBy(*group_cols))
    deltas = [f"(means[{i}] - _pivot[{i}])" for i in range(n_variables)]
    means = (
        f"max(_pivot[{i}]) + sum(n * {deltas[i]}) / sum(n)" for i in range(n_variables)
    )
    products = (
        f"sum(products[{k}] + n * {deltas[i]} * {deltas[j]})"
        f" - sum(n * {deltas[i]}) * sum(n * {deltas[j]}) / sum(n)"
        for k, (i, j) in enumerate(pairs(n_variables))
    )
    grouped = moments_df.withColumn("_pivot", reference_means).groupBy(*group_cols)
    return grouped.agg(
        F.expr("sum(n) AS n"),
        F.expr(f"array({', '.join(means)}) AS means"),
        F.expr(f"array({', '.join(products)}) AS products"),
        *extra_aggs,
    )
