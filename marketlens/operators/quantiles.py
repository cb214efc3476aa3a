"""Exact quantiles without holding a large group in one task.

Rows are first reduced to distinct values with their counts. Quantiles are then derived from the
cumulative counts, which :mod:`marketlens.operators.ordering` computes in slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import with_running_totals
from marketlens.operators.staging import Staged, stage
from marketlens.session import get_rows_per_task


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values, with their row counts in ``weight``."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, value_col).agg(F.count("*").alias("weight"))


def exact_quantiles(
    counts: Staged,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with a quantile column per probability, plus any ``extra_aggs``.

    Quantile p is linearly interpolated at zero-based position p(n-1) of the sorted values.
    """
    if counts.rows <= get_rows_per_task(counts.frame.sparkSession):
        percentiles = F.percentile(
            value_col, list(probabilities.values()), F.col("weight")
        )
        quantile_aggs = (
            percentiles[i].alias(name) for i, name in enumerate(probabilities)
        )
        return counts.frame.groupBy(*group_cols).agg(*quantile_aggs, *extra_aggs)

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("weight_total") - 1)
        lower = F.max(
            F.when(F.col("weight_before") <= F.floor(position), F.col(value_col))
        )
        upper = F.max(
            F.when(F.col("weight_before") <= F.ceil(position), F.col(value_col))
        )
        fraction = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )

    cumulative_df = with_running_totals(counts, group_cols, [value_col], ["weight"])
    quantile_aggs = (
        interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    )
    return cumulative_df.groupBy(*group_cols).agg(*quantile_aggs, *extra_aggs)


def overall_medians(table: Staged, exprs: Mapping[str, Column]) -> dict[str, Column]:
    """Return each expression's exact median over the whole table as a literal, ignoring nulls."""
    if table.rows <= get_rows_per_task(table.frame.sparkSession):
        median_aggs = (F.median(expr).alias(name) for name, expr in exprs.items())
        medians = table.frame.agg(*median_aggs).first().asDict()
    else:
        wide_df = table.frame.select(
            *(expr.alias(name) for name, expr in exprs.items())
        )
        counts = stage(
            value_counts(wide_df.unpivot([], None, "name", "value"), ["name"], "value")
        )
        medians = dict(
            exact_quantiles(counts, ["name"], "value", {"median": 0.5}).collect()
        )
    return {name: F.lit(medians.get(name)).cast("double") for name in exprs}
