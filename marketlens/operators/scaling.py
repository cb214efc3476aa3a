"""Min-max scaling and z-score standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import Staged


def min_max_score(value: Column, low: Column, high: Column) -> Column:
    """Scale to 0..100. If ``low`` equals ``high``, return 50, even for a null value."""
    return F.when(low == high, 50.0).otherwise(
        F.try_divide(100 * (value - low), high - low)
    )


def compute_scaling_stats(
    df: DataFrame, group_cols: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and each variable's mean and population standard deviation per group."""
    return df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"),
        *(F.expr(f"avg({x}) AS _mean_{x}") for x in variables),
        *(
            F.expr(f"if(min({x}) < max({x}), stddev_pop({x}), 0) AS _std_{x}")
            for x in variables
        ),
    )


def standardize(
    df: DataFrame,
    group_cols: Sequence[str],
    variables: Sequence[str],
    scaling_stats: DataFrame | Staged,
) -> DataFrame:
    """Add the z-score ``z_<variable>``, keeping only the groups present in ``scaling_stats``.

    A variable that is constant within a group gets a z-score of 0.
    """
    z_scores = (
        f"if(_std_{x} > 0, ({x} - _mean_{x}) / _std_{x}, 0) AS z_{x}" for x in variables
    )
    scaled_df = lookup_join(df, scaling_stats, group_cols, "inner").selectExpr(
        "*", *z_scores
    )
    return scaled_df.drop(
        *(f"_{stat}_{x}" for stat in ("mean", "std") for x in variables)
    )
