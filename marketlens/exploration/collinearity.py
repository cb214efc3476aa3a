"""Rank correlations among weather features and price, and pruning of collinear features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.correlation import approximate_spearman, spearman
from marketlens.vocabulary import WEATHER

# Two features are considered collinear when their absolute rank correlation exceeds this value.
COLLINEARITY_THRESHOLD = 0.60


def compute_spearman_matrix(
    observations: DataFrame, features: Sequence[str] = WEATHER
) -> DataFrame:
    """Compute exact correlations for every ordered pair of the features and log price."""
    return spearman(observations, list(product([*features, "log_price"], repeat=2)))


def compute_approx_spearman_matrix(
    observations: DataFrame, features: Sequence[str] = WEATHER
) -> DataFrame:
    """Estimate correlations to within 0.01 for every unordered pair of the features and log price."""
    return approximate_spearman(
        observations, list(combinations([*features, "log_price"], 2))
    )


def compute_spearman_by_product(
    observations: DataFrame, features: Sequence[str] = WEATHER
) -> DataFrame:
    """Compute the correlation between log price and each feature, per product."""
    correlations = spearman(
        observations, [(name, "log_price") for name in features], by=["product"]
    )
    return correlations.selectExpr("product", "var_a AS feature", "n", "rho")


def prune_collinear(
    matrix: DataFrame,
    features: Sequence[str] = WEATHER,
    threshold: float = COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """For each collinear pair in ``matrix``, mark the feature less correlated with price as dropped.

    On a tie, the feature listed first is dropped. Pairs are evaluated independently, so a
    dropped feature can still cause another feature to be dropped.
    """
    rho = F.map_from_entries(
        F.collect_list(F.struct(F.concat_ws(" ", "var_a", "var_b"), "rho"))
    )
    price_corr = {name: F.col("rho")[f"{name} log_price"] for name in features}
    dropped_by = {name: [] for name in features}
    for first, second in combinations(features, 2):
        is_collinear = F.abs(F.col("rho")[f"{first} {second}"]) > threshold
        second_is_weaker = (
            F.abs(price_corr[second]) < F.abs(price_corr[first])
        ).eqNullSafe(True)
        dropped_by[second].append(F.when(is_collinear & second_is_weaker, first))
        dropped_by[first].append(F.when(is_collinear & ~second_is_weaker, second))
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(feature_no).alias("feature_no"),
            price_corr[name].alias("rho_price"),
            F.array_compact(F.array(*dropped_by[name]).cast("array<string>")).alias(
                "lost_to"
            ),
        )
        for feature_no, name in enumerate(features, start=1)
    )
    pruning_results = matrix.agg(rho.alias("rho")).select(
        F.inline(F.array(*feature_structs))
    )
    return pruning_results.withColumn("kept", F.size("lost_to") == 0)


def get_selected_features(pruning_results: DataFrame) -> list[str]:
    """Return the names of the features kept by :func:`prune_collinear`, in their original order."""
    selected_rows = (
        pruning_results.filter("kept").select("feature_no", "feature").collect()
    )
    return [row.feature for row in sorted(selected_rows)]
