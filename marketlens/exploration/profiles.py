"""Descriptive statistics and outlier detection for each product's prices.

All exact statistics are computed from one price frequency table, so the observations are
scanned once and a skewed product key never ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import clamp, percent_of, round_even
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import with_row_number
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.staging import Staged, stage

QUANTILES = {"p05": 0.05, "q1": 0.25, "price_median": 0.5, "q3": 0.75, "p95": 0.95}
QUARTILES = {"q1": 0.25, "q3": 0.75}
MIN_SEASON_ROWS = 3

# Outliers lie strictly more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_PRODUCT_KEYS = ["product"]


def _outlier_bounds() -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def count_prices(observations: DataFrame, overall: bool = False) -> Staged:
    """Count observations per product and price, returning the count as ``weight``.

    If ``overall`` is set, also include counts across all products, with a null product.
    """
    grouping_sets = (
        [["product", "price"], ["price"]] if overall else [["product", "price"]]
    )
    grouped = observations.groupingSets(grouping_sets, "product", "price")
    return stage(grouped.agg(F.count("*").alias("weight")))


def describe(counts: Staged) -> DataFrame:
    """Compute exact, unrounded statistics per product from :func:`count_prices` output."""
    price, weight = F.col("price"), F.col("weight")
    price_sum = F.sum(price * weight)
    base_stats = exact_quantiles(
        counts,
        _PRODUCT_KEYS,
        "price",
        QUANTILES,
        F.sum(weight).alias("n"),
        price_sum.alias("price_sum"),
        clamp(price_sum / F.sum(weight), F.min(price), F.max(price)).alias(
            "price_mean"
        ),
        F.max(weight).alias("top_weight"),
    )
    lower, upper = _outlier_bounds()
    distribution_stats = (
        lookup_join(counts.frame, base_stats, _PRODUCT_KEYS)
        .groupBy(*base_stats.columns)
        .agg(
            *(
                F.expr(f"sum(weight * pow(price - price_mean, {k})) AS m{k}")
                for k in (2, 3, 4)
            ),
            F.min(F.when(weight == F.col("top_weight"), price)).alias("price_mode"),
            F.sum(F.when(price < lower, weight).otherwise(0)).alias("n_low"),
            F.sum(F.when(price > upper, weight).otherwise(0)).alias("n_high"),
            F.min(F.least(F.when(price >= lower, price), "q1")).alias("whisker_low"),
            F.max(F.greatest(F.when(price <= upper, price), "q3")).alias(
                "whisker_high"
            ),
        )
    )
    n = F.col("n").cast("double")
    m2 = F.col("m2")
    m3 = F.col("m3")
    m4 = F.col("m4")
    stddev = F.sqrt(F.try_divide(m2, n - 1))
    # Bias-corrected sample skewness (G1) and excess kurtosis (G2); both are 0 for constant prices.
    skewness = F.try_divide(n * F.sqrt(n - 1) * m3, (n - 2) * F.pow(m2, 1.5))
    kurtosis_term = F.try_divide(n * (n + 1) * m4, m2 * m2) - 3 * (n - 1)
    kurtosis = F.try_divide((n - 1) * kurtosis_term, (n - 2) * (n - 3))
    return distribution_stats.withColumns(
        {
            "price_std": stddev,
            "cv_pct": percent_of(stddev, F.col("price_mean")),
            "skewness": F.when(n >= 3, F.zeroifnull(skewness)),
            "kurtosis": F.when(n >= 4, F.zeroifnull(kurtosis)),
            "n_outliers": F.col("n_low") + F.col("n_high"),
        }
    )


def price_profile(statistics: DataFrame) -> DataFrame:
    """Select the main :func:`describe` statistics, rounded to 3 decimals, and add ``scope``."""
    measures = ["price_mean", "price_median", "price_mode", "price_std", "cv_pct"]
    measures += ["skewness", "kurtosis", "p05", "q1", "q3", "p95"]
    # Interpolated quantiles often end in exactly 5; pre-round so float error cannot break the tie.
    rounded_quantiles = {name: round_even(name, 7) for name in QUANTILES}
    return statistics.withColumns(rounded_quantiles).select(
        F.expr("if(product IS NULL, 'global', 'product') AS scope"),
        "product",
        "n",
        *(round_even(name, 3).alias(name) for name in measures),
        "n_outliers",
    )


def rank_products(products: DataFrame, measure: str) -> DataFrame:
    """Add a 1-based ``rank_no`` after ``product``, by descending ``measure`` and then name."""
    ranked = with_row_number(
        stage(products), [], [-F.col(measure), "product"], "rank_no"
    )
    return ranked.select(
        "product", F.col("rank_no").cast("int"), *products.drop("product").columns
    )


def box_summary(statistics: DataFrame) -> DataFrame:
    """Select per-product box plot statistics from :func:`describe`, ranked by median price."""
    box_cols = [
        "n",
        "whisker_low",
        "q1",
        "price_median",
        "q3",
        "whisker_high",
        "n_low",
        "n_high",
    ]
    products = statistics.filter("product IS NOT NULL").select("product", *box_cols)
    return rank_products(products, "price_median")


def find_price_outliers(observations: DataFrame) -> DataFrame:
    """Return the observations priced outside their product's IQR fences."""
    counts = count_prices(observations)
    joined = lookup_join(
        observations,
        exact_quantiles(counts, _PRODUCT_KEYS, "price", QUARTILES),
        _PRODUCT_KEYS,
    )
    lower, upper = _outlier_bounds()
    return joined.filter(~F.col("price").between(lower, upper)).select(
        "obs_id",
        "product",
        "price",
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        F.when(F.col("price") < lower, "low").otherwise("high").alias("side"),
    )


def seasonal_cv_matrix(observations: DataFrame) -> DataFrame:
    """Compute each product's population coefficient of variation of price, pivoted by month."""
    monthly_cv = (
        observations.filter("obs_date IS NOT NULL")
        .groupBy("product", F.month("obs_date").alias("month"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("try_divide(stddev_pop(price), avg(price)) AS cv"),
        )
        .filter(F.col("n") >= MIN_SEASON_ROWS)
    )
    month_cols = (
        F.expr(f"max(if(month = {m}, cv, null)) AS cv_{m:02d}") for m in range(1, 13)
    )
    return monthly_cv.groupBy("product").agg(*month_cols)


def _approx_quantile_columns(probabilities: dict[str, float]) -> list[Column]:
    quantiles = F.percentile_approx(
        "price", list(probabilities.values()), SKETCH_ACCURACY
    )
    return [quantiles[i].alias(name) for i, name in enumerate(probabilities)]


def approximate_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate price quantiles per product, per district and overall with fixed-size sketches."""

    def summarize(df: DataFrame, scope: str, group_col: Column) -> DataFrame:
        return df.groupBy(
            F.lit(scope).alias("scope"), group_col.alias("group_name")
        ).agg(
            F.count("*").alias("n"),
            F.min("price").alias("price_min"),
            *_approx_quantile_columns(QUANTILES),
            F.max("price").alias("price_max"),
        )

    # Three column-pruned scans are faster than grouping sets, where the number of sketches
    # makes Spark fall back to sort-based aggregation.
    return (
        summarize(observations, "product", F.col("product"))
        .union(
            summarize(
                observations.dropna(subset="district"), "district", F.col("district")
            )
        )
        .union(summarize(observations, "global", F.lit(None).cast("string")))
    )


def approximate_outlier_share(observations: DataFrame) -> DataFrame:
    """Compute each product's exact count and percentage of prices outside approximate IQR fences."""
    quartiles = observations.groupBy("product").agg(
        *_approx_quantile_columns(QUARTILES)
    )
    outlier_count = F.count_if(~F.col("price").between(*_outlier_bounds()))
    return (
        lookup_join(observations, quartiles, _PRODUCT_KEYS)
        .groupBy("product")
        .agg(
            F.count("*").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            outlier_count.alias("n_outliers"),
            percent_of(outlier_count, F.count("*")).alias("outlier_pct"),
        )
    )
