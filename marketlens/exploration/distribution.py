"""Histogram and kernel density estimate of the overall price distribution."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.exploration.profiles import QUARTILES
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.staging import Staged

# Prices are averaged within bins of _BIN_WIDTH times the bandwidth. Kernels are truncated where
# their combined contribution falls below _NEGLIGIBLE times the peak of a single kernel.
_BIN_WIDTH = 1 / 64
_NEGLIGIBLE = 1e-4


def _sum_on_grid(df: DataFrame, index_col: str, value_col: str, size: int) -> DataFrame:
    """Sum ``value_col`` at each grid index from 0 to ``size`` - 1, filling missing indices with 0."""
    zero_grid = df.sparkSession.range(size).selectExpr(
        f"id AS {index_col}", f"0 AS {value_col}"
    )
    grouped = df.unionByName(zero_grid).groupBy(
        F.col(index_col).cast("int").alias(index_col)
    )
    return grouped.agg(F.sum(value_col).alias(value_col))


def _choose_bin_count(n: int, value_range: float, iqr: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    width = value_range / (math.log2(n) + 1)
    if iqr > 0:
        width = min(width, 2 * iqr / n ** (1 / 3))
    return math.ceil(value_range / width)


def price_histogram(counts: Staged) -> DataFrame:
    """Compute counts and densities for equal-width bins over the price range, including empty bins.

    ``counts`` contains each distinct price and its ``weight``. If all prices are equal, the
    result is a single bin of width 1 centered on that price.
    """
    q1, q3, n, low, high = exact_quantiles(
        counts, [], "price", QUARTILES, F.sum("weight"), F.min("price"), F.max("price")
    ).first()
    if not n:
        low, value_range, n_bins = 0.0, 1.0, 0
    elif low == high:
        low, value_range, n_bins = low - 0.5, 1.0, 1
    else:
        value_range = high - low
        n_bins = _choose_bin_count(n, high - low, q3 - q1)
    width = value_range / max(n_bins, 1)
    bin_no = F.least(
        F.floor((F.col("price") - low) * n_bins / value_range), F.lit(n_bins - 1)
    )
    binned = counts.frame.select(
        bin_no.alias("bin_no"), F.col("weight").alias("n_rows")
    )
    return _sum_on_grid(binned, "bin_no", "n_rows", n_bins).select(
        "bin_no",
        (low + F.col("bin_no") * width).alias("bin_low"),
        (low + (F.col("bin_no") + 1) * width).alias("bin_high"),
        "n_rows",
        (F.col("n_rows") / ((n or 1) * width)).alias("density"),
    )


def price_density(observations: DataFrame, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform price grid.

    Prices are first grouped into narrow bins, and each bin contributes only to grid points within
    the kernel's cutoff radius. The approximation error stays well below 1% of the peak density.
    """
    price = F.col("price")
    summary = observations.agg(
        F.count("*"), F.min(price), F.max(price), F.stddev_samp(price)
    )
    n, low, high, stddev = summary.first()
    if low == high:
        schema = "point_no int, price double, bandwidth double, density double"
        return observations.sparkSession.createDataFrame([], schema)
    bandwidth = stddev * n**-0.2
    step = (high - low) / (n_points - 1)
    cutoff_radius = bandwidth * math.sqrt(2 * math.log(n / _NEGLIGIBLE))
    grid_price = low + F.col("point_no") * step
    grid_indices = F.sequence(
        F.greatest(F.floor((price - cutoff_radius - low) / step), F.lit(0)),
        F.least(F.ceil((price + cutoff_radius - low) / step), F.lit(n_points - 1)),
    )
    kernel = F.exp(-F.pow((grid_price - price) / bandwidth, 2) / 2)
    contributions = (
        observations.groupBy(F.floor((price - low) / (bandwidth * _BIN_WIDTH)))
        .agg(F.avg(price).alias("price"), (F.count("*") / n).alias("share"))
        .withColumn("point_no", F.explode(grid_indices))
        .select("point_no", (F.col("share") * kernel).alias("density"))
    )
    return _sum_on_grid(contributions, "point_no", "density", n_points).select(
        "point_no",
        F.when(F.col("point_no") == n_points - 1, high)
        .otherwise(grid_price)
        .alias("price"),
        F.lit(bandwidth).alias("bandwidth"),
        (F.col("density") / (bandwidth * math.sqrt(2 * math.pi))).alias("density"),
    )
