"""Per-product k-means clustering of price and weather, with a 2D PCA projection for plotting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import round_even
from marketlens.models.weather import complete
from marketlens.operators import scaling
from marketlens.operators.joins import lookup_join
from marketlens.operators.kmeans import KMeansSettings, grouped_kmeans, nearest_centre
from marketlens.operators.moments import compute_moments
from marketlens.operators.regression import principal_axes
from marketlens.operators.staging import Staged, stage
from marketlens.vocabulary import WEATHER

MIN_ROWS = 15

# Minimum silhouette score for a product's clusters to count as well separated.
CLEAR_SILHOUETTE = 0.5

_PRODUCT = ["product"]


class FeatureSpace:
    """Log price and weather features of the complete observations, standardised per product.

    The k-means and PCA fits are computed lazily and staged, so several outputs can reuse them.
    """

    def __init__(
        self,
        observations: DataFrame,
        features: Sequence[str] = WEATHER,
        settings: KMeansSettings = KMeansSettings(),
    ):
        self._variables = ["log_price", *features]
        self._settings = settings
        self._rows = complete(observations, features)
        scaling_stats = scaling.compute_scaling_stats(
            self._rows, _PRODUCT, self._variables
        )
        self._scales = stage(
            scaling_stats.filter(F.col("n") >= MIN_ROWS), n=F.zeroifnull(F.sum("n"))
        )
        self.coordinates = [f"z_{name}" for name in self._variables]
        self.points = scaling.standardize(
            self._rows, _PRODUCT, self._variables, self._scales
        )

    @cached_property
    def _fits(self) -> Staged:
        kmeans_input = self.points.selectExpr(
            "product AS group",
            "n",
            "obs_id AS id",
            "price AS payload",
            *self.coordinates,
        )
        fits = grouped_kmeans(
            kmeans_input, self.coordinates, self._scales.totals["n"], self._settings
        )
        fits = fits.withColumnRenamed("group", "product")
        ranks_higher = "(other, j) -> other > own OR (other = own AND j < i)"
        price_ranks = f"transform(payload_means, (own, i) -> size(filter(payload_means, {ranks_higher})))"
        return stage(fits.withColumn("cluster_nos", F.expr(price_ranks)))

    @cached_property
    def _planes(self) -> Staged:
        moments = compute_moments(self._rows, _PRODUCT, self._variables).filter(
            F.col("n") >= MIN_ROWS
        )
        pca = principal_axes("products", len(self._variables), 2).alias("plane")
        return stage(moments.select("product", pca))

    def scan(self) -> DataFrame:
        """Return clustering metrics for every product and k; ``chosen`` flags the selected k."""
        return self._fits.frame.select(
            "product", "k", "n", "inertia", "silhouette", "chosen"
        )

    def centres(self) -> DataFrame:
        """Return every fit's centroids as z-scores, numbered by descending mean price."""
        clusters = self._fits.frame.selectExpr(
            "*", "posexplode(cluster_nos) AS (i, cluster_no)"
        )
        n_dims = len(self.coordinates)
        z_scores = (
            f"centres[{n_dims} * i + {dim}] AS {name}"
            for dim, name in enumerate(self.coordinates)
        )
        return clusters.selectExpr(
            "product", "k", "cluster_no", "sizes[i] AS n_rows", *z_scores
        )

    def with_segments(self, points: DataFrame) -> DataFrame:
        """Add ``k``, ``cluster_no`` and ``silhouette`` from each product's selected fit.

        Products whose points are all identical have no clusters, and their rows are dropped.
        """
        best_fits = self._fits.frame.filter("chosen")
        best_fits = best_fits.select(
            "product", "k", "silhouette", "centres", "cluster_nos"
        )
        joined = lookup_join(
            points, self._fits.derive(best_fits), _PRODUCT, "inner", self._rows
        )
        nearest_index = nearest_centre(
            "centres", self.coordinates, self._settings.max_k
        )
        labelled = joined.withColumn("cluster_no", F.get("cluster_nos", nearest_index))
        return labelled.drop("centres", "cluster_nos")

    def with_components(self, points: DataFrame) -> DataFrame:
        """Add the first two principal components and their explained variance percentages."""
        columns = {}
        for axis in range(2):
            terms = (
                f"plane.axes[{axis}][{i}] * {name}"
                for i, name in enumerate(self.coordinates)
            )
            columns[f"pc{axis + 1}"] = F.expr(" + ".join(terms))
            columns[f"pc{axis + 1}_pct"] = F.expr(f"plane.shares[{axis}]")
        joined = lookup_join(points, self._planes, _PRODUCT, key_source=self._rows)
        return joined.withColumns(columns).drop("plane")

    def explained(self) -> DataFrame:
        """Return the percentage of variance explained by each product's first two components."""
        explained_pct = "plane.shares[0] + plane.shares[1] AS explained_pct"
        return self._planes.frame.selectExpr("product", explained_pct)


def cluster_profiles(
    segmented: DataFrame, features: Sequence[str] = WEATHER
) -> DataFrame:
    """Return each cluster's size, mean price and mean weather, in the original units."""
    clusters = segmented.groupBy("product", "cluster_no").agg(
        F.count("*").alias("n_rows"),
        round_even(F.avg("price"), 2).alias("price_mean"),
        *(round_even(F.avg(name), 2).alias(name) for name in features),
        round_even(F.max("silhouette"), 3).alias("silhouette"),
    )
    n_product = F.sum("n_rows").over(Window.partitionBy("product")).alias("n_product")
    return clusters.select(
        "product",
        "cluster_no",
        "n_rows",
        n_product,
        "price_mean",
        *features,
        "silhouette",
    )


def climate_reading(profiles: DataFrame, scan: DataFrame) -> DataFrame:
    """Flag products with well-separated clusters, the most expensive drier than the cheapest."""
    price_extremes = profiles.groupBy("product", "n_product").agg(
        F.min_by("price_mean", "cluster_no").alias("dear_price"),
        F.min_by("rainfall", "cluster_no").alias("dear_rainfall"),
        F.max_by("price_mean", "cluster_no").alias("cheap_price"),
        F.max_by("rainfall", "cluster_no").alias("cheap_rainfall"),
    )
    is_drier = F.col("dear_rainfall") < F.col("cheap_rainfall")
    return price_extremes.join(scan.filter("chosen"), "product").select(
        "product",
        "n_product",
        "silhouette",
        "dear_price",
        "dear_rainfall",
        "cheap_price",
        "cheap_rainfall",
        ((F.col("silhouette") >= CLEAR_SILHOUETTE) & is_drier).alias("dry_is_dear"),
    )
