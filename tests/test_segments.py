"""Test k-means segmentation and PCA against exact silhouette scores and in-memory SVD."""

import numpy as np
import pytest

from marketlens.models import queries
from marketlens.models.segments import FeatureSpace
from marketlens.numerics import cells, lloyd
from marketlens.observations import load_dated
from marketlens.operators.kmeans import KMeansSettings
from marketlens.sources.tables import Table
from marketlens.vocabulary import WEATHER
from tests.plain import models as plain
from tests.support import assert_same_rows, group_rows, collect_dicts


@pytest.fixture(scope="module")
def products(any_dir):
    return plain.complete_rows_by_product(plain.load_observations(any_dir), 15)


@pytest.fixture(scope="module")
def segmented(spark, any_dir):
    return collect_dicts(queries.segment_products(spark, any_dir))


@pytest.fixture(scope="module")
def profiles(products, segmented):
    rows_by_id = {row["obs_id"]: row for group in products.values() for row in group}
    return [
        {
            "product": product,
            "cluster_no": cluster_no,
            "n_rows": len(group),
            "n_product": len(products[product]),
            **dict(
                zip(
                    ["price_mean", *WEATHER],
                    plain.to_matrix(group, ["price", *WEATHER]).mean(0),
                )
            ),
            "silhouette": group[0]["silhouette"],
        }
        for (product, cluster_no), group in group_rows(
            (rows_by_id[row["obs_id"]] | row for row in segmented),
            "product",
            "cluster_no",
        ).items()
    ]


def test_segments_converge_and_silhouette_matches_reference(products, segmented):
    plain.assert_good_segments(products, segmented)


def test_segments_groups_spanning_multiple_blocks(
    spark, any_dir, products, either_size
):
    settings = KMeansSettings(
        block_rows=100, fan_in=8, start_cells=64, settled_share=0.005
    )
    space = FeatureSpace(load_dated(spark, any_dir), settings=settings)
    labels_df = space.with_segments(space.points).select(
        "obs_id", "k", "cluster_no", "silhouette"
    )
    plain.assert_good_segments(products, collect_dicts(labels_df))


def test_segmentation_is_independent_of_partitioning(spark, any_dir, segmented):
    space = FeatureSpace(load_dated(spark, any_dir).repartition(5))
    assert_same_rows(space.with_segments(space.points).select(*segmented[0]), segmented)


def test_silhouette_scan_covers_all_valid_k_and_selects_best(
    spark, any_dir, products, segmented
):
    scan = group_rows(collect_dicts(queries.silhouette_scan(spark, any_dir)), "product")
    chosen_k = {row["product"]: row["k"] for row in segmented}
    for product, group in products.items():
        points = plain.standard_scores(group)
        fits = sorted(scan.get(product, []), key=lambda fit: fit["k"])
        n_distinct = len(np.unique(points, axis=0))
        assert [fit["k"] for fit in fits] == list(range(2, min(7, n_distinct) + 1))
        for fit in fits:
            best_fit = max(fits, key=lambda candidate: candidate["silhouette"])
            assert fit["chosen"] == (fit is best_fit) == (fit["k"] == chosen_k[product])
            assert fit["n"] == len(group)
            if len(group) >= 200:
                assert fit["inertia"] == pytest.approx(
                    plain.best_inertia(points, fit["k"]), 0.15
                )


def test_stored_centres_reproduce_every_fit(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "work_folder", lambda *_: tmp_path)
    scan = collect_dicts(queries.silhouette_scan(spark, odd_dir))
    products = plain.complete_rows_by_product(plain.load_observations(odd_dir), 15)
    centres = group_rows(collect_dicts(Table(spark, tmp_path).read()), "product", "k")
    feature_cols = [f"z_{name}" for name in ("log_price", *WEATHER)]
    for fit in scan:
        points = plain.standard_scores(products[fit["product"]])
        fit_centres = centres[fit["product"], fit["k"]]
        labels = plain.squared_distances(
            points, plain.to_matrix(fit_centres, feature_cols)
        ).argmin(1)
        assert list(np.bincount(labels)) == [centre["n_rows"] for centre in fit_centres]
        assert fit["inertia"] == pytest.approx(plain.inertia(points, labels), abs=1e-4)
        assert fit["silhouette"] == pytest.approx(
            plain.silhouette(points, labels), abs=1e-5
        )


@pytest.mark.parametrize("seed", range(12))
def test_initialisation_is_robust_to_outliers(seed):
    points = np.random.default_rng(seed).standard_cauchy((400, 5))
    points /= points.std(axis=0)
    summary = cells.compress_cells(
        cells.from_rows(np.zeros(len(points)), points.T), 256
    )
    for k in (3, 5, 7):
        init_centres = lloyd.start(summary, k, restarts=10, seed=42)["centres"]
        min_inertia = min(
            plain.inertia(points, labels)
            for labels in lloyd.find_nearest_centres(points.T, init_centres)[0]
        )
        assert min_inertia <= 1.05 * plain.best_inertia(points, k)


def make_unclustered_df(spark, n_rows):
    noise_exprs = (
        f"randn({1000 * i}) AS {name}" for i, name in enumerate(["log_price", *WEATHER])
    )
    df = spark.range(n_rows, numPartitions=8)
    return df.selectExpr(
        "id AS obs_id", "'Papa' AS product", *noise_exprs, "exp(log_price) AS price"
    )


def test_silhouettes_are_accurate_on_large_unclustered_dataset(spark):
    space = FeatureSpace(
        make_unclustered_df(spark, 500_000), settings=KMeansSettings(settled_share=0.02)
    )
    points = space.points.select(space.coordinates).toPandas().to_numpy()
    centres = group_rows(collect_dicts(space.centres()), "k")
    scan = collect_dicts(space.scan())
    cluster_masks = [
        plain.squared_distances(
            points, plain.to_matrix(fit_centres, space.coordinates)
        ).argmin(1)[:, None]
        == np.arange(len(fit_centres))
        for fit_centres in (centres[fit["k"]] for fit in scan)
    ]
    # Compute reference silhouettes for a 2,000-row sample using distances to all rows.
    weights = np.hstack([mask / mask.sum(axis=0) for mask in cluster_masks])
    sample_chunks = np.split(points[:2_000], 100)
    mean_dists = np.vstack(
        [
            np.sqrt(plain.squared_distances(chunk, points)) @ weights
            for chunk in sample_chunks
        ]
    )
    assert [fit["k"] for fit in scan] == list(range(2, 8))
    for fit, mask, dists in zip(
        scan, cluster_masks, np.hsplit(mean_dists, np.cumsum(range(2, 7)))
    ):
        intra_dist = dists[mask[:2_000]]
        inter_dist = np.where(mask[:2_000], np.inf, dists).min(axis=1)
        expected = np.mean(
            (inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist)
        )
        assert fit["silhouette"] == pytest.approx(expected, abs=0.008)


@pytest.mark.parametrize("block_rows", [500, 65_536])
def test_fit_raises_when_not_converged(spark, block_rows):
    settings = KMeansSettings(max_passes=2, block_rows=block_rows)
    with pytest.raises(Exception, match="not converged after 2 passes"):
        FeatureSpace(make_unclustered_df(spark, 2_000), settings=settings).scan()


def test_recovers_well_separated_clusters(spark):
    df = spark.range(3000).selectExpr(
        "id AS obs_id",
        "'Papa' AS product",
        "1000 * (1 + id % 3) + rand(1) AS price",
        "ln(1 + price) AS log_price",
        *(
            f"10 * ((id + {i}) % 3) + randn({i}) / 10 AS {name}"
            for i, name in enumerate(WEATHER)
        ),
    )
    space = FeatureSpace(df, settings=KMeansSettings(block_rows=500))
    actual_df = space.with_segments(space.points).selectExpr(
        "obs_id % 3 AS regime", "cluster_no", "k"
    )
    assert sorted(actual_df.distinct().collect()) == [(0, 2, 3), (1, 1, 3), (2, 0, 3)]


def test_cluster_profiles_match_segment_statistics(spark, any_dir, profiles):
    actual = group_rows(
        collect_dicts(queries.cluster_profiles(spark, any_dir)), "product", "cluster_no"
    )
    assert len(actual) == len(profiles)
    for profile in profiles:
        expected = pytest.approx(profile, abs=0.00501)
        assert actual[profile["product"], profile["cluster_no"]] == [expected]


def test_climate_reading_compares_highest_and_lowest_price_clusters(
    spark, any_dir, profiles
):
    readings = collect_dicts(queries.climate_reading(spark, any_dir))
    by_product = group_rows(
        sorted(profiles, key=lambda row: row["cluster_no"]), "product"
    )
    assert len(readings) == len(by_product)
    for reading in readings:
        highest_priced, *_, lowest_priced = by_product[reading["product"]]
        is_drier = reading["dear_rainfall"] < reading["cheap_rainfall"]
        expected = {
            **{
                name: highest_priced[name]
                for name in ("product", "n_product", "silhouette")
            },
            **{
                "dear_price": highest_priced["price_mean"],
                "dear_rainfall": highest_priced["rainfall"],
            },
            **{
                "cheap_price": lowest_priced["price_mean"],
                "cheap_rainfall": lowest_priced["rainfall"],
            },
            "dry_is_dear": highest_priced["silhouette"] >= 0.5 and is_drier,
        }
        assert reading == pytest.approx(expected, abs=0.00501)


def test_pca_projection_matches_svd(spark, any_dir, products):
    actual = {
        row["obs_id"]: row
        for row in collect_dicts(queries.pca_projection(spark, any_dir))
    }
    assert len(actual) == sum(map(len, products.values()))
    for group in products.values():
        u, sigma, _ = np.linalg.svd(plain.standard_scores(group), full_matrices=False)
        rows = [actual[row["obs_id"]] for row in group]
        for axis, name in enumerate(["pc1", "pc2"]):
            scores, expected = (
                plain.to_matrix(rows, [name])[:, 0],
                u[:, axis] * sigma[axis],
            )
            assert (
                min(np.abs(scores - sign * expected).max() for sign in (1, -1)) < 1e-7
            )
            explained_pct = (
                100 * sigma[axis] ** 2 / (sigma @ sigma) if sigma.any() else None
            )
            assert rows[0][f"{name}_pct"] == pytest.approx(explained_pct, abs=1e-7)
