"""Test that cell-based silhouette scoring prunes distant clusters without losing accuracy."""

import numpy as np
import pytest

from marketlens.numerics import cells
from tests.plain import models as plain


def silhouette(points, labels, n_cells):
    summary = cells.union_cells(
        [cells.from_rows(np.zeros(len(points)), points.T, labels)], n_cells
    )
    return cells.silhouette_sum(points.T, labels, summary) / len(points)


@pytest.mark.parametrize("seed", range(4))
def test_matches_reference_for_overlapping_clusters_with_unequal_variance(seed):
    rng = np.random.default_rng(seed)
    labels = np.arange(490) % 7
    cluster_stds = rng.uniform(0.05, 2, (7, 1))
    points = rng.normal(rng.standard_normal((7, 5))[labels], cluster_stds[labels])
    expected = plain.silhouette(points, labels)
    assert silhouette(points, labels, 512) == pytest.approx(expected, abs=1e-7)


def test_prunes_distant_clusters(monkeypatch):
    labels = np.arange(2_100) % 7
    points = (
        np.random.default_rng(0).standard_normal((2_100, 5))
        + 5.0 * labels[:, None] ** 2
    )
    expected = plain.silhouette(points, labels)
    input_sizes = []
    original_sqrt = np.sqrt

    def sqrt_spy(values, **kwargs):
        input_sizes.append(values.size)
        return original_sqrt(values, **kwargs)

    monkeypatch.setattr(np, "sqrt", sqrt_spy)
    assert silhouette(points, labels, 512) == pytest.approx(expected, abs=1e-3)
    assert sum(input_sizes) < 512 * len(points) / 3
