"""Test Lloyd iterations over merged cluster statistics against a float64 reference."""

import tracemalloc

import numpy as np
import pytest

from marketlens.numerics import lloyd
from tests.plain import models as plain


def make_search_state(centres):
    return {"centres": centres, "previous": None, "totals": 0}


def step(state, points, n_parts=3):
    partitions = np.array_split(points, n_parts)
    partial_stats = [
        lloyd.PreparedPoints(partition.T).tally(state) for partition in partitions
    ]
    return lloyd.advance_search(
        state, lloyd.merge_cluster_stats(partial_stats), settled_share=0
    )


@pytest.mark.parametrize("offset, scale", [(0, 1), (5, 1e-3)])
def test_iterations_match_reference_beyond_float32_precision(offset, scale):
    points = offset + scale * np.random.default_rng(0).standard_normal((3_000, 5))
    state = make_search_state(points[None, :4])
    for _ in range(200):
        centres = state["centres"][0]
        state = step(state, points)
        labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([points[labels == i].mean(axis=0) for i in range(4)])
        if "settled" in state:
            break
        assert state["centres"][0] == pytest.approx(means, abs=1e-12)
    assert "settled" in state
    assert centres == pytest.approx(means, abs=1e-12)


def test_iteration_keeps_half_of_restarts_with_lowest_inertia():
    points = np.random.default_rng(1).standard_normal((2_000, 5))
    init_centres = points[:30].reshape(10, 3, 5)
    inertias = [
        plain.squared_distances(points, centres).min(axis=1).sum()
        for centres in init_centres
    ]
    assert (
        step(make_search_state(init_centres), points)["previous"]
        == init_centres[np.argsort(inertias)[:5]]
    ).all()


def test_ties_resolve_to_first_centre_and_empty_cluster_is_reinitialised():
    points = np.array([[0.0], [1.0], [8.0]])
    assert step(make_search_state(np.ones((1, 2, 1))), points)["centres"].tolist() == [
        [[3.0], [8.0]]
    ]


def test_iteration_does_not_materialise_full_distance_matrix():
    points = np.random.default_rng(2).standard_normal((65_536, 5))
    tracemalloc.start()
    try:
        step(make_search_state(points[:70].reshape(10, 7, 5)), points, n_parts=1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * 70 * len(points)
