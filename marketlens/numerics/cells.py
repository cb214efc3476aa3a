"""Summarise any number of points as a bounded number of weighted cells (micro-clusters).

Points are arrays with one row per dimension. A table of cells has one column per cell and the
rows TAG, WEIGHT, SCATTER, PAYLOAD and then the coordinates of the cell's centroid. SCATTER is the
sum of squared distances from its points to that centroid, PAYLOAD is the mean of an auxiliary
value, and cells with different TAGs are never merged.
"""

import numpy as np

TAG = 0
WEIGHT = 1
SCATTER = 2
PAYLOAD = 3
COORDINATES = slice(4, None)

ZERO_VARIANCE_THRESHOLD = 1e-20

# Distances to a cell are safe in single precision if its variance exceeds this fraction of its
# squared distance from its cluster's centroid.
_WIDE_CELL_THRESHOLD = 1e-3

# Number of pairwise distances per chunk, sized to fit in the CPU cache.
_MAX_PAIRS_PER_CHUNK = 65_536


def chunk_slices(pairs_per_point, n_points):
    """Return slices that split the points into chunks with a cache-sized number of pairs."""
    chunk_size = _MAX_PAIRS_PER_CHUNK // pairs_per_point + 1
    return [
        slice(start, start + chunk_size) for start in range(0, n_points, chunk_size)
    ]


def group_sums(group_ids, values):
    """Sum each row of ``values`` by the integer ``group_ids`` of its columns."""
    return np.array([np.bincount(group_ids, row) for row in values])


def from_rows(payload, points, tags=0):
    """Build a cell table with one unit-weight cell per point."""
    ones = np.ones(len(payload))
    return np.vstack([tags * ones, ones, 0 * ones, payload, points])


def union_cells(tables, max_cells):
    """Concatenate cell tables, compressing the result only if it exceeds ``max_cells``."""
    cells = np.hstack(tables)
    return cells if cells.shape[1] <= max_cells else compress_cells(cells, max_cells)


def compress_cells(cells, max_cells):
    """Merge cells into about ``max_cells`` groups.

    The groups with the highest scatter are repeatedly bisected along their highest-variance axis.
    Weights, means and total scatter are preserved exactly, so no point is dropped.
    """
    weights = cells[WEIGHT]
    points = cells[COORDINATES]
    weighted_points = points * weights
    group_ids = np.unique(cells[TAG], return_inverse=True)[1]
    while True:
        sizes = np.bincount(group_ids, weights)
        offsets = points - (group_sums(group_ids, weighted_points) / sizes).take(
            group_ids, axis=1
        )
        axis_scatter = group_sums(group_ids, offsets * offsets * weights)
        scatter = axis_scatter.sum(axis=0) * (
            axis_scatter.sum(axis=0) > ZERO_VARIANCE_THRESHOLD * sizes
        )
        to_split = np.argsort(-scatter, kind="stable")[: max(max_cells - len(sizes), 0)]
        to_split = to_split[scatter[to_split] > scatter.mean() / 2]
        if not len(to_split):
            break
        upper_group_ids = np.arange(len(sizes))
        upper_group_ids[to_split] = len(sizes) + np.arange(len(to_split))
        above_mean = (
            offsets[axis_scatter.argmax(axis=0)[group_ids], np.arange(len(group_ids))]
            > 0
        )
        group_ids = np.where(above_mean, upper_group_ids[group_ids], group_ids)
    merged = group_sums(group_ids, cells * weights) / sizes
    merged[TAG, group_ids] = cells[TAG]
    merged[WEIGHT] = sizes
    merged[SCATTER] = np.bincount(group_ids, cells[SCATTER]) + scatter
    return merged


def silhouette_sum(points, labels, cells):
    """Sum the points' silhouette coefficients (Rousseeuw, 1987); a singleton cluster scores 0.

    ``cells`` summarise all points, tagged by cluster. A point's mean squared distance to the points
    of a cell is known exactly. Its square root gets a second-order correction for within-cell
    variance, which is assumed to be isotropic across the non-constant dimensions.

    The mean distance to a cluster lies between the distance to its centroid and the root mean
    squared distance. Clusters that these bounds rule out as a point's nearest neighbour are pruned.
    """
    n_dims = max(int(np.count_nonzero(np.ptp(cells[COORDINATES], axis=1))), 1)
    tags = cells[TAG].astype(np.intp)
    weights = cells[WEIGHT]
    sizes = np.bincount(tags, weights)
    centroids = group_sums(tags, cells[COORDINATES] * weights) / sizes
    cells = cells.copy()
    cells[COORDINATES] -= centroids[:, tags]
    between_scatter = weights * (cells[COORDINATES] ** 2).sum(axis=0)
    variances = np.bincount(tags, cells[SCATTER] + between_scatter) / sizes
    lower_bounds, upper_bound = [], np.inf
    for tag, centroid in enumerate(centroids.T):
        lower_bounds.append(
            sum((row - mean) ** 2 for row, mean in zip(points, centroid))
        )
        mean_sq_distance = np.where(
            labels == tag, np.inf, lower_bounds[tag] + variances[tag]
        )
        upper_bound = np.minimum(upper_bound, mean_sq_distance)

    totals = np.full((len(sizes), len(labels)), np.inf)
    is_wide = cells[SCATTER] > _WIDE_CELL_THRESHOLD * between_scatter
    is_wide &= cells[SCATTER] > ZERO_VARIANCE_THRESHOLD * weights
    for tag, centroid in enumerate(centroids.T):
        candidates = np.flatnonzero(
            (labels == tag) | (lower_bounds[tag] <= upper_bound)
        )
        offsets = points.take(candidates, axis=1) - centroid[:, None]
        augmented = np.vstack(
            [offsets, np.ones(len(candidates)), np.einsum("ij,ij->j", offsets, offsets)]
        )
        wide_cells = cells[:, (tags == tag) & is_wide]
        narrow_cells = cells[:, (tags == tag) & ~is_wide]
        wide_totals = _sum_distances(augmented.astype(np.float32), wide_cells, n_dims)
        totals[tag, candidates] = wide_totals + _sum_distances(
            augmented, narrow_cells, n_dims
        )
    n_others = sizes[labels] - 1
    point_indices = np.arange(len(labels))
    intra_dist = totals[labels, point_indices] / np.maximum(n_others, 1)
    totals[labels, point_indices] = np.inf
    inter_dist = (totals / sizes[:, None]).min(axis=0)
    return (
        (n_others > 0) * (inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist)
    ).sum()


def _sum_distances(augmented, cells, n_dims):
    """Estimate each point's total distance to the points summarised by ``cells``.

    ``augmented`` holds the points' coordinates, a row of ones and their squared norms, so that one
    matrix product gives all mean squared distances. Its dtype sets the working precision.
    """
    totals = np.zeros(augmented.shape[1])
    if not cells.size:
        return totals
    weights = cells[WEIGHT]
    means = cells[COORDINATES]
    variance = cells[SCATTER] / cells[WEIGHT]
    coefs = np.vstack(
        [-2 * means, (means**2).sum(axis=0) + variance, np.ones(len(variance))]
    )
    coefs = coefs.T.astype(augmented.dtype)
    curvature = weights * variance * (0.25 / n_dims)
    # The corrected distance is a weighted sum of the square root, its inverse and its inverse cube.
    root_coef, inv_coef, inv_cube_coef = np.array(
        [weights, -2 * curvature, curvature * variance], augmented.dtype
    )
    for chunk in chunk_slices(len(weights), len(totals)):
        dist_power = coefs @ augmented[:, chunk]
        if augmented.dtype != np.float32:
            np.maximum(dist_power, ZERO_VARIANCE_THRESHOLD, out=dist_power)
        totals[chunk] = root_coef @ np.sqrt(dist_power, out=dist_power)
        if variance.any():
            correction = inv_coef @ np.reciprocal(dist_power, out=dist_power)
            dist_power *= dist_power * dist_power
            totals[chunk] += correction + inv_cube_coef @ dist_power
    return totals


def cluster_totals(cells):
    """Return the size and mean payload per tag, and the total within-cluster sum of squares."""
    weights = cells[WEIGHT]
    labels = cells[TAG].astype(np.intp)
    sizes = np.bincount(labels, weights)
    means = group_sums(labels, cells * weights) / sizes
    offsets = cells[COORDINATES] - means[COORDINATES][:, labels]
    inertia = cells[SCATTER].sum() + (offsets * offsets * weights).sum()
    return sizes.astype(np.int64), means[PAYLOAD], inertia
