"""Lloyd's k-means iteration, split into statistics that merge across tasks and an update step.

The search state holds the restarts for one k: their stacked ``centres``, their ``previous`` centres
and the ``totals`` (coordinate sums, then size) of the clusters around the previous centres. After
convergence it holds only the final centres, under ``settled``.
"""

import numpy as np

from marketlens.numerics.cells import COORDINATES, WEIGHT, chunk_slices

_MAX_ITERATIONS = 300
_MAX_SWAPS = 20
_N_CANDIDATES = 6

# Bounds the error of a squared distance in single precision, relative to the squared norms.
_ROUNDING_TOLERANCE = 4e-6

# Minimum relative decrease in inertia required to continue searching.
_MIN_IMPROVEMENT = 0.005


def find_nearest_centres(points, centres):
    """Return each point's nearest centre index and squared distance. Supports stacked fits."""
    partial_dists = (-2 * centres.reshape(-1, len(points)) @ points).reshape(
        *centres.shape[:-1], -1
    )
    partial_dists += (centres * centres).sum(axis=-1, keepdims=True)
    min_dists = partial_dists.min(axis=-2)
    labels = np.zeros(min_dists.shape, np.int16)
    unassigned = True
    for i in range(centres.shape[-2] - 1):
        unassigned &= partial_dists[..., i, :] > min_dists
        labels += unassigned
    return labels.astype(np.intp), np.maximum(
        min_dists + np.einsum("ij,ij->j", points, points), 0
    )


def _add_centre(points, weights, centres, rng):
    """Add to each stacked fit the lowest-inertia candidate of a few sampled by squared distance."""
    distances = find_nearest_centres(points, centres)[1][:, None]
    cum_weights = (weights * distances).cumsum(axis=2)
    sampled = (
        cum_weights
        > rng.random((len(centres), _N_CANDIDATES, 1)) * cum_weights[..., -1:]
    ).argmax(axis=2)
    candidates = points.T[sampled][:, :, None]
    inertias = (
        np.minimum(find_nearest_centres(points, candidates)[1], distances) @ weights
    )
    return np.hstack(
        [centres, candidates[np.arange(len(centres)), inertias.argmin(axis=1)]]
    )


def _argsort_by_inertia(inertias):
    """Return fit indices by ascending inertia, treating rounding differences as ties."""
    return np.argsort(np.float32(1 + inertias), kind="stable")


def _refine_centres(points, weights, centres):
    """Run Lloyd's algorithm on a stack of fits; return their centres and inertias."""
    inertias = np.inf
    for _ in range(_MAX_ITERATIONS):
        labels, distances = find_nearest_centres(points, centres)
        previous_inertias = inertias
        inertias = distances @ weights
        if (inertias >= previous_inertias * (1 - _MIN_IMPROVEMENT / 10)).all():
            break
        member_weights = weights * (
            labels[:, None] == np.arange(centres.shape[1])[:, None]
        )
        sizes = member_weights.sum(axis=2, keepdims=True)
        centres = np.where(
            sizes > 0, member_weights @ points.T / sizes.clip(1), centres
        )
    return centres, inertias


def start(cells, k, restarts, seed):
    """Initialise the search state with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Outliers easily trap all restarts in local minima, so the best restart swaps centres for new
    ones until its inertia stops improving.
    """
    points = cells[COORDINATES]
    weights = cells[WEIGHT]
    rng = np.random.default_rng([seed, k])
    centres = rng.choice(points.T, (restarts, 1), p=weights / weights.sum())
    for _ in range(k - 1):
        centres = _add_centre(points, weights, centres, rng)
    centres, inertias = _refine_centres(points, weights, centres)
    best = _argsort_by_inertia(inertias)[0]
    best_inertia = inertias.min()
    for _ in range(_MAX_SWAPS):
        leave_one_out = np.array(
            [np.delete(centres[best], i % k, axis=0) for i in range(restarts)]
        )
        candidates = _add_centre(points, weights, leave_one_out, rng)
        candidates, inertias = _refine_centres(points, weights, candidates)
        if inertias.min() >= best_inertia * (1 - _MIN_IMPROVEMENT):
            break
        centres[best], best_inertia = (
            candidates[_argsort_by_inertia(inertias)[0]],
            inertias.min(),
        )
    return {"centres": centres, "previous": None, "totals": 0}


def _distance_coefficients(centres):
    """Return coefficients that map ``[x, 1]`` to ``|x - c|^2 - |x|^2`` for each centre ``c``."""
    sq_norms = (centres * centres).sum(axis=2, keepdims=True)
    return np.concatenate([-2 * centres, sq_norms], axis=2).reshape(
        -1, centres.shape[2] + 1
    )


class PreparedPoints:
    """Points with precomputed arrays for collecting cluster statistics across several searches.

    Distances are compared in single precision first. Near-ties fall back to
    :func:`find_nearest_centres`, so assignments match those of double precision.
    """

    def __init__(self, points):
        self._points = points
        self._lifted = np.vstack([points, np.ones(points.shape[1])])
        self._rough = self._lifted.astype(np.float32)
        sq_norms = np.einsum("ij,ij->j", points, points)
        self._lengths = sq_norms.astype(np.float32)
        self._squares = sq_norms.sum()
        self._longest = float(sq_norms.max())

    def tally(self, state):
        """Compute the cluster statistics for one iteration of each restart.

        Returns three items: per cluster, the change in coordinate sums and size since the previous
        iteration and the number of newly assigned points; the sum of the points' squared norms; and
        the point farthest from its centre, preceded by its squared distance.
        """
        centres = state["centres"]
        previous = state["previous"]
        members, upper_bounds = self._assign(centres)
        if previous is None:
            augmented = self._lifted
            deltas = members.view(np.int8)
        else:
            deltas = members.view(np.int8) - self._assign(previous)[0].view(np.int8)
            reassigned = np.flatnonzero((deltas != 0).any(axis=0))
            augmented = self._lifted.take(reassigned, axis=1)
            deltas = deltas.take(reassigned, axis=1)
        sums = np.zeros((len(members), len(augmented) + 1))
        for chunk in chunk_slices(*deltas.shape):
            sums[:, :-1] += deltas[:, chunk].astype(float) @ augmented[:, chunk].T
        sums[:, -1] = sums[:, -2] if previous is None else (deltas > 0).sum(axis=1)
        return (
            sums.reshape(*centres.shape[:2], -1),
            self._squares,
            self._worst(centres, upper_bounds),
        )

    def _assign(self, centres):
        """Return a membership mask for every centre of the stacked fits, and per-point bounds.

        Each is a tight upper bound on the point's squared distance to its nearest centre minus
        its squared norm.
        """
        restarts, k, _ = centres.shape
        coefs = _distance_coefficients(centres).astype(np.float32)
        n = len(self._lengths)
        tolerance = _ROUNDING_TOLERANCE * (self._lengths + coefs[:, -1].max())
        members = np.empty((restarts, k, n), bool)
        upper_bounds = np.empty((restarts, n), np.float32)
        for chunk in chunk_slices(restarts * k, n):
            partial_dists = (coefs @ self._rough[:, chunk]).reshape(restarts, k, -1)
            np.add(
                partial_dists.min(axis=1), tolerance[chunk], out=upper_bounds[:, chunk]
            )
            np.less_equal(
                partial_dists, upper_bounds[:, None, chunk], out=members[:, :, chunk]
            )
        if np.count_nonzero(members) > upper_bounds.size:
            tied = members.view(np.uint8).sum(axis=1, dtype=np.min_scalar_type(k)) > 1
            ambiguous = np.flatnonzero(tied.any(axis=0))
            labels = find_nearest_centres(self._points[:, ambiguous], centres)[0]
            members[:, :, ambiguous] = labels[:, None] == np.arange(k)[:, None]
        return members.reshape(-1, n), upper_bounds

    def _worst(self, centres, upper_bounds):
        upper_bounds = upper_bounds + self._lengths
        tolerance = _ROUNDING_TOLERANCE * (
            self._longest + float((centres * centres).sum(axis=2).max())
        )
        is_candidate = (
            upper_bounds >= upper_bounds.max(axis=1, keepdims=True) - 2 * tolerance
        )
        candidates = self._points.take(np.flatnonzero(is_candidate.any(axis=0)), axis=1)
        distances = find_nearest_centres(candidates, centres)[1]
        return np.column_stack(
            [distances.max(axis=1), candidates.T[distances.argmax(axis=1)]]
        )


def merge_cluster_stats(partial_stats):
    """Merge the cluster statistics of several sets of points."""
    sums, sq_norm_sums, farthest = map(np.array, zip(*partial_stats))
    overall_farthest = farthest[
        farthest[:, :, 0].argmax(axis=0), np.arange(farthest.shape[1])
    ]
    return sums.sum(axis=0), sq_norm_sums.sum(), overall_farthest


def advance_search(state, stats, settled_share):
    """Return the next search state, converging once the best restart reassigns few enough rows.

    On convergence the result is that restart's previous centres, whose clusters this iteration has
    shown to be stable. Otherwise the better half of the restarts move their centres to the cluster
    means. An empty cluster is reinitialised at the point farthest from its centre.
    """
    (deltas, sq_norm_sum, farthest), centres = stats, state["centres"]
    totals = state["totals"] + deltas[:, :, :-1]
    inertias = sq_norm_sum + (
        _distance_coefficients(centres).reshape(totals.shape) * totals
    ).sum(axis=(1, 2))
    best_restarts = _argsort_by_inertia(inertias)[: (len(inertias) + 1) // 2]
    totals = totals[best_restarts]
    n_reassigned = deltas[best_restarts[0], :, -1]
    sizes = totals[:, :, -1:]
    if (
        sizes[0, :, 0] > n_reassigned
    ).all() and n_reassigned.sum() <= settled_share * sizes[0].sum():
        return {"settled": state["previous"][best_restarts[0]]}
    means = np.where(
        sizes > 0, totals[:, :, :-1] / sizes.clip(1), farthest[best_restarts, None, 1:]
    )
    return {"centres": means, "previous": centres[best_restarts], "totals": totals}
