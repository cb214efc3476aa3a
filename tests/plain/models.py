"""In-memory NumPy reference implementations of regression, scoring and clustering."""

import math
from statistics import fmean, median, stdev

import numpy as np
import pytest

from marketlens.indicators.sql import OBSERVATIONS
from marketlens.vocabulary import WEATHER
from tests.support import group_rows, run_sql


def load_observations(data_dir, cte_name="dated"):
    return run_sql(f"WITH {OBSERVATIONS} SELECT * FROM {cte_name}", data_dir)


def to_matrix(rows, columns):
    return np.array([[row[column] for column in columns] for row in rows], float)


def complete_rows_by_product(rows, min_rows, features=WEATHER):
    complete_rows = [
        row for row in rows if all(row[x] is not None for x in ("log_price", *features))
    ]
    return {
        key: group
        for key, group in group_rows(complete_rows, "product").items()
        if len(group) >= min_rows
    }


def f_tail(statistic, dfn, dfd):
    """Compute P(F > statistic) by quadrature of the beta density in its trigonometric form."""
    nodes, weights = np.polynomial.legendre.leggauss(60)
    upper_bound = min(math.atan(math.sqrt(dfn * statistic / dfd)), 12 / math.sqrt(dfd))
    angles = (nodes + 1) * upper_bound / 2
    integral = (
        weights
        @ (np.sin(angles) ** (dfn - 1) * np.cos(angles) ** (dfd - 1))
        * upper_bound
    )
    log_beta = (
        math.lgamma(dfn / 2) + math.lgamma(dfd / 2) - math.lgamma((dfn + dfd) / 2)
    )
    return max(1 - integral / math.exp(log_beta), 0.0)


class Fit:
    """OLS fit via pseudo-inverse, trained on the earliest ``train_share`` of a product's rows."""

    def __init__(self, rows, features=WEATHER, train_share=0.8):
        rows = sorted(rows, key=lambda row: (row["obs_date"], row["obs_id"]))
        n_train = int(train_share * len(rows))
        self.train = rows[:n_train]
        self.test = rows[n_train:]
        design = np.column_stack([np.ones(len(rows)), to_matrix(rows, features)])
        self.response = to_matrix(rows, ["log_price"])[:, 0]
        pseudo_inverse = np.linalg.pinv(design[:n_train], 1e-12)
        self.coefficients = pseudo_inverse @ self.response[:n_train]
        self.predicted = design @ self.coefficients
        self.rank = int(np.linalg.matrix_rank(design[:n_train], rtol=1e-12))
        self.degrees = n_train - self.rank
        variance = (
            (self.response - self.predicted)[:n_train] ** 2
        ).sum() / self.degrees
        standard_errors = np.sqrt((pseudo_inverse**2).sum(axis=1) * variance)
        self.errors = np.where(standard_errors < 1e-12, 0, standard_errors)
        self.r2 = self._r2(slice(n_train)) if np.ptp(self.response[:n_train]) else None
        self.r2_test = self._r2(slice(n_train, None)) if self.test else None

    def _r2(self, row_slice):
        actual = self.response[row_slice]
        sse = ((actual - self.predicted[row_slice]) ** 2).sum()
        if not np.ptp(actual):
            return float(sse < 1e-20)
        return float(1 - sse / ((actual - actual.mean()) ** 2).sum())


def fit_by_product(rows, **options):
    return {
        key: Fit(group, **options)
        for key, group in complete_rows_by_product(rows, 30).items()
    }


def _compute_metrics(rows, year, month):
    def get_period(row):
        return (row["year_num"] if year else 0, row["month_num"] if month else 0)

    target_period = (year or 0, month or 0)
    rows_to_date = [row for row in rows if get_period(row) <= target_period]
    scoped_rows = (
        rows_to_date
        if year and month
        else [row for row in rows if get_period(row) == target_period]
    )
    metrics = {"return_price": None, "best_channel": "—"}
    best_prices = []
    retail_rows = [
        row for row in rows_to_date if row["channel"] in ("Feria libre", "Supermercado")
    ]
    for _, month_rows in sorted(
        group_rows(retail_rows, "year_num", "month_num").items()
    ):
        channels = group_rows(month_rows, "channel").items()
        price, channel = max(
            (fmean(row["price"] for row in group), name) for name, group in channels
        )
        best_prices.append(price)
        if get_period(month_rows[0]) == target_period:
            metrics = {"return_price": fmean(best_prices[-3:]), "best_channel": channel}
    monthly_groups = group_rows(scoped_rows, "year_num", "month_num").values()
    monthly_prices = [
        [row["price"] for row in group] for group in monthly_groups if len(group) >= 5
    ]
    monthly_cvs = [
        100 * stdev(prices) / fmean(prices)
        for prices in monthly_prices
        if fmean(prices)
    ]
    return metrics | {
        "mean_cv_pct": fmean(monthly_cvs) if monthly_cvs else None,
        "r2_test": next(
            (fit.r2_test for fit in fit_by_product(scoped_rows).values()), None
        ),
    }


def _min_max_scale(values):
    non_null_values = [value for value in values if value is not None]
    if len(set(non_null_values)) == 1:
        return [50.0] * len(values)
    low = min(non_null_values, default=0)
    high = max(non_null_values, default=0)
    return [
        None if value is None else 100 * (value - low) / (high - low)
        for value in values
    ]


def attractiveness(rows, year=None, month=None):
    products = group_rows(rows, "product").items()
    records = [
        {"product": product} | _compute_metrics(group, year, month)
        for product, group in products
    ]
    return_scores = _min_max_scale([record["return_price"] for record in records])
    cv_scores = _min_max_scale([record["mean_cv_pct"] for record in records])
    weather_scores = _min_max_scale(
        [record["r2_test"] and max(record["r2_test"], 0) for record in records]
    )
    for record, return_score, cv_score, weather_score in zip(
        records, return_scores, cv_scores, weather_scores
    ):
        stability_score = None if cv_score is None else 100 - cv_score
        score = round(
            0.40 * (return_score or 0)
            + 0.35 * (stability_score or 0)
            + 0.25 * (weather_score or 0),
            1,
        )
        traffic_light = ["Rojo", "Amarillo", "Verde"][(score >= 40) + (score >= 70)]
        record.update(
            return_score=return_score,
            stability_score=stability_score,
            weather_score=weather_score,
        )
        record.update(score=score, light=traffic_light)
    return records


def with_rank_and_advice(records):
    median_cv = median(
        [
            record["mean_cv_pct"]
            for record in records
            if record["mean_cv_pct"] is not None
        ]
    )
    actions = {
        "Verde": "Priorizar siembra/comercialización",
        "Amarillo": "Monitorear y ajustar canal",
        "Rojo": "Postergar o reducir exposición",
    }
    templates = {
        "return_price": "precio PM ${return_price:,.0f} en {best_channel}",
        "mean_cv_pct": "volatilidad {volatility} (CV {mean_cv_pct:.1f}%)",
        "r2_test": "viabilidad climática {weather} (R²={r2_test:.2f})",
    }
    for rank_no, record in enumerate(
        sorted(records, key=lambda x: (-x["score"], x["product"])), 1
    ):
        labels = {
            "volatility": ["alta", "baja"][(record["mean_cv_pct"] or 0) <= median_cv],
            "weather": ["limitada", "alineada"][(record["r2_test"] or 0) >= 0.05],
        }
        applicable_templates = [
            text for metric, text in templates.items() if record[metric] is not None
        ]
        details = ", ".join(applicable_templates or ["datos insuficientes"]).format(
            **record, **labels
        )
        advice = f"{record['product']}: {details} → {actions[record['light']]}"
        yield record | {"rank_no": rank_no, "advice": advice}


def standard_scores(rows, features=WEATHER):
    values = to_matrix(rows, ["log_price", *features])
    has_variance = np.ptp(values, axis=0) > 0
    return (
        has_variance
        * (values - values.mean(axis=0))
        / np.where(has_variance, values.std(axis=0), 1)
    )


def squared_distances(points, other_points):
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ other_points.T
        + (other_points**2).sum(axis=1)
    )
    return np.maximum(sq_distances, 0)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    return sum(
        points[labels == i].var(axis=0).sum() * (labels == i).sum() for i in set(labels)
    )


def silhouette(points, labels):
    membership = labels[:, None] == np.unique(labels)
    distance_sums = np.sqrt(squared_distances(points, points)) @ membership
    cluster_sizes = membership.sum(axis=0)
    n_other_members = membership @ cluster_sizes - 1
    intra_dist = distance_sums[membership] / np.maximum(n_other_members, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return float(
        np.mean(
            (n_other_members > 0)
            * (inter_dist - intra_dist)
            / np.maximum(inter_dist, intra_dist)
        )
    )


def best_inertia(points, k, restarts=10):
    rng, inertias = np.random.default_rng(7), []
    for _ in range(restarts):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            prev_centroids = centroids
            centroids = cluster_means(points, labels)
            if np.array_equal(prev_centroids, centroids):
                break
        inertias.append(inertia(points, labels))
    return min(inertias)


def assert_good_segments(rows_by_product, segmented_rows, features=WEATHER):
    """Assert that the k-means fit is converged, near-optimal and reports the correct silhouette."""
    segments_by_id = {row["obs_id"]: row for row in segmented_rows}
    non_constant_groups = [
        group
        for group in rows_by_product.values()
        if standard_scores(group, features).any()
    ]
    assert (
        len(segmented_rows) == len(segments_by_id) == sum(map(len, non_constant_groups))
    )
    for group in non_constant_groups:
        points = standard_scores(group, features)
        labels = np.array(
            [segments_by_id[row["obs_id"]]["cluster_no"] for row in group]
        )
        k = labels.max() + 1
        fit = segments_by_id[group[0]["obs_id"]]
        assert set(labels) == set(range(fit.get("k", k)))
        mean_prices = cluster_means(to_matrix(group, ["price"]), labels)[:, 0]
        assert list(mean_prices) == sorted(mean_prices, reverse=True)
        nearest_clusters = squared_distances(
            points, cluster_means(points, labels)
        ).argmin(1)
        assert (nearest_clusters == labels).mean() >= 0.99
        assert fit["silhouette"] == pytest.approx(silhouette(points, labels), abs=0.01)
        if len(group) >= 200:
            assert inertia(points, labels) <= 1.1 * best_inertia(points, k)
