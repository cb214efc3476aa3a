"""K-means for every group and every candidate k at once.

Spark ML fits one model per call and computes silhouettes using squared distance. This operator
fits all groups in shared passes over their blocks. The steps are the same for any group size:

1. Initialise the restarts from a summary of all rows as weighted cells.
2. Run Lloyd's algorithm over all rows, keeping the better half of the restarts after each
   iteration, until one converges.
3. Summarise each fit's clusters as separate cells to get the cluster sizes and inertia.
4. Compute every row's silhouette against those cells.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.numerics import cells, lloyd
from marketlens.operators.blocks import Blocks, IterativeStep


@dataclass(frozen=True)
class KMeansSettings:
    """Settings for grouped k-means.

    A fit converges when an iteration reassigns at most ``settled_share`` of the group's rows.
    Failing to converge within ``max_passes`` is an error. ``start_cells`` is the size of a
    group's summary for initialisation, and ``score_cells`` is the size of a fit's summary for
    silhouette scoring.
    """

    max_k: int = 7
    restarts: int = 10
    seed: int = 42
    settled_share: float = 0.002
    max_passes: int = 500
    block_rows: int = 65_536
    fan_in: int = 32
    start_cells: int = 256
    score_cells: int = 512


def grouped_kmeans(
    df: DataFrame, feature_cols: Sequence[str], n_rows: int, settings: KMeansSettings
) -> DataFrame:
    """Fit every k from 2 up to ``max_k``, capped at the group's number of distinct points.

    ``df`` must have the layout that :class:`Blocks` expects and a ``payload`` column, which is
    averaged per cluster but not used as a feature. The result has ``group``, ``k``, ``n``,
    ``inertia``, ``silhouette``, ``chosen`` (the best silhouette, the smaller k on a tie), and
    the arrays ``centres`` (flattened in row-major order), ``sizes`` and ``payload_means``.
    """

    def build_result_rows(state):
        fits, silhouette_sums = state
        for i, (centres, summary) in enumerate(fits):
            sizes, payload_means, inertia = cells.cluster_totals(summary)
            scores = np.round(silhouette_sums / sizes.sum(), 9)
            metrics = inertia, scores[i], i == scores.argmax()
            yield len(
                centres
            ), sizes.sum(), *metrics, centres.ravel(), sizes, payload_means

    schema = """
        k int, n bigint, inertia double, silhouette double, chosen boolean,
        centres array<double>, sizes array<bigint>, payload_means array<double>
    """
    # Casting to single precision drops floating-point noise, so reruns are reproducible.
    values = [F.col("payload"), *(F.col(name).cast("float") for name in feature_cols)]
    blocks = Blocks(df, values, n_rows, settings.block_rows)
    steps = [
        _build_init_step(settings),
        _build_convergence_step(settings),
        _build_summary_step(settings),
        _build_scoring_step(settings),
    ]
    return blocks.run(steps, build_result_rows, schema, settings.max_passes)


def nearest_centre(centres_col: str, feature_cols: Sequence[str], max_k: int) -> Column:
    """Return the index of the row's nearest centre in the array column ``centres_col``."""

    def squared_distance_sql(i: int) -> str:
        terms = enumerate(feature_cols, start=i * len(feature_cols))
        return " + ".join(
            f"pow(float({name}) - get({centres_col}, {pos}), 2)" for pos, name in terms
        )

    distances = f"array({', '.join(squared_distance_sql(i) for i in range(max_k))})"
    return F.expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _build_init_step(settings: KMeansSettings) -> IterativeStep:
    max_cells = settings.start_cells
    max_k = settings.max_k
    restarts, seed = settings.restarts, settings.seed

    def update(summary, _):
        distinct_cells = cells.compress_cells(summary, max_cells)
        k_values = range(2, min(max_k, distinct_cells.shape[1]) + 1)
        return [lloyd.start(distinct_cells, k, restarts, seed) for k in k_values], True

    return IterativeStep(
        lambda block, _: cells.from_rows(block[0], block[1:]),
        lambda summaries: cells.union_cells(summaries, max_cells),
        update,
        settings.fan_in,
    )


def _build_convergence_step(settings: KMeansSettings) -> IterativeStep:
    tolerance = settings.settled_share

    def summarise(block, searches):
        points = lloyd.PreparedPoints(block[1:])
        return [points.tally(search) for search in searches if "settled" not in search]

    def combine(summaries):
        return [lloyd.merge_cluster_stats(stats) for stats in zip(*summaries)]

    def update(cluster_stats, searches):
        stats_iter = iter(cluster_stats)
        updated = [
            (
                s
                if "settled" in s
                else lloyd.advance_search(s, next(stats_iter), tolerance)
            )
            for s in searches
        ]
        return updated, all("settled" in search for search in updated)

    # Cluster statistics are much smaller than cells, so they can be merged with a higher fan-in.
    return IterativeStep(summarise, combine, update, settings.fan_in**2)


def _build_summary_step(settings: KMeansSettings) -> IterativeStep:
    max_cells = settings.score_cells

    def summarise(block, searches):
        assignments = (
            lloyd.find_nearest_centres(block[1:], search["settled"])[0]
            for search in searches
        )
        return [cells.from_rows(block[0], block[1:], labels) for labels in assignments]

    def combine(summaries):
        return [
            cells.union_cells(fit_summaries, max_cells)
            for fit_summaries in zip(*summaries)
        ]

    def update(summaries, searches):
        return [
            (search["settled"], summary) for search, summary in zip(searches, summaries)
        ], True

    return IterativeStep(summarise, combine, update, settings.fan_in)


def _build_scoring_step(settings: KMeansSettings) -> IterativeStep:
    def summarise(block, fits):
        points = block[1:]
        return [
            cells.silhouette_sum(points, lloyd.find_nearest_centres(points, c)[0], s)
            for c, s in fits
        ]

    def update(silhouette_sums, fits):
        return (fits, silhouette_sums), True

    return IterativeStep(
        summarise, lambda sums: np.sum(sums, axis=0), update, settings.fan_in**2
    )
