"""Language model scoring by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform estimate with the maximum-likelihood estimates of each
n-gram order. The weights are bucketed by the longest context seen in training and the floor of
log2 of its count. They are learned by expectation-maximisation (EM) on leave-one-out counts: each
training document is held out in turn and predicted from the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.ngrams import Block, CorpusSize, CountedCorpus, Counts

_POWERS = 64
_LEVELS_PER_HALVING = 2
_LEVELS = _POWERS * _LEVELS_PER_HALVING
_MAX_ITERATIONS = 2_000
_TOLERANCE = 1e-9
_SCORES_SCHEMA = """
    doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double
"""


def _estimate_probabilities(
    block: Block, counts: list[np.ndarray], n_tokens: np.ndarray | int, n_documents: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and maximum-likelihood estimates from its n-gram counts.

    A context is the (n-1)-gram ending at the previous token, so it needs no separate count.
    """
    buckets = np.zeros(len(counts[0]), np.int32)
    estimates = []
    context_count = np.broadcast_to(n_tokens, len(buckets))
    for n, count in enumerate(counts, start=1):
        estimates.append(count / np.maximum(context_count, 1))
        np.copyto(
            buckets,
            n * _POWERS + np.frexp(context_count)[1] - 1,
            where=context_count > 0,
        )
        context_count = block.shifted(count, n_documents)
    return buckets, estimates


def _aggregate_held_out_estimates(
    block: Block, counts: Counts, size: CorpusSize
) -> pa.Table:
    """Compute leave-one-document-out estimates for training tokens and aggregate them into cells.

    Estimates are quantised on a log scale in steps of sqrt(2), which bounds the number of cells
    regardless of corpus size.
    """
    doc_index = block.by_token(np.arange(len(block.lengths)))
    held_out = []
    for totals, slots in counts:
        doc_ngram_keys = doc_index * len(totals) + slots
        _, inverse, doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        held_out.append(totals[slots] - doc_counts[inverse])
    n_remaining = size.tokens - block.by_token(block.lengths)
    buckets, estimates = _estimate_probabilities(
        block, held_out, n_remaining, size.documents - 1
    )

    is_training = block.by_token(block.trains)
    columns = {"bucket": buckets[is_training]}
    cell = 0
    for n, estimate in enumerate(estimates, start=1):
        columns[f"p{n}"] = estimate[is_training]
        neg_log_prob = -np.log2(np.maximum(columns[f"p{n}"], 2.0 ** (1 - _POWERS)))
        cell = cell * _LEVELS + (neg_log_prob * _LEVELS_PER_HALVING).astype(np.int64)
    sums = [(name, "sum") for name in columns if name != "bucket"]
    cells = pa.table({**columns, "cell": cell}).group_by(
        ["bucket", "cell"], use_threads=False
    )
    return cells.aggregate([([], "count_all"), *sums])


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights to ``estimates`` (events x components) using EM.

    A pseudo-count of one keeps every weight positive.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected = weights * (counts / (estimates @ weights) @ estimates) + 1
        previous = weights
        weights = expected / expected.sum()
        if np.abs(weights - previous).max() < _TOLERANCE:
            break
    return weights


def learn_weights(corpus: CountedCorpus) -> DataFrame:
    """Learn the ``weights`` per ``bucket`` from all training tokens, uniform component first.

    Bucket 64 * n + k contains the tokens whose longest seen context is that of the n-gram, with a
    context count in [2 ** k, 2 ** (k + 1)).
    """
    size = corpus.size
    sums = [f"p{n}_sum" for n in range(1, corpus.order + 1)]

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        counts = cells["count_all"].to_numpy()
        ngram_order = cells["bucket"][0].as_py() // _POWERS
        uniform = np.full(len(counts), 1 / (size.words + 1))
        means = (cells[name].to_numpy() / counts for name in sums[:ngram_order])
        weights = fit_mixture_weights(np.column_stack([uniform, *means]), counts)
        return pa.table({"bucket": cells["bucket"][:1], "weights": [weights]})

    schema = ", ".join(
        ["bucket int, cell long, count_all long", *(f"{s} double" for s in sums)]
    )
    cells = corpus.map_blocks(
        lambda block, counts: _aggregate_held_out_estimates(block, counts, size), schema
    )
    totals = cells.groupBy("bucket", "cell").agg(
        *(F.sum(c).alias(c) for c in ["count_all", *sums])
    )
    return totals.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket int, weights array<double>"
    )


def _build_weight_table(weights: dict[int, list[float]], order: int) -> np.ndarray:
    """Build the components x buckets weight table.

    A bucket with no learned weights falls back to the nearest bucket of the same n-gram order.
    """
    table = np.zeros((order + 1, (order + 1) * _POWERS))
    for bucket in range(table.shape[1]):
        n = bucket // _POWERS
        nearest = sorted((abs(b - bucket), b) for b in weights if b // _POWERS == n)
        table[: n + 1, bucket] = weights[nearest[0][1]] if nearest else 1 / (n + 1)
    return table


def score_documents(corpus: CountedCorpus, weights: DataFrame) -> DataFrame:
    """Return one row per corpus row, with the log10 probability of its full text as ``score``.

    ``n_known`` counts the tokens seen in training; all others map to a single unknown token.
    ``unigram_score`` is a baseline score from a unigram model with add-one smoothing. A null or
    empty text consists of only the end marker. Rows with null or duplicate ids are counted and
    scored normally. With no training data, every token is unknown and both scores are 0.
    """
    size, order = corpus.size, corpus.order

    def score_block(block: Block, counts: Counts) -> pa.Table:
        table = _build_weight_table(dict(block.row["weights"][0].as_py()), order)
        frequencies = [totals[slots] for totals, slots in counts]
        buckets, estimates = _estimate_probabilities(
            block, frequencies, size.tokens, size.documents
        )
        probs = sum(
            w[buckets] * p for w, p in zip(table, [1 / (size.words + 1), *estimates])
        )
        unigram_probs = (frequencies[0] + 1) / (size.tokens + size.words + 1)
        scores = {
            "doc_id": block.doc_ids,
            "trained": block.trains,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                frequencies[0] > 0, block.starts, dtype=np.int64
            ),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(np.log10(probs), block.starts),
        }
        return pa.table(scores)

    weight_map = weights.agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "weights")))
    )
    return corpus.map_blocks(score_block, _SCORES_SCHEMA, weights=weight_map.scalar())
