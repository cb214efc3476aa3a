"""Temperature-based source mixing, using only native Spark expressions.

A source with a share p of all tokens gets a weight proportional to p ** exponent. Exponent 1
preserves the corpus distribution and 0 weights sources uniformly. Each source is hashed into
blocks, which are reshuffled every epoch and sampled until the source's token budget is exhausted.
The schedule has a row per block rather than per document, so it stays small at any corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import WORD, sortable_id, text_or_empty
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import with_running_totals
from marketlens.operators.staging import stage

_BISECTIONS_PER_PASS = 7
_PASSES = 3
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the source distribution and the number of tokens to sample.

    The mixture is the most uniform one whose normalized entropy is at most ``entropy`` and in
    which no source is read more than ``max_epochs`` times. A corpus already above the entropy limit
    keeps its shares. ``budget`` is the number of tokens to sample, as a multiple of the corpus size.
    """

    entropy: float = 1.0
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and at most max_epochs")


def estimate_token_count() -> Column:
    """Estimate a document's token count as its word count plus one end-of-document token."""
    return (F.regexp_count(text_or_empty(), F.lit(WORD)) + 1).cast("long")


def _bisect_exponent(shares: DataFrame, target: MixTarget) -> Row:
    """Find the smallest ``exponent`` that meets the target, and its normalizing sum ``total``.

    Each pass over the sources evaluates all candidates for the next several bisection steps.
    """
    raw_weight = F.pow("share", "exponent")
    aggregations = (
        F.sum(raw_weight).alias("total"),
        F.sum(raw_weight * F.log(raw_weight)).alias("log_sum"),
        F.max(raw_weight / F.col("share")).alias("boost"),
        F.count("*").alias("n"),
    )

    def meets_target(point: Row) -> bool:
        entropy = math.log(point.total) - point.log_sum / point.total
        epochs = target.budget * point.boost / point.total
        within_entropy_limit = (
            entropy <= target.entropy * math.log(point.n) + _TOLERANCE
        )
        return within_entropy_limit and epochs <= target.max_epochs + _TOLERANCE

    low = 0.0
    high = 1.0
    n_steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        steps = shares.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(n_steps)))
        )
        candidates = steps.withColumn(
            "exponent", low + (high - low) * F.col("step") / n_steps
        )
        points = sorted(candidates.groupBy("exponent").agg(*aggregations).collect())
        best_idx = bisect_left(points, True, hi=n_steps, key=meets_target)
        if not best_idx or not meets_target(points[best_idx]):
            break
        low = points[best_idx - 1].exponent
        high = points[best_idx].exponent
    return points[best_idx]


def compute_source_weights(sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute per-source tokens, share, exponent, weight and budget from (``source``, ``tokens``)."""
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    sources = stage(totals, corpus=F.sum("tokens"))
    corpus_tokens = sources.totals["corpus"] or 1
    shares = sources.frame.withColumn("share", F.col("tokens") / corpus_tokens)
    solution = (
        _bisect_exponent(shares, target)
        if sources.rows
        else Row(exponent=1.0, total=1.0)
    )
    weight = F.pow("share", F.lit(solution.exponent)) / solution.total
    budget = F.least(
        F.round(weight * target.budget * corpus_tokens),
        F.col("tokens") * target.max_epochs,
    )
    new_columns = {
        "exponent": F.lit(solution.exponent),
        "weight": weight,
        "budget": budget.cast("long"),
    }
    return shares.withColumns(new_columns)


def _schedule_block_visits(sizes: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Build the block schedule. A source's last visit includes only documents up to ``last_draw``."""
    blocks = stage(
        sizes.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    ).frame
    weights = compute_source_weights(blocks, target).withColumnRenamed(
        "tokens", "source_tokens"
    )
    epochs = F.explode(F.expr("sequence(0, int((budget - 1) div source_tokens))"))
    visits = lookup_join(blocks, weights.filter("budget > 0"), ["source"], "inner")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64("source", "epoch", "block", F.lit(seed)), "block"
    )
    cumulative_tokens = F.col("epoch") * F.col("source_tokens") + F.sum("tokens").over(
        epoch_window
    )
    remaining_budget = F.col("budget") - cumulative_tokens + F.col("tokens")
    visits = stage(
        visits.withColumn("epoch", epochs)
        .withColumn("left", remaining_budget)
        .filter("left > 0")
    )

    partial_visits = visits.frame.filter("left < tokens").select(
        "source", "block", "left"
    )
    boundary_docs = lookup_join(
        sizes, visits.derive(partial_visits), ["source", "block"], "inner"
    )
    draws = stage(
        boundary_docs.groupBy("source", "left", "draw").agg(
            F.sum("tokens").alias("tokens")
        )
    )
    running_totals = with_running_totals(draws, ["source"], ["draw"], ["tokens"])
    within_budget = running_totals.filter("tokens_before + tokens / 2 <= left").groupBy(
        "source"
    )
    schedule = lookup_join(
        visits.frame, within_budget.agg(F.max("draw").alias("last_draw")), ["source"]
    )
    return schedule.selectExpr(
        "source",
        "block",
        "left >= tokens AS whole",
        "last_draw",
        "struct(epoch, block, 1 - left / budget AS position, weight, exponent) AS visit",
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    n_blocks: int = 256,
    seed: int = 0,
    visit_into: str | None = None,
) -> DataFrame:
    """Resample ``docs``, returning each row once per epoch in which it is sampled.

    Every ``source`` meets its budget to within half a document. Null counts as a separate source.
    ``tokens`` gives a document's size, at least 1, and defaults to :func:`estimate_token_count`.
    Rows with the same source, ``doc_id`` (including null) and text are sampled as one document.

    ``visit_into`` names an output struct column holding ``epoch``, ``block``, the source's
    ``weight``, the ``exponent``, and ``position``: the fraction of the source's budget consumed
    before the block. Sorting by position interleaves the sources according to their weights.
    """
    sample_hash = F.xxhash64(sortable_id(), text_or_empty(), F.lit(seed))
    hashed_docs = docs.select(
        F.col("source").cast("string"),
        sample_hash.alias("draw"),
        F.pmod(sample_hash, F.lit(n_blocks)).alias("block"),
        F.greatest(
            estimate_token_count() if tokens is None else tokens, F.lit(1)
        ).alias("tokens"),
        F.struct("*").alias("row"),
    )
    sizes = stage(hashed_docs.drop("row")).frame
    schedule = _schedule_block_visits(sizes, target, seed)
    scheduled_docs = lookup_join(
        hashed_docs, schedule, ["source", "block"], "inner", key_source=sizes
    )
    row = (
        F.col("row").withField(visit_into, F.col("visit"))
        if visit_into
        else F.col("row")
    )
    return (
        scheduled_docs.filter("whole OR draw <= last_draw")
        .select(row.alias("row"))
        .select("row.*")
    )
