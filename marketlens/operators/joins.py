"""Skew-aware joins between a derived lookup table and a much larger fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.staging import Staged, stage
from marketlens.session import get_broadcast_threshold, get_shuffle_partitions

_SAMPLES_PER_TASK = 1000


def lookup_join(
    facts_df: DataFrame,
    lookup: DataFrame | Staged,
    join_keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left- or inner-join ``lookup`` to ``facts_df`` using null-safe key equality.

    The lookup is staged to measure its size. Within the broadcast threshold the facts are not
    shuffled at all. Above it both sides are, and hot keys are salted across several tasks.
    In a chain of lookups, ``key_source`` supplies a cheaper DataFrame with the facts' join keys.
    """
    broadcast_threshold = get_broadcast_threshold(facts_df.sparkSession)
    staged = lookup if isinstance(lookup, Staged) else stage(lookup)
    if staged.size > broadcast_threshold and not staged.exact:
        staged = stage(staged.frame)
    if staged.size <= broadcast_threshold:
        return _join(facts_df, F.broadcast(staged.frame), join_keys, how)

    hot_keys_df = F.broadcast(
        _find_hot_keys(
            facts_df if key_source is None else key_source, join_keys, staged.rows
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    lookup_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    # Salting by input partition reads no extra column and is deterministic across task retries.
    fact_salt = F.spark_partition_id() % n_salts
    salted_df = (
        _join(facts_df, hot_keys_df, join_keys, "left")
        .withColumn("_salt", fact_salt)
        .drop("_salts")
    )
    replicated_df = (
        _join(staged.frame, hot_keys_df, join_keys, "left")
        .withColumn("_salt", lookup_salts)
        .drop("_salts")
    )
    return _join(salted_df, replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), F.expr(condition), how
    )
    return joined_df.drop(*right_keys.values())


def _find_hot_keys(
    facts_df: DataFrame, join_keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Return keys with more rows than half an average partition, and the number of salts for each.

    At most two keys per shuffle partition can qualify, so the result is safe to broadcast. At high
    cardinality the counts are sampled, which affects the join's balance but never its result.
    """
    n_partitions = get_shuffle_partitions(facts_df.sparkSession)
    sample_df = facts_df.select(*join_keys).sample(
        min(1.0, _SAMPLES_PER_TASK * n_partitions / n_keys), seed=0
    )
    counts = stage(
        sample_df.groupBy(*join_keys).agg(F.count("*").alias("_n")), n=F.sum("_n")
    )
    skew_threshold = max((counts.totals["n"] or 0) / (2 * n_partitions), 1)
    n_salts = F.ceil(F.col("_n") / skew_threshold).cast("int")
    return counts.frame.filter(F.col("_n") > skew_threshold).select(
        *join_keys, n_salts.alias("_salts")
    )
