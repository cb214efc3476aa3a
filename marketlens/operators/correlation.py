"""Spearman rank correlation, exact or from binned values.

Rows are never sorted. Each variable is reduced to its distinct values, those are ranked by
running totals, and the ranks are joined back to the rows for a final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import clamp
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import with_running_totals
from marketlens.operators.staging import Staged, stage

Pair = tuple[str, str]

_BINS_PER_LOG_UNIT = 8192


def spearman(df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()) -> DataFrame:
    """Return one row (``var_a``, ``var_b``, ``n``, ``rho``) per group and pair of variables.

    Ranks are computed over the ``n`` rows where both values are non-null, and ties get their
    average rank. ``rho`` is null if either variable is constant on those rows.
    """
    counts = _count_pairwise_values(df, by, _variables(pairs), F.col("value"))
    return _correlate(df, counts, pairs, by)


def approximate_spearman(
    df: DataFrame, pairs: Sequence[Pair], tolerance: float = 0.01
) -> DataFrame:
    """Approximate :func:`spearman` over all rows to within ``tolerance``, using small rank tables.

    Values are bucketed into narrow logarithmic bins, whose number does not grow with the row count.
    The bin counts bound the error; if that bound exceeds ``tolerance``, the exact method is used.
    """
    variables = _variables(pairs)
    is_mixed = F.expr("min(value) < max(value) AS mixed")
    counts = _count_pairwise_values(df, [], variables, _log_bin("value"), is_mixed)
    if 2 * _max_rank_error(counts.frame, len(variables)) > tolerance:
        return spearman(df, pairs)
    return _correlate(
        df.withColumns({name: _log_bin(name) for name in variables}), counts, pairs, []
    )


def _variables(pairs: Sequence[Pair]) -> list[str]:
    return list(dict.fromkeys(name for pair in pairs for name in pair))


def _log_bin(name: str) -> Column:
    return F.signum(name) * F.ceil(F.log1p(F.abs(name)) * _BINS_PER_LOG_UNIT)


def _count_pairwise_values(
    df: DataFrame,
    by: Sequence[str],
    variables: Sequence[str],
    value: Column,
    *extra_aggs: Column,
) -> Staged:
    """Per variable and ``value``, count the rows where variable i is non-null as ``with_<i>``."""
    not_null_flags = [
        f"{name} IS NOT NULL AS has_{i}" for i, name in enumerate(variables)
    ]
    unpivot_expr = f"posexplode(array({', '.join(variables)})) AS (variable_no, value)"
    count_exprs = (
        F.expr(f"count_if(has_{i}) AS with_{i}") for i in range(len(variables))
    )
    non_null_df = df.selectExpr(*by, *not_null_flags, unpivot_expr).filter(
        "value IS NOT NULL"
    )
    return stage(
        non_null_df.groupBy(*by, "variable_no", value.alias("value")).agg(
            *count_exprs, *extra_aggs
        )
    )


def _centred_ranks(counts: Staged, by: Sequence[str], n_variables: int) -> Staged:
    """Compute each value's average rank minus the overall mean rank, per paired variable."""
    weight_cols = [f"with_{i}" for i in range(n_variables)]
    cumulative_df = with_running_totals(
        counts, [*by, "variable_no"], ["value"], weight_cols
    )
    ranks_sql = ", ".join(f"{w}_before + ({w} - {w}_total) / 2" for w in weight_cols)
    return stage(
        cumulative_df.selectExpr(
            *by, "variable_no", "value", f"array({ranks_sql}) AS ranks"
        )
    )


def _correlate(
    df: DataFrame, counts: Staged, pairs: Sequence[Pair], by: Sequence[str]
) -> DataFrame:
    variables = _variables(pairs)
    ranks = _centred_ranks(counts, by, len(variables))
    ranked_df = values_df = df.select(*by, *variables)
    for variable_no, name in enumerate(variables):
        # Prune ranks that no pair uses, as they would count towards the broadcast threshold.
        rank_exprs = (
            f"ranks[{i}] AS {name}_beside_{other}"
            for i, other in enumerate(variables)
            if (name, other) in pairs or (other, name) in pairs
        )
        lookup_df = ranks.frame.filter(f"variable_no = {variable_no}")
        lookup_df = lookup_df.selectExpr(*by, f"value AS {name}", *rank_exprs)
        ranked_df = lookup_join(
            ranked_df, ranks.derive(lookup_df), [*by, name], key_source=values_df
        )

    def build_sums_sql(a: str, b: str) -> str:
        x, y = f"{a}_beside_{b}", f"{b}_beside_{a}"
        squares = f"sum(nvl2({y}, {x} * {x}, 0D)) * sum(nvl2({x}, {y} * {y}, 0D))"
        products = f"count({x} * {y}) AS n, sum({x} * {y}) AS products"
        return (
            f"struct('{a}' AS var_a, '{b}' AS var_b, {products}, {squares} AS squares)"
        )

    pair_sums = F.expr(
        f"array({', '.join(build_sums_sql(*pair) for pair in pairs)}) AS pairs"
    )
    rho = clamp(F.try_divide("products", F.sqrt("squares")), F.lit(-1.0), F.lit(1.0))
    per_pair_df = ranked_df.groupBy(*by).agg(pair_sums).select(*by, F.inline("pairs"))
    return per_pair_df.select(*by, "var_a", "var_b", "n", rho.alias("rho"))


def _max_rank_error(bins_df: DataFrame, n_variables: int) -> float:
    """Return the largest possible angle between any variable's exact and binned rank vectors.

    Tying m distinct values removes (m^3 - m) / 12 from the ranks' sum of squares. A correlation
    is a cosine, so it changes by at most the sum of its two variables' angles.
    """

    def compute_angle(bin_size: Column) -> Column:
        lost_ss = F.sum(F.when(F.col("mixed"), bin_size**3 - bin_size).otherwise(0))
        retained_ss = F.greatest(F.sum(bin_size) ** 3 - F.sum(bin_size**3), F.lit(0))
        return F.atan2(F.sqrt(lost_ss), F.sqrt(retained_ss))

    angles = F.array(
        *(compute_angle(F.col(f"with_{i}")) for i in range(n_variables))
    ).alias("angles")
    per_variable = bins_df.groupBy("variable_no").agg(angles).collect()
    return max((max(row.angles) for row in per_variable), default=0.0)
