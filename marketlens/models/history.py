"""Expanding-window temporal splits at each month end, at a cost linear in the history length.

Each product's rows, ordered by date and id, are aggregated once into cumulative moments. Each
month's training set is then a prefix, and its test set is the difference of two prefixes. Window
partitions hold one row per day or month, so their size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.models.splits import train_size
from marketlens.operators.joins import lookup_join
from marketlens.operators.moments import compute_moments, pairs
from marketlens.operators.ordering import with_row_number
from marketlens.operators.staging import Staged, stage

_PRODUCT_DAY_KEYS = ["product", "obs_date"]


def _find_split_points(daily_moments: DataFrame, min_rows: int) -> DataFrame:
    """Return cumulative ``n_rows``, ``n_train`` and the split point per product and ``month``.

    The training set ends after the first ``n_in_day`` rows of ``obs_date``.
    """
    date_window = Window.partitionBy("product").orderBy("obs_date")
    days = daily_moments.withColumn("n_rows", F.sum("n").over(date_window))
    by_month = days.groupBy("product", F.trunc("obs_date", "month").alias("month"))
    month_ends = by_month.agg(F.max("n_rows").alias("n_rows")).filter(
        F.col("n_rows") >= min_rows
    )
    day_starts = days.select("product", F.expr("n_rows - n AS position"), "obs_date")
    boundaries = month_ends.withColumn("position", train_size("n_rows")).unionByName(
        day_starts, True
    )
    position_window = Window.partitionBy("product").orderBy("position", "obs_date")
    split_day = F.max(
        F.when(F.col("month").isNull(), F.struct("obs_date", "position"))
    ).over(position_window)
    return (
        boundaries.withColumn("day", split_day)
        .filter("month IS NOT NULL")
        .selectExpr(
            "product",
            "month",
            "n_rows",
            "position AS n_train",
            "day.obs_date",
            "position - day.position AS n_in_day",
        )
    )


def _split_daily_moments(
    df: DataFrame,
    variables: Sequence[str],
    daily_moments: DataFrame,
    split_points: Staged,
) -> DataFrame:
    """Return the daily moments, subdividing each day at any split points it contains."""
    split_offsets = split_points.derive(
        split_points.frame.groupBy(*_PRODUCT_DAY_KEYS).agg(
            F.collect_set("n_in_day").alias("cuts")
        )
    )
    boundary_rows = lookup_join(
        df.select(*_PRODUCT_DAY_KEYS, "obs_id", *variables),
        split_offsets,
        _PRODUCT_DAY_KEYS,
        "inner",
    )
    numbered = with_row_number(
        stage(boundary_rows), _PRODUCT_DAY_KEYS, ["obs_id"], "seq_no"
    )
    labelled = numbered.withColumn(
        "piece", F.expr("size(filter(cuts, cut -> cut < seq_no))")
    )
    whole_days = (
        lookup_join(daily_moments, split_offsets, _PRODUCT_DAY_KEYS)
        .filter("cuts IS NULL")
        .drop("cuts")
    )
    return compute_moments(
        labelled, [*_PRODUCT_DAY_KEYS, "piece"], variables
    ).unionByName(whole_days, allowMissingColumns=True)


def _compute_prefix_sums(partial_moments: DataFrame, n_variables: int) -> DataFrame:
    """Compute sums over each product's first ``n`` rows, at the end of every whole or partial day.

    For numerical stability, values are centred on ``origin``, the means of the first such day.
    ``steady`` is the row count after which each variable stays constant at its ``latest`` value.
    """
    date_window = Window.partitionBy("product").orderBy("obs_date", "piece")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    with_origin = partial_moments.withColumns(
        {
            "origin": F.first("means").over(cumulative_window),
            "before": F.lag("means").over(date_window),
            "through": F.sum("n").over(cumulative_window),
        }
    )
    deltas = [f"(means[{i}] - origin[{i}])" for i in range(n_variables)]
    index_pairs = pairs(n_variables)
    sums = (f"sum(n * {deltas[i]})" for i in range(n_variables))
    cross_products = (
        f"sum(products[{k}] + n * {deltas[i]} * {deltas[j]})"
        for k, (i, j) in enumerate(index_pairs)
    )
    constant_after = (
        f"max(CASE WHEN products[{index_pairs.index((i, i))}] > 0 THEN through"
        f" WHEN means[{i}] != before[{i}] THEN through - n ELSE 0 END)"
        for i in range(n_variables)
    )
    cumulative_cols = (
        F.array(*(F.expr(expr).over(cumulative_window) for expr in exprs)).alias(name)
        for name, exprs in {
            "sums": sums,
            "squares": cross_products,
            "steady": constant_after,
        }.items()
    )
    base_cols = F.col("through").alias("n"), "origin", F.col("means").alias("latest")
    return with_origin.select("product", *base_cols, *cumulative_cols)


def _moments_between(start: str | None, end: str, n_variables: int) -> str:
    """Build SQL for the moments of the rows in prefix ``end`` but not in prefix ``start``."""

    def diff_sql(field: str) -> str:
        return f"({end}.{field} - {start}.{field})" if start else f"{end}.{field}"

    n = diff_sql("n")
    sums = [diff_sql(f"sums[{i}]") for i in range(n_variables)]
    varies = [f"{end}.steady[{i}] > {end}.n - {n}" for i in range(n_variables)]
    means = (
        f"if({varies[i]}, {end}.origin[{i}] + {sums[i]} / {n}, {end}.latest[{i}])"
        for i in range(n_variables)
    )
    cross_products = (
        f"if({varies[i]} AND {varies[j]}, {diff_sql(f'squares[{k}]')} - {sums[i]} * {sums[j]} / {n}, 0)"
        for k, (i, j) in enumerate(pairs(n_variables))
    )
    means = ", ".join(means)
    cross_products = ", ".join(cross_products)
    return f"struct({n} AS n, array({means}) AS means, array({cross_products}) AS products)"


def monthly_split_moments(
    df: DataFrame, variables: Sequence[str], min_rows: int
) -> DataFrame:
    """Compute ``train`` and ``test`` moments over each product's rows up to each ``month`` end.

    A month is included only if the product has rows in it and at least ``min_rows`` rows to date.
    """
    daily_moments = stage(compute_moments(df, _PRODUCT_DAY_KEYS, variables)).frame
    n_variables = len(variables)
    split_points = stage(_find_split_points(daily_moments, min_rows))
    prefix_sums = _compute_prefix_sums(
        _split_daily_moments(df, variables, daily_moments, split_points), n_variables
    )

    prefix_lengths = split_points.frame.select(
        "product", "month", F.expr("explode(array(n_train, n_rows)) AS n")
    )
    by_month = lookup_join(
        prefix_sums, prefix_lengths, ["product", "n"], "inner"
    ).groupBy("product", "month")
    prefix = F.struct(*prefix_sums.drop("product").columns)
    monthly_prefixes = by_month.agg(
        F.min_by(prefix, "n").alias("trained"), F.max_by(prefix, "n").alias("whole")
    )
    return monthly_prefixes.selectExpr(
        "product",
        "month",
        f"{_moments_between(None, 'trained', n_variables)} AS train",
        f"{_moments_between('trained', 'whole', n_variables)} AS test",
    )
