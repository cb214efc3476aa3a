"""Per-product 80/20 train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import moments
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import Order, with_row_number
from marketlens.operators.staging import stage
from marketlens.selection import Period

TRAIN_PERCENT = 80


def train_size(count_col: str) -> Column:
    """Return the training set size for the row count in ``count_col``.

    With two or more rows, at least one is held out for testing. A single row goes to training.
    """
    return F.expr(f"greatest(1, {count_col} * {TRAIN_PERCENT} DIV 100)")


def _split_by_order(df: DataFrame, order: Order) -> DataFrame:
    numbered = with_row_number(df, ["product"], order, "seq_no", group_size="n_rows")
    with_train_size = numbered.withColumn("n_train", train_size("n_rows")).drop(
        "n_rows"
    )
    return with_train_size.withColumn(
        "split_name", F.expr("if(seq_no <= n_train, 'train', 'test')")
    )


def temporal_split(df: DataFrame) -> DataFrame:
    """Add ``seq_no``, ``n_train`` and ``split_name``; train on the oldest rows by date and id."""
    return _split_by_order(df, ["obs_date", "obs_id"])


def shuffled_split(df: DataFrame, seed: int = 42) -> DataFrame:
    """Like :func:`temporal_split`, in a pseudo-random order that depends only on id and seed."""
    return _split_by_order(df, [F.xxhash64(F.lit(seed), "obs_id"), "obs_id"])


def split_moments(
    df: DataFrame, variables: Sequence[str], periods: Sequence[Period], min_rows: int
) -> DataFrame:
    """Compute the train and test moments of the temporal split, per period and product.

    Rows are pre-aggregated into daily moments and whole days are assigned to train or test. Only
    the day containing the split point is re-read and sorted, avoiding a full sort per product.

    Columns: ``period`` (an index into ``periods``), ``product``, the moments structs ``train``
    and ``test``, and ``last_trained``, the date and id of the last training row.
    """
    day_keys = ["product", "obs_date"]
    group_keys = ["period", "product"]
    last_id = F.max("obs_id").alias("obs_id")
    daily_moments = stage(
        moments.compute_moments(df, day_keys, variables, last_id)
    ).frame

    period_indices = F.array(
        *(F.when(period.covers(), i) for i, period in enumerate(periods))
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("obs_date")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = (
        daily_moments.withColumns(
            {"year_num": F.year("obs_date"), "month_num": F.month("obs_date")}
        )
        .withColumn("period", F.explode(period_indices))
        .filter("period IS NOT NULL")
        .withColumns(
            {
                "so_far": F.sum("n").over(cumulative_window),
                "n_rows": F.sum("n").over(full_window),
            }
        )
        .filter(F.col("n_rows") >= min_rows)
        .withColumn("n_to_train", train_size("n_rows") - F.col("so_far") + F.col("n"))
    )
    is_boundary_day = F.expr("0 < n_to_train AND n_to_train < n")
    whole_days = days.filter(~is_boundary_day).withColumn(
        "trains", F.col("n_to_train") > 0
    )

    boundary_days = days.filter(is_boundary_day).select(
        "period", *day_keys, "n_to_train"
    )
    boundary_rows = stage(
        lookup_join(
            df.select(*day_keys, "obs_id", *variables), boundary_days, day_keys, "inner"
        )
    )
    numbered = with_row_number(boundary_rows, group_keys, ["obs_id"], "seq_no")
    numbered = numbered.withColumn("trains", F.expr("seq_no <= n_to_train"))
    partial_days = moments.compute_moments(
        numbered, ["period", *day_keys, "trains"], variables, last_id
    )

    partial_moments = partial_days.union(
        whole_days.select(*partial_days.columns)
    ).repartition(*group_keys)
    last_row = F.expr("max(struct(obs_date, obs_id)) AS last_row")
    merged_moments = moments.merge_moments(
        partial_moments, [*group_keys, "trains"], len(variables), last_row
    )
    moments_struct = f"struct({', '.join(moments.COLUMNS)})"
    return merged_moments.groupBy(*group_keys).agg(
        F.expr(f"first({moments_struct}) FILTER (WHERE trains) AS train"),
        F.expr(f"first({moments_struct}) FILTER (WHERE NOT trains) AS test"),
        F.expr("first(last_row) FILTER (WHERE trains) AS last_trained"),
    )
