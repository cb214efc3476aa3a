"""Exact running totals, row numbers and previous non-null values over groups of any size.

A plain window sorts each group in one task, so it is used only when the largest group is known
to fit in one. Otherwise the rows are range-partitioned into slices of roughly equal size and the
windows run per slice. Each slice starts with a carry-in row that aggregates the preceding slices.
The slice boundaries only affect load balancing, never the result.

``order`` columns sort ascending with nulls first and must uniquely identify rows within a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketlens.operators.staging import Staged, with_columns_evaluated_once
from marketlens.session import get_rows_per_task, get_shuffle_partitions

Order = Sequence[Column | str]

_SAMPLES_PER_SLICE = 20
_SLICES_PER_TASK = 4


def _sort_key(columns: Order) -> Column:
    exprs = (F.col(column) if isinstance(column, str) else column for column in columns)
    return F.struct(*(column.alias(f"k{i}") for i, column in enumerate(exprs)))


def _check_group_sizes(
    table: DataFrame | Staged, group_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``(df, row count)`` if any group is too large for one task, else ``(df, 0)``."""
    df = table.frame if isinstance(table, Staged) else table
    rows_per_task = get_rows_per_task(df.sparkSession)
    if isinstance(table, Staged) and table.rows <= rows_per_task:
        return df, 0
    n_rows, max_group_size = (
        df.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    return df, n_rows if n_rows and max_group_size > rows_per_task else 0


def _assign_slices(
    df: DataFrame, group_cols: Sequence[str], order: Order, n_rows: int
) -> DataFrame:
    """Add ``_slice``, found by binary search, and ``_is_cut`` for groups that span slices.

    The boundaries are a literal in the plan, so slice assignment is stable across task retries.
    Their number is bounded by the shuffle partition count, regardless of data volume.
    """
    spark = df.sparkSession
    n_tasks = min(
        math.ceil(n_rows / get_rows_per_task(spark)), get_shuffle_partitions(spark)
    )
    n_slices = _SLICES_PER_TASK * n_tasks
    keyed_df = df.withColumns(
        {"_key": _sort_key([*group_cols, *order]), "_slice": F.lit(0)}
    )
    sample_df = keyed_df.select("_key").sample(
        min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows), seed=0
    )
    stride = max(min(_SAMPLES_PER_SLICE, n_rows // n_slices), 1)
    boundary_keys = F.filter(
        F.sort_array(F.collect_list("_key")), lambda _, i: (i + 1) % stride == 0
    )
    boundaries_json, n_boundaries = sample_df.agg(
        F.to_json(boundary_keys), F.size(boundary_keys)
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(keyed_df.schema["_key"].dataType)
    )

    slice_id = F.col("_slice")
    for bit in reversed(range(n_boundaries.bit_length())):
        boundary_reached = F.get(boundaries, slice_id + (2**bit - 1)) <= F.col("_key")
        keyed_df = keyed_df.withColumn(
            "_slice", slice_id + F.when(boundary_reached, 2**bit).otherwise(0)
        )

    def is_same_group(boundary: Column) -> Column:
        return _sort_key(
            [boundary[f"k{i}"] for i in range(len(group_cols))]
        ) == _sort_key(group_cols)

    spans_slices = is_same_group(F.get(boundaries, slice_id - 1)) | is_same_group(
        F.get(boundaries, slice_id)
    )
    return with_columns_evaluated_once(keyed_df, _is_cut=spans_slices).drop("_key")


def _preceding_rows_window(group_cols: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_scan(
    table: DataFrame | Staged,
    group_cols: Sequence[str],
    order: Order,
    apply_window: Callable[[DataFrame, WindowSpec], DataFrame],
    slice_aggs: Sequence[Column],
    carry_in_exprs: Sequence[str],
) -> DataFrame:
    """Call ``apply_window`` with a window over the preceding rows of each group.

    ``slice_aggs`` reduces each slice to one row, and ``apply_window`` also runs over those rows.
    ``carry_in_exprs`` is the SQL that builds each slice's carry-in row from that result.
    """
    df, n_rows = _check_group_sizes(table, group_cols)
    if not n_rows:
        return apply_window(df, _preceding_rows_window(group_cols, order))
    sliced_df = _assign_slices(df, group_cols, order, n_rows)
    slice_summary_df = (
        sliced_df.filter("_is_cut").groupBy(*group_cols, "_slice").agg(*slice_aggs)
    )
    carry_in_df = apply_window(
        slice_summary_df, _preceding_rows_window(group_cols, ["_slice"])
    ).selectExpr(*group_cols, "_slice", *carry_in_exprs)
    data_df = sliced_df.drop("_is_cut").withColumn("_is_real", F.lit(True))
    combined_df = data_df.unionByName(carry_in_df, allowMissingColumns=True)
    windowed_df = apply_window(
        combined_df,
        _preceding_rows_window([*group_cols, "_slice"], ["_is_real", *order]),
    )
    return windowed_df.filter("_is_real").drop("_is_real", "_slice")


def with_running_totals(
    table: DataFrame | Staged,
    group_cols: Sequence[str],
    order: Order,
    weight_cols: Sequence[str],
) -> DataFrame:
    """For each weight column w, add ``w_before`` and ``w_total``.

    They are the sums of w over the group's preceding rows and over the whole group.
    """

    def add_sums(df: DataFrame, preceding_window: WindowSpec) -> DataFrame:
        full_window = preceding_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {}
        for w in weight_cols:
            carried_total = (
                [F.max(f"{w}_total").over(full_window)]
                if f"{w}_total" in df.columns
                else []
            )
            sums[f"{w}_before"] = F.zeroifnull(F.sum(w).over(preceding_window))
            sums[f"{w}_total"] = F.coalesce(*carried_total, F.sum(w).over(full_window))
        return df.withColumns(sums)

    carry_in_exprs = [
        expr for w in weight_cols for expr in (f"{w}_before AS {w}", f"{w}_total")
    ]
    return _prefix_scan(
        table,
        group_cols,
        order,
        add_sums,
        [F.sum(w).alias(w) for w in weight_cols],
        carry_in_exprs,
    )


def with_row_number(
    table: DataFrame | Staged,
    group_cols: Sequence[str],
    order: Order,
    output_col: str,
    start: int = 1,
    group_size: str | None = None,
) -> DataFrame:
    """Number each group's rows from ``start`` without gaps; optionally add the group's size."""
    if isinstance(table, Staged):
        table = table.derive(table.frame.withColumn("_one", F.lit(1)))
    else:
        table = table.withColumn("_one", F.lit(1))
    new_columns = {output_col: F.col("_one_before") + start}
    if group_size:
        new_columns[group_size] = F.col("_one_total")
    counted_df = with_running_totals(table, group_cols, order, ["_one"])
    return counted_df.withColumns(new_columns).drop("_one", "_one_before", "_one_total")


def with_previous(
    table: DataFrame | Staged,
    group_cols: Sequence[str],
    order: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` among the group's preceding rows as ``output_col``."""

    def add_previous(df: DataFrame, preceding_window: WindowSpec) -> DataFrame:
        return df.withColumn(
            output_col, F.last(value_col, ignorenulls=True).over(preceding_window)
        )

    last_non_null = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), _sort_key(order))
    ).alias(value_col)
    return _prefix_scan(
        table,
        group_cols,
        order,
        add_previous,
        [last_non_null],
        [f"{output_col} AS {value_col}"],
    )
