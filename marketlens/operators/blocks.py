"""Groups of numeric rows packed into blocks of bounded size, for iterative NumPy passes."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.numerics import packed
from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import Staged, stage

_BLOCKS_PER_TASK = 80
_BLOCK = "block bigint, n_blocks bigint, rows binary"


def _flat_map(
    frame: DataFrame, func: Callable[[Any], Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the few, large rows of ``frame``, preserving their ``group``."""

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if records := [
                (row.group, *result)
                for row in batch.itertuples()
                for result in func(row)
            ]:
                yield pd.DataFrame(records)

    return frame.mapInPandas(map_batches, f"group string, {schema}")


def _aggregate_round_robin(
    frame: DataFrame, n_partitions: int, agg_expr: Column
) -> DataFrame:
    """Aggregate by group and block, partitioning each group's blocks round-robin.

    Hash partitioning so few blocks would leave some tasks with twice the work of others.
    """
    partition_id = F.expr(f"int(pmod(hash(group) + block, {n_partitions}))")
    partitioned_df = frame.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    return (
        partitioned_df.groupBy("task", "group", "block", "n_blocks")
        .agg(agg_expr)
        .drop("task")
    )


class IterativeStep(NamedTuple):
    """A map-reduce pass over a group's blocks, repeated until convergence.

    ``summarise`` maps a block (one array row per value column) and the group's state to a summary.
    ``combine`` reduces up to ``fan_in`` summaries, in block order, to one of bounded size.
    ``update`` takes the final summary and the state, and returns the next state and a done flag.
    """

    summarise: Callable[[np.ndarray, Any], Any]
    combine: Callable[[Sequence], Any]
    update: Callable[[Any, Any], tuple[Any, bool]]
    fan_in: int


class Blocks:
    """The packed ``values`` of a DataFrame that has the columns ``group``, ``n`` and ``id``.

    ``n`` is the group's row count and ``id`` is unique. Rows are assigned to blocks by a hash of
    the id, so every block is a representative sample of its group and a skewed group simply
    has more blocks. ``n_rows`` is the DataFrame's total row count.
    """

    def __init__(
        self, rows: DataFrame, values: Sequence[Column], n_rows: int, block_rows: int
    ):
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = n_cores * (
            1 + n_rows // (n_cores * _BLOCKS_PER_TASK * block_rows)
        )
        value_cols = [f"value_{i}" for i in range(len(values))]
        projected_df = rows.select(
            "group",
            F.xxhash64("id").alias("id"),
            F.ceil(F.col("n") / block_rows).alias("n_blocks"),
            *(value.alias(name) for name, value in zip(value_cols, values)),
        )
        float32_cols = {name for name, dtype in projected_df.dtypes if dtype == "float"}
        fields = (
            (name, "<f4" if name in float32_cols else "<f8") for name in value_cols
        )
        self._layout = layout = np.dtype([("id", "<i8"), *fields])

        def build_block(row):
            yield row.block, row.n_blocks, packed.assemble_block(row.rows, layout)

        pack_pieces = partial(packed.pieces, layout=layout)
        pieces_df = projected_df.mapInArrow(pack_pieces, f"group string, {_BLOCK}")
        concatenated_df = _aggregate_round_robin(
            pieces_df, self._tasks, F.listagg("rows").alias("rows")
        )
        self._blocks = stage(
            _flat_map(concatenated_df, build_block, _BLOCK),
            most=F.zeroifnull(F.max("n_blocks")),
            spread=F.count_if(F.col("n_blocks") > 1),
        )

    def run(
        self,
        steps: Sequence[IterativeStep],
        report: Callable[[Any], Iterator[tuple]],
        schema: str,
        max_passes: int,
    ) -> DataFrame:
        """Run ``steps`` on every group; ``report`` maps each final state to rows of ``schema``.

        A single-block group runs the same passes as any other, but within one task.
        """
        layout = self._layout
        step_funcs = [tuple(step) for step in steps]
        error_message = f"a group has not converged after {max_passes} passes"

        def run_single_block(row):
            block = packed.values(row.rows, layout)
            state = None
            for summarise, combine, update, _ in step_funcs:
                for _ in range(max_passes):
                    state, done = update(combine([summarise(block, state)]), state)
                    if done:
                        break
                else:
                    raise RuntimeError(error_message)
            return report(state)

        single_block_df = _flat_map(
            self._blocks.frame.where("n_blocks = 1"), run_single_block, schema
        )
        if self._blocks.totals["most"] <= 1:
            return single_block_df

        states = None
        for step in steps:
            states = self._repeat(states, step, max_passes)
            if states.totals["pending"]:
                raise RuntimeError(error_message)
        multi_block_df = _flat_map(
            states.frame, lambda row: report(pickle.loads(row.state)), schema
        )
        return single_block_df.union(multi_block_df)

    def _repeat(
        self, states: Staged | None, step: IterativeStep, max_passes: int
    ) -> Staged:
        """Iterate multi-block groups until convergence or ``max_passes``, and return their states.

        Once most blocks are done, the rest are staged separately so later passes scan less data.
        """
        blocks_df = self._blocks.frame.where("n_blocks > 1")
        n_scanned = self._blocks.totals["spread"]
        pending = F.expr("sum(if(done, 0, n_blocks))")
        states = stage(self._pass(blocks_df, states, step), pending=pending)
        for _ in range(max_passes - 1):
            if not states.totals["pending"]:
                break
            pending_states = states.derive(states.frame.where("NOT done"))
            if 3 * states.totals["pending"] <= n_scanned:
                pending_blocks = stage(
                    lookup_join(
                        blocks_df,
                        pending_states.frame.select("group"),
                        ["group"],
                        "inner",
                    )
                )
                blocks_df = pending_blocks.frame
                n_scanned = pending_blocks.rows
            updated_df = self._pass(blocks_df, pending_states, step).union(
                states.frame.where("done")
            )
            states = stage(updated_df.coalesce(self._tasks), pending=pending)
        return states

    def _pass(
        self, blocks_df: DataFrame, states: Staged | None, step: IterativeStep
    ) -> DataFrame:
        """Compute the next state of each group in ``states``, or in ``blocks_df`` if that is None."""
        layout, (summarise, combine, update, fan_in) = self._layout, step

        def summarise_block(row):
            state = pickle.loads(row.state)
            return [summarise(packed.values(row.rows, layout), state)], state

        def unpack_summaries(row):
            summaries, states = zip(
                *(pickle.loads(part["summary"]) for part in row.parts)
            )
            return summaries, states[0]

        def update_state(row):
            summaries, state = unpack_summaries(row)
            state, done = update(combine(summaries), state)
            yield row.n_blocks, pickle.dumps(state), done

        if states is None:
            frame = blocks_df.withColumn("state", F.lit(pickle.dumps(None)))
        else:
            current_states = states.derive(states.frame.select("group", "state"))
            frame = lookup_join(blocks_df, current_states, ["group"], "inner")
        unpack = summarise_block
        n_remaining = self._blocks.totals["most"]
        while n_remaining > 1:
            frame = self._gather(frame, unpack, combine, fan_in)
            unpack = unpack_summaries
            n_remaining = math.ceil(n_remaining / fan_in)
        return _flat_map(
            frame, update_state, "n_blocks bigint, state binary, done boolean"
        )

    def _gather(
        self, frame: DataFrame, unpack: Callable, combine: Callable, fan_in: int
    ) -> DataFrame:
        """Run one tree aggregation level: combine each row's summaries and group them by parent.

        Only the group's first block carries its state.
        """

        def combine_summaries(row):
            summaries, state = unpack(row)
            summary = pickle.dumps((combine(summaries), None if row.block else state))
            yield row.block // fan_in, row.n_blocks, row.block, summary

        schema = "block bigint, n_blocks bigint, child bigint, summary binary"
        sorted_parts = F.expr(
            "sort_array(collect_list(struct(child, summary))) AS parts"
        )
        return _aggregate_round_robin(
            _flat_map(frame, combine_summaries, schema), self._tasks, sorted_parts
        )
