"""Tests for compact block storage, partition balance and pruning of converged groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import blocks
from marketlens.operators.blocks import Blocks, IterativeStep
from marketlens.operators.staging import stage


@pytest.fixture
def stored_blocks(monkeypatch):
    """Capture every block table staged during the test."""
    captured = []

    def stage_spy(df, **totals):
        staged = stage(df, **totals)
        if "rows" in df.columns:
            captured.append(staged)
        return staged

    monkeypatch.setattr(blocks, "stage", stage_spy)
    return captured


def make_blocks(spark, block_rows, **group_sizes):
    """Build blocks for groups of the given sizes. Each row holds a 1-based ``id`` and ``id / 3``."""
    df = spark.createDataFrame(list(group_sizes.items()), "group string, n bigint")
    df = df.withColumn("id", F.expr("explode(sequence(1L, n))")).repartition(3)
    values = [F.col("id").cast("float"), F.col("id") / 3]
    return Blocks(df, values, sum(group_sizes.values()), block_rows)


def test_blocks_are_compact_and_evenly_partitioned(spark, stored_blocks):
    group_sizes = {"Papa": 48_000, "Kiwi": 7}
    sum_step = IterativeStep(
        lambda block, _: block.sum(axis=1),
        lambda sums: np.sum(sums, axis=0),
        lambda sums, _: (sums, True),
        fan_in=8,
    )
    packed = make_blocks(spark, 500, **group_sizes)
    sums = packed.run(
        [sum_step], lambda state: [tuple(state)], "whole double, third double", 1
    ).collect()
    expected = {group: n * (n + 1) / 2 for group, n in group_sizes.items()}
    assert {row.group: row.whole for row in sums} == expected
    assert {row.group: 3 * row.third for row in sums} == pytest.approx(
        expected, rel=1e-13
    )
    assert stored_blocks[0].size < 13 * sum(group_sizes.values())
    partition_sizes = (
        stored_blocks[0].frame.filter("group = 'Papa'").rdd.glom().map(len).collect()
    )
    assert max(partition_sizes) - min(partition_sizes) <= 1


def test_later_iterations_skip_blocks_of_converged_groups(spark, stored_blocks):
    def update(n_rows, acc):
        total = (acc or 0) + n_rows
        return total, total >= 1_200

    count_step = IterativeStep(lambda block, _: block.shape[1], sum, update, fan_in=64)
    packed = make_blocks(spark, 100, Papa=4_000, Kiwi=300)
    counts_df = packed.run([count_step], lambda n_rows: [(n_rows,)], "seen bigint", 4)
    assert dict(counts_df.collect()) == {"Papa": 4_000, "Kiwi": 1_200}
    assert [staged.rows for staged in stored_blocks] == [43, 3]
