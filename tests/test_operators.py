"""Test generic operators for correctness on every code path and load balancing under key skew."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import moments, ordering, quantiles, staging
from marketlens.operators.joins import lookup_join
from tests.support import assert_same_rows, group_rows, collect_dicts


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key and some null keys and values."""
    return spark.range(0, 3000, numPartitions=16).selectExpr(
        "xxhash64(id) AS id",
        "if(id % 2 = 0, 'hot', string(nullif(id % 41, 0))) AS key",
        "if(id % 97 < 3, double(id % 50), null) AS sparse",
        "double(hash(id) % 200) / 8 AS value",
    )


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_hot_key_tasks(df):
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return len({row.task for row in rows if row.key == "hot"})


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_number_matches_window_function(skewed, either_size, by):
    expected_df = skewed.withColumns(
        {
            "no": F.row_number().over(Window.partitionBy(*by).orderBy("sparse", "id")),
            "size": F.count("*").over(Window.partitionBy(*by)),
        }
    )
    actual_df = ordering.with_row_number(
        skewed, by, ["sparse", "id"], "no", group_size="size"
    )
    assert_same_rows(actual_df, expected_df)


def test_previous_value_is_forward_filled_across_all_null_slices(skewed, either_size):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumn("before", F.last("sparse", True).over(window))
    expected_df = expected_df.withColumn("before", F.lag("before").over(window))
    assert_same_rows(
        ordering.with_previous(skewed, ["key"], ["id"], "sparse", "before"), expected_df
    )


def test_row_number_distributes_hot_key_across_tasks(skewed, as_if_large, uncoalesced):
    assert (
        count_hot_key_tasks(ordering.with_row_number(skewed, ["key"], ["id"], "no"))
        >= 4
    )


def test_lookup_join_distributes_hot_key_across_tasks(skewed, as_if_large, uncoalesced):
    assert (
        count_hot_key_tasks(lookup_join(skewed, skewed.groupBy("key").count(), ["key"]))
        >= 3
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_null_safe_join(spark, skewed, either_size, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("7", 4)], "k string, v int"
    )
    expected_df = skewed.join(lookup_df, F.expr("key <=> k"), how).drop("k")
    assert_same_rows(
        lookup_join(skewed, lookup_df.toDF("key", "v"), ["key"], how), expected_df
    )


def test_quantiles_match_numpy(skewed, either_size):
    probabilities = {"least": 0.0, "p05": 0.05, "median": 0.5, "most": 1.0}
    counts = staging.stage(quantiles.value_counts(skewed, ["key"], "value"))
    expected = [
        {"key": key}
        | {
            n: np.quantile([row["value"] for row in group], p)
            for n, p in probabilities.items()
        }
        for key, group in group_rows(collect_dicts(skewed), "key").items()
    ]
    assert_same_rows(
        quantiles.exact_quantiles(counts, ["key"], "value", probabilities), expected
    )


def test_merged_moments_preserve_precision_and_exact_constants(skewed):
    df = skewed.selectExpr(
        "key", "1 AS everything", "1e9 + value AS far", "0.1D AS constant"
    )
    partial_df = moments.compute_moments(df, ["everything", "key"], ["far", "constant"])
    merged = moments.merge_moments(partial_df, ["everything"], 2).first()
    values = np.array([row.value for row in skewed.collect()])
    assert merged.means == [pytest.approx(1e9 + values.mean(), rel=1e-14), 0.1]
    assert merged.products == [
        pytest.approx(values.var() * len(values), rel=1e-7),
        0.0,
        0.0,
    ]


def test_staging_reports_row_count_and_nested_column_size(spark):
    df = spark.range(10).selectExpr(
        "id", "array(struct(repeat('x', 1000) AS text)) AS nested"
    )
    staged = staging.stage(df, highest=F.max("id"))
    assert (staged.rows, staged.totals) == (10, {"highest": 9})
    assert 10_000 < staged.size < 12_000
    assert staging.stage(df.filter("id < 0")).rows == 0


def test_staging_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(staging.CHECKPOINT_DIR)
    assert staging.work_folder(spark, "job").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=staging.CHECKPOINT_DIR):
        staging.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
