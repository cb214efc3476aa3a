"""Check that deduplication bounds the number of rows aggregated per task."""

from pyspark.sql import functions as F

from marketlens.observations import deduplicate
from marketlens.session import ROWS_PER_TASK
from tests.support import collect_sorted_tuples


def test_repartitions_by_input_size_before_aggregating(spark, capsys):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "500")
    df = session.range(20_000, numPartitions=1).selectExpr(
        "id AS obs_id", "double(id) AS price"
    )
    deduped_df = deduplicate(df)
    deduped_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    partition_sizes = [
        n for _, n in deduped_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 750


def test_removes_duplicates_with_different_binary_representations(spark):
    prices = [0.0, -0.0, float("nan"), None, 1.0]
    df = spark.createDataFrame(list(enumerate(prices)), "obs_id bigint, price double")
    assert collect_sorted_tuples(deduplicate(df), "obs_id", "n_copies") == [
        (0, 2),
        (2, 2),
        (4, 1),
    ]
