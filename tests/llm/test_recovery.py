"""Test that query results are recomputed identically after executor loss."""

import pytest

from marketlens.llm import queries
from tests.llm.support import to_sorted_tuples


def simulate_executor_loss(spark):
    """Invalidate all shuffle output and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_executor_loss_reruns_completed_stages(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    shuffled_df = spark.range(10).mapInArrow(count_rows, "id long").repartition(2)
    assert (
        to_sorted_tuples(shuffled_df) == to_sorted_tuples(shuffled_df)
        and rows_processed.value == 10
    )
    simulate_executor_loss(spark)
    assert len(to_sorted_tuples(shuffled_df)) == 10 and rows_processed.value == 20


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.packed_pieces,
        queries.deduplicated_lines,
        queries.source_mixture,
        queries.language_model_scores,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    simulate_executor_loss(spark)
    first_run_rows = to_sorted_tuples(result_df)
    simulate_executor_loss(spark)
    assert first_run_rows and to_sorted_tuples(result_df) == first_run_rows
