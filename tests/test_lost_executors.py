"""Tests that results are unchanged when an executor's cached blocks and shuffle outputs are lost mid-job."""

from flowloom.plans import audits, exploration, loading
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing the only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_results_built_on_intermediate_tables_survive_executor_loss(spark, odd_dir):
    queries = [
        audits.file_percentiles,
        exploration.duplicate_flow_rows,
        exploration.class_distribution,
    ]
    results = {
        query.__name__: query(spark, odd_dir)
        for query in [*queries, loading.malformed_capture_lines]
    }
    simulate_executor_loss(spark)
    for name, result_df in results.items():
        assert_matches_sql(result_df, name, odd_dir)
