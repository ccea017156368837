"""Test that results can be recomputed after all executor state is lost."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cabledger.catalog import discover_queries
from cabledger.operators.skew import skew_join
from tests.compare import assert_same_rows
from tests.rows import settings


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(
        spark._jvm.org.apache.spark.SparkEnv.get().executorId()
    )
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    ["poolable_trips", "stratified_ride_sample", "driver_shifts", "driver_cab_fleets"],
)
def test_queries_with_materialized_steps_recover_from_executor_loss(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = discover_queries()[name](spark, awkward_dir)
        expected = result_df.toArrow()
        simulate_executor_loss(spark)
        assert_same_rows(result_df, expected)


def test_hot_key_partitioning_is_deterministic_after_executor_loss(spark):
    left_df = spark.range(5_000).selectExpr("0 AS key", "id").repartition(5)
    joined_df = skew_join(left_df, spark.range(2).selectExpr("0 AS key"), ["key"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = joined_df.withColumn("task", spark_partition_id())
        expected = result_df.toArrow()
        simulate_executor_loss(spark)
        assert_same_rows(result_df, expected)
    assert len(set(expected["task"].to_pylist())) > 1
