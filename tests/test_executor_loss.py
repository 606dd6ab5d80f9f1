"""Tests that results are unchanged when all shuffle output and cached data are lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from duetrail.catalog import QUERIES
from tests.support.compare import assert_same_rows, defined_rows


def simulate_executor_loss(spark):
    """Unregister all shuffle output and drop cached RDD blocks, as happens on executor loss."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    ["settlement_clusters", "instrument_replacement_chains", "stream_receipt_matching"],
)
def test_results_survive_executor_loss_before_every_write(
    shuffling_spark, sample_dir, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(shuffling_spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result = QUERIES[name](shuffling_spark, sample_dir)
    for _ in range(2):
        simulate_executor_loss(shuffling_spark)
        assert_same_rows(result, defined_rows(sample_dir, name))
