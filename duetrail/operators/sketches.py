"""Two-stage aggregation of mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, spark_partition_id

TASK_GROUPS = 64


def group_by_task_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and a bucket of the partition ID, as the first stage of a sketch merge.

    Each task builds one sketch per key. A single-stage merge would send them all to one task.
    """
    task_bucket = pmod(spark_partition_id(), lit(TASK_GROUPS))
    return df.withColumn("task_group", task_bucket).groupBy("task_group", *keys)
