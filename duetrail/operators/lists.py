"""Collect each key's values into a bounded array, without ever collecting a hot key in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    greatest,
    row_number,
    size,
    when,
)

from duetrail.operators.dealing import KeyPartitioner

MAX_LIST_LENGTH = 64


def collect_bounded_lists(
    df: DataFrame, key: str, values: Column, partitioner: KeyPartitioner
) -> DataFrame:
    """Concatenate the `values` arrays of each non-null key into a `listed` column.

    `listed` is null if the key has more than `MAX_LIST_LENGTH` values or rows, or if any of its
    arrays is null. The caller must handle those keys separately.
    """
    keyed = df.where(col(key).isNotNull()).select(key, values.alias("listed"))
    row_num = row_number().over(Window.partitionBy(key).orderBy(key))
    capped = (
        partitioner.deal(keyed, key)
        .withColumn("nth", row_num)
        .where(col("nth") <= MAX_LIST_LENGTH + 1)
    )
    flattened = flatten(collect_list("listed"))
    n_rows = count("*")
    is_complete = (count("listed") == n_rows) & (
        greatest(n_rows, size(flattened)) <= MAX_LIST_LENGTH
    )
    return capped.groupBy(key).agg(when(is_complete, flattened).alias("listed"))
