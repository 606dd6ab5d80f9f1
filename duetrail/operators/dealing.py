"""Partition rows by a key once, and reuse that partitioning for its aggregations and joins.

The partition count scales with the input size, which bounds the amount each task sorts.
Skewed keys are handled by partial aggregation and `join_summary` instead.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import isnull

from duetrail.operators.joins import detect_skew, find_frequent_keys, join_summary
from duetrail.session import (
    INITIAL_PARTITIONS,
    SCAN_PARTITIONS,
    default_settings,
    get_task_count,
)
from duetrail.sources.storage import input_bytes

# Measured as compressed file size. Rows take about ten times as much space during a sort.
BYTES_PER_PARTITION = 16 << 20
# Keys with more rows than this are partially aggregated before the shuffle.
ROWS_PER_KEY = 100_000


def estimate_partition_count(*tables: DataFrame) -> int:
    """Estimate the partition count for these tables, rounded up to a multiple of the task count."""
    n_tasks = get_task_count(tables[0].sparkSession)
    return n_tasks * max(
        math.ceil(sum(map(input_bytes, tables)) / BYTES_PER_PARTITION / n_tasks), 1
    )


def needs_more_partitions(*tables: DataFrame) -> bool:
    """Return whether these tables need more shuffle partitions than the session default."""
    return estimate_partition_count(*tables) > get_task_count(tables[0].sparkSession)


def scale_partitions_for(
    *tables: DataFrame, scans: bool = False
) -> AbstractContextManager[None]:
    """Return a context that raises shuffle partitions to `estimate_partition_count`, if higher.

    With `scans`, reads also use that many partitions, for jobs that aggregate during the scan.
    """
    spark = tables[0].sparkSession
    n_parts = estimate_partition_count(*tables)
    config_keys = (
        [INITIAL_PARTITIONS, SCAN_PARTITIONS] if scans else [INITIAL_PARTITIONS]
    )
    settings = (
        dict.fromkeys(config_keys, str(n_parts))
        if n_parts > get_task_count(spark)
        else {}
    )
    return default_settings(spark, settings)


def split_by_key_frequency(df: DataFrame, on: Sequence[str]) -> list[DataFrame]:
    """Split `df` into one or two tables with disjoint keys, to be grouped by `on` separately.

    The first is partitioned by `on`. The second holds the hot keys, if there are any, and relies
    on partial aggregation. This samples `df`, whose keys should not be null.
    """
    n_tasks = get_task_count(df.sparkSession)
    hot_keys = find_frequent_keys(df, on, ROWS_PER_KEY)
    if hot_keys is None:
        return [df.repartition(n_tasks, *on)]
    flagged = df.join(hot_keys, list(on), "left")
    is_regular = isnull("_rows")
    regular_df, hot_df = (
        flagged.where(cond).drop("_rows") for cond in (is_regular, ~is_regular)
    )
    return [regular_df.repartition(n_tasks, *on), hot_df]


def find_skewed_keys(
    tables: Mapping[str, Sequence[DataFrame]], scope: Sequence[str] = ()
) -> set[str]:
    """Return the key columns that are skewed in any of their tables, using one sampling job."""
    sides = [
        (key, table.select(*scope, key)) for key, dfs in tables.items() for table in dfs
    ]
    skew_flags = detect_skew([side for _, side in sides])
    return {key for (key, _), is_skewed in zip(sides, skew_flags) if is_skewed}


class KeyPartitioner(NamedTuple):
    """Hash-partition rows into `n_parts` partitions by `scope` plus a non-skewed (`even`) key."""

    n_parts: int = 1
    even: Collection[str] = ()
    scope: Sequence[str] = ()

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by `key` if it is in `even`. Data already so partitioned is not reshuffled."""
        return (
            df.repartition(self.n_parts, *self.scope, key) if key in self.even else df
        )

    def group(self, df: DataFrame, key: str, *extra_keys: str) -> GroupedData:
        """Group by `scope`, `key` and `extra_keys`."""
        return self.deal(df, key).groupBy(*self.scope, key, *extra_keys)

    def join(
        self, df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join `df` to a table that has at most a few rows per key."""
        on = [*self.scope, key]
        if key not in self.even:
            return join_summary(df, summary, on, how)
        return self.deal(df, key).join(self.deal(summary, key).hint("merge"), on, how)
