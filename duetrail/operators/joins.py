"""Skew-resistant equi-joins and row replication that spread hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join partition, but only if both sides come directly
from a shuffle, and never on the right of a left join. It also detects skew by input size, so it
misses keys with a large join fan-out. `join_summary` ensures the first condition, and `join_salted`
covers the other two cases. Both return exactly the same rows as a plain join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_, mul

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from duetrail.session import get_task_count
from duetrail.sources.storage import materialize

# A key is hot if its left x right row count exceeds HEAVY_ROWS. It is salted into grid cells of
# about ROWS_PER_CELL output rows each, capped at CELLS_PER_TASK cells per task.
HEAVY_ROWS = 1 << 16
ROWS_PER_CELL = 1 << 12
CELLS_PER_TASK = 16
# Identical left rows in one partition get the same salt. To compensate, up to SURE_COLUMNS grid
# columns are created regardless of cost, as long as each gets ROWS_PER_COLUMN right rows.
SURE_COLUMNS, ROWS_PER_COLUMN = 32, 16
# Hot key lookups up to this size are broadcast. Larger ones are materialized and joined.
MAX_BROADCAST_KEYS = 10_000
# Key frequencies are estimated by sampling one row in this many. This only affects load balancing.
ESTIMATE_STRIDE = 8
# Number of hash buckets per task used for skew detection.
BUCKETS_PER_TASK = 64
# Maximum number of copies of one row that a task generates at a time.
COPIES_PER_CHUNK = 10_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _with_key_flag(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    # The flag is almost always false, so it compresses well, but the optimizer cannot fold it away.
    return rows.withColumn("_key_flag", xxhash64(*on) == 0)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join possibly skewed rows to a table that has at most a few rows per key.

    A summary that was just grouped by `on` would keep its partitioning, which prevents AQE from
    splitting the other side. Adding a derived flag to the join key forces a separate shuffle on
    both sides. With `null_safe`, null keys match each other.
    """
    rows, summary = (_with_key_flag(side, on) for side in (rows, summary))
    keys = [*on, "_key_flag"]
    if not null_safe:
        return rows.join(summary, keys, how).drop("_key_flag")
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(key_aliases[key])) for key in keys]
    joined = rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how)
    return joined.drop("_key_flag", *key_aliases.values())


def join_in_separate_stage(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, n_parts: int
) -> DataFrame:
    """Join two tables that have one row per key, in a dedicated stage of `n_parts` tasks.

    If both were just grouped by `on`, a plain join would run in the same stage as the aggregations.
    Each task would then hold the sort buffers and hash tables of both sides at once.
    """
    keys = [*on, "_key_flag"]
    left, right = (
        _with_key_flag(side, on).repartition(n_parts, *keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), keys, how).drop("_key_flag")


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `other`."""
    return join_summary(rows, other.select(*on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not occur in `other`."""
    return join_summary(rows, other.select(*on).distinct(), on, "left_anti")


def _has_non_null_key(on: Sequence[str]) -> Column:
    return reduce(and_, (col(key).isNotNull() for key in on))


def _sample_keys(table: DataFrame, on: Sequence[str]) -> DataFrame:
    return table.select(*on).sample(1 / ESTIMATE_STRIDE, seed=0)


def detect_skew(keys: Sequence[DataFrame]) -> list[bool]:
    """For each table of key columns, return whether any key, even null, exceeds one task's share.

    A single sampling job covers all tables. Only skewed data needs the extra shuffle of
    `join_summary`, or partial aggregation before it is partitioned by that key.
    """
    n_tasks = get_task_count(keys[0].sparkSession)
    bucket = pmod(xxhash64("*"), lit(BUCKETS_PER_TASK * n_tasks)).alias("key")
    samples = union_all(
        _sample_keys(df, df.columns).select(lit(i).alias("side"), bucket)
        for i, df in enumerate(keys)
    )
    is_skewed = F.max("count") * n_tasks > F.sum("count")
    skewed = dict(
        samples.groupBy("side", "key").count().groupBy("side").agg(is_skewed).collect()
    )
    return [skewed.get(i, False) for i in range(len(keys))]


def _build_key_lookups(keys: DataFrame, n_lookups: int) -> list[DataFrame | None]:
    """Split `keys` by `_list`: into broadcast lookups (None if empty), or materialized if large."""
    head = keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    schema = keys.drop("_list").schema
    if len(head) > MAX_BROADCAST_KEYS:
        materialized = materialize(keys)
        return [
            materialized.where(col("_list") == i).drop("_list")
            for i in range(n_lookups)
        ]
    lookups = (
        head.filter(pc.field("_list") == i).drop_columns("_list")
        for i in range(n_lookups)
    )
    spark = keys.sparkSession
    return [
        broadcast(spark.createDataFrame(table, schema)) if table else None
        for table in lookups
    ]


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a table of keys is small enough to broadcast. This triggers a Spark job."""
    return keys.count() <= MAX_BROADCAST_KEYS


def find_frequent_keys(
    table: DataFrame, on: Sequence[str], more_than: int
) -> DataFrame | None:
    """Return the keys whose estimated row count exceeds `more_than`, with the estimate as `_rows`.

    This triggers a job over the key columns, and returns None if it finds no such key.
    """
    estimate = (F.count("*") * ESTIMATE_STRIDE).alias("_rows")
    key_counts = (
        _sample_keys(table, on)
        .dropna()
        .groupBy(*on)
        .agg(estimate, lit(0).alias("_list"))
    )
    return _build_key_lookups(key_counts.where(col("_rows") > more_than), 1)[0]


def plan_salt_grids(
    tables: Sequence[DataFrame], on: Sequence[str]
) -> list[DataFrame | None]:
    """Return the hot keys, or None, for each join of a table to the tables before it.

    A single job over the key columns covers all these joins. Each key comes with the `_height` and
    `_width` of its salt grid. Replication is lowest when the grid's cells are roughly square.
    """
    samples = (
        _sample_keys(df, on).withColumn("_side", lit(i)) for i, df in enumerate(tables)
    )
    sizes = [
        greatest(count_if(col("_side") == i) * ESTIMATE_STRIDE, lit(1.0))
        for i in range(len(tables))
    ]
    join_sizes = [
        struct(
            lit(i).alias("_list"), left_size.alias("_left"), right_size.alias("_right")
        )
        for i, (left_size, right_size) in enumerate(
            zip(accumulate(sizes, mul), sizes[1:])
        )
    ]
    n_left, n_right = col("_left"), col("_right")
    max_cells = lit(CELLS_PER_TASK * get_task_count(tables[0].sparkSession))
    n_cells = least(n_left * n_right / ROWS_PER_CELL, max_cells)
    min_width = least(n_right / ROWS_PER_COLUMN, lit(SURE_COLUMNS))
    width = ceil(
        least(greatest(sqrt(n_cells * n_right / n_left), min_width), n_cells, n_right)
    )
    hot_keys = (
        union_all(samples)
        .where((col("_side") == 0) | _has_non_null_key(on))
        .groupBy(*on)
        .agg(inline(array(*join_sizes)))
        .where(n_left * n_right > HEAVY_ROWS)
        .select(
            *on, ceil(n_cells / width).alias("_height"), width.alias("_width"), "_list"
        )
    )
    return _build_key_lookups(hot_keys, len(join_sizes))


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "src_row",
) -> DataFrame:
    """Run a salted `inner` or `left` join that tolerates skew on either or both sides.

    A job over the key columns estimates each key's left x right row count, so both sides are read
    twice. Each hot key, including null, gets a salt grid. A left row is replicated across one grid
    row and a right row across one grid column, so every pair matches in exactly one cell, and the
    cells are distributed across tasks. Other keys have one cell and are not replicated. Right rows
    are salted by hashing the column `spread_by`, which should have high cardinality.
    """
    left = left.where(_has_non_null_key(on)) if how == "inner" else left
    return join_with_salt_grids(
        left, right, on, *plan_salt_grids([left, right], on), how, spread_by
    )


def join_with_salt_grids(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    grids: DataFrame | None,
    how: str = "inner",
    spread_by: str = "src_row",
) -> DataFrame:
    """Run `join_salted` with precomputed `grids` from `plan_salt_grids`.

    For a left join, the grids must have been planned for this same `right` table.
    """
    on, right = list(on), right.where(_has_non_null_key(on))
    if grids is None:
        return left.join(right, on, how)

    salted_keys = [*on, "_line", "_column"]
    key_aliases = {key: f"_grid_{key}" for key in on}
    join_condition = [col(key).eqNullSafe(col(key_aliases[key])) for key in on]

    def add_salt(side: DataFrame, row_salt: Column, column_salt: Column) -> DataFrame:
        return (
            side.join(grids.withColumnsRenamed(key_aliases), join_condition, "left")
            .fillna({"_height": 1, "_width": 1})
            .withColumn("_line", row_salt)
            .withColumn("_column", column_salt)
            .drop("_height", *key_aliases.values())
            # Set the partition count explicitly, or AQE would coalesce these small partitions.
            .repartition(get_task_count(side.sparkSession), *salted_keys)
        )

    def explode_salts(size_col: str) -> Column:
        return explode(sequence(lit(0), col(size_col) - 1))

    # Unlike a random salt, this hash is deterministic across task retries.
    row_salt = pmod(F.hash(*left.columns, spark_partition_id()), col("_height"))
    salted_left = add_salt(left, row_salt, explode_salts("_width"))
    salted_right = add_salt(
        right, explode_salts("_height"), pmod(F.hash(spread_by), col("_width"))
    )
    salted_right = salted_right.drop("_width").withColumn("_found", lit(True))
    joined = salted_left.join(salted_right.hint("merge"), salted_keys, how)
    # A key with several grid columns always has right rows, so its unmatched replicas are spurious.
    joined = joined.where(col("_found") | (col("_width") == 1))
    return joined.drop("_line", "_column", "_width", "_found")


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in column `times` (at least 1), and drop that column.

    Rows are repartitioned before they are exploded, and large counts are split across tasks.
    """
    count, start = col(times), col("_start")
    chunks = rows.withColumn(
        "_start", explode(sequence(lit(0), count - 1, lit(COPIES_PER_CHUNK)))
    )
    n_copies = least(count - start, lit(COPIES_PER_CHUNK)).cast("int")
    return (
        chunks.repartition(get_task_count(rows.sparkSession))
        .withColumn("_copy", explode(array_repeat(lit(True), n_copies)))
        .drop(times, "_start", "_copy")
    )
