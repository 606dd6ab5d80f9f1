"""Running totals, ranks and exact quantiles over groups of any size.

A window function sorts each group in a single task. Here the rows are range-partitioned into blocks
at sampled boundaries. Windows run within each block, and a group that spans several blocks gets the
totals of its preceding blocks from a broadcast table. The boundaries affect load balancing only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from duetrail.session import get_task_count
from duetrail.sources.storage import materialize

# Sampled boundaries produce uneven blocks, so each task gets several to balance the load.
BLOCKS_PER_TASK = 16
# Caps the number of boundaries, and therefore the broadcast table (at most three rows per block).
MAX_BLOCKS = 100_000

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

SortOrder = Sequence[Column | str]


def _to_struct(fields: SortOrder) -> Column:
    columns = [col(field) if isinstance(field, str) else field for field in fields]
    return struct(*(column.alias(f"part{i}") for i, column in enumerate(columns)))


def _sample_range_boundaries(rows: DataFrame, sort_key: Column) -> list[str]:
    """Return a bounded, sorted sample of sort keys as JSON strings."""
    sample_size = min(
        BLOCKS_PER_TASK * get_task_count(rows.sparkSession), MAX_BLOCKS // 2
    )
    sort_keys = rows.select(sort_key.alias("place"))
    sample = sort_keys.sample(sample_size / max(rows.count(), sample_size), seed=0)
    boundaries = sample.orderBy("place").limit(2 * sample_size)
    return [
        row[0]
        for row in boundaries.select(
            to_json("place", _JSON_TIMESTAMP_OPTIONS)
        ).collect()
    ]


def _assign_blocks(
    rows: DataFrame, group: Column, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add `_block` (the number of boundaries below the row) and `_is_cut` (its group may span blocks)."""
    group_type, sort_key_type = (
        f.dataType for f in rows.select(group, sort_key).schema.toNullable()
    )
    block = col("_block")

    def array_literal(items: Sequence[str], element_type: DataType) -> Column:
        return from_json(
            lit(f"[{','.join(items)}]"),
            ArrayType(element_type),
            _JSON_TIMESTAMP_OPTIONS,
        )

    # Binary search with one projection per bit, so that it stays in generated code.
    blocked = rows.withColumns(
        {"_place": sort_key.cast(sort_key_type), "_block": lit(0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)], sort_key_type)
        is_above_pivot = when(get(pivots, block) < col("_place"), 1).otherwise(0)
        blocked = blocked.withColumn("_block", 2 * block + is_above_pivot)
    # The explode prevents predicate pushdown: filters on a generator's output stay above it.
    # A filter pushed through the projections would triple in size at each one.
    blocked = blocked.withColumn("_block", explode(array(block))).drop("_place")
    boundary_groups = F.slice(
        array_literal(boundaries, group_type), greatest(block, lit(1)), 2
    )
    return blocked.withColumn("_is_cut", array_contains(boundary_groups, group))


def with_next_bound(
    rows: DataFrame, bounds: DataFrame, order: SortOrder
) -> DataFrame | None:
    """Add `bound`: the first row of `bounds` at or after the current row in `order`, or null.

    `bounds` is broadcast, so `rows` is not shuffled. Returns None if `bounds` is empty or has
    more than `MAX_BLOCKS` rows.
    """
    sort_key = _to_struct(order)
    keyed_bounds = bounds.select(
        sort_key.alias("place"), struct(bounds.columns).alias("bound")
    )
    keyed_bounds = keyed_bounds.orderBy("place").limit(MAX_BLOCKS + 1)
    boundaries, bound_rows = (
        keyed_bounds.select(to_json("place", _JSON_TIMESTAMP_OPTIONS), "bound")
        .toArrow()
        .columns
    )
    if not 0 < len(boundaries) <= MAX_BLOCKS:
        return None
    lookup = pa.table(
        {"_block": pa.array(range(len(boundaries)), pa.int32()), "bound": bound_rows}
    )
    return (
        _assign_blocks(rows, sort_key, sort_key, boundaries.to_pylist())
        .join(broadcast(rows.sparkSession.createDataFrame(lookup)), "_block", "left")
        .drop("_block", "_is_cut")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    *,
    sums: Mapping[str, Column] | None = None,
    earlier_max: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add window aggregates partitioned by `keys` and ordered by `order`.

    `sums` are running sums including the current row, `earlier_max` is the maximum over preceding
    rows, and `totals` are sums over the whole group. Summed values must not be null. With no keys
    the table is a single group; a null key forms its own group.

    `order` is ascending with nulls first and should have no ties. `rows` is scanned several times,
    so pass a materialized table or a simple filter of one. If `rows` only adds columns to such a
    table, pass that table as `basis` so that `rows` is scanned once.
    """
    sums, earlier_max, totals = sums or {}, earlier_max or {}, totals or {}
    group_cols = list(keys) or [lit(0)]
    group = _to_struct(group_cols)
    sort_key = _to_struct([*group_cols, *order])
    block = col("_block")
    basis = rows if basis is None else basis
    boundaries = _sample_range_boundaries(basis, sort_key)

    block_aggs = (
        _assign_blocks(basis, group, sort_key, boundaries)
        .groupBy(block, when(col("_is_cut"), group).alias("_group"))
        .agg(
            *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
            *(F.max(value).alias(name) for name, value in earlier_max.items()),
        )
    )
    all_blocks = Window.partitionBy("_group")
    preceding_blocks = all_blocks.orderBy(block).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_carries = block_aggs.select(
        "_group",
        block.alias("_into"),
        struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in sums),
            *(F.max(name).over(preceding_blocks).alias(name) for name in earlier_max),
            *(F.sum(name).over(all_blocks).alias(name) for name in totals),
        ).alias("_carried"),
    )

    block_window = Window.partitionBy(block, *keys).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = col("_carried")
    results = {}
    for name, value in sums.items():
        results[name] = F.sum(value).over(running_window) + coalesce(
            carry[name], lit(0)
        )
    for name, value in earlier_max.items():
        results[name] = greatest(F.max(value).over(preceding_window), carry[name])
    for name, value in totals.items():
        results[name] = coalesce(carry[name], F.sum(value).over(full_window))

    join_condition = (block == col("_into")) & group.eqNullSafe(col("_group"))
    return (
        _assign_blocks(rows, group, sort_key, boundaries)
        .join(broadcast(block_carries), join_condition, "left")
        .withColumns(results)
        .drop("_block", "_is_cut", "_group", "_into", "_carried")
    )


def with_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, tiebreaker: str
) -> DataFrame:
    """Rank each group's non-null values from 1, in preparation for `quantile`."""
    non_null_flag = col(value).isNotNull().cast("int")
    order = [value, tiebreaker]
    return with_running_aggregates(
        rows,
        keys,
        order,
        sums={"_rank": non_null_flag},
        totals={"_count": non_null_flag},
    )


def quantile(value: Column, probability: float) -> Column:
    """Aggregate the output of `with_ranks` into an exact, linearly interpolated quantile."""
    distance = F.abs(col("_rank") - 1 - probability * (col("_count") - 1))
    return F.sum(when(distance < 1, (1 - distance) * value))


def histogram_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: Column,
    percents: Sequence[int],
) -> DataFrame:
    """Return each group's total weight (`n_rows`) and weighted nearest-rank percentiles (`p50` etc.).

    Intended for low-cardinality values, such as whole days: only each group's histogram is sorted.
    """
    histogram = rows.groupBy(*keys, value).agg(F.sum(weight).alias("n_rows"))
    group_window = Window.partitionBy(*keys)
    counts = {
        "_so_far": F.sum("n_rows").over(group_window.orderBy(value)),
        "_in_group": F.sum("n_rows").over(group_window),
    }

    def percentile(percent: int) -> Column:
        meets_threshold = col("_so_far") * 100 >= col("_in_group") * percent
        return F.min(when(meets_threshold, col(value))).alias(f"p{percent}")

    return (
        histogram.withColumns(counts)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), *map(percentile, percents))
    )


def match_events_lifo(
    events: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    opens: Column,
    payload: Column,
) -> DataFrame:
    """Match each closing event to the latest preceding unmatched opening event in its group.

    Returns the closing events with a `partner` column: the `payload` of the matched event, or
    null. This is bracket matching and needs no sequential scan: opening and closing events
    alternate at each nesting depth, so a closing event matches the previous opening at its depth.
    """
    with_depth = with_running_aggregates(
        events, keys, order, sums={"_depth": when(opens, 1).otherwise(-1)}
    )
    with_depth = materialize(
        with_depth.withColumn("_depth", col("_depth") + (~opens).cast("int"))
    )
    open_event = when(
        opens, struct(_to_struct(order).alias("rank"), payload.alias("payload"))
    )
    matched = with_running_aggregates(
        with_depth, [*keys, "_depth"], order, earlier_max={"partner": open_event}
    )
    return (
        matched.where(~opens)
        .withColumn("partner", col("partner.payload"))
        .drop("_depth")
    )
