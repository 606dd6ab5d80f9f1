"""Exact distinct counts across a many-to-many relationship, without materializing the full join.

Most owners reach only a few items, which are joined to them as bounded arrays. The rest are counted
starting from their largest link, using only the rows reachable from them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    lit,
    struct,
)

from duetrail.operators.dealing import KeyPartitioner
from duetrail.operators.joins import join_salted, join_summary, union_all
from duetrail.operators.lists import collect_bounded_lists
from duetrail.sources.storage import compact, materialize, materialize_all


def _count_by_largest_link(
    owners: DataFrame, items: DataFrame, path: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Compute `count_reachable` for owners with any number of reachable items.

    Each owner reuses the pre-aggregated totals of its largest link, and expands only its other
    links to find additional items. This avoids a join explosion on a link with many owners and
    many items.
    """
    owner, link, item = path
    totals = [F.sum(name).alias(name) for name in ("n_reached", *sums)]
    owners = owners.select(owner, link)
    items = items.select(link, item, lit(1).alias("n_reached"), *sums)
    largest_links = (
        join_summary(owners, items.groupBy(link).agg(*totals), [link])
        .groupBy(owner)
        .agg(
            F.max(struct("n_reached", link, *sums)).alias("largest"),
            count("*").alias("n"),
        )
        .select(owner, "largest.*", "n")
    )
    multi_link_owners = largest_links.where(col("n") > 1).select(
        owner, col(link).alias("largest")
    )
    other_links = join_summary(owners, multi_link_owners, [owner]).where(
        col(link) != col("largest")
    )
    candidates = join_salted(other_links, items, [link], spread_by=item).withColumn(
        link, col("largest")
    )
    extra_items = join_summary(candidates.distinct(), items, [link, item], "left_anti")
    return union_all([largest_links, extra_items]).groupBy(owner).agg(*totals)


def _count_via_hubs(
    owners: DataFrame, bridges: DataFrame, items: DataFrame, path: Sequence[str]
) -> DataFrame:
    """Compute `count_reachable_two_hop` for owners with any number of reachable items.

    Each bridge row maps either the far link's items to the near link or the near link's owners to
    the far link, whichever side is smaller. This avoids a join explosion on a large link that
    appears in many bridge rows.
    """
    owner, near, far, item = path
    sized_bridges = bridges.select(near, far)
    for table, link in ((owners, near), (items, far)):
        sizes = table.groupBy(link).agg(count("*").alias(f"n_{link}"))
        sized_bridges = join_summary(sized_bridges, sizes, [link])
    sized_bridges, use_far_hub = materialize(sized_bridges), col(f"n_{near}") < col(
        f"n_{far}"
    )

    def hub_key(link: str) -> Column:
        return concat(lit(f"{link} "), link).alias("hub")

    def map_to_hubs(
        table: DataFrame, id_col: str, src: str, dst: str, condition: Column
    ) -> DataFrame:
        bridged = join_salted(
            sized_bridges.where(condition),
            table.select(src, id_col),
            [src],
            spread_by=id_col,
        )
        return table.select(hub_key(src), id_col).union(
            bridged.select(hub_key(dst), id_col).distinct()
        )

    hub_tables = materialize_all(
        map_to_hubs(owners, owner, near, far, use_far_hub),
        map_to_hubs(items, item, far, near, ~use_far_hub),
    )
    return _count_by_largest_link(*hub_tables, (owner, "hub", item))


def _count_with_fallback(
    tables: Sequence[DataFrame],
    path: Sequence[str],
    dealer: KeyPartitioner,
    fallback: Callable[..., DataFrame],
) -> DataFrame:
    """Count items using bounded lists, calling `fallback` for owners whose list overflows."""
    lists = collect_bounded_lists(tables[-1], path[-2], array(path[-1]), dealer)
    for table, key, link in reversed(list(zip(tables[:-1], path, path[1:]))):
        joined = dealer.join(table.select(key, link), lists, link)
        lists = collect_bounded_lists(joined, key, array_distinct("listed"), dealer)
    n_reached = array_size(array_distinct("listed")).cast("bigint")
    counts = compact(lists.select(path[0], n_reached.alias("n_reached")))
    is_overflow = col("n_reached").isNull()
    if counts.where(is_overflow).isEmpty():
        return counts
    reachable = [compact(counts.where(is_overflow))]
    for table, key in zip(tables, path):
        frontier = reachable[-1].select(key).distinct()
        reachable.append(
            compact(join_summary(table, frontier, [key], "left_semi", null_safe=True))
        )
    return union_all([counts.where(~is_overflow), fallback(*reachable[1:], path)])


def count_reachable(
    owners: DataFrame,
    items: DataFrame,
    path: tuple[str, str, str],
    sums: Sequence[str] = (),
    dealer: KeyPartitioner = KeyPartitioner(),
) -> DataFrame:
    """Count each owner's distinct reachable items as `n_reached`, and total their `sums` columns.

    `path` names the owner, link and item columns. `owners` has one row per owner and link, and
    `items` one per link and item; both are read several times, so pass materialized tables.
    """
    if sums:
        return _count_by_largest_link(owners, items, path, sums)
    return _count_with_fallback([owners, items], path, dealer, _count_by_largest_link)


def count_reachable_two_hop(
    owners: DataFrame,
    bridges: DataFrame,
    items: DataFrame,
    path: tuple[str, str, str, str],
    dealer: KeyPartitioner = KeyPartitioner(),
) -> DataFrame:
    """Compute `count_reachable` across two links, connected by the distinct pairs in `bridges`.

    `path` names the owner, near link, far link and item columns.
    """
    return _count_with_fallback([owners, bridges, items], path, dealer, _count_via_hubs)
