"""Verifying groups of likely matches exactly, even where a third of the corpus is one group.

Groups that share sets form a crowd. Most crowds are a few sets, whose texts one task compares. A
larger one gets a centre, about the text that its sets were copied from, and from then on a set is
only its need and its delta against that centre (see `overlaps`):

- Two sets whose needs add up to nothing are linked whatever their deltas. These links are counted
  from the crowd's histogram of needs, with no comparison. This settles close copies.
- A shingle that is in one delta alone adds to no overlap, and is dropped. This settles pages made
  from one template, whose own words have nothing in common.
- The sets that may have further links are dealt into bounded tiles. Each pair of tiles that some
  group connects is compared once, unless their needs or their known classes settle it.

Pairs never become rows. Counting the links that only a comparison can show takes time in
proportion to their pairs of tiles. Finding the classes does not, as long as the sets connect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from duetrail.llm.frames import deduplicate_by_key, repartition_and_sort, store
from duetrail.llm.overlaps import LinkTest
from duetrail.operators.graph import EDGES_PER_CHUNK, connected_components
from duetrail.operators.joins import join_salted, join_summary, semi_join, union_all
from duetrail.operators.running import with_running_aggregates
from duetrail.sources.storage import drop_scratch_tables

# A task compares about this many whole texts, or this many deltas, and so many shingles at most.
FEW_SETS = 256
TILE_SETS = 8192
TILE_SHINGLES = 400_000

_LINKS_SCHEMA = "set_id long, n_links long, linked_to long"
_MEMBER_COLUMNS = ["crowd", "home", "set_id", "n_copies", "n_shingles"]


def with_connected_component(sets: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """Add, as `name`, the least `set_id` that some stored pairs of ids connect each set to."""
    components = connected_components(pairs, EDGES_PER_CHUNK).toDF("set_id", name)
    return sets.join(components, "set_id", "left").withColumn(
        name, coalesce(name, "set_id")
    )


def _build_cluster_members(
    texts: DataFrame, sets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Each set in a group with its text, its `crowd`, and the `n_parts` that this would fill.

    A set's `home` is the least set that it shares a group with.
    """
    homed = groups.groupBy("set_id").agg(F.min("least").alias("home"))
    homed = homed.join(sets.select("set_id", "key", "n_copies", "n_shingles"), "set_id")
    grouped = store(
        with_connected_component(homed, groups.select("set_id", "least"), "crowd")
    )
    fill = greatest(count("*") / FEW_SETS, F.sum("n_shingles") / TILE_SHINGLES)
    sizes = grouped.groupBy("crowd").agg(ceil(fill).alias("n_parts"))
    return store(
        deduplicate_by_key(texts).join(join_summary(grouped, sizes, ["crowd"]), "key")
    )


def _compute_center_deltas(members: DataFrame, test: LinkTest) -> DataFrame:
    """Each member's `need` and `delta`, against the centre of the first part of its crowd."""
    members = members.withColumn("part", pmod(xxhash64("set_id"), col("n_parts")))
    sample = members.where(col("part") == 0).select("crowd", "n_parts", "text")
    centres = repartition_and_sort(sample, "crowd").mapInArrow(
        test.centres, "crowd long, n_parts long, centre binary"
    )
    per_part = centres.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    met = members.join(
        per_part.drop("n_parts").hint("shuffle_hash"), ["crowd", "part"], "left"
    )
    schema = f"{' long, '.join(_MEMBER_COLUMNS)} long, need long, delta array<long>"
    return store(
        met.select(*_MEMBER_COLUMNS, "text", "centre").mapInArrow(test.deltas, schema)
    )


def _count_guaranteed_links(deltas: DataFrame) -> DataFrame:
    """The links between sets whose needs add up to 0 or less, counted by running sums.

    The length of its texts bounds a crowd's different needs, and so the rows of the window.
    """
    need = col("need")
    histogram = deltas.groupBy("crowd", "need").agg(
        F.sum("n_copies").alias("n_partners"), F.min("set_id").alias("partner")
    )
    asking = histogram.select("crowd", "need", (-need).alias("at"))
    in_order = Window.partitionBy("crowd").orderBy("at")
    reached = {
        "n_partners": F.sum("n_partners").over(in_order),
        "linked_to": first("partner", ignorenulls=True).over(in_order),
    }
    answers = union_all([histogram.withColumn("at", need), asking]).withColumns(reached)
    answers = answers.where(col("partner").isNull() & col("linked_to").isNotNull())
    n_links = col("n_partners") - when(need <= 0, col("n_copies")).otherwise(0)
    linked = join_summary(deltas, answers, ["crowd", "need"])
    return linked.select("set_id", n_links.alias("n_links"), "linked_to")


def _delta_size() -> Column:
    return size("delta").cast("bigint")


def _find_unresolved_sets(deltas: DataFrame, test: LinkTest) -> DataFrame:
    """The sets that may have unproven links, with the part of their `delta` that others share.

    A set `is_far` if it differs from the centre by more than its own size.
    """
    shingles = deltas.select("crowd", "set_id", explode("delta").alias("shingle"))
    shared = shingles.groupBy("crowd", "shingle").count().where(col("count") > 1)
    rest = join_summary(shingles, shared, ["crowd", "shingle"], "left_semi")
    need = col("need")
    is_far = _delta_size() > col("n_shingles")
    extremes = deltas.groupBy("crowd").agg(
        F.min(need).alias("least"), F.max(need).alias("most")
    )
    return store(
        join_summary(deltas, store(extremes), ["crowd"])
        .select(*_MEMBER_COLUMNS, need, "least", "most", is_far.alias("is_far"))
        .join(
            rest.groupBy("set_id").agg(collect_list("shingle").alias("delta")), "set_id"
        )
        .where(
            (need + col("most") > 0)
            & (need + col("least") <= test.worth * _delta_size())
        )
        .drop("least", "most")
    )


def _fill() -> Column:
    """What a set takes of a tile, which has room for `TILE_SHINGLES * TILE_SETS`."""
    return greatest(lit(TILE_SHINGLES), _delta_size() * TILE_SETS)


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Deal sets into tiles, so that a `tile` holds few `known` classes and similar needs.

    Tiles are numbered in a row. Those near a centre form one `zone`. Far sets are tiled by their
    homes, with a zone for each tile.
    """
    order = [when(col("is_far"), col("home")), "known", "need", "set_id"]
    filled = with_running_aggregates(
        sets, ["crowd", "is_far"], order, sums={"filled": _fill()}
    )
    nth = floor((col("filled") - _fill()) / (TILE_SHINGLES * TILE_SETS))
    tile = shiftright(xxhash64("crowd", "is_far"), 1) + nth
    near = xxhash64("crowd")
    zone = when(col("is_far"), tile).otherwise(near)
    return store(filled.withColumns({"tile": tile, "zone": zone}))


def _build_zone_pairs(tiled: DataFrame, groups: DataFrame) -> DataFrame:
    """Each `zone` with every `other_zone` that some group connects it to, itself included."""
    zones = store(
        groups.join(tiled.select("set_id", "zone"), "set_id").drop("set_id").distinct()
    )
    others = zones.withColumnRenamed("zone", "other_zone")
    pairs = join_salted(zones, others, ["bucket", "least"], spread_by="other_zone")
    return store(pairs.select("zone", "other_zone").distinct())


def _build_tile_pairs(tiled: DataFrame, groups: DataFrame, test: LinkTest) -> DataFrame:
    """Each `tile` with every `other_tile` that it has to be compared with, itself included."""
    extremes = (
        limit(name).alias(f"{limit.__name__}_{name}")
        for name in ("need", "known")
        for limit in (F.min, F.max)
    )
    bounds = struct("tile", *extremes, F.max(_delta_size()).alias("max_size")).alias(
        "own"
    )
    tiles = store(tiled.groupBy("zone", "tile").agg(bounds).drop("tile"))
    if tiled.where("is_far").isEmpty():
        pairs = tiles.withColumn("other_zone", col("zone"))
    else:
        pairs = join_salted(
            _build_zone_pairs(tiled, groups), tiles, ["zone"], spread_by="own"
        )
    pairs = join_salted(
        pairs, tiles.toDF("other_zone", "other"), ["other_zone"], spread_by="other"
    )

    def of_both(name: str) -> list[Column]:
        return [col("own")[name], col("other")[name]]

    in_reach = sum(of_both("min_need")) <= test.worth * least(*of_both("max_size"))
    is_one_class = least(*of_both("min_known")) == greatest(*of_both("max_known"))
    is_open = (sum(of_both("max_need")) > 0) & in_reach & ~is_one_class.eqNullSafe(True)
    return store(
        pairs.where(is_open).select(of_both("tile")).toDF("tile", "other_tile")
    )


def _compared(visits: DataFrame, test: LinkTest) -> DataFrame:
    tiles = col("tile"), col("other_tile")
    cell = xxhash64(least(*tiles), greatest(*tiles)).alias("cell")
    cells = visits.select(cell, "tile", "set_id", "n_copies", "need", "delta")
    return store(
        repartition_and_sort(cells, "cell").mapInArrow(
            test.links_in_cells, _LINKS_SCHEMA
        )
    )


def _find_neighbor_links(sets: DataFrame, test: LinkTest) -> DataFrame:
    """Compare random tiles with their neighbours, which connects nearly all that can be."""
    tiled = _assign_tiles(sets.withColumn("known", xxhash64("set_id")))
    tile = col("tile")
    visits = tiled.withColumn("other_tile", explode(sequence(tile - 1, tile + 1)))
    visits = semi_join(visits, tiled.select(tile.alias("other_tile")), ["other_tile"])
    links = _compared(visits, test)
    drop_scratch_tables(tiled)
    return links


def _find_cross_tile_links(
    sets: DataFrame, groups: DataFrame, test: LinkTest
) -> DataFrame:
    tiled = _assign_tiles(sets)
    visits = join_salted(
        tiled, _build_tile_pairs(tiled, groups, test), ["tile"], spread_by="other_tile"
    )
    links = _compared(visits, test)
    drop_scratch_tables(tiled)
    return links


def _find_cluster_links(
    members: DataFrame, groups: DataFrame, test: LinkTest, count_links: bool
) -> list[DataFrame]:
    deltas = _compute_center_deltas(members, test)
    links = [store(_count_guaranteed_links(deltas))]
    open_sets = _find_unresolved_sets(deltas, test)
    drop_scratch_tables(deltas)
    filled = open_sets.groupBy("crowd").agg(F.sum(_fill()).alias("filled"))
    large = store(
        filled.where(col("filled") > TILE_SHINGLES * TILE_SETS).select("crowd")
    )
    one_tile = dict.fromkeys(["tile", "other_tile"], col("crowd"))
    links.append(
        _compared(
            open_sets.join(large, "crowd", "left_anti").withColumns(one_tile), test
        )
    )
    if not large.isEmpty():
        sets = store(open_sets.join(large, "crowd", "left_semi"))
        if count_links:
            known = sets.withColumn("known", lit(None).cast("bigint"))
        else:
            links.append(_find_neighbor_links(sets, test))
            pairs = union_all(links).select("set_id", "linked_to")
            known = store(with_connected_component(sets, pairs, "known"))
        links.append(_find_cross_tile_links(known, groups, test))
        drop_scratch_tables(sets, known)
    drop_scratch_tables(open_sets)
    return links


def verify_candidate_links(
    texts: DataFrame,
    sets: DataFrame,
    groups: DataFrame,
    test: LinkTest,
    count_links: bool,
) -> DataFrame:
    """Rows of (set_id, n_links, linked_to), which connect the sets as all their links would.

    With `count_links`, a set's `n_links` add up to the copies of the sets that it is linked to.
    Without, they mean nothing, and sets already known to be in one class are not compared.
    """
    members = _build_cluster_members(texts, sets, groups)
    is_crowded = col("n_parts") > 1
    few = members.where(~is_crowded).withColumns(
        dict.fromkeys(["cell", "tile"], col("crowd"))
    )
    few = repartition_and_sort(
        few.select("cell", "tile", "set_id", "n_copies", "text"), "cell"
    )
    links = [store(few.mapInArrow(test.links_in_cells, _LINKS_SCHEMA))]
    if not members.where(is_crowded).isEmpty():
        links += _find_cluster_links(
            members.where(is_crowded), groups, test, count_links
        )
    drop_scratch_tables(members)
    return union_all(links)
