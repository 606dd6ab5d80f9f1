"""Connected components and chain resolution, in a number of iterations logarithmic in path length.

Each iteration is checkpointed to shared storage, so losing an executor only recomputes part of one
iteration. A checkpoint is deleted once the next is written.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from duetrail.operators.joins import join_summary
from duetrail.sources.storage import materialize, drop_scratch_tables

# Maximum number of edges a task holds in memory during path compression.
EDGES_PER_CHUNK = 1_000_000

# Pickle this module by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum connected node for each of the nodes 0, 1, 2, ..., computed in memory."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edge_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Replace a chunk of edges with one edge from each node to its component's minimum node."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    node_ids = pc.unique(endpoints).sort()
    root = find_local_components(
        len(node_ids), *np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
    )
    non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids.take(non_roots), "parent": node_ids.take(root[non_roots])}
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch)
        size += batch.num_rows
        if size >= EDGES_PER_CHUNK:
            yield _contract_edge_chunk(pa.Table.from_batches(chunk))
            chunk, size = [], 0
    if size:
        yield _contract_edge_chunk(pa.Table.from_batches(chunk))


def _get_min_parents(edges: DataFrame, key_name: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent")).toDF(key_name, "least")


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent, and attach its other parents to that one."""
    joined = join_summary(edges, _get_min_parents(edges, "node"), ["node"])
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent"))


def _jump_to_grandparents(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's minimum parent, if it has one."""
    joined = join_summary(edges, _get_min_parents(edges, "parent"), ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent, and every parent is a root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.where((col("is_child") == 1) & (col("n") > 1)).isEmpty()


def connected_components(pairs: DataFrame, few_edges: int = 0) -> DataFrame:
    """Map each node to the minimum node of its component, as (node, component).

    `pairs` has two columns of the same type. The minimum node of a component gets no row itself.

    This alternates the small-star and large-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). They are written as an aggregate and a join, so no task
    collects a node's adjacency list. Before each iteration, tasks compress the paths within their
    own range partition, which saves most iterations when neighbours have nearby ids.

    Once the edge count drops below `few_edges` (capped at `EDGES_PER_CHUNK`), the remaining edges
    are processed in a single task.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    ).where(col("node") != col("parent"))
    checkpoints = []
    while True:
        is_last = few_edges and (checkpoints or [pairs])[-1].count() < min(
            few_edges, EDGES_PER_CHUNK
        )
        partitioned = (
            edges.repartition(1)
            if is_last
            else edges.repartitionByRange("node", "parent")
        )
        compressed = partitioned.sortWithinPartitions("node").mapInArrow(
            _compress_paths, edges.schema
        )
        checkpoints.append(materialize(compressed))
        drop_scratch_tables(*checkpoints[:-1])
        if is_last or _is_star_forest(checkpoints[-1]):
            return checkpoints[-1].withColumnRenamed("parent", "component")
        edges = _jump_to_grandparents(_merge_parents(checkpoints[-1]))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow `next` from each `node` to a terminal node (one with no row); one row per node.

    Adds `last` and `n_steps`, both null for a path that enters a cycle. Pointer jumping doubles the
    length of the unresolved paths in each iteration. If an iteration resolves none, the rest must
    enter cycles, because the tail of any longer chain would have been resolved in it.
    """
    paths = materialize(
        edges.withColumns(
            {"last": col("next"), "n_steps": lit(1).cast("bigint"), "ended": lit(False)}
        )
    )
    is_resolved = col("ended")
    prev_unresolved = None
    n_unresolved = paths.count()
    while n_unresolved not in (0, prev_unresolved):
        successors = paths.select(
            col("node").alias("last"), struct("last", "n_steps", "ended").alias("ahead")
        )
        extended = join_summary(
            paths.where(~is_resolved), successors, ["last"], "left"
        ).withColumns(
            {
                "last": coalesce("ahead.last", "last"),
                "n_steps": col("n_steps") + coalesce("ahead.n_steps", lit(0)),
                "ended": coalesce("ahead.ended", lit(True)),
            }
        )
        prev_paths = paths
        paths = materialize(
            paths.where(is_resolved).unionByName(extended.drop("ahead"))
        )
        drop_scratch_tables(prev_paths)
        prev_unresolved = n_unresolved
        n_unresolved = paths.where(~is_resolved).count()
    result_cols = {name: when(is_resolved, col(name)) for name in ("last", "n_steps")}
    return paths.withColumns(result_cols).drop("ended")
