"""A Merkle manifest of a dataset, with an inclusion proof for every row.

Every row is a leaf. The leaves of each source form a subtree whose root is the source's subroot,
and the subroots form the top-level tree. Leaves are ranked globally across sources, and every node
is labelled with the rank interval it covers, `first` to `last`. The intervals are nested, so:

- The ancestors of a leaf are the nodes whose intervals contain its rank. They are found with range
  joins on rank buckets at each level, rather than by following parent pointers.
- Its siblings at a level are the ancestor's children, excluding the child whose interval contains
  the leaf.

Texts are hashed map-side, so only digests are shuffled. No group is larger than a node's children
or a bucket, however skewed the sources are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from duetrail.llm.frames import store
from duetrail.operators.joins import join_summary, union_all
from duetrail.operators.running import with_running_aggregates
from duetrail.session import get_task_count
from duetrail.sources.storage import (
    get_current_version_path,
    publish_tables,
    read_published,
    drop_scratch_tables,
)

DEFAULT_HASH_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes near the root span many buckets, so they are exploded in chunks of this many buckets.
BUCKETS_PER_CHUNK = 1024

_NODE_LABEL_COLUMNS = ("first", "last", "digest")
_SUMMARY_SCHEMA = "root string, n_levels int, fanout int, fields array<string>"


class Manifest(NamedTuple):
    """A Merkle tree over the rows of a dataset.

    `leaves` has each row's `doc_id`, `source`, `rank` and `leaf` digest. `nodes` has each internal
    node's `level`, rank interval, `digest` and `children`, plus the `holds_leaves` and `is_subroot`
    flags. The leaf of a single-row source is also listed as a level 0 node. `root` is None for an
    empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_levels: int
    fanout: int
    fields: Sequence[str]


class VerificationResult(NamedTuple):
    """The status of each of a manifest's `leaves`, and the `unlisted` rows not in the manifest."""

    leaves: DataFrame
    unlisted: DataFrame


def compute_leaf_digest(fields: Sequence[str] = DEFAULT_HASH_FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, encoded as `<bytes>:<value>` or `-` for null."""

    def encode_field(value: Column) -> Column:
        n_bytes = octet_length(value).cast("string")
        return coalesce(concat(n_bytes, lit(":"), value), lit("-"))

    return sha2(
        concat(*(encode_field(col(name).cast("string")) for name in fields)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof. Returns null for a null leaf."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def compute_proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered bottom-up and left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def _integer_divide(value: str, divisor: int) -> Column:
    return call_function("div", col(value), lit(divisor))


def _build_parent_levels(
    level_df: DataFrame, max_width: int, fanout: int
) -> list[DataFrame]:
    """Hash groups of nodes into parents until every `tree` has one node, materializing each level.

    `nth` is a node's index within its tree's level, and `width` is that level's node count.
    """
    levels = []
    while max_width > 1:
        parent_index = _integer_divide("nth", fanout).alias("nth")
        level_df = store(
            level_df.where(col("width") > 1)
            .withColumn("width", col("width") + (fanout - 1))
            .groupBy(
                "tree", parent_index, _integer_divide("width", fanout).alias("width")
            )
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                sort_array(collect_list(struct(*_NODE_LABEL_COLUMNS))).alias(
                    "children"
                ),
            )
            .withColumn("digest", sha2(array_join("children.digest", ""), 256))
        )
        levels.append(level_df)
        max_width = -(-max_width // fanout)
    return levels


def _build_ranked_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    row_id = monotonically_increasing_id().alias("number")
    hashed = store(
        docs.select(
            "doc_id", "source", compute_leaf_digest(fields).alias("leaf"), row_id
        )
    )
    sort_keys = ["source", "doc_id", "leaf", "number"]
    ranked = with_running_aggregates(hashed, [], sort_keys, sums={"rank": lit(1)})
    leaves = store(
        ranked.select("doc_id", "source", (col("rank") - 1).alias("rank"), "leaf")
    )
    drop_scratch_tables(hashed)
    return leaves


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = DEFAULT_HASH_FIELDS, fanout: int = 16
) -> Manifest:
    """Hash the `fields` of every row and build a Merkle tree over the digests.

    Within a source, leaves are sorted by `doc_id` (nulls first), then by digest. Duplicate rows
    each get their own leaf. Sources are sorted bytewise, with null as a separate source that sorts
    first. Until a tree has a single node, each group of `fanout` consecutive nodes (the last may be
    smaller) is replaced by the SHA-256 of its hex digests. Null and empty fields hash differently.
    """
    if fanout < 2 or not {"doc_id", "source"} <= set(fields):
        raise ValueError(
            "fanout must be at least 2, and fields must include doc_id and source"
        )
    leaves = _build_ranked_leaves(docs, fields)
    rank = col("rank")
    trees = leaves.groupBy("source").agg(
        F.min(rank).alias("tree"), count("*").alias("width")
    )
    trees = store(trees)
    n_sources, max_width = trees.agg(count("*"), zeroifnull(F.max("width"))).first()
    leaf_level = join_summary(leaves, trees, ["source"], null_safe=True).select(
        "tree",
        (rank - col("tree")).alias("nth"),
        "width",
        *(
            value.alias(name)
            for value, name in zip((rank, rank, col("leaf")), _NODE_LABEL_COLUMNS)
        ),
    )
    leaf_level = leaf_level.withColumn(
        "children", when(lit(False), array(struct(*_NODE_LABEL_COLUMNS)))
    )
    is_tree_root = col("width") == 1
    source_levels = [
        leaf_level.where(is_tree_root),
        *_build_parent_levels(leaf_level, max_width, fanout),
    ]

    subroots = store(
        union_all(source_levels).where(is_tree_root).select(*_NODE_LABEL_COLUMNS)
    )
    ranked_subroots = with_running_aggregates(
        subroots, [], ["first"], sums={"nth": lit(1)}
    ).withColumns(
        {"tree": lit(0), "nth": col("nth") - 1, "width": lit(n_sources).cast("bigint")}
    )
    upper_levels = _build_parent_levels(ranked_subroots, n_sources, fanout)
    root = [subroots, *upper_levels][-1].agg(F.max("digest")).first()[0]

    levels = [
        df.withColumn("level", lit(level))
        for level, df in enumerate([*source_levels, *upper_levels])
    ]
    is_source_level = col("level") < len(source_levels)
    flags = {
        "holds_leaves": is_source_level & (col("level") <= 1),
        "is_subroot": is_source_level & is_tree_root,
    }
    nodes = store(
        union_all(levels)
        .withColumns(flags)
        .select("level", *_NODE_LABEL_COLUMNS, "children", *flags)
    )
    drop_scratch_tables(trees, subroots, *source_levels, *upper_levels)
    return Manifest(leaves, nodes, root, len(levels) - 1, fanout, list(fields))


def publish_manifest(manifest: Manifest, folder: str) -> None:
    """Publish the manifest to `folder` for later verification, replacing the current version."""
    summary = manifest.leaves.sparkSession.createDataFrame(
        [manifest[2:]], _SUMMARY_SCHEMA
    )
    publish_tables(
        {"leaves": manifest.leaves, "nodes": manifest.nodes, "summary": summary}, folder
    )


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read the latest manifest published in `folder`."""
    version_path = get_current_version_path(spark, folder)
    leaves, nodes, summary = (
        read_published(spark, version_path, name)
        for name in ("leaves", "nodes", "summary")
    )
    return Manifest(leaves, nodes, *summary.first())


def _get_sibling_digests(children: Column, first: Column, last: Column) -> Column:
    """Return the concatenated digests of the children `left` and `right` of a rank interval."""
    left = F.filter(children, lambda child: child["last"] < first)
    right = F.filter(children, lambda child: child["first"] > last)
    sides = {"left": left, "right": right}
    return struct(
        *(
            array_join(siblings["digest"], "").alias(side)
            for side, siblings in sides.items()
        )
    )


def _explode_rank_buckets(nodes: DataFrame, width: int) -> DataFrame:
    """Explode each node into one row per `bucket` of `width` ranks that its interval overlaps."""
    first_bucket = _integer_divide("first", width)
    last_bucket = _integer_divide("last", width)
    start = col("start")
    chunks = nodes.withColumn(
        "start", explode(sequence(first_bucket, last_bucket, lit(BUCKETS_PER_CHUNK)))
    )
    buckets = sequence(start, least(start + (BUCKETS_PER_CHUNK - 1), last_bucket))
    repartitioned = chunks.repartition(
        get_task_count(nodes.sparkSession), "level", "start"
    )
    return repartitioned.withColumn("bucket", explode(buckets))


def _build_proof_paths(manifest: Manifest, width: int) -> DataFrame:
    """Return the leaf-parent nodes by bucket, each with its `subroot` and the proof `above` it.

    All leaves under such a node share that part of their proof, so it is built only once.
    """
    subroot = when(col("is_subroot"), col("digest"))
    nodes = manifest.nodes.withColumn("subroot", subroot)
    node_keys = ["bucket", "first", "last"]
    node_buckets = sequence(
        _integer_divide("first", width), _integer_divide("last", width)
    )
    leaf_parents = nodes.where("holds_leaves").withColumn(
        "bucket", explode(node_buckets)
    )
    ancestors = _explode_rank_buckets(nodes.where("NOT holds_leaves"), width).select(
        "level",
        "bucket",
        "subroot",
        struct("first", "last", "children").alias("ancestor"),
    )
    first = col("first")
    last = col("last")
    ancestor = col("ancestor")
    step = struct(
        "level",
        _get_sibling_digests(ancestor["children"], first, last).alias("siblings"),
    )
    levels = sequence(lit(1), lit(manifest.n_levels))
    proof_steps = (
        leaf_parents.select(*node_keys, explode(levels).alias("level"))
        .join(ancestors, ["level", "bucket"])
        .where((ancestor["first"] <= first) & (last <= ancestor["last"]))
        .select(*node_keys, "subroot", step.alias("step"))
    )
    return (
        union_all([leaf_parents.select(*node_keys, "subroot", "children"), proof_steps])
        .repartition(get_task_count(nodes.sparkSession), "bucket")
        .groupBy(node_keys)
        .agg(
            F.max("subroot").alias("subroot"),
            F.first("children", ignorenulls=True).alias("children"),
            sort_array(collect_list("step"))["siblings"].alias("above"),
        )
    )


def with_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Add `subroot`, `root` and `proof` columns to some or all of a manifest's leaves.

    A proof has one step per ancestor, from the leaf up, holding the concatenated digests of the
    `left` and `right` siblings. Both are empty when the ancestor has a single child. The proof for
    a single-row dataset has no steps.
    """
    width = manifest.fanout**2
    rank = col("rank")
    children = col("children")
    leaf_step = when(children.isNotNull(), _get_sibling_digests(children, rank, rank))
    proof = concat(array_compact(array(leaf_step)), "above")
    root = lit(manifest.root).cast("string")
    return (
        leaves.withColumn("bucket", _integer_divide("rank", width))
        .join(_build_proof_paths(manifest, width), "bucket")
        .where(rank.between(col("first"), col("last")))
        .select(*leaves.columns, "subroot", root.alias("root"), proof.alias("proof"))
    )


def verify_dataset(
    docs: DataFrame, manifest: Manifest, known_by: str = "doc_id"
) -> VerificationResult:
    """Verify a copy of the dataset against its manifest, row by row.

    Every leaf gets the columns from `with_proofs`, plus `found`, the digest of its matching row in
    `docs`. `folded_root` is the root recomputed from `found` and the proof, and `verified` is true
    if it equals the manifest root. `status` is `intact`, `altered` or `missing`; `found` and
    `folded_root` are null for a missing row.

    Rows are matched one-to-one to leaves with the same digest. Each remaining leaf is compared with
    the smallest unknown digest that has its `doc_id` (null-safe). `unlisted` has the rows not in
    the manifest, as (doc_id, leaf, n_rows): altered rows, added rows and extra duplicates.

    When several rows share an id, the id cannot identify which one was altered. If the rows were
    exported with their `compute_leaf_digest` in a `leaf` column, set `known_by` to that column
    instead. Each row is then compared with the leaf it references, even if its id has changed.
    """
    if known_by not in ("doc_id", "leaf"):
        raise ValueError("rows are known by doc_id or by leaf")
    rank = col("rank")
    n_rows = col("n_rows")
    n_leaves = col("n_leaves")
    match_key = col(known_by).alias("name")
    actual_digests = docs.select(
        match_key, "doc_id", compute_leaf_digest(manifest.fields).alias("leaf")
    )
    mismatches = store(
        union_all(
            [manifest.leaves.select(match_key, "doc_id", "leaf", rank), actual_digests]
        )
        .groupBy("name", "doc_id", "leaf")
        .agg(
            F.min(rank).alias("first"),
            count(rank).alias("n_leaves"),
            count_if(rank.isNull()).alias("n_rows"),
        )
        .where(n_rows != n_leaves)
    )
    unknown_digests = (
        mismatches.where(n_leaves == 0)
        .groupBy("name")
        .agg(F.min("leaf").alias("found"))
    )
    unmatched_leaves = mismatches.where(n_rows < n_leaves)
    unmatched_leaves = join_summary(
        unmatched_leaves, unknown_digests, ["name"], "left", null_safe=True
    )
    found, leaf = col("found"), col("leaf")
    matched_digest = when(rank >= col("first") + n_rows, found).otherwise(leaf)
    compared = join_summary(
        manifest.leaves, unmatched_leaves, ["doc_id", "leaf"], "left", null_safe=True
    )
    status = when(col("verified"), "intact").when(found.isNull(), "missing")
    leaves = (
        with_proofs(
            compared.select(*manifest.leaves.columns, matched_digest.alias("found")),
            manifest,
        )
        .withColumn("folded_root", compute_root_from_proof(found, col("proof")))
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
        .withColumn("status", status.otherwise("altered"))
    )
    extra_rows = mismatches.select(
        "doc_id", "leaf", (n_rows - n_leaves).alias("n_rows")
    )
    return VerificationResult(leaves, extra_rows.where(n_rows > 0))
