"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Identical shingle sets are deduplicated, and each gets a MinHash sketch.
2. All sets start in one bucket. A bucket is split on sampled sketch tokens, so similar sets
   tend to stay together, and large buckets are split recursively. This is repeated as often as
   the target recall requires.
3. Sketches in small buckets are compared by brute force to produce candidate groups. A large
   bucket that splitting does not shrink enough becomes a candidate group as is.
4. Candidate groups are verified exactly on their full texts (see `crowds`). A link counts once
   however many runs found it, and pairs never become rows, even with thousands of near-duplicates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from duetrail.llm import frames
from duetrail.llm.batches import find_run_bounds, iter_text_slices, rebatch_by_key
from duetrail.llm.crowds import verify_candidate_links, with_connected_component
from duetrail.llm.frames import (
    deduplicate_by_key,
    row_key,
    repartition_and_sort,
    store,
    valid_utf8_text,
    text_or_empty,
)
from duetrail.llm.overlaps import LinkTest
from duetrail.llm.shingles import (
    SKETCH_TOKENS,
    TOKEN_TYPE,
    build_shingle_sets,
    compute_minhash_sketches,
)
from duetrail.operators.graph import find_local_components
from duetrail.operators.joins import join_summary, union_all
from duetrail.sources.storage import drop_scratch_tables

Batches = Iterator[pa.RecordBatch]

# A bucket that is still large after this many recursive splits is verified as is.
MAX_SPLITS = 8


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. `recall` applies at `threshold` and is higher for closer pairs."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 128
    tokens_per_split: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")

    @property
    def branches(self) -> int:
        """The fan-out per split, chosen so a matching pair is expected to share two buckets."""
        return math.ceil(2 / self.threshold**self.tokens_per_split)

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of matching sketch positions for a pair at the threshold."""
        p, n = self.threshold, SKETCH_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @property
    def min_agreement(self) -> int:
        """The minimum matching sketch positions. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    @property
    def runs(self) -> int:
        """The minimum number of runs that reaches the target recall at any split depth."""
        collision_prob = (
            np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        ) ** self.tokens_per_split
        survival_prob = (np.arange(SKETCH_TOKENS + 1) >= self.min_agreement).astype(
            float
        )
        for _ in range(MAX_SPLITS):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** self.branches
        agreement_pmf = self._agreement_odds()
        miss_prob = 1 - collision_prob * survival_prob
        for runs in range(1, 1000):
            if agreement_pmf @ miss_prob**runs <= 1 - self.recall:
                return runs
        raise ValueError("this recall is out of reach; lower it, or tokens_per_split")


def _sketch_documents(settings: JoinSettings, batches: Batches) -> Batches:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        shingle_sets = build_shingle_sets(
            rows["text"].to_pylist(), settings.shingle_words
        )
        yield pa.record_batch(
            {
                "key": rows["key"],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "sketch": [
                    sketch.tobytes()
                    for sketch in compute_minhash_sketches(shingle_sets, settings.seed)
                ],
            }
        )


def _split_buckets(
    members: DataFrame, n_branches: int, settings: JoinSettings
) -> DataFrame:
    """Split each bucket `n_branches` times on independently sampled tokens, dropping singletons."""
    path_hash = xxhash64("bucket", "way")
    token_bytes = TOKEN_TYPE.itemsize
    sample_hashes = (
        F.hash(path_hash, lit(i)) for i in range(settings.tokens_per_split)
    )
    tokens = (
        substring("sketch", pmod(h, SKETCH_TOKENS) * token_bytes + 1, token_bytes)
        for h in sample_hashes
    )
    children = members.withColumn(
        "way", explode(sequence(lit(1), lit(n_branches)))
    ).select(
        "set_id",
        col("bucket").alias("parent"),
        col("size").alias("parent_size"),
        xxhash64(path_hash, *tokens).alias("bucket"),
    )
    buckets = children.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("set_id").alias("least")
    )
    return store(join_summary(children, buckets.where(col("size") > 1), ["bucket"]))


def _search_buckets(min_agreement: int, batches: Batches) -> Batches:
    """Compare sketches within each bucket and label each match group with its smallest `set_id`."""
    for rows in rebatch_by_key(batches, "bucket"):
        rows = rows.sort_by([("bucket", "ascending"), ("set_id", "ascending")])
        tokens = np.frombuffer(b"".join(rows["sketch"].to_pylist()), TOKEN_TYPE)
        tokens = tokens.reshape(-1, SKETCH_TOKENS)
        bounds = find_run_bounds(rows["bucket"].to_numpy())
        bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
        labels = left = np.arange(len(rows))
        for offset in count(1):
            left = left[left + offset < bucket_ends[left]]
            if not len(left):
                break
            unmerged = left[labels[left] != labels[left + offset]]
            matched = unmerged[
                (tokens[unmerged] == tokens[unmerged + offset]).sum(axis=1)
                >= min_agreement
            ]
            labels = find_local_components(
                len(rows), labels[matched], labels[matched + offset]
            )[labels]
        min_set_ids = rows["set_id"].take(labels)
        grouped = rows.select(["set_id", "bucket"]).append_column("least", min_set_ids)
        yield grouped.filter(np.bincount(labels)[labels] > 1)


def _find_candidate_groups(
    shingle_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Split buckets recursively into candidate groups of `set_id`s, keyed by (bucket, least)."""
    sketches = shingle_sets.select("set_id", "sketch")
    size = col("size")
    root = sketches.withColumns({"bucket": lit(settings.seed), "size": lit(0)})
    level = _split_buckets(root, settings.runs, settings)
    scratch_tables = [level]
    small_buckets = []
    dense_buckets = []
    for n_splits in count():
        small_buckets.append(level.where(size <= settings.small_bucket))
        large_buckets = level.where(size > settings.small_bucket)
        if large_buckets.isEmpty():
            break
        if n_splits == MAX_SPLITS:
            dense_buckets.append(large_buckets)
            break
        children = _split_buckets(
            large_buckets.join(sketches, "set_id"), settings.branches, settings
        )
        # Stop splitting a bucket if more than half of its pairs would still need comparing.
        dense_parents = store(
            children.groupBy("parent", "parent_size")
            .agg(F.sum((size - 1) / col("parent_size")).alias("partners"))
            .where(2 * col("partners") > col("parent_size") - 1)
            .select("parent")
        )
        dense_buckets.append(
            large_buckets.join(dense_parents.toDF("bucket"), "bucket", "left_semi")
        )
        level = children.join(dense_parents, "parent", "left_anti")
        scratch_tables += [children, dense_parents]

    members = (
        union_all(small_buckets).select("set_id", "bucket").join(sketches, "set_id")
    )
    sketch_matches = repartition_and_sort(members, "bucket").mapInArrow(
        partial(_search_buckets, settings.min_agreement),
        "set_id long, bucket long, least long",
    )
    groups = store(
        union_all([sketch_matches, *dense_buckets]).select(*sketch_matches.columns)
    )
    drop_scratch_tables(*scratch_tables)
    return groups


def _assign_classes(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    frames.use_small_batches(docs.sparkSession)
    texts = docs.select(
        row_key(text_or_empty()).alias("key"), valid_utf8_text().alias("text")
    )
    schema = f"key {texts.dtypes[0][1]}, digest binary, n_shingles long, sketch binary"
    sketches = store(texts.mapInArrow(partial(_sketch_documents, settings), schema))
    nulls_last = struct(col("key.doc_id").isNull().alias("is_null"), "key")
    shingle_sets = store(
        sketches.groupBy("digest", "n_shingles", "sketch")
        .agg(F.count("*").alias("n_copies"), F.min(nulls_last)["key"].alias("key"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    groups = _find_candidate_groups(shingle_sets, settings)
    verifier = LinkTest(
        settings.shingle_words, Fraction(settings.threshold).limit_denominator()
    )
    links = verify_candidate_links(texts, shingle_sets, groups, verifier, count_links)
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = shingle_sets.drop("sketch").join(link_counts, "set_id", "left")
    linked_sets = store(
        with_connected_component(
            linked_sets, links.select("set_id", "linked_to"), "root"
        )
    )
    drop_scratch_tables(shingle_sets, groups)
    classes = linked_sets.groupBy("root").agg(
        F.min(nulls_last)["key"].alias("class_key"),
        F.sum("n_copies").alias("class_size"),
    )
    set_classes = join_summary(linked_sets.drop("key"), classes, ["root"])
    return join_summary(
        sketches.select("key", "digest"), set_classes, ["digest"]
    ).select(
        "key.doc_id",
        col("class_key.doc_id").alias("class_id"),
        (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        "class_size",
        "class_key",
    )


def compute_similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document: (doc_id, class_id, n_links, class_size, class_key).

    Two documents are linked if the Jaccard similarity of their shingles reaches the threshold;
    `n_links` counts a document's links, including exact duplicates. A class is a connected
    component, identified by its smallest `doc_id`. Every link is verified, and there is no cap.

    Words are split on whitespace and compared in lowercase. A text shorter than one shingle
    matches only texts with the same words, so null, empty and blank texts form one class.
    Repeated rows count as duplicates, and `class_id` is null only if all ids in the class are null.
    """
    return _assign_classes(docs, settings, count_links=True)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one unchanged row per `compute_similarity_classes` class, by smallest id.

    Links are not counted, which avoids most comparisons within large groups of near-duplicates.
    """
    canonical_keys = (
        _assign_classes(docs, settings, count_links=False)
        .selectExpr("class_key AS key")
        .distinct()
    )
    unique_rows = deduplicate_by_key(
        frames.pack_columns(docs, key=row_key(text_or_empty()))
    )
    return frames.unpack_columns(
        unique_rows.join(store(canonical_keys), "key", "left_semi")
    )
