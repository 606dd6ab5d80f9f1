"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is its source's cumulative word count, including that document, divided by the source's weight.
Sorting by finish time keeps the sources proportional to their weights throughout the mix, which is
cut off at the budget. An exhausted source's share is redistributed to the others.

Long documents must not starve a small source. Large documents are therefore queued first, leaving
smaller ones to fill the gaps, and a document that would exceed the target is skipped in favour of
those that still fit. In a large source no document counts as large, so the order is fully random.

All running sums are computed over sorted range partitions, so neither a skewed source nor the
global sort ends up in a single task, and the number of sources is unbounded. Planning needs only
ids and sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duetrail.llm.frames import (
    WORD_PATTERN,
    deduplicate_by_key,
    pack_columns,
    row_key,
    store,
    unpack_columns,
    text_or_empty,
)
from duetrail.operators.joins import join_summary, union_all
from duetrail.operators.running import with_running_aggregates
from duetrail.session import get_task_count
from duetrail.sources.storage import drop_scratch_tables

# A document counts as large if it exceeds this fraction of its source's target.
LARGE_DOC_SHARE = 0.1

_SHUFFLE_ORDER = ["draw", "number"]


def _document_key() -> Column:
    return row_key(col("source"), text_or_empty())


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = store(docs.select("source").distinct())
    sort_keys = [col("source").isNull(), "source"]
    ranked = with_running_aggregates(sources, [], sort_keys, sums={"rank": lit(1)})
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target`: the budget split by weight, redistributing what a source cannot supply.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that all
    earlier ones are exhausted gives a candidate words-per-weight rate for the rest. The actual rate
    is the maximum of these candidates.
    """
    capacity = max_epochs * col("source_size")
    weight = col("weight")
    cumulative = with_running_aggregates(
        sources.where(weight > 0),
        [],
        [-capacity / weight, "source"],
        sums={"open_capacity": capacity, "open_weight": weight},
        totals={"all_capacity": capacity},
    )
    remaining_budget = budget - (col("all_capacity") - col("open_capacity"))
    words_per_weight = (
        cumulative.agg(F.max(remaining_budget / col("open_weight"))).first()[0] or 0.0
    )
    return sources.withColumn("target", least(capacity, weight * words_per_weight))


def _sampling_priority(seed: int) -> Column:
    """Return the queue sort key: large documents by descending size, then the rest at random."""
    size = col("size")
    random_key = shiftrightunsigned(xxhash64(lit(seed), "key"), 1)
    size_key = shiftleft(-size, 32) + shiftright(random_key, 31)
    return when(size > LARGE_DOC_SHARE * col("target"), size_key).otherwise(random_key)


def _select_first_fit(candidates: Column, start: Column, limit: Column) -> Column:
    """Greedily select documents that fit, returning those `taken` and the word count `reached`."""

    def add_if_fits(acc: Column, document: Column) -> Column:
        new_total = acc["reached"] + document["size"]
        selected = array_append(acc["taken"], document.withField("so_far", new_total))
        updated = struct(new_total.alias("reached"), selected.alias("taken"))
        return when(new_total <= limit, updated).otherwise(acc)

    empty_array = array().cast(
        "array<struct<draw: long, number: long, size: long, so_far: long>>"
    )
    return aggregate(
        candidates,
        struct(start.alias("reached"), empty_array.alias("taken")),
        add_if_fits,
    )


def _select_final_documents(overflow: DataFrame) -> DataFrame:
    """Select each source's final documents from the `overflow` documents past its target.

    Documents that fit in the remaining capacity are selected in queue order. The shortest of the
    rest is then added if its overshoot is smaller than the shortfall. The remaining capacity is
    less than one document, which bounds how many of each size are collected, however large the
    source is.
    """
    size = col("size")
    target = col("target")
    candidate_columns = [*_SHUFFLE_ORDER, "size"]
    overflow = store(
        overflow.select(
            *candidate_columns,
            struct("source").alias("own"),
            "weight",
            target,
            "so_far",
        )
    )
    start_offsets = store(
        overflow.groupBy("own").agg(F.min(col("so_far") - size).alias("start"))
    )
    remaining_capacity = target - col("start")
    candidates = store(
        join_summary(overflow, start_offsets, ["own"]).where(size <= remaining_capacity)
    )
    sorted_candidates = sort_array(collect_list(struct(*candidate_columns)))
    first_fit = store(
        with_running_aggregates(
            candidates, ["own", "size"], _SHUFFLE_ORDER, sums={"of_size": size}
        )
        .where(col("of_size") <= remaining_capacity)
        .groupBy("own", "weight", "start", "target")
        .agg(_select_first_fit(sorted_candidates, col("start"), target).alias("fill"))
        .select("own", "weight", "fill.*")
    )
    fitting_docs = first_fit.select("weight", inline("taken"))
    selected_words = coalesce("reached", "start")
    overshoot_docs = (
        overflow.join(fitting_docs, "number", "left_anti")
        .groupBy("own", "weight", "target")
        .agg(F.min(struct("size", *_SHUFFLE_ORDER)).alias("shortest"))
        .join(
            start_offsets.join(first_fit.select("own", "reached"), "own", "left"), "own"
        )
        .where(col("shortest.size") < 2 * (target - selected_words))
        .select(
            "weight",
            "shortest.*",
            (selected_words + col("shortest.size")).alias("so_far"),
        )
    )
    final_docs = store(fitting_docs.unionByName(overshoot_docs))
    drop_scratch_tables(overflow, start_offsets, candidates, first_fit)
    return final_docs


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each document appears in the mix, with one row per input row.

    `weights` has a `weight` per `source`. Null is treated as a regular source, and sources without
    a positive weight are excluded. `budget` is in words and defaults to the word count of `docs`.
    Documents are sampled whole, at most `max_epochs` times, and the budget is never exceeded.

    Returns `doc_id`, its `size` in words, `source`, `source_size`, the source's `target`, the
    words `taken`, `offsets` (the word offset of each occurrence in the mix) and the join `key` for
    `apply_mix`. Texts with no words are never sampled. Duplicate rows are queued separately. Ties
    are broken by row hashes, so the plan depends on `seed` but not on the partitioning.
    """
    size = col("size")
    doc_sizes = store(
        docs.select(
            _document_key().alias("key"),
            monotonically_increasing_id().alias("number"),
            "source",
            regexp_count(text_or_empty(), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum(size).alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_summary(
        source_sizes, source_weights, ["source"], "left", null_safe=True
    )
    sources = store(sources.withColumn("weight", greatest("weight", lit(0.0))))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    cumulative_words = col("so_far")
    target = col("target")
    source_size = col("source_size")
    targets = _with_targets(sources, budget, max_epochs)
    prioritized = join_summary(doc_sizes, targets, ["source"], null_safe=True)
    prioritized = store(prioritized.withColumn("draw", _sampling_priority(seed)))
    queued = store(
        with_running_aggregates(
            prioritized, ["source"], _SHUFFLE_ORDER, sums={"queued": size}
        )
    )
    drop_scratch_tables(doc_sizes, prioritized)

    epoch_offset = col("epoch") * source_size
    occurrences = (
        queued.withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .where((size > 0) & (epoch_offset < target))
        .withColumn("so_far", epoch_offset + col("queued"))
    )
    final_docs = _select_final_documents(occurrences.where(cumulative_words > target))
    occurrences = union_all(
        [
            occurrences.where(cumulative_words <= target).select(final_docs.columns),
            final_docs,
        ]
    )
    finish_time = cumulative_words / col("weight")
    scheduled = (
        with_running_aggregates(
            occurrences, [], [finish_time, *_SHUFFLE_ORDER], sums={"served": size}
        )
        .where(col("served") <= budget)
        .groupBy("number")
        .agg(sort_array(collect_list(col("served") - size)).alias("offsets"))
    )
    offsets = coalesce("offsets", array())
    return queued.join(scheduled, "number", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.size(offsets) * size).alias("taken"),
        "source",
        offsets.alias("offsets"),
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of `docs` unchanged, repeated and ordered as specified by `plan_mix`."""
    occurrences = store(plan.select("key", explode("offsets").alias("offset")))
    # Offsets are evenly distributed, so range partitions can be computed without sampling the join.
    n_tasks = get_task_count(docs.sparkSession)
    max_offset = occurrences.agg(F.max("offset")).first()[0] or 0
    partition_id = (col("offset") / (max_offset + 1) * n_tasks).cast("int")
    mixed = deduplicate_by_key(pack_columns(docs, key=_document_key())).join(
        occurrences, "key"
    )
    return unpack_columns(
        mixed.repartitionById(n_tasks, partition_id).sortWithinPartitions("offset")
    )
