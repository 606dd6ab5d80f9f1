"""Audit the overlap between quality filters: what each would remove in every possible order.

A filter that runs late appears to remove little, because earlier filters already removed its
documents. All filters are therefore evaluated once on every document, and documents are counted per
group (`part`) and failure mask. The counts are partially aggregated before the shuffle, and a group
has at most 2 ** filters of them regardless of its size. A task builds a decision diagram from each
group's counts and derives the results for all orders from it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from duetrail.llm.decision_diagrams import DecisionDiagram
from duetrail.llm.frames import WORD_PATTERN, evaluate_once, store, text_or_empty
from duetrail.operators.joins import join_summary
from duetrail.session import get_task_count

Batches = Iterator[pa.RecordBatch]

_STEP_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def compute_document_features(
    docs: DataFrame, labels: DataFrame, symbol_pattern: str = "[#$%&*|]"
) -> DataFrame:
    """Compute common filter features in one pass over the texts, as one narrow row per document.

    The columns are `doc_id`, `source`, `n_words`, `n_distinct_words`, `n_capitals` (A-Z),
    `n_chars` (code points), `has_symbol` and `is_copy`. Words are split on ASCII whitespace and
    are case-sensitive, and null text is treated as empty. `is_copy` is true if any row with a
    smaller `doc_id` has the same text SHA-256, so rows with equal or null ids are not duplicates
    of each other.

    `is_good` and `is_toxic` are true if any `labels` row for the document has `quality` or `toxic`
    equal to 1, respectively. Missing or null labels count as false.
    """
    text = text_or_empty()
    word_counts = evaluate_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: array(size(words), size(array_distinct(words))),
    )
    text_stats = store(
        docs.select(
            "doc_id",
            "source",
            word_counts.cast("array<bigint>").alias("word_counts"),
            regexp_count(text, lit("[A-Z]")).cast("bigint").alias("n_capitals"),
            length(text).cast("bigint").alias("n_chars"),
            text.rlike(symbol_pattern).alias("has_symbol"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    duplicate_groups = (
        text_stats.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good"),
        bool_or(col("toxic") == 1).alias("is_toxic"),
    )
    derived_columns = {
        "n_words": col("word_counts")[0],
        "n_distinct_words": col("word_counts")[1],
        "is_copy": col("original") < col("doc_id"),
    }
    features = join_summary(
        text_stats, duplicate_groups, ["digest"], "left"
    ).withColumns(derived_columns)
    features = features.drop("word_counts", "digest", "original", "n_copies")
    labeled = join_summary(features, label_flags, ["doc_id"], "left")
    return labeled.fillna(False, ["is_copy", "is_good", "is_toxic"])


def build_default_filters(
    min_words: int = 200, min_distinct_percent: int = 50, max_capital_percent: int = 2
) -> dict[str, Column]:
    """Return five common removal conditions on the output of `compute_document_features`."""
    n_words = col("n_words")
    return {
        "short": n_words < min_words,
        "repetitive": 100 * col("n_distinct_words") < min_distinct_percent * n_words,
        "capitals": 100 * col("n_capitals") > max_capital_percent * col("n_chars"),
        "symbols": col("has_symbol"),
        "copy": col("is_copy"),
    }


def _audit_part(mask_counts: list[dict], filters: pa.Array) -> list:
    """Compute the output columns for one group, from `filter_order` onward."""
    diagram = DecisionDiagram(
        len(filters), {row["mask"]: tuple(row["counts"]) for row in mask_counts}
    )
    steps = [step for path in diagram.paths_of_all_orders() for step in path]
    filter_ids, kept, removed = map(np.array, zip(*steps))
    n_removed = removed[:, 0]
    position = np.arange(len(steps), dtype=np.int32) % len(filters)

    # Run first, a filter removes every row that fails it. Run last, it removes only unique failures.
    removed_at = np.zeros((len(filters),) * 2, np.int64)
    total_removed = np.zeros(len(filters), int)
    removed_at[filter_ids, position] = n_removed
    np.add.at(total_removed, filter_ids, n_removed)
    orders = filter_ids.reshape(-1, len(filters)).repeat(len(filters), axis=0).ravel()
    offsets = np.arange(len(steps) + 1) * len(filters)
    return [
        pa.ListArray.from_arrays(offsets, filters.take(orders)),
        position + 1,
        filters.take(filter_ids),
        kept[:, 0],
        n_removed,
        removed_at[filter_ids, 0] - n_removed,
        removed_at[filter_ids, -1],
        *removed[:, 1:].T,
        total_removed[filter_ids],
    ]


def _audit_parts(
    filters: Sequence[str], columns: Sequence[str], batches: Batches
) -> Batches:
    filter_names = pa.array(filters)
    for batch in batches:
        for part, mask_counts in zip(batch["part"], batch["masks"]):
            arrays = _audit_part(mask_counts.as_py(), filter_names)
            yield pa.record_batch([pa.repeat(part, len(arrays[0])), *arrays], columns)


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    max_filters: int = 8,
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with that step's `filter`.

    `filters` maps each name to the condition under which it removes a row; null counts as passing.
    Rows are grouped by `part` and counted including duplicates, and zero counts are reported:

    - `kept` rows pass this and all earlier steps, and `removed` rows are dropped at this step.
    - `redundant` rows fail this filter but were dropped earlier, and `unique_fails` fail only it.
    - Each entry in `losses` adds a column counting the rows removed here that meet its condition.
    - `shapley` is the number of rows the filter removes, summed over all orders. Dividing by the
      number of orders gives its Shapley value: its fair share of all removed rows.

    A null `part` forms its own group, and empty input produces no rows. Since n filters produce
    n * n! rows per group, passing more than `max_filters` raises `ValueError`.
    """
    losses = losses or {}
    if not 1 <= len(filters) <= max_filters:
        raise ValueError(f"there must be from 1 to {max_filters} filters")
    mask = sum(
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())
    )
    flags = array(lit(True), *losses.values())
    counts = array(*(count_if(col("marks")[i]) for i in range(1 + len(losses))))
    mask_counts = (
        df.select(part.alias("part"), mask.alias("mask"), flags.alias("marks"))
        .groupBy("part", "mask")
        .agg(counts.alias("counts"))
        .repartition(get_task_count(df.sparkSession), "part")
        .groupBy("part")
        .agg(collect_list(struct("mask", "counts")).alias("masks"))
    )
    types = {
        "part": mask_counts.dtypes[0][1],
        "filter_order": "array<string>",
        "step": "int",
    }
    types |= {
        "filter": "string",
        **dict.fromkeys([*_STEP_COUNT_COLUMNS, *losses, "shapley"], "bigint"),
    }
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())
    return mask_counts.mapInArrow(
        partial(_audit_parts, list(filters), list(types)), schema
    )
