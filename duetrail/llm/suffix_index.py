"""Exact substring deduplication using log-structured levels of sparse suffix arrays.

Each document batch gets a suffix array: its sampled suffixes (see `suffixes`), written to a
bucketed table and sorted by `head`, their leading bytes. The array is merge-joined with every
existing level, bucket by bucket and without a shuffle, and then becomes a level itself. Levels with
equal batch counts are compacted, so n batches produce about log2(n) levels and each suffix is
rewritten about log2(n) times.

Suffixes with equal heads form a tie group. Only their bytes are reread, to sort them to the full
match length and verify which windows repeat. Sampling never misses a match, and every match is
verified on bytes rather than hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from duetrail.llm import frames
from duetrail.llm.batches import SLICE_BYTES, iter_text_slices, rebatch_by_key
from duetrail.llm.frames import (
    evaluate_once,
    row_key,
    repartition_and_sort,
    store,
    text_or_empty,
)
from duetrail.llm.suffixes import (
    find_duplicate_sample_runs,
    find_repeated_windows,
    sample_suffixes,
)
from duetrail.operators.joins import join_summary, semi_join, union_all
from duetrail.session import get_task_count
from duetrail.sources.storage import materialize_sorted, drop_scratch_tables

Batches = Iterator[pa.RecordBatch]

# Tie groups with more distinct excerpts than this are split before being sorted in a task.
LARGE_TIE = 1_000

_DOCUMENT_COLUMNS = ["doc_id", "content"]
_WINDOW_COLUMNS = ["start", "lead", "n_windows"]
_SUFFIX_COLUMNS = [*_DOCUMENT_COLUMNS, *_WINDOW_COLUMNS]
_CUT_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class IndexLevel(NamedTuple):
    """A suffix array covering `n_batches` batches, with one representative suffix per head."""

    n_batches: int
    suffixes: DataFrame


def _split_into_segments(batches: Batches, length: int) -> Batches:
    """Yield batches of text segments, splitting long texts so each window is in exactly one."""
    for batch in batches:
        chunks = [
            (row_index, start, text[start : start + SLICE_BYTES + length - 1])
            for row_index, text in enumerate(batch["bytes"].to_pylist())
            for start in range(0, len(text) - length + 1, SLICE_BYTES)
        ]
        if chunks:
            row_indices, starts, segment_bytes = map(pa.array, zip(*chunks))
            doc_columns = {
                name: batch[name].take(row_indices) for name in _DOCUMENT_COLUMNS
            }
            segments = pa.record_batch(
                doc_columns | {"start": starts, "bytes": segment_bytes}
            )
            yield from (
                segments[row_slice] for row_slice in iter_text_slices(segment_bytes)
            )


def _sample_suffix_batches(length: int, head_bytes: int, batches: Batches) -> Batches:
    """Yield sampled suffixes, plus runs of known duplicate windows with null `lead` and `head`.

    Suffixes that cover identical bytes are deduplicated within each slice, so highly repetitive
    text adds very little to the index.
    """
    for batch in _split_into_segments(batches, length):
        samples = sample_suffixes(batch["bytes"].to_pylist(), length, head_bytes)
        starts = batch["start"].to_numpy()[samples.text] + samples.start
        unique_indices, (run_starts, run_lengths) = np.unique(
            samples.original
        ), find_duplicate_sample_runs(samples)
        heads = pa.array(
            samples.head[unique_indices].view(f"S{head_bytes}").ravel(),
            pa.binary(head_bytes),
        )
        for indices, n_windows, lead, head in (
            (
                unique_indices,
                samples.n_windows[unique_indices],
                samples.lead[unique_indices],
                heads,
            ),
            (
                run_starts,
                run_lengths,
                pa.nulls(len(run_starts)),
                pa.nulls(len(run_starts)),
            ),
        ):
            window_columns = zip(_WINDOW_COLUMNS, (starts[indices], lead, n_windows))
            yield pa.record_batch(
                {
                    name: batch[name].take(samples.text[indices])
                    for name in _DOCUMENT_COLUMNS
                }
                | {
                    name: pa.array(values, pa.int32())
                    for name, values in window_columns
                }
                | {"head": head.cast(pa.binary())}
            )


def _scan_tie_groups(length: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "tie"):
        excerpts = batch["excerpt"].to_pylist()
        leads = batch["lead"].to_numpy()
        matched, *bounds = find_repeated_windows(excerpts, leads, length)
        start, end = (
            (batch["start"].to_numpy()[matched] + offset).astype(np.int32)
            for offset in bounds
        )
        doc_columns = {name: batch[name].take(matched) for name in _DOCUMENT_COLUMNS}
        yield pa.record_batch(doc_columns | {"start": start, "end": end})


def _first_value_aggs(columns: list[str]) -> list[Column]:
    return [first(name).alias(name) for name in columns]


def _split_into_bands(excerpts: DataFrame, width: int, length: int) -> DataFrame:
    """Split excerpts into bands of `width` windows, keyed by the bytes those windows all share."""
    excerpt = col("excerpt")
    lead = col("lead")
    band = col("band")
    min_lookback = lead - (F.length(excerpt) - length)
    first_lookback = least(lead, band + width - 1)
    last_lookback = greatest(min_lookback, band)
    bands = sequence(min_lookback - min_lookback % width, lead, lit(width))
    return excerpts.withColumn("band", explode(bands)).select(
        *_DOCUMENT_COLUMNS,
        (col("start") + lead - first_lookback).alias("start"),
        first_lookback.alias("lead"),
        substring(
            excerpt, lead - first_lookback + 1, length + first_lookback - last_lookback
        ).alias("excerpt"),
        xxhash64(band, substring(excerpt, lead - band + 1, length - width + 1)).alias(
            "tie"
        ),
    )


def _resolve_ties(excerpts: DataFrame, length: int) -> Iterator[DataFrame]:
    """Yield materialized tables of the [start, end) spans covered by repeated windows.

    Identical excerpts are duplicates in full and are aggregated before the shuffle. Large tie
    groups are split into narrower bands and finally into single windows, which only group with
    identical windows.
    """
    for width in (math.isqrt(length), 1, None):
        excerpts = store(excerpts)
        distinct_excerpts = store(
            excerpts.groupBy("tie", "lead", "excerpt").agg(
                count("*").alias("n"), *_first_value_aggs([*_DOCUMENT_COLUMNS, "start"])
            )
        )
        join_keys = ["tie", "lead", "excerpt"]
        duplicates = join_summary(
            excerpts,
            distinct_excerpts.where("n > 1").select(*join_keys),
            join_keys,
            "left_semi",
        )
        end = (col("start") + F.length("excerpt")).alias("end")
        yield store(duplicates.select(*_DOCUMENT_COLUMNS, "start", end))
        drop_scratch_tables(excerpts)

        tie_counts = store(distinct_excerpts.groupBy("tie").count().where("count > 1"))
        is_large = col("count") > (LARGE_TIE if width else math.inf)
        small_groups = repartition_and_sort(
            semi_join(distinct_excerpts, tie_counts.where(~is_large), ["tie"]), "tie"
        )
        schema = distinct_excerpts.select(*_DOCUMENT_COLUMNS, "start", end).schema
        yield store(small_groups.mapInArrow(partial(_scan_tie_groups, length), schema))
        if tie_counts.where(is_large).isEmpty():
            drop_scratch_tables(distinct_excerpts, tie_counts)
            return
        large_groups = store(
            semi_join(distinct_excerpts, store(tie_counts.where(is_large)), ["tie"])
        )
        drop_scratch_tables(distinct_excerpts, tie_counts)
        excerpts = _split_into_bands(large_groups, width, length)


def _to_keyed_bytes(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    keyed = docs.select(row_key(text).alias("key"), text.cast("binary").alias("bytes"))
    return keyed.select("key.*", "bytes")


class SuffixIndex:
    """Incremental index for finding duplicate substrings of `min_length` bytes across batches.

    The index is stored in the shared directory until the application ends. `head_bytes` trades
    index size against the number of ties and does not affect the result.
    """

    def __init__(
        self, spark: SparkSession, min_length: int = 200, head_bytes: int = 32
    ):
        frames.use_small_batches(spark)
        self.min_length = min_length
        self.head_bytes = min(head_bytes, min_length)
        self.levels: list[IndexLevel] = []
        self._buckets = get_task_count(spark)
        self._texts: list[DataFrame] = []
        self._tied: list[DataFrame] = []

    def _as_level(self, n_batches: int, suffixes: DataFrame) -> IndexLevel:
        with frames.eager_shuffle_cleanup(suffixes.sparkSession):
            return IndexLevel(
                n_batches, materialize_sorted(suffixes, "head", self._buckets)
            )

    def _merge_equal_levels(self) -> None:
        while (
            len(self.levels) > 1
            and self.levels[-1].n_batches == self.levels[-2].n_batches
        ):
            newer = self.levels.pop()
            older = self.levels.pop()
            joined = self._merge_scan(newer, older, "full")
            merged = joined.select("head", coalesce("older", "newer").alias("suffix"))
            self.levels.append(self._as_level(2 * newer.n_batches, merged))
            drop_scratch_tables(newer.suffixes, older.suffixes)

    @staticmethod
    def _merge_scan(
        newer: IndexLevel, older: IndexLevel, how: str = "inner"
    ) -> DataFrame:
        newer_df = newer.suffixes.select("head", col("suffix").alias("newer"))
        older_df = older.suffixes.select("head", col("suffix").alias("older"))
        return newer_df.hint("merge").join(older_df, "head", how)

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its ties, both within the batch and with all earlier batches."""
        if self._texts and not self.levels:
            raise RuntimeError("no batch can be added to an index after drop_levels")
        texts = _to_keyed_bytes(docs)
        schema = (
            f"doc_id {texts.dtypes[0][1]}, content long, start int, lead int, n_windows int, "
            "head binary"
        )
        sample_fn = partial(_sample_suffix_batches, self.min_length, self.head_bytes)
        samples = store(texts.mapInArrow(sample_fn, schema))
        suffixes = samples.where("head IS NOT NULL")
        known_duplicates = samples.where("head IS NULL")
        heads = suffixes.groupBy("head").agg(
            count("*").alias("n"), *_first_value_aggs(_SUFFIX_COLUMNS)
        )
        entries = heads.select("head", struct(*_SUFFIX_COLUMNS).alias("suffix"), "n")
        new_level = self._as_level(1, entries.repartition(self._buckets, "head"))

        self._merge_equal_levels()
        duplicate_heads = new_level.suffixes.where("n > 1").select("head")
        tied_dfs = [
            known_duplicates,
            join_summary(suffixes, duplicate_heads, ["head"], "left_semi"),
        ]
        for level in self.levels:
            tied_dfs.append(
                self._merge_scan(new_level, level).select(
                    inline(array("newer", "older"))
                )
            )
        self._tied.append(store(union_all(tied_dfs).drop("head")))
        self._texts.append(texts)
        self.levels.append(new_level)
        drop_scratch_tables(samples)

    def drop_levels(self) -> None:
        """Drop the suffix arrays after the last batch is added. Recorded ties are retained."""
        drop_scratch_tables(*(level.suffixes for level in self.levels))
        self.levels.clear()

    def _tied_excerpts(self, texts: DataFrame) -> DataFrame:
        """Return each tied suffix with the excerpt of bytes that its windows cover."""
        suffixes_by_doc = (
            union_all(self._tied).where("lead IS NOT NULL").groupBy(*_DOCUMENT_COLUMNS)
        )
        suffixes_by_doc = suffixes_by_doc.agg(
            collect_set(struct(*_WINDOW_COLUMNS)).alias("suffixes")
        )

        def extract_excerpts(text: Column) -> Column:
            def with_excerpt(suffix: Column) -> Column:
                size = suffix["n_windows"] + self.min_length - 1
                return suffix.withField(
                    "excerpt", substring(text, suffix["start"] + 1, size)
                )

            return transform("suffixes", with_excerpt)

        head = substring("excerpt", col("lead") + 1, self.head_bytes)
        return (
            join_summary(texts, suffixes_by_doc, _DOCUMENT_COLUMNS, null_safe=True)
            .select(
                *_DOCUMENT_COLUMNS,
                inline(evaluate_once(col("bytes"), extract_excerpts)),
            )
            .select(
                *_DOCUMENT_COLUMNS,
                "start",
                "lead",
                "excerpt",
                xxhash64(head).alias("tie"),
            )
        )

    def repeated_spans(self, docs: DataFrame | None = None) -> DataFrame:
        """Return (key, start, end) spans that cover all duplicate substrings. Spans may overlap.

        If all batches came from one table, pass it as `docs` so that it is scanned only once.
        """
        texts = union_all(self._texts) if docs is None else _to_keyed_bytes(docs)
        end = col("start") + col("n_windows") + self.min_length - 1
        known_duplicates = (
            union_all(self._tied).where("lead IS NULL").withColumn("end", end)
        )
        spans = union_all(
            [
                known_duplicates,
                *_resolve_ties(self._tied_excerpts(texts), self.min_length),
            ]
        )
        return spans.select(struct(*_DOCUMENT_COLUMNS).alias("key"), "start", "end")


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    results = []
    for text, *bounds in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        kept_chunks, merged_spans, cursor = [], [], 0
        for start, end in sorted(zip(*bounds)) if bounds[0] else ():
            if start > cursor or not merged_spans:
                kept_chunks.append(text[cursor:start])
                merged_spans.append({"start": start})
            merged_spans[-1]["end"] = cursor = max(cursor, end)
        results.append((b"".join([*kept_chunks, text[cursor:]]), merged_spans))
    return pa.array(results, _CUT_RESULT_TYPE)


def remove_repeated_spans(docs: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    """Add `removed_spans` (the merged duplicate byte ranges) and `kept_bytes` (the remainder)."""
    span = struct("start", "end")
    spans_by_key = repeated_spans.groupBy("key").agg(collect_set(span).alias("spans"))
    joined = join_summary(
        frames.pack_columns(docs, key=row_key(text_or_empty())),
        spans_by_key,
        ["key"],
        "left",
    )
    remove_spans_udf = arrow_udf(_remove_spans, from_arrow_type(_CUT_RESULT_TYPE))
    result = remove_spans_udf(
        text_or_empty("row.text").cast("binary"), "spans.start", "spans.end"
    )
    return frames.unpack_columns(
        joined, {"kept_bytes": result["kept"], "removed_spans": result["spans"]}
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, n_batches: int = 3
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that occurs more than once.

    All occurrences are removed, within or across documents, even if they overlap. Adds
    `removed_spans`, as zero-based [start, end) UTF-8 byte offsets, and `kept_bytes`, which may
    begin or end in the middle of a character.

    Null text is treated as empty, and texts shorter than `min_length` are unchanged. Duplicate
    rows count as duplicate text. Documents are indexed in `n_batches` batches, which limits the
    shuffle files on disk at any one time and does not affect the result.
    """
    index = SuffixIndex(docs.sparkSession, min_length)
    for batch_id in range(n_batches):
        index.add(docs.where(pmod(xxhash64("doc_id"), lit(n_batches)) == batch_id))
    index.drop_levels()
    return remove_repeated_spans(docs, index.repeated_spans(docs))
