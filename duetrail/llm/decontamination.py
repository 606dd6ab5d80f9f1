"""Detect benchmark text in a training corpus using suffix arrays of the training documents.

Each task splits its input documents into shards and builds a word-level suffix array per shard.
Every suffix of every benchmark item is binary-searched in every shard, which gives its longest
verbatim match there and all positions where its leading words occur. Only these results leave the
task, so no text is shuffled, and a passage that appears in a third of the corpus costs each shard
only its own occurrences.

The benchmark is searched in blocks of bounded size. A bounded number of blocks is sent to the tasks
at a time, and these share one pass over the corpus and one suffix array per shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duetrail.llm.batches import find_run_bounds, rebatch_by_size
from duetrail.llm.frames import (
    pack_columns,
    row_key,
    store,
    unpack_columns,
    use_small_batches,
    text_or_empty,
)
from duetrail.llm.word_suffixes import (
    PatternMatches,
    SuffixArray,
    TokenizedTexts,
    tokenize_words,
)
from duetrail.operators.joins import join_summary, union_all
from duetrail.operators.running import with_running_aggregates
from duetrail.sources.storage import drop_scratch_tables

Batches = Iterator[pa.RecordBatch]

# Approximate number of window occurrences a task expands at a time. An item is never split.
OCCURRENCES_AT_ONCE = 1 << 20
# Per-item overhead counted toward the block size, in addition to the item's text.
ITEM_BYTES = 16


class SearchSettings(NamedTuple):
    """Window length in words, and size limits that bound task memory without affecting results."""

    window_words: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 4 << 20
    blocks_per_pass: int = 8


class ContaminationResult(NamedTuple):
    """Overlap between a corpus and a benchmark. Positions are zero-based word offsets.

    `documents` has one row per document: `doc_id`, `n_words`, `n_hit`, the sorted `item_ids`
    whose windows it contains, and `contaminated`. `hits` has every maximal run of words covered by
    one item's windows, as `key` (which includes `doc_id`), `item_id`, `start` and `end`.
    `longest_matches` has every occurrence of each matched item's longest verbatim match:
    `item_id`, `item_start`, `n_words`, `doc_id` and `start`. Ties between equally long passages of
    an item go to the earliest one.
    """

    documents: DataFrame
    hits: DataFrame
    longest_matches: DataFrame


class _BenchmarkBlock:
    """A block of tokenized items, with the item index and window length at each word position."""

    def __init__(self, items: pa.Table, window_words: int):
        self.ids = items["item_id"].combine_chunks()
        self.words = tokenize_words(items["text"])
        locations = self.words.locate(np.arange(len(self.words.tokens)))
        self.item, self.offset = (indices.astype(np.int32) for indices in locations)
        n_words = (np.diff(self.words.starts) - 1).astype(np.int32)[self.item]
        self.words_left = n_words - self.offset
        length = np.minimum(n_words, window_words)
        self.window = length * (length <= self.words_left)


def _merge_hit_runs(
    suffix_array: SuffixArray, item: np.ndarray, windows: PatternMatches
) -> Iterator[tuple]:
    """Merge each item's window occurrences into runs, yielding (item, start, length) arrays."""
    stride = len(suffix_array.order)
    unique_idx = np.unique(item * stride + windows.low, return_index=True)[1]
    item, length, low, high = (field[unique_idx] for field in (item, *windows))
    item_bounds = find_run_bounds(item)
    cumulative_counts = np.cumsum(high - low, dtype=np.int64)[item_bounds[1:] - 1]
    for first, end in pairwise(
        item_bounds[find_run_bounds(cumulative_counts // OCCURRENCES_AT_ONCE)].tolist()
    ):
        match_idx, positions = suffix_array.occurrences(low[first:end], high[first:end])
        # Sorting preserves the item order, and all windows of an item have the same length.
        starts = np.sort(item[first:end][match_idx] * stride + positions)
        ends = starts + length[first:end][match_idx]
        is_run_start = np.append(True, starts[1:] > ends[:-1])
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        yield *np.divmod(starts, stride), ends - starts


def _search_block(
    keys: pa.Array,
    words: TokenizedTexts,
    suffix_array: SuffixArray,
    block: _BenchmarkBlock,
) -> Iterator[dict]:
    def build_result(
        kind: str, item: np.ndarray, positions: np.ndarray, n_words: np.ndarray
    ) -> dict:
        doc_idx, start = words.locate(positions)
        id_columns = {"key": keys.take(doc_idx), "item_id": block.ids.take(item)}
        return {"kind": kind, **id_columns, "start": start, "n_words": n_words}

    pieces = suffix_array.pieces(block.words.tokens_in(words))
    # A match is less than twice as long as its first piece, which prunes most windows.
    length_bound = 2 * reduce(np.maximum, (level.length for level in pieces), 0)
    windows = suffix_array.longest_matches(
        pieces, block.window * (length_bound > block.window)
    )
    is_full_match = (windows.length == block.window) & (block.window > 0)
    full_idx = np.flatnonzero(is_full_match)
    if not len(full_idx):
        return
    item = block.item[full_idx].astype(np.int64)
    for runs in _merge_hit_runs(
        suffix_array, item, PatternMatches(*(field[full_idx] for field in windows))
    ):
        yield build_result("hit", *runs)

    longest = suffix_array.longest_matches(pieces, block.words_left * is_full_match)
    best = full_idx[
        np.lexsort((-longest.length[full_idx], item))[find_run_bounds(item)[:-1]]
    ]
    match_idx, positions = suffix_array.occurrences(
        longest.low[best], longest.high[best]
    )
    best = best[match_idx]
    matches = build_result("longest", block.item[best], positions, longest.length[best])
    yield {**matches, "item_start": block.offset[best]}


def _search_shard(
    docs: pa.RecordBatch, blocks: Sequence[_BenchmarkBlock], lists_documents: bool
) -> Iterator[dict]:
    words = tokenize_words(docs["text"])
    if lists_documents:
        yield {
            "kind": "document",
            "key": docs["key"],
            "n_words": np.diff(words.starts) - 1,
        }
    suffix_array = SuffixArray(words.tokens)
    for block in blocks:
        yield from _search_block(docs["key"], words, suffix_array, block)


def _search_shards(
    items: pa.Table,
    lists_documents: bool,
    search: SearchSettings,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    block_ids = items["block"].unique()
    blocks = [
        _BenchmarkBlock(items.filter(pc.field("block") == n), search.window_words)
        for n in block_ids
    ]
    for docs in rebatch_by_size(batches, search.shard_bytes):
        for result in _search_shard(docs, blocks, lists_documents):
            n_rows = len(result["key"])
            null_columns = {
                field.name: pa.nulls(n_rows, field.type) for field in schema
            }
            kind_column = {"kind": pa.repeat(result["kind"], n_rows)}
            yield pa.record_batch(null_columns | result | kind_column).cast(schema)


def _assign_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate items and materialize them in blocks of at most `block_bytes` plus one item."""
    items = store(
        benchmark.select(
            "item_id", text_or_empty().cast("binary").alias("text")
        ).distinct()
    )
    size = F.length("text") + ITEM_BYTES
    order = [xxhash64("item_id", "text")]
    cumulative = with_running_aggregates(items, [], order, sums={"filled": size})
    blocks = store(
        cumulative.withColumn("block", floor((col("filled") - size) / block_bytes))
    )
    drop_scratch_tables(items)
    return blocks


def _search_corpus(
    docs: DataFrame, benchmark: DataFrame, search: SearchSettings
) -> DataFrame:
    """Return rows of three kinds: `document` word counts, `hit` runs and `longest` matches."""
    if min(search) < 1:
        raise ValueError(f"{', '.join(SearchSettings._fields)} must all be positive")
    use_small_batches(docs.sparkSession)
    text = text_or_empty()
    texts = docs.select(row_key(text).alias("key"), text.cast("binary").alias("text"))
    items = _assign_benchmark_blocks(benchmark, search.block_bytes)
    match_fields = StructType.fromDDL(
        "kind string, item_start long, start long, n_words long"
    )
    schema = StructType(
        [texts.schema["key"], items.schema["item_id"], *match_fields]
    ).toNullable()
    pass_col = floor(col("block") / search.blocks_per_pass)
    pass_results = []
    for pass_id in sorted(
        {0, *(value for (value,) in items.select(pass_col).distinct().collect())}
    ):
        pass_items = (
            items.where(pass_col == pass_id)
            .select("block", "item_id", "text")
            .toArrow()
        )
        search_shards = partial(
            _search_shards,
            pass_items,
            not pass_results,
            search,
            to_arrow_schema(schema),
        )
        pass_results.append(store(texts.mapInArrow(search_shards, schema)))
    drop_scratch_tables(items)
    return union_all(pass_results)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        n_words = acc["n_words"] + end - greatest(acc["end"], span["start"])
        return struct(n_words.alias("n_words"), end.alias("end"))

    initial = struct(lit(0), lit(0)).cast("struct<n_words: bigint, end: bigint>")
    return aggregate(sort_array(spans), initial, merge_span)["n_words"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchSettings = SearchSettings()
) -> ContaminationResult:
    """Search each document's `text` for the text of benchmark items, identified by `item_id`.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    A window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    A document's word counts as a hit if it falls within an occurrence of any window.

    Null or empty texts have no words and never match. Duplicate documents each get their own row.
    Benchmark rows that share an id are searched separately but count as one item. An item with a
    null id produces hits like any other, but is not listed in `item_ids`.
    """
    results = _search_corpus(docs, benchmark, search)
    kind = col("kind")
    n_words = col("n_words")
    end = (col("start") + n_words).alias("end")
    hits = results.where(kind == "hit").select("key", "item_id", "start", end)
    hit_stats = hits.groupBy("key").agg(
        _count_covered_words(collect_set(struct("start", "end"))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    word_counts = results.where(kind == "document").select("key", "n_words")
    documents = join_summary(word_counts, hit_stats, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )

    matches = results.where(kind == "longest")
    join_keys = ["item_id", "item_start", "n_words"]
    first_longest = F.min(struct(-n_words, "item_start", "n_words")).alias("best")
    best = (
        matches.groupBy("item_id")
        .agg(first_longest)
        .select("item_id", "best.*")
        .select(join_keys)
    )
    longest = join_summary(matches, best, join_keys, "left_semi", null_safe=True)
    return ContaminationResult(
        documents, hits, longest.select(*join_keys, "key.doc_id", "start")
    )


def drop_contaminated(docs: DataFrame, contamination: ContaminationResult) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` found no hits."""
    hit_keys = store(contamination.hits.select("key").distinct())
    return unpack_columns(
        pack_columns(docs, key=row_key(text_or_empty())).join(
            hit_keys, "key", "left_anti"
        )
    )
