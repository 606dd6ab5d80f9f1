"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Texts are split at content-defined boundaries, and each distinct chunk gets an id that is verified
to be collision-free. A text's recipe, the ordered list of its chunk ids, then identifies it
exactly at about a sixtieth of its size. Only distinct chunks are shuffled, once; documents are
grouped and joined on their recipes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    explode,
    flatten,
    get,
    ifnull,
    is_valid_utf8,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from duetrail.llm.frames import evaluate_once, store, text_or_empty
from duetrail.operators.joins import join_summary

# A segment runs to the end of a sentence or line, up to 256 characters.
SEGMENT_PATTERN = r"(?s)[^.\n]{0,255}."
# One in MEAN_SEGMENTS segments, selected by hash, ends a chunk. MAX_SEGMENTS caps the chunk length.
MEAN_SEGMENTS, MAX_SEGMENTS = 16, 128
SHA256_BYTES = 32


def chunks(text: Column) -> Column:
    """Split a text into chunks that concatenate back to it. An edit changes only nearby chunks.

    An empty text has no chunks. A text that is not valid UTF-8 is a single chunk.
    """

    def chunk_range(segments: Column, start: Column, end: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            length = least(end - offset, lit(MAX_SEGMENTS))
            return array_join(F.slice(segments, offset + 1, length), "")

        return transform(sequence(start, end - 1, lit(MAX_SEGMENTS)), build_chunk)

    def chunk_segments(segments: Column) -> Column:
        def mark_boundary(segment: Column, index: Column) -> Column:
            is_boundary = pmod(xxhash64(segment), lit(MEAN_SEGMENTS)) == 0
            return when(is_boundary | (index == size(segments) - 1), index + 1)

        def split_at(boundaries: Column) -> Column:
            return transform(
                boundaries,
                lambda end, i: chunk_range(
                    segments, ifnull(get(boundaries, i - 1), lit(0)), end
                ),
            )

        return flatten(
            evaluate_once(array_compact(transform(segments, mark_boundary)), split_at)
        )

    text_chunks = evaluate_once(
        regexp_extract_all(text, lit(SEGMENT_PATTERN), 0), chunk_segments
    )
    return when(is_valid_utf8(text), text_chunks).otherwise(array(text))


def _compute_chunk_id(chunk: Column, id_bytes: int) -> Column:
    return unhex(substring(sha2(chunk, 256), 1, 2 * id_bytes))


def build_chunk_recipe(text: Column, id_bytes: int) -> Column:
    """Return the ids of a text's chunks, in order."""
    return transform(chunks(text), lambda chunk: _compute_chunk_id(chunk, id_bytes))


def extract_distinct_chunks(docs: DataFrame, id_bytes: int) -> DataFrame:
    """Return the documents' distinct chunks, compared byte for byte, as (chunk_id, chunk)."""
    chunk = col("chunk")
    distinct_chunks = docs.select(
        explode(chunks(text_or_empty())).alias("chunk")
    ).distinct()
    return distinct_chunks.select(
        _compute_chunk_id(chunk, id_bytes).alias("chunk_id"), chunk
    )


def find_collision_free_id_bytes(docs: DataFrame, id_bytes: int) -> int:
    """Double `id_bytes` until no two distinct chunks share an id, and return that width."""
    while True:
        chunks_per_id = (
            extract_distinct_chunks(docs, id_bytes).groupBy("chunk_id").count()
        )
        if store(chunks_per_id.where(col("count") > 1)).isEmpty():
            return id_bytes
        if id_bytes >= SHA256_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2


def find_exact_duplicates(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Return one row per document: (doc_id, keep_id, group_size, kept, text_sha256, recipe).

    Only identical texts are duplicates, with null treated as empty. Exactly one row per group is
    marked `kept`: the one with the largest `doc_id`, even if that row is repeated. Null ids sort
    lowest. The result does not depend on `id_bytes`, the first chunk id width tried.
    """
    id_bytes = find_collision_free_id_bytes(docs, id_bytes)
    recipes = store(
        docs.select(
            struct("doc_id", monotonically_increasing_id().alias("number")).alias(
                "row"
            ),
            build_chunk_recipe(text_or_empty(), id_bytes).alias("recipe"),
            sha2(text_or_empty(), 256).alias("text_sha256"),
        )
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("row").alias("keeper"), count("*").alias("group_size")
    )
    return join_summary(recipes, groups, ["recipe"]).select(
        "row.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row.number") == col("keeper.number")).alias("kept"),
        "text_sha256",
        "recipe",
    )
