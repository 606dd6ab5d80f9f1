"""Tests for content-defined chunking, collision-free chunk IDs and exact deduplication."""

import hashlib

import pytest
from pyspark.sql.functions import col

from duetrail.llm import chunk_recipes
from duetrail.llm.chunk_recipes import (
    chunks,
    extract_distinct_chunks,
    find_exact_duplicates,
    find_collision_free_id_bytes,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.compare import collect_rows, collect_sorted_values


def chunk_texts(spark, *texts):
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    return [
        text_chunks for (text_chunks,) in docs.select(chunks(col("text"))).collect()
    ]


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_chunks_concatenate_to_original_text_and_respect_size_limit(spark):
    texts = [
        "",
        ".",
        "a" * 100_000,
        "same.\n" * 5000,
        "😀" * 1000,
        generate_text(1, 3000),
    ]
    for text, text_chunks in zip(texts, chunk_texts(spark, *texts)):
        assert "".join(text_chunks) == text
        assert all(
            0 < len(chunk) <= 256 * chunk_recipes.MAX_SEGMENTS for chunk in text_chunks
        )


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 5000)
    before, after = chunk_texts(spark, text, text[:900] + "inserted" + text[900:])
    assert len(before) > 20 and len(set(after) - set(before)) <= 2


def test_recipes_reconstruct_original_texts(spark):
    docs = documents(spark, edge_case_rows())
    chunks_by_id = dict(
        collect_sorted_values(extract_distinct_chunks(docs, 16), "chunk_id", "chunk")
    )
    for row in collect_rows(find_exact_duplicates(docs)):
        assert (
            digest("".join(map(chunks_by_id.get, row["recipe"]))) == row["text_sha256"]
        )


@pytest.mark.parametrize("id_bytes", [1, 16])
def test_duplicate_groups_are_exact_despite_chunk_id_collisions(spark, id_bytes):
    rows = edge_case_rows() + [(100 + n, f"text {n % 400}") for n in range(500)]
    rows += [(20, "a.b."), (21, "b.a."), (22, "A.b."), (23, "a.b. "), (24, "a.b.")]
    docs = documents(spark, rows)
    ids_by_digest = {}
    for doc_id, text in rows:
        ids_by_digest.setdefault(digest(text), []).append(doc_id)
    result_rows = collect_rows(find_exact_duplicates(docs, id_bytes))
    assert (
        len(result_rows) == len(rows)
        and find_collision_free_id_bytes(docs, id_bytes) > 1
    )
    for row in result_rows:
        ids = ids_by_digest[row["text_sha256"]]
        max_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        assert (row["keep_id"], row["group_size"]) == (max_id, len(ids))
    retained_rows = [row for row in result_rows if row["kept"]]
    assert sorted(row["text_sha256"] for row in retained_rows) == sorted(ids_by_digest)
    assert all(row["doc_id"] == row["keep_id"] for row in retained_rows)


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    raw_df = spark.createDataFrame(
        [(1, b"a\xff"), (2, b"a\xfe")], "doc_id long, text binary"
    )
    docs = raw_df.withColumn("text", col("text").cast("string"))
    assert collect_sorted_values(find_exact_duplicates(docs), "doc_id", "kept") == [
        (1, True),
        (2, True),
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
