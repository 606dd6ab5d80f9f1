"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from duetrail.llm import decontamination
from duetrail.llm.decontamination import (
    SearchSettings,
    drop_contaminated,
    find_contamination,
)
from duetrail.llm.word_suffixes import SuffixArray, tokenize_words
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_values

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
TEXTS = st.lists(st.text("aAb é.", max_size=60), min_size=1, max_size=4)


def words_of(text) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items, window: int = 10) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = words_of(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions),
            )
        )
    return collect_sorted_values([dict(zip(COLUMNS, row)) for row in results], *COLUMNS)


def common_prefix_length(first, second) -> int:
    pairs = list(zip(first, second))
    return next(
        (n for n, (left, right) in enumerate(pairs) if left != right), len(pairs)
    )


def make_benchmark(spark, items):
    df = spark.createDataFrame(items, "item_id long, text string")
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "block", "filled"], lit("theirs"))
    )


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_suffix_array_is_sorted_and_finds_all_longest_matches(texts, items, n_copies):
    texts, items = texts * n_copies, [*items, texts[0]]
    shard, block = (
        tokenize_words(pa.array(values, pa.binary())) for values in (texts, items)
    )
    suffix_array = SuffixArray(shard.tokens)
    tokens = shard.tokens.tolist()
    assert (np.diff(shard.starts) - 1).tolist() == [
        len(words_of(text)) for text in texts
    ]
    assert suffix_array.order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )
    pattern = block.tokens_in(shard)
    matches = suffix_array.longest_matches(
        suffix_array.pieces(pattern), np.full(len(pattern), len(pattern))
    )
    for offset, (length, low, high) in enumerate(zip(*matches)):
        prefix_lengths = [
            common_prefix_length(pattern[offset:], tokens[i:])
            for i in range(len(tokens))
        ]
        positions = [
            i
            for i, prefix_length in enumerate(prefix_lengths)
            if 0 < prefix_length == length
        ]
        assert (length, sorted(suffix_array.order[low:high])) == (
            max(prefix_lengths),
            positions,
        )


def random_texts(seed, n_texts: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    sizes = [rng.randint(0, max_words) for _ in range(n_texts)]
    return [
        (n, "".join(rng.choices(["a ", "A-", "b\n", "é "], k=k)))
        for n, k in enumerate(sizes)
    ]


@pytest.mark.parametrize(
    "search",
    [SearchSettings(6), SearchSettings(6, 2000, block_bytes=150, blocks_per_pass=3)],
)
def test_hits_and_longest_matches_do_not_depend_on_shards_or_blocks(
    spark, search, monkeypatch
):
    monkeypatch.setattr(decontamination, "OCCURRENCES_AT_ONCE", 50)
    rows = random_texts(0, 200, 60)
    items = random_texts(1, 20, 25)
    result = find_contamination(
        documents(spark, rows), make_benchmark(spark, items), search
    )
    assert collect_sorted_values(result.documents, *COLUMNS) == brute_force(
        rows, items, 6
    )

    expected = []
    tokenized_docs = [(doc_id, words_of(text)) for doc_id, text in rows]
    for item_id, item_words in ((item_id, words_of(text)) for item_id, text in items):
        matches = [
            (
                -common_prefix_length(item_words[item_start:], doc_words[doc_start:]),
                item_start,
                doc_id,
                doc_start,
            )
            for item_start in range(len(item_words))
            for doc_id, doc_words in tokenized_docs
            for doc_start in range(len(doc_words))
            if doc_words[doc_start : doc_start + min(6, len(item_words))]
            == item_words[item_start : item_start + 6]
            and item_start + min(6, len(item_words)) <= len(item_words)
        ]
        best = min(matches, default=())[:2]
        expected += [
            (item_id, match[1], -match[0], *match[2:])
            for match in matches
            if match[:2] == best
        ]
    assert collect_sorted_values(
        result.longest_matches, *result.longest_matches.columns
    ) == sorted(expected)


def test_blocks_in_same_pass_share_one_suffix_array(monkeypatch):
    texts = [generate_text(n, 30).encode() for n in range(3)]
    docs = pa.record_batch({"key": [7, 8, 9], "text": texts})
    items = pa.table({"item_id": [0, 1, 2], "text": texts})
    blocks = [decontamination._BenchmarkBlock(items[n : n + 1], 10) for n in range(3)]
    monkeypatch.setattr(decontamination, "SuffixArray", Mock(wraps=SuffixArray))
    results = decontamination._search_shard(docs, blocks, lists_documents=False)
    assert [
        result["key"].to_pylist() for result in results if result["kind"] == "hit"
    ] == [[7], [8], [9]]
    decontamination.SuffixArray.assert_called_once()


def test_hits_report_word_offsets_and_never_cross_document_boundaries(spark):
    item = " ".join(f"w{n}" for n in range(12))
    rows = [
        (1, f"x y {item.upper()}, z"),
        (2, item[:17]),
        (3, item[17:]),
        (4, item[:26]),
    ]
    docs = documents(spark, rows).coalesce(1)
    hits_df = find_contamination(docs, make_benchmark(spark, [(9, item)])).hits.select(
        "key.doc_id", "*"
    )
    assert collect_sorted_values(hits_df, "doc_id", "item_id", "start", "end") == [
        (1, 9, 2, 14)
    ]


def test_handles_edge_case_documents_and_benchmark_items(shuffling_spark):
    items = [
        *[(1, generate_text("repeated", 60))] * 2,
        (1, "greatest"),
        (2, None),
        (3, " ... "),
        (None, generate_text("no id", 20)),
        (5, generate_text("long", 40_000)),
        (6, "漢字かな 😀😀"),
        (7, "la " * 5000),
    ]
    rows = [*edge_case_rows(), (9, "La " * 100_000)]
    docs = documents(shuffling_spark, rows)
    result = find_contamination(docs, make_benchmark(shuffling_spark, items))
    expected = brute_force(rows, items)
    assert collect_sorted_values(result.documents, *COLUMNS) == expected
    clean_df = drop_contaminated(docs, result)
    assert clean_df.columns == docs.columns and clean_df.exceptAll(docs).isEmpty()
    assert collect_sorted_values(clean_df, "doc_id") == [
        row[:1] for row in expected if not row[-1]
    ]


def test_empty_tables(spark):
    rows, empty_rows = [(1, "some words")], []
    result = find_contamination(
        documents(spark, rows), make_benchmark(spark, empty_rows)
    )
    assert collect_sorted_values(result.documents, *COLUMNS) == [(1, 2, 0, [], False)]
    result = find_contamination(
        documents(spark, empty_rows), make_benchmark(spark, rows)
    )
    assert all(df.collect() == [] for df in result)
