"""Tests for substring deduplication against a pure Python sliding-window count."""

import random
from collections import Counter
from itertools import compress, groupby

import pytest

from duetrail.llm import suffix_index
from duetrail.llm.batches import SLICE_BYTES
from duetrail.llm.suffix_index import (
    SuffixIndex,
    remove_repeated_spans,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    replace_random_words,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support.compare import collect_rows


def brute_force(texts, min_length):
    """Yield the retained bytes and removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + min_length]
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for pos in range(len(text) - min_length + 1):
            if counts[text[pos : pos + min_length]] > 1:
                keep_mask[pos : pos + min_length] = bytes(min_length)
        runs = [
            list(run)
            for is_kept, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        ]
        yield bytes(compress(text, keep_mask)), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ]


def assert_matches_brute_force(deduplicated_df, n_rows, min_length):
    rows = collect_rows(deduplicated_df)
    assert len(rows) == n_rows
    for row, expected in zip(
        rows, brute_force([row["text"] for row in rows], min_length)
    ):
        assert (row["kept_bytes"], row["removed_spans"]) == expected, row["doc_id"]


def test_boundaries_periodic_text_and_edge_case_rows(spark):
    passage = generate_text("passage", 200)
    other = generate_text("other", 200)
    texts = [
        *(f"{n}{passage[:200]}{n}" for n in "12"),
        *(f"{n}{other[:199]}{n}" for n in "12"),
        *(
            "a" * 200,
            "b" * 201,
            "xyz" * 3000,
            f"{other[300:600]} and again {other[300:600]}",
        ),
        *("é" + passage[700:900], "ĩ" + passage[700:900]),
        *(other[700:850], other[850:1000], other[700:1000]),
        *(replace_random_words(generate_text("near", 400), n, 6) for n in range(6)),
    ]
    rows = [*enumerate(texts, 100), *edge_case_rows()]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows)), len(rows), 200
    )


@pytest.mark.parametrize("large_tie", [3, 1000])
def test_batches_are_compacted_into_levels_and_large_tie_groups_are_split(
    spark, monkeypatch, large_tie
):
    monkeypatch.setattr(suffix_index, "LARGE_TIE", large_tie)
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(250)]
    index = SuffixIndex(spark, min_length=18, head_bytes=5)
    for batch in range(5):
        index.add(documents(spark, rows[batch::5]))
    assert [level.n_batches for level in index.levels] == [4, 1]
    assert "Exchange" not in get_physical_plan(index._merge_scan(*index.levels))
    assert_matches_brute_force(
        remove_repeated_spans(documents(spark, rows), index.repeated_spans()), 250, 18
    )


def test_texts_spanning_multiple_slices(spark):
    rng = random.Random(0)
    unique_text = rng.randbytes(SLICE_BYTES).hex()
    boundary = slice(SLICE_BYTES - 100, SLICE_BYTES + 100)
    rows = [
        (1, "=" * 5_000_000),
        (2, unique_text),
        (3, f"<{unique_text[boundary]}>"),
        (4, "\0" * 300 + "end"),
    ]
    actual = collect_rows(
        remove_duplicate_substrings(documents(spark, rows))
        .orderBy("doc_id")
        .select("removed_spans")
    )
    spans = [
        [(span["start"], span["end"]) for span in row["removed_spans"]]
        for row in actual
    ]
    assert spans == [
        [(0, 5_000_000)],
        [(boundary.start, boundary.stop)],
        [(1, 201)],
        [(0, 300)],
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_add_raises_after_drop_levels(spark):
    index = SuffixIndex(spark)
    docs = documents(spark, [(1, "text")])
    index.add(docs)
    index.drop_levels()
    with pytest.raises(RuntimeError, match="drop_levels"):
        index.add(docs)
