"""Tests for spot signatures and similarity matching against a pure Python reference."""

import itertools

import pytest
import regex
from pyspark.sql.functions import col, lit

from duetrail.llm.spot_signatures import (
    ANCHOR_WORDS,
    likeness,
    find_similar_fingerprints,
    compute_spot_signatures,
    with_fingerprints,
)
from tests.llm.corpus import (
    replace_random_words,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_rows


def reference_signatures(text, chain_length=2, distance=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors, signatures = set(ANCHOR_WORDS), set()
    for is_anchor, run in itertools.groupby(
        range(len(words)), lambda pos: words[pos] in anchors
    ):
        run = list(run)
        for pos in run if is_anchor or len(run) > min(32, len(words) / 2) else ():
            next_words = (
                words[n] for n in range(pos + 1, len(words)) if words[n] not in anchors
            )
            chain = itertools.islice(
                next_words, distance - 1, chain_length * distance, distance
            )
            signatures.add((words[pos], *chain))
    return signatures or {text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("options", [{}, {"chain_length": 3, "distance": 2}])
def test_signatures_cover_the_full_text_of_every_row(spark, options):
    rows = collect_rows(
        with_fingerprints(documents(spark, edge_case_rows()), **options)
    )
    assert len(rows) == len(edge_case_rows()) and {row["key"] for row in rows} == {
        "theirs"
    }
    expected = [frozenset(reference_signatures(row["text"], **options)) for row in rows]
    assert [len(row["signatures"]) for row in rows] == list(map(len, expected))
    fingerprints = [row["fingerprint"] for row in rows]
    assert (
        len(set(zip(fingerprints, expected)))
        == len(set(fingerprints))
        == len(set(expected))
    )


def test_fingerprint_ignores_navigation_menus_case_and_punctuation(spark):
    body = "The cat sat quietly on a warm mat."
    texts = [
        body,
        f"Home | News | Sport\n{body.upper()}\nContact",
        body.replace("warm", "cold"),
    ]
    rows = collect_rows(
        with_fingerprints(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != rows[2]["fingerprint"]


@pytest.mark.parametrize("n_words", [20, 500])
def test_shared_footer_does_not_dominate_similarity_of_texts_without_anchors(
    spark, n_words
):
    def make_text_column(seed):
        words = [
            word
            for word in generate_text(seed, 900, "да но ли ку ше").split()
            if word not in ANCHOR_WORDS
        ]
        return lit(" ".join(words[:n_words]) + " Released under the MIT License.")

    score = likeness(
        compute_spot_signatures(make_text_column(1)),
        compute_spot_signatures(make_text_column(2)),
    )
    assert 0 < spark.range(1).select(score).first()[0] < 3 / n_words


def test_similarity_is_exact_unless_pruned_by_length_filter(spark):
    pairs = [
        ([1, 2, 3], [2, 3, 4]),
        (list(range(8)), list(range(10))),
        ([1], list(range(10))),
    ]
    pairs_df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    scores = pairs_df.select(likeness(col("a"), col("b"), 0.8)).collect()
    assert [score for (score,) in scores] == [0.5, 0.8, 0.0]


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_similar_pairs_match_brute_force(spark, threshold):
    originals = [generate_text(seed, 40 + 25 * seed) for seed in range(8)]
    texts = [
        replace_random_words(text, n, n)
        for text in originals
        for n in (0, 0, 1, 3, 6, 12)
    ]
    texts += [
        text[: len(text) * tenths // 10] for text in originals for tenths in (5, 8, 9)
    ]
    fingerprinted_df = with_fingerprints(
        documents(spark, [*enumerate(texts, 100), *edge_case_rows()])
    )
    signature_sets = {
        row["fingerprint"]: reference_signatures(row["text"])
        for row in collect_rows(fingerprinted_df)
    }
    pairs = map(frozenset, itertools.combinations(signature_sets, 2))
    scores = {pair: jaccard(*map(signature_sets.get, pair)) for pair in pairs}
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    actual = find_similar_fingerprints(fingerprinted_df, threshold).collect()
    assert len(actual) == len(expected) > 20
    assert {frozenset(row[:2]): row.likeness for row in actual} == expected


def test_empty_table(spark):
    assert (
        find_similar_fingerprints(with_fingerprints(documents(spark, []))).collect()
        == []
    )
