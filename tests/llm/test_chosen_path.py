"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

import itertools
import random

import pytest

from duetrail.llm import crowds
from duetrail.llm.chosen_path import (
    JoinSettings,
    drop_near_duplicates,
    compute_similarity_classes,
)
from tests.llm.corpus import (
    replace_random_words,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_rows, collect_sorted_values

COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def brute_force(rows):
    word_lists = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        set(zip(*(words[n:] for n in range(5)))) or {tuple(words)}
        for words in word_lists
    ]
    classes = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            if classes[a] is not classes[b]:
                classes[a].update(classes[b])
                for member in classes[a]:
                    classes[member] = classes[a]
    member_ids = [
        {rows[member][0] for member in members} - {None} for members in classes
    ]
    results = zip(rows, member_ids, n_links, classes)
    expected = [
        (row[0], min(ids, default=None), n, len(members))
        for row, ids, n, members in results
    ]
    return collect_sorted_values(
        [dict(zip(COLUMNS, row)) for row in expected], *COLUMNS
    )


def test_duplicates_transitive_chains_and_edge_cases_match_brute_force(spark):
    texts = [
        replace_random_words(generate_text(seed, 200), n, n)
        for seed in range(10)
        for n in (0, 0, 1, 2, 4, 5, 9)
    ]
    chain = itertools.accumulate(
        range(30), lambda text, n: replace_random_words(text, n, 3), initial=texts[0]
    )
    rows = [
        *enumerate([*texts, *chain, "Two  words", "two\nWORDS", "two"], 100),
        *edge_case_rows(),
    ]
    assert collect_sorted_values(
        compute_similarity_classes(documents(spark, rows)), *COLUMNS
    ) == brute_force(rows)


def test_large_buckets_are_split_or_tiled_without_missing_or_duplicate_links(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "FEW_SETS", 40)
    monkeypatch.setattr(crowds, "TILE_SETS", 40)
    dense = [
        replace_random_words(generate_text("dense", 150), n, n % 5) for n in range(200)
    ]
    templated = [
        f"{generate_text('frame', 60)} {replace_random_words(generate_text(n // 2, 50), n, 1)}"
        for n in range(300)
    ]
    chain = itertools.accumulate(
        range(99), lambda text, n: replace_random_words(text, n, 2), initial=dense[0]
    )
    rows = list(enumerate([*dense, *templated, *chain]))
    classes_df = compute_similarity_classes(
        documents(spark, rows), JoinSettings(small_bucket=8)
    )
    assert collect_sorted_values(classes_df, *COLUMNS) == brute_force(rows)


@pytest.mark.parametrize("recall", [0.7, 0.999])
def test_meets_target_recall_for_pairs_at_similarity_threshold(spark, recall):
    rng, texts = random.Random(0), []
    for _ in range(500):
        words = [str(rng.random()) for _ in range(104)]
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    docs = documents(spark, enumerate(texts))
    rows = collect_rows(compute_similarity_classes(docs, JoinSettings(recall=recall)))
    linked_variants = [row["doc_id"] % 3 for row in rows if row["n_links"]]
    assert (
        linked_variants.count(0) == linked_variants.count(1) >= 500 * (recall - 0.01)
        and 2 not in linked_variants
    )


def test_higher_recall_requires_more_runs():
    assert JoinSettings(recall=0.9).runs < JoinSettings(recall=0.999).runs
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)


def test_keeps_exactly_one_unchanged_row_per_class(spark):
    text = generate_text(1, 200)
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (30, text),
            (20, replace_random_words(text, 1, 1)),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.exceptAll(docs).isEmpty()
    expected_ids = [None, -(2**63), 1, 4, 5, 6, 7, 8, 8, 20, 2**63 - 1]
    assert collect_sorted_values(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_empty_table(spark):
    assert compute_similarity_classes(documents(spark, [])).collect() == []


@pytest.fixture
def n_visits(monkeypatch):
    """Shrink the tile size and record the number of set-to-tile assignments per comparison."""
    original_compare, counts = crowds._compared, []

    def count_and_compare(assignments_df, similarity_test):
        counts.append(assignments_df.count())
        return original_compare(assignments_df, similarity_test)

    monkeypatch.setattr(crowds, "TILE_SETS", 16)
    monkeypatch.setattr(crowds, "_compared", count_and_compare)
    return counts


def test_dense_cluster_keeps_all_links_with_few_tile_assignments_per_set(
    shuffling_spark, n_visits
):
    original = generate_text("crowd", 300)
    texts = [replace_random_words(original, n, 1 + n % 2) for n in range(600)]
    texts += [
        replace_random_words(original, f"loose {n}", 4 + n % 4) for n in range(12)
    ]
    unique_suffixes = (
        " ".join(f"{n}-{k}" for k in range(20 + n % 40)) for n in range(600)
    )
    pages = [f"{generate_text('template', 300)} {suffix}" for suffix in unique_suffixes]
    rows = list(enumerate([*texts, *texts[::50], *pages]))
    classes_df = compute_similarity_classes(documents(shuffling_spark, rows))
    assert collect_sorted_values(classes_df, *COLUMNS) == brute_force(rows)
    # Comparing all tiles would take 39 assignments per set; the templated pages need none.
    assert sum(n_visits) <= 3 * len(texts)


def test_deduplicates_loose_cluster_with_few_tile_assignments_per_set(spark, n_visits):
    rows = [
        (n, replace_random_words(generate_text("crowd", 300), n, 3 + (n % 9 == 0)))
        for n in range(900)
    ]
    rows += [
        (-n, replace_random_words(generate_text("crowd", 300), n, 5 + n))
        for n in range(1, 6)
    ]
    retained_ids = collect_sorted_values(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    )
    assert retained_ids == sorted(
        {(class_id,) for _, class_id, *_ in brute_force(rows)}
    )
    assert 1 < len(retained_ids) and sum(n_visits) <= 7 * len(rows)
