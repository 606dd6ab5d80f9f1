"""Tests for hyperdimensional language profiles: vector math and accuracy on synthetic languages."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from duetrail.llm.languages import (
    VectorSpace,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.compare import collect_rows, collect_sorted_values

SYLLABLES = {
    "xa": "ka lo mi ru te sa no vi pe du",
    "xb": "ka lo mi ru sch ein ung ber ach tz",
    "xc": "да но ли ку ше мо ря ви",
}


def make_labelled_rows(seeds, n_words):
    return [
        (seed, generate_text(f"{lang}{seed}", n_words, syllables), lang, None)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "xd", None),
        (2, "123", "xd", None),
        (3, "unlabelled", None, None),
    ]
    return train_language_model(
        documents(spark, make_labelled_rows(range(10), 200) + invalid_rows)
    )


def reference_vector(text, space: VectorSpace) -> np.ndarray:
    @cache
    def encode_letter(character, position):
        bits = space.letter_bits(np.array([ord(character)]))[0]
        return np.roll(1 - 2 * bits.astype(int), position)

    lowercased = "".join(character.lower()[0] for character in text or "")
    normalized = regex.sub(r"[^\p{L}\p{M}]+", "\0", f" {lowercased} ")
    vector = np.zeros(space.dimensions)
    for trigram, count in Counter(
        zip(normalized, normalized[1:], normalized[2:])
    ).items():
        vector += count.bit_length() * np.prod(
            list(map(encode_letter, trigram, range(3))), axis=0
        )
    return vector


@given(st.lists(st.text("abÉé漢 .1", max_size=30), min_size=1, max_size=4))
@settings(deadline=None)
def test_bundle_equals_weighted_sum_of_trigram_vectors(texts):
    space = VectorSpace(dimensions=128)
    for text, vector in zip(texts, space.bundle(texts, np.arange(len(texts)))):
        assert vector.tolist() == reference_vector(text, space).tolist()


def test_prototypes_predictions_and_scores_match_reference(spark):
    space = VectorSpace(dimensions=256)
    rng = random.Random(0)
    ideographs = [chr(0x4E00 + n) for n in range(3000)]
    rows = [(n, "".join(rng.choices(ideographs, k=9000)), "xd", None) for n in (1, 2)]
    docs = documents(
        spark, [*make_labelled_rows(range(4), 150), *rows, *edge_case_rows()]
    ).coalesce(2)
    model = train_language_model(docs, space)
    rows = collect_rows(identify_languages(docs, model))
    vectors = np.array([reference_vector(row["text"], space) for row in rows])
    sums = (
        np.array([[row["lang"] == lang for row in rows] for lang in model.languages])
        @ vectors
    )
    prototypes = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    assert model.languages == [*SYLLABLES, "xd"] and np.allclose(
        model.prototypes, prototypes
    )
    for row, vector in zip(rows, vectors):
        similarities = prototypes @ vector / max(np.linalg.norm(vector), 1)
        assert row["lang_pred"] == (
            model.languages[similarities.argmax()] if vector.any() else "und"
        )
        assert row["score"] == pytest.approx(max(*similarities, 0), abs=1e-8)


def test_identifies_unseen_short_texts(spark, model):
    rows = collect_rows(
        identify_languages(
            documents(spark, make_labelled_rows(range(100, 200), 15)), model
        )
    )
    assert model.languages == list(SYLLABLES)
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.98


def test_partitioning_does_not_change_the_model(spark, model):
    retrained_model = train_language_model(
        documents(spark, make_labelled_rows(range(10), 200)).repartition(3)
    )
    assert np.array_equal(retrained_model.prototypes, model.prototypes)


def test_handles_edge_case_rows(spark, model):
    rows = collect_rows(identify_languages(documents(spark, edge_case_rows()), model))
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_filters_out_texts_in_unknown_languages(spark, model):
    unknown_lang_text = generate_text(1, 100, "αλ φα βη τα γα μα").translate(
        str.maketrans("", "", "theofandis")
    )
    docs = documents(
        spark, [(1, generate_text(1, 5)), (2, unknown_lang_text), (3, "404"), (4, None)]
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_values(
        filtered_df, "doc_id"
    ) == [(1,)]


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(
        spark, [(1, "same words", "zz", None), (2, "same words", "aa", None)]
    )
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert (
        collect_sorted_values(predictions_df, "lang_pred", "score") == [("aa", 1.0)] * 2
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "text"), (2, "2")])
    assert (
        collect_sorted_values(identify_languages(docs, model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_values(filter_by_language_score(docs, model), "doc_id") == [
        (1,)
    ]


def test_raises_when_label_count_exceeds_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            documents(spark, make_labelled_rows([1], 5)), max_languages=2
        )


def test_empty_table(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
