"""The helpers that tasks use on their batches."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from duetrail.llm.batches import tokenize_words, iter_text_slices, rebatch_by_key
from duetrail.llm.shingles import compute_overlap_matrix, build_shingle_sets


@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 6))
def test_regrouped_batches_keep_every_row_and_split_no_group(keys, batch_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    regrouped = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(regrouped, []) == keys
    assert sum(len(set(batch)) for batch in regrouped) == len(set(keys))


def test_slices_cover_all_texts_once():
    texts = pa.array(["a" * size for size in (0, 600_000, 5, 5, 2_000_000, 0)])
    assert [text for part in iter_text_slices(texts) for text in texts[part]] == list(
        texts
    )
    assert not list(iter_text_slices(pa.array([], pa.string())))


@given(st.lists(st.text("aAbé😀 \n", max_size=12), max_size=5))
def test_words_are_found_in_place_and_hashed_regardless_of_case(texts):
    words = tokenize_words(texts, lambda character: not character.isspace())
    found = [
        [
            text[words.starts[at] : words.ends[at]]
            for at in range(*words.first[n : n + 2])
        ]
        for n, text in enumerate(texts)
    ]
    assert found == [text.split() for text in texts]
    spelled = [word.lower() for own in found for word in own]
    assert (
        len(set(zip(spelled, words.hashes)))
        == len(set(spelled))
        == len(set(words.hashes))
    )


@given(st.lists(st.lists(st.sampled_from("abc"), max_size=9), min_size=2, max_size=6))
def test_overlap_matrix_is_exact(word_lists):
    plain = [set(zip(words, words[1:])) or {tuple(words)} for words in word_lists]
    sets = build_shingle_sets([" ".join(words) for words in word_lists], 2)
    expected = [[len(a & b) for b in plain[1:]] for a in plain[:2]]
    assert compute_overlap_matrix(sets[:2], sets[1:]).tolist() == expected
