"""Language identification with hyperdimensional computing.

Based on Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016). Each letter
maps to a random vector of +1/-1 values. An n-gram vector is the element-wise product (binding) of
its letter vectors, each rotated by its position. A text vector is the sum (bundling) of its n-gram
vectors, and a language prototype is the sum of its text vectors. The predicted language is the one
whose prototype has the highest cosine similarity to the text.

Letter vectors are derived deterministically from code points, so tasks need no shared lookup table.
Vectors are integer-valued, so the prototypes do not depend on how the texts are partitioned.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from duetrail.llm.batches import (
    to_code_points,
    find_run_bounds,
    mix_hash_bits,
    iter_text_slices,
)
from duetrail.llm.frames import (
    pack_columns,
    valid_utf8_text,
    unpack_columns,
    use_small_batches,
)

UNDETERMINED = "und"
# N-grams are summed in fixed-size stacks (counts fit in six bits), one block of stacks at a time.
GRAMS_PER_STACK, STACKS_PER_BLOCK = 63, 128


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _count_set_bits(bit_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Count the set bits at each position across 2**k - 1 packed bit arrays.

    Full adders reduce the inputs to the binary digits of the count, so only k arrays are unpacked.
    """
    bit_arrays, carries = iter(bit_arrays), []
    sum_bits = next(bit_arrays)
    for first, second in zip(bit_arrays, bit_arrays):
        half_sum = first ^ second
        carries.append(first & second | sum_bits & half_sum)
        sum_bits = sum_bits ^ half_sum
    low_bits = np.unpackbits(sum_bits, axis=1)
    return low_bits + 2 * _count_set_bits(carries) if carries else low_bits


def _iter_weighted_stacks(
    vector_ids: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    """For each weight bit, yield its value and stacks of the term indices that have it set.

    `vector_ids` must be sorted. Each stack belongs to a single vector and is padded with the
    sentinel index `len(weights)`.
    """
    for bit in range(int(weights.max(initial=0)).bit_length()):
        terms = np.flatnonzero(weights >> bit & 1)
        bounds = find_run_bounds(vector_ids[terms])
        pad_positions = np.repeat(bounds[1:], -np.diff(bounds) % GRAMS_PER_STACK)
        stacks = np.insert(terms, pad_positions, len(weights)).reshape(
            -1, GRAMS_PER_STACK
        )
        for start in range(0, len(stacks), STACKS_PER_BLOCK):
            yield 1 << bit, stacks[start : start + STACKS_PER_BLOCK]


class VectorSpace(NamedTuple):
    """N-gram encoder. `dimensions` must be a multiple of 64 and `gram_letters` at most 3."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return the bit vector for each code point, where a set bit represents -1."""
        seeds = mix_hash_bits(
            code_points.astype(np.uint64) + np.uint64((self.seed + 1) << 32)
        )
        words = mix_hash_bits(
            seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        return np.unpackbits(words.astype("<u8").view(np.uint8), axis=1)

    def _weighted_grams(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return the alphabet and the text index, ID and weight of each text's distinct n-grams.

        Runs of non-letters collapse to a single separator. Weights are 1 + floor(log2(count)), so
        a frequently repeated phrase does not dominate its text.
        """
        points, offsets = to_code_points(
            [f"{text} " for text in texts], _is_letter_or_mark
        )
        keep_mask = points != 0
        keep_mask[1:] |= points[:-1] != 0
        keep_mask[offsets] = True
        is_present = np.bincount(points) > 0
        alphabet = np.flatnonzero(is_present)
        letters = (np.cumsum(is_present) - 1)[points[keep_mask]]
        gram_ids = letters
        for _ in range(self.gram_letters - 1):
            letters = letters[1:]
            gram_ids = gram_ids[:-1] * len(alphabet) + letters
        ends = np.cumsum(np.add.reduceat(keep_mask, offsets, dtype=np.int64)).tolist()
        grams, counts = [], []
        for start, end in zip([0, *ends], ends[:-1]):
            text_grams = np.sort(
                gram_ids[start : max(end - self.gram_letters + 1, start)]
            )
            bounds = find_run_bounds(text_grams)
            grams.append(text_grams[bounds[:-1]])
            counts.append(bounds[1:] - bounds[:-1])
        text_ids = np.repeat(np.arange(len(texts)), list(map(len, grams)))
        return (
            alphabet,
            text_ids,
            np.concatenate(grams),
            np.frexp(np.concatenate(counts))[1],
        )

    def bundle(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Return one vector per group, summing the n-grams of text i into vector `group_ids[i]`.

        Each vector sums only the n-grams in its group, so cost does not grow with alphabet size.
        """
        alphabet, text_ids, grams, weights = self._weighted_grams(texts)
        vector_ids = group_ids[text_ids]
        n_vectors = group_ids.max() + 1
        if not np.array_equal(group_ids, np.arange(len(texts))):
            keys = pa.array(grams * n_vectors + vector_ids).dictionary_encode()
            weights = np.bincount(keys.indices.to_numpy(), weights).astype(np.int64)
            grams, vector_ids = np.divmod(keys.dictionary.to_numpy(), n_vectors)
            grams, vector_ids, weights = np.stack([grams, vector_ids, weights])[
                :, np.argsort(vector_ids)
            ]

        # Append an all-zero sentinel letter to the alphabet for the n-gram that pads the stacks.
        bits = np.pad(self.letter_bits(alphabet), [(0, 1), (0, 0)])
        gram_size = self.gram_letters
        rotated = [
            np.packbits(np.roll(bits, shift, axis=1), axis=1)
            for shift in range(gram_size)
        ]
        letter_ids = np.unravel_index(grams, [len(alphabet)] * gram_size)
        letter_ids = [np.append(ids, len(alphabet)) for ids in letter_ids]

        def bind_grams(terms: np.ndarray) -> np.ndarray:
            return reduce(
                xor,
                (
                    table.take(ids[terms], axis=0)
                    for table, ids in zip(rotated, letter_ids)
                ),
            )

        negative_counts = np.zeros((n_vectors, self.dimensions))
        for bit_value, stacks in _iter_weighted_stacks(vector_ids, weights):
            counts = _count_set_bits(map(bind_grams, stacks.T))
            targets = vector_ids[stacks[:, 0]]
            for start, end in pairwise(find_run_bounds(targets).tolist()):
                negative_counts[targets[start]] += float(bit_value) * counts[
                    start:end
                ].sum(axis=0, dtype=np.uint16)
        return (
            np.bincount(vector_ids, weights, n_vectors)[:, None] - 2 * negative_counts
        )


class LanguageModel(NamedTuple):
    """Trained language labels in ascending order, with a unit-length prototype for each."""

    space: VectorSpace
    languages: list[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated vectors."""
        return 3 / self.space.dimensions**0.5

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the closest language and its cosine similarity for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        vectors = self.space.bundle(texts, np.arange(len(texts)))
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        similarities = np.round(vectors @ self.prototypes.T / norms, 9)
        best_matches = zip(
            texts, similarities.argmax(axis=1), similarities.max(axis=1).clip(0, 1)
        )
        return [
            (
                (self.languages[idx], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, idx, score in best_matches
        ]


def train_language_model(
    docs: DataFrame, space: VectorSpace = VectorSpace(), max_languages: int = 2_000
) -> LanguageModel:
    """Train one prototype per language from the `text` of rows with a non-null `lang`.

    Vectors are pre-aggregated per partition, so a dominant language does not cause skew. Languages
    whose texts contain no letters are dropped. Prototypes are collected to the driver and
    serialized with every task (8 bytes per dimension each), so more than `max_languages` distinct
    languages raises a ValueError.
    """
    if space.dimensions % 64 or not 1 <= space.gram_letters <= 3:
        raise ValueError(
            "dimensions must be a multiple of 64, and gram_letters 1, 2 or 3"
        )
    use_small_batches(docs.sparkSession)
    lang = col("lang").cast("string")
    labelled_df = docs.where(lang.isNotNull()).select(
        lang, valid_utf8_text().alias("text")
    )
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} different values; see max_languages"
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(space.dimensions, np.int64)
        )
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            labels = rows["lang"].dictionary_encode()
            vectors = space.bundle(rows["text"].to_pylist(), labels.indices.to_numpy())
            for lang, vector in zip(labels.dictionary.to_pylist(), vectors):
                sums[lang] += vector.astype(np.int64)
        for lang, vector in sums.items():
            yield pa.record_batch({"lang": [lang], "vector": [vector]})

    sums = (
        labelled_df.mapInArrow(aggregate_partition, "lang string, vector array<bigint>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    vectors = sums["value"].to_numpy().reshape(-1, space.dimensions).astype(float)
    nonzero_rows = np.flatnonzero(vectors.any(axis=1))
    languages = sums["lang"].take(nonzero_rows * space.dimensions).to_pylist()
    norms = np.linalg.norm(vectors[nonzero_rows], axis=1, keepdims=True)
    return LanguageModel(space, languages, vectors[nonzero_rows] / norms)


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    use_small_batches(docs.sparkSession)
    result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})

    @arrow_udf("lang string, score double")
    def predict_languages(texts: pa.Array) -> pa.Array:
        predictions = [
            row
            for chunk in iter_text_slices(texts)
            for row in model.predict(texts[chunk].to_pylist())
        ]
        return pa.array(predictions, result_type)

    return pack_columns(docs, guess=predict_languages(valid_utf8_text()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its cosine similarity `score` (0 to 1), using only the `text` column.

    Ties go to the language that sorts first. Null texts and texts without letters get `und` with
    score 0, as do all texts if the model has no languages.
    """
    output_columns = {"lang_pred": col("guess.lang"), "score": col("guess.score")}
    return unpack_columns(_with_predictions(docs, model), output_columns)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Return rows scoring above `min_score` (default: `model.chance_score`), unchanged.

    A model with no languages cannot score texts, so only rows without letters are dropped.
    """
    if not model.languages:
        return docs.where(valid_utf8_text().rlike(r"\p{L}"))
    min_score = model.chance_score if min_score is None else min_score
    return unpack_columns(
        _with_predictions(docs, model).where(col("guess.score") > min_score)
    )
