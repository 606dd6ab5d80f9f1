"""Task-local word shingling: shingle sets, MinHash sketches and exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from duetrail.llm.batches import (
    tokenize_words,
    hash_ngrams,
    find_run_bounds,
    mix_hash_bits,
)

# A sketch holds this many MinHash values per set, each truncated to two bytes.
SKETCH_TOKENS, TOKEN_TYPE = 128, np.dtype("<u2")
SHINGLES_PER_BLOCK = 1024


def build_shingle_sets(texts: list[str], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = tokenize_words(texts, lambda character: not character.isspace())
    shingles = hash_ngrams(words.hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.first.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(hash_ngrams(words.hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_shingles[find_run_bounds(sorted_shingles)[:-1]])
    return shingle_sets


def compute_minhash_sketches(shingle_sets: list[np.ndarray], seed: int) -> np.ndarray:
    """Return a MinHash sketch for each set, one per row.

    Two rows match at a given position with probability equal to their sets' Jaccard similarity.
    """
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, shingle_sets[:-1])])
    multipliers = mix_hash_bits(
        np.arange(SKETCH_TOKENS, dtype=np.uint64) + np.uint64((seed + 1) << 32)
    )
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts)
        for multiplier in multipliers.astype("u4") | 1
    ]
    return np.stack(min_hashes, axis=1).astype(TOKEN_TYPE)


def compute_overlap_matrix(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Count the shingles shared by each left and right set, using incidence matrix products."""
    sizes = np.array([len(shingle_set) for shingle_set in (*left, *right)])
    shingles = np.concatenate([*left, *right])
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    set_ids = set_ids[order]
    bounds = find_run_bounds(shingles[order])
    counts = np.diff(bounds)
    first_set = set_ids[bounds[:-1]]
    last_set = set_ids[bounds[1:] - 1]
    on_both_sides = (first_set < len(left)) & (last_set >= len(left))

    # A shingle in exactly two sets counts towards a single pair, so it needs no incidence column.
    overlaps = np.zeros((len(left), len(right)))
    is_pair = on_both_sides & (counts == 2)
    np.add.at(overlaps, (first_set[is_pair], last_set[is_pair] - len(left)), 1)
    is_common = on_both_sides & (counts > 2)
    set_ids = set_ids[np.repeat(is_common, counts)]
    columns = np.repeat(np.arange(is_common.sum()), counts[is_common])
    for start, end in pairwise(find_run_bounds(columns // SHINGLES_PER_BLOCK).tolist()):
        block_columns = columns[start:end] % SHINGLES_PER_BLOCK
        incidence = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], block_columns] = 1
        overlaps += incidence[: len(left)] @ incidence[len(left) :].T
    return overlaps
