"""NumPy helpers for the Arrow batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size so that their arrays fit in the CPU cache.
# Each row adds a fixed overhead, which also bounds the number of rows per slice.
SLICE_BYTES, ROW_BYTES = 1 << 19, 1 << 10

# An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class TokenizedTexts(NamedTuple):
    """Word hashes and offsets for a batch of texts. Text i spans `first[i]:first[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges `[low, high)` into parallel (range index, value) arrays."""
    counts = high - low
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) + (high - np.cumsum(counts))[range_ids]


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `n_bytes` over non-null texts, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    for start, end in pairwise(find_run_bounds(np.cumsum(sizes) // n_bytes).tolist()):
        yield slice(start, end)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup whole rows into batches that each hold about `n_bytes` of `text`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], min(n_bytes, SLICE_BYTES)):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= n_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by the integer column `key` so that no group spans two batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_code_points(
    texts: list[str], is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of `texts` and the separator offsets.

    A 0 separator precedes each text and ends the array. Characters failing `is_word_char` become 0.
    """
    code_points = np.frombuffer(
        "\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lowercase_table = np.zeros(distinct_points[-1] + 1, np.uint32)
    lowercase_table[distinct_points] = [
        ord(c.lower()[0]) if is_word_char(c) else 0 for c in map(chr, distinct_points)
    ]
    return lowercase_table.take(code_points), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


def tokenize_words(
    texts: list[str], is_word_char: Callable[[str], bool]
) -> TokenizedTexts:
    """Split texts into runs of `is_word_char` characters and hash each one case-insensitively."""
    code_points, separator_offsets = to_code_points(texts, is_word_char)
    boundaries = np.flatnonzero(np.diff(code_points != 0)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    powers, inverses = (
        np.cumprod(np.full(len(code_points), b, np.uint64))
        for b in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    hashes = mix_hash_bits(
        np.add.reduceat(code_points * powers, starts) * inverses[starts]
    )
    first_word = np.searchsorted(starts, separator_offsets)
    text_offsets = np.repeat(separator_offsets[:-1] + 1, np.diff(first_word))
    return TokenizedTexts(
        hashes, starts - text_offsets, ends - text_offsets, first_word
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` consecutive hashes."""
    ngram_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngram_hashes = (
            ngram_hashes * np.uint64(_HASH_BASE)
            + hashes[offset : offset + len(ngram_hashes)]
        )
    return mix_hash_bits(ngram_hashes)
