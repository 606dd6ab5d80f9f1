"""Task-local suffix sampling and duplicate detection over sorted suffixes.

A window is any `length` consecutive bytes of a text. Each window is assigned to its minimizer: of
the suffixes that start in it, the one whose head (leading bytes) has the smallest hash (Grabowski
and Raniszewski, "Sampled suffix array with minimizers", 2017). The choice depends only on the
window's bytes, so equal windows map to suffixes with equal heads at the same offset in the window.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duetrail.llm.batches import find_run_bounds, mix_hash_bits

_BYTE_HASHES = mix_hash_bits(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


class SuffixSamples(NamedTuple):
    """Sampled suffixes, each covering `n_windows` windows of `text` from `start`, `lead` bytes earlier.

    `original` is the index of the first sample covering identical bytes, often the sample itself.
    """

    text: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    n_windows: np.ndarray
    original: np.ndarray
    head: np.ndarray


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint32(15))) * np.uint32(0x9E3779B1) + right


def sample_suffixes(texts: list[bytes], length: int, head_bytes: int) -> SuffixSamples:
    """Sample the minimizer suffixes of the texts, about two per `length - head_bytes` bytes."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    hashes = _sliding_reduce(_BYTE_HASHES.take(data), head_bytes, _hash_pair)
    packed_keys = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(
        packed_keys, length - head_bytes + 1, np.minimum
    ).astype(np.int32)
    offsets = np.cumsum([0, *map(len, texts)])
    for end in offsets[1:].tolist():
        minimizers[max(end - length + 1, 0) : end] = -1
    bounds = find_run_bounds(minimizers)
    is_valid = minimizers[bounds[:-1]] >= 0
    starts = bounds[:-1][is_valid]
    n_windows = np.diff(bounds)[is_valid]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = zip(starts.tolist(), (starts + n_windows + length - 1).tolist())
    seen = {}
    first_occurrence = np.array(
        [seen.setdefault(joined[slice(*span)], i) for i, span in enumerate(spans)]
    )
    heads = sliding_window_view(data, head_bytes)[minimizers[starts]]
    return SuffixSamples(
        text_indices,
        starts - offsets[text_indices],
        minimizers[starts] - starts,
        n_windows,
        first_occurrence,
        heads,
    )


def find_duplicate_sample_runs(samples: SuffixSamples) -> tuple[np.ndarray, np.ndarray]:
    """Return the first sample index and the window count of each run of duplicated samples."""
    is_duplicate = np.bincount(samples.original)[samples.original] > 1
    run_starts = find_run_bounds(np.where(is_duplicate, samples.text, -1))[:-1]
    return (
        run_starts[is_duplicate[run_starts]],
        np.add.reduceat(samples.n_windows, run_starts)[is_duplicate[run_starts]],
    )


def _compute_ranks_and_lcp(
    strings: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's sort rank and the longest common prefix (LCP) array, indexed by rank."""
    padded = np.array(strings, f"S{depth}")
    order = np.argsort(padded)
    sorted_bytes = padded[order].view(np.uint8).reshape(-1, depth)
    is_mismatch = np.ones((len(sorted_bytes), depth + 1), bool)
    is_mismatch[1:, :depth] = sorted_bytes[1:] != sorted_bytes[:-1]
    return np.argsort(order), is_mismatch.argmax(axis=1)


def find_repeated_windows(
    excerpts: list[bytes], leads: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return runs of windows found in multiple excerpts, as arrays (excerpt index, start, end).

    Each excerpt holds the windows of the suffix that starts `lead` bytes into it. The suffixes and
    the reversed bytes before them are sorted separately. Two windows with the same lookback are
    equal if and only if they share a run of sufficiently long LCPs in both sort orders.
    """
    excerpt_leads = list(zip(excerpts, leads.tolist()))
    forward_rank, forward_lcp = _compute_ranks_and_lcp(
        [excerpt[lead:] for excerpt, lead in excerpt_leads], length
    )
    backward_rank, backward_lcp = _compute_ranks_and_lcp(
        [excerpt[:lead][::-1] for excerpt, lead in excerpt_leads], length
    )
    n_windows = np.array([len(excerpt) for excerpt in excerpts]) - length + 1
    is_repeated = np.zeros((len(excerpts), n_windows.max() + 2), bool)
    for lookback in range(leads.max() + 1):
        candidates = np.flatnonzero(
            (leads >= lookback) & (leads - n_windows < lookback)
        )
        forward_run = np.cumsum(forward_lcp < length - lookback)[
            forward_rank[candidates]
        ]
        backward_run = np.cumsum(backward_lcp < lookback)[backward_rank[candidates]]
        group_keys = forward_run * (len(excerpts) + 1) + backward_run
        _, group_ids, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        matched = candidates[group_sizes[group_ids] > 1]
        is_repeated[matched, leads[matched] - lookback + 1] = True
    excerpt_indices, bounds = np.nonzero(np.diff(is_repeated))
    return excerpt_indices[::2], bounds[::2], bounds[1::2] + length - 1
