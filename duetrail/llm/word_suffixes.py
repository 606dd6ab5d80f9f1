"""Task-local construction and binary search of a word-level suffix array for one shard.

Words are dictionary-encoded, never hashed. Each text ends with a unique sentinel token so that
matches cannot cross text boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duetrail.llm.batches import expand_ranges

UNKNOWN_TOKEN = -1

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to 0, the word separator.
_WORD_TRANSLATION_TABLE = bytes(
    byte * (byte > 0x7F or chr(byte).isalnum()) for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Texts stored as one flat token array, where text i is `tokens[starts[i]:starts[i + 1]]`.

    Each token is either an index into `vocabulary` or a larger end-of-text sentinel.
    """

    tokens: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each token position."""
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        return text_indices, positions - self.starts[text_indices]

    def tokens_in(self, other: TokenizedTexts) -> np.ndarray:
        """Re-encode with `other`'s vocabulary, using `UNKNOWN_TOKEN` for unseen words and sentinels."""
        token_map = (
            pc.index_in(self.vocabulary, other.vocabulary)
            .fill_null(UNKNOWN_TOKEN)
            .to_numpy()
        )
        return np.append(token_map, UNKNOWN_TOKEN).take(self.tokens, mode="clip")


class PatternMatches(NamedTuple):
    """The match `length` and suffix array range [`low`, `high`) of each pattern."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize binary texts into words: runs of ASCII alphanumeric and non-ASCII characters."""
    normalized = b"\0".join([b"", *texts.to_pylist(), b""]).translate(
        _WORD_TRANSLATION_TABLE
    )
    word_bounds = np.flatnonzero(np.diff(np.frombuffer(normalized, np.uint8) != 0))
    offsets = np.append(0, np.cumsum(word_bounds[1::2] - word_bounds[::2]))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.translate(None, b"\0")),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    text_ends = np.searchsorted(
        word_bounds[::2], np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    )
    text_indices = np.arange(len(texts))
    tokens = np.insert(
        words.indices.to_numpy(), text_ends, len(words.dictionary) + text_indices
    )
    return TokenizedTexts(
        tokens, np.append(0, text_ends + text_indices + 1), words.dictionary
    )


class SuffixArray:
    """A token suffix array (`order`) and its inverse (`rank`), built by prefix doubling.

    Based on Larsson and Sadakane, "Faster Suffix Sorting" (2007): each pass sorts only the
    suffixes that are still tied, comparing twice as many tokens as the previous pass.
    """

    def __init__(self, tokens: np.ndarray):
        size = len(tokens)
        self._token_starts = np.append(0, np.cumsum(np.bincount(tokens)))
        bits_per_token = len(self._token_starts).bit_length()
        keys = np.zeros(size, np.int64)
        depth = 63 // bits_per_token
        for offset in range(depth):
            keys <<= bits_per_token
            keys[: max(size - offset, 0)] += tokens[offset:]
        self.order, self.rank, tied = (
            np.arange(size, dtype=np.int32) for _ in range(3)
        )
        while len(tied):
            sort_order = np.argsort(keys)
            suffixes = self.order[tied][sort_order]
            keys = keys[sort_order]
            is_group_start = np.ones(len(tied) + 1, bool)
            is_group_start[1:-1] = keys[1:] != keys[:-1]
            self.order[tied] = suffixes
            self.rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
            tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
            suffixes = self.order[tied]
            keys = (
                self.rank[suffixes].astype(np.int64) * size
                + self.rank[suffixes + depth]
            )
            depth *= 2

    def _first_reaching(
        self, matches: PatternMatches, min_rank: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose continuation has rank >= `min_rank`."""
        low = matches.low.copy()
        high = matches.high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            next_rank = self.rank[self.order[mid] + matches.length[active]]
            is_less = next_rank < min_rank[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low

    def _extended(
        self,
        matches: PatternMatches,
        ngrams: PatternMatches,
        max_lengths: np.ndarray | int,
    ) -> PatternMatches:
        """Extend each match with the n-gram that follows it, if their concatenation occurs."""
        next_pos = np.arange(len(matches.length)) + matches.length
        added_length = ngrams.length[next_pos]
        candidates = np.flatnonzero(
            (added_length > 0) & (matches.length + added_length <= max_lengths)
        )
        prefixes = PatternMatches(*(field[candidates] for field in matches))
        next_pos = next_pos[candidates]
        low = ngrams.low[next_pos]
        high = ngrams.high[next_pos]
        non_empty = np.flatnonzero(prefixes.length)
        for bound in (low, high):
            bound[non_empty] = self._first_reaching(
                PatternMatches(*(f[non_empty] for f in prefixes)), bound[non_empty]
            )
        is_match = low < high
        extended = PatternMatches(*(field.copy() for field in matches))
        for field, values in zip(
            extended, (prefixes.length + added_length[candidates], low, high)
        ):
            field[candidates[is_match]] = values[is_match]
        return extended

    def pieces(self, pattern: np.ndarray) -> list[PatternMatches]:
        """Return the matches of the n-gram at each position of `pattern`, for n = 1, 2, 4, ...

        `pattern` must end with `UNKNOWN_TOKEN`. An n-gram with no match has length 0.
        """
        bounds = self._token_starts.astype(np.int32)
        level = PatternMatches(
            (pattern != UNKNOWN_TOKEN).astype(np.int32),
            bounds[pattern],
            bounds[pattern + 1],
        )
        levels = []
        while level.length.any():
            levels.append(level)
            doubled = self._extended(level, level, 2 * level.length)
            level = doubled._replace(
                length=doubled.length * (doubled.length > level.length)
            )
        return levels

    def longest_matches(
        self, ngram_levels: list[PatternMatches], max_lengths: np.ndarray
    ) -> PatternMatches:
        """Return the longest matching prefix of each pattern suffix, capped at `max_lengths`.

        Each match is assembled from the n-grams returned by `pieces`, longest first, so its cost
        is logarithmic in its length.
        """
        matches = PatternMatches(*np.zeros((3, len(max_lengths)), np.int32))
        for level in reversed(ngram_levels):
            matches = self._extended(matches, level, max_lengths)
        return matches

    def occurrences(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and token position of each suffix in the given ranges."""
        range_indices, ranks = expand_ranges(low, high)
        return range_indices, self.order[ranks]
