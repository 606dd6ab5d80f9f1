"""Task-local BPE encoding by dynamic programming over the byte prefixes of many pieces at once.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Each prefix therefore has exactly one valid last token: the one that ends there and can follow the
last token of the preceding prefix. The table of these tokens holds the encoding of every prefix.
An entry never depends on later bytes, so appends and edits leave all earlier entries unchanged.
"""

from __future__ import annotations

import math
from functools import cache, lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from duetrail.llm.splitting import Splitter

NO_TOKEN, ID_TYPE = -1, np.dtype("<u4")
# Number of slots (a prime) in the cache of token pair compatibility checks.
PAIR_SLOTS = 2_097_143
# Below this many unfinished pieces, a plain loop is faster than vectorized operations.
SMALL_PIECE_COUNT = 16


def _get_bytes_and_offsets(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = pieces.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(pieces) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


class PrefixEncoder:
    """A per-task BPE encoder. `tokens` is indexed by rank; `splitter` splits texts into pieces."""

    def __init__(self, tokens: pa.Array, splitter: Splitter):
        self.split = splitter.compile()
        self._tokens = tokens
        token_bytes = tokens.fill_null(b"").to_pylist()
        self._ranks = ranks = {
            token: rank for rank, token in enumerate(token_bytes) if token
        }
        self._lengths = np.array(list(map(len, token_bytes)), np.int32)
        token_suffixes = [
            [token[i:] for i in range(len(token))] for token in token_bytes
        ]
        next_shorter = (
            next((ranks[s] for s in suffixes[1:] if s in ranks), NO_TOKEN)
            for suffixes in token_suffixes
        )
        self._next_shorter = np.fromiter(next_shorter, np.int32)
        # A trie of the reversed tokens, in which edge n leads to node n + 1.
        nodes = {
            suffix: n
            for n, suffix in enumerate(
                [b"", *{s for suffixes in token_suffixes for s in suffixes}]
            )
        }
        self._edges = pd.Index(
            [nodes[suffix[1:]] * 256 + suffix[0] for suffix in nodes if suffix]
        )
        self._token_at = np.array(
            [ranks.get(suffix, NO_TOKEN) for suffix in nodes], np.int32
        )
        self._pairs = np.full(PAIR_SLOTS, -1)
        self._verdicts = np.zeros(PAIR_SLOTS, bool)
        self._history = cache(self._merge_history)

    def _merge_history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return (merge rank, first part, last part) before each merge that builds `token`.

        A final entry with infinite rank holds the state after the last merge. The list is empty if
        merging the token's bytes does not produce the token.
        """
        parts = [bytes([byte]) for byte in self._tokens[token].as_py()]
        steps = []
        while True:
            merge_ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            rank = min(merge_ranks, default=math.inf)
            steps.append((rank, parts[0], parts[-1]))
            if rank == math.inf:
                return steps if len(parts) == 1 else []
            index = merge_ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _may_follow(self, previous: int, token: int) -> bool:
        """Check that merges build `token` before any merge crosses its boundary with `previous`."""
        right_history = self._history(token)
        if previous == NO_TOKEN or not right_history:
            return bool(right_history)
        left_history = self._history(previous)
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < math.inf:
                left_step += 1
            else:
                return True

    def _may_each_follow(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        pair_keys = (previous.astype(np.int64) + 1) * len(self._tokens) + tokens
        slots = pair_keys % PAIR_SLOTS
        is_valid = self._verdicts[slots]
        cache_misses = np.flatnonzero(self._pairs[slots] != pair_keys)
        _, first_indices, inverse = np.unique(
            pair_keys[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        results = map(
            self._may_follow,
            previous[unique_misses].tolist(),
            tokens[unique_misses].tolist(),
        )
        is_valid[cache_misses] = np.fromiter(results, bool)[inverse]
        self._pairs[slots[unique_misses]], self._verdicts[slots[unique_misses]] = (
            pair_keys[unique_misses],
            is_valid[unique_misses],
        )
        return is_valid

    def _longest_tokens(
        self, data: np.ndarray, ends: np.ndarray, piece_starts: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that ends at each of `ends` and lies within its piece."""
        longest = np.empty(len(ends), np.int32)
        active = np.arange(len(ends))
        node = np.int64(0)
        while len(active):
            node = self._edges.get_indexer(node * 256 + data[ends]) + 1
            token = self._token_at[node]
            matched = np.flatnonzero(token != NO_TOKEN)
            longest[active[matched]] = token[matched]
            remaining = np.flatnonzero((node > 0) & (ends > piece_starts))
            active = active[remaining]
            node = node[remaining]
            ends = ends[remaining] - 1
            piece_starts = piece_starts[remaining]
        return longest

    def _fill(self, table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        """Fill missing table entries in place, trying tokens from longest to shortest."""
        piece_starts = np.repeat(offsets[:-1], np.diff(offsets))
        is_missing = table == NO_TOKEN
        positions = np.flatnonzero(is_missing).astype(np.int32)
        table[positions] = self._longest_tokens(
            data, positions, piece_starts[positions]
        )
        frontier = positions[
            (piece_starts[positions] == positions) | ~is_missing[positions - 1]
        ]
        has_next = np.append(
            is_missing[1:] & (piece_starts[1:] == piece_starts[:-1]), False
        )
        while len(frontier) >= SMALL_PIECE_COUNT:
            pending = frontier
            while len(pending):
                previous_end = pending - self._lengths[table[pending]]
                previous = np.where(
                    previous_end < piece_starts[pending], NO_TOKEN, table[previous_end]
                )
                pending = pending[~self._may_each_follow(previous, table[pending])]
                table[pending] = self._next_shorter[table[pending]]
            frontier = frontier[has_next[frontier]] + 1

        may_follow = lru_cache(1 << 16)(self._may_follow)
        for position in frontier.tolist():
            while position is not None:
                previous_end = position - self._lengths.item(table.item(position))
                previous = (
                    NO_TOKEN
                    if previous_end < piece_starts.item(position)
                    else table.item(previous_end)
                )
                if may_follow(previous, table.item(position)):
                    position = position + 1 if has_next[position] else None
                else:
                    table[position] = self._next_shorter[table[position]]

    def _piece_ids(self, pieces: pa.Array, table: np.ndarray | None = None) -> pa.Array:
        """Fill the prefix table and backtrack from the end of each piece to get its token ids.

        A piece that is itself in the vocabulary is always encoded as that single token.
        """
        data, offsets = _get_bytes_and_offsets(pieces)
        table = np.full(len(data), NO_TOKEN, np.int32) if table is None else table
        self._fill(table, data, offsets)
        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        )
        token_ids = np.full(len(data), NO_TOKEN, np.int32)
        ends = offsets[1:] - 1
        piece_starts = offsets[:-1]
        token_ids[ends] = np.where(
            exact_match_ids == NO_TOKEN, table[ends], exact_match_ids
        )
        while len(ends):
            ends = ends - self._lengths[token_ids[ends]]
            ends, piece_starts = (
                ends[ends >= piece_starts],
                piece_starts[ends >= piece_starts],
            )
            token_ids[ends] = table[ends]
        positions = np.flatnonzero(token_ids != NO_TOKEN)
        id_offsets = (np.searchsorted(positions, offsets) * ID_TYPE.itemsize).astype(
            np.int32
        )
        buffers = map(pa.py_buffer, (id_offsets, token_ids[positions].astype(ID_TYPE)))
        return pa.Array.from_buffers(pa.binary(), len(pieces), [None, *buffers])

    def encode(self, texts: list[str]) -> pa.Array:
        """Return the packed token ids of each text. Duplicate pieces are encoded only once."""
        pieces = pa.array(map(self.split, texts), pa.list_(pa.binary()))
        distinct_pieces = pieces.values.dictionary_encode()
        ids = self._piece_ids(distinct_pieces.dictionary).take(distinct_pieces.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), b"")

    def revise(
        self, old_text: str, old_table: list[int], text: str
    ) -> tuple[bytes, list[int]]:
        """Return the packed ids and prefix table of `text`, reusing an earlier version's table.

        Only entries from the first changed byte to the end of the last changed piece are computed.
        """
        old_pieces, new_pieces = (
            [piece.encode() for piece in self.split(version)]
            for version in (old_text, text)
        )
        prefix = commonprefix([old_pieces, new_pieces])
        suffix = commonprefix(
            [old_pieces[len(prefix) :][::-1], new_pieces[len(prefix) :][::-1]]
        )
        first_changed = [
            pieces[len(prefix) : len(pieces) - len(suffix)][:1] or [b""]
            for pieces in (old_pieces, new_pieces)
        ]
        n_prefix_bytes = sum(map(len, prefix)) + len(
            commonprefix([pieces[0] for pieces in first_changed])
        )
        n_suffix_bytes = sum(map(len, suffix))
        table = np.full(sum(map(len, new_pieces)), NO_TOKEN, np.int32)
        table[:n_prefix_bytes] = old_table[:n_prefix_bytes]
        table[len(table) - n_suffix_bytes :] = old_table[
            len(old_table) - n_suffix_bytes :
        ]
        ids = self._piece_ids(pa.array(new_pieces, pa.binary()), table)
        return b"".join(ids.to_pylist()), table.tolist()
