"""Exact task-local comparison of shingle sets, delta-encoded against a shared centre set.

A set's `delta` is its symmetric difference with the centre. The intersection size of two sets is
the centre's size, minus the centre shingles missing from each, plus the overlap of their deltas.
The similarity test therefore decomposes into one integer per set, its `need`: two sets are linked
if and only if the weighted overlap of their deltas is at least the sum of their `need` values. This
holds for any centre, including the empty set, and a good centre makes the deltas much smaller than
the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from duetrail.llm.batches import find_run_bounds, iter_text_slices, rebatch_by_key
from duetrail.llm.shingles import compute_overlap_matrix, build_shingle_sets
from duetrail.operators.graph import find_local_components

Batches = Iterator[pa.RecordBatch]

# Number of sets compared against a whole tile at a time.
SETS_PER_BATCH = 256


class LinkTest(NamedTuple):
    """Checks whether texts reach a Jaccard `threshold` on shingles of `shingle_words` words."""

    shingle_words: int
    threshold: Fraction

    @property
    def worth(self) -> int:
        """The weight of each shingle shared by two deltas, in the same units as `need`."""
        return 2 * (self.threshold.numerator + self.threshold.denominator)

    def _need(self, set_size: int, delta_size: int) -> int:
        # A set is missing (delta_size + centre_size - set_size) / 2 of the centre's shingles.
        # The centre's size cancels out.
        return 2 * self.threshold.numerator * set_size + self.worth // 2 * (
            delta_size - set_size
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        chunks = (
            texts[text_slice].to_pylist() for text_slice in iter_text_slices(texts)
        )
        return [
            shingles
            for chunk in chunks
            for shingles in build_shingle_sets(chunk, self.shingle_words)
        ]

    def centres(self, batches: Batches) -> Batches:
        """Compute each `crowd` group's centre: the shingles in a majority of its input texts."""
        for rows in rebatch_by_key(batches, "crowd"):
            for start, end in pairwise(
                find_run_bounds(rows["crowd"].to_numpy()).tolist()
            ):
                shingle_sets = self._sets(rows["text"][start:end])
                shingles, counts = np.unique(
                    np.concatenate(shingle_sets), return_counts=True
                )
                centre = pa.array([shingles[2 * counts > len(shingle_sets)].tobytes()])
                yield rows.drop_columns("text").slice(start, 1).append_column(
                    "centre", centre
                )

    def deltas(self, batches: Batches) -> Batches:
        """Replace each row's `text` and `centre` columns with `need` and `delta`."""
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            min_scores, deltas = [], []
            for shingles, centre_bytes in zip(
                self._sets(rows["text"]), rows["centre"].to_pylist()
            ):
                centre = np.frombuffer(centre_bytes or b"", shingles.dtype)
                deltas.append(
                    np.setxor1d(shingles, centre, assume_unique=True).view(np.int64)
                )
                min_scores.append(self._need(len(shingles), len(deltas[-1])))
            result = rows.drop_columns(["text", "centre"]).append_column(
                "need", pa.array(min_scores)
            )
            yield result.append_column("delta", pa.array(deltas, pa.list_(pa.int64())))

    def _links(
        self,
        deltas: list[np.ndarray],
        min_scores: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield links between two tiles, or within one, that `min_scores` alone does not imply."""
        for start in range(0, len(left), SETS_PER_BATCH):
            left_rows, right_rows = (
                left[start : start + SETS_PER_BATCH],
                right[start * (left is right) :],
            )
            overlaps = compute_overlap_matrix(
                [deltas[i] for i in left_rows], [deltas[i] for i in right_rows]
            )
            required_scores = min_scores[left_rows, None] + min_scores[right_rows]
            is_link = (required_scores > 0) & (required_scores <= self.worth * overlaps)
            src, dst = np.nonzero(np.triu(is_link, 1) if left is right else is_link)
            yield left_rows[src], right_rows[dst]

    def links_in_cells(self, batches: Batches) -> Batches:
        """Compare the one or two tiles of each `cell`, using either deltas or full texts.

        Yields one row per linked set and cell, with its `n_links` and the representative of its
        connected component in `linked_to`.
        """
        for rows in rebatch_by_key(batches, "cell"):
            if "text" in rows.schema.names:
                deltas = self._sets(rows["text"])
                min_scores = np.array(
                    [self._need(len(shingles), len(shingles)) for shingles in deltas]
                )
            else:
                deltas, min_scores = (
                    list(rows["delta"].to_numpy(False)),
                    rows["need"].to_numpy(),
                )
            tiles = rows["tile"].to_numpy()
            n_copies = rows["n_copies"].to_numpy()
            n_links = np.zeros(len(rows), np.int64)
            linked_to = np.arange(len(rows))
            for start, end in pairwise(
                find_run_bounds(rows["cell"].to_numpy()).tolist()
            ):
                cell_rows = np.arange(start, end)
                is_left = tiles[start:end] == tiles[start]
                left, right = (
                    (cell_rows, cell_rows)
                    if is_left.all()
                    else (cell_rows[is_left], cell_rows[~is_left])
                )
                roots = cell_rows - start
                for src, dst in self._links(deltas, min_scores, left, right):
                    np.add.at(n_links, src, n_copies[dst])
                    np.add.at(n_links, dst, n_copies[src])
                    endpoints = roots[src - start], roots[dst - start]
                    roots = find_local_components(len(cell_rows), *endpoints)[roots]
                linked_to[cell_rows] = start + roots
            set_ids = rows["set_id"]
            columns = {
                "set_id": set_ids,
                "n_links": n_links,
                "linked_to": set_ids.take(linked_to),
            }
            yield pa.record_batch(columns).filter(n_links > 0)
