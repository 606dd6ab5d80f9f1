"""Detect license texts and notices in documents, in a single pass without a shuffle.

Templates are split into passages, whose word n-grams are winnowed (Schleimer, Wilkerson and Aiken,
2003) into an inverted index. Every document n-gram is looked up in the index. Each hit identifies
a passage and an alignment diagonal, and hits on nearby diagonals are chained into a candidate.
Candidates that cannot reach the minimum coverage or lack a required phrase are pruned. The rest go
through banded alignment around their diagonal, and consecutive passages are merged into a match.

Each step is vectorized over all hits or candidates in a slice of documents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from duetrail.llm.alignment import Alignments, align_templates
from duetrail.llm.batches import (
    TokenizedTexts,
    tokenize_words,
    hash_ngrams,
    expand_ranges,
    find_run_bounds,
    iter_text_slices,
)
from duetrail.llm.frames import valid_utf8_text, use_small_batches
from duetrail.llm.license_templates import SPELLING_VARIANTS, TEMPLATES, LicenseTemplate

# Any GRAM_WORDS + WINNOW_WINDOW - 1 consecutive words of a passage contain a fingerprint.
GRAM_WORDS, WINNOW_WINDOW = 3, 4
PASSAGE_WORDS, ALIGNED_AT_ONCE = 256, 256

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "form": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Passages(NamedTuple):
    """Template chunks: passage i spans `length[i]` words of `template[i]` from word `offset[i]`."""

    template: np.ndarray
    offset: np.ndarray
    length: np.ndarray


class Candidates(NamedTuple):
    """Possible passage matches in a `text`, each starting near word `diagonal` of the slice."""

    text: np.ndarray
    passage: np.ndarray
    diagonal: np.ndarray

    def where(self, selector: np.ndarray) -> Candidates:
        """Select candidates by boolean mask or index array."""
        return Candidates(*(field[selector] for field in self))


def winnow(grams: np.ndarray) -> np.ndarray:
    """Return the positions of each window's minimum hash. Short notices use smaller windows."""
    window = min(WINNOW_WINDOW, 1 + len(grams) // 16)
    min_offsets = sliding_window_view(grams, window).argmin(axis=1)
    return np.unique(min_offsets + np.arange(len(min_offsets)))


def _find_hash_positions(targets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(pc.is_in(hashes, pa.array(targets)).to_numpy(False))


def _group_into_runs(
    keys: np.ndarray, positions: np.ndarray, max_gaps: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sort order by (key, position) and the run boundaries within that order.

    A new run starts when the key changes or the gap between positions exceeds `max_gaps`.
    """
    order = np.lexsort((positions, keys))
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (np.diff(keys[order]) != 0) | (
        np.diff(positions[order]) > max_gaps[order[1:]]
    )
    return order, np.flatnonzero(is_boundary)


class TemplateIndex:
    """Index of tokenized templates, with their required phrases and winnowed fingerprints."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ):
        if not templates or not 0 <= band <= PASSAGE_WORDS:
            raise ValueError(
                f"there must be a template, and a band of 0 to {PASSAGE_WORDS} words"
            )
        self.min_coverage = min_coverage
        self.names = [template[:2] for template in templates]
        self._spellings = [
            tokenize_words(list(pair), str.isalnum).hashes
            for pair in SPELLING_VARIANTS.items()
        ]
        self.words = self.split([template.text for template in templates])
        self.lengths = np.diff(self.words.first)
        passages = []
        for template_id, length in enumerate(self.lengths.tolist()):
            if length < GRAM_WORDS:
                raise ValueError(
                    f"a template of {self.names[template_id][0]} has too few words"
                )
            bounds = np.linspace(0, length, -(-length // PASSAGE_WORDS) + 1).astype(int)
            passages += [
                (template_id, start, end - start) for start, end in pairwise(bounds)
            ]
        self.passages = Passages(*np.array(passages).T)
        self._firsts = self.words.first[self.passages.template] + self.passages.offset
        self._bands = np.minimum(band, self.passages.length // 2)
        self._index_fingerprints()
        self._index_phrases(templates)

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        passage = np.searchsorted(self._firsts, positions, "right") - 1
        return passage, positions - self._firsts[passage]

    def _index_fingerprints(self) -> None:
        grams = hash_ngrams(self.words.hashes, GRAM_WORDS)
        spans = zip(self._firsts, self._firsts + self.passages.length - GRAM_WORDS + 1)
        positions = np.concatenate(
            [start + winnow(grams[start:end]) for start, end in spans]
        )
        positions = positions[np.argsort(grams[positions])]
        self._fingerprints, self._postings = grams[positions], self._locate(positions)
        # Require half of the fingerprints expected to survive random edits at `min_coverage`.
        self._min_hits = (
            np.bincount(self._postings[0]) * self.min_coverage**GRAM_WORDS / 2
        )

    def _index_phrases(self, templates: Sequence[LicenseTemplate]) -> None:
        spans = [
            start + np.searchsorted(self.words.starts[start:end], match.span())
            for template, (start, end) in zip(templates, pairwise(self.words.first))
            for match in re.finditer(r"\[[^]]*\w[^]]*]", template.text)
        ]
        self._phrases = np.array(spans, np.int64).reshape(-1, 2).T
        passage, self._phrase_places = self._locate(self._phrases[0])
        self._phrase_bounds = np.searchsorted(passage, np.arange(len(self._firsts) + 1))
        self._n_telling = np.bincount(
            passage, np.ptp(self._phrases, axis=0), len(self._firsts)
        )

    def split(self, texts: list[str]) -> TokenizedTexts:
        """Tokenize texts into words, normalizing `SPELLING_VARIANTS` to their canonical form."""
        hashes, starts, ends, offsets = tokenize_words(texts, str.isalnum)
        keep_mask = np.ones(len(hashes), bool)
        variant_starts = _find_hash_positions(
            np.array([entry[0] for entry in self._spellings]), hashes
        )
        n_remaining = (
            offsets[np.searchsorted(offsets, variant_starts, "right")] - variant_starts
        )
        for *variant, canonical in self._spellings:
            positions = variant_starts[n_remaining >= len(variant), None] + np.arange(
                len(variant)
            )
            positions = positions[(hashes[positions] == variant).all(axis=1)]
            hashes[positions[:, 0]], ends[positions[:, 0]] = (
                canonical,
                ends[positions[:, -1]],
            )
            keep_mask[positions[:, 1:]] = False
        offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        return TokenizedTexts(
            hashes[keep_mask], starts[keep_mask], ends[keep_mask], offsets
        )

    def _candidates(self, words: TokenizedTexts) -> Candidates:
        """Return one candidate, at the median diagonal, for each chain with enough hits."""
        grams = hash_ngrams(words.hashes, GRAM_WORDS)
        positions = _find_hash_positions(self._fingerprints, grams)
        bounds = (
            np.searchsorted(self._fingerprints, grams[positions], side)
            for side in ("left", "right")
        )
        hit, posting = expand_ranges(*bounds)
        passage, offset = (field[posting] for field in self._postings)
        text = (np.searchsorted(words.first, positions, "right") - 1)[hit]
        hits = Candidates(text, passage, positions[hit] - offset)
        keys = text * len(self._firsts) + passage
        order, chain_bounds = _group_into_runs(
            keys, hits.diagonal, self._bands[passage]
        )
        candidates = hits.where(order[(chain_bounds[:-1] + chain_bounds[1:]) // 2])
        return candidates.where(
            np.diff(chain_bounds) >= self._min_hits[candidates.passage]
        )

    def _within_reach(self, candidates: Candidates) -> np.ndarray:
        """Check whether each (text, template) group has enough words to reach `min_coverage`."""
        template = self.passages.template[candidates.passage]
        group_ids = np.unique(
            candidates.text * len(self.names) + template, return_inverse=True
        )[1]
        n_words = np.bincount(group_ids, self.passages.length[candidates.passage])[
            group_ids
        ]
        return n_words / self.lengths[template] >= self.min_coverage

    def _have_phrases(
        self,
        words: TokenizedTexts,
        candidates: Candidates,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Check whether each candidate contains all of its required phrases verbatim.

        Each phrase must begin within the band around its expected position and in [start, end).
        """
        bounds = self._phrase_bounds
        candidate_ids, phrase = expand_ranges(
            bounds[candidates.passage], bounds[candidates.passage + 1]
        )
        expected = candidates.diagonal[candidate_ids] + self._phrase_places[phrase]
        band, (phrase_start, phrase_end) = (
            self._bands[candidates.passage[candidate_ids]],
            self._phrases[:, phrase],
        )
        low = np.maximum(expected - band, start[candidate_ids])
        max_start = words.first[candidates.text[candidate_ids] + 1] - (
            phrase_end - phrase_start
        )
        high = np.minimum(
            np.minimum(expected + band, max_start) + 1, end[candidate_ids]
        )
        (active, text_pos), is_found = expand_ranges(
            low, np.maximum(low, high)
        ), np.zeros(len(candidate_ids), bool)
        phrase_pos = phrase_start[active]
        while len(active):
            is_equal = words.hashes[text_pos] == self.words.hashes[phrase_pos]
            active = active[is_equal]
            text_pos = text_pos[is_equal] + 1
            phrase_pos = phrase_pos[is_equal] + 1
            has_more = phrase_pos < phrase_end[active]
            is_found[active[~has_more]] = True
            active = active[has_more]
            text_pos = text_pos[has_more]
            phrase_pos = phrase_pos[has_more]
        return (
            np.bincount(candidate_ids[~is_found], minlength=len(candidates.text)) == 0
        )

    def _aligned(self, words: TokenizedTexts, candidates: Candidates) -> Alignments:
        """Align candidates in batches of equal band and similar length. Padding never matches."""
        lengths = self.passages.length[candidates.passage]
        bands = self._bands[candidates.passage]
        results = np.zeros((4, len(lengths)), np.int64)
        order = np.argsort(lengths)
        batch_ids = bands[order] + np.arange(len(order)) // ALIGNED_AT_ONCE
        for batch in (
            order[start:end]
            for start, end in pairwise(find_run_bounds(batch_ids).tolist())
        ):
            text, passage, diagonal = candidates.where(batch)
            band = bands[batch[0]]
            offsets = np.arange(lengths[batch[-1]])[:, None]
            template = self.words.hashes.take(
                self._firsts[passage] + offsets, mode="clip"
            )
            positions = diagonal + np.arange(-band, len(offsets) + band)[:, None]
            in_bounds = (positions >= words.first[text]) & (
                positions < words.first[text + 1]
            )
            window = np.where(in_bounds, words.hashes.take(positions, mode="clip"), 0)
            results[:, batch] = align_templates(
                np.where(offsets < lengths[batch], template, 1), window
            )
            results[2:, batch] += diagonal - band
        return Alignments(*results)

    def _matches(self, candidates: Candidates, alignments: Alignments) -> list[tuple]:
        """Merge consecutive passages into (text, template, coverage, start, end), best first."""
        template, offset, _ = (field[candidates.passage] for field in self.passages)
        max_gaps = np.where(
            self.lengths[template] > PASSAGE_WORDS, PASSAGE_WORDS // 2, -1
        )
        keys = candidates.text * len(self.names) + template
        order, bounds = _group_into_runs(keys, candidates.diagonal - offset, max_gaps)
        chain_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        dedup_keys = chain_ids * len(self._firsts) + candidates.passage[order]
        best = np.lexsort((-alignments.score[order], dedup_keys))[
            find_run_bounds(np.sort(dedup_keys))[:-1]
        ]
        order, chain_starts = order[best], find_run_bounds(chain_ids[best])[:-1]

        metrics = (
            alignments.score,
            alignments.n_words,
            self._n_telling[candidates.passage],
        )
        score, n_words, n_required = (
            np.add.reduceat(field[order], chain_starts) for field in metrics
        )
        start = np.minimum.reduceat(alignments.start[order], chain_starts)
        end = np.maximum.reduceat(alignments.end[order], chain_starts)
        text, template = (
            candidates.text[order[chain_starts]],
            template[order[chain_starts]],
        )
        coverage = n_words / self.lengths[template]
        has_all_phrases = (
            n_required == np.bincount(self.passages.template, self._n_telling)[template]
        )
        ranking = np.lexsort((template, -coverage, -n_required, -score))
        ranking = ranking[(has_all_phrases & (coverage >= self.min_coverage))[ranking]]
        return list(
            zip(
                *(
                    field[ranking].tolist()
                    for field in (text, template, coverage, start, end)
                )
            )
        )

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's matches in position order, keeping the best of any that overlap."""
        words = self.split(texts)
        candidates = self._candidates(words)
        text_bounds = words.first[candidates.text], words.first[candidates.text + 1]
        candidates = candidates.where(
            self._have_phrases(words, candidates, *text_bounds)
        )
        candidates = candidates.where(self._within_reach(candidates))
        alignments = self._aligned(words, candidates)
        is_valid = (alignments.score > 0) & self._have_phrases(
            words, candidates, *alignments[2:]
        )
        alignments = Alignments(*(field[is_valid] for field in alignments))

        results = [[] for _ in texts]
        is_matched = np.zeros(len(words.hashes), bool)
        for text, template, coverage, start, end in self._matches(
            candidates.where(is_valid), alignments
        ):
            if not is_matched[start:end].any():
                is_matched[start:end] = True
                span = words.starts[start], words.ends[end - 1]
                results[text].append((*self.names[template], coverage, *span))
        return [sorted(matches, key=lambda match: match[-1]) for matches in results]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.6,
    band: int = 16,
    max_template_chars: int = 20_000_000,
) -> DataFrame:
    """Add a `matches` column and a `licenses` column with the sorted, distinct matched licenses.

    Each match has the `license`, the template's `form`, the `coverage` (fraction of template words
    matched in order) and the span [`start`, `end`) in zero-based code points. Case, punctuation and
    line breaks are ignored. Outside required phrases, words may be substituted, inserted or
    deleted, provided a passage shifts by at most `band` words and retains some of its fingerprints
    (word trigrams). Null and empty texts have no matches.

    When matches overlap, the one with the highest alignment score is kept. Ties are broken by more
    required-phrase words, then higher coverage, then template order. The index is serialized with
    every task, so a total template size above `max_template_chars` raises a ValueError.
    """
    if sum(len(template.text) for template in templates) > max_template_chars:
        raise ValueError(
            f"the templates exceed max_template_chars, which is {max_template_chars}"
        )
    use_small_batches(docs.sparkSession)
    index = TemplateIndex(templates, min_coverage, band)

    @arrow_udf(from_arrow_type(MATCHES_TYPE))
    def find_matches(texts: pa.Array) -> pa.Array:
        matches = [
            row
            for chunk in iter_text_slices(texts)
            for row in index.scan(texts[chunk].to_pylist())
        ]
        return pa.array(matches, MATCHES_TYPE)

    scanned_df = docs.withColumn("matches", find_matches(valid_utf8_text()))
    return scanned_df.withColumn(
        "licenses", sort_array(array_distinct("matches.license"))
    )
