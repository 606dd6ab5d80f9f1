"""Banded Smith-Waterman local alignment, vectorized over pairs of word sequences within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH_SCORE, EDIT_PENALTY = 2, 1

# Each DP cell packs its alignment into one integer, so the larger value is the better alignment.
FIELD_LIMIT = 1 << 15
_SCORE = FIELD_LIMIT**3
_WORD = FIELD_LIMIT**2
_START = FIELD_LIMIT


class Alignments(NamedTuple):
    """Best alignment per pair: window words [`start`, `end`) match `n_words` template words."""

    score: np.ndarray
    n_words: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align_templates(templates: np.ndarray, windows: np.ndarray) -> Alignments:
    """Find the best local alignment of each `templates` column with the same `windows` column.

    Windows are longer than templates by twice the band, so template word i can align with window
    words i to i + 2 * band. All pairs are processed together, one template word at a time. The gap
    penalty is linear, so a cumulative maximum handles insertions for the whole band at once.
    """
    band_width = len(windows) - len(templates) + 1
    offsets = np.arange(band_width)[:, None]
    gap_costs = offsets * (EDIT_PENALTY * _SCORE)
    match_reward = MATCH_SCORE * _SCORE + _WORD
    dp_row = np.zeros((band_width + 1, templates.shape[1]), np.int64)
    best = dp_row[0].copy()
    diagonal = dp_row[:-1]
    above = dp_row[1:]
    for i, template_words in enumerate(templates):
        matched = (
            np.where(diagonal >= _SCORE, diagonal, (i + offsets) * _START)
            + match_reward
        )
        matched *= windows[i : i + band_width] == template_words
        np.maximum(best, (matched + (i + offsets + 1)).max(axis=0), out=best)
        edited = np.maximum(diagonal, above) - EDIT_PENALTY * _SCORE
        dp_row[:-1] = (
            np.maximum.accumulate(np.maximum(matched, edited) + gap_costs, axis=0)
            - gap_costs
        )
    return Alignments(
        *(best // unit % FIELD_LIMIT for unit in (_SCORE, _WORD, _START, 1))
    )
