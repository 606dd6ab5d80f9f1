"""Regex pre-tokenization that matches tiktoken's Unicode tables.

Each regex engine ships its own Unicode version, so a recently added character can be a letter in
one engine and unassigned in another. Token IDs must stay stable across `regex` upgrades, so each
Unicode class in a pattern is checked once against tiktoken and corrected where the two differ.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable
from functools import cache
from itertools import groupby
from typing import NamedTuple

import regex
import tiktoken

_UNICODE_CLASS_PATTERN = re.compile(r"\\p\{\w+\}")
_MAX_BMP_CHAR = "\uffff"


class Splitter(NamedTuple):
    """A split `pattern` with a slower `corrected` fallback for texts that match `disputed`."""

    pattern: str
    corrected: str
    disputed: str

    def compile(self) -> Callable[[str], list[str]]:
        """Return a function that splits a text into pre-tokens."""
        default_regex = regex.compile(self.pattern)
        corrected_regex = regex.compile(self.corrected, regex.V1)
        needs_correction = re.compile(self.disputed).search
        return lambda text: (
            corrected_regex if needs_correction(text) else default_regex
        ).findall(text)


def _format_char_ranges(characters: Iterable[str]) -> str:
    runs = groupby(
        enumerate(sorted(map(ord, characters))), lambda pair: pair[1] - pair[0]
    )
    code_point_runs = ([code_point for _, code_point in run] for _, run in runs)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in code_point_runs)


@cache
def _diff_unicode_class(name: str) -> tuple[set[str], set[str]]:
    """Return the characters of a Unicode class matched only by `regex` and only by tiktoken."""
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    regex_chars = set(regex.findall(name, all_chars))
    tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(all_chars)))
    return regex_chars - tiktoken_chars, tiktoken_chars - regex_chars


def _build_corrected_class(name: re.Match) -> str:
    extra, missing = map(_format_char_ranges, _diff_unicode_class(name[0]))
    return f"[[{name[0]}{missing}]{f'--[{extra}]' if extra else ''}]"


def build_splitter(pattern: str) -> Splitter:
    """Build a splitter whose Unicode classes match those of tiktoken."""
    mismatched = set().union(
        *(
            chars
            for name in _UNICODE_CLASS_PATTERN.findall(pattern)
            for chars in _diff_unicode_class(name)
        )
    )
    # Character sets are searched range by range outside the BMP, so use one covering range there.
    non_bmp = sorted(character for character in mismatched if character > _MAX_BMP_CHAR)
    ranges = _format_char_ranges(mismatched.difference(non_bmp)) + "-".join(
        non_bmp[:1] + non_bmp[-1:]
    )
    return Splitter(
        pattern,
        _UNICODE_CLASS_PATTERN.sub(_build_corrected_class, pattern),
        f"[{ranges}]" if ranges else "^(?!)",
    )
