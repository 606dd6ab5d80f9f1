"""Extraction and normalisation of the join keys embedded in export labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    reverse,
    substring,
    substring_index,
    when,
)

# Key formats of the accounting system. (?U) also matches Unicode digits and no-break spaces.
RECEIPT_PATTERN = r"(?U)REC\s*+-?\s*+(\d+)"
INVOICE_START, INVOICE_LENGTH = 3, 20


def receipt_number(label: Column) -> Column:
    """Extract the digits of the first `REC` number, keeping leading zeros; null if none."""
    return nullif(regexp_extract(label, RECEIPT_PATTERN, 1), lit(""))


def invoice_number(label: Column) -> Column:
    """Extract characters 3 to 22, untrimmed. A too-short label gives an empty string, not null."""
    return substring(label, INVOICE_START, INVOICE_LENGTH)


def entry_key(entry: Column) -> Column:
    """Strip the `.0` that spreadsheets add to a journal entry id. Empty strings become null."""
    has_decimal_suffix = entry.endswith(".0") & entry.rlike(r"\A[0-9]+\.0\z")
    return when(has_decimal_suffix, substring_index(entry, ".", 1)).when(
        entry != "", entry
    )


def internal_key(digits: Column) -> Column:
    """Parse a string of ASCII digits as a bigint id; null for other input or on overflow."""
    return when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def strip_leading_zeros(digits: Column) -> Column:
    """Strip leading zeros so that `0042` matches `42`. An all-zero string becomes `0`."""
    return regexp_replace(digits, r"\A0+(?=.)", "")


def extract_last_digits(label: Column) -> Column:
    """Extract the label's last run of ASCII digits, or null. Linear in the label's length."""
    return reverse(regexp_substr(reverse(label), lit("[0-9]+")))
