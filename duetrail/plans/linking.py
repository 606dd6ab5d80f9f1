"""Row-level joins from receipts to their invoices and ledger credits.

A receipt joins on its number to invoices (applications) and journal entries (receivables). An
entry's ledger lines hold payment references, and every ledger line with such a reference, in any
entry, is a credit of the receipt. Each join may be unmatched or many-to-many. Nothing is
deduplicated or prorated: a receipt that pays two invoices credits each in full.

Use these steps when row-level output is needed. `rollup` computes totals without producing the rows.
Each step first samples the join keys on both sides and salts those with a high fan-out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, zeroifnull

from duetrail.functions.keys import internal_key
from duetrail.functions.money import amount_days
from duetrail.functions.times import elapsed_days
from duetrail.operators.joins import (
    join_with_salt_grids,
    join_salted,
    join_summary,
    semi_join,
    plan_salt_grids,
    union_all,
)
from duetrail.sources.schemas import RECEIPT_SOURCES, Sources

# Persists a DataFrame that has several consumers, so that it is computed only once.
PersistFn = Callable[[DataFrame], DataFrame]

RECEIPT_COLUMNS = ("customer", "internal_id", "receipt_no", "payment")
LINK_COLUMNS = (*RECEIPT_COLUMNS, "entry_id", "invoice_no", "invoiced_at")
REFERENCE_COLUMNS = (*LINK_COLUMNS, "account_name", "payment_ref")
CREDIT_COLUMNS = (*REFERENCE_COLUMNS, "paid_at", "credit")
LEDGER_COLUMNS = (
    "src_row",
    "entry_id",
    "account_name",
    "payment_ref",
    "paid_at",
    "credit",
)
# Maps each export that determines the detail's sort order to the alias of its `src_row` column.
RANK_COLUMNS = {
    "receipts": "receipt_row",
    "receivables": "entry_row",
    "ledger": "line_row",
}


class MatchResult(NamedTuple):
    """The matched and unmatched rows of a join step."""

    matched: DataFrame
    unmatched: DataFrame


def unshared(rows: DataFrame) -> DataFrame:
    """Return `rows` without persisting, so that each consumer recomputes it."""
    return rows


def split_unmatched(rows: DataFrame, column: str) -> MatchResult:
    """Split on whether `column` is null, so that a join to a null value counts as unmatched."""
    return MatchResult(
        rows.where(col(column).isNotNull()), rows.where(col(column).isNull())
    )


def with_source_ranks(sources: Sources) -> Sources:
    """Add the `RANK_COLUMNS`, which carry through the joins to determine an invoice's first values."""
    tables = sources.tables()
    src_row = col("src_row")
    return replace(
        sources,
        **{
            name: tables[name].withColumn(RANK_COLUMNS[name], src_row)
            for name in RANK_COLUMNS
        },
    )


def select_link_columns(rows: DataFrame, sources: Sources, *columns: str) -> DataFrame:
    """Select `columns` for the next step, plus the scope and any rank columns present in `rows`."""
    rank_cols = [name for name in RANK_COLUMNS.values() if name in rows.columns]
    return rows.select(sources.key(*columns, *rank_cols))


def details_by_internal_id(sources: Sources) -> DataFrame:
    """Add `internal_id` to the receipt details, whose labels hold that ID, not the printed number."""
    return sources.receipt_details.withColumn(
        "internal_id", internal_key(col("receipt_no"))
    )


def _join_entries(sources: Sources, salt_grids: DataFrame | None) -> DataFrame:
    receipts = select_link_columns(sources.receipts, sources, *RECEIPT_COLUMNS)
    entries = select_link_columns(
        sources.receivables, sources, "receipt_no", "entry_id", "src_row"
    )
    joined = join_with_salt_grids(
        receipts, entries, sources.key("receipt_no"), salt_grids, "left"
    )
    return select_link_columns(joined, sources, *RECEIPT_COLUMNS, "entry_id")


def _join_invoices(
    links: DataFrame, sources: Sources, salt_grids: DataFrame | None
) -> DataFrame:
    invoices = sources.applications.select(
        sources.key("receipt_no", "invoice_no", "invoiced_at", "src_row")
    )
    joined = join_with_salt_grids(
        links, invoices, sources.key("receipt_no"), salt_grids, "left"
    )
    return select_link_columns(joined, sources, *LINK_COLUMNS)


def attach_entries(sources: Sources) -> DataFrame:
    """Left join receipts to their journal entries on the receipt number."""
    (salt_grids,) = plan_salt_grids(
        [sources.receipts, sources.receivables], sources.key("receipt_no")
    )
    return _join_entries(sources, salt_grids)


def attach_invoices(links: DataFrame, sources: Sources) -> DataFrame:
    """Left join `links` to the invoice applications on the receipt number."""
    (salt_grids,) = plan_salt_grids(
        [links, sources.applications], sources.key("receipt_no")
    )
    return _join_invoices(links, sources, salt_grids)


def match_receipts(sources: Sources, persist: PersistFn = unshared) -> MatchResult:
    """Join receipts to their entries and invoices, and split on whether an invoice was found."""
    exports = [sources.receipts, sources.receivables, sources.applications]
    entry_grids, invoice_grids = plan_salt_grids(exports, sources.key("receipt_no"))
    links = _join_invoices(_join_entries(sources, entry_grids), sources, invoice_grids)
    return split_unmatched(persist(links), "invoice_no")


def attach_references(links: DataFrame, sources: Sources) -> DataFrame:
    """Left join `links` to their entries' ledger lines, adding each line's account and reference."""
    lines = select_link_columns(
        sources.ledger, sources, "entry_id", "account_name", "payment_ref", "src_row"
    )
    joined = join_salted(links, lines, sources.key("entry_id"), "left")
    return select_link_columns(joined, sources, *REFERENCE_COLUMNS)


def filter_credit_lines(ledger: DataFrame) -> DataFrame:
    """Return the ledger's credits and reversals, excluding zero and null amounts."""
    return ledger.where(col("credit") != 0)


def get_credit_lines_with_blanks(
    ledger: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the credit lines, plus a placeholder line for each reference with only null credits.

    This keeps uncollected payment instruments visible. A reference with only zeros gets no line.
    """
    credit_counts = ledger.groupBy(*scope, "payment_ref").agg(
        count("credit").alias("n_amounts")
    )
    placeholders = credit_counts.where(col("n_amounts") == 0).drop("n_amounts")
    return union_all([filter_credit_lines(ledger), placeholders])


def attach_credits(links: DataFrame, sources: Sources) -> DataFrame:
    """Inner join `links` to the lines from `get_credit_lines_with_blanks` on the payment reference."""
    credits = get_credit_lines_with_blanks(sources.ledger, sources.scope)
    credits = credits.select(sources.key("payment_ref", "paid_at", "credit", "src_row"))
    (salt_grids,) = plan_salt_grids(
        [links, filter_credit_lines(sources.ledger)], sources.key("payment_ref")
    )
    joined = join_with_salt_grids(
        links, credits, sources.key("payment_ref"), salt_grids
    )
    return select_link_columns(joined, sources, *CREDIT_COLUMNS)


def trace_payments(
    matched: DataFrame, sources: Sources, persist: PersistFn = unshared
) -> MatchResult:
    """Join entries to their ledger credits, returning links without a reference as unmatched."""
    links = split_unmatched(persist(attach_references(matched, sources)), "payment_ref")
    return MatchResult(attach_credits(links.matched, sources), links.unmatched)


def find_links_without_reference(
    matched: DataFrame, sources: Sources, persist: PersistFn = unshared
) -> DataFrame:
    """Return the unmatched rows of `trace_payments` without computing the matched ones.

    Links to an entry whose lines all have a reference are dropped before the join can fan out.
    """
    entry_key = sources.key("entry_id")
    is_missing_ref = col("payment_ref").isNull()
    entries = sources.ledger.groupBy(entry_key).agg(
        bool_or(is_missing_ref).alias("has_blank")
    )
    untraced = persist(
        join_summary(matched, entries.where("NOT has_blank"), entry_key, "left_anti")
    )
    return attach_references(
        untraced, replace(sources, ledger=sources.ledger.where(is_missing_ref))
    )


def with_days(credits: DataFrame) -> DataFrame:
    """Add each credit's `days_to_collect` and `amount_days` (days multiplied by amount)."""
    days = elapsed_days(col("invoiced_at"), col("paid_at"))
    credits_with_days = credits.withColumn("days_to_collect", days)
    return credits_with_days.withColumn(
        "amount_days", amount_days(col("days_to_collect"), col("credit"))
    )


def filter_invoiced_applications(sources: Sources) -> DataFrame:
    """Return the applications with a non-null invoice number."""
    invoiced = sources.applications.where(col("invoice_no").isNotNull())
    return invoiced.select(
        sources.key("receipt_no", "invoice_no", "invoiced_at", "src_row")
    )


def distinct_references(sources: Sources) -> DataFrame:
    """Return the distinct payment references linked to a receipt that has an invoice."""
    receipts = semi_join(
        sources.receipts,
        filter_invoiced_applications(sources),
        sources.key("receipt_no"),
    )
    entries = semi_join(sources.receivables, receipts, sources.key("receipt_no"))
    lines = sources.ledger.where(col("payment_ref").isNotNull())
    matched_lines = semi_join(lines, entries, sources.key("entry_id"))
    return matched_lines.select(sources.key("payment_ref")).distinct()


def referenced_ledger(sources: Sources) -> DataFrame:
    """Return the ledger lines whose reference is linked to an invoiced receipt, without fan-out."""
    referenced_lines = semi_join(
        sources.ledger, distinct_references(sources), sources.key("payment_ref")
    )
    return referenced_lines.select(sources.key(*LEDGER_COLUMNS))


def stage_row_counts(sources: Sources) -> DataFrame:
    """Return the row counts before and after each join, to measure fan-out.

    The counts are products of per-receipt counts, so this is safe to run before a report.
    """
    rows = union_all(
        getattr(sources, name).select(*sources.key("receipt_no"), lit(1).alias(name))
        for name in RECEIPT_SOURCES
    )
    per_receipt = rows.groupBy(sources.key("receipt_no")).agg(
        *(count(name).alias(name) for name in RECEIPT_SOURCES)
    )
    with_entries = col("receipts") * greatest("receivables", lit(1))
    stages = {
        "receipts": col("receipts"),
        "with_entries": with_entries,
        "with_invoices": with_entries * greatest("applications", lit(1)),
    }
    counts = per_receipt.agg(
        *(zeroifnull(F.sum(n)).alias(name) for name, n in stages.items())
    )
    return counts.unpivot([], list(stages), "stage", "n_rows")
