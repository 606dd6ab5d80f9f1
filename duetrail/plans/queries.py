"""Query entry points that run the reports and their stages over a data folder.

Queries that wrap a job run it end to end in a scratch folder and return the persisted output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duetrail.plans import indicator, linking, recovery, sizing
from duetrail.plans.incremental import IncrementalReport, split_deliveries
from duetrail.plans.preparation import list_derived_keys, read_prepared
from duetrail.plans.reports import build_direct_listings, run_report
from duetrail.sources.exports import get_table_locations, read_exports
from duetrail.sources.schemas import ALL_SOURCES, RECEIPT_SOURCES, Sources
from duetrail.sources.storage import materialize, create_scratch_folder

DELIVERY_CUTOFFS = (date(2024, 6, 30), date(2024, 12, 31))

_NON_LEDGER_SOURCES = (*RECEIPT_SOURCES, "receipt_details")


def _run_report_indicator(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return run_report(
        spark, get_table_locations(data_dir), create_scratch_folder(spark), kind
    ).report.indicator


def _materialize_links(sources: Sources) -> linking.MatchResult:
    return linking.match_receipts(sources, materialize)


def _find_links_without_reference(sources: Sources) -> DataFrame:
    matched = linking.match_receipts(sources).matched
    return linking.find_links_without_reference(matched, sources, materialize)


def _find_links_without_invoice(sources: Sources) -> DataFrame:
    return materialize(linking.match_receipts(sources).unmatched)


def _run_entry_recovery(spark: SparkSession, data_dir: str) -> linking.MatchResult:
    sources = read_prepared(spark, data_dir, ALL_SOURCES)
    return recovery.recover_entries(
        materialize(_find_links_without_reference(sources)), sources
    )


def _run_invoice_recovery(spark: SparkSession, data_dir: str) -> linking.MatchResult:
    sources = read_prepared(spark, data_dir, _NON_LEDGER_SOURCES)
    return recovery.recover_invoices(_find_links_without_invoice(sources), sources)


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with recovery and return days outstanding per invoice."""
    return _run_report_indicator(spark, data_dir, "full")


def full_report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every traced or recovered invoice credit with its days to collect."""
    sources = read_prepared(spark, data_dir, ALL_SOURCES)
    traced = linking.trace_payments(
        _materialize_links(sources).matched, sources, materialize
    )
    recovered = recovery.recover_entries(traced.unmatched, sources)
    return linking.with_days(recovery.union_payments(recovered.matched, traced.matched))


def full_report_unmatched_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links with no payment reference in the ledger and no amount in the receipt details."""
    return _run_entry_recovery(spark, data_dir).unmatched


def full_report_unmatched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no invoice in either the applications or the receipt details."""
    return _run_invoice_recovery(spark, data_dir).unmatched


def direct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job without recovery and return days outstanding from ledger credits only."""
    return _run_report_indicator(spark, data_dir, "direct")


def direct_report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ledger credit linked to a receipt and invoice, with its days to collect."""
    return build_direct_listings(read_prepared(spark, data_dir), materialize).detail


def direct_report_unmatched_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links whose journal entry is missing or has lines without a payment reference."""
    return _find_links_without_reference(read_prepared(spark, data_dir))


def direct_report_unmatched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no matching invoice in the applications."""
    return linking.match_receipts(
        read_prepared(spark, data_dir, RECEIPT_SOURCES)
    ).unmatched


def summed_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report that checks an invoice's credits against its summed payments."""
    return _run_report_indicator(spark, data_dir, "summed-payment")


def payment_weighted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report that weights days by the payment received instead of the credits."""
    return _run_report_indicator(spark, data_dir, "payment-weighted")


def incremental_report_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Build the full indicator incrementally, upserting only the invoices each delivery affects."""
    deliveries = split_deliveries(read_exports(spark, data_dir), cutoffs)
    return IncrementalReport(spark, create_scratch_folder(spark)).apply_all(deliveries)


def prepare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export row with its derived keys and a flag for whether it is a receipt."""
    return list_derived_keys(read_exports(spark, data_dir))


def attach_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join receipts to their journal entries (the first linking stage)."""
    return linking.attach_entries(
        read_prepared(spark, data_dir, ["receipts", "receivables"])
    )


def match_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join receipts to their journal entries and the invoices they pay."""
    return linking.match_receipts(
        read_prepared(spark, data_dir, RECEIPT_SOURCES)
    ).matched


def attach_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join matched receipts to the account and payment reference of each journal entry line."""
    sources = read_prepared(spark, data_dir)
    return linking.attach_references(_materialize_links(sources).matched, sources)


def attach_detail_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join links without a reference to their invoice's receipt details, before row replication."""
    sources = read_prepared(spark, data_dir, ALL_SOURCES)
    return recovery.attach_detail_payments(
        materialize(_find_links_without_reference(sources)), sources
    )


def attach_detail_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join receipts without an invoice to their receipt details, before row replication."""
    sources = read_prepared(spark, data_dir, _NON_LEDGER_SOURCES)
    return recovery.attach_detail_invoices(
        _find_links_without_invoice(sources), sources
    )


def recover_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates and amounts from the receipt details for links with no ledger reference."""
    return _run_entry_recovery(spark, data_dir).matched


def recover_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover invoices from the receipt details for receipts with no application."""
    return _run_invoice_recovery(spark, data_dir).matched


def distinct_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payment references used by matched receipts."""
    return linking.distinct_references(read_prepared(spark, data_dir))


def referenced_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger lines whose payment reference is used by a matched receipt."""
    return linking.referenced_ledger(read_prepared(spark, data_dir))


def receipt_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per receipt number with its first customer and payment."""
    return indicator.summarise_receipt_payments(
        read_prepared(spark, data_dir, ["receipts"])
    )


def invoice_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traced sums and first values from which each invoice's indicators are derived."""
    return indicator.build_direct_rollup(read_prepared(spark, data_dir))


def invoice_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full report's days outstanding per invoice without writing any output."""
    return indicator.full_indicator(read_prepared(spark, data_dir, ALL_SOURCES))


def unrepeated_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full indicator, counting each recovered amount once instead of k x k times."""
    return indicator.build_deduplicated_indicator(
        read_prepared(spark, data_dir, ALL_SOURCES)
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each linking stage to show the join fan-out."""
    return linking.stage_row_counts(read_prepared(spark, data_dir, RECEIPT_SOURCES))


def report_listing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of every listing in both reports, as a pre-run check."""
    return sizing.compute_listing_sizes(read_prepared(spark, data_dir, ALL_SOURCES))
