"""Entry points that run the audit controls on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duetrail.audit import clusters, comparisons, credits, ledger, receipts, suggestions
from duetrail.audit.repairs import run_repairs
from duetrail.audit.split_payments import match_split_payments
from duetrail.audit.trail import audit_trail
from duetrail.plans.indicator import direct_indicator, full_indicator
from duetrail.plans.preparation import prepare_exports, read_prepared
from duetrail.sources.exports import get_table_locations, read_exports
from duetrail.sources.schemas import ALL_SOURCES, RECEIPT_SOURCES
from duetrail.sources.storage import create_scratch_folder

YEAR_END = date(2023, 12, 31)


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prepared(spark, data_dir, ["ledger"]).ledger


def receipt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every receipt as traced, recovered, unmatched, or absent from the report."""
    return receipts.classify_receipt_outcomes(
        read_prepared(spark, data_dir, ALL_SOURCES)
    )


def invoice_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's source rows, with the credit and amount-days that depend on each."""
    return audit_trail(read_prepared(spark, data_dir, ALL_SOURCES))


def receipt_payment_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each receipt's payment with its linked ledger credits."""
    sources = read_prepared(spark, data_dir, ["receipts", "receivables", "ledger"])
    return receipts.reconcile_payments(sources)


def overcounted_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits that the report counts more than once, with the excess."""
    return credits.find_overcounted_credits(read_prepared(spark, data_dir))


def overcounted_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recovered amounts that the full report counts more than once, with the excess."""
    return credits.find_overcounted_recoveries(
        read_prepared(spark, data_dir, ALL_SOURCES)
    )


def unclaimed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits linked to no invoice, with the join that fails for each."""
    return credits.find_unclaimed_credits(read_prepared(spark, data_dir))


def apportioned_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days outstanding with each credit split among its invoices instead of duplicated."""
    return credits.apportioned_indicator(read_prepared(spark, data_dir))


def report_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the full and direct reports for the same exports."""
    sources = read_prepared(spark, data_dir, ALL_SOURCES)
    return comparisons.compare_reports(
        full_indicator(sources), direct_indicator(sources)
    )


def report_restatement(
    spark: SparkSession, data_dir: str, closed_on: date = YEAR_END
) -> DataFrame:
    """Return the invoices of a closed report that later exports restated or removed."""
    return comparisons.find_restatements(
        read_prepared(spark, data_dir, ALL_SOURCES), closed_on
    )


def details_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the receipt details with the ledger for each invoice."""
    sources = read_prepared(spark, data_dir, ALL_SOURCES)
    return comparisons.reconcile_details(
        sources.receipt_details, direct_indicator(sources)
    )


def amount_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an unclaimed credit for each uncredited receipt, by amount and date window."""
    return suggestions.suggest_amount_matches(read_prepared(spark, data_dir))


def split_payment_matching(
    spark: SparkSession, data_dir: str, max_delay: int | None = None
) -> DataFrame:
    """Find groups of unclaimed credits that sum to an uncredited receipt's payment.

    `max_delay` caps the days between a group's intake and the receipt's export (default: no limit).
    """
    return match_split_payments(read_prepared(spark, data_dir), max_delay)


def near_miss_receipt_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for receipts that fail to join only because of label formatting."""
    return suggestions.suggest_near_miss_links(
        read_exports(spark, data_dir, RECEIPT_SOURCES)
    )


def repair_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired exports to a scratch folder and return the per-invoice indicator changes."""
    repaired = run_repairs(
        spark, get_table_locations(data_dir), create_scratch_folder(spark)
    )
    before_and_after = read_prepared(spark, data_dir, ALL_SOURCES), prepare_exports(
        repaired.exports
    )
    return comparisons.diff_indicators(*map(full_indicator, before_and_after))


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster receipts by shared invoices and instruments so they can be reconciled together."""
    return clusters.settlement_clusters(read_prepared(spark, data_dir))


def ledger_running_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger lines with running credit totals per account and per instrument."""
    return ledger.compute_running_credit(_load_ledger(spark, data_dir))


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to the credit it cancels, if any."""
    return ledger.match_reversals(_load_ledger(spark, data_dir))


def instrument_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each bounced instrument to its final replacement."""
    return ledger.resolve_replacement_chains(_load_ledger(spark, data_dir))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 200-point monetary unit sample of the ledger's credits."""
    return ledger.sample_monetary_units(_load_ledger(spark, data_dir))
