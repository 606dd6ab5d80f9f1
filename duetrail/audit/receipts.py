"""Audit controls that return one row per receipt number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, lit, when

from duetrail.functions.money import total_or_zero, payment_gap
from duetrail.operators.joins import join_summary, semi_join, union_all
from duetrail.operators.reach import count_reachable
from duetrail.plans.indicator import summarise_receipt_payments
from duetrail.plans.linking import (
    filter_credit_lines,
    details_by_internal_id,
    filter_invoiced_applications,
)
from duetrail.plans.pooling import sum_credits
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import materialize_all


def _flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is true if the row's key exists in `lookup_df` and null if not."""
    flagged_keys = lookup_df.select(key, lit(True).alias(flag_column)).distinct()
    return join_summary(df, flagged_keys, [key], "left")


def _check_ledger_links(sources: Sources) -> DataFrame:
    """Flag whether each receivables line links to a credit and whether it lacks a reference."""
    lines = _flag_matching_keys(
        sources.ledger, filter_credit_lines(sources.ledger), "payment_ref", "traced"
    )
    entries = lines.groupBy("entry_id").agg(
        bool_or("traced").alias("traced"),
        bool_or(col("payment_ref").isNull()).alias("unreferenced"),
    )
    receivables = join_summary(sources.receivables, entries, ["entry_id"], "left")
    return receivables.fillna({"unreferenced": True}).select(
        "receipt_no", "traced", "unreferenced"
    )


def classify_receipt_outcomes(sources: Sources) -> DataFrame:
    """Classify every receipt, including those that appear in none of the report's tables.

    The outcome is the first that applies: `traced` to a ledger credit; `recovered` from the
    details; `entry_unmatched`; `uncredited`, when its references have only zero or null credits;
    `invoice_in_details`, when its invoice appears only in the details; or `no_invoice`.
    """
    details = details_by_internal_id(sources)
    paid_details = details.where(col("payment").isNotNull())
    invoices = _flag_matching_keys(
        filter_invoiced_applications(sources), paid_details, "invoice_no", "recoverable"
    )
    receipts_in_details = semi_join(
        sources.receipts, details.where(col("invoice_no").isNotNull()), ["internal_id"]
    )
    flag_columns = ("traced", "unreferenced", "recoverable", "in_details")
    receipt_flags = union_all(
        [
            _check_ledger_links(sources),
            invoices.select("receipt_no", "invoice_no", "recoverable"),
            receipts_in_details.select("receipt_no", lit(True).alias("in_details")),
        ]
    )
    per_receipt = receipt_flags.groupBy("receipt_no").agg(
        count_distinct("invoice_no").alias("n_invoices"),
        *(bool_or(flag).alias(flag) for flag in flag_columns),
    )
    has_invoice = col("n_invoices") > 0
    outcome = (
        when(has_invoice & col("traced"), "traced")
        .when(has_invoice & col("unreferenced") & col("recoverable"), "recovered")
        .when(has_invoice & col("unreferenced"), "entry_unmatched")
        .when(has_invoice, "uncredited")
        .when(col("in_details"), "invoice_in_details")
        .otherwise("no_invoice")
    )
    return (
        summarise_receipt_payments(sources)
        .join(per_receipt, "receipt_no", "left")
        .fillna({"n_invoices": 0, "unreferenced": True})
        .withColumn("outcome", outcome)
        .drop(*flag_columns)
    )


def reconcile_payments(sources: Sources) -> DataFrame:
    """Reconcile each receipt's payment with its linked credits, counting each ledger line once.

    A reference shared by several receipts counts in full for each of them.
    """
    per_reference = sum_credits(
        filter_credit_lines(sources.ledger), ["payment_ref"], []
    )
    entry_refs = sources.ledger.select("entry_id", "payment_ref").dropna().distinct()
    entries, references = materialize_all(
        sources.receivables.select("receipt_no", "entry_id").distinct(),
        join_summary(entry_refs, per_reference, ["payment_ref"], "left").select(
            "entry_id", "payment_ref", "n_rows", "credit"
        ),
    )
    credit_totals = count_reachable(
        entries,
        references,
        ("receipt_no", "entry_id", "payment_ref"),
        sums=["n_rows", "credit"],
    ).toDF("receipt_no", "n_references", "n_credits", "credited")
    gap = payment_gap(col("payment"), col("credited"))
    status = (
        when(col("payment").isNull(), "no_payment")
        .when(col("n_credits") == 0, "no_credit")
        .when(gap == 0, "balanced")
        .when(gap > 0, "short")
        .otherwise("over")
    )
    return (
        summarise_receipt_payments(sources)
        .drop("n_rows")
        .join(credit_totals, "receipt_no", "left")
        .fillna({"n_references": 0, "n_credits": 0})
        .withColumn("credited", total_or_zero("credited"))
        .withColumns({"payment_gap": gap, "status": status})
    )


def find_uncredited_receipts(sources: Sources) -> DataFrame:
    """Return receipts with a positive payment and no linked ledger credit."""
    lines = semi_join(
        sources.ledger, filter_credit_lines(sources.ledger), ["payment_ref"]
    )
    credited_receivables = semi_join(sources.receivables, lines, ["entry_id"])
    paid_receipts = (
        summarise_receipt_payments(sources).where(col("payment") > 0).drop("n_rows")
    )
    return paid_receipts.join(
        credited_receivables.select("receipt_no").distinct(), "receipt_no", "left_anti"
    )
