"""Recover links that are missing from the ledgers, using the receipt details as a fallback.

Both recoveries replicate rows, and the report totals include the duplicates. Replication is a
separate step so that callers can skip it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from duetrail.operators.joins import join_salted, join_summary, repeat_rows, union_all
from duetrail.operators.screens import bloom_filter_rows
from duetrail.plans.linking import (
    RECEIPT_COLUMNS,
    PersistFn,
    MatchResult,
    select_link_columns,
    details_by_internal_id,
    split_unmatched,
    unshared,
)
from duetrail.sources.schemas import Sources

_LINK_COLUMNS = (
    "invoice_no",
    *RECEIPT_COLUMNS,
    "entry_id",
    "invoiced_at",
    "account_name",
    "payment_ref",
)


def attach_detail_payments(unmatched: DataFrame, sources: Sources) -> DataFrame:
    """Left join links to the receipt details on invoice number, regardless of receipt.

    The detail row's amount becomes the credit. Links whose invoice has no details get nulls.
    """
    details = sources.receipt_details.select(
        *sources.key("invoice_no", "value_date", "src_row"),
        col("payment").alias("credit"),
    )
    details = bloom_filter_rows(details, unmatched, sources.key("invoice_no"))
    joined = join_salted(unmatched, details, sources.key("invoice_no"), "left")
    return select_link_columns(joined, sources, *_LINK_COLUMNS, "value_date", "credit")


def repeat_by_invoice(
    df: DataFrame, lookup_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Replicate each row once per `lookup_df` row with the same invoice number.

    Rows with no match are kept once. The join is null-safe, so null invoices match each other.
    """
    join_key = [*scope, "invoice_no"]
    invoice_counts = lookup_df.groupBy(join_key).agg(count("*").alias("times"))
    with_counts = join_summary(
        df, invoice_counts, join_key, "left", null_safe=True
    ).fillna({"times": 1})
    return repeat_rows(with_counts, "times").select(df.columns)


def recover_entries(
    unmatched: DataFrame, sources: Sources, share: PersistFn = unshared
) -> MatchResult:
    """Recover dates and amounts from the receipt details for links with no payment reference.

    An invoice with k such links and m detail rows yields k * k * m rows, split by whether the
    amount is null. `share` is applied to the joined links and details, which both outputs read.
    """
    payments = share(attach_detail_payments(unmatched, sources))
    return split_unmatched(
        repeat_by_invoice(payments, unmatched, sources.scope), "credit"
    )


def attach_detail_invoices(unmatched: DataFrame, sources: Sources) -> DataFrame:
    """Left join receipts to the receipt details on internal id."""
    receipt_cols = sources.key("internal_id", "customer", "payment")
    detail_cols = ["receipt_no", "document_date", "value_date", "invoice_no"]
    details = details_by_internal_id(sources).withColumn(
        "receipt_no", col("internal_id")
    )
    details = details.select(sources.key("internal_id", "src_row", *detail_cols))
    details = bloom_filter_rows(details, unmatched, sources.key("internal_id"))
    joined = join_salted(
        unmatched.select(receipt_cols), details, sources.key("internal_id"), "left"
    )
    return joined.select(*receipt_cols, *detail_cols)


def recover_invoices(
    unmatched: DataFrame, sources: Sources, share: PersistFn = unshared
) -> MatchResult:
    """Recover invoices from the receipt details for receipts with no application.

    Each row is replicated once per application of its invoice. The rows have no credit, so they
    identify the invoice for a bookkeeper but do not affect its days outstanding.
    """
    with_invoices = share(attach_detail_invoices(unmatched, sources))
    applications = bloom_filter_rows(
        sources.applications, with_invoices, sources.key("invoice_no")
    )
    replicated = repeat_by_invoice(with_invoices, applications, sources.scope)
    return split_unmatched(replicated, "invoice_no")


def union_payments(recovered: DataFrame, traced: DataFrame) -> DataFrame:
    """Union the recovered and traced rows that have a non-null credit, keeping duplicates."""
    payments = union_all([recovered.withColumnRenamed("value_date", "paid_at"), traced])
    return payments.where(col("credit").isNotNull())
