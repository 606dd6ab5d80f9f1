"""Days outstanding per invoice: the average days to collect its credits, weighted by amount.

An undated credit adds weight but no days. Days outstanding is null if an invoice's credits sum to
zero. Customer, receipt, entry and reference are each the invoice's first non-null value in source
order, so one row may mix values from several receipts.

By default an indicator joins the sources itself. A job that has already joined them can pass the
report's `detail`, including its rank columns, to avoid joining the exports a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from duetrail.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    total_or_zero,
    payment_gap,
    safe_divide,
    total,
)
from duetrail.functions.ranked import first_non_null_by
from duetrail.plans.rollup import (
    compute_all_partials,
    compute_partials_from_detail,
    compute_traced_partials,
)
from duetrail.sources.schemas import Sources

INDICATOR_TYPES = {
    "customer": "string",
    "receipt_no": "string",
    "invoice_total": TOTAL_TYPE,
    "payment": MONEY_TYPE,
    "entry_id": "string",
    "invoice_no": "string",
    "payment_ref": "string",
    "days_outstanding": "double",
    "payment_gap": TOTAL_TYPE,
}


def summarise_receipt_payments(sources: Sources) -> DataFrame:
    """Return the first non-null customer and payment, and the row count, per receipt number."""
    return sources.receipts.groupBy(sources.key("receipt_no")).agg(
        first_non_null_by("customer"),
        first_non_null_by("payment"),
        count("*").alias("n_rows"),
    )


def _aggregate_by_invoice(
    partials: DataFrame, sources: Sources, **aggs: Column
) -> DataFrame:
    """Roll up partial aggregates by invoice, computing `aggs` plus the standard sums and metrics."""
    grouped = partials.groupBy(sources.key("invoice_no"))
    aggs.setdefault("invoice_total", total("credit"))
    aggs.setdefault("amount_days", total("amount_days"))
    aggregated = grouped.agg(*(agg.alias(name) for name, agg in aggs.items()))
    return aggregated.withColumns(
        {
            "days_outstanding": safe_divide(col("amount_days"), col("invoice_total")),
            "payment_gap": payment_gap(col("payment"), col("invoice_total")),
        }
    )


def build_direct_rollup(sources: Sources, detail: DataFrame | None = None) -> DataFrame:
    """Build the per-invoice aggregates shared by the direct indicators.

    `invoice_total` is the amount collected, not the face value. An invoice with only null credits
    is kept with a total of 0. `payment` comes from the invoice's first receipt, and
    `first_payment` is the first non-null payment across its receipts.
    """
    first_link = F.min("first_link")
    return _aggregate_by_invoice(
        (
            compute_traced_partials(sources, blanks=True)
            if detail is None
            else compute_partials_from_detail(detail, sources)
        ),
        sources,
        customer=F.min("first_customer")["customer"],
        receipt_no=first_link["receipt_no"],
        payment=first_link["payment"],
        first_payment=F.min("first_payment")["payment"],
        entry_id=first_link["entry_id"],
        payment_ref=first_link["payment_ref"],
        invoiced_at=F.min("invoiced_at"),
        n_rows=F.sum("n_rows"),
        reversed=total("reversed"),
        traced_payments=total("payment_sum"),
    )


def direct_indicator(sources: Sources, detail: DataFrame | None = None) -> DataFrame:
    """Compute days outstanding from ledger credits, and the gap to the first receipt's payment."""
    return build_direct_rollup(sources, detail).select(sources.key(*INDICATOR_TYPES))


def _build_indicator_with_recovered(
    partials: DataFrame,
    sources: Sources,
    recovered_credit: Column,
    recovered_amount_days: Column,
) -> DataFrame:
    """Build the indicator from the traced credits plus the given aggregates of recovered credits."""
    is_traced = col("is_traced")

    def first_with_field(struct_col: str, required_field: str) -> Column:
        is_candidate = (
            col("n_rows").isNotNull() & col(struct_col)[required_field].isNotNull()
        )
        return F.min(when(is_candidate, struct(is_traced, f"{struct_col}.*")))

    first_receipt = first_with_field("first_link", "receipt_no")
    invoices = _aggregate_by_invoice(
        partials,
        sources,
        customer=first_with_field("first_customer", "customer")["customer"],
        receipt_no=first_receipt["receipt_no"],
        payment=first_receipt["payment"],
        entry_id=first_with_field("first_link", "entry_id")["entry_id"],
        payment_ref=first_with_field("first_link", "payment_ref")["payment_ref"],
        invoice_total=total_or_zero(
            total("credit", is_traced) + zeroifnull(recovered_credit)
        ),
        amount_days=total("amount_days", is_traced) + zeroifnull(recovered_amount_days),
        n_parts=count("n_rows"),
    )
    return invoices.where(col("n_parts") > 0).select(sources.key(*INDICATOR_TYPES))


def _sum_recovered(column: str) -> Column:
    return total(column, ~col("is_traced"))


def _build_indicator_from_links(
    sources: Sources, credit: Column, amount_days: Column
) -> DataFrame:
    return compute_all_partials(
        sources,
        lambda partials: _build_indicator_with_recovered(
            partials, sources, credit, amount_days
        ),
    )


def full_indicator(sources: Sources, detail: DataFrame | None = None) -> DataFrame:
    """Compute days outstanding from ledger and recovered credits, preferring recovered attributes."""
    multiplicity = F.sum("n_links") if detail is None else lit(1)
    credit, amount_days = (
        _sum_recovered(name) * multiplicity for name in ("credit", "amount_days")
    )
    if detail is None:
        return _build_indicator_from_links(sources, credit, amount_days)
    return _build_indicator_with_recovered(
        compute_partials_from_detail(detail, sources), sources, credit, amount_days
    )


def build_deduplicated_indicator(sources: Sources) -> DataFrame:
    """Build the full indicator, counting each recovered details row once at its links' mean days."""
    n_links = F.sum("n_links")
    mean_amount_days = safe_divide(_sum_recovered("amount_days"), n_links)
    credit = _sum_recovered("credit") / n_links
    return _build_indicator_from_links(sources, credit, mean_amount_days)


def summed_payment_indicator(
    sources: Sources, detail: DataFrame | None = None
) -> DataFrame:
    """Compute the direct indicator, reconciled against payments summed over the invoice's detail rows."""
    payments = col("traced_payments")
    reconciled = build_direct_rollup(sources, detail).withColumns(
        {
            "payment": payments,
            "payment_gap": payment_gap(payments, col("invoice_total")),
        }
    )
    return reconciled.select(sources.key(*INDICATOR_TYPES)).withColumnRenamed(
        "invoice_total", "credit"
    )


def payment_weighted_indicator(
    sources: Sources, detail: DataFrame | None = None
) -> DataFrame:
    """Compute days outstanding by dividing amount-days by the first payment instead of total credits."""
    payment = col("first_payment")
    weighted = build_direct_rollup(sources, detail).withColumns(
        {
            "payment": payment,
            "days_outstanding": safe_divide(col("amount_days"), payment),
        }
    )
    return weighted.select(sources.key(*INDICATOR_TYPES)).drop(
        "invoice_total", "payment_gap"
    )
