"""Compute the row counts of a report's listings without materializing them.

A single mislabelled join key can make a listing millions of times larger than the exports. These
counts take no longer on such data than on clean data, so they can be checked before a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    zeroifnull,
)

from duetrail.operators.joins import join_summary, union_all
from duetrail.plans.linking import details_by_internal_id
from duetrail.plans.rollup import compute_recovery_factors, compute_traced_partials
from duetrail.sources.schemas import Sources


def _aggregate_sizes(
    df: DataFrame, weights: dict[tuple[str, str], Column]
) -> DataFrame:
    size_structs = [
        struct(lit(report), lit(listing), F.sum(weight))
        for (report, listing), weight in weights.items()
    ]
    return df.agg(inline(array(*size_structs))).toDF("report", "listing", "n_rows")


def _compute_entry_sizes(sources: Sources) -> DataFrame:
    fan_out = col("n_links") * col("n_links")
    weights = {
        ("direct", "unmatched_entries"): col("n_links"),
        ("full", "unmatched_entries"): fan_out * coalesce("n_blanks", lit(1)),
        ("full", "detail"): fan_out * col("n_payments"),
    }
    return _aggregate_sizes(compute_recovery_factors(sources), weights)


def _compute_invoice_sizes(sources: Sources) -> DataFrame:
    """Compute the row counts of the unmatched invoice listings.

    Each receipt row fans out by its entries and by its applications and details with no invoice.
    """
    null_invoice_count = count_if(col("invoice_no").isNull())
    factors = {
        "n_entries": (sources.receivables, "receipt_no", count("*")),
        "n_applications": (sources.applications, "receipt_no", null_invoice_count),
        "n_details": (
            details_by_internal_id(sources),
            "internal_id",
            null_invoice_count,
        ),
    }
    receipts = sources.receipts
    for name, (table, key, count_expr) in factors.items():
        receipts = join_summary(
            receipts, table.groupBy(key).agg(count_expr.alias(name)), [key], "left"
        )
    direct_count = col("n_entries") * col("n_applications")
    replication_factor = greatest(
        sources.applications.agg(null_invoice_count).scalar(), lit(1)
    )
    weights = {
        ("direct", "unmatched_invoices"): direct_count,
        ("full", "unmatched_invoices"): direct_count
        * col("n_details")
        * replication_factor,
    }
    return _aggregate_sizes(receipts.fillna(1, list(factors)), weights)


def compute_listing_sizes(sources: Sources) -> DataFrame:
    """Return six (report, listing, n_rows) rows, one per listing of the direct and full reports."""
    direct_partials, full_partials = (
        compute_traced_partials(sources, blanks, grain=[]) for blanks in (True, False)
    )
    size_dfs = [
        _aggregate_sizes(direct_partials, {("direct", "detail"): col("n_rows")}),
        _aggregate_sizes(full_partials, {("full", "detail"): col("n_rows")}),
        _compute_entry_sizes(sources),
        _compute_invoice_sizes(sources),
    ]
    n_rows = zeroifnull(F.sum("n_rows")).alias("n_rows")
    return union_all(size_dfs).groupBy("report", "listing").agg(n_rows)
