"""Reconcile the report with the ledger: overcounted, unclaimed and apportioned credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from duetrail.functions.money import MONEY_TYPE, TOTAL_TYPE, total, weighted_days
from duetrail.operators.dealing import KeyPartitioner
from duetrail.operators.joins import join_salted, join_summary, semi_join, union_all
from duetrail.operators.reach import count_reachable, count_reachable_two_hop
from duetrail.plans.linking import (
    LEDGER_COLUMNS,
    filter_credit_lines,
    get_credit_lines_with_blanks,
    filter_invoiced_applications,
)
from duetrail.plans.pooling import (
    PooledSums,
    to_credit_terms,
    pool_busy_keys,
    with_amount_days,
)
from duetrail.plans.rollup import build_link_partitioner, compute_recovery_factors
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import compact, compact_all, drop_scratch_tables

# Stages of the join path from a credit to an invoice, and the reason reported if it ends early.
_NOWHERE, _TO_REFERENCE, _TO_RECEIVABLE, _TO_RECEIPT, _TO_INVOICE = range(5)
UNCLAIMED_REASONS = ["no_reference", "no_receivable", "no_receipt", "no_invoice"]

_RECEIPT = ["receipt_no"]
_ENTRY = ["entry_id"]
_REFERENCE = ["payment_ref"]
_BUNDLE, _PARTY = ["bundle"], ["party"]


def _get_receipt_entries(sources: Sources, partitioner: KeyPartitioner) -> DataFrame:
    """Return distinct (receipt, entry) pairs with their join multiplicity, `n_paths`."""
    receipt_counts = partitioner.group(sources.receipts, "receipt_no").agg(
        count("*").alias("n_paths")
    )
    joined = partitioner.join(sources.receivables, receipt_counts, "receipt_no")
    return joined.groupBy("receipt_no", "entry_id").agg(
        F.sum("n_paths").alias("n_paths")
    )


def _get_entry_references(sources: Sources, partitioner: KeyPartitioner) -> DataFrame:
    """Return distinct (entry, payment reference) pairs with their ledger line count, `n_lines`."""
    pairs = sources.ledger.select("entry_id", "payment_ref").dropna()
    return partitioner.group(pairs, *pairs.columns).agg(count("*").alias("n_lines"))


def find_overcounted_credits(sources: Sources) -> DataFrame:
    """Return ledger credits that the direct report counts more than once, with the excess."""
    partitioner = build_link_partitioner(sources)
    applications = filter_invoiced_applications(sources)
    application_counts = partitioner.group(applications, "receipt_no").agg(
        count("*").alias("n_applications")
    )
    references, entries, invoices = compact_all(
        _get_entry_references(sources, partitioner),
        partitioner.join(
            _get_receipt_entries(sources, partitioner), application_counts, "receipt_no"
        ),
        partitioner.group(applications, "receipt_no", "invoice_no").count(),
    )
    n_links = F.sum(col("n_paths") * col("n_applications")).alias("n_links")
    per_entry = partitioner.group(entries, "entry_id").agg(n_links)
    path = ("payment_ref", "entry_id", "receipt_no", "invoice_no")
    n_receipts = count_reachable(references, entries, path[:3], dealer=partitioner)
    n_invoices = count_reachable_two_hop(
        references, entries, invoices, path, partitioner
    )
    overcounted_refs = (
        partitioner.group(
            partitioner.join(references, per_entry, "entry_id"), "payment_ref"
        )
        .agg(F.sum(col("n_lines") * col("n_links")).alias("times_counted"))
        .where(col("times_counted") > 1)
        .join(n_receipts.withColumnRenamed("n_reached", "n_receipts"), _REFERENCE)
        .join(n_invoices.withColumnRenamed("n_reached", "n_invoices"), _REFERENCE)
    )
    excess = (col("credit") * (col("times_counted") - 1)).cast(TOTAL_TYPE)
    return join_summary(
        filter_credit_lines(sources.ledger), overcounted_refs, _REFERENCE
    ).select(
        "src_row",
        "payment_ref",
        "credit",
        "times_counted",
        "n_invoices",
        "n_receipts",
        excess.alias("excess"),
    )


def find_overcounted_recoveries(sources: Sources) -> DataFrame:
    """Return invoices whose details the full report counts more than once, with the excess."""
    times_counted = col("n_links") * col("n_links")
    amount = col("details_total")
    overcounted = compute_recovery_factors(sources).where(
        (times_counted > 1) & (col("n_payments") > 0)
    )
    return overcounted.select(
        "invoice_no",
        amount.cast(TOTAL_TYPE),
        "n_links",
        times_counted.alias("times_counted"),
        (amount * (times_counted - 1)).cast(TOTAL_TYPE).alias("excess"),
    )


def find_unclaimed_credits(sources: Sources) -> DataFrame:
    """Return ledger credits linked to no invoice, with the join where their longest path fails."""
    max_reach = F.max("reach").alias("reach")
    receipt_flags = union_all(
        [
            sources.receipts.select("receipt_no", lit(True).alias("listed")),
            filter_invoiced_applications(sources).select(
                "receipt_no", lit(True).alias("applied")
            ),
        ]
    )
    receipt_reach = when(bool_or("applied"), _TO_INVOICE).otherwise(_TO_RECEIPT)
    receipts = receipt_flags.groupBy("receipt_no").agg(
        when(bool_or("listed"), receipt_reach).alias("reach")
    )
    receivables = join_summary(sources.receivables, receipts, ["receipt_no"], "left")
    entries = (
        receivables.fillna({"reach": _TO_RECEIVABLE}).groupBy("entry_id").agg(max_reach)
    )
    references = (
        join_summary(sources.ledger, entries, ["entry_id"])
        .groupBy(_REFERENCE)
        .agg(max_reach)
    )
    default_reach = when(col("payment_ref").isNull(), _NOWHERE).otherwise(_TO_REFERENCE)
    return (
        join_summary(
            filter_credit_lines(sources.ledger), references, _REFERENCE, "left"
        )
        .withColumn("reach", coalesce("reach", default_reach))
        .where(col("reach") < _TO_INVOICE)
        .select(
            *LEDGER_COLUMNS, get(lit(UNCLAIMED_REASONS), col("reach")).alias("reason")
        )
    )


def _assign_reference_bundles(entry_refs: DataFrame) -> DataFrame:
    """Assign each payment reference a `bundle` key that identifies its set of entries.

    References with the same entries pay the same invoices. The key is a sum of 128-bit hashes, so
    no task has to collect all entries of a hot reference. A single-entry set uses the entry ID as
    a shorter key.
    """
    hash_halves = (
        xxhash64(lit(seed), "entry_id").cast("decimal(20, 0)") for seed in range(2)
    )
    single_entry_key = when(count("*") == 1, concat(lit("="), F.min("entry_id")))
    bundle_key = single_entry_key.otherwise(concat_ws(" ", *map(F.sum, hash_halves)))
    return entry_refs.groupBy(_REFERENCE).agg(bundle_key.alias("bundle"))


def _build_party_key(kind: str, key: str) -> Column:
    return concat(lit(f"{kind} "), key).alias("party")


def _build_invoice_parties(
    bundle_entries: DataFrame, invoices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a summary per bundle and the invoices of each party (a group of invoices).

    The summary holds the bundle's `n_invoices` and the `entry_id` with the most invoices.
    A bundle pays up to three parties: the invoices of that largest entry, its remaining invoices,
    and its lowest-numbered invoice, which gets the rounding remainder. The first party is shared
    by all bundles with that largest entry, so the invoices of a large deposit are listed once
    rather than once per bundle.
    """
    invoice_aggs = count("*").alias("n_invoices"), F.min("invoice_no").alias("least")
    entry_sizes = join_summary(
        bundle_entries, invoices.groupBy(_ENTRY).agg(*invoice_aggs), _ENTRY
    )
    largest = F.max(struct("n_invoices", "entry_id", "least")).alias("largest")
    largest = compact(
        entry_sizes.groupBy(_BUNDLE).agg(largest).select("bundle", "largest.*")
    )
    other_entries = join_summary(
        bundle_entries, largest.selectExpr("bundle", "entry_id AS largest"), _BUNDLE
    )
    other_entries = compact(other_entries.where(col("entry_id") != col("largest")))
    other_invoices = join_salted(
        other_entries, invoices, _ENTRY, spread_by="invoice_no"
    )
    other_invoices = other_invoices.selectExpr(
        "bundle", "largest AS entry_id", "invoice_no"
    ).distinct()
    remaining = compact(
        join_summary(other_invoices, invoices, ["entry_id", "invoice_no"], "left_anti")
    )
    bundle_summary = compact(
        union_all([largest, remaining.groupBy(_BUNDLE).agg(*invoice_aggs)])
        .groupBy(_BUNDLE)
        .agg(F.max("entry_id"), F.sum("n_invoices"), F.min("least"), count("*") > 1)
        .toDF("bundle", "entry_id", "n_invoices", "invoice_no", "has_rest")
    )
    drop_scratch_tables(largest, other_entries)
    party_invoices = [
        invoices.select(_build_party_key("entry", "entry_id"), "invoice_no"),
        remaining.select(_build_party_key("rest", "bundle"), "invoice_no"),
        bundle_summary.where("n_invoices > 1").select(
            _build_party_key("least", "bundle"), "invoice_no"
        ),
    ]
    return bundle_summary.drop("invoice_no"), union_all(party_invoices)


def _sum_shares_by_party(credits: DataFrame, bundle_summary: DataFrame) -> PooledSums:
    """Sum the per-invoice credit shares for each party."""
    credit = col("credit")
    n_invoices = col("n_invoices")
    share = (call_function("div", credit * 100, n_invoices) * expr("0.01")).cast(
        MONEY_TYPE
    )
    remainder = (credit - share * n_invoices).cast(MONEY_TYPE)
    allocations = array(
        struct(_build_party_key("entry", "entry_id"), share.alias("credit")),
        when(
            col("has_rest"),
            struct(_build_party_key("rest", "bundle"), share.alias("credit")),
        ),
        when(
            remainder != 0,
            struct(_build_party_key("least", "bundle"), remainder.alias("credit")),
        ),
    )
    matched_credits = join_summary(
        credits.select("bundle", "paid_at", "credit"), bundle_summary, _BUNDLE
    )
    shares = matched_credits.select("paid_at", inline(array_compact(allocations)))
    is_share = ~col("party").startswith("least")
    terms = to_credit_terms(shares, _PARTY, ["paid_time"]).withColumn(
        "n_rows", is_share.cast("int")
    )
    return pool_busy_keys(compact(terms), _PARTY)


def apportioned_indicator(sources: Sources) -> DataFrame:
    """Compute days outstanding with each credit counted once, so totals reconcile to the ledger.

    Each credit is split equally, in whole cents, among the invoices it pays. The remainder goes
    to the lowest invoice number. Days are measured from the invoice's earliest date. A deposit's
    references are aggregated before the join to its invoices, which avoids a many-to-many join.
    """
    partitioner = build_link_partitioner(sources)
    earliest_date = F.min("invoiced_at").alias("invoiced_at")
    applications = partitioner.group(
        filter_invoiced_applications(sources), "receipt_no", "invoice_no"
    ).agg(earliest_date)
    entries, applications = compact_all(
        _get_receipt_entries(sources, partitioner), applications
    )
    entry_applications = join_salted(
        entries.dropna(subset=_ENTRY), applications, _RECEIPT, spread_by="invoice_no"
    )
    invoices = compact(
        entry_applications.groupBy("entry_id", "invoice_no").agg(earliest_date)
    )
    invoiced_entries = partitioner.group(invoices, "entry_id").count()
    entry_refs = partitioner.join(
        _get_entry_references(sources, partitioner),
        invoiced_entries,
        "entry_id",
        "left_semi",
    )
    entry_refs = compact(
        semi_join(entry_refs, get_credit_lines_with_blanks(sources.ledger), _REFERENCE)
    )
    bundles = compact(_assign_reference_bundles(entry_refs))
    bundle_entries = join_summary(entry_refs, bundles, _REFERENCE).select(
        "bundle", "entry_id"
    )
    bundle_entries = compact(bundle_entries.distinct())
    drop_scratch_tables(entries, applications, entry_refs)

    bundle_summary, party_invoices = _build_invoice_parties(
        bundle_entries, invoices.drop("invoiced_at")
    )
    invoice_dates = (
        semi_join(invoices, bundle_entries, _ENTRY)
        .groupBy("invoice_no")
        .agg(earliest_date)
    )
    shares = _sum_shares_by_party(
        join_summary(filter_credit_lines(sources.ledger), bundles, _REFERENCE),
        bundle_summary,
    )
    invoice_shares = join_summary(
        join_summary(party_invoices, shares.sums, _PARTY), invoice_dates, ["invoice_no"]
    )
    return (
        with_amount_days(invoice_shares, shares.held, [])
        .groupBy("invoice_no", "invoiced_at")
        .agg(
            F.sum("n_rows").alias("n_credits"),
            total("credit").alias("collected"),
            weighted_days().alias("days_outstanding"),
        )
    )
