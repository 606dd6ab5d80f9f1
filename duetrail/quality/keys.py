"""Data quality checks on join keys: coverage, conflicts, gaps, name variants and skew."""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from duetrail.functions.names import name_key
from duetrail.operators.dealing import KeyPartitioner
from duetrail.operators.joins import join_summary, union_all
from duetrail.operators.reach import count_reachable, count_reachable_two_hop
from duetrail.operators.running import with_running_aggregates
from duetrail.operators.sketches import group_by_task_bucket
from duetrail.plans.linking import (
    get_credit_lines_with_blanks,
    filter_invoiced_applications,
)
from duetrail.plans.rollup import build_link_partitioner
from duetrail.session import run_concurrently
from duetrail.sources.schemas import RECEIPT_SOURCES, Sources
from duetrail.sources.storage import compact_all, materialize


class JoinSpec(NamedTuple):
    """A join between two exports. If `needs` is set, right rows with a null in it are excluded."""

    left: str
    right: str
    key: str
    needs: str | None = None


JOIN_SPECS = {
    "receipt_entry": JoinSpec("receipts", "receivables", "receipt_no"),
    "receipt_invoice": JoinSpec("receipts", "applications", "receipt_no"),
    "entry_ledger": JoinSpec("receivables", "ledger", "entry_id"),
    "reference_credit": JoinSpec("ledger", "ledger", "payment_ref", needs="credit"),
    "invoice_detail": JoinSpec("applications", "receipt_details", "invoice_no"),
}
MONITORED_KEYS = {
    "ledger": ("payment_ref", "entry_id"),
    "applications": ("receipt_no", "invoice_no"),
    "receipts": ("customer",),
}
# Matches receipt numbers in the printed series.
RECEIPT_NUMBER_PATTERN = r"\A[0-9]{8}\z"


def _explode_join_sides(source: str, df: DataFrame) -> DataFrame:
    """Emit each row once per join that uses its table, so the table is scanned only once."""
    join_sides = [
        struct(
            lit(name).alias("link"),
            col(spec.key).alias("key"),
            lit(source == spec.left).alias("is_left"),
            (lit(source == spec.right) & isnotnull(spec.needs or spec.key)).alias(
                "is_right"
            ),
        )
        for name, spec in JOIN_SPECS.items()
        if source in (spec.left, spec.right)
    ]
    return df.select(inline(array(*join_sides)))


def link_coverage(sources: Sources) -> DataFrame:
    """Compute each join's key coverage and output row count, using only per-key counts."""
    join_sides = union_all(
        _explode_join_sides(source, df) for source, df in sources.tables().items()
    )
    key_counts = join_sides.groupBy("link", "key").agg(
        count_if("is_left").alias("n_left"),
        count_if(col("is_right") & col("key").isNotNull()).alias("n_right"),
    )
    join_names = sources.ledger.sparkSession.range(1).select(
        explode(lit(list(JOIN_SPECS)))
    )
    n_left = col("n_left")
    n_right = col("n_right")
    return (
        union_all([key_counts, join_names.toDF("link")])
        .groupBy("link")
        .agg(
            count_if((n_left > 0) & col("key").isNotNull()).alias("left_keys"),
            count_if(n_right > 0).alias("right_keys"),
            count_if((n_left > 0) & (n_right > 0)).alias("shared_keys"),
            F.sum(when(n_right == 0, n_left)).alias("left_unmatched_rows"),
            F.sum(n_left * n_right).alias("n_pairs"),
            F.max(n_left * n_right).alias("max_pairs"),
        )
        .fillna(0)
    )


def _count_by_keys(
    df: DataFrame, count_col: str, *keys: str, dealer: KeyPartitioner = KeyPartitioner()
) -> DataFrame:
    return dealer.group(df, *keys).agg(count("*").alias(count_col))


def _count_values_per_key(
    df: DataFrame, key: str, value_col: str, dealer: KeyPartitioner
) -> DataFrame:
    return dealer.group(df, key).agg(count_distinct(value_col), count("*"))


def _count_joined_rows(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    join_key: str,
    dealer: KeyPartitioner,
) -> DataFrame:
    """Count joined rows per `key` from two pre-aggregated tables with row counts in `n`."""
    right_counts = dealer.group(right_df, join_key).agg(F.sum("n").alias("n_beyond"))
    n_rows = F.sum(col("n") * col("n_beyond")).alias("n")
    return dealer.group(dealer.join(left_df, right_counts, join_key), key).agg(n_rows)


def _count_invoice_customers(
    sources: Sources, payers: DataFrame, dealer: KeyPartitioner
) -> DataFrame:
    entry_counts = _count_by_keys(
        sources.receivables, "n_entries", "receipt_no", dealer=dealer
    )
    receipt_customers = dealer.join(payers, entry_counts, "receipt_no", "left").select(
        "receipt_no", "customer", (col("n") * coalesce("n_entries", lit(1))).alias("n")
    )
    key_path = ("invoice_no", "receipt_no", "customer")
    invoice_receipts = _count_by_keys(
        filter_invoiced_applications(sources), "n", *key_path[:2], dealer=dealer
    )
    invoice_receipts, receipt_customers = compact_all(
        invoice_receipts, receipt_customers
    )
    customer_counts = count_reachable(
        invoice_receipts, receipt_customers.dropna(), key_path, dealer=dealer
    )
    return customer_counts.join(
        _count_joined_rows(invoice_receipts, receipt_customers, *key_path[:2], dealer),
        "invoice_no",
    )


def _count_reference_customers(
    sources: Sources, payers: DataFrame, dealer: KeyPartitioner
) -> DataFrame:
    invoice_counts = _count_by_keys(
        filter_invoiced_applications(sources), "n_invoices", "receipt_no", dealer=dealer
    )
    credit_counts = _count_by_keys(
        get_credit_lines_with_blanks(sources.ledger), "n", "payment_ref", dealer=dealer
    )
    receivables = sources.receivables.dropna(subset="entry_id")
    ref_entries, entry_receipts, receipt_customers = compact_all(
        dealer.join(sources.ledger, credit_counts, "payment_ref")
        .groupBy("payment_ref", "entry_id")
        .agg(F.sum("n").alias("n")),
        _count_by_keys(receivables, "n", "entry_id", "receipt_no", dealer=dealer),
        dealer.join(payers, invoice_counts, "receipt_no").select(
            "receipt_no", "customer", (col("n") * col("n_invoices")).alias("n")
        ),
    )
    key_path = ("payment_ref", "entry_id", "receipt_no", "customer")
    customer_counts = count_reachable_two_hop(
        ref_entries, entry_receipts, receipt_customers.dropna(), key_path, dealer
    )
    entry_counts = _count_joined_rows(
        entry_receipts, receipt_customers, "entry_id", "receipt_no", dealer
    )
    return customer_counts.join(
        _count_joined_rows(ref_entries, entry_counts, *key_path[:2], dealer),
        "payment_ref",
    )


def conflicting_keys(sources: Sources) -> DataFrame:
    """Find keys with conflicting values in a column where the report shows only the first value.

    `n_rows` counts the key's rows in the export, the matched receipts or the traced detail.
    """
    dealer = build_link_partitioner(sources)
    invoices = filter_invoiced_applications(sources)
    payers = _count_by_keys(
        sources.receipts, "n", "receipt_no", "customer", dealer=dealer
    )
    count_fns = _count_invoice_customers, _count_reference_customers
    by_invoice, by_reference = run_concurrently(
        payers.sparkSession,
        [partial(count_fn, sources, payers, dealer) for count_fn in count_fns],
    )
    counts_by_kind = {
        "receipt_payment": _count_values_per_key(
            sources.receipts, "receipt_no", "payment", dealer
        ),
        "receipt_customer": _count_values_per_key(
            sources.receipts, "receipt_no", "customer", dealer
        ),
        "invoice_date": _count_values_per_key(
            invoices, "invoice_no", "invoiced_at", dealer
        ),
        "invoice_customer": by_invoice,
        "reference_customer": by_reference,
    }
    return union_all(
        counts.toDF("key_value", "n_values", "n_rows").select(
            lit(kind).alias("kind"), "*"
        )
        for kind, counts in counts_by_kind.items()
    ).where(col("n_values") > 1)


def receipt_number_gaps(sources: Sources) -> DataFrame:
    """Find gaps in the printed receipt series and count missing numbers other exports reference."""
    number = col("number")
    is_listed = col("listed")
    occurrences = union_all(
        getattr(sources, source)
        .where(col("receipt_no").rlike(RECEIPT_NUMBER_PATTERN))
        .select(col("receipt_no").cast("bigint"), lit(source == "receipts"))
        .toDF("number", "listed")
        for source in RECEIPT_SOURCES
    )
    distinct_numbers = materialize(
        occurrences.groupBy(number).agg(bool_or(is_listed).alias("listed"))
    )
    gap_start = col("last_listed") + 1
    gap_end = F.max(when(is_listed, number)) - 1
    return (
        with_running_aggregates(
            distinct_numbers,
            [],
            [number],
            earlier_max={"last_listed": when(is_listed, number)},
        )
        .where(~is_listed | (number > gap_start))
        .groupBy("last_listed")
        .agg(
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (gap_end - gap_start + 1).alias("n_missing"),
            count_if(~is_listed).alias("n_cited"),
        )
        .where(col("n_missing") > 0)
        .drop("last_listed")
    )


def find_name_variants(receipts: DataFrame) -> DataFrame:
    """Map each spelling of a customer name to its canonical (most frequent) spelling.

    Names with no letters or digits are never grouped with other names.
    """
    customer = col("customer")
    key = col("name_key")
    name_counts = _count_by_keys(
        receipts.where(customer.isNotNull()), "n_rows", "customer"
    )
    name_counts = materialize(name_counts.withColumn("name_key", name_key(customer)))
    name_counts = name_counts.withColumn(
        "alone", when(key == "", customer).otherwise("")
    )
    canonical_names = name_counts.groupBy("name_key", "alone").agg(
        min_by(customer, struct(-col("n_rows"), customer)).alias("canonical_name"),
        count("*").alias("n_spellings"),
    )
    return join_summary(name_counts, canonical_names, ["name_key", "alone"]).select(
        customer, key, "canonical_name", "n_rows", "n_spellings"
    )


def find_heavy_hitters(sources: Sources, min_share: float = 0.002) -> DataFrame:
    """Find values that account for at least `min_share` of a monitored key's rows, in one pass.

    Only frequent-items sketches are shuffled, never the keys. The estimation error is below a
    fifth of `min_share`, so there are no false negatives and no results below half the threshold.
    """
    max_items_tracked = lit(math.ceil(20 / min_share))

    def build_sketches(source: str, columns: tuple[str, ...]) -> DataFrame:
        column_sketches = [
            struct(
                lit(f"{source}.{column}").alias("key_name"),
                call_function(
                    "approx_top_k_accumulate", col(column), max_items_tracked
                ).alias("sketch"),
                count(column).alias("n_total"),
            )
            for column in columns
        ]
        return group_by_task_bucket(getattr(sources, source)).agg(
            inline(array(*column_sketches))
        )

    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / min_share))
    )
    return (
        union_all(
            build_sketches(source, columns)
            for source, columns in MONITORED_KEYS.items()
        )
        .groupBy("key_name")
        .agg(top_k.alias("most"), F.sum("n_total").alias("n_total"))
        .select("key_name", inline("most").alias("key_value", "est_rows"), "n_total")
        .where(col("key_value").isNotNull())
        .where(col("est_rows") >= 0.75 * min_share * col("n_total"))
    )
