"""Aggregate the report detail without materializing its rows.

The detail is a product: receipts x entries x applications x reference lines x credits. A sum over
a product is a product of sums, so credits are pre-aggregated by reference, then by entry, then by
receipt, and only then joined to the invoices. Every join has one side already aggregated by its
join key and grain, so a row has at most one match per grain value, and `pooling` avoids even that
fan-out for hot references. If a key is not skewed, a single shuffle serves both the aggregation by
that key and the downstream joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from duetrail.functions.money import amount_days
from duetrail.functions.ranked import build_ranked_struct
from duetrail.operators.dealing import (
    KeyPartitioner,
    needs_more_partitions,
    estimate_partition_count,
    scale_partitions_for,
    find_skewed_keys,
)
from duetrail.operators.joins import find_frequent_keys, is_broadcastable, union_all
from duetrail.plans.linking import (
    PersistFn,
    filter_credit_lines,
    filter_invoiced_applications,
    unshared,
)
from duetrail.plans.pooling import (
    ADDITIVE_COLUMNS,
    GRAINS,
    PooledSums,
    additive_aggs,
    to_credit_terms,
    pool_busy_keys,
    with_amount_days,
)
from duetrail.session import run_concurrently, get_task_count
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import compact

# References with more lines and credits than this are hot keys and are joined separately.
HOT_REFERENCE_ROWS = 10_000

# An entry that is null or absent from the ledger counts as one link without a reference.
_UNREFERENCED_LINK_DEFAULTS = {"is_traced": False, "n_rows": 1}
_LINK_KEYS = {"payment_ref", "entry_id", "receipt_no", "invoice_no"}


def _scale_additive_columns(df: DataFrame, multiplier_col: str) -> DataFrame:
    return df.withColumns(
        {name: col(name) * col(multiplier_col) for name in ADDITIVE_COLUMNS}
    )


def select_entry_lines(ledger: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the `ledger` lines that belong to an entry, with their account and reference."""
    lines = ledger.where(col("entry_id").isNotNull()).withColumnRenamed(
        "src_row", "line_row"
    )
    return lines.select(*scope, "entry_id", "account_name", "payment_ref", "line_row")


def aggregate_receipts(sources: Sources, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, payment sum and first values per receipt number and `group_cols`."""
    return sources.receipts.groupBy(sources.key("receipt_no", *group_cols)).agg(
        count("*").alias("n_copies"),
        F.sum("payment").alias("payment_sum"),
        F.min("src_row").alias("receipt_row"),
        F.min(build_ranked_struct("customer", "src_row")).alias("first_customer"),
        F.min(build_ranked_struct("payment", "src_row")).alias("first_payment"),
    )


def _find_skewed_link_keys(lines: DataFrame, sources: Sources) -> set[str]:
    """Return the join keys that are skewed on either side of their join."""
    invoices = filter_invoiced_applications(sources)
    details = sources.receipt_details
    tables_by_key = {
        "payment_ref": [lines if sources.ledger is None else sources.ledger],
        "entry_id": [lines, sources.receivables.dropna(subset="entry_id")],
        "receipt_no": [sources.receipts, sources.receivables, invoices],
        "invoice_no": [
            invoices,
            *([] if details is None else [_filter_invoiced_payments(details)]),
        ],
    }
    return find_skewed_keys(tables_by_key, sources.scope)


def _filter_invoiced_payments(details: DataFrame) -> DataFrame:
    return details.dropna(subset=["invoice_no", "payment"])


def build_link_partitioner(
    sources: Sources, lines: DataFrame | None = None
) -> KeyPartitioner:
    """Build a partitioner for the sources' join keys, sampling those keys to detect skew.

    `lines` are the ledger lines to be grouped by entry, by default all lines with an entry id.
    """
    lines = (
        select_entry_lines(sources.ledger, sources.scope) if lines is None else lines
    )
    tables = {"ledger": lines, **sources.tables()}.values()
    return KeyPartitioner(
        estimate_partition_count(*tables),
        _LINK_KEYS - _find_skewed_link_keys(lines, sources),
        sources.scope,
    )


def _join_reference_sums(
    lines: DataFrame,
    terms: DataFrame,
    key: Sequence[str],
    sources: Sources,
    dealer: KeyPartitioner,
    how: str,
) -> PooledSums:
    """Aggregate `terms` by `key` and join the sums to ledger `lines` on payment reference.

    Hot references are joined separately so that their skew does not slow down the rest. Their few
    sums are broadcast, because a shuffle would send all lines of one reference to a single task.
    """

    def join_partitioned(
        lines: DataFrame, terms: DataFrame, dealer: KeyPartitioner
    ) -> PooledSums:
        sums, pooled_terms = pool_busy_keys(
            terms, key, partial(dealer.deal, key="payment_ref")
        )
        return PooledSums(dealer.join(lines, sums, "payment_ref", how), pooled_terms)

    def join_broadcast_if_small(lines: DataFrame, terms: DataFrame) -> PooledSums:
        sums, pooled_terms = pool_busy_keys(terms.dropna(subset="payment_ref"), key)
        if is_broadcastable(sums):
            return PooledSums(lines.join(broadcast(sums), join_key, how), pooled_terms)
        return PooledSums(dealer.join(lines, sums, "payment_ref", how), pooled_terms)

    join_key = sources.key("payment_ref")
    # Null references would also shuffle to a single task, so count them as one reference.
    all_refs = union_all([lines.select(join_key), terms.select(join_key)]).fillna(
        {"payment_ref": ""}
    )
    # A reference smaller than one session task's share of rows can still outweigh many partitions.
    is_balanced = "payment_ref" in dealer.even and dealer.n_parts <= get_task_count(
        lines.sparkSession
    )
    hot_refs = (
        None
        if is_balanced
        else find_frequent_keys(all_refs, join_key, HOT_REFERENCE_ROWS)
    )
    if hot_refs is None:
        return join_partitioned(lines, terms, dealer)

    def split_by_skew(df: DataFrame) -> list[DataFrame]:
        flagged = df.join(hot_refs, join_key, "left")
        is_regular = isnull("_rows") & isnotnull("payment_ref")
        return [
            flagged.where(condition).drop("_rows")
            for condition in (is_regular, ~is_regular)
        ]

    (regular_lines, skewed_lines), (regular_terms, skewed_terms) = split_by_skew(
        lines
    ), split_by_skew(terms)
    entries = dealer.group(
        sources.receivables.dropna(subset="entry_id"), "entry_id"
    ).count()
    receivable_lines = dealer.join(regular_lines, entries, "entry_id", "left_semi")
    join_tasks = [
        partial(
            join_partitioned,
            receivable_lines,
            regular_terms,
            dealer._replace(even={"payment_ref"}),
        ),
        partial(join_broadcast_if_small, skewed_lines, skewed_terms),
    ]
    regular, skewed = run_concurrently(lines.sparkSession, join_tasks)
    return PooledSums(
        union_all([regular.sums, skewed.sums]), [*regular.held, *skewed.held]
    )


def _roll_up_lines_to_invoices(
    lines: DataFrame,
    sources: Sources,
    group_cols: Sequence[str],
    dealer: KeyPartitioner,
) -> DataFrame:
    """Aggregate the sums on ledger `lines` by entry and by receipt, then join to the invoices.

    If `group_cols` includes `is_traced`, links with no reference are kept and counted in `n_rows`.
    """
    how, defaults = (
        ("left", _UNREFERENCED_LINK_DEFAULTS)
        if "is_traced" in group_cols
        else ("inner", {})
    )
    line_cols = [name for name in group_cols if name != "customer"]
    has_rows = col("n_rows") > 0
    by_entry = dealer.group(lines, "entry_id", *line_cols).agg(
        *additive_aggs(),
        F.min(when(has_rows, struct("line_row", "payment_ref"))).alias("line"),
    )
    entries = sources.receivables.select(
        sources.key("receipt_no", "entry_id", "src_row")
    )
    link = struct("src_row", "line.line_row", "entry_id", "line.payment_ref")
    entry_sums = dealer.join(
        entries.dropna(subset="entry_id"), by_entry, "entry_id", how
    )
    if defaults:
        entry_sums = union_all([entry_sums, entries.where(isnull("entry_id"))]).fillna(
            defaults
        )
    by_receipt = dealer.group(entry_sums, "receipt_no", *line_cols).agg(
        *additive_aggs(),
        F.min(when(has_rows & isnotnull("entry_id"), link)).alias("link"),
    )
    partitioned_sources = replace(
        sources, receipts=dealer.deal(sources.receipts, "receipt_no")
    )
    receipts = aggregate_receipts(
        partitioned_sources, [name for name in group_cols if name not in line_cols]
    )
    # Both sides are aggregated by receipt, so this join needs no skew handling.
    receipt_sums = (
        receipts.join(by_receipt, sources.key("receipt_no"), how)
        .fillna(defaults)
        .where(has_rows)
    )
    receipt_sums = receipt_sums.withColumns(
        {
            "payment_sum": col("payment_sum") * col("n_rows"),
            "first_link": struct(
                "receipt_row", "link.*", "receipt_no", "first_payment.payment"
            ),
        }
    )
    receipt_sums = _scale_additive_columns(receipt_sums, "n_copies")
    return dealer.join(
        filter_invoiced_applications(sources), receipt_sums, "receipt_no"
    )


def propagate_to_invoices(
    lines: DataFrame,
    terms: DataFrame,
    sources: Sources,
    group_cols: Sequence[str],
    blanks: bool = False,
) -> PooledSums:
    """Sum credit `terms` by reference and roll them up through ledger `lines` to the invoices.

    If `blanks` is set, a line whose reference has no terms counts as one row with null amounts.
    """
    key = sources.key("payment_ref")
    lines = lines.where(col("payment_ref").isNotNull())
    dealer = build_link_partitioner(sources, lines)
    line_sums, pooled_terms = _join_reference_sums(
        lines, terms, key, sources, dealer, "left" if blanks else "inner"
    )
    line_sums = line_sums.fillna({"n_rows": 1}).where(col("n_rows") > 0)
    partials = _roll_up_lines_to_invoices(
        line_sums, sources, [*group_cols, "pool"], dealer
    )
    if "paid_time" in group_cols:
        period_cols = [
            name for name in group_cols if name in GRAINS and name != "paid_time"
        ]
        partials = dealer.deal(
            with_amount_days(partials, pooled_terms, sources.key(*period_cols)),
            "invoice_no",
        )
    return PooledSums(partials, pooled_terms)


def _aggregate_traced_credits(
    sources: Sources, credit_lines: DataFrame, group_cols: Sequence[str], blanks: bool
) -> PooledSums:
    grain = [name for name in group_cols if name in GRAINS]
    terms = to_credit_terms(credit_lines, sources.key("payment_ref"), grain)
    terms = terms.withColumn("n_rows", (col("credit") != 0).cast("int"))
    lines = select_entry_lines(sources.ledger, sources.scope)
    return propagate_to_invoices(lines, terms, sources, group_cols, blanks)


def compute_pooled_totals(
    sources: Sources, group_cols: Sequence[str], credit_lines: DataFrame | None = None
) -> PooledSums:
    """Return the pre-aggregated traced detail, for callers that need `paid_at` or `paid_on`.

    Each row represents `n_rows` detail rows with the same `invoice_no`, `invoiced_at` and
    `group_cols`, which may include `customer`, `account_name` and any of `GRAINS`. A row with a
    non-null `pool` has no payment time: it represents all the terms in that pool, `n_sums` times.
    `credit_lines` are the ledger lines to trace, by default all credits and reversals.
    """
    credit_lines = (
        filter_credit_lines(sources.ledger) if credit_lines is None else credit_lines
    )
    return _aggregate_traced_credits(sources, credit_lines, group_cols, blanks=False)


def compute_traced_totals(
    sources: Sources, group_cols: Sequence[str], credit_lines: DataFrame | None = None
) -> DataFrame:
    """Return `compute_pooled_totals` by month or quarter, with summed `credit` and `reversed`.

    If `group_cols` includes `paid_time`, the output has the summed `amount_days` in its place.
    """
    partials = compute_pooled_totals(sources, group_cols, credit_lines).sums
    group_key = sources.key(
        "invoice_no",
        "invoiced_at",
        *(name for name in group_cols if name != "paid_time"),
    )
    sum_cols = ["n_rows", "credit", "reversed"]
    if "paid_time" not in group_cols:
        return partials.select(*group_key, *sum_cols)
    return partials.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in [*sum_cols, "amount_days"])
    )


def compute_traced_partials(
    sources: Sources, blanks: bool, grain: Sequence[str] = ("paid_time",)
) -> DataFrame:
    """Compute the traced detail's partial sums and candidate first values, to group by invoice.

    If `blanks` is set, a reference with only null credits counts as one row with null amounts.
    """
    credit = col("credit")
    credit_lines = sources.ledger.where(credit.isNotNull() if blanks else credit != 0)
    return _aggregate_traced_credits(sources, credit_lines, grain, blanks).sums


def _combine_traced_and_recovered(
    sources: Sources, dealer: KeyPartitioner, persist: PersistFn
) -> DataFrame:
    lines = select_entry_lines(sources.ledger, sources.scope)
    is_traced = col("is_traced")
    # Size for twice the input: each task sorts its partials for the details join and again to sum.
    invoice_partitioner = dealer._replace(
        n_parts=estimate_partition_count(*[*sources.tables().values()] * 2)
    )

    def build_terms(df: DataFrame, key: Sequence[str], is_traced: bool) -> DataFrame:
        return to_credit_terms(
            df.withColumn("is_traced", lit(is_traced)), key, ["paid_time"]
        )

    payments = _filter_invoiced_payments(sources.receipt_details)
    payments = payments.withColumns(
        {"credit": col("payment"), "paid_at": col("value_date")}
    )
    invoice_key, reference_key = (
        sources.key("is_traced", key) for key in ("invoice_no", "payment_ref")
    )
    partition_by_invoice = partial(invoice_partitioner.deal, key="invoice_no")
    traced_terms = build_terms(filter_credit_lines(sources.ledger), reference_key, True)
    sampling_tasks = [
        partial(
            pool_busy_keys,
            build_terms(payments, invoice_key, False),
            invoice_key,
            partition_by_invoice,
        ),
        partial(
            _join_reference_sums,
            lines,
            traced_terms,
            reference_key,
            sources,
            dealer,
            "left",
        ),
    ]
    pooled_details, pooled_credits = run_concurrently(
        lines.sparkSession, sampling_tasks
    )

    line_sums = pooled_credits.sums.withColumn(
        "is_traced", col("payment_ref").isNotNull()
    )
    line_sums = line_sums.withColumn(
        "n_rows", when(is_traced, zeroifnull("n_rows")).otherwise(1)
    )
    invoice_links = _roll_up_lines_to_invoices(
        line_sums, sources, ["is_traced", "paid_time", "pool"], dealer
    )

    value_cols = [*ADDITIVE_COLUMNS, "paid_time", "pool"]
    # Pooling leaves only a few detail sums per invoice, so the collected lists stay small.
    details_by_invoice = invoice_partitioner.group(
        pooled_details.sums, "invoice_no"
    ).agg(collect_list(struct(value_cols)).alias("details"))
    padded_details = when(~is_traced, concat("details", array(lit(None))))
    joined = invoice_partitioner.join(
        invoice_links, details_by_invoice, "invoice_no", "left"
    )
    joined = joined.withColumn("details", explode_outer(padded_details)).withColumns(
        {
            "times": when(is_traced, 1).otherwise(col("n_rows")),
            "n_links": when(~is_traced & isnull("details"), col("n_rows")),
            **{
                c: when(is_traced, col(c)).otherwise(col("details")[c])
                for c in value_cols
            },
        }
    )
    partials = _scale_additive_columns(
        joined.where(coalesce("n_rows", "n_links").isNotNull()), "times"
    )
    key_cols = sources.key(
        "invoice_no", "invoiced_at", "is_traced", "paid_time", "pool"
    )
    sum_cols = ["n_links", *(name for name in ADDITIVE_COLUMNS if name != "reversed")]
    partials = partials.select(*key_cols, *sum_cols, "first_link", "first_customer")
    pooled_terms = [*pooled_credits.held, *pooled_details.held]
    pool_key = sources.key("is_traced")
    return with_amount_days(
        partials,
        pooled_terms,
        pool_key,
        lambda shuffled: partition_by_invoice(persist(shuffled)),
    )


def compute_all_partials(
    sources: Sources, aggregate_fn: PersistFn = unshared
) -> DataFrame:
    """Compute partial sums and first values of traced and recovered credits in one pass.

    Recovered partials (`is_traced` is false) pair each of an invoice's links with each of its
    detail rows once. Additional rows with null sums count those links in `n_links`. `aggregate_fn`
    is applied here so that its aggregation by invoice also uses the scaled partition count.

    A shuffle on a skewed key reads its partition count from the session at execution time. Large
    inputs that need such a shuffle are therefore computed eagerly and materialized.
    """
    tables = sources.tables().values()
    persist = compact if needs_more_partitions(*tables) else unshared
    with scale_partitions_for(*tables):
        dealer = build_link_partitioner(sources)
        aggregated = aggregate_fn(
            _combine_traced_and_recovered(sources, dealer, persist)
        )
        # Hot references are joined separately, so skew in payment_ref needs no such shuffle.
        return (
            aggregated
            if _LINK_KEYS <= {*dealer.even, "payment_ref"}
            else persist(aggregated)
        )


def compute_partials_from_detail(detail: DataFrame, sources: Sources) -> DataFrame:
    """Compute partials like `compute_all_partials` from an existing detail, duplicates included.

    Intended for jobs that materialize the detail anyway. `detail` must have the rank columns from
    `linking.with_source_ranks`. All rows of a receipt number have the same links, so the rows of
    any one invoice determine the receipt's first values.
    """
    credit = col("credit")
    link = struct("entry_row", "line_row", "entry_id", "payment_ref")
    is_traced = isnotnull("payment_ref").alias("is_traced")
    partials = detail.groupBy(*sources.key("invoice_no", "receipt_no"), is_traced).agg(
        count("*").alias("n_rows"),
        F.sum(credit).alias("credit"),
        F.sum(when(credit < 0, credit)).alias("reversed"),
        F.sum(amount_days(col("days_to_collect"), credit)).alias("amount_days"),
        F.sum("payment").alias("payment_sum"),
        F.min("invoiced_at").alias("invoiced_at"),
        F.min("receipt_row").alias("receipt_row"),
        F.min(build_ranked_struct("customer", "receipt_row")).alias("first_customer"),
        F.min(build_ranked_struct("payment", "receipt_row")).alias("first_payment"),
        F.min(when(isnotnull("entry_id"), link)).alias("link"),
    )
    first_link = struct("receipt_row", "link.*", "receipt_no", "first_payment.payment")
    return partials.withColumn("first_link", first_link)


def compute_recovery_factors(sources: Sources) -> DataFrame:
    """Return each invoice that needs recovery, with `n_links` counting its unreferenced links.

    `n_payments` and `details_total` are the count and sum of its receipt detail amounts, and
    `n_blanks` counts detail rows with a null amount. All three are null if it has no details.
    """
    key = sources.key("invoice_no")
    ledger = sources.ledger.withColumns(
        {"line_row": col("src_row"), "is_traced": col("payment_ref").isNotNull()}
    )
    line_key = sources.key("entry_id", "payment_ref", "line_row", "is_traced")
    lines = to_credit_terms(ledger, line_key, [])
    links = _roll_up_lines_to_invoices(
        lines, sources, ["is_traced"], build_link_partitioner(sources, lines)
    )
    links = links.where(~col("is_traced"))
    detail_stats = sources.receipt_details.groupBy(key).agg(
        count("payment").alias("n_payments"),
        count_if(col("payment").isNull()).alias("n_blanks"),
        F.sum("payment").alias("details_total"),
    )
    return (
        links.groupBy(key)
        .agg(F.sum("n_rows").alias("n_links"))
        .join(detail_stats, key, "left")
    )
