"""Match uncredited receipts to groups of unclaimed credits that sum to their payment.

With thousands of credits, an unconstrained subset-sum search would find false positives for almost
any amount. Candidates are therefore limited to groups that exist in the ledger: all credits first
recorded in one journal entry (an intake), or the instalments of one instrument. Groups are matched
whole, including reversals, so a bounced cheque nets to zero.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    lit,
    struct,
    when,
)

from duetrail.audit.credits import find_unclaimed_credits
from duetrail.audit.receipts import find_uncredited_receipts
from duetrail.functions.money import MONEY_TYPE
from duetrail.operators.joins import join_summary, semi_join, union_all
from duetrail.operators.running import match_events_lifo
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import materialize, materialize_all

_RECEIPT_COLUMNS = ("receipt_no", "customer", "payment")


def _get_open_receipts(sources: Sources) -> DataFrame:
    export_dates = sources.receipts.groupBy("receipt_no").agg(
        F.min("exported_on").alias("dated")
    )
    return find_uncredited_receipts(sources).join(export_dates, "receipt_no")


def _build_group_id(kind: str, key: Column) -> Column:
    return concat(lit(f"{kind} "), key.cast("string"))


def _get_open_credits(sources: Sources) -> DataFrame:
    """Return unclaimed credits with their intake date and `intake` and `instrument` group IDs."""
    first_line = F.min(struct("paid_at", "src_row", "entry_id")).alias("intake")
    dated_lines = sources.ledger.where(col("paid_at").isNotNull())
    intakes = dated_lines.groupBy("payment_ref").agg(first_line)
    lines = join_summary(
        find_unclaimed_credits(sources), intakes, ["payment_ref"], "left"
    )
    entry_id = when(col("intake").isNull(), col("entry_id")).otherwise(
        col("intake.entry_id")
    )
    instrument_id = coalesce(
        _build_group_id("instrument", col("payment_ref")),
        _build_group_id("line", col("src_row")),
    )
    return lines.select(
        col("src_row").alias("ledger_row"),
        "payment_ref",
        "paid_at",
        "credit",
        coalesce("intake.paid_at", "paid_at").cast("date").alias("dated"),
        coalesce(_build_group_id("entry", entry_id), instrument_id).alias("intake"),
        instrument_id.alias("instrument"),
    )


def _aggregate_credit_groups(credits: DataFrame, group_column: str) -> DataFrame:
    groups = credits.groupBy(col(group_column).alias("group_id")).agg(
        F.sum("credit").try_cast(MONEY_TYPE).alias("payment"),
        count("*").alias("n_credits"),
        F.min("dated").alias("dated"),
    )
    return groups.where(col("payment") > 0)


def _match_by_entry(
    receipts: DataFrame, groups: DataFrame, receivables: DataFrame
) -> DataFrame:
    """Match receipts to groups recorded in their own journal entry, which is typical of cash."""
    receipt_entries = join_summary(
        receivables.select("receipt_no", "entry_id"), receipts, ["receipt_no"]
    )
    candidates = receipt_entries.groupBy(
        _build_group_id("entry", col("entry_id")).alias("group_id"), "payment"
    ).agg(F.min(struct("receipt_no", "customer")).alias("receipt"))
    return (
        candidates.join(groups, ["group_id", "payment"])
        .groupBy("receipt.receipt_no", "receipt.customer", "payment")
        .agg(F.min(struct("group_id", "n_credits")).alias("partner"))
    )


def _match_by_date(
    receipts: DataFrame, groups: DataFrame, max_delay: int | None
) -> DataFrame:
    """Match each receipt, in export order, to the latest unmatched prior group of equal amount."""
    events = materialize(union_all([receipts, groups.where(col("dated").isNotNull())]))
    # Groups sort before receipts with the same date because their receipt number is null.
    paired = match_events_lifo(
        events,
        ["payment"],
        ["dated", "receipt_no", "group_id"],
        opens=col("group_id").isNotNull(),
        payload=struct("group_id", "n_credits", "dated"),
    )
    delay = datediff("dated", "partner.dated")
    return paired.where(delay.isNotNull() if max_delay is None else delay <= max_delay)


def match_split_payments(sources: Sources, max_delay: int | None = None) -> DataFrame:
    """Match uncredited receipts to credit groups, returning one row per matched credit.

    Each credit is used at most once, and a receipt's credits sum exactly to its payment.
    `basis` records the matching rule. Rules run from strongest to weakest: `own_entry`, a group in
    the receipt's own journal entry; `same_intake`, all credits first recorded in another entry;
    `same_instrument`, a single instrument or cash line. If `max_delay` is set, the last two only
    match groups whose intake is at most that many days before the receipt's export.
    """
    receipts, credits = materialize_all(
        _get_open_receipts(sources), _get_open_credits(sources)
    )
    date_matcher = partial(_match_by_date, max_delay=max_delay)
    passes = (
        (
            "own_entry",
            "intake",
            partial(_match_by_entry, receivables=sources.receivables),
        ),
        ("same_intake", "intake", date_matcher),
        ("same_instrument", "instrument", date_matcher),
    )
    matches = []
    for basis, group_column, matcher in passes:
        groups = semi_join(
            _aggregate_credit_groups(credits, group_column), receipts, ["payment"]
        )
        pairs = matcher(receipts, groups).select(
            *_RECEIPT_COLUMNS,
            col("partner.group_id").alias(group_column),
            "partner.n_credits",
        )
        matched = materialize(
            join_summary(credits, pairs, [group_column]).select(
                *_RECEIPT_COLUMNS,
                "ledger_row",
                "payment_ref",
                "paid_at",
                "credit",
                "n_credits",
            )
        )
        matches.append(matched.withColumn("basis", lit(basis)))
        receipts = receipts.join(
            matched.select("receipt_no").distinct(), "receipt_no", "left_anti"
        )
        credits = credits.join(matched, "ledger_row", "left_anti")
    return union_all(matches)
