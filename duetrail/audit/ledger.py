"""Ledger-only audits: running totals, reversals, instrument replacements and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    struct,
    when,
    zeroifnull,
)

from duetrail.functions.money import MONEY_TYPE, TOTAL_TYPE, total_or_zero
from duetrail.functions.times import elapsed_days
from duetrail.operators.graph import resolve_chains
from duetrail.operators.joins import join_summary, semi_join, union_all
from duetrail.operators.running import match_events_lifo, with_running_aggregates
from duetrail.sources.storage import materialize

LINE_COLUMNS = ("src_row", "account_name", "payment_ref", "paid_at", "credit")


def compute_running_credit(ledger: DataFrame) -> DataFrame:
    """Compute running credit totals per account and per reference, ordering undated lines last."""
    order_by = [col("paid_at").isNull(), "paid_at", "src_row"]
    credit = coalesce("credit", lit(0).cast(MONEY_TYPE))
    lines = ledger.select(*LINE_COLUMNS)
    lines = with_running_aggregates(
        lines, ["account_name"], order_by, sums={"by_account": credit}
    )
    lines = with_running_aggregates(
        lines, ["payment_ref"], order_by, sums={"by_reference": credit}, basis=ledger
    )
    by_reference = when(col("payment_ref").isNotNull(), col("by_reference"))
    return lines.select(
        *LINE_COLUMNS,
        col("by_account").cast(TOTAL_TYPE).alias("account_running"),
        by_reference.cast(TOTAL_TYPE).alias("reference_running"),
    )


def match_reversals(ledger: DataFrame) -> DataFrame:
    """Match each reversal to the credit it cancels, if any.

    Matching is LIFO: a reversal cancels the latest earlier line with the same reference and the
    opposite amount that no other reversal has cancelled.
    """
    output_columns = ["src_row", "payment_ref", "paid_at", "credit"]
    is_reversal = col("credit") < 0
    match_keys = ["payment_ref", "amount"]
    is_matchable = col("payment_ref").isNotNull() & col("paid_at").isNotNull()
    matchable = ledger.where(is_matchable & (col("credit") != 0))
    matchable = matchable.select(*output_columns, F.abs("credit").alias("amount"))
    candidates = materialize(
        semi_join(matchable, matchable.where(is_reversal), match_keys)
    )
    paired = match_events_lifo(
        candidates,
        match_keys,
        ["paid_at", "src_row"],
        ~is_reversal,
        struct("src_row", "paid_at"),
    ).select(
        *output_columns,
        col("partner.src_row").alias("cancelled_row"),
        elapsed_days(col("partner.paid_at"), col("paid_at")).alias("days_to_reverse"),
    )
    return union_all(
        [paired, ledger.where(is_reversal & ~is_matchable).select(*output_columns)]
    )


def _build_replacement_edges(ledger: DataFrame) -> DataFrame:
    """Build (node, next) edges from each bounced reference to its replacement.

    The replacement is the last intake (a line with zero or null credit) of a different reference
    in the entries where the bounce occurred. Within an entry, that is either the last intake or,
    if that one has the bounced reference, the last intake of any other reference. Keeping these
    two candidates per entry avoids joining every pair of its lines.
    """
    lines = ledger.where(col("entry_id").isNotNull() & col("payment_ref").isNotNull())
    bounces = lines.where(col("credit") < 0).withColumnRenamed("payment_ref", "node")
    intakes = semi_join(
        lines.where(zeroifnull("credit") == 0), bounces, ["entry_id"]
    ).select("entry_id", struct("src_row", "payment_ref").alias("intake"))
    last_intakes = intakes.groupBy("entry_id").agg(F.max("intake").alias("last"))
    other_intake = when(
        col("intake.payment_ref") != col("last.payment_ref"), col("intake")
    )
    candidates = (
        join_summary(intakes, last_intakes, ["entry_id"])
        .groupBy("entry_id")
        .agg(F.max("last").alias("last"), F.max(other_intake).alias("last_other"))
    )
    replacement = when(col("last.payment_ref") != col("node"), col("last"))
    return (
        join_summary(bounces, candidates, ["entry_id"])
        .groupBy("node")
        .agg(
            F.max(replacement.otherwise(col("last_other")))["payment_ref"].alias("next")
        )
        .where(col("next").isNotNull())
    )


def resolve_replacement_chains(ledger: DataFrame) -> DataFrame:
    """Resolve each bounced instrument to its final replacement, flagging cycles as `looped`."""
    chains = resolve_chains(_build_replacement_edges(ledger))
    credit_totals = ledger.groupBy(col("payment_ref").alias("last")).agg(
        total_or_zero(F.sum("credit")).alias("final_credit")
    )
    return join_summary(chains, credit_totals, ["last"], "left").select(
        col("node").alias("payment_ref"),
        col("next").alias("next_ref"),
        col("last").alias("final_ref"),
        "n_steps",
        "final_credit",
        col("last").isNull().alias("looped"),
    )


def sample_monetary_units(ledger: DataFrame, n_points: int = 200) -> DataFrame:
    """Draw a deterministic sample of credits with probability proportional to amount.

    Positive credits are accumulated in source order and the total is divided into `n_points` equal
    intervals. A line gets one hit for each interval midpoint within its cumulative range.
    """
    credit = col("credit")
    lines = ledger.where(credit > 0).select(*LINE_COLUMNS)
    cumulative = with_running_aggregates(
        lines, [], ["src_row"], sums={"end": credit}, totals={"whole": credit}
    )

    def count_points_up_to(amount: Column) -> Column:
        return call_function(
            "div", 2 * n_points * amount + col("whole"), 2 * col("whole")
        )

    n_hits = count_points_up_to(col("end")) - count_points_up_to(col("end") - credit)
    hit_counts = cumulative.select(*LINE_COLUMNS, n_hits.cast("int").alias("n_hits"))
    return hit_counts.where(col("n_hits") > 0)
