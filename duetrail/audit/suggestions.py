"""Suggest repairs for receipts with broken links, for a bookkeeper to review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, make_dt_interval, struct

from duetrail.audit.credits import find_unclaimed_credits
from duetrail.audit.receipts import find_uncredited_receipts
from duetrail.functions.keys import extract_last_digits, strip_leading_zeros
from duetrail.operators.joins import anti_join, join_summary, union_all
from duetrail.operators.running import with_running_aggregates
from duetrail.plans.preparation import derive_keys
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import materialize

# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_WINDOW_OPENS, _CREDIT, _WINDOW_CLOSES = range(3)


def suggest_amount_matches(sources: Sources, window_days: int = 180) -> DataFrame:
    """Suggest the earliest unclaimed credit of the same amount for each uncredited receipt.

    Candidates fall within `window_days` after the receipt's latest invoice date and are counted in
    `n_candidates`. Credits are numbered in time order per amount, and each receipt looks up the
    running count at its window bounds. A frequent amount therefore costs a sort rather than a
    cross join of its receipts and credits.
    """
    latest_invoice_date = F.max("invoiced_at").alias("invoiced_at")
    invoice_dates = sources.applications.groupBy("receipt_no").agg(latest_invoice_date)
    receipts = find_uncredited_receipts(sources).join(
        invoice_dates.dropna(), "receipt_no"
    )
    window_start = col("invoiced_at")
    window_end = window_start + make_dt_interval(lit(window_days))
    window_bounds = array(
        struct(window_start.alias("at"), lit(_WINDOW_OPENS).alias("event")),
        struct(window_end.alias("at"), lit(_WINDOW_CLOSES).alias("event")),
    )
    credits = (
        find_unclaimed_credits(sources)
        .where((col("credit") > 0) & col("paid_at").isNotNull())
        .select("src_row", "payment_ref", "credit", "paid_at", lit(_CREDIT))
        .toDF("ledger_row", "payment_ref", "payment", "at", "event")
    )
    events = union_all(
        [receipts.select("receipt_no", "payment", inline(window_bounds)), credits]
    )
    is_credit = col("event") == _CREDIT
    order_by = ["at", "event", "ledger_row", "receipt_no"]
    numbered = materialize(
        with_running_aggregates(
            materialize(events),
            ["payment"],
            order_by,
            sums={"seen": is_credit.cast("int")},
        )
    )
    windows = (
        numbered.where(~is_credit)
        .groupBy("receipt_no", "payment")
        .agg(
            F.min("at").alias("invoiced_at"),
            (F.max("seen") - F.min("seen")).alias("n_candidates"),
            (F.min("seen") + 1).alias("seen"),
        )
        .where(col("n_candidates") > 0)
    )
    return windows.join(
        numbered.where(is_credit).drop("receipt_no"), ["payment", "seen"]
    ).select(
        "receipt_no",
        "payment",
        "invoiced_at",
        "ledger_row",
        "payment_ref",
        col("at").alias("paid_at"),
        "n_candidates",
    )


def suggest_near_miss_links(exports: Sources) -> DataFrame:
    """Find rows that would join to an unmatched receipt if their label had the standard format.

    `exports` must be raw, because preparation drops these labels. A row qualifies if it matches no
    receipt and its label contains `rec` (case-insensitive) and ends in the number of a receipt
    missing from that source, ignoring leading zeros.
    """
    keyed_exports = exports.transform(derive_keys)
    receipt_no = col("receipt_no")
    label = col("receipt_label")
    receipts = keyed_exports.receipts.select(receipt_no).dropna().distinct()

    def find_near_misses(source: str) -> DataFrame:
        df = getattr(keyed_exports, source)
        unmatched_receipts = anti_join(receipts, df, ["receipt_no"])
        unmatched_rows = anti_join(
            df.where(label.rlike("(?i)rec")), receipts, ["receipt_no"]
        )
        return join_summary(
            unmatched_rows.drop(receipt_no).withColumn(
                "digits", strip_leading_zeros(extract_last_digits(label))
            ),
            unmatched_receipts.withColumn("digits", strip_leading_zeros(receipt_no)),
            ["digits"],
        ).select(lit(source).alias("source"), "src_row", receipt_no, label)

    return union_all(
        find_near_misses(source) for source in ("applications", "receivables")
    )
