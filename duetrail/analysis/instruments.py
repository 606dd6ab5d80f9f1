"""Time-to-cash survival analysis for cheques and promissory notes.

Days outstanding only covers collected payments, so it is biased low while the slowest instruments
are still uncashed. A Kaplan-Meier curve includes those instruments as right-censored observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    product,
    struct,
    when,
    zeroifnull,
)

from duetrail.operators.joins import join_summary


def compute_instrument_wait_times(ledger: DataFrame) -> DataFrame:
    """Return each instrument's account and calendar days from intake to cashing.

    Intake is the instrument's earliest line with a null or zero credit. `is_cashed` is true if it
    has a positive credit on or after that day, even if the credit is later reversed. Uncashed
    instruments are censored at the latest payment date of any line with a payment reference.
    """
    credit = col("credit")
    paid_on = col("paid_at").cast("date")
    lines = ledger.dropna(subset=["payment_ref", "paid_at"])
    intakes = (
        lines.where(zeroifnull(credit) == 0)
        .groupBy("payment_ref")
        .agg(F.min(struct("paid_at", "src_row", "account_name")).alias("intake"))
        .select(
            "payment_ref", "intake.account_name", col("intake.paid_at").cast("date")
        )
        .toDF("payment_ref", "account_name", "taken_on")
    )
    credits = (
        lines.where(credit > 0)
        .select("payment_ref", paid_on.alias("paid_on"))
        .distinct()
    )
    cashed_on = F.min(when(col("paid_on") >= col("taken_on"), col("paid_on")))
    end_date = coalesce("cashed_on", lines.agg(F.max(paid_on)).scalar())
    return (
        join_summary(intakes, credits, ["payment_ref"], "left")
        .groupBy(intakes.columns)
        .agg(cashed_on.alias("cashed_on"))
        .select(
            "payment_ref",
            "account_name",
            datediff(end_date, "taken_on").alias("wait_days"),
            col("cashed_on").isNotNull().alias("is_cashed"),
        )
    )


def compute_uncashed_curve(ledger: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier at-risk count and uncashed share per account and wait time."""
    is_cashed = col("is_cashed")
    n_cashed = col("n_cashed")
    n_waiting = col("n_waiting")
    counts = (
        compute_instrument_wait_times(ledger)
        .groupBy("account_name", "wait_days")
        .agg(
            count_if(is_cashed).alias("n_cashed"),
            count_if(~is_cashed).alias("n_pending"),
        )
    )
    # There is one row per account and wait time, so the date range bounds the window size.
    account_window = Window.partitionBy("account_name")
    n_at_risk = F.sum(n_cashed + col("n_pending")).over(
        account_window.orderBy(desc("wait_days"))
    )
    survival = product((n_waiting - n_cashed) / n_waiting).over(
        account_window.orderBy("wait_days")
    )
    return counts.select(
        "account_name",
        "wait_days",
        n_at_risk.alias("n_waiting"),
        "n_cashed",
        "n_pending",
    ).withColumn("uncashed_share", survival)
