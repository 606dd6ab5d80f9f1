"""Estimate the probability that a newly credited instrument is reversed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    least,
    lit,
    upper,
    when,
)

from duetrail.models.baselines import shrink_toward_prior
from duetrail.operators.joins import join_summary, semi_join
from duetrail.plans.linking import filter_credit_lines, filter_invoiced_applications
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import materialize

# Weight of the portfolio-wide rate, in instruments, when smoothing an account's rate.
PRIOR_INSTRUMENTS = 20
# Pseudo-count added to each customer's observed and expected reversals.
PRIOR_REVERSALS = 1.0


def get_credited_instruments(sources: Sources) -> DataFrame:
    """Return customer, account, first credit time and outcome per traced, dated credit reference."""
    min_customer = F.min("customer").alias("customer")
    applied_receipts = semi_join(
        sources.receipts, filter_invoiced_applications(sources), ["receipt_no"]
    )
    payers = applied_receipts.groupBy("receipt_no").agg(min_customer)
    postings = join_summary(sources.receivables, payers, ["receipt_no"])
    instruments = (
        join_summary(
            sources.ledger, postings.groupBy("entry_id").agg(min_customer), ["entry_id"]
        )
        .groupBy("payment_ref")
        .agg(min_customer, F.min("account_name").alias("account_name"))
    )
    credit = col("credit")
    outcomes = (
        filter_credit_lines(sources.ledger)
        .groupBy("payment_ref")
        .agg(
            F.min(when(credit > 0, col("paid_at"))).alias("credited_at"),
            bool_or(credit < 0).alias("reversed"),
        )
    )
    return instruments.join(
        outcomes.where(col("credited_at").isNotNull()), "payment_ref"
    )


def _with_account(instruments: DataFrame) -> DataFrame:
    return instruments.withColumn("account", coalesce(upper("account_name"), lit("")))


@dataclass(frozen=True)
class ReversalModel:
    """Model reversal risk as the account's reversal rate times a per-customer factor.

    The account distinguishes cheques, which can bounce, from transfers, which cannot. The factor is
    the customer's ratio of observed to expected reversals, so paying by transfer does not lower it.
    """

    overall: float
    account_rates: DataFrame
    customer_factors: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> ReversalModel:
        """Fit on materialized instruments with `customer`, `account_name` and `reversed`."""
        examples = _with_account(examples)
        label = col("reversed").cast("double")
        overall_rate = examples.agg(avg(label)).first()[0] or 0.0
        rate = shrink_toward_prior(
            avg(label), count("*"), overall_rate, PRIOR_INSTRUMENTS
        )
        rates = examples.groupBy("account").agg(rate.alias("rate"))
        factor = (F.sum(label) + PRIOR_REVERSALS) / (F.sum("rate") + PRIOR_REVERSALS)
        with_rates = join_summary(examples, rates, ["account"])
        return cls(
            overall_rate,
            rates,
            with_rates.groupBy("customer").agg(factor.alias("factor")),
        )

    def predict(self, instruments: DataFrame) -> DataFrame:
        """Add `risk`, from 0 to 1. Unseen accounts and customers default to the average."""
        with_rates = join_summary(
            _with_account(instruments), self.account_rates, ["account"], "left"
        )
        with_factors = join_summary(
            with_rates, self.customer_factors, ["customer"], "left"
        )
        risk = coalesce("rate", lit(self.overall)) * coalesce("factor", lit(1.0))
        return with_factors.select(
            *instruments.columns, least(risk, lit(1.0)).alias("risk")
        )


def score_later_instruments(sources: Sources, cutoff: date) -> DataFrame:
    """Train on instruments credited before `cutoff` and score the rest, keeping their outcomes."""
    examples = materialize(get_credited_instruments(sources))
    is_training = col("credited_at").cast("date") < cutoff
    return ReversalModel.fit(examples.where(is_training)).predict(
        examples.where(~is_training)
    )
