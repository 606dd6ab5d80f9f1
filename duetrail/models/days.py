"""Prediction of the number of days an invoice will take to collect."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from duetrail.models.baselines import (
    round_to_bin,
    compute_customer_quartiles,
    shrink_toward_prior,
)
from duetrail.operators.joins import join_summary
from duetrail.sources.storage import materialize

# Weight of the portfolio median, as an equivalent number of customer invoices.
PRIOR_INVOICES = 1


@dataclass(frozen=True)
class DaysModel:
    """Median days to collect per customer, shrunk toward the portfolio median for small samples.

    Customers tend to pay at a consistent rate, and medians are robust to the extreme ratios caused
    by reversals.
    """

    overall: float | None
    by_customer: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> DaysModel:
        """Fit the model on invoices with `customer` and `actual_days` columns."""
        binned_days = round_to_bin(col("actual_days"))
        customer_quartiles, portfolio_rows = compute_customer_quartiles(
            train_df.withColumn("days", binned_days), "days"
        )
        portfolio_median = portfolio_rows[0].p50 if portfolio_rows else None
        smoothed_median = shrink_toward_prior(
            col("p50"), col("n_rows"), lit(portfolio_median), PRIOR_INVOICES
        )
        return cls(
            portfolio_median,
            customer_quartiles.select(
                "customer", smoothed_median.alias("predicted_days")
            ),
        )

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add `predicted_days`, falling back to the portfolio median for unseen customers."""
        predicted_days = coalesce("predicted_days", lit(self.overall)).alias(
            "predicted_days"
        )
        joined = join_summary(invoices, self.by_customer, ["customer"], "left")
        return joined.select(*invoices.columns, predicted_days)


def predict_later_invoices(rollup: DataFrame, cutoff: date) -> DataFrame:
    """Train on invoices dated before `cutoff` and return predicted and actual days for the rest."""
    actual_days = col("days_outstanding").alias("actual_days")
    invoices = rollup.select("invoice_no", "customer", "invoiced_at", actual_days)
    labeled = materialize(invoices.dropna(subset=["invoiced_at", "actual_days"]))
    is_train = col("invoiced_at").cast("date") < cutoff
    return DaysModel.fit(labeled.where(is_train)).predict(labeled.where(~is_train))
