"""Detection of invoices whose collection is anomalous for their customer.

Each invoice feature gets a robust z-score: its distance from the customer's median in units of the
customer's spread. Both statistics come from quartiles, so outliers do not distort them, and both
are shrunk toward the portfolio's values when the customer has few invoices.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log,
    struct,
)

from duetrail.functions.money import safe_divide
from duetrail.models.baselines import (
    round_to_bin,
    compute_customer_quartiles,
    shrink_toward_prior,
)
from duetrail.operators.dealing import scale_partitions_for
from duetrail.operators.joins import join_summary
from duetrail.operators.running import with_running_aggregates
from duetrail.sources.storage import materialize

# Weight of the portfolio prior, as an equivalent number of customer invoices.
PRIOR_INVOICES = 3
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


class FeatureScale(NamedTuple):
    """A feature's bin width and minimum spread, which applies even to zero-variance customers."""

    step: float
    least_spread: float


FEATURE_SCALES = {
    "days": FeatureScale(step=1.0, least_spread=5.0),
    "amount": FeatureScale(step=0.02, least_spread=0.25),
    "gap": FeatureScale(step=0.02, least_spread=0.35),
    "reversal": FeatureScale(step=0.01, least_spread=0.2),
}

_OUTPUT_COLUMNS = (
    "invoice_no",
    "customer",
    "invoice_total",
    "days_outstanding",
    "payment_gap",
    "reversed",
)


def _build_features() -> dict[str, Column]:
    """Build days outstanding, log credited amount, log payment-to-credit ratio and reversal rate."""
    credited = col("invoice_total") - col("reversed")
    payment = col("payment_gap") + col("invoice_total")
    return {
        "days": col("days_outstanding"),
        "amount": log(credited.cast("double")),
        "gap": log(safe_divide(payment, credited)),
        "reversal": safe_divide(-col("reversed"), greatest(credited, -col("reversed"))),
    }


def _with_deviations(invoices: DataFrame) -> DataFrame:
    """Add `<feature>_deviation` columns: signed robust z-scores against the customer's baseline."""
    features = _build_features()
    bins = [
        struct(
            lit(name).alias("trait"),
            round_to_bin(features[name] / scale.step).alias("bin"),
        )
        for name, scale in FEATURE_SCALES.items()
    ]
    binned = invoices.select("customer", inline(array(*bins))).dropna(subset="bin")
    customer_quartiles, portfolio_rows = compute_customer_quartiles(
        binned, "bin", by=["trait"]
    )
    portfolio_stats = {
        row.trait: (row.p50, row.p75 - row.p25) for row in portfolio_rows
    }
    baselines = (
        customer_quartiles.groupBy("customer")
        .pivot("trait", list(FEATURE_SCALES))
        .agg(F.max(struct("n_rows", "p25", "p50", "p75")))
    )

    def compute_deviation(name: str, scale: FeatureScale) -> Column:
        customer_stats = col(name)

        def estimate_baseline(statistic: Column, prior: float) -> Column:
            smoothed = shrink_toward_prior(
                statistic, customer_stats["n_rows"], prior, PRIOR_INVOICES
            )
            return coalesce(smoothed, lit(prior)) * scale.step

        prior_median, prior_iqr = portfolio_stats.get(name, (0.0, 0.0))
        spread = (
            estimate_baseline(customer_stats["p75"] - customer_stats["p25"], prior_iqr)
            / IQR_PER_STDDEV
        )
        residual = features[name] - estimate_baseline(
            customer_stats["p50"], prior_median
        )
        return residual / greatest(spread, lit(scale.least_spread))

    deviations = [
        compute_deviation(*item).alias(f"{item[0]}_deviation")
        for item in FEATURE_SCALES.items()
    ]
    return join_summary(invoices, baselines, ["customer"], "left").select(
        *_OUTPUT_COLUMNS, *deviations
    )


def detect_anomalous_invoices(rollup: DataFrame, min_score: float = 3.5) -> DataFrame:
    """Return invoices whose `score`, the largest absolute deviation, is at least `min_score`.

    `reason` names the feature behind the score, and `review_rank` is 1 for the most anomalous.
    """
    invoices = materialize(rollup.select(*_OUTPUT_COLUMNS))
    feature_scores = [
        struct(F.abs(f"{name}_deviation").alias("score"), lit(name).alias("reason"))
        for name in FEATURE_SCALES
    ]
    # The histograms process each invoice once per feature.
    with scale_partitions_for(*[invoices] * len(FEATURE_SCALES), scans=True):
        scored = _with_deviations(invoices)
        with_max_score = scored.withColumn("finding", greatest(*feature_scores))
        anomalies = with_max_score.select(*scored.columns, "finding.*").where(
            col("score") >= min_score
        )
        order_by = [-col("score"), "invoice_no"]
        return with_running_aggregates(
            materialize(anomalies), [], order_by, sums={"review_rank": lit(1)}
        )
