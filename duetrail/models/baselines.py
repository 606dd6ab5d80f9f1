"""Baseline statistics for customers who may have limited history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, log10, when

from duetrail.operators.running import histogram_percentiles
from duetrail.sources.storage import materialize


def compute_customer_quartiles(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> tuple[DataFrame, list[Row]]:
    """Compute `n_rows`, `p25`, `p50` and `p75` of a binned column, per customer and portfolio-wide.

    One portfolio row per `by` group is collected to the driver, so `by` must have low cardinality.
    """
    exploded = df.withColumn("overall", explode(lit([False, True])))
    keyed = exploded.withColumn("customer", when(~col("overall"), col("customer")))
    quartiles = materialize(
        histogram_percentiles(
            keyed, ["overall", "customer", *by], value_col, lit(1), (25, 50, 75)
        )
    )
    customer_quartiles = quartiles.where(col("customer").isNotNull()).drop("overall")
    return customer_quartiles, quartiles.where("overall").collect()


def shrink_toward_prior(
    estimate: Column, sample_weight: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the weighted mean of a group's estimate and `prior`. Smaller samples shrink more."""
    return (estimate * sample_weight + prior * prior_weight) / (
        sample_weight + prior_weight
    )


def clip_to_range(value: Column, low: float, high: float) -> Column:
    """Clip a value to [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_to_bin(value: Column) -> Column:
    """Round to the nearest integer with at most four significant digits.

    Credits that nearly cancel out produce extreme ratios. This preserves their order and magnitude
    while bounding the number of histogram bins per customer.
    """
    step = F.pow(10, greatest(floor(log10(F.abs(value))) - 3, lit(0)))
    return F.round(value / step) * step
