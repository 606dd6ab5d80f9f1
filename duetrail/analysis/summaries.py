"""Percentiles and distinct counts computed from mergeable histograms and sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    lit,
    make_dt_interval,
    posexplode,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from duetrail.functions.times import to_epoch_day, elapsed_days
from duetrail.operators.joins import join_salted, join_summary, union_all
from duetrail.operators.running import histogram_percentiles
from duetrail.operators.sketches import group_by_task_bucket
from duetrail.plans.pooling import with_prior_pool_sum
from duetrail.plans.rollup import compute_pooled_totals, compute_traced_totals
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import materialize

PERCENTILES = (50, 90, 99)
# A sketch keeps the 2**14 smallest hashes: exact up to that cardinality, about 0.8% error above it.
SKETCH_BITS = 14

_GROUP_COLUMNS = ["overall", "account_name"]
_DISTINCT_COUNT_COLUMNS = {"customers": "customer", "invoices": "invoice_no"}


def _get_dated_collections(sources: Sources) -> DataFrame:
    return sources.ledger.where((col("credit") > 0) & col("paid_at").isNotNull())


def _build_pooled_days_histogram(
    pool_links: DataFrame, pool_credits: DataFrame
) -> DataFrame:
    """Count pooled rows by calendar days to collect, from invoice and payment date histograms."""
    invoiced = pool_links.groupBy(
        *_GROUP_COLUMNS, "pool", to_epoch_day(col("invoiced_at")).alias("start")
    )
    paid = pool_credits.groupBy("pool", to_epoch_day(col("paid_at")).alias("end"))
    invoiced = invoiced.agg(F.sum("n_sums").alias("n_sums"))
    paid = paid.count()
    return join_salted(invoiced, paid, ["pool"], spread_by="end").select(
        *_GROUP_COLUMNS,
        (col("end") - col("start")).alias("days"),
        (col("n_sums") * col("count")).alias("n_rows"),
    )


def _count_pooled_below_bound(
    pool_links: DataFrame, pool_credits: DataFrame
) -> DataFrame:
    """For each link, count the rows in its pool that were collected in fewer than `bound` days."""
    cutoff = (col("invoiced_at") + make_dt_interval(col("bound").cast("int"))).alias(
        "until"
    )
    pool_links = pool_links.select(*_GROUP_COLUMNS, "nth", "pool", "n_sums", cutoff)
    prior_counts = with_prior_pool_sum(pool_links, pool_credits, "n_rows")
    return prior_counts.withColumn("n_rows", col("n_sums") * col("before"))


def compute_days_percentiles(sources: Sources) -> DataFrame:
    """Compute percentiles of days to collect, per account and overall, weighting credits equally.

    Days are integers, so a histogram is as compact as a quantile sketch. Pooled credits are binned
    by calendar days, which can overstate elapsed days by one. Each true percentile is therefore
    the histogram estimate or one less, and counting the rows below the estimate determines which.
    The result is exact.
    """
    totals, pool_credit_dfs = compute_pooled_totals(
        sources, ["account_name", "paid_at"], _get_dated_collections(sources)
    )
    is_pooled = col("pool").isNotNull()
    invoiced_at = col("invoiced_at")
    days = elapsed_days(invoiced_at, col("paid_at")).alias("days")
    counts = (
        totals.where(invoiced_at.isNotNull())
        .groupBy(
            "account_name",
            "pool",
            days,
            when(is_pooled, invoiced_at).alias("invoiced_at"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "n_sums")))
    )
    counts = (
        materialize(counts)
        .withColumn("overall", explode(lit([False, True])))
        .withColumn("account_name", when(~col("overall"), col("account_name")))
    )
    pooled_counts = [
        _build_pooled_days_histogram(counts.where(is_pooled), df)
        for df in pool_credit_dfs
    ]
    histogram = union_all([counts.where(~is_pooled), *pooled_counts])
    upper_bounds = materialize(
        histogram_percentiles(
            histogram, _GROUP_COLUMNS, "days", col("n_rows"), PERCENTILES
        )
    )

    percentile_columns = [f"p{percent}" for percent in PERCENTILES]
    bounds = upper_bounds.select(
        *_GROUP_COLUMNS, posexplode(array(*percentile_columns)).alias("nth", "bound")
    )
    counts_with_bounds = join_summary(counts, bounds, _GROUP_COLUMNS, null_safe=True)
    pooled_counts = [
        _count_pooled_below_bound(counts_with_bounds.where(is_pooled), df)
        for df in pool_credit_dfs
    ]
    n_below = [
        F.sum(when(col("nth") == index, col("n_rows")))
        for index in range(len(percentile_columns))
    ]
    counts_below = union_all(
        [counts_with_bounds.where(col("days") < col("bound")), *pooled_counts]
    )
    counts_below = counts_below.groupBy(_GROUP_COLUMNS).agg(
        array(*n_below).alias("below")
    )

    def exact_percentile(index: int) -> Column:
        is_overestimate = (
            col("below")[index] * 100 >= col("n_rows") * PERCENTILES[index]
        )
        return (
            col(percentile_columns[index]) - when(is_overestimate, 1).otherwise(0)
        ).alias(f"{percentile_columns[index]}_days")

    joined = join_summary(
        upper_bounds, counts_below, _GROUP_COLUMNS, "left", null_safe=True
    )
    return joined.select(
        *_GROUP_COLUMNS,
        "n_rows",
        *map(exact_percentile, range(len(percentile_columns))),
    )


def build_monthly_sketches(sources: Sources) -> DataFrame:
    """Build one row per payment month with its credit count and customer and invoice sketches.

    Theta sketches are insensitive to input order and duplicates.
    """

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_agg(hashed, SKETCH_BITS)

    n_rows = F.sum("n_rows").alias("n_rows")
    credits = compute_traced_totals(
        sources, ["customer", "paid_month"], _get_dated_collections(sources)
    )
    return (
        group_by_task_bucket(credits, "paid_month")
        .agg(
            n_rows,
            *(
                build_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
        .groupBy("paid_month")
        .agg(
            n_rows,
            *(
                theta_union_agg(name, SKETCH_BITS).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def _estimate_distinct_counts(condition: Column, suffix: str = "") -> list[Column]:
    def estimate(name: str) -> Column:
        merged = theta_union_agg(when(condition, col(name)), SKETCH_BITS)
        return theta_sketch_estimate(merged).alias(f"est_{name}{suffix}")

    return [estimate(name) for name in _DISTINCT_COUNT_COLUMNS]


def estimate_activity_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct customers and invoices over an inclusive month range, as a single row."""
    return sketches.agg(
        *_estimate_distinct_counts(col("paid_month").between(first_month, last_month))
    )


def estimate_trailing_activity(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct customers and invoices per month and over a trailing window of `months`."""
    lag = col("lag")
    return (
        sketches.withColumn("lag", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(add_months("paid_month", lag).alias("paid_month"))
        .agg(
            F.max(when(lag == 0, col("n_rows"))).alias("n_rows"),
            *_estimate_distinct_counts(lag == 0),
            *_estimate_distinct_counts(lit(True), f"_{months}m"),
        )
        .where(col("n_rows").isNotNull())
    )
