"""Collections over time: trends, cohorts, balances and subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    grouping_id,
    inline,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    unix_date,
    when,
)

from duetrail.functions.money import total_or_zero, safe_divide, total, weighted_days
from duetrail.functions.times import truncate_to_period
from duetrail.operators.joins import union_all
from duetrail.plans.rollup import compute_pooled_totals, compute_traced_totals
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import materialize

TRAILING_MONTHS = 3
MONTHS_PER_YEAR = 12
# Indexed by Spark's grouping_id over (account_name, paid_month).
SUBTOTAL_GRAINS = ["account_month", "account", "month", "all"]


def compute_monthly_trend(sources: Sources) -> DataFrame:
    """Compute collections and weighted days per payment month.

    Also includes weighted days for the trailing three months and for the same month a year earlier.
    """
    monthly_totals = (
        compute_traced_totals(sources, ["paid_month", "paid_time"])
        .where(col("paid_month").isNotNull())
        .groupBy("paid_month")
        .agg(
            count_distinct("invoice_no").alias("n_invoices"),
            total("credit").alias("credit"),
            total("amount_days").alias("amount_days"),
        )
    )
    lag = col("lag")

    def weighted_days_where(condition: Column) -> Column:
        return safe_divide(total("amount_days", condition), total("credit", condition))

    # Replicate each month to the later months whose trailing or prior-year metrics include it.
    return (
        monthly_totals.withColumn(
            "lag", explode(lit([*range(TRAILING_MONTHS), MONTHS_PER_YEAR]))
        )
        .groupBy(add_months("paid_month", lag).alias("paid_month"))
        .agg(
            F.max(when(lag == 0, col("n_invoices"))).alias("n_invoices"),
            total("credit", lag == 0).alias("collected"),
            weighted_days_where(lag == 0).alias("weighted_days"),
            weighted_days_where(lag < TRAILING_MONTHS).alias("trailing_days"),
            weighted_days_where(lag == MONTHS_PER_YEAR).alias("year_before_days"),
        )
        .where(col("n_invoices").isNotNull())
    )


def compute_cohort_curve(sources: Sources) -> DataFrame:
    """Compute cumulative collections per invoice-month cohort. Advance payments count in month 0."""
    invoice_month = truncate_to_period(col("invoiced_at"), "month")
    delay = months_between("paid_month", invoice_month).cast("int")
    cohort_totals = (
        compute_traced_totals(sources, ["paid_month"])
        .where(delay.isNotNull())
        .groupBy(
            invoice_month.alias("invoice_month"), greatest(delay, lit(0)).alias("delay")
        )
        .agg(F.sum("credit").alias("credit"))
    )
    cohort_window = Window.partitionBy("invoice_month")
    gap_start = F.lag("delay", default=-1).over(cohort_window.orderBy("delay")) + 1
    collected = total_or_zero(when(col("months_after") == col("delay"), col("credit")))
    cumulative = F.sum("collected").over(cohort_window.orderBy("months_after"))
    return (
        cohort_totals.withColumn("gap_start", gap_start)
        .withColumn("months_after", explode(sequence("gap_start", "delay")))
        .select("invoice_month", "months_after", collected.alias("collected"))
        .withColumn("cumulative", cumulative)
        .withColumn(
            "cumulative_share",
            safe_divide(col("cumulative"), F.sum("collected").over(cohort_window)),
        )
    )


def _compute_invoice_movements(credits: DataFrame) -> DataFrame:
    """Compute amounts opened and settled, and the open-invoice count delta, per invoice and day."""
    invoiced_on = col("invoiced_on")
    step = col("step")
    events = array(
        struct(invoiced_on.alias("balance_date"), lit(1).alias("step")),
        struct(col("paid_on").alias("balance_date"), lit(-1).alias("step")),
    )
    per_invoice = (
        credits.select("invoice_no", "credit", inline(events))
        .groupBy("invoice_no", "balance_date")
        .agg(
            total("credit", step > 0).alias("opened"),
            total("credit", step < 0).alias("settled"),
            F.sum(step).alias("step"),
        )
    )
    n_open_credits = F.sum(step).over(
        Window.partitionBy("invoice_no").orderBy("balance_date")
    )
    change = (n_open_credits > 0).cast("int") - (n_open_credits - step > 0).cast("int")
    return per_invoice.withColumn("change", change)


def _compute_pool_movements(
    pool_links: DataFrame, pool_credits: DataFrame
) -> DataFrame:
    """Compute the amounts opened and settled per pool and day.

    `opened` is the day's link count times the pool's later credits. `settled` is the day's credits
    times the pool's earlier link count.
    """
    events = [
        pool_links.select("pool", col("invoiced_on").alias("balance_date"), "n_sums"),
        pool_credits.select("pool", col("paid_on").alias("balance_date"), "credit"),
    ]
    daily = union_all(events).groupBy("pool", "balance_date")
    daily = daily.agg(*(F.sum(name).alias(name) for name in ("n_sums", "credit")))

    def sum_preceding(name: str, order: Column) -> Column:
        pool_window = Window.partitionBy("pool").orderBy(order)
        return F.sum(name).over(pool_window.rowsBetween(Window.unboundedPreceding, -1))

    movements = {
        "opened": col("n_sums") * sum_preceding("credit", desc("balance_date")),
        "settled": col("credit") * sum_preceding("n_sums", asc("balance_date")),
    }
    return daily.withColumns(movements).dropna("all", subset=list(movements))


def compute_daily_balance(sources: Sources) -> DataFrame:
    """Compute the outstanding balance per calendar day, counting only amounts later collected.

    Every window partition has at most one row per day, so the date range bounds its size.
    """
    totals, pool_credit_dfs = compute_pooled_totals(sources, ["paid_on"])
    is_pooled = col("pool").isNotNull()
    # A pooled invoice stays open until the pool's last payment. Its amounts are computed per pool.
    credits = totals.select(
        *("invoice_no", "pool", "n_sums"),
        col("invoiced_at").cast("date").alias("invoiced_on"),
        col("last_paid_at").cast("date").alias("paid_on"),
        when(~is_pooled, col("credit")).alias("credit"),
    )
    credits = materialize(credits.where(col("paid_on") > col("invoiced_on")))
    pool_movements = [
        _compute_pool_movements(credits.where(is_pooled), df) for df in pool_credit_dfs
    ]
    amount_columns = ("opened", "settled")
    movements = (
        union_all([_compute_invoice_movements(credits), *pool_movements])
        .groupBy(unix_date("balance_date").alias("moved_on"))
        .agg(
            *(total(name).alias(name) for name in amount_columns),
            F.sum("change").alias("change"),
        )
    )
    moved_on = col("moved_on")
    date_window = Window.orderBy("moved_on")
    balances = {
        "outstanding": F.sum(col("opened") - col("settled")).over(date_window),
        "n_open_invoices": F.sum("change").over(date_window),
        "stands_until": coalesce(lead(moved_on).over(date_window) - 1, moved_on),
    }
    day = col("day")
    return (
        movements.withColumns(balances)
        .withColumn("day", explode(sequence(moved_on, "stands_until")))
        .select(
            date_from_unix_date(day).alias("balance_date"),
            *(
                total_or_zero(when(day == moved_on, col(name))).alias(name)
                for name in amount_columns
            ),
            "outstanding",
            "n_open_invoices",
        )
    )


def compute_account_totals(sources: Sources) -> DataFrame:
    """Aggregate collections by account and month, with subtotals.

    `grain` distinguishes subtotal rows from rows whose grouping keys are actually null.
    """
    group_columns = ["account_name", "paid_month"]
    metrics = {
        "n_invoices": count_distinct("invoice_no"),
        "collected": total("credit"),
        "reversed": total("reversed"),
        "weighted_days": weighted_days(),
    }
    grain = lit(SUBTOTAL_GRAINS)[grouping_id().cast("int")]
    return (
        compute_traced_totals(sources, [*group_columns, "paid_time"])
        .cube(*group_columns)
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", *group_columns, *metrics)
    )
