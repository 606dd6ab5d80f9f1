"""Analysis queries over a data directory. All except `time_to_cash` describe the direct report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetrail.analysis import instruments, periods, selections, summaries
from duetrail.plans.indicator import direct_indicator, build_direct_rollup
from duetrail.plans.preparation import read_prepared
from duetrail.plans.reports import run_report
from duetrail.sources.exports import get_table_locations, read_table
from duetrail.sources.storage import publish_tables, create_scratch_folder


def _load_direct_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return direct_indicator(read_prepared(spark, data_dir))


def saved_report_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the direct report, analyse it, and return each selection's mean days per customer."""
    scratch_dir = create_scratch_folder(spark)
    selections_df = read_table(spark, data_dir, "selections")
    run_report(spark, get_table_locations(data_dir), f"{scratch_dir}/report", "direct")
    analysis = selections.run_analysis(
        f"{scratch_dir}/report", selections_df, f"{scratch_dir}/analysis"
    )
    return analysis.days_by_customer.drop("collected")


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio KPIs of the unfiltered report."""
    return selections.compute_portfolio_kpis(_load_direct_indicator(spark, data_dir))


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers available for selection, numbered in order of first appearance."""
    return selections.list_customers(_load_direct_indicator(spark, data_dir))


def days_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfiltered mean days outstanding per customer, sorted by customer name."""
    return selections.days_by_customer(_load_direct_indicator(spark, data_dir)).orderBy(
        "customer"
    )


def selected_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days, invoice count and amount collected for each selected customer."""
    selections_df = read_table(spark, data_dir, "selections")
    return selections.chosen_summary(
        _load_direct_indicator(spark, data_dir), selections_df
    )


def selected_customer_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices that match each selection's customer list and days range."""
    selections_df = read_table(spark, data_dir, "selections")
    return selections.chosen_invoices(
        _load_direct_indicator(spark, data_dir), selections_df
    )


def monthly_collection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collections and weighted days by payment month."""
    return periods.compute_monthly_trend(read_prepared(spark, data_dir))


def cohort_collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative monthly collections for each invoice-month cohort."""
    return periods.compute_cohort_curve(read_prepared(spark, data_dir))


def daily_outstanding_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding amount and open invoice count for each calendar day."""
    return periods.compute_daily_balance(read_prepared(spark, data_dir))


def account_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collections and weighted days by account and month, with subtotals and grand total."""
    return periods.compute_account_totals(read_prepared(spark, data_dir))


def approx_days_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail percentiles of days to collect, per account and overall."""
    return summaries.compute_days_percentiles(read_prepared(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct paying customers and invoices."""
    tables = {
        "monthly_activity": summaries.build_monthly_sketches(
            read_prepared(spark, data_dir)
        )
    }
    published = publish_tables(tables, create_scratch_folder(spark))
    return summaries.estimate_trailing_activity(published["monthly_activity"])


def time_to_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of cheques and notes still uncashed, by account and wait time."""
    return instruments.compute_uncashed_curve(
        read_prepared(spark, data_dir, ["ledger"]).ledger
    )
