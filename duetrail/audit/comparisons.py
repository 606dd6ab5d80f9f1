"""Invoice-level comparisons between reports, snapshots and data sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, when

from duetrail.functions.money import (
    amount_days,
    total_or_zero,
    days_approx_equal,
    total,
    weighted_days,
)
from duetrail.functions.times import elapsed_days
from duetrail.operators.dealing import estimate_partition_count
from duetrail.operators.joins import join_in_separate_stage
from duetrail.plans.indicator import full_indicator
from duetrail.sources.schemas import Sources


def _select_comparison_side(
    indicator: DataFrame, prefix: str, *extra_columns: str
) -> DataFrame:
    return indicator.select(
        "invoice_no",
        *extra_columns,
        col("invoice_total").alias(f"{prefix}_total"),
        col("days_outstanding").alias(f"{prefix}_days"),
    )


def _full_join_on_invoice(left: DataFrame, right: DataFrame) -> DataFrame:
    n_partitions = max(estimate_partition_count(left), estimate_partition_count(right))
    return join_in_separate_stage(left, right, ["invoice_no"], "full", n_partitions)


def _is_missing_from(side: str) -> Column:
    return col(f"{side}_total").isNull()


def _sides_match(left: str, right: str) -> Column:
    same_total = equal_null(f"{left}_total", f"{right}_total")
    return same_total & days_approx_equal(col(f"{left}_days"), col(f"{right}_days"))


def compare_reports(full: DataFrame, direct: DataFrame) -> DataFrame:
    """Compare the full and direct indicators per invoice to show the effect of recovery."""
    status = (
        when(_is_missing_from("direct"), "only_full")
        .when(_is_missing_from("full"), "only_direct")
        .when(_sides_match("full", "direct"), "same")
        .otherwise("changed")
    )
    joined = _full_join_on_invoice(
        _select_comparison_side(full, "full"), _select_comparison_side(direct, "direct")
    )
    return joined.select(
        "invoice_no",
        status.alias("status"),
        "full_total",
        "direct_total",
        (total_or_zero("full_total") - total_or_zero("direct_total")).alias(
            "total_change"
        ),
        "full_days",
        "direct_days",
    )


def diff_indicators(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of an indicator, marking each invoice added, removed, same or changed."""
    status = (
        when(_is_missing_from("before"), "added")
        .when(_is_missing_from("after"), "removed")
        .when(_sides_match("before", "after"), "same")
        .otherwise("changed")
    )
    sides = {"before": before, "after": after}
    old, new = (
        _select_comparison_side(indicator, side, "customer").withColumnRenamed(
            "customer", f"{side}_customer"
        )
        for side, indicator in sides.items()
    )
    output_columns = [
        col(f"{side}_{field}").alias(f"{field}_{side}")
        for field in ("customer", "total", "days")
        for side in sides
    ]
    return _full_join_on_invoice(old, new).select(
        "invoice_no", status.alias("status"), *output_columns
    )


def find_restatements(sources: Sources, closed_on: date) -> DataFrame:
    """Find invoices in the full report as of `closed_on` that later exports changed or removed."""
    closed = full_indicator(sources.where(col("exported_on") <= closed_on))
    sides = _select_comparison_side(
        closed, "closed", "customer"
    ), _select_comparison_side(full_indicator(sources), "current")
    return (
        join_in_separate_stage(
            *sides,
            ["invoice_no"],
            "left",
            estimate_partition_count(*sources.tables().values()),
        )
        .where(~_sides_match("closed", "current"))
        .select(
            "invoice_no",
            "customer",
            when(_is_missing_from("current"), "removed")
            .otherwise("restated")
            .alias("status"),
            "closed_total",
            "current_total",
            "closed_days",
            "current_days",
        )
    )


def reconcile_details(details: DataFrame, direct: DataFrame) -> DataFrame:
    """Reconcile each invoice's amount and days in the receipt details against the ledger."""
    days = elapsed_days(col("document_date"), col("value_date"))
    detail_totals = (
        details.where(col("invoice_no").isNotNull() & col("payment").isNotNull())
        .withColumn("amount_days", amount_days(days, col("payment")))
        .groupBy("invoice_no")
        .agg(
            total("payment").alias("details_total"),
            weighted_days("payment").alias("details_days"),
        )
    )
    status = (
        when(_is_missing_from("ledger"), "only_details")
        .when(_is_missing_from("details"), "only_ledger")
        .when(col("details_total") == col("ledger_total"), "agreed")
        .otherwise("differs")
    )
    return detail_totals.join(
        _select_comparison_side(direct, "ledger"), "invoice_no", "full"
    ).select(
        "invoice_no",
        "details_total",
        "ledger_total",
        "details_days",
        "ledger_days",
        status.alias("status"),
    )
