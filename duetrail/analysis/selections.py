"""Portfolio KPIs for an indicator, and analyst-defined filters on customer and days outstanding.

A selection has a `selection_id`, a list of `customers`, and inclusive `min_days` and `max_days`.
A null or empty list selects all customers, and a null or NaN bound is unbounded. Invoices with
null days never match. All selections are evaluated together using joins, and predicate pushdown
skips rows that no selection could match.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from duetrail.functions.money import (
    DAYS_DECIMALS,
    format_days,
    format_money,
    total_or_zero,
    total,
)
from duetrail.operators.joins import join_summary
from duetrail.operators.running import with_running_aggregates
from duetrail.sources.exports import require_columns
from duetrail.sources.storage import materialize, publish_tables, read_published

SELECTION_COLUMNS = ("selection_id", "customers", "min_days", "max_days")
ANALYSED_COLUMNS = ("customer", "invoice_no", "invoice_total", "days_outstanding")

# All-customer selections are range-joined to invoices on bands of days outstanding.
# Out-of-range values are clamped to the first or last band.
BAND_DAYS, FIRST_BAND, LAST_BAND = 2, -30, 365
# Maximum number of selected customers, or all-customer selections, to push down as a scan filter.
PUSHED_CHOICES = 1_000

_SELECTION_CUSTOMER_KEY = ["selection_id", "customer"]


class AnalysisResult(NamedTuple):
    """Results for the whole indicator, followed by per-selection results."""

    kpis: DataFrame
    customers: DataFrame
    days_by_customer: DataFrame
    chosen_summary: DataFrame
    chosen_invoices: DataFrame


def create_single_selection(
    spark: SparkSession,
    customers: Sequence[str] = (),
    min_days: float | None = None,
    max_days: float | None = None,
) -> DataFrame:
    """Create a single-row selections DataFrame with `selection_id` 1."""
    return spark.createDataFrame(
        [
            (
                1,
                list(customers),
                *(None if b is None else float(b) for b in (min_days, max_days)),
            )
        ],
        "selection_id bigint, customers array<string>, min_days double, max_days double",
    )


def compute_portfolio_kpis(
    indicator: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute unweighted mean, min and max days, and customer and invoice counts, per `scope`."""
    return (
        indicator.groupBy(*scope)
        .agg(
            avg("days_outstanding").alias("mean_days"),
            count_distinct("customer").alias("n_customers"),
            count("*").alias("n_invoices"),
            F.min("days_outstanding").alias("min_days"),
            F.max("days_outstanding").alias("max_days"),
        )
        .withColumn("mean_days_text", format_days(col("mean_days")))
    )


def list_customers(indicator: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return distinct customers, including null, numbered in order of their first invoice."""
    first_invoice = F.min("invoice_no").alias("first_invoice_no")
    customers = indicator.groupBy(*scope, "customer").agg(first_invoice)
    order = ["first_invoice_no", "customer"]
    numbering = {"list_position": lit(1)}
    return with_running_aggregates(materialize(customers), scope, order, sums=numbering)


def days_by_customer(
    invoices: DataFrame, scope: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute invoice count, unweighted mean days and any `extra_aggs` per customer.

    Invoices with a null customer or null days are excluded.
    """
    valid_invoices = invoices.where(
        col("customer").isNotNull() & col("days_outstanding").isNotNull()
    )
    return valid_invoices.groupBy(*scope, "customer").agg(
        count("*").alias("n_invoices"),
        avg("days_outstanding").alias("mean_days"),
        *extra_aggs,
    )


def _fill_missing_bounds(selections: DataFrame) -> DataFrame:
    require_columns(selections, SELECTION_COLUMNS, "selections")
    bounds = {name: col(name).cast("double") for name in ("min_days", "max_days")}
    typed = selections.select(*SELECTION_COLUMNS).withColumns(bounds)
    return typed.fillna({"min_days": -math.inf, "max_days": math.inf})


def _filter_within_bounds(candidates: DataFrame, indicator: DataFrame) -> DataFrame:
    days = F.round("days_outstanding", DAYS_DECIMALS)
    matched = candidates.where(days.between(col("min_days"), col("max_days")))
    return matched.select("selection_id", *indicator.columns)


def _explode_selected_customers(selections: DataFrame) -> DataFrame:
    customer = explode(array_distinct(array_compact("customers")))
    return (
        _fill_missing_bounds(selections)
        .withColumn("customer", customer)
        .drop("customers")
    )


def _within_reach(indicator: DataFrame, choices: DataFrame) -> DataFrame:
    """Pre-filter the indicator to the customers and overall days range in `choices`.

    Returns the indicator unfiltered if `choices` has more than `PUSHED_CHOICES` rows.
    """
    choices_table = choices.limit(PUSHED_CHOICES + 1).toArrow()
    if len(choices_table) > PUSHED_CHOICES:
        return indicator
    values = choices_table.to_pydict()
    margin = 10.0**-DAYS_DECIMALS
    lower_bound = min(values["min_days"], default=math.inf) - margin
    upper_bound = max(values["max_days"], default=-math.inf) + margin
    filtered = indicator.where(
        col("days_outstanding").between(lower_bound, upper_bound)
    )
    customers = values.get("customer")
    return (
        filtered
        if customers is None
        else filtered.where(col("customer").isin(customers))
    )


def chosen_invoices(indicator: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the invoices of each selection's listed customers that fall within its days range."""
    selected_customers = _explode_selected_customers(selections)
    candidates = join_summary(
        _within_reach(indicator, selected_customers), selected_customers, ["customer"]
    )
    return _filter_within_bounds(candidates, indicator)


def _band(days: Column) -> Column:
    return floor(greatest(lit(FIRST_BAND), least(lit(LAST_BAND), days / BAND_DAYS)))


def _get_all_customer_invoices(
    indicator: DataFrame, selections: DataFrame
) -> DataFrame:
    bands = explode(sequence(_band(col("min_days")), _band(col("max_days"))))
    all_customer_selections = _fill_missing_bounds(selections).where(
        zeroifnull(array_size("customers")) == 0
    )
    band = _band(F.round("days_outstanding", DAYS_DECIMALS))
    banded = _within_reach(indicator, all_customer_selections).withColumn("_band", band)
    return _filter_within_bounds(
        banded.join(all_customer_selections.withColumn("_band", bands), "_band"),
        indicator,
    )


def _summarize_selected_customers(
    selected_invoices: DataFrame, customer_keys: DataFrame
) -> DataFrame:
    metrics = selected_invoices.groupBy(customer_keys.columns).agg(
        avg("days_outstanding").alias("mean_days"),
        count("*").alias("n_invoices"),
        F.sum("invoice_total").alias("collected"),
    )
    return customer_keys.join(metrics, customer_keys.columns, "left").select(
        *customer_keys.columns,
        "mean_days",
        zeroifnull("n_invoices").alias("n_invoices"),
        total_or_zero("collected").alias("collected"),
        format_money(total_or_zero("collected")).alias("collected_text"),
        format_days(col("mean_days")).alias("mean_days_text"),
    )


def chosen_summary(indicator: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute mean days, invoice count and amount collected per selected customer.

    Customers with no matching invoices are included.
    """
    customer_keys = _explode_selected_customers(selections).select(
        _SELECTION_CUSTOMER_KEY
    )
    return _summarize_selected_customers(
        chosen_invoices(indicator, selections), customer_keys
    )


def analyse(
    indicator: DataFrame, selections: DataFrame, reports: DataFrame | None = None
) -> AnalysisResult:
    """Compute all analysis tables for a saved indicator. Raises `SourceError` on a missing column.

    If the indicator contains several reports, `reports` must have one row per report and only the
    key columns that identify it. Each report is analysed separately, even if it has no invoices.
    """
    require_columns(indicator, ANALYSED_COLUMNS, "the saved indicator")
    scope = [] if reports is None else reports.columns
    kpis = compute_portfolio_kpis(indicator, scope)
    customer_keys = _explode_selected_customers(selections).select(
        _SELECTION_CUSTOMER_KEY
    )
    if reports is not None:
        kpis = reports.join(kpis, scope, "left").fillna(
            0, ["n_customers", "n_invoices"]
        )
        customer_keys = reports.select(
            "*", inline(customer_keys.agg(collect_list(struct("*"))).scalar())
        )
    selected_invoices = materialize(chosen_invoices(indicator, selections))
    matched_invoices = selected_invoices.unionByName(
        _get_all_customer_invoices(indicator, selections)
    )
    collected = total("invoice_total").alias("collected")
    return AnalysisResult(
        kpis,
        list_customers(indicator, scope),
        days_by_customer(matched_invoices, [*scope, "selection_id"], collected),
        _summarize_selected_customers(selected_invoices, customer_keys),
        selected_invoices,
    )


def publish_analysis(
    indicator: DataFrame,
    selections: DataFrame,
    output: str,
    reports: DataFrame | None = None,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> AnalysisResult:
    """Publish the results of `analyse` along with any `extra_tables`.

    Returns the saved analysis tables, with `customers` and `days_by_customer` sorted for display.
    """
    tables = analyse(indicator, selections, reports)._asdict()
    published = publish_tables({**tables, **(extra_tables or {})}, output)
    saved = AnalysisResult(*(published[name] for name in tables))
    scope = [] if reports is None else reports.columns
    return saved._replace(
        customers=saved.customers.orderBy(*scope, "list_position"),
        days_by_customer=saved.days_by_customer.orderBy(
            *scope, *_SELECTION_CUSTOMER_KEY
        ),
    )


def run_analysis(
    report_folder: str, selections: DataFrame, output: str
) -> AnalysisResult:
    """Run the analysis job on the indicator saved in `report_folder` and publish the results."""
    indicator = read_published(selections.sparkSession, report_folder, "indicator")
    return publish_analysis(indicator, selections, output)
