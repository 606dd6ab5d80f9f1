"""Tests for the analysis job and the monthly distinct-count sketches."""

from collections import defaultdict
from datetime import date

import pytest

from duetrail.analysis import selections, summaries
from duetrail.analysis.queries import approx_active_customers
from duetrail.plans.indicator import full_indicator
from duetrail.plans.preparation import read_prepared
from duetrail.sources.schemas import ALL_SOURCES, SourceError, Sources
from duetrail.sources.storage import publish_tables, read_published
from tests.support.compare import assert_same_rows, defined_rows, collect_sorted_values


@pytest.fixture(scope="module")
def saved_report(spark, golden_dir, tmp_path_factory):
    report_dir = str(tmp_path_factory.mktemp("report"))
    indicator = full_indicator(read_prepared(spark, golden_dir, ALL_SOURCES))
    publish_tables({"indicator": indicator}, report_dir)
    return report_dir


def test_analysis_matches_hand_computed_values(spark, saved_report, tmp_path):
    selection = selections.create_single_selection(
        spark, ["Boreal", "Alba", "Nobody"], 8, 20
    )
    analysis = selections.run_analysis(saved_report, selection, str(tmp_path))
    assert tuple(analysis.kpis.first()) == (15.0, 2, 5, 8.0, 22.0, "15.00")
    assert [row.customer for row in analysis.customers.collect()] == ["Alba", "Boreal"]
    by_customer = [tuple(row) for row in analysis.days_by_customer.collect()]
    assert by_customer == [(1, "Alba", 2, 15.0, 1800), (1, "Boreal", 1, 8.0, 3200)]
    assert collect_sorted_values(
        analysis.chosen_summary, "customer", "collected_text", "mean_days_text"
    ) == [
        ("Alba", "1,800.00", "15.00"),
        ("Boreal", "3,200.00", "8.00"),
        ("Nobody", "0.00", None),
    ]
    assert collect_sorted_values(analysis.chosen_invoices, "invoice_no") == [
        ("FA-02",),
        ("FA-09",),
        ("FA-10",),
    ]


def test_selection_filters_are_pushed_down_unless_over_limit(
    spark, saved_report, monkeypatch
):
    indicator = read_published(spark, saved_report, "indicator")
    selection = selections.create_single_selection(spark, ["Alba", "Boreal"], 8, 20)
    pushdown_df = selections.chosen_invoices(indicator, selection)
    scan = pushdown_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    filters = scan.metadata().apply("PushedFilters")
    assert (
        "In(customer, [Alba,Boreal])" in filters
        and "LessThanOrEqual(days_out" in filters
    )
    monkeypatch.setattr(selections, "PUSHED_CHOICES", 1)
    assert_same_rows(selections.chosen_invoices(indicator, selection), pushdown_df)


def test_analysis_reports_missing_table_or_column(spark, saved_report, tmp_path):
    default_selection = selections.create_single_selection(spark)
    with pytest.raises(SourceError, match="no saved table 'indicator'"):
        selections.run_analysis(str(tmp_path), default_selection, str(tmp_path))
    with pytest.raises(SourceError, match="lacks the column: invoice_total"):
        indicator = read_published(spark, saved_report, "indicator")
        selections.analyse(indicator.drop("invoice_total"), default_selection)


def test_activity_estimates_are_exact_at_low_cardinality(spark, data_dir):
    by_month = defaultdict(list)
    for row in defined_rows(data_dir, "direct_report_detail"):
        if row["paid_at"] and row["credit"] > 0:
            by_month[row["paid_at"].year * 12 + row["paid_at"].month - 1].append(row)
    expected = []
    for month, rows in by_month.items():
        trailing_year_rows = [
            row for lag in range(12) for row in by_month.get(month - lag, [])
        ]
        distinct_counts = [
            len({row[column] for row in period_rows} - {None})
            for period_rows in (rows, trailing_year_rows)
            for column in ("customer", "invoice_no")
        ]
        expected.append(
            (date(month // 12, month % 12 + 1, 1), len(rows), *distinct_counts)
        )
    actual = approx_active_customers(spark, data_dir)
    assert collect_sorted_values(actual, *actual.columns) == sorted(expected)


def test_activity_estimates_are_within_tolerance_and_ignore_duplicates(many_receipts):
    def estimate_activity(receipts):
        sketches = summaries.build_monthly_sketches(
            Sources(receipts, *[many_receipts] * 3)
        )
        return summaries.estimate_activity_between(
            sketches, date(2024, 1, 1), date(2024, 2, 1)
        ).first()

    baseline = estimate_activity(many_receipts)
    assert list(baseline) == pytest.approx([200_000] * 2, rel=0.05)
    assert (
        estimate_activity(many_receipts.union(many_receipts).repartition(3)) == baseline
    )
