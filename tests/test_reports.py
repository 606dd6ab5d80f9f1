"""Tests for the report jobs, covering hand-computed results and invariants."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duetrail.audit.queries import report_restatement
from duetrail.plans import indicator, queries
from duetrail.plans.linking import stage_row_counts
from duetrail.plans.preparation import prepare_exports, read_prepared
from duetrail.plans.reports import REPORT_KINDS, build_report, read_report, run_report
from duetrail.sources.exports import get_table_locations
from duetrail.sources.schemas import ALL_SOURCES, TRACING_SOURCES, SourceError, Sources
from duetrail.sources.storage import list_versions
from tests.support.books import read_books_as_of, write_books
from tests.support.compare import defined_rows, collect_sorted_values


def test_full_report_matches_hand_computed_results(spark, golden_dir, tmp_path):
    report, counts = run_report(spark, get_table_locations(golden_dir), str(tmp_path))
    assert counts == {"receipts": 10, "with_entries": 10, "with_invoices": 11}
    assert collect_sorted_values(report.indicator, *report.indicator.columns) == [
        ("Alba", "01", 1000, 1000, "501", "FA-01", "A", 22.0, 0),
        ("Alba", "09", 900, 900, "509", "FA-09", "M", 20.0, 0),
        ("Alba", "09", 900, 900, "509", "FA-10", "M", 10.0, 0),
        ("Boreal", "02", 3200, 500, "502", "FA-02", None, 8.0, -2700),
        ("Boreal", "10", 0, 100, "510", "FA-11", "R", None, 100),
    ]
    assert report.detail.count() == 14
    assert collect_sorted_values(report.unmatched_entries, "receipt_no") == [("06",)]
    assert collect_sorted_values(report.unmatched_invoices, "internal_id") == [(105,)]


def test_direct_report_replaces_full_report(spark, golden_dir, tmp_path):
    for kind in ("full", "direct"):
        run_report(spark, get_table_locations(golden_dir), str(tmp_path), kind)
    report = read_report(spark, str(tmp_path))
    assert collect_sorted_values(
        report.indicator, "invoice_no", "days_outstanding", "payment_gap"
    ) == [
        ("FA-01", 22.0, 0),
        ("FA-08", None, 60),
        ("FA-09", 20.0, 0),
        ("FA-10", 10.0, 0),
        ("FA-11", None, 100),
    ]
    assert [df.count() for df in report] == [5, 7, 3, 2]


def test_report_variants_run_without_receipt_details_and_omit_columns(
    spark, golden_dir, tmp_path
):
    locations = get_table_locations(golden_dir, TRACING_SOURCES)
    summed = run_report(spark, locations, str(tmp_path), "summed-payment").report
    weighted = run_report(spark, locations, str(tmp_path), "payment-weighted").report
    gaps = collect_sorted_values(summed.indicator, "invoice_no", "payment_gap")
    days = collect_sorted_values(weighted.indicator, "invoice_no", "days_outstanding")
    assert [gap for _, gap in gaps] == [1000, 60, 0, 0, 200]
    assert [value for _, value in days] == [22.0, 0.0, 20.0, 10.0, -3.0]
    assert "internal_id" not in summed.detail.columns
    assert set(summed.detail.columns) - set(weighted.detail.columns) == {"account_name"}


def test_run_with_missing_source_writes_nothing(spark, golden_dir, tmp_path):
    with pytest.raises(SourceError, match="receipt_details"):
        run_report(
            spark,
            get_table_locations(golden_dir, TRACING_SOURCES),
            str(tmp_path),
            "direct",
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("kind", REPORT_KINDS)
def test_reports_use_only_equi_joins_and_no_python_udfs(
    shuffling_spark, golden_dir, capsys, kind
):
    for df in build_report(
        read_prepared(shuffling_spark, golden_dir, ALL_SOURCES), kind
    ):
        df.explain("formatted")
    plans = capsys.readouterr().out
    for forbidden in ("Cartesian", "NestedLoop", "Python", "Window", "exported_on"):
        assert forbidden not in plans


def test_extreme_amounts_and_dates_preserve_precision(spark, tmp_path):
    max_amount = Decimal("9999999999999999.99")
    data_dir = write_books(
        tmp_path,
        receipts=[("REC 1", "Alba", 1, -max_amount)] * 10,
        applications=[("REC 1", "F 1", "0001-01-01")],
        receivables=[("REC 1", "1")],
        ledger=[("1", "Banco", "A", "9999-12-31", max_amount)] * 10,
    )
    actual = queries.invoice_indicator(spark, data_dir).first()
    assert (actual.invoice_total, actual.payment_gap) == (
        1000 * max_amount,
        -1001 * max_amount,
    )
    assert actual.days_outstanding == pytest.approx((date.max - date.min).days)


def test_totals_avoid_join_explosion(spark):
    """All rows share one receipt, entry and reference, so the detail would have 10**20 rows."""
    n = 10_000
    df = spark.range(n).selectExpr(
        "id AS src_row",
        "'REC 1' AS receipt_label",
        "'F ' || id AS invoice_label",
        "'Alba' AS customer",
        "'1' AS entry_id",
        "'Banco' AS account_name",
        "'VARIOS' AS payment_ref",
        "CAST(0.01 AS DECIMAL(18, 2)) AS payment",
        "payment AS credit",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS invoiced_at",
        "TIMESTAMP_NTZ '2024-01-11 00:00:00' AS paid_at",
    )
    sources = prepare_exports(Sources(df, df, df, df))
    actual = (
        indicator.direct_indicator(sources)
        .groupBy("invoice_total", "days_outstanding")
        .count()
    )
    assert [tuple(row) for row in actual.collect()] == [(n**4 // 100, 9.0, n)]
    assert dict(stage_row_counts(sources).collect())["with_invoices"] == n**3


def test_counts_listings_too_large_to_materialize(spark, tmp_path):
    n = 500
    data_dir = write_books(
        tmp_path,
        receipts=[("REC 1", "Alba", 1, 1)] * n,
        applications=[("REC 1", "F 1", None), ("REC 1", None, None)] * n,
        receipt_details=[("REC 1", "F 1", None, None, 1)] * n,
    )
    assert collect_sorted_values(
        queries.report_listing_sizes(spark, data_dir), "report", "listing", "n_rows"
    ) == [
        ("direct", "detail", 0),
        ("direct", "unmatched_entries", n**2),
        ("direct", "unmatched_invoices", n**2),
        ("full", "detail", n**5),
        ("full", "unmatched_entries", 0),
        ("full", "unmatched_invoices", 0),
    ]


def _full_report_as_of(data_dir, cutoff, tmp_dir) -> dict:
    snapshot_dir = write_books(
        tmp_dir / str(cutoff), **read_books_as_of(data_dir, cutoff)
    )
    return {row["invoice_no"]: row for row in defined_rows(snapshot_dir, "full_report")}
