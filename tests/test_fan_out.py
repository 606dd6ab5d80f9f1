"""Tests for counting join fan-out without materializing it and rejecting reports over the limit."""

import pytest

from duetrail.cli import main
from duetrail.plans.reports import read_report, run_report
from duetrail.sources.exports import get_table_locations
from duetrail.sources.storage import read_published, list_versions
from tests.support.books import write_books
from tests.support.compare import collect_sorted_values

COLUMNS = ("link", "key", "left_rows", "right_rows", "n_rows")


@pytest.fixture(scope="module")
def cash_books(tmp_path_factory):
    """Ten receipts with no entry pay one invoice with three detail rows: a 10 x 10 x 3 fan-out."""
    receipts = [
        {"receipt_label": f"REC-{n}", "internal_id": n, "payment": 1} for n in range(10)
    ]
    applications = [{**receipt, "invoice_label": "F A-1"} for receipt in receipts]
    tables = {
        "receipts": receipts,
        "applications": applications,
        "receipt_details": applications[:3],
    }
    return get_table_locations(write_books(tmp_path_factory.mktemp("cash"), **tables))


def test_excessive_fan_out_rejects_report_and_keeps_previous_version(
    spark, cash_books, tmp_path, capsys
):
    output = str(tmp_path)
    run_report(spark, cash_books, output, max_link_rows=300)
    flags = [f"--{name.replace('_', '-')}={path}" for name, path in cash_books.items()]
    assert (
        main(["report", f"--output={output}", "--max-link-rows=299", *flags], spark)
        == 2
    )
    assert "repeated_payments of 'A-1': 30 x 10" in capsys.readouterr().err
    keys = read_published(spark, f"{output}/refused", "runaway_keys")
    assert collect_sorted_values(keys, *COLUMNS) == [
        ("repeated_payments", "A-1", 30, 10, 300)
    ]
    assert len(list_versions(spark, output)) == 1
    assert read_report(spark, output).detail.count() == 300


def test_fan_out_limit_ignores_recovery_joins_for_report_without_recovery(
    spark, cash_books, tmp_path
):
    run = run_report(
        spark, cash_books, str(tmp_path), "summed-payment", max_link_rows=10
    )
    assert run.report.unmatched_entries.count() == 10
