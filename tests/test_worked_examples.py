"""Edge cases with hand-computed results, so no query is checked only against its reference SQL."""

from datetime import date, datetime

import pytest

from duetrail.audit.repairs import run_repairs
from duetrail.catalog import QUERIES
from duetrail.sources.exports import get_table_locations
from tests.support.books import write_books
from tests.support.compare import collect_sorted_values


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, **books):
        df = QUERIES[query_name](spark, write_books(tmp_path, **books))
        return collect_sorted_values(df, *df.columns)

    return run_query


def make_paid_invoice_books(*invoices):
    """Build source tables with one receipt per (invoiced_at, [(paid_at, credit), ...]) invoice."""
    numbered_invoices = list(enumerate(invoices, start=1))
    return {
        "receipts": [(f"REC {n}", "Alba", n, 100) for n, _ in numbered_invoices],
        "applications": [
            (f"REC {n}", f"F I{n}", invoiced_at)
            for n, (invoiced_at, _) in numbered_invoices
        ],
        "receivables": [(f"REC {n}", f"{n}") for n, _ in numbered_invoices],
        "ledger": [
            ("deposit" if line_index else f"{n}", "Bank", f"R{n}", *line)
            for n, (_, lines) in numbered_invoices
            for line_index, line in enumerate(lines)
        ],
    }


def test_cohort_collection_curve(result):
    books = make_paid_invoice_books(
        ("2024-01-31", [("2023-12-01", 10), ("2024-02-01", 40), ("2024-04-30", -10)]),
        ("2024-02-01", [("2024-02-29", 5), ("2024-02-29", -5), (None, 7)]),
    )
    assert result("cohort_collection_curve", **books) == [
        (date(2024, 1, 1), 0, 10, 10, 0.25),
        (date(2024, 1, 1), 1, 40, 50, 1.25),
        (date(2024, 1, 1), 2, 0, 50, 1.25),
        (date(2024, 1, 1), 3, -10, 40, 1.0),
        (date(2024, 2, 1), 0, 0, 0, None),
    ]


def test_daily_outstanding_balance(result):
    books = make_paid_invoice_books(
        (
            "2024-01-01 23:00",
            [("2024-01-01 23:30", 1), ("2024-01-02 01:00", 2), ("2024-01-03", 4)],
        ),
        ("2024-01-05", [("2024-01-07", 8), ("2024-01-07", -8), ("2023-01-01", 16)]),
    )
    assert [
        (day.day, *rest) for day, *rest in result("daily_outstanding_balance", **books)
    ] == [
        (1, 6, 0, 6, 1),
        (2, 0, 2, 4, 1),
        (3, 0, 4, 0, 0),
        (4, 0, 0, 0, 0),
        (5, 0, 0, 0, 1),
        (6, 0, 0, 0, 1),
        (7, 0, 0, 0, 0),
    ]


def test_conflicting_keys(result):
    books = {
        "receipts": [
            ("REC 1", "Alba", 1, 5),
            ("REC 1", None, 1, 6),
            ("REC 2", "ALBA", 2, 5),
        ],
        "applications": [
            (f"REC {n}", "F A", f"2024-01-01 00:00:00.00000{n}") for n in (1, 2)
        ],
        "receivables": [("REC 1", "9"), ("REC 2", "9"), ("REC 2", "9.0")],
        "ledger": [
            (entry, "Bank", "R", None, credit) for credit, entry in enumerate("987")
        ],
    }
    assert result("conflicting_keys", **books) == [
        ("invoice_customer", "A", 2, 4),
        ("invoice_date", "A", 2, 2),
        ("receipt_payment", "1", 2, 2),
        ("reference_customer", "R", 2, 8),
    ]


def test_amount_match_suggestions(result):
    timestamps = ["2024-06-29 12:00", "2024-06-29 12:00:01", "2024-01-01 11:59", None]
    books = {
        "receipts": [("REC 1", "Alba", 1, 5), ("REC 2", "has no invoice date", 2, 5)],
        "applications": [
            ("REC 1", "F A", "2023-01-01"),
            ("REC 1", "F B", "2024-01-01 12:00"),
        ],
        "ledger": [
            ("7", "Bank", "R", paid_at, 5)
            for paid_at in [*timestamps, *["2024-01-01 12:00"] * 2]
        ]
        + [("7", "Bank", "R", "2024-01-02", "5.01")],
    }
    noon = datetime(2024, 1, 1, 12)
    assert result("amount_match_suggestions", **books) == [
        ("1", 5, noon, 5, "R", noon, 3)
    ]


def test_time_to_cash(result):
    books = make_paid_invoice_books(
        (None, [("2024-01-01 18:00", 0), ("2024-01-01 09:00", 5), ("2024-01-02", -5)]),
        (None, [("2024-01-06", None), ("2024-01-05", 5)]),
        (None, [("2024-01-01", 0), ("2024-01-09", 5)]),
        (None, [("2024-01-01", 0), (None, 5)]),
        (None, [("2024-01-11", 5)]),
    )
    assert result("time_to_cash", **books) == [
        ("Bank", 0, 4, 1, 0, 0.75),
        ("Bank", 5, 3, 0, 1, 0.75),
        ("Bank", 8, 2, 1, 0, 0.375),
        ("Bank", 10, 1, 0, 1, 0.375),
    ]


def test_unrepeated_full_report(result):
    books = {
        "receipts": [("REC 1", "Alba", 1, 30)],
        "applications": [("REC 1", "F A", "2024-01-01"), ("REC 1", "F A", None)],
        "receipt_details": [("REC 1", "F A", None, "2024-01-11", 10)],
    }
    assert result("full_report", **books) == [
        ("Alba", "1", 40, 30, None, "A", None, 5.0, -10)
    ]
    deduplicated_rows = result("unrepeated_full_report", **books)
    assert deduplicated_rows == [("Alba", "1", 10, 30, None, "A", None, 5.0, 20)]


def test_repair_books(result, spark, tmp_path):
    books = make_paid_invoice_books(*[("2024-01-01", [("2024-01-11", 10)])] * 4)
    books["ledger"].append(books["ledger"][0])
    books["receipts"][1] = ("REC 2", "ALBA ", 2, 100)
    books["receivables"][2] = ("rec 003", "3")
    books["receipt_details"] = [
        ("REC 4", "F I4", f"2024-01-0{day}", None, 1) for day in (7, 6)
    ]
    del books["applications"][3]
    assert result("repair_books", **books) == [
        ("I1", "changed", "Alba", "Alba", 40, 10, 10.0, 10.0),
        ("I2", "same", "ALBA ", "Alba", 10, 10, 10.0, 10.0),
        ("I3", "added", None, "Alba", None, 10, None, 10.0),
        ("I4", "added", None, "Alba", None, 10, None, 5.0),
    ]
    change_log_df = run_repairs(
        spark, get_table_locations(str(tmp_path)), f"{tmp_path}/out"
    ).change_log
    assert collect_sorted_values(change_log_df, "repair", "source", "src_row") == [
        ("customer_name", "receipts", 2),
        ("missing_application", "applications", 4),
        ("receipt_label", "receivables", 3),
        ("repeated_row", "ledger", 5),
    ]
    changes = collect_sorted_values(change_log_df, "old_values", "new_values")
    assert ('{"customer":"ALBA "}', '{"customer":"Alba"}') in changes
