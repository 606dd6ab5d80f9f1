"""Tests that the audit trail reconciles with the report and its cost scales with its row count."""

from pyspark.sql.functions import col, count, count_if, when

from duetrail.audit.trail import audit_trail
from duetrail.plans.preparation import read_prepared
from duetrail.sources.schemas import ALL_SOURCES
from tests.support.compare import assert_same_rows, defined_rows
from tests.test_pooling import N, make_catch_all_books


def test_trail_for_selected_invoices_matches_filtered_full_trail(spark, awkward_dir):
    full_trail = defined_rows(awkward_dir, "invoice_audit_trail")
    selected_invoices = sorted({row["invoice_no"] for row in full_trail})[::3]
    trail = audit_trail(
        read_prepared(spark, awkward_dir, ALL_SOURCES), selected_invoices
    )
    assert_same_rows(
        trail, [row for row in full_trail if row["invoice_no"] in selected_invoices]
    )


def test_trail_for_catch_all_invoice_does_not_materialize_detail(spark):
    overrides = {
        "payment_ref": "CAST(NULL AS STRING)",
        "exported_on": "DATE '2024-02-01'",
    }
    sources = make_catch_all_books(spark, invoice_no="''", **overrides)
    # A pair counts one day less when the detail row's time of day is earlier than the application's.
    # Application k is in k such pairs, and detail row k is in N - 1 - k.
    src_row = col("src_row")
    n_short_pairs = when(col("role") == "credit", N - 1 - src_row).otherwise(src_row)
    is_correct = (col("amount_days") == N * (10 * N - n_short_pairs)) & (
        col("times_used") == N * N
    )
    n_rows, n_correct = (
        audit_trail(sources).agg(count("*"), count_if(is_correct)).first()
    )
    assert n_rows == n_correct == 5 * N
