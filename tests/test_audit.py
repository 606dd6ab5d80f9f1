"""Tests for audit controls: ledger reconciliation and results with no reference SQL."""

import random
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duetrail.audit import queries
from duetrail.audit.credits import find_overcounted_credits
from duetrail.sources.schemas import Sources
from tests.support.books import FIELDS, read_rows, write_books
from tests.support.compare import (
    assert_same_rows,
    defined_rows,
    collect_rows,
    collect_sorted_values,
)


def test_apportioned_and_unclaimed_credits_sum_to_ledger_total(spark, data_dir):
    apportioned = (
        queries.apportioned_indicator(spark, data_dir)
        .agg(F.sum("collected"))
        .first()[0]
    )
    unclaimed = (
        queries.unclaimed_credits(spark, data_dir).agg(F.sum("credit")).first()[0]
    )
    assert apportioned + unclaimed == sum(
        line["credit"] or 0 for line in read_rows(data_dir, "ledger")
    )


def test_reversal_pairs_match_sequential_lifo_reference(spark, data_dir):
    ledger = [line for line in read_rows(data_dir, "ledger") if line["credit"]]
    matchable_lines = [
        line for line in ledger if None not in (line["payment_ref"], line["paid_at"])
    ]
    open_credits, matches = defaultdict(list), {}
    for line in sorted(
        matchable_lines, key=lambda line: (line["paid_at"], line["src_row"])
    ):
        stack = open_credits[line["payment_ref"], abs(line["credit"])]
        if line["credit"] > 0:
            stack.append(line)
        elif stack:
            credit = stack.pop()
            days = (line["paid_at"] - credit["paid_at"]).days
            matches[line["src_row"]] = dict(
                cancelled_row=credit["src_row"], days_to_reverse=days
            )
    expected = [
        {name: line[name] for name in ("src_row", "payment_ref", "paid_at", "credit")}
        | matches.get(line["src_row"], dict(cancelled_row=None, days_to_reverse=None))
        for line in ledger
        if line["credit"] < 0
    ]
    assert matches
    assert_same_rows(queries.reversal_pairs(spark, data_dir), expected)


def test_split_payments_match_hand_computed_values(spark, tmp_path):
    input_dir = write_books(
        tmp_path,
        receipts=[
            ("REC 1", "two cheques taken in together", 1, 300),
            ("REC 2", "same amount as receipt 3, but no evidence", 2, 50),
            ("REC 3", "cash in its own entry", 3, 50),
            ("REC 4", "one note of a shared entry, in instalments", 4, 70),
            ("REC 5", "its cheque bounced", 5, 40),
            {"receipt_label": "REC 6", "payment": 9, "exported_on": date(2025, 1, 6)},
        ],
        receivables=[("REC 3", "30")],
        ledger=[
            ("10", "Cheques", "A", "2024-02-01", 0),
            ("10", "Cheques", "B", "2024-02-01", None),
            ("90", "Cheques", "A", "2024-03-01", 100),
            ("91", "Cheques", "B", "2024-04-01", 200),
            ("30", "Caja", None, "2024-02-01", 50),
            ("40", "Notas", "C", "2024-02-01", 30),
            ("92", "Notas", "C", "2024-03-01", 40),
            ("40", "Notas", "D", "2024-02-01", 9),
            ("50", "Cheques", "E", "2024-02-01", 40),
            ("93", "Cheques", "E", "2024-02-03", -40),
        ],
    )
    columns = ("receipt_no", "ledger_row", "n_credits", "basis")
    within_max_delay = collect_sorted_values(
        queries.split_payment_matching(spark, input_dir, max_delay=189), *columns
    )
    assert within_max_delay == [
        ("1", 3, 2, "same_intake"),
        ("1", 4, 2, "same_intake"),
        ("3", 5, 1, "own_entry"),
        ("4", 6, 2, "same_instrument"),
        ("4", 7, 2, "same_instrument"),
    ]
    all_matches = collect_sorted_values(
        queries.split_payment_matching(spark, input_dir), *columns
    )
    assert all_matches == [*within_max_delay, ("6", 8, 1, "same_instrument")]


def _validate_matches(spark, data_dir) -> dict:
    """Assert the split-payment matching invariants and return each receipt's ledger rows."""
    controls = {
        row["receipt_no"]: row
        for row in defined_rows(data_dir, "receipt_payment_control")
    }
    unclaimed = {
        row["src_row"]: row["credit"]
        for row in defined_rows(data_dir, "unclaimed_credits")
    }
    matches = defaultdict(list)
    for row in collect_rows(queries.split_payment_matching(spark, data_dir)):
        matches[row["receipt_no"]].append(row["ledger_row"])
    for receipt_no, ledger_rows in matches.items():
        assert controls[receipt_no]["status"] == "no_credit"
        assert (
            sum(unclaimed.pop(ledger_row) for ledger_row in ledger_rows)
            == controls[receipt_no]["payment"]
        )
    return matches


def test_split_payments_use_each_credit_once_when_amounts_tie(spark, awkward_dir):
    assert _validate_matches(spark, awkward_dir)


def test_split_payments_recover_held_out_links(spark, larger_sample_dir, tmp_path):
    ground_truth = defaultdict(set)
    for row in defined_rows(larger_sample_dir, "traced_credits"):
        ground_truth[row["receipt_no"]].add(row["credit_row"])
    controls = defined_rows(larger_sample_dir, "receipt_payment_control")
    balanced = sorted(
        row["receipt_no"] for row in controls if row["status"] == "balanced"
    )
    held_out = set(
        random.Random(0).sample([n for n in balanced if len(ground_truth[n]) > 1], 300)
    )
    receivables = defined_rows(larger_sample_dir, "kept_receivables")
    removed_rows = {
        row["src_row"] for row in receivables if row["receipt_no"] in held_out
    }
    tables = {name: read_rows(larger_sample_dir, name) for name in FIELDS}
    tables["receivables"] = [
        row for row in tables["receivables"] if row["src_row"] not in removed_rows
    ]

    matches = _validate_matches(spark, write_books(tmp_path, **tables))
    is_correct = [
        set(matches[receipt_no]) == ground_truth[receipt_no]
        for receipt_no in held_out & matches.keys()
    ]
    assert sum(is_correct) >= 0.9 * len(held_out)
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_overcounted_credits_avoid_join_explosion_on_skewed_entry(many_receipts):
    skewed_df = many_receipts.where("src_row < 20000").withColumn(
        "entry_id", lit("deposit")
    )
    grouped = find_overcounted_credits(Sources(*[skewed_df] * 4)).groupBy(
        "times_counted", "n_invoices", "n_receipts"
    )
    assert [tuple(row) for row in grouped.count().collect()] == [(20_000,) * 4]
