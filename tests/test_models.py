"""Tests for the models: holdout accuracy, no look-ahead leakage, and edge-case handling."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from operator import itemgetter
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from duetrail.models import queries
from duetrail.models.days import predict_later_invoices
from duetrail.models.forecast import forecast_collections, compute_seasonal_factors
from duetrail.models.segments import segment_customers
from duetrail.plans.queries import invoice_rollup
from duetrail.sources.exports import read_exports
from duetrail.sources.storage import materialize
from tests.support.books import read_rows, write_books
from tests.support.compare import (
    assert_same_rows,
    defined_rows,
    collect_rows,
    collect_sorted_values,
)

CUTOFF = datetime(2024, 7, 1)


def test_predicted_days_beat_median_baseline(spark, larger_sample_dir):
    invoices = defined_rows(larger_sample_dir, "invoice_rollup")
    dated_invoices = [row for row in invoices if row["invoiced_at"]]
    examples = [row for row in dated_invoices if row["days_outstanding"] is not None]
    baseline = median(
        row["days_outstanding"] for row in examples if row["invoiced_at"] < CUTOFF
    )
    predictions = collect_rows(
        queries.predict_days_outstanding(spark, larger_sample_dir)
    )
    holdout = [row for row in examples if row["invoiced_at"] >= CUTOFF]
    columns = ("invoice_no", "customer", "invoiced_at")
    assert collect_sorted_values(predictions, *columns) == collect_sorted_values(
        holdout, *columns
    )
    error = median(
        abs(row["predicted_days"] - row["actual_days"]) for row in predictions
    )
    assert error <= 0.6 * median(
        abs(baseline - row["actual_days"]) for row in predictions
    )


def test_predicted_days_do_not_leak_future_labels(spark, awkward_dir):
    rollup = materialize(invoice_rollup(spark, awkward_dir))
    shift = when(col("invoiced_at").cast("date") >= CUTOFF.date(), 500).otherwise(0)
    shifted_rollup = rollup.withColumn(
        "days_outstanding", col("days_outstanding") + shift
    )
    predictions, shifted_predictions = (
        collect_sorted_values(
            predict_later_invoices(df, CUTOFF.date()), "invoice_no", "predicted_days"
        )
        for df in (rollup, shifted_rollup)
    )
    assert predictions == shifted_predictions and all(
        math.isfinite(days) for _, days in predictions
    )
    untrained_predictions = predict_later_invoices(rollup, date(2000, 1, 1))
    assert set(collect_sorted_values(untrained_predictions, "predicted_days")) == {
        (None,)
    }


def test_reversal_risk_has_high_auc_and_is_calibrated(spark, larger_sample_dir):
    predictions = queries.reversal_risk(spark, larger_sample_dir).toArrow()
    risk = predictions["risk"].to_numpy()
    is_reversed = predictions["reversed"].to_numpy()
    auc = np.sign(risk[is_reversed][:, None] - risk[~is_reversed]).mean() / 2 + 0.5
    assert auc >= 0.85
    assert abs(risk.mean() - is_reversed.mean()) <= 0.01


@pytest.mark.parametrize("cutoff", [CUTOFF, datetime(2000, 1, 1)])
def test_reversal_examples_match_report_detail(spark, awkward_dir, cutoff):
    detail = defined_rows(awkward_dir, "direct_report_detail")
    expected = []

    def min_non_null(rows, column):
        return min(
            (row[column] for row in rows if row[column] is not None), default=None
        )

    for payment_ref in {row["payment_ref"] for row in detail if row["credit"]}:
        rows = [row for row in detail if row["payment_ref"] == payment_ref]
        credited_at = min_non_null(
            [row for row in rows if row["credit"] > 0], "paid_at"
        )
        if credited_at and credited_at >= cutoff:
            customer_and_account = min_non_null(rows, "customer"), min_non_null(
                rows, "account_name"
            )
            expected.append(
                (
                    payment_ref,
                    *customer_and_account,
                    credited_at,
                    min_non_null(rows, "credit") < 0,
                )
            )
    predictions = queries.reversal_risk(spark, awkward_dir, cutoff.date())
    scored_rows = collect_sorted_values(predictions, *predictions.columns)
    assert [row[:-1] for row in scored_rows] == sorted(expected)
    assert all(0 <= row[-1] <= 1 for row in scored_rows)


def test_segments_are_compact_and_ordered(spark, larger_sample_dir):
    segments = queries.customer_segments(spark, larger_sample_dir).toArrow().to_pandas()
    features = np.column_stack(
        [segments.mean_days, segments.spread_days, np.log(segments.n_invoices)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments.segment.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert segments.n_invoices.min() == 3 and (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_identical_customers_form_one_segment(spark):
    rows = [
        (name, days)
        for name in ("a", "b", None)
        for days in (-5.0, 0.0, 365.0, 900.0, None)
    ]
    indicator = spark.createDataFrame(rows, "customer string, days_outstanding double")
    actual = segment_customers(indicator)
    expected = [dict(zip(actual.columns, (name, 4, 182.5, 182.5, 1))) for name in "ab"]
    assert_same_rows(actual, expected)


def test_forecast_is_no_worse_than_trailing_mean_baseline(spark, larger_sample_dir):
    weekly_credits = Counter()
    for line in read_rows(larger_sample_dir, "ledger"):
        if None not in (line["account_name"], line["paid_at"], line["credit"]):
            week = (line["paid_at"].date() - queries.FORECAST_START).days // 7
            weekly_credits[line["account_name"], week] += line["credit"]
    forecast = collect_rows(
        queries.weekly_collections_forecast(spark, larger_sample_dir)
    )
    assert len(forecast) == 8 * len(
        {account for account, week in weekly_credits if week < 0}
    )
    error = baseline_error = 0
    for row in forecast:
        account, week = (
            row["account_name"],
            (row["week_start"] - queries.FORECAST_START).days / 7,
        )
        assert row["actual_credit"] == weekly_credits[account, week]
        error += abs(row["forecast_credit"] - float(row["actual_credit"]))
        trailing_total = sum(
            weekly_credits[account, past_week] for past_week in range(-26, 0)
        )
        baseline_error += abs(float(trailing_total) / 26 - float(row["actual_credit"]))
    assert error <= baseline_error


def test_forecast_does_not_leak_future_data(spark, data_dir):
    ledger = read_exports(spark, data_dir).ledger
    start = date(2024, 9, 2)
    history = ledger.where(col("paid_at").cast("date") < start)
    assert_same_rows(
        *(
            forecast_collections(df, start).drop("actual_credit")
            for df in (ledger, history)
        )
    )


def test_seasonal_factors_require_full_history():
    history = dict.fromkeys(range(-79, 0), 10.0) | dict.fromkeys(range(-52, -40), 15.0)
    assert compute_seasonal_factors(history, 4) == pytest.approx([1.3, 1.4, 1.5, 1.5])
    assert compute_seasonal_factors(
        {week: history[week] for week in range(-60, 0)}, 2
    ) == [1, 1]
    assert compute_seasonal_factors({}, 2) == [1, 1]


def test_injected_anomalies_are_detected_against_per_customer_baseline(spark, tmp_path):
    rng = random.Random(6)
    tables = {"receipts": [], "applications": [], "receivables": [], "ledger": []}

    def add_collection(invoice, customer, days, payment, credits):
        receipt_no = str(len(tables["receipts"]))
        paid_at = datetime(2024, 1, 1) + timedelta(days=days)
        tables["receipts"].append((f"REC {receipt_no}", customer, None, payment))
        tables["applications"].append(
            (f"REC {receipt_no}", f"F {invoice}", "2024-01-01")
        )
        tables["receivables"].append((f"REC {receipt_no}", receipt_no))
        tables["ledger"].append((receipt_no, "Cheques", receipt_no, "2024-01-01", 0))
        tables["ledger"] += [
            (None, "Cheques", receipt_no, paid_at, credit) for credit in credits
        ]

    for n in range(40):
        for customer, days, base_amount in [("fast", 10, 100), ("slow", 120, 50_000)]:
            amount = round(base_amount * rng.uniform(0.7, 1.3))
            add_collection(
                f"{customer} {n}",
                customer,
                days + rng.randrange(-6, 7),
                amount,
                [amount],
            )
    add_collection("days", "fast", 120, 100, [100])
    add_collection("amount", "fast", 10, 50_000, [50_000])
    add_collection("gap", "slow", 120, 5_000, [50_000])
    add_collection("reversal", "slow", 120, 50_000, [50_000, -50_000])

    anomalies = collect_rows(
        queries.unusual_collections(spark, write_books(tmp_path, **tables))
    )
    assert collect_sorted_values(anomalies, "invoice_no", "reason") == [
        (reason, reason) for reason in ("amount", "days", "gap", "reversal")
    ]
    assert [
        row["review_rank"] for row in sorted(anomalies, key=itemgetter("score"))
    ] == [4, 3, 2, 1]
