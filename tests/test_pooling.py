"""Tests that pooling catch-all references preserves results and keeps their cost linear."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from duetrail.analysis.periods import compute_daily_balance
from duetrail.analysis.summaries import compute_days_percentiles
from duetrail.audit.credits import apportioned_indicator
from duetrail.operators import joins
from duetrail.plans import pooling, rollup
from duetrail.plans.indicator import full_indicator
from duetrail.plans.preparation import read_prepared
from duetrail.sources.schemas import ALL_SOURCES, Sources
from tests.support.compare import defined_rows, collect_rows, collect_sorted_values

N = 50_000


@pytest.fixture
def every_repeated_key_pooled(monkeypatch):
    monkeypatch.setattr(joins, "ESTIMATE_STRIDE", 1)
    monkeypatch.setattr(pooling, "BUSY_KEY_LINES", 1)


def make_catch_all_books(spark, **overrides):
    """Build sources in which every row shares one catch-all payment reference.

    Invoice k and credit k have the same time of day, so k credits have an earlier time of day.
    """
    df = spark.range(N).selectExpr(
        "id AS src_row",
        *(
            f"CAST(id AS STRING) AS {key}"
            for key in ("receipt_no", "invoice_no", "entry_id")
        ),
        *(
            f"'VARIOS' AS {name}"
            for name in ("payment_ref", "customer", "account_name")
        ),
        "CAST(1 AS DECIMAL(18, 2)) AS payment",
        "payment AS credit",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL '1.700001' SECOND AS invoiced_at",
        "invoiced_at + INTERVAL 10 DAYS AS paid_at",
        "paid_at AS value_date",
    )
    return Sources(
        *[df.withColumns({name: expr(sql) for name, sql in overrides.items()})] * 5
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_catch_all_reference_yields_one_row_per_invoice(request, session):
    totals = rollup.compute_traced_totals(
        make_catch_all_books(request.getfixturevalue(session)), ["paid_time"]
    )
    is_correct = col("amount_days") == 10 * N - col("invoice_no").cast("int")
    assert tuple(totals.agg(count("*"), count_if(is_correct)).first()) == (N, N)


@pytest.mark.parametrize("grain", ["paid_at", "paid_on"])
def test_payment_time_and_date_grains_do_not_fan_out_links(spark, grain):
    sources = make_catch_all_books(
        spark, paid_at="paid_at + src_row % 900 * INTERVAL 1 DAY"
    )
    assert rollup.compute_pooled_totals(sources, [grain]).sums.count() == N


def test_percentiles_with_catch_all_reference(spark):
    sources = make_catch_all_books(spark, paid_at="paid_at - INTERVAL 1 SECOND")
    actual = collect_sorted_values(
        compute_days_percentiles(sources), "n_rows", "p50_days", "p90_days"
    )
    assert actual == [(N * N, 9, 10)] * 2


def test_daily_balance_with_catch_all_reference(spark):
    balance = compute_daily_balance(make_catch_all_books(spark))
    actual = collect_sorted_values(
        balance, "balance_date", "outstanding", "n_open_invoices"
    )
    assert actual == [
        (date(2024, 1, d), N * N * (d < 11), N * (d < 11)) for d in range(1, 12)
    ]


def test_apportioning_with_catch_all_reference(spark):
    apportioned = apportioned_indicator(
        make_catch_all_books(spark, credit=f"CAST({N} AS DECIMAL(18, 2))")
    )
    error = F.abs(col("days_outstanding") - 10 + col("invoice_no").cast("int") / N)
    assert tuple(
        apportioned.agg(count_if(error < 1e-9), F.sum("collected")).first()
    ) == (N, N * N)


@pytest.mark.parametrize(
    "entries", ["'deposit'", "explode(array('deposit', receipt_no))"]
)
def test_apportioning_deposit_avoids_cross_join_of_references_and_invoices(
    spark, entries
):
    credit = f"CAST(IF(entry_id = 'deposit', {N}, 0) AS DECIMAL(18, 2))"
    sources = make_catch_all_books(spark, entry_id=entries, payment_ref="receipt_no")
    sources = sources.transform(lambda df: df.withColumn("credit", expr(credit)))
    error = F.abs(col("days_outstanding") - 10 + col("invoice_no").cast("int") / N)
    aggs = count_if(error < 1e-9), F.sum("collected"), F.sum("n_credits")
    assert tuple(apportioned_indicator(sources).agg(*aggs).first()) == (N, N * N, N * N)


def test_catch_all_invoice_avoids_cross_join_of_links_and_details(spark):
    sources = make_catch_all_books(
        spark, invoice_no="''", payment_ref="CAST(NULL AS STRING)"
    )
    assert rollup.compute_all_partials(sources).count() < 40 * N
    (invoice,) = collect_rows(full_indicator(sources))
    assert invoice["invoice_total"] == N**3
    assert invoice["days_outstanding"] == pytest.approx(
        10 - (N - 1) / (2 * N), abs=1e-12
    )


@pytest.mark.usefixtures("every_repeated_key_pooled")
def test_indicator_plan_limits_shuffles_and_scans_without_broadcasts(
    shuffling_spark, sample_dir
):
    indicator = full_indicator(read_prepared(shuffling_spark, sample_dir, ALL_SOURCES))
    plan = indicator._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 15
    assert len(re.findall(r"FileScan parquet \[[^]]*payment_ref", plan)) == 3
