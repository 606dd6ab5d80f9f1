"""Tests that each join salts keys skewed on both sides and returns the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, when
from duetrail.operators import joins
from duetrail.plans import linking, recovery
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import materialize
from tests.support.compare import defined_rows
from tests.test_executor_loss import simulate_executor_loss
from tests.test_operators import fingerprint, largest_task_share

N_LEFT, N_RIGHT, N_MISSES = 50_000, 400, 7
# Each join step takes the left DataFrame and a Sources holding the right side.
STEPS = {
    "entries": lambda left, sources: linking.attach_entries(
        Sources(left, None, sources.receivables)
    ),
    "invoices": linking.attach_invoices,
    "references": linking.attach_references,
    "credits": linking.attach_credits,
    "detail_payments": recovery.attach_detail_payments,
    "detail_invoices": recovery.attach_detail_invoices,
}
LEFT_COLUMNS = {
    "invoices": (*linking.RECEIPT_COLUMNS, "entry_id"),
    "references": linking.LINK_COLUMNS,
}
SALTING_QUERIES = (
    "full_report_detail",
    "full_report_unmatched_entries",
    "full_report_unmatched_invoices",
    "direct_report_detail",
    "recover_invoices",
    "overcounted_credits",
    "apportioned_indicator",
    "invoice_audit_trail",
)


def make_skewed_rows(spark, n_skewed: int, n_others: int = 0):
    """Build prepared rows in one file. The first `n_skewed` share all join keys; the rest have unique or null keys."""
    key_expr = f"CASE WHEN id < {n_skewed} THEN '0003' WHEN id % 2 = 0 THEN CAST(id AS STRING) END"
    df = spark.range(n_skewed + n_others, numPartitions=1).selectExpr(
        "id AS src_row",
        *(
            f"{key_expr} AS {name}"
            for name in ("receipt_no", "invoice_no", "entry_id", "payment_ref")
        ),
        *(
            f"CAST(id % 50 AS STRING) AS {name}"
            for name in ("customer", "account_name")
        ),
        "CAST(receipt_no AS BIGINT) AS internal_id",
        *(
            f"CAST(id + 1 AS DECIMAL(18, 2)) AS {name}"
            for name in ("payment", "credit")
        ),
    )
    timestamp_columns = ("invoiced_at", "paid_at", "value_date", "document_date")
    return materialize(
        df.withColumns(
            dict.fromkeys(timestamp_columns, expr("TIMESTAMP_NTZ '2024-01-01'"))
        )
    )


@pytest.fixture(scope="module")
def sides(spark):
    return make_skewed_rows(spark, N_LEFT, N_MISSES), make_skewed_rows(spark, N_RIGHT)


@pytest.mark.parametrize("step", STEPS)
def test_key_skewed_on_both_sides_is_spread_across_tasks(sides, step, monkeypatch):
    left = sides[0].select(*LEFT_COLUMNS.get(step, linking.REFERENCE_COLUMNS))
    sources = Sources(*[sides[1]] * 5)
    joined = STEPS[step](left, sources)
    per_task = joined.withColumn("task", spark_partition_id()).groupBy("task")
    _, counts, hashes = zip(
        *per_task.agg(count("*"), F.sum(F.hash(*joined.columns))).collect()
    )
    assert max(counts) < 0.25 * sum(counts)
    assert sum(counts) == N_LEFT * N_RIGHT + N_MISSES * (step != "credits")
    monkeypatch.setattr(joins, "HEAVY_ROWS", 10**18)
    assert STEPS[step](left, sources).agg(F.sum(F.hash("*"))).first()[0] == sum(hashes)


@pytest.mark.parametrize(
    "left, n_left, n_right",
    [
        (["0 AS key", "id AS tag"], 400, 50_000),
        (["0 AS key", "id DIV 50000 AS tag"], 50_000, 400),
        (["1 AS key", "id AS tag"], 500_000, 1),
        (["IF(id = 0, 0, NULL) AS key", "id AS tag"], 500_000, 1),
    ],
    ids=["few left rows", "equal left rows", "no right rows", "null keys"],
)
def test_salted_join_spreads_skew_without_duplicating_unmatched_rows(
    spark, left, n_left, n_right
):
    left = materialize(spark.range(n_left, numPartitions=1).selectExpr(*left))
    right = materialize(spark.range(n_right).selectExpr("0L AS key", "id AS src_row"))
    joined = joins.join_salted(left, right, ["key"], "left")
    assert largest_task_share(joined, "tag", "src_row") < 0.3
    simulate_executor_loss(spark)
    assert fingerprint(joined) == fingerprint(left.join(right, "key", "left"))


def test_links_without_reference_do_not_join_other_deposit_lines(spark, sides):
    ledger = make_skewed_rows(spark, 200_000)
    ledger = ledger.withColumn(
        "payment_ref", when(col("src_row") >= 2, col("payment_ref"))
    )
    links = sides[0].select(*linking.LINK_COLUMNS)
    unmatched = linking.find_links_without_reference(links, Sources(ledger=ledger))
    assert unmatched.columns == list(linking.REFERENCE_COLUMNS)
    assert unmatched.count() == 2 * N_LEFT + N_MISSES
