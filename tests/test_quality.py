"""Tests for data quality checks that have no reference SQL query."""

import unicodedata
from collections import Counter

from pyspark.sql.functions import col, lit, when

from duetrail.quality.deliveries import publish_deduplicated
from duetrail.quality.keys import conflicting_keys, find_heavy_hitters
from duetrail.quality.queries import approx_heavy_keys, customer_name_variants
from duetrail.sources.exports import read_exports
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import read_published
from tests.support.books import FIELDS, read_rows
from tests.support.compare import (
    assert_same_rows,
    defined_rows,
    collect_rows,
    collect_sorted_values,
)


def _assert_heavy_keys(actual, key_name, values):
    counts = Counter(value for value in values if value is not None)
    n = counts.total()
    reported = {row["key_value"]: row for row in actual if row["key_name"] == key_name}
    assert {
        value for value, count in counts.items() if count >= 0.002 * n
    } <= reported.keys()
    for value, row in reported.items():
        assert row["n_total"] == n and counts[value] >= 0.001 * n
        assert abs(row["est_rows"] - counts[value]) <= 0.001 * n


def test_heavy_keys(spark, data_dir):
    actual = collect_rows(approx_heavy_keys(spark, data_dir))
    key_columns = {
        "ledger": ["payment_ref", "entry_id"],
        "applications": ["receipt_no", "invoice_no"],
        "receipts": ["customer"],
    }
    for table, columns in key_columns.items():
        for column in columns:
            values = [row[column] for row in defined_rows(data_dir, f"kept_{table}")]
            _assert_heavy_keys(actual, f"{table}.{column}", values)


def test_heavy_keys_when_cardinality_exceeds_sketch_capacity(many_receipts):
    bucket = col("src_row") % 2_000
    customer = (
        when(bucket < 4, "just enough")
        .when(bucket == 4, "too rare")
        .when(bucket < 700, "")
    )
    df = many_receipts.withColumn("customer", customer.otherwise(col("customer")))
    actual = collect_rows(find_heavy_hitters(Sources(*[df] * 4)))
    _assert_heavy_keys(
        actual, "receipts.customer", df.select("customer").toArrow()[0].to_pylist()
    )
    assert len(actual) == 2


def test_name_variants(spark, data_dir):
    counts = Counter(row["customer"] for row in read_rows(data_dir, "receipts"))
    del counts[None]

    def normalize(name):
        decomposed = unicodedata.normalize("NFKD", name).lower()
        return "".join(
            char for char in decomposed if char.isalpha() or char.isdecimal()
        )

    expected = []
    for name, n_rows in counts.items():
        variants = (
            [other for other in counts if normalize(other) == normalize(name)]
            if normalize(name)
            else [name]
        )
        canonical = min(variants, key=lambda other: (-counts[other], other))
        expected.append((name, normalize(name), canonical, n_rows, len(variants)))
    actual = customer_name_variants(spark, data_dir)
    assert collect_sorted_values(actual, *actual.columns) == sorted(expected)


def test_publish_deduplicated_keeps_first_occurrence(spark, awkward_dir, tmp_path):
    publish_deduplicated(read_exports(spark, awkward_dir), str(tmp_path))
    for name, fields in FIELDS.items():
        rows_desc = sorted(
            read_rows(awkward_dir, name), key=lambda row: -row["src_row"]
        )
        first_by_key = {tuple(row[field] for field in fields): row for row in rows_desc}
        assert_same_rows(
            read_published(spark, str(tmp_path), name), first_by_key.values()
        )


def test_conflict_check_avoids_cross_join_of_customers_and_entries_on_hot_receipt(
    many_receipts,
):
    n = 20_000
    df = many_receipts.where(col("src_row") < n).withColumn("receipt_no", lit("0003"))
    actual = (
        conflicting_keys(Sources(*[df] * 4))
        .groupBy("kind", "n_values", "n_rows")
        .count()
    )
    assert collect_sorted_values(actual, *actual.columns) == [
        ("invoice_customer", n, n**2, n),
        ("receipt_customer", n, n, 1),
        ("reference_customer", n, n**2, n),
    ]
