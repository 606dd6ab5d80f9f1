"""Incrementally update each invoice's collected total and days outstanding from the ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from duetrail.functions.money import TOTAL_TYPE, total, weighted_days
from duetrail.functions.times import TIMESTAMP_TYPE
from duetrail.operators.joins import semi_join, union_all
from duetrail.operators.screens import bloom_filter_rows
from duetrail.plans.linking import (
    PersistFn,
    filter_credit_lines,
    filter_invoiced_applications,
)
from duetrail.plans.pooling import sum_credits
from duetrail.plans.preparation import derive_keys
from duetrail.plans.rollup import propagate_to_invoices, select_entry_lines
from duetrail.session import run_concurrently
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import COMPACT_CODEC, scratch_tables
from duetrail.sources.stores import AppendTable, UpsertTable
from duetrail.streaming.runner import StreamJob

_GRAIN = ["paid_time"]
_ENTRY = ["entry_id"]
_REFERENCE = ["payment_ref"]
_LINES_SCHEMA = "entry_id string, payment_ref string, line_row bigint"
_SUMS_SCHEMA = (
    f"payment_ref string, paid_time interval day to second, n_rows bigint, credit {TOTAL_TYPE}, "
    f"reversed {TOTAL_TYPE}, credit_day {TOTAL_TYPE}, last_paid_at {TIMESTAMP_TYPE}, n_sums int"
)
_INVOICES_SCHEMA = (
    f"invoice_no string, n_credits bigint, invoice_total {TOTAL_TYPE}, days_outstanding double, "
    f"last_paid_at {TIMESTAMP_TYPE}, amount_days {TOTAL_TYPE}"
)


class InvoiceDays(StreamJob):
    """Maintain the direct report's invoice totals from a ledger stream and three static exports.

    This is an incremental self-join of the ledger: one line links an entry to a payment reference,
    and others credit that reference, in either order. The job stores both sides, with the credits
    pre-aggregated, and adds only the delta to each invoice: new lines joined to all credits, and
    old lines joined to new credits. Every stored table is Bloom-filtered to the keys affected by
    the batch before it is shuffled. The joins drop the few false positives.
    """

    inputs = ("ledger",)

    def __init__(self, spark: SparkSession, folder: str, static_sources: Sources):
        """`static_sources` holds the prepared receipts, applications and receivables."""
        super().__init__(spark, folder)
        self._static = static_sources
        self._lines = AppendTable(spark, f"{folder}/reference_lines", _LINES_SCHEMA)
        self._sums = AppendTable(spark, f"{folder}/credit_sums", _SUMS_SCHEMA)
        self.table = UpsertTable(
            spark, f"{folder}/invoices", _INVOICES_SCHEMA, ["invoice_no"]
        )

    def transform(self, ledger: DataFrame) -> DataFrame:
        return derive_keys(ledger.where(col("payment_ref").isNotNull()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(COMPACT_CODEC) as persist:
            deltas = persist(
                self._new_credits(persist(batch_df), batch_id, persist).select(
                    "invoice_no",
                    col("n_rows").alias("n_credits"),
                    col("credit").alias("invoice_total"),
                    "last_paid_at",
                    "amount_days",
                )
            )
            invoices = (
                union_all([self.table.read(keys=deltas.select("invoice_no")), deltas])
                .groupBy("invoice_no")
                .agg(
                    F.sum("n_credits").alias("n_credits"),
                    total("invoice_total").alias("invoice_total"),
                    weighted_days("invoice_total").alias("days_outstanding"),
                    F.max("last_paid_at").alias("last_paid_at"),
                    total("amount_days").alias("amount_days"),
                )
            )
            self.table.merge(invoices, batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("amount_days")

    def _new_credits(
        self, batch_df: DataFrame, batch_id: int, persist: PersistFn
    ) -> DataFrame:
        static_sources = self._static
        lines = semi_join(
            select_entry_lines(batch_df),
            bloom_filter_rows(static_sources.receivables, batch_df, _ENTRY),
            _ENTRY,
        )
        sums = sum_credits(filter_credit_lines(batch_df), _REFERENCE, _GRAIN)
        new_lines, new_sums = run_concurrently(
            self.spark,
            [
                partial(self._lines.append, lines, batch_id),
                partial(self._sums.append, sums, batch_id),
            ],
        )
        old_lines = persist(
            bloom_filter_rows(self._lines.read(before=batch_id), new_sums, _REFERENCE)
        )
        lines = _union_with_tagged_references(new_lines, old_lines)
        all_sums = bloom_filter_rows(self._sums.read(), new_lines, _REFERENCE)
        sums = persist(
            _union_with_tagged_references(
                all_sums, bloom_filter_rows(new_sums, old_lines, _REFERENCE)
            )
        )
        all_receivables = static_sources.receivables.select(
            "receipt_no", "entry_id", "src_row"
        )
        receivables = persist(bloom_filter_rows(all_receivables, lines, _ENTRY))
        receipts = static_sources.receipts.select(
            "receipt_no", "customer", "payment", "src_row"
        )
        filter_tasks = [
            partial(persist, bloom_filter_rows(df, receivables, ["receipt_no"]))
            for df in (receipts, filter_invoiced_applications(static_sources))
        ]
        filtered_sources = Sources(
            *run_concurrently(self.spark, filter_tasks), receivables
        )
        return propagate_to_invoices(lines, sums, filtered_sources, _GRAIN).sums


def _union_with_tagged_references(*dfs: DataFrame) -> DataFrame:
    """Union the inputs, prefixing `payment_ref` with the input index so only equal indexes join."""
    return union_all(
        df.withColumn("payment_ref", concat(lit(f"{index} "), "payment_ref"))
        for index, df in enumerate(dfs)
    )
