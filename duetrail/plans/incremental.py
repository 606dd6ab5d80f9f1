"""Incrementally update the stored full indicator as new and late-arriving export rows are delivered."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, struct, when

from duetrail.functions.money import days_approx_equal
from duetrail.operators.joins import union_all
from duetrail.operators.screens import (
    with_bloom_flag,
    bloom_semi_join,
    bloom_filter_rows,
)
from duetrail.plans.indicator import INDICATOR_TYPES, full_indicator
from duetrail.plans.linking import PersistFn
from duetrail.plans.preparation import prepare_exports
from duetrail.session import run_concurrently
from duetrail.sources.schemas import ALL_SOURCES, Sources, to_ddl, get_source_schema
from duetrail.sources.storage import COMPACT_CODEC, materialize, scratch_tables
from duetrail.sources.stores import AppendTable, UpsertTable

_INVOICE_KEY = ["invoice_no"]


def split_deliveries(exports: Sources, cutoffs: Sequence[date]) -> Iterator[Sources]:
    """Split exports by `exported_on` into one batch per inclusive cutoff, plus the remainder."""
    for start, end in pairwise([None, *cutoffs, None]):
        after_start = lit(True) if start is None else col("exported_on") > start
        on_or_before_end = lit(True) if end is None else col("exported_on") <= end
        yield exports.where(after_start & on_or_before_end)


def find_affected_invoices(
    history: Sources, delivered: Sources, persist: PersistFn = materialize
) -> DataFrame:
    """Return the invoices reachable from a delivered row by any join. Both inputs must be prepared.

    The keys found at each step are persisted and used to Bloom-filter the history before the shuffle.
    """

    def persist_distinct_keys(key: str, *tables: DataFrame) -> DataFrame:
        return persist(
            union_all(table.select(key) for table in tables).dropna().distinct()
        )

    affected_lines = bloom_semi_join(history.ledger, delivered.ledger, ["payment_ref"])
    entry_keys = persist_distinct_keys("entry_id", delivered.ledger, affected_lines)
    receivables = bloom_semi_join(history.receivables, entry_keys, ["entry_id"])
    receipt_keys = persist_distinct_keys(
        "receipt_no", delivered.receipts, delivered.receivables, receivables
    )
    applications = bloom_semi_join(history.applications, receipt_keys, ["receipt_no"])
    return persist_distinct_keys(
        "invoice_no", delivered.applications, delivered.receipt_details, applications
    )


def _filter_to_invoices(
    sources: Sources, invoices: DataFrame, persist: PersistFn
) -> Sources:
    """Filter applications to exactly `invoices`, and Bloom-filter the other sources to related rows."""
    sources = sources.transform(lambda df: df.drop("receipt_label", "invoice_label"))
    applications = persist(
        bloom_semi_join(sources.applications, invoices, _INVOICE_KEY)
    )
    receivables = persist(
        bloom_filter_rows(sources.receivables, applications, ["receipt_no"])
    )
    lines = with_bloom_flag(sources.ledger, receivables, ["entry_id"], "posted")
    lines = with_bloom_flag(lines, lines.where("posted"), ["payment_ref"], "credited")
    filtered_tables = (
        bloom_filter_rows(sources.receipts, applications, ["receipt_no"]),
        lines.where("posted OR credited").drop("posted", "credited"),
        bloom_filter_rows(sources.receipt_details, invoices, _INVOICE_KEY),
    )
    persist_jobs = [partial(persist, table) for table in filtered_tables]
    receipts, ledger, details = run_concurrently(invoices.sparkSession, persist_jobs)
    return Sources(receipts, applications, receivables, ledger, details)


def _diff_invoices(before: DataFrame, after: DataFrame, batch_id: int) -> DataFrame:
    """Return the changed invoices, with the updated row in `new` (null for a deleted invoice)."""
    old = before.select(
        "invoice_no", "changed_in", struct(*INDICATOR_TYPES).alias("old")
    )
    new = after.select("invoice_no", struct(*INDICATOR_TYPES).alias("new"))
    without_days = [col(side).dropFields("days_outstanding") for side in ("old", "new")]
    is_equivalent = equal_null(*without_days) & days_approx_equal(
        col("old.days_outstanding"), col("new.days_outstanding")
    )
    changed_in = when(is_equivalent, col("changed_in")).otherwise(batch_id)
    return (
        old.join(new, _INVOICE_KEY, "full")
        .where(~equal_null("old", "new"))
        .select("invoice_no", "new", changed_in.alias("changed_in"))
    )


class IncrementalReport:
    """The export history and its full indicator, stored under `base_dir`.

    After each delivery the indicator matches a full recompute over all rows received so far. Its
    `changed_in` column is the last delivery that inserted or changed the invoice.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.exports = {
            name: AppendTable(spark, f"{base_dir}/{name}", get_source_schema(name))
            for name in ALL_SOURCES
        }
        schema = to_ddl({**INDICATOR_TYPES, "changed_in": "int"})
        self.indicator = UpsertTable(
            spark, f"{base_dir}/indicator", schema, _INVOICE_KEY
        )

    def apply_all(self, deliveries: Iterable[Sources]) -> DataFrame:
        """Apply deliveries numbered from 1, skipping those already committed."""
        for batch_id, delivery in enumerate(deliveries, start=1):
            self.apply(batch_id, delivery)
        return self.indicator.read()

    def apply(self, batch_id: int, delivery: Sources) -> None:
        """Append a delivery of all five exports and recompute the affected invoices.

        The indicator is committed last, so a delivery is complete exactly when the indicator has
        its batch ID. Reapplying a completed delivery is a no-op.
        """
        committed_batches = self.indicator.batches()
        if batch_id in committed_batches:
            return
        self._require_next(batch_id, committed_batches)
        append_jobs = [
            partial(table.append, getattr(delivery, name), batch_id)
            for name, table in self.exports.items()
        ]
        delivered = prepare_exports(Sources(*run_concurrently(self.spark, append_jobs)))
        if not committed_batches:
            initial_load = full_indicator(delivered).withColumn(
                "changed_in", lit(batch_id)
            )
            self.indicator.merge(initial_load, batch_id)
            return

        history = prepare_exports(
            Sources(*(table.read() for table in self.exports.values()))
        )
        with scratch_tables(COMPACT_CODEC) as persist:
            affected = find_affected_invoices(history, delivered, persist)
            recomputed = full_indicator(_filter_to_invoices(history, affected, persist))
            changes = persist(
                _diff_invoices(self.indicator.read(keys=affected), recomputed, batch_id)
            )
            is_deleted = col("new").isNull()
            upserts = changes.where(~is_deleted).select("new.*", "changed_in")
            self.indicator.merge(upserts, batch_id, deleted=changes.where(is_deleted))

    def _require_next(self, batch_id: int, committed_batches: Sequence[int]) -> None:
        if committed_batches and batch_id < committed_batches[-1]:
            raise ValueError(
                f"delivery {batch_id} comes after delivery {committed_batches[-1]} was applied"
            )
        started_batches = {
            batch for table in self.exports.values() for batch in table.batches()
        }
        incomplete_batches = started_batches.difference(committed_batches, [batch_id])
        if incomplete_batches:
            raise ValueError(
                f"delivery {min(incomplete_batches)} is unfinished; apply it again first"
            )
