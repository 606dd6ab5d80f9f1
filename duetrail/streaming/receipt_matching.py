"""Match receipts to invoices by incrementally joining the receipt and application streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from duetrail.functions.money import MONEY_TYPE
from duetrail.operators.joins import join_salted, union_all
from duetrail.plans.preparation import prepare_exports
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import caching
from duetrail.sources.stores import AppendTable, SnapshotTable
from duetrail.streaming.runner import StreamJob

# Sentinel batch ID for the rows written by `close`. No real stream reaches this value.
FINAL_BATCH_ID = 2**62

_PENDING_SCHEMA = (
    "receipt_row bigint, application_row bigint, receipt_no string, customer string, "
    f"payment {MONEY_TYPE}, invoice_no string, exported_on date"
)
_MATCHES_SCHEMA = (
    "receipt_row bigint, application_row bigint, receipt_no string, customer string, "
    f"payment {MONEY_TYPE}, invoice_no string, wait_days int"
)


class ReceiptMatching(StreamJob):
    """Join receipts to applications exported at most `max_wait` days apart.

    Each stream must arrive in export date order, but one may run ahead of the other. A row stays
    pending until the other stream has advanced more than `max_wait` days past it. A receipt that
    expires without a matching invoice is written once, with nulls.

    Pending rows are kept in a table rather than in stream-stream join state. Such a join would
    send all rows of one receipt number to a single task, and could not flush the final receipts.
    """

    inputs = ("receipts", "applications")

    def __init__(self, spark: SparkSession, folder: str, max_wait: int = 28):
        super().__init__(spark, folder)
        self.max_wait = max_wait
        self._waiting = SnapshotTable(
            spark, f"{folder}/waiting", f"{_PENDING_SCHEMA}, matched boolean"
        )
        self.table = AppendTable(spark, f"{folder}/matches", _MATCHES_SCHEMA)

    def transform(self, receipts: DataFrame, applications: DataFrame) -> DataFrame:
        if FINAL_BATCH_ID in self.table.batches():
            raise RuntimeError(f"the matching in {self.folder} was closed")
        sources = prepare_exports(Sources(receipts, applications))
        invoiced_applications = sources.applications.where(
            col("invoice_no").isNotNull()
        )
        return union_all(
            [
                sources.receipts.withColumnRenamed("src_row", "receipt_row"),
                invoiced_applications.withColumnRenamed("src_row", "application_row"),
            ]
        ).drop("receipt_label", "invoice_label", "internal_id", "invoiced_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with caching() as cache:
            incoming = cache(batch_df).withColumns(
                {"matched": lit(False), "is_new": lit(True)}
            )
            candidates = union_all([self._waiting.read(before=batch_id), incoming])
            receipt_expired, application_expired = self._expiry(candidates)
            matches = cache(self._new_pairs(candidates))
            matched_receipts = matches.select(
                "receipt_row", lit(True).alias("found")
            ).distinct()
            receipts = _filter_receipts(candidates).join(
                matched_receipts, "receipt_row", "left"
            )
            receipts = receipts.withColumn("matched", coalesce("found", "matched"))

            pending = [
                receipts.where(~receipt_expired),
                _filter_applications(candidates).where(~application_expired),
            ]
            self._waiting.replace(union_all(pending), batch_id)
            expired_unmatched = _filter_unmatched(receipts.where(receipt_expired))
            self.table.append(union_all([matches, expired_unmatched]), batch_id)

    def close(self) -> None:
        """Mark both streams as ended and flush the receipts that are still unmatched."""
        if self._waiting.batches() != [
            batch_id for batch_id in self.table.batches() if batch_id != FINAL_BATCH_ID
        ]:
            raise RuntimeError(
                "the last batch is unfinished; run the job once more first"
            )
        self.table.append(
            _filter_unmatched(_filter_receipts(self._waiting.read())), FINAL_BATCH_ID
        )

    def _new_pairs(self, candidates: DataFrame) -> DataFrame:
        """Join new receipts to all applications, and old receipts to new applications.

        Export dates are binned so that rows are only compared within the same or adjacent bins.
        """
        export_day = unix_date("exported_on")
        is_new = col("is_new").isNotNull()

        def date_bin(offset_days: int) -> Column:
            return floor((export_day + offset_days) / max(self.max_wait, 1))

        candidate_bins = sequence(date_bin(-self.max_wait), date_bin(self.max_wait))
        receipts = (
            _filter_receipts(candidates)
            .drop("application_row", "invoice_no")
            .withColumns({"for_new": is_new, "period": explode(candidate_bins)})
        )
        for_new_flags = when(is_new, lit([True, False])).otherwise(lit([True]))
        applications = _filter_applications(candidates).select(
            "receipt_no",
            "application_row",
            "invoice_no",
            col("exported_on").alias("applied_on"),
            date_bin(0).alias("period"),
            explode(for_new_flags).alias("for_new"),
        )
        join_keys = ["receipt_no", "period", "for_new"]
        return (
            join_salted(receipts, applications, join_keys, spread_by="application_row")
            .withColumn("wait_days", datediff("applied_on", "exported_on"))
            .where(F.abs("wait_days") <= self.max_wait)
        )

    def _expiry(self, candidates: DataFrame) -> list[Column]:
        """Return predicates for the receipts and for the applications that can no longer match."""
        watermarks = candidates.agg(
            *(
                F.max(when(col(other_side_col).isNotNull(), col("exported_on")))
                for other_side_col in ("application_row", "receipt_row")
            )
        ).first()
        return [
            (
                datediff(lit(watermark), "exported_on") > self.max_wait
                if watermark
                else lit(False)
            )
            for watermark in watermarks
        ]


def _filter_receipts(df: DataFrame) -> DataFrame:
    return df.where(col("receipt_row").isNotNull())


def _filter_applications(df: DataFrame) -> DataFrame:
    return df.where(col("application_row").isNotNull())


def _filter_unmatched(receipts: DataFrame) -> DataFrame:
    return receipts.where(~col("matched")).withColumn("wait_days", lit(None))
