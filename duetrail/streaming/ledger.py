"""Streaming jobs that read only the ledger. Lines may arrive arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from duetrail.functions.money import TOTAL_TYPE, total
from duetrail.functions.times import TIMESTAMP_TYPE
from duetrail.operators.joins import join_summary
from duetrail.plans.linking import filter_credit_lines
from duetrail.plans.preparation import derive_keys
from duetrail.sources.schemas import LAYOUTS, to_ddl
from duetrail.sources.storage import scratch_tables
from duetrail.sources.stores import AppendTable, UpsertTable
from duetrail.streaming.runner import StreamJob


class DailyCollections(StreamJob):
    """Aggregate credits and reversals per account and day. Late lines update their payment date."""

    inputs = ("ledger",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "account_name string, paid_date date, n_lines bigint, "
            f"credited {TOTAL_TYPE}, reversed {TOTAL_TYPE}, net_credit {TOTAL_TYPE}"
        )
        self.table = UpsertTable(
            spark, f"{folder}/days", schema, ["account_name", "paid_date"]
        )

    def transform(self, ledger: DataFrame) -> DataFrame:
        credit = col("credit")
        return (
            filter_credit_lines(ledger.where(col("paid_at").isNotNull()))
            .groupBy("account_name", col("paid_at").cast("date").alias("paid_date"))
            .agg(
                count("*").alias("n_lines"),
                total(credit, credit > 0).alias("credited"),
                total(credit, credit < 0).alias("reversed"),
                total(credit).alias("net_credit"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)


class InstrumentStatus(StreamJob):
    """Track the status of each cheque, note and transfer.

    The sign of the latest non-zero credit gives `collected` or `reversed`. An instrument with no
    such credit is `pending`.
    """

    inputs = ("ledger",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"payment_ref string, status string, n_lines bigint, net_credit {TOTAL_TYPE}, "
            f"first_seen_at {TIMESTAMP_TYPE}, last_moved_at {TIMESTAMP_TYPE}"
        )
        self.table = UpsertTable(
            spark, f"{folder}/instruments", schema, ["payment_ref"]
        )

    def transform(self, ledger: DataFrame) -> DataFrame:
        latest_credit = F.max(
            when(col("credit") != 0, struct("paid_at", "src_row", "credit"))
        )
        status = (
            when(latest_credit.isNull(), "pending")
            .when(latest_credit["credit"] < 0, "reversed")
            .otherwise("collected")
        )
        return (
            ledger.where(col("payment_ref").isNotNull())
            .groupBy("payment_ref")
            .agg(
                status.alias("status"),
                count("*").alias("n_lines"),
                total("credit").alias("net_credit"),
                F.min("paid_at").alias("first_seen_at"),
                latest_credit["paid_at"].alias("last_moved_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)


class NewLedgerLines(StreamJob):
    """Deduplicate lines across overlapping ledger exports, which must arrive in export date order.

    The stored ledger is the only state: a line is appended if it is not already there.
    """

    inputs = ("ledger",)

    _LINE = {field.name: field.data_type for field in LAYOUTS["ledger"]}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = to_ddl({**self._LINE, "first_exported_on": "date"})
        self.table = AppendTable(spark, f"{folder}/ledger", schema)

    def transform(self, ledger: DataFrame) -> DataFrame:
        return derive_keys(ledger)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = list(self._LINE)
        with scratch_tables() as persist:
            incoming = persist(
                batch_df.groupBy(dedup_keys).agg(
                    F.min("exported_on").alias("first_exported_on")
                )
            )
            existing = join_summary(
                self.table.read(), incoming, dedup_keys, "left_semi", null_safe=True
            )
            new_lines = join_summary(
                incoming, persist(existing), dedup_keys, "left_anti", null_safe=True
            )
            self.table.append(new_lines, batch_id)
