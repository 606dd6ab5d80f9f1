"""Keep the five source tables in sync with the current uploads as new files arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from duetrail.functions.money import total_or_zero
from duetrail.operators.joins import semi_join, union_all
from duetrail.session import run_concurrently
from duetrail.sources.files import on_every_core
from duetrail.sources.schemas import LAYOUTS, to_ddl
from duetrail.sources.storage import materialize, drop_scratch_tables
from duetrail.sources.stores import AppendTable, UpsertTable
from duetrail.streaming.runner import StreamJob
from duetrail.workbooks.scan import split_by_source
from duetrail.workbooks.uploads import (
    UPLOAD_SLOT_KEY,
    get_current_files,
    upload_recency_order,
    scan_uploads,
)

_FILE_SCHEMA = "set_id bigint, source string, file_id bigint, uploaded_at timestamp_ntz, status string"
_ROW_POSITION_TYPES = {"set_id": "bigint", "file_id": "bigint", "sheet_row": "int"}


class WorkbookIngest(StreamJob):
    """Upsert the rows of the current file per set and source, regardless of arrival order.

    `exports` holds one typed table per source, `failures` every failed file with its reason, and
    `table` the current files. If a current file failed, its set has no rows for that source.
    """

    inputs = ("uploads",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.exports = {}
        for source, layout in LAYOUTS.items():
            schema = to_ddl(
                {
                    **_ROW_POSITION_TYPES,
                    **{field.name: field.data_type for field in layout},
                }
            )
            self.exports[source] = UpsertTable(
                spark, f"{folder}/{source}", schema, ["set_id"]
            )
        self.failures = AppendTable(
            spark, f"{folder}/failed_files", f"{_FILE_SCHEMA}, message string"
        )
        self.table = UpsertTable(
            spark, f"{folder}/current_files", _FILE_SCHEMA, UPLOAD_SLOT_KEY
        )

    def transform(self, uploads: DataFrame) -> DataFrame:
        return uploads

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scan = scan_uploads(on_every_core(batch_df)).stored()
        existing_files = self.table.read().select(
            *UPLOAD_SLOT_KEY, upload_recency_order().alias("replaced")
        )
        newer_files = materialize(
            get_current_files(scan.status())
            .join(existing_files, UPLOAD_SLOT_KEY, "left")
            .where(
                col("replaced").isNull() | (upload_recency_order() > col("replaced"))
            )
        )
        valid_rows = semi_join(
            scan.unchecked_rows(), newer_files.where(col("status") == "ok"), ["file_id"]
        )
        rows_by_source = split_by_source(valid_rows, *_ROW_POSITION_TYPES).tables()
        merge_tasks = [
            partial(
                table.merge,
                rows_by_source[source],
                batch_id,
                newer_files.where(col("source") == source),
            )
            for source, table in self.exports.items()
        ]
        run_concurrently(
            self.spark,
            [*merge_tasks, partial(self.failures.append, scan.failures(), batch_id)],
        )
        self.table.merge(newer_files, batch_id)
        drop_scratch_tables(scan.records, newer_files)

    def result(self) -> DataFrame:
        """Return the current file per set and source, with its row count and total amount."""
        rows = union_all(
            table.read().withColumn("source", lit(source))
            for source, table in self.exports.items()
        )
        totals = rows.groupBy(UPLOAD_SLOT_KEY).agg(
            count("*").alias("n_rows"),
            F.sum(coalesce("payment", "credit")).alias("amount"),
        )
        return (
            self.table.read()
            .drop("uploaded_at")
            .join(totals, UPLOAD_SLOT_KEY, "left")
            .withColumns(
                {"n_rows": zeroifnull("n_rows"), "amount": total_or_zero("amount")}
            )
        )
