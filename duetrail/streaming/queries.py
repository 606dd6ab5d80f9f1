"""Queries that backfill the streaming jobs from a data folder into a scratch folder.

Each query replays the stored rows in several batches, restarts its job from the checkpoint for
every batch, and returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from duetrail.plans.preparation import read_prepared
from duetrail.sources.exports import read_exports, read_table
from duetrail.sources.schemas import RECEIPT_SOURCES
from duetrail.sources.storage import create_scratch_folder
from duetrail.streaming.backfill import backfill
from duetrail.streaming.invoice_days import InvoiceDays
from duetrail.streaming.ledger import DailyCollections, InstrumentStatus, NewLedgerLines
from duetrail.streaming.receipt_matching import ReceiptMatching
from duetrail.streaming.runner import StreamJob
from duetrail.streaming.workbook_ingest import WorkbookIngest


def _backfill_in_export_order(job: StreamJob, data_dir: str) -> StreamJob:
    history = read_exports(job.spark, data_dir, job.inputs).tables()
    backfill(job, history, f"{job.folder}/landing", unix_date("exported_on"))
    return job


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current file per set and source, with its ingested row count and total amount."""
    job = WorkbookIngest(spark, create_scratch_folder(spark))
    history = {"uploads": read_table(spark, data_dir, "uploads")}
    backfill(job, history, f"{job.folder}/landing", col("file_id"))
    return job.result()


def stream_invoice_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's collected total and days outstanding, updated from the ledger."""
    static_sources = read_prepared(spark, data_dir, RECEIPT_SOURCES)
    return _backfill_in_export_order(
        InvoiceDays(spark, create_scratch_folder(spark), static_sources), data_dir
    ).result()


def stream_daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits and reversals per account and day, including late-arriving lines."""
    return _backfill_in_export_order(
        DailyCollections(spark, create_scratch_folder(spark)), data_dir
    ).result()


def stream_receipt_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts left-joined to the applications exported within four weeks of them."""
    job = ReceiptMatching(spark, create_scratch_folder(spark))
    _backfill_in_export_order(job, data_dir)
    job.close()
    return job.result()


def stream_new_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ledger lines, each with the date it was first exported."""
    return _backfill_in_export_order(
        NewLedgerLines(spark, create_scratch_folder(spark)), data_dir
    ).result()


def stream_instrument_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each payment instrument: pending, collected or reversed."""
    return _backfill_in_export_order(
        InstrumentStatus(spark, create_scratch_folder(spark)), data_dir
    ).result()
