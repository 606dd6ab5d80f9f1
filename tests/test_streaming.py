"""Tests for the streaming jobs with out-of-order input and failures injected around commits."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, pmod

from duetrail.plans.preparation import read_prepared
from duetrail.sources.exports import read_table
from duetrail.streaming.invoice_days import InvoiceDays
from duetrail.streaming.ledger import DailyCollections, InstrumentStatus, NewLedgerLines
from duetrail.streaming.receipt_matching import ReceiptMatching
from duetrail.streaming.runner import open_stream
from duetrail.streaming.workbook_ingest import WorkbookIngest
from tests.support.books import read_rows
from tests.support.compare import assert_same_rows, defined_rows, collect_sorted_values
from tests.support.xlsx import get_latest_uploads, reference_scan


class StreamingHarness:
    """Feeds subsets of a dataset to a streaming job, creating a new job instance for each run."""

    def __init__(self, spark, data_dir, folder, job_type, *job_args):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.new_job = lambda: job_type(spark, f"{folder}/state", *job_args)

    def deliver(self, name, condition):
        df = read_table(self.spark, self.data_dir, name).where(condition)
        df.write.parquet(f"{self.folder}/{name}", mode="append")

    def run(self, job=None):
        job = job or self.new_job()
        job.run(
            *(
                open_stream(self.spark, name, f"{self.folder}/{name}")
                for name in job.inputs
            )
        )
        return job

    def stop(self, after_commit: bool):
        """Fail the job just before or after its final commit, so the batch is not checkpointed."""
        job = self.new_job()
        original_commit = job.table._commit

        def failing_commit(*args):
            if after_commit:
                original_commit(*args)
            raise InterruptedError("stopped on purpose")

        job.table._commit = failing_commit
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            self.run(job)

    def in_three_batches(self, name, conditions):
        for condition, after_commit in zip(conditions, [None, True, False]):
            self.deliver(name, condition)
            if after_commit is not None:
                self.stop(after_commit)
            job = self.run()
        return job


def hash_split_filters(column):
    return [pmod(F.hash(column), lit(3)) == bucket for bucket in range(3)]


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (DailyCollections, "stream_daily_collections"),
        (InstrumentStatus, "stream_instrument_status"),
        (InvoiceDays, "stream_invoice_days"),
    ],
)
def test_ledger_jobs_handle_out_of_order_input_and_restarts(
    spark, awkward_dir, tmp_path, job_type, definition
):
    static_inputs = (
        [read_prepared(spark, awkward_dir)] if job_type is InvoiceDays else []
    )
    harness = StreamingHarness(spark, awkward_dir, tmp_path, job_type, *static_inputs)
    job = harness.in_three_batches("ledger", hash_split_filters("src_row"))
    assert_same_rows(job.result(), defined_rows(awkward_dir, definition))


def test_redelivered_export_adds_no_duplicates(spark, awkward_dir, tmp_path):
    overlapping_filters = [
        col("exported_on") <= day for day in (date(2024, 3, 1), date(2024, 9, 1))
    ]
    harness = StreamingHarness(spark, awkward_dir, tmp_path, NewLedgerLines)
    harness.in_three_batches("ledger", [*overlapping_filters, lit(True)])
    harness.deliver("ledger", lit(True))
    assert_same_rows(
        harness.run().result(), defined_rows(awkward_dir, "stream_new_ledger_lines")
    )


@pytest.mark.parametrize("ahead", ReceiptMatching.inputs)
def test_matching_when_one_stream_runs_ahead(spark, sample_dir, tmp_path, ahead):
    harness = StreamingHarness(spark, sample_dir, tmp_path, ReceiptMatching)
    # Batch boundaries fall inside an export, so that one export date spans two batches.
    week_offset = (
        datediff("exported_on", lit(date(2023, 1, 9))) / 7 + col("src_row") % 2 / 2
    )
    boundaries = {True: [0, 60.5, 80.5, 999], False: [0, 20.5, 78.5, 999]}
    for step, after_commit in enumerate([True, False, None]):
        for name in ReceiptMatching.inputs:
            low, high = boundaries[name == ahead][step : step + 2]
            harness.deliver(name, (week_offset >= low) & (week_offset < high))
        if after_commit is not None:
            harness.stop(after_commit)
        job = harness.run()
    assert not job.result().where(col("application_row").isNull()).isEmpty()
    job.close()
    job.close()
    assert_same_rows(job.result(), defined_rows(sample_dir, "stream_receipt_matching"))
    with pytest.raises(RuntimeError, match="closed"):
        harness.run()


def test_workbook_ingest_handles_out_of_order_uploads_and_restarts(
    spark, awkward_dir, tmp_path
):
    harness = StreamingHarness(spark, awkward_dir, tmp_path, WorkbookIngest)
    out_of_order_dates = [date(2024, 3, 1), date(2024, 3, 2), date(2024, 2, 1)]
    date_filters = [
        col("uploaded_at").cast("date") == day for day in out_of_order_dates
    ]
    job = harness.in_three_batches("uploads", date_filters)
    uploads = read_rows(awkward_dir, "uploads")
    for source, table in job.exports.items():
        expected = [
            {
                "set_id": upload["set_id"],
                "file_id": upload["file_id"],
                "sheet_row": row_number,
                **row,
            }
            for upload in get_latest_uploads(uploads).values()
            if upload["source"] == source
            for row_number, row in (reference_scan(upload).rows or {}).items()
        ]
        assert_same_rows(table.read(), expected)
    statuses = sorted(
        (upload["file_id"], reference_scan(upload).status) for upload in uploads
    )
    expected_failures = [
        file_status for file_status in statuses if file_status[1] != "ok"
    ]
    assert (
        collect_sorted_values(job.failures.read(), "file_id", "status")
        == expected_failures
    )
