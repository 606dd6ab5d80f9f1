"""Tests that a small late batch shuffles only rows for the affected keys, not the full history."""

import json
import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from duetrail.plans.incremental import IncrementalReport
from duetrail.plans.preparation import prepare_exports
from duetrail.session import build_session
from duetrail.sources.schemas import ALL_SOURCES, Sources, get_column_types
from duetrail.sources.storage import materialize
from duetrail.streaming.invoice_days import InvoiceDays
from duetrail.streaming.ledger import NewLedgerLines
from duetrail.streaming.receipt_matching import ReceiptMatching

N_ROWS, N_LATE = 40_000, 3


def make_synthetic_books(spark) -> Sources:
    df = spark.range(N_ROWS).selectExpr(
        *(f"id AS {name}" for name in ("src_row", "internal_id")),
        *(
            f"md5(string(id)) AS {name}"
            for name in ("entry_id", "payment_ref", "customer")
        ),
        "'REC ' || abs(xxhash64(id)) AS receipt_label",
        "'F ' || entry_id AS invoice_label",
        "'Bank' AS account_name",
        *(f"CAST(1 AS DECIMAL(18, 2)) AS {name}" for name in ("payment", "credit")),
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS invoiced_at",
        *(
            f"invoiced_at AS {name}"
            for name in ("paid_at", "document_date", "value_date")
        ),
        "DATE '2024-01-08' AS exported_on",
    )
    df = materialize(df)
    return Sources(*(df.select(*get_column_types(source)) for source in ALL_SOURCES))


def deliver_history_then_a_few_lines(folder: str) -> None:
    """Apply the full history to each job, followed by a small late batch.

    Uses a dedicated session with event logging enabled and a broadcast threshold low enough
    that the history is not broadcast.
    """
    settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "30k",
        "spark.sql.shuffle.partitions": "4",
    }
    with build_session("local[4]", settings) as spark:
        history = make_synthetic_books(spark)
        late_batch = history.where(col("src_row") < N_LATE).transform(
            lambda df: df.withColumn("src_row", col("src_row") + N_ROWS)
        )
        report = IncrementalReport(spark, f"{folder}/report")
        days_job = InvoiceDays(spark, f"{folder}/days", prepare_exports(history))
        dedup_job = NewLedgerLines(spark, f"{folder}/lines")
        jobs = {
            "report": report.apply,
            "days": lambda batch_id, sources: days_job.store(
                days_job.transform(sources.ledger), batch_id
            ),
            "lines": lambda batch_id, sources: dedup_job.store(
                dedup_job.transform(sources.ledger), batch_id
            ),
        }
        for name, apply_batch in jobs.items():
            apply_batch(1, history)
            spark.sparkContext.setLocalProperty("late", name)
            apply_batch(2, late_batch)
            spark.sparkContext.setLocalProperty("late", None)


@pytest.fixture(scope="module")
def rows_shuffled(tmp_path_factory):
    folder = tmp_path_factory.mktemp("events")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        executor.submit(deliver_history_then_a_few_lines, str(folder)).result()
    (event_log,), job_by_stage, rows_by_job = folder.glob("local-*"), {}, {}
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "late"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            job = job_by_stage[event["Stage ID"]]
            write_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
            rows_by_job[job] = (
                rows_by_job.get(job, 0) + write_metrics["Shuffle Records Written"]
            )
    return rows_by_job


@pytest.mark.parametrize("job", ["report", "days", "lines"])
def test_late_batch_shuffles_few_rows(rows_shuffled, job):
    assert rows_shuffled[job] < 100 * N_LATE < N_ROWS < rows_shuffled[None]


def test_hot_receipt_number_matches_only_within_max_wait(spark, tmp_path):
    unique_date = date_from_unix_date(col("src_row").cast("int"))
    overrides = {"receipt_label": lit("REC 3"), "exported_on": unique_date}
    sources = make_synthetic_books(spark).transform(
        lambda df: df.withColumns(overrides)
    )
    job = ReceiptMatching(spark, str(tmp_path), max_wait=2)
    job.store(job.transform(sources.receipts, sources.applications), 0)
    assert job.result().count() == 5 * N_ROWS - 6
