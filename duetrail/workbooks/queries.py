"""Queries that run the workbook jobs on a data folder and write output to a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetrail.operators.joins import union_all
from duetrail.plans.reports import Report, run_report
from duetrail.sources.exports import get_table_locations, read_exports
from duetrail.sources.schemas import LAYOUTS
from duetrail.sources.storage import publish_tables, create_scratch_folder
from duetrail.workbooks import uploads
from duetrail.workbooks.kept_reports import RECOVERY_SOURCES, recover_saved_report
from duetrail.workbooks.volumes import publish_volumes

# Volumes with this many rows are small enough to send by email.
EMAIL_VOLUME_ROWS = 10_000


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.load_uploads(
        spark, get_table_locations(data_dir, ["uploads"])["uploads"]
    )


def _run_full_report(spark: SparkSession, data_dir: str) -> Report:
    return run_report(
        spark, get_table_locations(data_dir), create_scratch_folder(spark)
    ).report


def upload_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status and failure reason, if any."""
    files = _read_uploads(spark, data_dir)
    return uploads.scan_uploads(files).status().drop("uploaded_at")


def workbook_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and amount cells that fail validation, for the uploader to correct."""
    cells = uploads.scan_uploads(_read_uploads(spark, data_dir)).bad_cells()
    return cells.select("file_id", "sheet_row", "header", "expected", "cell_text")


def upload_set_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each submission has five valid exports, and which are missing or failed."""
    files = _read_uploads(spark, data_dir)
    status = uploads.scan_uploads(uploads.drop_superseded_uploads(files)).status()
    return uploads.compute_set_readiness(files, uploads.get_current_files(status))


def upload_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows in each re-uploaded export."""
    return uploads.diff_revisions(_read_uploads(spark, data_dir))


def upload_set_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ready submission's direct report and workbook, and return the indicators."""
    files = _read_uploads(spark, data_dir)
    return uploads.run_set_reports(files, create_scratch_folder(spark)).report.indicator


def export_report_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full report as numbered workbooks split by invoice, and return their index."""
    report = _run_full_report(spark, data_dir)
    return publish_volumes(report, create_scratch_folder(spark), EMAIL_VOLUME_ROWS)


def kept_report_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the direct report as workbooks, then recover their unmatched entries from the files."""
    scratch_dir = create_scratch_folder(spark)
    report = run_report(
        spark, get_table_locations(data_dir), f"{scratch_dir}/report", "direct"
    ).report
    publish_volumes(report, f"{scratch_dir}/kept", EMAIL_VOLUME_ROWS)
    exports = read_exports(spark, data_dir, RECOVERY_SOURCES)
    return recover_saved_report(
        f"{scratch_dir}/kept", exports, f"{scratch_dir}/found"
    ).recovered_entries
