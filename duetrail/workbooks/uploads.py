"""Validate workbooks uploaded by branch offices, select the current files and build reports.

A submission, or set, needs one valid file for each of the five exports. The latest upload for a
set and source is its current file, even if it is invalid and an earlier upload is valid.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    least,
    lit,
    lpad,
    max_by,
    posexplode,
    struct,
    when,
)

from duetrail.operators.joins import join_summary, semi_join, union_all
from duetrail.operators.running import with_running_aggregates
from duetrail.plans.preparation import prepare_exports
from duetrail.plans.reports import Report, write_report
from duetrail.session import run_concurrently
from duetrail.sources.exports import load_table, require_columns
from duetrail.sources.files import in_small_batches, on_every_core, save_files
from duetrail.sources.schemas import ALL_SOURCES, Sources
from duetrail.sources.storage import (
    make_folder,
    materialize,
    new_version,
    publish_tables,
    write_table,
)
from duetrail.workbooks.export import (
    SHEET_ROWS,
    export_continued_workbooks,
    save_workbooks,
)
from duetrail.workbooks.scan import SheetScan, scan_sheets, split_by_source

UPLOAD_TYPES = {
    "file_id": "bigint",
    "set_id": "bigint",
    "source": "string",
    "uploaded_at": "timestamp_ntz",
    "skip_rows": "int",
    "content": "binary",
}
UPLOAD_SLOT_KEY = ["set_id", "source"]


class SetReports(NamedTuple):
    """Outputs of the upload job. The report tables hold all ready sets, keyed by `set_id`."""

    report: Report
    workbook_listing: DataFrame
    failed_files: DataFrame
    refused_sets: DataFrame


def upload_recency_order() -> Column:
    """Return the sort key for uploads of one set and source. The maximum is the current file."""
    return struct("uploaded_at", "file_id")


def load_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Load the uploads table, ready for parallel decoding by the tasks that read it."""
    uploads = load_table(spark, "uploads", location)
    require_columns(uploads, UPLOAD_TYPES, "uploads")
    return on_every_core(uploads)


def scan_uploads(uploads: DataFrame) -> SheetScan:
    """Decode each upload using the layout of its declared source."""
    require_columns(uploads, UPLOAD_TYPES, "uploads")
    return scan_sheets(uploads.select(*UPLOAD_TYPES))


def get_current_files(file_status: DataFrame) -> DataFrame:
    """Return the latest file per set and known source, with its `uploaded_at` and `status`."""
    known_source_files = file_status.where(col("source").isin(*ALL_SOURCES))
    latest = max_by(struct("file_id", "uploaded_at", "status"), upload_recency_order())
    return (
        known_source_files.groupBy(UPLOAD_SLOT_KEY)
        .agg(latest.alias("latest"))
        .select(*UPLOAD_SLOT_KEY, "latest.*")
    )


def drop_superseded_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the latest upload per set and source, selected without reading file content."""
    latest = uploads.groupBy(UPLOAD_SLOT_KEY).agg(
        F.max(upload_recency_order())["file_id"].alias("file_id")
    )
    return uploads.join(latest, "file_id", "left_semi")


def _check_required_sources(current_files: DataFrame) -> DataFrame:
    """List each set's missing and failed sources. Null-source rows only ensure a set appears."""

    def concat_source_names(predicate: Callable[[Column], Column]) -> Column:
        names = [when(predicate(col("source") == name), name) for name in ALL_SOURCES]
        return concat_ws("|", *names)

    is_failed = col("status") != "ok"
    return current_files.groupBy("set_id").agg(
        count("source").alias("n_current"),
        concat_source_names(lambda is_source: count_if(is_source) == 0).alias(
            "missing_sources"
        ),
        concat_source_names(
            lambda is_source: count_if(is_source & is_failed) > 0
        ).alias("failed_sources"),
        (count_if(~is_failed) == len(ALL_SOURCES)).alias("ready"),
    )


def compute_set_readiness(uploads: DataFrame, current_files: DataFrame) -> DataFrame:
    """Return one row per set with its file counts, missing and failed sources, and `ready` flag."""
    file_counts = uploads.groupBy("set_id").agg(count("*").alias("n_files"))
    return file_counts.join(
        _check_required_sources(
            union_all([current_files, file_counts.select("set_id")])
        ),
        "set_id",
    )


def get_ready_files(current_files: DataFrame) -> DataFrame:
    """Return the current files of the sets that are ready."""
    return current_files.join(
        _check_required_sources(current_files).where("ready"), "set_id", "left_semi"
    )


def publish_typed_tables(uploads: DataFrame, output_dir: str) -> Sources:
    """Write the rows of all valid uploads as one table per export, plus a `failed_files` table."""
    scan = scan_uploads(uploads).stored()
    tables = split_by_source(scan.rows(), "file_id", "sheet_row").tables()
    published = publish_tables({**tables, "failed_files": scan.failures()}, output_dir)
    return Sources(*(published[name] for name in ALL_SOURCES))


def stage_ready_sets(
    uploads: DataFrame, folder: str
) -> tuple[dict[str, str], DataFrame]:
    """Save the files of the ready sets in a new `folder`, with names that sort in `file_id` order.

    Returns the subfolder per source, and a table of each file's `source`, `path` and `skip_rows`.
    """
    source_folders = {source: f"{folder}/{source}" for source in ALL_SOURCES}
    for subfolder in source_folders.values():
        make_folder(uploads.sparkSession, subfolder)
    with in_small_batches(uploads.sparkSession):
        current_files = materialize(
            get_current_files(scan_uploads(drop_superseded_uploads(uploads)).status())
        )
    unsigned_id = col("file_id").cast("decimal(20,0)") - lit(-(2**63))
    path = concat(lpad(unsigned_id.cast("string"), 20, "0"), lit(".xlsx"))
    files = (
        uploads.join(get_ready_files(current_files), "file_id", "left_semi")
        .select("file_id", "source", path.alias("path"), "skip_rows", "content")
        .withColumn("file_name", concat_ws("/", "source", "path"))
    )
    return source_folders, save_files(files, folder, f"{folder}/listing")


def run_set_reports(
    uploads: DataFrame, output_dir: str, max_rows: int = SHEET_ROWS
) -> SetReports:
    """Run the upload job: write each ready set's direct report as tables and as one workbook.

    All sets share one query plan, with `set_id` in every key, so a large set is distributed across
    the cluster like any other data. Failed files and incomplete sets are recorded without failing
    the job. A table with more than `max_rows` rows continues on extra sheets, so no row is lost.
    """
    scan = scan_uploads(uploads).stored()
    current_files = materialize(get_current_files(scan.status()))
    ready_rows = semi_join(
        scan.unchecked_rows(), get_ready_files(current_files), ["file_id"]
    )
    partitioned_rows = materialize(ready_rows, partition_by="source")
    exports = split_by_source(
        partitioned_rows, "set_id", col("sheet_row").alias("src_row")
    )
    sources = prepare_exports(replace(exports, scope=("set_id",)))
    with new_version(uploads.sparkSession, output_dir) as location:
        report, failed_files = run_concurrently(
            uploads.sparkSession,
            [
                partial(write_report, sources, location, "direct"),
                partial(write_table, scan.failures(), f"{location}/failed_files"),
            ],
        )
        readiness = compute_set_readiness(uploads, current_files)
        workbooks = export_continued_workbooks(
            report,
            "set_id",
            show_key=False,
            max_rows=max_rows,
            keys=readiness.where("ready"),
        )
        listing = save_workbooks(workbooks, location)
        rejected_sets = write_table(
            readiness.where("NOT ready"), f"{location}/refused_sets"
        )
    return SetReports(report, listing, failed_files, rejected_sets)


def diff_revisions(uploads: DataFrame) -> DataFrame:
    """Count each valid upload's unchanged, added and removed rows against the previous valid one.

    Rows are compared as multisets of typed values, so row order and formatting are ignored.
    """
    reuploaded_keys = uploads.groupBy(UPLOAD_SLOT_KEY).count().where(col("count") > 1)
    scan = scan_uploads(semi_join(uploads, reuploaded_keys, UPLOAD_SLOT_KEY)).stored()
    valid_files = materialize(
        scan.status().where(col("status") == "ok").select(*scan.file_columns)
    )
    revisions = (
        with_running_aggregates(
            valid_files,
            UPLOAD_SLOT_KEY,
            ["uploaded_at", "file_id"],
            earlier_max={"previous": upload_recency_order()},
        )
        .select(
            "file_id",
            col("previous.file_id").alias("previous_file_id"),
            *UPLOAD_SLOT_KEY,
        )
        .where(col("previous_file_id").isNotNull())
    )
    revision_files = revisions.select(
        col("file_id").alias("revision"),
        posexplode(array("previous_file_id", "file_id")).alias("is_new", "file_id"),
    )
    row_counts = (
        join_summary(scan.unchecked_rows(), revision_files, ["file_id"])
        .groupBy(col("revision").alias("file_id"), *scan.value_columns)
        .agg(F.sum("is_new").alias("now"), F.sum(1 - col("is_new")).alias("before"))
    )
    unchanged_count = least("now", "before")
    changes = row_counts.groupBy("file_id").agg(
        F.sum(unchanged_count).alias("n_kept"),
        F.sum(col("now") - unchanged_count).alias("n_added"),
        F.sum(col("before") - unchanged_count).alias("n_removed"),
    )
    return revisions.join(changes, "file_id", "left").fillna(0)
