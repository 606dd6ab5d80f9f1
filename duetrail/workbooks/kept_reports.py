"""Reload saved report workbooks in full and run recovery on their unmatched rows.

The receipt details often arrive after a direct report has been sent out. Its unmatched sheets hold
everything recovery needs from the other exports, so those do not have to be linked again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duetrail.operators.joins import anti_join, union_all
from duetrail.plans.preparation import prepare_exports
from duetrail.plans.recovery import recover_entries, recover_invoices
from duetrail.plans.reports import Report, build_report
from duetrail.session import run_concurrently
from duetrail.sources.schemas import ALL_SOURCES, Sources, get_source_schema
from duetrail.sources.storage import (
    caching,
    compact_all,
    materialize,
    publish_tables,
    drop_scratch_tables,
)
from duetrail.workbooks.folders import (
    FailedFiles,
    list_kept_workbooks,
    scan_report_sheet,
)

RECOVERY_SOURCES = ("applications", "receipt_details")


class ReloadedReport(NamedTuple):
    """The `tables` loaded from valid workbooks, by name, and the `failures` of invalid files."""

    tables: dict[str, DataFrame]
    failures: DataFrame


class RecoveryResult(NamedTuple):
    """The report rows recovered using the receipt details, and those that remain unmatched."""

    recovered_entries: DataFrame
    unmatched_entries: DataFrame
    recovered_invoices: DataFrame
    unmatched_invoices: DataFrame


def _build_empty_report(spark: SparkSession, kind: str) -> Report:
    """Build a report of the given `kind` from empty sources to derive its table schemas."""
    empty_sources = {
        name: spark.createDataFrame([], get_source_schema(name)).limit(0)
        for name in ALL_SOURCES
    }
    return build_report(prepare_exports(Sources(**empty_sources)), kind)


def reload_report(
    spark: SparkSession,
    location: str,
    kind: str = "full",
    table_names: Sequence[str] = Report._fields,
) -> ReloadedReport:
    """Load the tables in `table_names` from a report workbook or a folder of workbooks.

    The tables use the schemas of the given `kind` of report. Headers may be English or Spanish,
    and a table may span several sheets. Times are loaded with second precision, and an all-null
    row is treated as a blank line.

    Each file is loaded into all tables or none. `failures` has one row per failed sheet of a file,
    with the table name as `source`.
    """
    files = list_kept_workbooks(spark, location)
    empty_tables = _build_empty_report(spark, kind)._asdict()
    scans = run_concurrently(
        spark,
        [
            partial(scan_report_sheet, files, name, dict(empty_tables[name].dtypes))
            for name in table_names
        ],
    )
    failures = materialize(union_all(scan.failures() for scan in scans))
    tables = {
        name: anti_join(scan.unchecked_rows(), failures, ["path"]).select(
            empty_tables[name].columns
        )
        for name, scan in zip(table_names, scans)
    }
    return ReloadedReport(tables, failures)


def recover_saved_report(
    location: str, exports: Sources, output_dir: str
) -> RecoveryResult:
    """Recover the unmatched entries and invoices of a saved direct report and publish the result.

    `exports` must hold the `RECOVERY_SOURCES`. If any file fails, `FailedFiles` is raised and
    nothing is written, because a recovered row's multiplicity depends on all links of its invoice.
    """
    spark = exports.receipt_details.sparkSession
    sources = prepare_exports(exports)
    reloaded = reload_report(
        spark, location, "direct", ["unmatched_entries", "unmatched_invoices"]
    )
    if not reloaded.failures.isEmpty():
        raise FailedFiles(reloaded.failures)
    entries, invoices = compact_all(*reloaded.tables.values())
    with caching() as cache:
        recovered = RecoveryResult(
            *recover_entries(entries, sources, cache),
            *recover_invoices(invoices, sources, cache),
        )
        published = publish_tables(recovered._asdict(), output_dir)
    drop_scratch_tables(entries, invoices)
    return RecoveryResult(**published)
