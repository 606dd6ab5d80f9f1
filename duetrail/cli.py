"""Receivables reconciliation and collection analytics."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from duetrail.analysis.selections import run_analysis, create_single_selection
from duetrail.audit.repairs import publish_repairs
from duetrail.audit.trail import audit_trail
from duetrail.catalog import QUERIES
from duetrail.functions.times import MONTH_FIRST_FORMATS
from duetrail.plans.fan_out import RunawayLinks
from duetrail.plans.incremental import IncrementalReport
from duetrail.plans.preparation import prepare_exports
from duetrail.plans.reports import REPORT_KINDS, publish_report, read_report
from duetrail.session import build_session
from duetrail.sources.exports import READ_OPTIONS, load_sources, load_table
from duetrail.sources.schemas import ALL_SOURCES, RECEIPT_SOURCES, SourceError, Sources
from duetrail.sources.storage import (
    get_current_version_path,
    publish_tables,
    read_published,
)
from duetrail.streaming.invoice_days import InvoiceDays
from duetrail.streaming.ledger import DailyCollections, InstrumentStatus, NewLedgerLines
from duetrail.streaming.receipt_matching import ReceiptMatching
from duetrail.streaming.runner import open_stream
from duetrail.streaming.workbook_ingest import WorkbookIngest
from duetrail.workbooks.export import SPANISH_HEADERS, publish_workbooks
from duetrail.workbooks.folders import (
    FIND_HEADER,
    FailedFiles,
    load_workbook_sources,
    publish_export_folders,
    reload_indicator,
    run_workbook_analysis,
    sort_inbox,
)
from duetrail.workbooks.kept_reports import (
    RECOVERY_SOURCES,
    recover_saved_report,
    reload_report,
)
from duetrail.workbooks.uploads import load_uploads, run_set_reports
from duetrail.workbooks.volumes import ROWS_PER_VOLUME, publish_volumes

FORMATS = (*READ_OPTIONS, "xlsx")
STREAM_JOBS = {
    "daily-collections": DailyCollections,
    "instrument-status": InstrumentStatus,
    "invoice-days": InvoiceDays,
    "new-ledger-lines": NewLedgerLines,
    "receipt-matching": ReceiptMatching,
    "workbook-ingest": WorkbookIngest,
}


def _load_exports(
    spark: SparkSession, options: Namespace, required: Sequence[str]
) -> Sources:
    formats = options.date_format or MONTH_FIRST_FORMATS
    if options.format == "xlsx":
        skip_rows, delivery = dict(options.skip_rows), vars(options).get("delivery", 0)
        return load_workbook_sources(
            spark, vars(options), required, skip_rows, formats, delivery
        )
    return load_sources(spark, vars(options), required, options.format, formats)


def report(spark: SparkSession, options: Namespace) -> None:
    """Link the exports and publish the four report tables."""
    exports = _load_exports(spark, options, REPORT_KINDS[options.kind].required)
    run = publish_report(exports, options.output, options.kind, options.max_link_rows)
    for stage, n_rows in run.stage_counts.items():
        print(f"{stage}: {n_rows} rows")


def update(spark: SparkSession, options: Namespace) -> None:
    """Apply one numbered delivery of exports to a stored full indicator."""
    delivery = _load_exports(spark, options, ALL_SOURCES)
    stored = IncrementalReport(spark, options.state)
    stored.apply(options.delivery, delivery)
    if options.output:
        publish_tables({"indicator": stored.indicator.read()}, options.output)


def load(spark: SparkSession, options: Namespace) -> None:
    """Publish folders of exported workbooks as typed tables, with an account of every file."""
    folders = {source: vars(options)[source] for source in ALL_SOURCES}
    formats = options.date_format or MONTH_FIRST_FORMATS
    files = publish_export_folders(
        spark, folders, options.output, dict(options.skip_rows), formats
    )
    files.groupBy("status").count().orderBy("status").show()


def sort(spark: SparkSession, options: Namespace) -> None:
    """Sort a folder of unlabelled files into the five exports, with an account of every file."""
    files = sort_inbox(
        spark, options.inbox, options.output, options.date_format or MONTH_FIRST_FORMATS
    )
    files.groupBy("source", "status").count().orderBy("source", "status").show()


def repair(spark: SparkSession, options: Namespace) -> None:
    """Publish the exports with repeats, spellings and broken links repaired, and a change log."""
    repaired = publish_repairs(
        _load_exports(spark, options, ALL_SOURCES), options.output
    )
    repaired.change_log.groupBy("repair").count().orderBy("repair").show()


def trail(spark: SparkSession, options: Namespace) -> None:
    """Publish the export rows behind some or all invoices, with the amounts that rest on each."""
    rows = audit_trail(
        prepare_exports(_load_exports(spark, options, ALL_SOURCES)), options.invoice
    )
    publish_tables({"audit_trail": rows}, options.output)


def uploads(spark: SparkSession, options: Namespace) -> None:
    """Validate uploaded workbooks and publish a report for every complete submission."""
    saved = run_set_reports(load_uploads(spark, options.uploads), options.output)
    print(f"failed files: {saved.failed_files.count()}")
    print(f"refused sets: {saved.refused_sets.count()}")


def export(spark: SparkSession, options: Namespace) -> None:
    """Publish a saved report as one workbook per customer."""
    saved = read_report(spark, options.report)
    listing = publish_workbooks(
        saved,
        options.output,
        headers=options.headers,
        continue_sheets=options.continue_sheets,
    )
    listing.groupBy("status").count().orderBy("status").show()


def volumes(spark: SparkSession, options: Namespace) -> None:
    """Publish a whole saved report as numbered workbooks, each with a range of invoices."""
    saved = read_report(spark, options.report)
    index = publish_volumes(
        saved, options.output, options.rows_per_volume, options.headers
    )
    index.orderBy("volume_no").show(truncate=False)


def reload(spark: SparkSession, options: Namespace) -> None:
    """Gather the indicator sheets of report workbooks, or all their sheets, into tables."""
    if options.kind:
        reloaded = reload_report(spark, options.workbooks, options.kind)
        tables = {**reloaded.tables, "failures": reloaded.failures}
    else:
        tables = reload_indicator(spark, options.workbooks)._asdict()
    failures = publish_tables(tables, options.output)["failures"]
    print(f"failed files: {failures.select('path').distinct().count()}")


def recover(spark: SparkSession, options: Namespace) -> None:
    """Look up in the receipt details what the workbooks of a direct report left unmatched."""
    exports = _load_exports(spark, options, RECOVERY_SOURCES)
    saved = recover_saved_report(options.workbooks, exports, options.output)
    for name, table in saved._asdict().items():
        print(f"{name}: {table.count()} rows")


def analyse(spark: SparkSession, options: Namespace) -> None:
    """Publish the headline figures of a saved report, and its figures under analysts' filters."""
    if options.selections:
        selections = load_table(spark, "selections", options.selections)
    else:
        selections = create_single_selection(
            spark, options.customer, options.min_days, options.max_days
        )
    if options.report:
        run_analysis(options.report, selections, options.output).kpis.show()
    else:
        run_workbook_analysis(options.workbooks, selections, options.output).kpis.show()
        print(
            f"failed files: {read_published(spark, options.output, 'failed_files').count()}"
        )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Bring a streaming job up to date with the files that have landed."""
    job_type, locations = STREAM_JOBS[options.job], vars(options)
    if job_type is InvoiceDays:
        static = prepare_exports(load_sources(spark, locations, RECEIPT_SOURCES))
        job = InvoiceDays(spark, options.state, static)
    else:
        job = job_type(spark, options.state)
    job.run(*(open_stream(spark, name, locations[name]) for name in job.inputs))
    if options.close:
        job.close()
    if options.output:
        publish_tables({options.job.replace("-", "_"): job.result()}, options.output)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a data folder, and publish its result or show the first rows."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        publish_tables({options.name: result}, options.output)
    else:
        result.show()


def _banner_rows(text: str) -> tuple[str, int | None]:
    source, _, count = text.partition("=")
    if source not in ALL_SOURCES:
        raise ValueError(source)
    return source, FIND_HEADER if count == "auto" else int(count)


def _add_path_options(
    parser: ArgumentParser, names: Iterable[str], required: bool
) -> None:
    for name in names:
        parser.add_argument(
            f"--{name.replace('_', '-')}", metavar="PATH", required=required
        )


def _add_export_options(
    parser: ArgumentParser,
    formats: Sequence[str] = FORMATS,
    sources: Sequence[str] = ALL_SOURCES,
) -> None:
    _add_path_options(parser, sources, required=False)
    parser.add_argument("--format", choices=formats, default=formats[0])
    parser.add_argument(
        "--skip-rows",
        type=_banner_rows,
        action="append",
        default=[],
        metavar="SOURCE=N",
        help="rows above the header in a source's workbooks, or auto to find it; may be repeated",
    )
    _add_date_format_option(parser)


def _add_date_format_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date-format",
        action="append",
        metavar="PATTERN",
        help="for text dates that are not ISO; may be repeated (default: M/d/yyyy)",
    )


def build_parser() -> ArgumentParser:
    """The command line. Each command's function is stored as the option `run`."""
    parser = ArgumentParser(prog="duetrail", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run, output=None)
        _add_path_options(added, paths, required=True)
        return added

    reporting = command(report, "output")
    reporting.add_argument("--kind", choices=REPORT_KINDS, default="full")
    reporting.add_argument(
        "--max-link-rows",
        type=int,
        metavar="N",
        help="refuse books in which a link makes more",
    )
    _add_export_options(reporting)

    updating = command(update, "state")
    updating.add_argument("--delivery", type=int, required=True, metavar="N")
    _add_path_options(updating, ["output"], required=False)
    _add_export_options(updating)

    _add_export_options(command(load, "output"), ["xlsx"])
    _add_export_options(command(repair, "output"))
    tracing = command(trail, "output")
    tracing.add_argument(
        "--invoice", action="append", default=[], help="may be repeated"
    )
    _add_export_options(tracing)
    _add_date_format_option(command(sort, "inbox", "output"))
    command(uploads, "uploads", "output")
    exporting = command(export, "report", "output")
    exporting.add_argument(
        "--continue-sheets",
        action="store_true",
        help="go on to a further sheet when one is full",
    )
    binding = command(volumes, "report", "output")
    binding.add_argument(
        "--rows-per-volume", type=int, default=ROWS_PER_VOLUME, metavar="N"
    )
    for writing in (exporting, binding):
        writing.add_argument(
            "--spanish-headers",
            dest="headers",
            action="store_const",
            const=SPANISH_HEADERS,
        )
    reloading = command(reload, "workbooks", "output")
    reloading.add_argument(
        "--kind", choices=REPORT_KINDS, help="read all sheets of such a report"
    )
    _add_export_options(
        command(recover, "workbooks", "output"), sources=RECOVERY_SOURCES
    )

    analysing = command(analyse, "output")
    analysed = analysing.add_mutually_exclusive_group(required=True)
    analysed.add_argument("--report", metavar="PATH", help="a published report")
    analysed.add_argument(
        "--workbooks", metavar="PATH", help="a report workbook, or a folder"
    )
    analysing.add_argument(
        "--selections", metavar="PATH", help="a table of many filters"
    )
    analysing.add_argument(
        "--customer", action="append", default=[], help="may be repeated"
    )
    analysing.add_argument("--min-days", type=float)
    analysing.add_argument("--max-days", type=float)

    streaming = command(stream, "state")
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--close", action="store_true", help="the streams have ended for good"
    )
    _add_path_options(
        streaming, [*RECEIPT_SOURCES, "ledger", "uploads", "output"], required=False
    )

    querying = command(query, "data")
    querying.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    _add_path_options(querying, ["output"], required=False)
    return parser


def _get_error_tables(error: SourceError) -> dict[str, DataFrame]:
    """The tables that list in full what a refusal's message names in part."""
    if isinstance(error, FailedFiles):
        return {"failed_files": error.failures}
    return {"runaway_keys": error.keys} if isinstance(error, RunawayLinks) else {}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status: 0, or 2 if an input was refused."""
    options = build_parser().parse_args(arguments)
    spark = spark or build_session()
    try:
        options.run(spark, options)
    except SourceError as error:
        print(f"duetrail: {error}", file=sys.stderr)
        if faults := _get_error_tables(error):
            folder = f"{options.output or options.state}/refused"
            publish_tables(faults, folder)
            print(
                f"duetrail: all are listed in {get_current_version_path(spark, folder)}",
                file=sys.stderr,
            )
        return 2
    if options.output:
        print(f"published {get_current_version_path(spark, options.output)}")
    return 0
