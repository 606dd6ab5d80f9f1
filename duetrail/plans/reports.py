"""The four report kinds and the batch job that loads the exports and publishes a report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duetrail.functions.times import MONTH_FIRST_FORMATS
from duetrail.operators.dealing import split_by_key_frequency, scale_partitions_for
from duetrail.operators.joins import union_all
from duetrail.plans import indicator
from duetrail.plans.fan_out import require_bounded_links
from duetrail.plans.linking import (
    RANK_COLUMNS,
    PersistFn,
    match_receipts,
    stage_row_counts,
    trace_payments,
    unshared,
    with_days,
    with_source_ranks,
)
from duetrail.plans.preparation import prepared_once
from duetrail.plans.recovery import recover_entries, recover_invoices, union_payments
from duetrail.session import run_concurrently
from duetrail.sources.exports import load_sources
from duetrail.sources.schemas import ALL_SOURCES, TRACING_SOURCES, Sources
from duetrail.sources.storage import (
    caching,
    get_current_version_path,
    new_version,
    read_published,
    write_tables,
)

log = logging.getLogger(__name__)


class Listings(NamedTuple):
    """The detail rows behind an indicator, plus the unmatched rows."""

    detail: DataFrame
    unmatched_entries: DataFrame
    unmatched_invoices: DataFrame


class Report(NamedTuple):
    """Days outstanding per invoice, with the supporting listings."""

    indicator: DataFrame
    detail: DataFrame
    unmatched_entries: DataFrame
    unmatched_invoices: DataFrame


class ReportRun(NamedTuple):
    """A persisted report and the row count after each linking stage."""

    report: Report
    stage_counts: dict[str, int]


def build_direct_listings(sources: Sources, persist: PersistFn = unshared) -> Listings:
    """Build the listings from the ledgers only. `persist` is applied to reused DataFrames."""
    receipts = match_receipts(sources, persist)
    payments = trace_payments(receipts.matched, sources, persist)
    return Listings(with_days(payments.matched), payments.unmatched, receipts.unmatched)


def apply_recovery(
    direct_listings: Listings, sources: Sources, persist: PersistFn = unshared
) -> Listings:
    """Return the listings with unmatched rows recovered from the receipt details where possible."""
    recovery_tasks = [
        partial(recover_entries, direct_listings.unmatched_entries, sources, persist),
        partial(recover_invoices, direct_listings.unmatched_invoices, sources, persist),
    ]
    entries, invoices = run_concurrently(
        direct_listings.detail.sparkSession, recovery_tasks
    )
    detail = with_days(union_payments(entries.matched, direct_listings.detail))
    return Listings(detail, entries.unmatched, invoices.unmatched)


class ReportKind(NamedTuple):
    """A report kind's required sources, indicator, recovery flag and omitted listing columns."""

    required: tuple[str, ...]
    indicator: Callable[[Sources, DataFrame | None], DataFrame]
    recovers: bool = False
    omitted: tuple[str, ...] = ()


REPORT_KINDS = {
    "full": ReportKind(ALL_SOURCES, indicator.full_indicator, recovers=True),
    "direct": ReportKind(ALL_SOURCES, indicator.direct_indicator),
    "summed-payment": ReportKind(
        TRACING_SOURCES, indicator.summed_payment_indicator, omitted=("internal_id",)
    ),
    "payment-weighted": ReportKind(
        TRACING_SOURCES,
        indicator.payment_weighted_indicator,
        omitted=("internal_id", "account_name"),
    ),
}


def _build_listings_for_kind(
    sources: Sources, kind: str, persist: PersistFn = unshared
) -> Listings:
    config = REPORT_KINDS[kind]
    direct_listings = build_direct_listings(sources, persist)
    listings = (
        apply_recovery(direct_listings, sources, persist)
        if config.recovers
        else direct_listings
    )
    return Listings(*(table.drop(*config.omitted) for table in listings))


def build_report(sources: Sources, kind: str = "full") -> Report:
    """Build a report's four tables from prepared sources as lazy DataFrames.

    This triggers the Spark jobs that sample each link's join keys, but materializes no report rows.
    """
    return Report(
        REPORT_KINDS[kind].indicator(sources, None),
        *_build_listings_for_kind(sources, kind),
    )


def write_report(sources: Sources, location: str, kind: str = "full") -> Report:
    """Write the four report tables to a new folder and return the persisted tables.

    The tables share cached join results, which are populated when the next join's keys are sampled.
    Each join therefore runs once, and the indicator adds one shuffle of the detail by invoice.
    """
    with scale_partitions_for(*sources.tables().values()), caching() as cache:
        listings = _build_listings_for_kind(with_source_ranks(sources), kind, cache)
        detail_splits = split_by_key_frequency(
            cache(listings.detail), sources.key("invoice_no")
        )
        indicator_df = union_all(
            REPORT_KINDS[kind].indicator(sources, split) for split in detail_splits
        )
        report = Report(
            indicator_df, *(table.drop(*RANK_COLUMNS.values()) for table in listings)
        )
        return Report(**write_tables(report._asdict(), location))


def read_report(spark: SparkSession, folder: str) -> Report:
    """Read the latest report published in `folder`."""
    version_path = get_current_version_path(spark, folder)
    return Report(
        *(read_published(spark, version_path, name) for name in Report._fields)
    )


def publish_report(
    exports: Sources, output: str, kind: str = "full", max_link_rows: int | None = None
) -> ReportRun:
    """Atomically replace the four report tables in `output` and log the stage row counts.

    If `max_link_rows` is set, each link's output rows are counted first. If any link would exceed
    the limit, nothing is written and `RunawayLinks` is raised with the offending keys.
    """
    spark = exports.ledger.sparkSession
    with prepared_once(exports) as sources, new_version(spark, output) as location:
        if max_link_rows is not None:
            require_bounded_links(sources, max_link_rows, REPORT_KINDS[kind].recovers)
        report, stage_counts = run_concurrently(
            spark,
            [
                lambda: write_report(sources, location, kind),
                lambda: dict(stage_row_counts(sources).collect()),
            ],
        )
    log.info(
        "published the %s report in %s; rows by stage: %s", kind, output, stage_counts
    )
    return ReportRun(report, stage_counts)


def run_report(
    spark: SparkSession,
    locations: Mapping[str, str],
    output: str,
    kind: str = "full",
    file_format: str = "parquet",
    date_formats: Sequence[str] = MONTH_FIRST_FORMATS,
    max_link_rows: int | None = None,
) -> ReportRun:
    """Run the batch job: read the exports at `locations` and publish the report to `output`.

    Raises `SourceError` before writing anything if a source or column is missing, or if a link
    would produce more than `max_link_rows` rows. An interrupted run leaves the previous report in
    place and is safe to retry.
    """
    required_sources = REPORT_KINDS[kind].required
    exports = load_sources(
        spark, locations, required_sources, file_format, date_formats
    )
    return publish_report(exports, output, kind, max_link_rows)
