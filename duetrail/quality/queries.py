"""Entry points that run the data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetrail.plans.preparation import read_prepared
from duetrail.quality import deliveries, keys
from duetrail.sources.exports import read_exports
from duetrail.sources.schemas import ALL_SOURCES, RECEIPT_SOURCES
from duetrail.sources.storage import create_scratch_folder


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each weekly export to detect missing, duplicate or overlong values."""
    return deliveries.profile_exports(read_exports(spark, data_dir))


def repeated_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated exports to a scratch folder and return the duplicate rows."""
    return deliveries.publish_deduplicated(
        read_exports(spark, data_dir), create_scratch_folder(spark)
    )


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ledger lines and credit that missed their weekly export, by account and month."""
    return deliveries.late_postings(read_exports(spark, data_dir, ["ledger"]).ledger)


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key coverage and fan-out for each join between the exports."""
    return keys.link_coverage(read_prepared(spark, data_dir, ALL_SOURCES))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts, invoices and payment references with conflicting values."""
    return keys.conflicting_keys(read_prepared(spark, data_dir))


def receipt_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the receipt number sequence."""
    return keys.receipt_number_gaps(read_prepared(spark, data_dir, RECEIPT_SOURCES))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a customer name to its canonical spelling."""
    return keys.find_name_variants(read_exports(spark, data_dir, ["receipts"]).receipts)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all references and other hot keys frequent enough to skew a report."""
    return keys.find_heavy_hitters(
        read_prepared(spark, data_dir, list(keys.MONITORED_KEYS))
    )
