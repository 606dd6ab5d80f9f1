"""Derive the join keys of the exports and filter out non-receipt rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from duetrail.functions.keys import (
    RECEIPT_PATTERN,
    entry_key,
    invoice_number,
    receipt_number,
)
from duetrail.operators.joins import union_all
from duetrail.sources.exports import read_exports
from duetrail.sources.schemas import TRACING_SOURCES, Sources
from duetrail.sources.storage import compact_all, drop_scratch_tables

_DERIVED_KEYS = {
    "receipt_no": ("receipt_label", receipt_number),
    "invoice_no": ("invoice_label", invoice_number),
    "entry_id": ("entry_id", entry_key),
}


def derive_keys(export: DataFrame) -> DataFrame:
    """Derive `receipt_no`, `invoice_no` and the normalized `entry_id` where their source columns exist."""
    columns = export.columns
    return export.withColumns(
        {
            key: derive(col(source_col))
            for key, (source_col, derive) in _DERIVED_KEYS.items()
            if source_col in columns
        }
    )


def _should_keep_row(export: DataFrame) -> Column:
    if "receipt_label" not in export.columns:
        return lit(True)
    return col("receipt_label").rlike(RECEIPT_PATTERN)


def drop_non_receipts(export: DataFrame) -> DataFrame:
    """Drop footers, credit notes and other rows with no receipt number. The ledger is not filtered."""
    return export.where(_should_keep_row(export))


def prepare_exports(exports: Sources) -> Sources:
    """Drop non-receipt rows and derive join keys, producing the input of all downstream steps."""
    return exports.transform(drop_non_receipts).transform(derive_keys)


@contextmanager
def prepared_once(exports: Sources) -> Iterator[Sources]:
    """Materialize `prepare_exports` for repeated reads, so labels are parsed and dropped only once."""
    sources = prepare_exports(exports)
    parsed_tables = {
        name: table.drop("receipt_label", "invoice_label")
        for name, table in sources.tables().items()
        if "receipt_label" in table.columns
    }
    materialized = compact_all(*parsed_tables.values())
    try:
        yield replace(sources, **dict(zip(parsed_tables, materialized)))
    finally:
        drop_scratch_tables(*materialized)


def read_prepared(
    spark: SparkSession, data_dir: str, source_names: Sequence[str] = TRACING_SOURCES
) -> Sources:
    """Read, validate and prepare the named exports from `data_dir`."""
    return prepare_exports(read_exports(spark, data_dir, source_names))


def list_derived_keys(exports: Sources) -> DataFrame:
    """Return every raw export row with its derived keys and whether `prepare_exports` keeps it."""

    def select_keys(source: str, df: DataFrame) -> DataFrame:
        columns = df.columns
        keys = [
            key if key in columns else lit(None).cast("string").alias(key)
            for key in _DERIVED_KEYS
        ]
        is_kept = coalesce(_should_keep_row(df), lit(False))
        return df.select(
            lit(source).alias("source"), "src_row", *keys, is_kept.alias("kept")
        )

    return union_all(
        select_keys(name, derive_keys(export))
        for name, export in exports.tables().items()
    )
