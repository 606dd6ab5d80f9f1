"""Repair the five exports based on the audit findings and record every change in a change log.

The repairs run in this order, each on the output of the previous one:

1. `repeated_row`: deduplicate each export, keeping the first occurrence of a row.
2. `customer_name`: standardize each customer name to its most frequent spelling.
3. `receipt_label`: correct labels that are a near-miss match for exactly one receipt.
4. `missing_application`: backfill applications from the details for receipts that have none.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from duetrail.audit.suggestions import suggest_near_miss_links
from duetrail.operators.joins import anti_join, join_salted, join_summary, union_all
from duetrail.operators.running import with_running_aggregates
from duetrail.operators.screens import with_bloom_flag
from duetrail.plans.linking import details_by_internal_id
from duetrail.plans.preparation import prepare_exports
from duetrail.quality.deliveries import find_duplicate_rows
from duetrail.quality.keys import find_name_variants
from duetrail.sources.exports import load_sources
from duetrail.sources.schemas import ALL_SOURCES, LAYOUTS, Sources, get_column_types
from duetrail.sources.storage import compact_all, materialize, publish_tables


class RepairResult(NamedTuple):
    """Repaired exports and their change log: (source, src_row, old_values, new_values)."""

    exports: Sources
    change_log: DataFrame


def _to_json_object(**values: Column | str) -> Column:
    columns = (
        col(value) if isinstance(value, str) else value for value in values.values()
    )
    return to_json(
        struct(*(column.alias(name) for name, column in zip(values, columns)))
    )


def _format_receipt_label(receipt_no: Column) -> Column:
    return concat(lit("REC-"), receipt_no)


def _serialize_row(source: str) -> Column:
    return _to_json_object(**{field.name: field.name for field in LAYOUTS[source]})


def _build_change_log(
    df: DataFrame, source: str, old: Column | None, new: Column | None
) -> DataFrame:
    values = (lit(value).cast("string") for value in (old, new))
    log = df.select(lit(source), "src_row", *values)
    return log.toDF("source", "src_row", "old_values", "new_values")


def _apply_repaired_values(
    df: DataFrame, source: str, column: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite `column` with non-null `repaired` values. Return the rows and their change log."""
    changed = df.where(col("repaired") != col(column))
    log = _build_change_log(
        changed,
        source,
        _to_json_object(**{column: column}),
        _to_json_object(**{column: "repaired"}),
    )
    return df.withColumn(column, coalesce("repaired", column)).drop("repaired"), log


def _split_change_candidates(
    df: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `changes` and rows that cannot, using a Bloom filter.

    Most rows cannot match, so they can skip the join and its shuffle.
    """
    flagged = with_bloom_flag(df, changes, ["src_row"], "is_near")
    return flagged.where("is_near").drop("is_near"), flagged.where("NOT is_near").drop(
        "is_near"
    )


def _drop_duplicate_rows(exports: Sources) -> RepairResult:
    duplicates = materialize(find_duplicate_rows(exports))
    tables = {}
    logs = []
    for source, df in exports.tables().items():
        source_duplicates = duplicates.where(col("source") == source)
        candidates, unaffected = _split_change_candidates(df, source_duplicates)
        tables[source] = union_all(
            [unaffected, candidates.join(source_duplicates, "src_row", "left_anti")]
        )
        dropped = candidates.join(source_duplicates, "src_row", "left_semi")
        logs.append(_build_change_log(dropped, source, _serialize_row(source), None))
    compacted = dict(zip(tables, compact_all(*tables.values())))
    return RepairResult(Sources(**compacted), union_all(logs))


def _standardize_names(exports: Sources) -> RepairResult:
    name_mapping = find_name_variants(exports.receipts).where(
        "customer != canonical_name"
    )
    name_mapping = materialize(
        name_mapping.select("customer", col("canonical_name").alias("repaired"))
    )
    joined = join_summary(exports.receipts, name_mapping, ["customer"], "left")
    receipts, log = _apply_repaired_values(joined, "receipts", "customer")
    return RepairResult(replace(exports, receipts=receipts), log)


def _relabel_near_misses(exports: Sources) -> RepairResult:
    label = when(count("*") == 1, _format_receipt_label(F.min("receipt_no"))).alias(
        "repaired"
    )
    labels = materialize(
        suggest_near_miss_links(exports).groupBy("source", "src_row").agg(label)
    )
    tables, logs = {}, {}
    for source in ("applications", "receivables"):
        source_labels = labels.where(col("source") == source).drop("source")
        candidates, unaffected = _split_change_candidates(
            getattr(exports, source), source_labels
        )
        labelled = union_all(
            [unaffected, candidates.join(source_labels, "src_row", "left")]
        )
        tables[source], logs[source] = _apply_repaired_values(
            labelled, source, "receipt_label"
        )
    return RepairResult(replace(exports, **tables), union_all(logs.values()))


def _add_applications(exports: Sources, max_src_row: int) -> RepairResult:
    sources = prepare_exports(exports)
    key_columns = ["receipt_no", "invoice_no"]
    unapplied = anti_join(sources.receipts, sources.applications, ["receipt_no"])
    unapplied = unapplied.select("receipt_no", "internal_id").distinct()
    details = (
        details_by_internal_id(sources).dropna(subset="invoice_no").drop("receipt_no")
    )
    missing_applications = materialize(
        join_salted(unapplied, details, ["internal_id"])
        .groupBy(key_columns)
        .agg(
            F.min("document_date").alias("invoiced_at"),
            F.min("exported_on").alias("exported_on"),
        )
    )
    new_rows = with_running_aggregates(
        missing_applications, [], key_columns, sums={"number": lit(1)}
    ).withColumns(
        {
            "src_row": max_src_row + col("number"),
            "receipt_label": _format_receipt_label(col("receipt_no")),
            "invoice_label": concat(lit("F "), "invoice_no"),
        }
    )
    log = _build_change_log(
        new_rows, "applications", None, _serialize_row("applications")
    )
    return RepairResult(
        replace(exports, applications=union_all([exports.applications, new_rows])), log
    )


def repair_exports(exports: Sources) -> RepairResult:
    """Apply the four repairs. Existing rows keep their `src_row`; new rows are numbered last."""
    max_src_row = exports.applications.agg(zeroifnull(F.max("src_row"))).first()[0]
    steps = {
        "repeated_row": _drop_duplicate_rows,
        "customer_name": _standardize_names,
        "receipt_label": _relabel_near_misses,
        "missing_application": lambda current_exports: _add_applications(
            current_exports, max_src_row
        ),
    }
    logs = []
    for name, step in steps.items():
        exports, log = step(exports)
        logs.append(log.withColumn("repair", lit(name)))
    tables = {
        name: df.select(*get_column_types(name))
        for name, df in exports.tables().items()
    }
    return RepairResult(Sources(**tables), union_all(logs))


def run_repairs(
    spark: SparkSession, locations: Mapping[str, str], output: str
) -> RepairResult:
    """Repair the five exports and atomically overwrite them and the `change_log` in `output`."""
    return publish_repairs(load_sources(spark, locations), output)


def publish_repairs(exports: Sources, output: str) -> RepairResult:
    """Like `run_repairs`, but for exports that are already loaded. Return the saved tables."""
    repaired = repair_exports(exports)
    saved = publish_tables(
        {**repaired.exports.tables(), "change_log": repaired.change_log}, output
    )
    return RepairResult(
        Sources(*(saved[name] for name in ALL_SOURCES)), saved["change_log"]
    )
