"""Data quality checks on the weekly exports: nulls, duplicates and late-arriving ledger lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from duetrail.functions.money import total
from duetrail.functions.times import truncate_to_period
from duetrail.operators.joins import join_summary, union_all
from duetrail.operators.screens import bloom_filter_rows
from duetrail.sources.schemas import LAYOUTS, Sources
from duetrail.sources.storage import compact_all, new_version, write_table, write_tables


def _unpivot_columns(source: str, table: DataFrame) -> DataFrame:
    column_structs = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.data_type == "string").alias("is_text"),
            col(field.name).cast("string").alias("value"),
        )
        for field in LAYOUTS[source]
    ]
    return table.select(
        lit(source).alias("source"), "exported_on", inline(array(*column_structs))
    )


def profile_exports(exports: Sources) -> DataFrame:
    """Compute row, null and exact distinct counts and max length for each column of each export."""
    group_cols = ["source", "exported_on", "column_name"]
    value = col("value")
    unpivoted = union_all(
        _unpivot_columns(source, table) for source, table in exports.tables().items()
    )
    return (
        unpivoted.groupBy(*group_cols, "is_text", value)
        .count()
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(value.isNull(), col("count")).otherwise(0)).alias("n_null"),
            count(value).alias("n_distinct"),
            F.max(when(col("is_text"), length(value))).alias("max_length"),
        )
    )


def find_duplicate_rows(exports: Sources) -> DataFrame:
    """Find duplicates of an earlier row in the same source, ignoring `src_row` and `exported_on`.

    Row hashes are counted first, so only rows with a duplicate hash are compared by value.
    """

    def find_candidates(source: str, table: DataFrame) -> DataFrame:
        hashed = table.withColumn(
            "_hash", xxhash64(*(field.name for field in LAYOUTS[source]))
        )
        duplicate_hashes = hashed.groupBy("_hash").count().where(col("count") > 1)
        return bloom_filter_rows(hashed, duplicate_hashes, ["_hash"]).drop("_hash")

    def find_exact_duplicates(source: str, table: DataFrame) -> DataFrame:
        value_cols = [field.name for field in LAYOUTS[source]]
        groups = table.groupBy(value_cols).agg(
            F.min("src_row").alias("first_src_row"), count("*").alias("n_copies")
        )
        duplicates = join_summary(
            table, groups.where(col("n_copies") > 1), value_cols, null_safe=True
        )
        return duplicates.where(col("src_row") != col("first_src_row")).select(
            lit(source).alias("source"),
            "src_row",
            "exported_on",
            "first_src_row",
            "n_copies",
        )

    tables = exports.tables()
    candidates = compact_all(
        *(find_candidates(source, table) for source, table in tables.items())
    )
    return union_all(
        find_exact_duplicates(source, table)
        for source, table in zip(tables, candidates)
    )


def publish_deduplicated(exports: Sources, output: str) -> DataFrame:
    """Write a deduplicated copy of every export and return the persisted list of removed rows."""
    duplicates = find_duplicate_rows(exports)
    with new_version(duplicates.sparkSession, output) as location:
        duplicates = write_table(duplicates, f"{location}/repeated_rows")
        deduplicated = {
            source: table.join(
                duplicates.where(col("source") == source), "src_row", "left_anti"
            )
            for source, table in exports.tables().items()
        }
        write_tables(deduplicated, location)
    return duplicates


def late_postings(ledger: DataFrame, grace_days: int = 7) -> DataFrame:
    """Summarise lines exported more than `grace_days` after `paid_at`, by account and month."""
    delay_days = datediff("exported_on", col("paid_at").cast("date"))
    return (
        ledger.where(col("paid_at").isNotNull())
        .groupBy(
            "account_name",
            truncate_to_period(col("paid_at"), "month").alias("paid_month"),
        )
        .agg(
            count("*").alias("n_lines"),
            count_if(delay_days > grace_days).alias("n_late"),
            total("credit", delay_days > grace_days).alias("late_credit"),
            F.max(delay_days).alias("max_delay"),
        )
    )
