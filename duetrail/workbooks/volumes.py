"""Export a whole report as a numbered series of four-sheet workbooks (volumes).

Each volume holds all report rows for a range of invoices, so it can be read and checked on its
own, and an index maps invoice ranges to volumes. A small report fits in one volume. Boundaries
come from a running total of the row counts per invoice, and each task packs one volume at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    equal_null,
    explode,
    format_string,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from duetrail.operators.joins import join_summary, union_all
from duetrail.operators.running import with_next_bound, with_running_aggregates
from duetrail.plans.linking import PersistFn
from duetrail.plans.reports import Report
from duetrail.sources.files import save_files
from duetrail.sources.storage import (
    COMPACT_CODEC,
    new_version,
    scratch_tables,
    write_table,
)
from duetrail.workbooks.export import (
    ROW_COUNTS,
    SHEET_ROWS,
    WORKBOOK_FOLDER,
    WORKBOOK_LISTING,
    pack_workbooks,
    stack_sheets,
)

ROWS_PER_VOLUME = 250_000
VOLUME_INDEX = "volume_index"

_INVOICE_KEY = ["invoice_no"]


def _invoice_sort_keys() -> list[Column]:
    return [isnull("invoice_no"), col("invoice_no")]


def _compute_invoice_offsets(rows: DataFrame, persist: PersistFn) -> DataFrame:
    """Compute each invoice's row count (`size`) and row offset (`before`). Nulls sort last."""
    sizes = persist(rows.groupBy(_INVOICE_KEY).agg(count("*").alias("size")))
    size = col("size")
    running_totals = with_running_aggregates(
        sizes, [], _invoice_sort_keys(), sums={"before": size}
    )
    return persist(running_totals.withColumn("before", col("before") - size))


def _volume_no(row_number: Column, rows_per_volume: int) -> Column:
    """Return the volume number for an invoice's row at `row_number`. Both are 1-based."""
    return (
        call_function("div", col("before") + row_number - 1, lit(rows_per_volume)) + 1
    )


def _attach_invoice_offsets(
    rows: DataFrame, offsets: DataFrame, rows_per_volume: int
) -> DataFrame:
    """Add `before` and `size` values that map each row to the same volumes as its invoice's own.

    Only the last invoice that starts in a volume can overflow it, so the others can share that
    invoice's offset. One offset per volume is therefore enough, which avoids a shuffle when there
    are few volumes.
    """
    last_invoice = F.max(struct("before", "size", "invoice_no")).alias("last")
    bounds = (
        offsets.groupBy(_volume_no(lit(1), rows_per_volume))
        .agg(last_invoice)
        .select("last.*")
    )
    rows_with_bounds = with_next_bound(rows, bounds, _invoice_sort_keys())
    if rows_with_bounds is None:
        return join_summary(rows, offsets, _INVOICE_KEY, null_safe=True)
    size = when(
        equal_null("invoice_no", "bound.invoice_no"), col("bound.size")
    ).otherwise(1)
    return rows_with_bounds.withColumns(
        {"before": col("bound.before"), "size": size}
    ).drop("bound")


def _assign_volumes(
    rows: DataFrame, offsets: DataFrame, rows_per_volume: int, persist: PersistFn
) -> DataFrame:
    """Add `volume_no`. Only the rows of invoices larger than one volume need to be ranked."""
    rows_with_offsets = _attach_invoice_offsets(rows, offsets, rows_per_volume)
    fits_in_volume = col("size") <= rows_per_volume
    parts = [rows_with_offsets.where(fits_in_volume).withColumn("nth", lit(1))]
    if not offsets.where(~fits_in_volume).isEmpty():
        oversized = persist(
            rows_with_offsets.where(~fits_in_volume).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        parts.append(
            with_running_aggregates(
                oversized, _INVOICE_KEY, ["sheet", "number"], sums={"nth": lit(1)}
            )
        )
    volume_no = _volume_no(col("nth"), rows_per_volume).alias("volume_no")
    return union_all(parts).select(volume_no, *rows.drop("invoice_no").columns)


def _get_invoice_ranges(offsets: DataFrame, rows_per_volume: int) -> DataFrame:
    last_row = when(col("size") > rows_per_volume, col("size")).otherwise(1)
    volumes = sequence(
        _volume_no(lit(1), rows_per_volume), _volume_no(last_row, rows_per_volume)
    )
    return (
        offsets.withColumn("volume_no", explode(volumes))
        .groupBy("volume_no")
        .agg(
            F.min("invoice_no").alias("first_invoice"),
            F.max("invoice_no").alias("last_invoice"),
        )
    )


def publish_volumes(
    report: Report,
    output_dir: str,
    rows_per_volume: int = ROWS_PER_VOLUME,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the workbooks in `output_dir` with a saved report's volumes and return their index.

    The index lists each `volume_no` with its `first_invoice`, `last_invoice`, row count per sheet
    and `file_name`. Rows from all four sheets count towards `rows_per_volume`. An invoice stays
    whole in the volume where it starts, so a volume may exceed that limit but stays below twice
    it. Only an invoice that exceeds the limit by itself is split across volumes. Rows with a null
    invoice are treated as one invoice and sort last. An empty report produces no volumes.
    """
    if not 1 <= rows_per_volume <= SHEET_ROWS // 2:
        raise ValueError(f"rows_per_volume must be from 1 to {SHEET_ROWS // 2}")
    rows, columns = stack_sheets(report, "invoice_no")
    with scratch_tables(COMPACT_CODEC) as persist, new_version(
        rows.sparkSession, output_dir
    ) as location:
        offsets = _compute_invoice_offsets(rows, persist)
        volume_rows = _assign_volumes(rows, offsets, rows_per_volume, persist)
        workbooks = pack_workbooks(volume_rows, "volume_no", columns, headers)
        file_name = format_string("report-%08d.xlsx", "volume_no").alias("file_name")
        listing = save_files(
            workbooks.select("volume_no", *ROW_COUNTS, file_name, "content"),
            f"{location}/{WORKBOOK_FOLDER}",
            f"{location}/{WORKBOOK_LISTING}",
        )
        index = _get_invoice_ranges(offsets, rows_per_volume).join(listing, "volume_no")
        return write_table(index, f"{location}/{VOLUME_INDEX}")
