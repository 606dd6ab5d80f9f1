"""Schemas of the five accounting exports: column names, spreadsheet headers and data types."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from duetrail.functions.money import MONEY_TYPE
from duetrail.functions.times import TIMESTAMP_TYPE


class SourceError(ValueError):
    """An input is missing or does not match the expected schema."""


class Field(NamedTuple):
    """An export column and its spreadsheet header."""

    name: str
    header: str
    data_type: str


Layout = tuple[Field, ...]

# Headers match the accounting system's output.
LAYOUTS: dict[str, Layout] = {
    "receipts": (
        Field("receipt_label", "Recibo", "string"),
        Field("customer", "Nombre", "string"),
        Field("internal_id", "Interno", "bigint"),
        Field("payment", "Pago", MONEY_TYPE),
    ),
    "applications": (
        Field("receipt_label", "Comprobante", "string"),
        Field("invoice_label", "Factura", "string"),
        Field("invoiced_at", "FechaFactura", TIMESTAMP_TYPE),
    ),
    "receivables": (
        Field("receipt_label", "Compr.Rel.", "string"),
        Field("entry_id", "Asiento", "string"),
    ),
    "ledger": (
        Field("entry_id", "Asiento", "string"),
        Field("account_name", "Nombre cuenta", "string"),
        Field("payment_ref", "Referencia", "string"),
        Field("paid_at", "Fecha", TIMESTAMP_TYPE),
        Field("credit", "Haber", MONEY_TYPE),
    ),
    "receipt_details": (
        Field("receipt_label", "Recibo", "string"),
        Field("invoice_label", "Comprobante", "string"),
        Field("document_date", "Fecha Comp.", TIMESTAMP_TYPE),
        Field("value_date", "Fecha del Valor", TIMESTAMP_TYPE),
        Field("payment", "Pago", MONEY_TYPE),
    ),
}

ALL_SOURCES = tuple(LAYOUTS)
RECEIPT_SOURCES = ("receipts", "applications", "receivables")
TRACING_SOURCES = (*RECEIPT_SOURCES, "ledger")


def get_column_types(source: str) -> dict[str, str]:
    """Return a stored export's column types, including its source row number and export date."""
    field_types = {field.name: field.data_type for field in LAYOUTS[source]}
    return {"src_row": "bigint", **field_types, "exported_on": "date"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def get_source_schema(source: str) -> str:
    """Return the declared schema of a stored export as a DDL string."""
    return to_ddl(get_column_types(source))


@dataclass(frozen=True)
class Sources:
    """A job's input exports. Exports that the job does not need may be None.

    `scope` lists columns, present in every table, that split the rows into separate sets of
    accounting books, such as one per branch office. Reports never join across scopes. The
    analyses and controls expect a single scope.
    """

    receipts: DataFrame | None = None
    applications: DataFrame | None = None
    receivables: DataFrame | None = None
    ledger: DataFrame | None = None
    receipt_details: DataFrame | None = None
    scope: tuple[str, ...] = ()

    def tables(self) -> dict[str, DataFrame]:
        """Return the available tables, keyed by source name."""
        tables = {name: getattr(self, name) for name in ALL_SOURCES}
        return {name: df for name, df in tables.items() if df is not None}

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sources:
        """Apply `func` to every table."""
        return replace(self, **{name: func(df) for name, df in self.tables().items()})

    def where(self, condition: Column) -> Sources:
        """Filter every table by `condition`."""
        return self.transform(lambda df: df.where(condition))

    def key(self, *columns: str) -> list[str]:
        """Return a join or grouping key made of the scope columns followed by `columns`."""
        return [*self.scope, *columns]
