"""Minimal XLSX writer and reference reader, implemented independently of the library."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple
from xml.dom import minidom
from xml.sax.saxutils import escape

from tests.support.books import FIELDS, ID, MONEY, TEXT

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADERS = {
    "receipts": ["Recibo", "Nombre", "Interno", "Pago"],
    "applications": ["Comprobante", "Factura", "FechaFactura"],
    "receivables": ["Compr.Rel.", "Asiento"],
    "ledger": ["Asiento", "Nombre cuenta", "Referencia", "Fecha", "Haber"],
    "receipt_details": [
        "Recibo",
        "Comprobante",
        "Fecha Comp.",
        "Fecha del Valor",
        "Pago",
    ],
}


class RawCell(str):
    """A cell's XML from its attributes on, such as `t="e"><v>#N/A</v>`."""


class NumberCell(str):
    """The text stored in a numeric cell."""


def _cell_xml(address, value) -> str:
    if value is None:
        return ""
    if isinstance(value, RawCell):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, (NumberCell, int, float)):
        return f'<c r="{address}"><v>{value}</v></c>'
    return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'


def _sheet_xml(rows) -> str:
    if not isinstance(rows, str):
        rows = "".join(
            f'<row r="{n}">{"".join(_cell_xml(f"{c}{n}", v) for c, v in zip("ABCDEFGHIJ", row))}</row>'
            for n, row in enumerate(rows, start=1)
            if row
        )
    return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows}</sheetData></worksheet>'


def build_zip(parts: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(sheets, shared=(), date1904=False) -> bytes:
    """Build a workbook from one sheet's rows or a {name: rows} dict, numbering sheet files in reverse."""
    sheets = sheets if isinstance(sheets, dict) else {"Hoja1": sheets}
    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for name, n in sheet_numbers.items()
    )
    sheet_rels = [
        (f"s{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in sheet_numbers.values()
    ]

    def relationships_xml(*rels):
        items = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in rels
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    return build_zip(
        {
            "_rels/.rels": relationships_xml(
                ("w", "officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": relationships_xml(
                *sheet_rels, ("t", "sharedStrings", "sharedStrings.xml")
            ),
            "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{"".join(shared)}</sst>',
            **{
                f"xl/worksheets/sheet{n}.xml": _sheet_xml(sheets[name])
                for name, n in sheet_numbers.items()
            },
        }
    )


def read_workbook(content: bytes) -> tuple[dict, datetime]:
    """Return ({sheet: {row: {column letters: text or NumberCell}}}, the date serial epoch)."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def extract_text(element, tag):
        descendants = element.getElementsByTagName(tag)
        text = "".join(
            node.data for descendant in descendants for node in descendant.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    def read_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = extract_text(cell, "v")
        if cell_type == "inlineStr":
            return extract_text(cell, "t")
        if cell_type == "e" or not raw_value:
            return None
        return shared[int(raw_value)] if cell_type == "s" else NumberCell(raw_value)

    has_shared = "xl/sharedStrings.xml" in archive.namelist()
    shared = (
        [extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
        if has_shared
        else []
    )
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = defaultdict(dict)
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            letters, row_number = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            rows[int(row_number)][letters] = read_cell(cell)
    is_1904 = any(
        p.getAttribute("date1904") == "1"
        for p in find_elements("workbook.xml", "workbookPr")
    )
    return sheets, datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)


def serial_to_datetime(serial: str, epoch: datetime) -> datetime:
    return epoch + timedelta(seconds=round(Decimal(serial) * 86400))


def _convert_cell(cell, field_type, epoch):
    """Convert a cell to its field type, raising ValueError for an invalid date or amount."""
    number = Decimal(cell) if isinstance(cell, NumberCell) else None
    if field_type == TEXT:
        return (
            str(int(number))
            if number is not None and number == int(number)
            else str(cell)
        )
    if field_type == ID:
        integer = (
            int(Decimal(cell))
            if number is not None or re.fullmatch("[0-9]+", cell)
            else None
        )
        return integer if integer is not None and abs(integer) < 2**63 else None
    if field_type == MONEY:
        if number is not None or re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell):
            if abs(Decimal(cell)) < 10**16:
                return Decimal(cell).quantize(Decimal("0.01"), ROUND_HALF_UP)
        raise ValueError(cell)
    if number is not None:
        return serial_to_datetime(cell, epoch)
    return (
        datetime.strptime(cell, "%m/%d/%Y")
        if "/" in cell
        else datetime.fromisoformat(cell)
    )


class ScanResult(NamedTuple):
    status: str
    missing_headers: str | None = None
    rows: dict | None = None
    bad_cells: tuple = ()


def reference_scan(upload: dict) -> ScanResult:
    source = upload["source"]
    header_row = upload["skip_rows"] + 1
    if source not in HEADERS:
        return ScanResult("unknown_source")
    try:
        sheets, epoch = read_workbook(upload["content"])
    except (zipfile.BadZipFile, KeyError):
        return ScanResult("unreadable")
    sheet = next(iter(sheets.values()))
    columns = {
        header: letters for letters, header in reversed(sheet[header_row].items())
    }
    if missing := [header for header in HEADERS[source] if header not in columns]:
        return ScanResult("missing_column", "|".join(missing))
    rows, bad_cells = {}, []
    for row_number in (n for n in sheet if n > header_row):
        row = dict.fromkeys(FIELDS[source])
        for header, (name, field_type) in zip(HEADERS[source], FIELDS[source].items()):
            if cell := sheet[row_number].get(columns[header]):
                try:
                    row[name] = _convert_cell(cell, field_type, epoch)
                except ValueError:
                    bad_cells.append(
                        (
                            row_number,
                            header,
                            "money" if field_type == MONEY else "date",
                            cell,
                        )
                    )
        if any(value is not None for value in row.values()):
            rows[row_number] = row
    return (
        ScanResult("bad_value", bad_cells=tuple(bad_cells))
        if bad_cells
        else ScanResult("ok", rows=rows)
    )


def get_latest_uploads(uploads: list[dict]) -> dict:
    """Return the latest upload per (set_id, source), ignoring unknown sources."""
    sorted_uploads = sorted(
        uploads, key=lambda upload: (upload["uploaded_at"], upload["file_id"])
    )
    return {
        (u["set_id"], u["source"]): u for u in sorted_uploads if u["source"] in HEADERS
    }


def reference_detect_source(content: bytes) -> tuple:
    """Infer (source, skip_rows, status, n_rows) from a file's content alone."""
    try:
        sheet = next(iter(read_workbook(content)[0].values()))
    except (zipfile.BadZipFile, KeyError):
        return None, None, "unreadable", None
    candidates = [
        (row_number - 1, source)
        for row_number in sorted(sheet)
        for source, headers in HEADERS.items()
        if set(headers) <= set(sheet[row_number].values())
    ]
    if sum(candidate[0] == candidates[0][0] for candidate in candidates) != 1:
        return None, None, "unrecognised", None
    skip_rows, source = candidates[0]
    result = reference_scan(
        {"source": source, "skip_rows": skip_rows, "content": content}
    )
    return (
        source,
        skip_rows,
        result.status,
        None if result.rows is None else len(result.rows),
    )
