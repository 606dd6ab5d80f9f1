"""Synthetic uploads table, including deliberately corrupt files and invalid cells."""

from tests.support.books import GOLDEN
from tests.support.xlsx import HEADERS, NumberCell, RawCell, build_zip, build_workbook


def golden_workbook(source: str, skip_rows: int = 0) -> bytes:
    preamble_rows = [["Listado"], *[[]] * skip_rows][:skip_rows]
    return build_workbook([*preamble_rows, HEADERS[source], *GOLDEN[source]])


def make_edge_case_uploads() -> list[tuple]:
    receipt_headers = HEADERS["receipts"]
    ledger_headers = HEADERS["ledger"]
    valid_workbook = golden_workbook("receipts")
    reordered_workbook = build_workbook(
        {
            "Datos": [
                ["Pago", "Extra", "Interno", "Nombre", "Recibo", "Pago"],
                [
                    NumberCell("1000.004"),
                    "x",
                    "101",
                    "Alba",
                    RawCell('t="s"><v>0</v>'),
                    "ignored",
                ],
                [
                    RawCell("><f>1+1</f><v>2.005</v>"),
                    None,
                    7.9,
                    NumberCell("1.2E3"),
                    " REC-02 ",
                ],
                [
                    RawCell('t="e"><v>#N/A</v>'),
                    "only an extra column",
                    "no id",
                    RawCell(">"),
                ],
                [1000, None, 101, "Alba", "REC-01"],
            ],
            "Filtros": [receipt_headers, ["REC-99", "Other sheet", 1, 1]],
        },
        shared=["<si><r><t>REC</t></r><r><t>-01</t></r></si>"],
    )
    date1904_workbook = build_workbook(
        [ledger_headers, [501, "Cheques", "A", 43840.5, "-1204.5"]], date1904=True
    )
    bad_cells_workbook = build_workbook(
        [
            ledger_headers,
            [1, "Banco", "A", "27/11/2023", "1.204,50"],
            [2, "Banco", "B", "1/31/2024", 5],
            [3, "Banco", "C", "2024-02-30", NumberCell("1E+16")],
        ]
    )
    earlier_date = "2024-03-01"
    later_date = "2024-03-02"
    golden_uploads = [
        (set_id, source, earlier_date, skip_rows, golden_workbook(source, skip_rows))
        for set_id, skip_rows in [(1, 0), (2, 4), (3, 1)]
        for source in HEADERS
    ]
    uploads = [
        (2, "receipts", later_date, 0, reordered_workbook),
        (3, "ledger", later_date, 0, bad_cells_workbook),
        *golden_uploads,
        (1, "ledger", "2024-02-01", 0, date1904_workbook),
        (
            1,
            "receipt_details",
            earlier_date,
            0,
            build_workbook([HEADERS["receipt_details"]]),
        ),
        (4, "receipts", earlier_date, 0, b""),
        (4, "receipts", earlier_date, 0, valid_workbook[:-30]),
        (4, "receipts", earlier_date, 0, valid_workbook.replace(b"Cedro", b"Cerdo")),
        (4, "applications", earlier_date, 0, build_zip({"listado.xml": "<a/>"})),
        (4, "receivables", earlier_date, 1, golden_workbook("receivables")),
        (
            4,
            "ledger",
            earlier_date,
            0,
            build_workbook(
                [["asiento", *ledger_headers[1:4]], [1, "a", "b", "no date"]]
            ),
        ),
        (5, "Ledger", earlier_date, 0, golden_workbook("ledger")),
    ]
    return [((index - 9) * 10**17, *upload) for index, upload in enumerate(uploads)]
