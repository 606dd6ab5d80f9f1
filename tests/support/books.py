"""Small accounting export datasets for tests. All names and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MONEY = pa.decimal128(18, 2)
TIME = pa.timestamp("us")
TEXT = pa.string()
ID = pa.int64()
FIELDS = {
    "receipts": {
        "receipt_label": TEXT,
        "customer": TEXT,
        "internal_id": ID,
        "payment": MONEY,
    },
    "applications": {"receipt_label": TEXT, "invoice_label": TEXT, "invoiced_at": TIME},
    "receivables": {"receipt_label": TEXT, "entry_id": TEXT},
    "ledger": {
        "entry_id": TEXT,
        "account_name": TEXT,
        "payment_ref": TEXT,
        "paid_at": TIME,
        "credit": MONEY,
    },
    "receipt_details": {
        "receipt_label": TEXT,
        "invoice_label": TEXT,
        "document_date": TIME,
        "value_date": TIME,
        "payment": MONEY,
    },
}
SCHEMAS = {
    **{
        name: {"src_row": ID, **fields, "exported_on": pa.date32()}
        for name, fields in FIELDS.items()
    },
    "selections": {
        "selection_id": ID,
        "customers": pa.list_(TEXT),
        "min_days": pa.float64(),
        "max_days": pa.float64(),
    },
    "uploads": {
        "file_id": ID,
        "set_id": ID,
        "source": TEXT,
        "uploaded_at": TIME,
        "skip_rows": pa.int32(),
        "content": pa.binary(),
    },
}


def _coerce_value(value, dtype):
    if value is not None and dtype == MONEY:
        return Decimal(str(value))
    return (
        datetime.fromisoformat(value)
        if isinstance(value, str) and dtype == TIME
        else value
    )


def write_books(data_dir, **tables) -> str:
    """Write each table as Parquet. Rows are dicts, or tuples without `src_row` and `exported_on`."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = []
        for row_number, row in enumerate(tables.get(name, []), start=1):
            values = (
                row
                if isinstance(row, dict)
                else dict(zip(FIELDS.get(name, schema), row))
            )
            record = {"src_row": row_number, "exported_on": date(2024, 2, 5), **values}
            rows.append(
                {
                    column: _coerce_value(record.get(column), dtype)
                    for column, dtype in schema.items()
                }
            )
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_books_as_of(data_dir, cutoff: date) -> dict:
    """Read the five export tables, keeping rows exported on or before `cutoff`."""
    return {
        name: [row for row in read_rows(data_dir, name) if row["exported_on"] <= cutoff]
        for name in FIELDS
    }


# One receipt for each code path in the report.
GOLDEN = {
    "receipts": [
        ("REC-01", "Alba", 101, 1000),  # two instalments
        ("REC-02", "Boreal", 102, 500),  # entry missing from the ledger
        ("REC-03", "Boreal", 103, 300),  # no entry; same invoice as receipt 2
        ("REC-04", "Cedro", 104, 200),  # invoice only in receipt_details
        ("REC-05", "Cedro", 105, 150),  # no invoice in any table
        ("REC-06", "Cedro", 106, 80),  # no ledger line and no details
        ("REC-07", "Duna", 107, 70),  # only a zero credit
        ("REC-08", "Duna", 108, 60),  # only a null credit
        ("REC-09", "Alba", 109, 900),  # pays two invoices
        ("REC-10", "Boreal", 110, 100),  # credited, then reversed
        ("Total general", None, None, 3360),
    ],
    "applications": [
        ("REC 01", "F FA-01", "2024-01-01"),
        ("REC 02", "F FA-02", "2024-01-01"),
        ("REC 03", "F FA-02", "2024-01-01"),
        ("REC 06", "F FA-06", "2024-01-01"),
        ("REC 07", "F FA-07", "2024-01-01"),
        ("REC 08", "F FA-08", "2024-01-01"),
        ("REC 09", "F FA-09", "2024-01-01"),
        ("REC 09", "F FA-10", "2024-01-11"),
        ("REC 10", "F FA-11", "2024-01-01"),
    ],
    "receivables": [(f"REC - {n:02}", f"5{n:02}") for n in (1, 2, 6, 7, 8, 9, 10)],
    "ledger": [
        ("501", "Cheques", "A", "2024-01-02", 0),
        ("601", "Cheques", "A", "2024-01-11", 400),
        ("602", "Cheques", "A", "2024-01-31", 600),
        ("507", "Cheques", "Z", "2024-01-02", 0),
        ("508", "Cheques", "N", "2024-01-02", None),
        ("509.0", "Cheques", "M", "2024-01-21", 900),
        ("510", "Cheques", "R", "2024-01-06", 100),
        ("603", "Cheques", "R", "2024-01-09", -100),
    ],
    "receipt_details": [
        ("REC102", "F FA-02", "2024-01-01", "2024-01-06", 500),
        ("REC103", "F FA-02", "2024-01-01", "2024-01-14", 300),
        ("REC104", "F FA-04", "2024-01-01", "2024-01-08", 200),
    ],
}

# Deliberately malformed names: markup, control characters, escapes and Unicode variants.
EDGE_CASE_NAMES = [
    "Peña S.A.",
    "PEN\u0303A SA",
    " peña  s.a ",
    'A & <B> "C"',
    "two\r\nlines\t\x01",
    "_x0041_ _x0042\x02",
    "\U0001f600 \ufb01n",
    "\uff26IN",
    "",
    "...",
    None,
]


def make_edge_case_books(seed: int) -> dict:
    """Generate low-cardinality exports with key collisions, ties, duplicates and missing keys."""
    rng = random.Random(seed)

    def maybe_edge_case(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def make_receipt_label():
        n = rng.randrange(70)
        edge_cases = (
            f"rec {n}",
            f"REC{n}",
            f"X REC 0003-{n:08}",
            f"REC {n:08}",
            "REC \u0667",
            None,
        )
        return maybe_edge_case(f"REC-{n:08}", *edge_cases, "Subtotal", "REC 000")

    def make_detail_label():
        n = rng.randrange(60)
        return maybe_edge_case(
            f"REC{n}", f"REC 00{n}", "REC" + "9" * 25, "REC \u0667", None
        )

    def make_invoice_label():
        edge_cases = ("FA", None, "F \U0001f600", "F \uffee" + "x" * 30)
        return maybe_edge_case(f"F A-{rng.randrange(80)}", *edge_cases)

    def make_entry_id():
        n = rng.randrange(130)
        return maybe_edge_case(str(n), f"{n}.0", f"0{n}", f"{n}.0\n", "", None)

    def make_timestamp():
        day = datetime(2024, 9, 8) + timedelta(
            days=rng.choice([1, 30, 45]) * rng.randrange(-9, 3)
        )
        offset_seconds = rng.choice([0, 0, 0, 1e-6, 1800, 43200, 86399.999999])
        return maybe_edge_case(
            day + timedelta(seconds=offset_seconds), None, datetime(2024, 6, 30, 23)
        )

    def make_amount():
        return maybe_edge_case(
            rng.choice([100, 100, 250.01, 0.05, 999_999.99, -100]), 0, None, -250.01
        )

    def make_payment_ref():
        return maybe_edge_case(f"CH{rng.randrange(70)}", None, None, "", "VARIOS")

    def make_account_name():
        return rng.choice(["Banco", "BANCO", "Cheques", "", None])

    def make_customer():
        return rng.choice(EDGE_CASE_NAMES)

    def make_internal_id():
        return maybe_edge_case(rng.randrange(80), None)

    table_specs = {
        "receipts": (
            90,
            [make_receipt_label, make_customer, make_internal_id, make_amount],
        ),
        "applications": (130, [make_receipt_label, make_invoice_label, make_timestamp]),
        "receivables": (90, [make_receipt_label, make_entry_id]),
        "ledger": (
            240,
            [
                make_entry_id,
                make_account_name,
                make_payment_ref,
                make_timestamp,
                make_amount,
            ],
        ),
        "receipt_details": (
            90,
            [
                make_detail_label,
                make_invoice_label,
                make_timestamp,
                make_timestamp,
                make_amount,
            ],
        ),
    }
    tables = {}
    for name, (count, factories) in table_specs.items():
        rows = [
            dict(zip(FIELDS[name], (factory() for factory in factories)))
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 10)
        row_numbers = rng.sample(range(-(10**12), 10**12), len(rows))
        export_dates = [
            date(2023, 11, 5) + timedelta(weeks=4 * rng.randrange(18)) for _ in rows
        ]
        tables[name] = [
            {**row, "src_row": row_number, "exported_on": day}
            for row, row_number, day in zip(rows, row_numbers, export_dates)
        ]
    # This invoice is recovered initially, then retracted by a late-arriving zero-credit entry.
    retracted_row = {
        "receipt_label": "REC 900",
        "invoice_label": "F gone",
        "entry_id": "900",
    }
    retracted_row |= {"payment": 5, "payment_ref": "idle", "credit": 0}
    for name, rows in tables.items():
        day = date(2025, 2, 3) if name == "ledger" else date(2023, 11, 6)
        rows.append({**retracted_row, "exported_on": day})
    nan, inf = float("nan"), float("inf")
    tables["selections"] = [
        (1, None, None, None),
        (2, [], nan, 30.0),
        (3, [], 50.0, 10.0),
        (4, [], -inf, -70.0),
        (5, EDGE_CASE_NAMES * 2, -100.0, nan),
        (6, [None], None, None),
        (7, ["", "nobody"], 0.0, inf),
        (8, [], 0.0, 0.0),
    ]
    return tables
