"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from duetrail.functions import cells, keys, money, times
from duetrail.functions.names import name_key


@pytest.fixture
def check(shuffling_spark):
    def assert_outputs(expression, expected: dict):
        input_df = shuffling_spark.createDataFrame(pa.table({"given": list(expected)}))
        results = input_df.select("given", expression(col("given"))).collect()
        assert dict(results) == expected

    return assert_outputs


def test_receipt_number(check):
    valid = {
        "REC-00000042": "00000042",
        "REC - 7": "7",
        "PREC\u00a05": "5",
        "x REC 0001-00000042": "0001",
        "RECIBO REC9": "9",
        "REC \u0667": "\u0667",
    }
    check(
        keys.receipt_number,
        valid | dict.fromkeys(["RECIBO 12", "rec 12", "REC--3", "", None]),
    )


def test_invoice_number(check):
    expected = {
        "F FA100-00000042 cuota 1 de 3": "FA100-00000042 cuota",
        "FA": "",
        None: None,
    }
    check(keys.invoice_number, expected)


def test_entry_key(check):
    unchanged = {text: text for text in ["00123", "AJ-1.0", "1.00", ".0", "1.0\n"]}
    check(keys.entry_key, unchanged | {"123.0": "123", "": None, None: None})


def test_internal_key(check):
    invalid = dict.fromkeys([str(2**63), "\u0667", "-1", " 1", "", None])
    check(keys.internal_key, invalid | {"0" * 30 + "42": 42, str(2**63 - 1): 2**63 - 1})


def test_last_digits_without_leading_zeros(check):
    expected = {"X REC 0003-00000042 a": "42", "rec 000": "0", "rec": None}
    check(
        lambda label: keys.strip_leading_zeros(keys.extract_last_digits(label)),
        expected,
    )


def test_parse_dates_ignores_session_time_zone(check):
    valid = {
        "05/01/2024": datetime(2024, 5, 1),
        "9/8/2024": datetime(2024, 9, 8),
        "2024-09-08": datetime(2024, 9, 8),
        "2024-09-08T00:30:01": datetime(2024, 9, 8, 0, 30, 1),
    }
    invalid = [
        "27/11/2023",
        "2024-02-30",
        " 2024-01-01",
        "2024-1-1",
        "0000-01-01",
        "5/1/24",
    ]
    check(times.parse_dates, valid | dict.fromkeys(invalid))
    check(
        lambda text: times.parse_dates(text, ["d/M/yyyy"]),
        {"05/01/2024": datetime(2024, 1, 5)},
    )


def test_elapsed_days_rounds_down(check):
    start = lit("2024-09-07 23:00:00").cast(times.TIMESTAMP_TYPE)
    expected = {
        "2024-09-08 01:00": 0,
        "2024-09-07 22:00": -1,
        "2024-09-08 23:00": 1,
        None: None,
    }
    check(
        lambda end: times.elapsed_days(start, end.cast(times.TIMESTAMP_TYPE)), expected
    )


def test_parse_money(check):
    valid = {
        "-1204.5": Decimal("-1204.50"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
    }
    check(
        money.parse_money,
        valid | dict.fromkeys(["1.204,50", " 1", "1e3", "1" + "0" * 16]),
    )


def test_format_money_and_days(check):
    amounts = {"-1204.5": "-1,204.50", "0": "0.00"}
    check(lambda text: money.format_money(text.cast(money.TOTAL_TYPE)), amounts)
    check(
        lambda text: money.format_days(text.cast("double")),
        {"1204.5": "1204.50", None: None},
    )


def test_numeric_cell_conversion(check):
    labels = {
        "123.0": "123",
        "1.2345678E7": "12345678",
        "1.5": "1.5",
        "1E+40": "1" + "0" * 40,
    }
    check(cells.number_as_text, labels)
    check(
        cells.number_as_id,
        {"12.9": 12, "-12.9": -12, "5.01E9": 5_010_000_000, "1E+19": None},
    )


def test_serial_to_timestamp(check):
    valid_1900 = {
        "45543.0208333333": datetime(2024, 9, 8, 0, 30),
        "1": datetime(1900, 1, 1),
        "61": datetime(1900, 3, 1),
    }
    invalid = dict.fromkeys(["-1", "3000000", "1E+300", "NaN"])
    check(
        lambda serial: cells.serial_to_timestamp(serial, lit(False)),
        valid_1900 | invalid,
    )
    check(
        lambda serial: cells.serial_to_timestamp(serial, lit(True)),
        {"0": datetime(1904, 1, 1)},
    )


def test_name_key(check):
    expected = {
        "Peña S.A.": "penasa",
        "PEN\u0303A  sa": "penasa",
        "\ufb01n \u00b2": "fin2",
    }
    check(name_key, expected | {"…": "", None: None})
