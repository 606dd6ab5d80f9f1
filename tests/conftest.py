"""Shared Spark session and data fixtures. TEST_DATA_DIR points to the sample tables."""

import os
from pathlib import Path

import pytest

from duetrail.session import build_session
from tests.support.books import GOLDEN, make_edge_case_books, write_books
from tests.support.uploads import make_edge_case_uploads


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled and a time zone where DST skips midnight."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory):
    return write_books(tmp_path_factory.mktemp("golden"), **GOLDEN)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    return write_books(
        output_dir, **make_edge_case_books(seed=1), uploads=make_edge_case_uploads()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_books(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def many_receipts(spark):
    """Return 200,000 prepared rows with unique receipt and invoice keys, usable as any export."""
    key_columns = (
        "receipt_no",
        "invoice_no",
        "entry_id",
        "payment_ref",
        "customer",
        "account_name",
    )
    return spark.range(200_000, numPartitions=8).selectExpr(
        "id AS src_row",
        *(f"CAST(id AS STRING) AS {key}" for key in key_columns),
        "CAST(1 AS DECIMAL(18, 2)) AS payment",
        "payment AS credit",
        "make_timestamp_ntz(2024, CAST(1 + id % 2 AS INT), 1, 0, 0, 0) AS paid_at",
        "paid_at AS invoiced_at",
    )
