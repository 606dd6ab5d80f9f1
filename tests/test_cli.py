"""End-to-end CLI tests, including the workbook export and reload round trip."""

import pytest

from duetrail.cli import main
from duetrail.sources.exports import get_table_locations
from duetrail.sources.storage import read_published
from tests.support.compare import defined_rows
from tests.support.uploads import golden_workbook
from tests.support.xlsx import HEADERS


@pytest.fixture
def run(spark):
    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*args, *flags], spark)

    return run_cli


def test_report_export_reload_and_analyse(run, spark, tmp_path, capsys):
    files = {source: tmp_path / f"{source}.xlsx" for source in HEADERS}
    for source, file in files.items():
        file.write_bytes(golden_workbook(source, 4 if source == "ledger" else 0))
    report_dir, workbooks_dir, reloaded_dir, analysis_dir = (
        f"{tmp_path}/{name}" for name in "abcd"
    )
    assert (
        run("report", format="xlsx", skip_rows="ledger=4", output=report_dir, **files)
        == 0
    )
    assert "with_invoices: 11 rows" in capsys.readouterr().out
    assert (
        run(
            "export",
            "--spanish-headers",
            "--continue-sheets",
            report=report_dir,
            output=workbooks_dir,
        )
        == 0
    )
    assert run("reload", workbooks=workbooks_dir, output=reloaded_dir) == 0
    assert (
        run(
            "analyse",
            report=reloaded_dir,
            output=analysis_dir,
            customer="Alba",
            max_days=20,
        )
        == 0
    )
    assert (
        read_published(spark, analysis_dir, "chosen_summary").first().mean_days == 15.0
    )


def test_missing_source_exits_with_status_2(run, golden_dir, tmp_path, capsys):
    assert run("report", output=tmp_path, ledger=f"{golden_dir}/ledger.parquet") == 2
    assert "missing source: receipts" in capsys.readouterr().err


def test_update(run, spark, golden_dir, tmp_path):
    dirs = {"state": f"{tmp_path}/state", "output": f"{tmp_path}/out"}
    assert run("update", delivery=1, **dirs, **get_table_locations(golden_dir)) == 0
    assert read_published(spark, dirs["output"], "indicator").count() == 5


def test_stream(run, spark, golden_dir, tmp_path):
    static_sources = get_table_locations(
        golden_dir, ["receipts", "applications", "receivables"]
    )
    spark.read.parquet(f"{golden_dir}/ledger.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    dirs = {"state": f"{tmp_path}/state", "output": f"{tmp_path}/out"}
    assert (
        run(
            "stream",
            "invoice-days",
            ledger=f"{tmp_path}/landing",
            **dirs,
            **static_sources,
        )
        == 0
    )
    assert read_published(spark, dirs["output"], "invoice_days").count() == 4


def test_query(run, spark, golden_dir, tmp_path):
    assert run("query", "receipt_outcomes", data=golden_dir, output=tmp_path) == 0
    outcomes = read_published(spark, str(tmp_path), "receipt_outcomes").orderBy(
        "receipt_no"
    )
    assert [row.outcome for row in outcomes.collect()] == [
        "traced",
        "recovered",
        "recovered",
        "invoice_in_details",
        "no_invoice",
        "entry_unmatched",
        "uncredited",
        "uncredited",
        "traced",
        "traced",
    ]


def test_corrupt_file_fails_report_but_not_load(run, spark, tmp_path):
    files = {source: tmp_path / f"{source}.xlsx" for source in HEADERS}
    for source, file in files.items():
        file.write_bytes(b"" if source == "ledger" else golden_workbook(source))
    assert run("report", format="xlsx", output=f"{tmp_path}/report", **files) == 2
    failed_files = read_published(spark, f"{tmp_path}/report/refused", "failed_files")
    assert [file.path for file in failed_files.collect()] == ["ledger.xlsx"]
    assert run("load", output=f"{tmp_path}/tables", **files) == 0
    assert (
        read_published(spark, f"{tmp_path}/tables", "files")
        .where("status = 'ok'")
        .count()
        == 4
    )


def test_sort_detects_sources_and_load_detects_header_row(run, spark, tmp_path):
    (tmp_path / "in").mkdir()
    files = {source: tmp_path / "in" / str(n) for n, source in enumerate(HEADERS)}
    for source, file in files.items():
        file.write_bytes(golden_workbook(source, 3 if source == "ledger" else 0))
    assert run("sort", inbox=tmp_path / "in", output=tmp_path / "sorted") == 0
    assert (
        run("load", skip_rows="ledger=auto", output=tmp_path / "loaded", **files) == 0
    )
    for output in ("sorted", "loaded"):
        valid_files = read_published(spark, f"{tmp_path}/{output}", "files").where(
            "status = 'ok'"
        )
        assert [file.source for file in valid_files.orderBy("path").collect()] == list(
            HEADERS
        )


def test_repair(run, spark, golden_dir, tmp_path):
    assert run("repair", output=tmp_path, **get_table_locations(golden_dir)) == 0
    assert not read_published(spark, str(tmp_path), "change_log").isEmpty()
