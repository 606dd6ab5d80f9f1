"""Test the upload jobs against a pure-Python reference parser run on the same workbooks."""

from collections import Counter, defaultdict
from itertools import count, pairwise

from duetrail.streaming.queries import stream_workbook_ingest
from duetrail.workbooks import queries
from duetrail.workbooks.uploads import run_set_reports
from tests.support.books import read_rows, write_books
from tests.support.compare import (
    assert_same_rows,
    defined_rows,
    collect_rows,
    collect_sorted_values,
)
from tests.support.xlsx import (
    HEADERS,
    get_latest_uploads,
    read_workbook,
    reference_scan,
    build_workbook,
)


def scan_reference_uploads(data_dir):
    return [
        (upload, reference_scan(upload)) for upload in read_rows(data_dir, "uploads")
    ]


def assert_rows_match_tuples(df, expected):
    assert_same_rows(df, [dict(zip(df.columns, row)) for row in expected])


def get_complete_sets(data_dir) -> dict:
    valid_uploads = defaultdict(list)
    for (set_id, _), upload in get_latest_uploads(
        read_rows(data_dir, "uploads")
    ).items():
        if reference_scan(upload).status == "ok":
            valid_uploads[set_id].append(upload)
    return {
        set_id: files
        for set_id, files in valid_uploads.items()
        if len(files) == len(HEADERS)
    }


def write_combined_books(files, output_dir) -> str:
    books, row_numbers = defaultdict(list), count()
    for upload in sorted(files, key=lambda upload: upload["file_id"]):
        for _, row in sorted(reference_scan(upload).rows.items()):
            books[upload["source"]].append({**row, "src_row": next(row_numbers)})
    return write_books(output_dir, **books)


def test_file_status(spark, data_dir):
    status_df = queries.upload_file_status(spark, data_dir)
    expected = [
        (u["file_id"], u["set_id"], u["source"], scan.status, scan.missing_headers)
        + ((len(scan.rows), False) if scan.status == "ok" else (None, True))
        for u, scan in scan_reference_uploads(data_dir)
    ]
    assert_rows_match_tuples(
        status_df.withColumn("message", status_df.message.isNotNull()), expected
    )


def test_bad_cells(spark, data_dir):
    expected = [
        (u["file_id"], *cell)
        for u, scan in scan_reference_uploads(data_dir)
        for cell in scan.bad_cells
    ]
    assert_rows_match_tuples(queries.workbook_bad_cells(spark, data_dir), expected)


def test_set_readiness(spark, data_dir):
    uploads = read_rows(data_dir, "uploads")
    statuses = {
        key: reference_scan(u).status for key, u in get_latest_uploads(uploads).items()
    }
    expected = []
    for set_id, n_files in Counter(upload["set_id"] for upload in uploads).items():
        missing = [source for source in HEADERS if (set_id, source) not in statuses]
        failed = [
            source for source in HEADERS if statuses.get((set_id, source), "ok") != "ok"
        ]
        blocking_sources = "|".join(missing), "|".join(failed)
        expected.append(
            (
                set_id,
                n_files,
                5 - len(missing),
                *blocking_sources,
                not any(blocking_sources),
            )
        )
    assert_rows_match_tuples(queries.upload_set_readiness(spark, data_dir), expected)


def test_revision_changes(spark, data_dir):
    history = defaultdict(list)
    for u, scan in scan_reference_uploads(data_dir):
        if scan.status == "ok":
            row_counts = Counter(tuple(row.values()) for row in scan.rows.values())
            history[u["set_id"], u["source"]].append(
                (u["uploaded_at"], u["file_id"], row_counts)
            )
    expected = [
        (
            file_id,
            previous_id,
            *key,
            (new & old).total(),
            (new - old).total(),
            (old - new).total(),
        )
        for key, revisions in history.items()
        for (_, previous_id, old), (_, file_id, new) in pairwise(sorted(revisions))
    ]
    assert_rows_match_tuples(queries.upload_revision_changes(spark, data_dir), expected)


def test_set_reports_are_computed_independently_per_set(spark, data_dir, tmp_path):
    expected = [
        {"set_id": set_id, **row}
        for set_id, files in get_complete_sets(data_dir).items()
        for row in defined_rows(
            write_combined_books(files, tmp_path / str(set_id)), "direct_report"
        )
    ]
    assert_same_rows(queries.upload_set_reports(spark, data_dir), expected)


def test_upload_job_reports_failures_and_writes_one_workbook_per_set(
    spark, awkward_dir, tmp_path
):
    outputs = run_set_reports(
        spark.read.parquet(f"{awkward_dir}/uploads.parquet"), str(tmp_path)
    )
    assert Counter(row["status"] for row in collect_rows(outputs.failed_files)) == {
        "unreadable": 4,
        "missing_column": 2,
        "bad_value": 1,
        "unknown_source": 1,
    }
    assert collect_sorted_values(outputs.refused_sets, "set_id") == [(3,), (4,), (5,)]
    assert collect_sorted_values(outputs.workbook_listing, "set_id", "status") == [
        (1, "ok"),
        (2, "ok"),
    ]
    (workbook_path,) = tmp_path.glob("*/workbooks/report-1-*.xlsx")
    sheets, _ = read_workbook(workbook_path.read_bytes())
    assert [len(rows) - 1 for rows in sheets.values()] == [5, 7, 3, 2]
    assert all("set_id" not in rows[1].values() for rows in sheets.values())


def test_set_exceeding_max_rows_is_split_across_sheets_in_one_workbook(
    spark, awkward_dir, tmp_path
):
    uploads_df = spark.read.parquet(f"{awkward_dir}/uploads.parquet").where(
        "set_id IN (1, 3)"
    )
    outputs = run_set_reports(uploads_df, str(tmp_path), max_rows=3)
    assert collect_sorted_values(outputs.refused_sets, "set_id") == [(3,)]
    (workbook_path,) = tmp_path.glob("*/workbooks/*")
    sheets, _ = read_workbook(workbook_path.read_bytes())
    assert [len(rows) - 1 for rows in sheets.values()] == [3, 2, 3, 3, 1, 3, 2]


def test_empty_ready_set_writes_header_only_workbook(spark, tmp_path):
    workbooks = {
        source: build_workbook([headers]) for source, headers in HEADERS.items()
    }
    files = [
        (n, 1, source, "2024-03-01", 0, workbooks[source])
        for n, source in enumerate(workbooks)
    ]
    uploads_df = spark.read.parquet(
        f"{write_books(tmp_path, uploads=files)}/uploads.parquet"
    )
    run_set_reports(uploads_df, f"{tmp_path}/out")
    (workbook_path,) = tmp_path.glob("out/*/workbooks/*")
    assert [
        len(rows) for rows in read_workbook(workbook_path.read_bytes())[0].values()
    ] == [1] * 4


def test_ingest_keeps_rows_from_latest_uploads(spark, data_dir):
    expected = []
    for key, upload in get_latest_uploads(read_rows(data_dir, "uploads")).items():
        scan = reference_scan(upload)
        rows = (scan.rows or {}).values()
        amount = sum(row.get("payment") or row.get("credit") or 0 for row in rows)
        expected.append((*key, upload["file_id"], scan.status, len(rows), amount))
    assert_rows_match_tuples(stream_workbook_ingest(spark, data_dir), expected)
