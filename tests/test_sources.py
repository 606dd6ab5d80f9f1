"""Tests for loading exports and persisting results across failures and reruns."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, raise_error

from duetrail.sources import storage, stores
from duetrail.sources.exports import (
    conform_to_schema,
    load_sources,
    get_table_locations,
    read_exports,
)
from duetrail.sources.schemas import SourceError
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values


def test_error_lists_all_missing_sources(spark, golden_dir):
    locations = {**get_table_locations(golden_dir), "ledger": f"{golden_dir}/absent"}
    del locations["receipts"]
    with pytest.raises(
        SourceError, match=r"receipts \(no location given\), ledger \(.*absent"
    ):
        load_sources(spark, locations)


def test_error_lists_missing_and_incompatible_columns(spark, golden_dir):
    ledger = read_exports(spark, golden_dir).ledger
    with pytest.raises(SourceError, match="ledger lacks the column: paid_at, credit"):
        conform_to_schema(ledger.drop("credit", "paid_at"), "ledger")
    with pytest.raises(SourceError, match="ledger.credit is array"):
        conform_to_schema(ledger.withColumn("credit", array("credit")), "ledger")


def test_conforms_sheet_headers_and_inferred_types_to_schema(spark):
    raw_df = spark.createDataFrame(
        [
            (1, "REC 1", 12345678.0, "2/5/2024", "x"),
            (2, None, float("nan"), "2024-02-05", "y"),
        ],
        "src_row int, `Compr.Rel.` string, Asiento double, exported_on string, extra string",
    )
    assert [
        tuple(row)
        for row in conform_to_schema(raw_df, "receivables").orderBy("src_row").collect()
    ] == [
        (1, "REC 1", "12345678", date(2024, 2, 5)),
        (2, None, None, date(2024, 2, 5)),
    ]


def test_unparseable_date_fails_job(spark, golden_dir):
    ledger = read_exports(spark, golden_dir).ledger.withColumn(
        "paid_at", lit("27/11/2023")
    )
    with pytest.raises(
        PySparkException, match="ledger.paid_at cannot be read from: 27/11/2023"
    ):
        conform_to_schema(ledger, "ledger").collect()
    assert conform_to_schema(
        ledger, "ledger", ["d/M/yyyy"]
    ).first().paid_at == datetime(2023, 11, 27)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_other_formats_load_like_parquet(spark, golden_dir, tmp_path, file_format):
    ledger = read_exports(spark, golden_dir).ledger.withColumn("entry_id", lit("007"))
    writer = ledger.write.options(header=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    writer.save(f"{tmp_path}/ledger", file_format)
    loaded = load_sources(
        spark, {"ledger": f"{tmp_path}/ledger"}, ["ledger"], file_format
    ).ledger
    assert loaded.dtypes == ledger.dtypes
    assert_same_rows(loaded, ledger)
    assert loaded.agg(F.sum("credit")).first()[0] == Decimal("1900.00")


def test_failed_publish_leaves_previous_version_intact(spark, tmp_path):
    def get_published_counts():
        return [
            storage.read_published(spark, str(tmp_path), name).count() for name in "ab"
        ]

    storage.publish_tables({"a": spark.range(1), "b": spark.range(1)}, str(tmp_path))
    failing_df = spark.range(2).where(raise_error("stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        storage.publish_tables({"a": spark.range(2), "b": failing_df}, str(tmp_path))
    assert get_published_counts() == [1, 1]
    storage.publish_tables({"a": spark.range(3), "b": spark.range(3)}, str(tmp_path))
    assert get_published_counts() == [3, 3]


def _session_stub(master, checkpoint_dir):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        storage.get_shared_folder(_session_stub("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(_session_stub("yarn", None))


def test_upsert_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_DELTAS", 2)
    table = stores.UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])
    batches = [
        (["a", None, "b"], []),
        (["a"], ["b", "a"]),
        ([], [None]),
        (["b"], ["a"]),
        ([None], []),
    ]
    expected = {}
    assert collect_rows(table.read()) == []
    for batch_id, (upserted_keys, deleted_keys) in enumerate(batches):
        upserts_df, deletes_df = (
            spark.createDataFrame(
                [(key, batch_id) for key in keys], "key string, value int"
            )
            for keys in (upserted_keys, deleted_keys)
        )
        table.merge(upserts_df, batch_id, deletes_df)
        table.merge(upserts_df.withColumn("value", lit(-1)), batch_id)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, batch_id)
        assert_same_rows(
            table.read(), [{"key": k, "value": v} for k, v in expected.items()]
        )
    assert "full" in [
        version.kind for version in storage.list_versions(spark, str(tmp_path))
    ]


def test_append_table_is_idempotent_per_batch(spark, tmp_path):
    table = stores.AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id, n_rows in [(0, 2), (1, 3), (1, 50)]:
        stored_df = table.append(spark.range(n_rows), batch_id)
    assert (stored_df.count(), table.read().count(), table.read(before=1).count()) == (
        3,
        5,
        2,
    )


def list_stored_versions(table_dir) -> list[str]:
    return sorted(
        {
            file.relative_to(table_dir).parts[0][7:-13]
            for file in table_dir.rglob("*.parquet")
        }
    )


@pytest.fixture
def expiring(spark):
    session = spark.newSession()
    session.conf.set(storage.RETENTION_CONFIG_KEY, "1")
    return session


def test_append_table_compacts_batches(expiring, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MAX_DELTAS", 1)
    table = stores.AppendTable(expiring, str(tmp_path), "id bigint")
    for batch_id in range(6):
        assert collect_sorted_values(
            table.append(expiring.range(batch_id, batch_id + 1), batch_id), "id"
        ) == [(batch_id,)]
        assert collect_sorted_values(table.read(before=batch_id), "id") == [
            (n,) for n in range(batch_id)
        ]
    assert table.batches() == list(range(6)) and table.read().count() == 6
    retained_versions = [
        "01-pack",
        "02-delta",
        "03-delta",
        "03-pack",
        "04-delta",
        "05-delta",
    ]
    assert list_stored_versions(tmp_path) == retained_versions


def test_retention_expires_only_superseded_versions_from_current_run(
    expiring, tmp_path, monkeypatch
):
    def publish(n):
        storage.publish_tables({"rows": expiring.range(n)}, str(tmp_path))

    publish(1)
    monkeypatch.setattr(storage, "_OWN_VERSIONS", set())
    for n in range(2, 6):
        publish(n)
    with pytest.raises(InterruptedError), storage.new_version(expiring, str(tmp_path)):
        raise InterruptedError
    assert list_stored_versions(tmp_path) == ["01-full", "04-full", "05-full"]
    assert storage.read_published(expiring, str(tmp_path), "rows").count() == 5
    assert [
        version.number
        for version in storage.list_obsolete_versions(expiring, str(tmp_path))
    ] == [1, 2, 3]


def test_cleanup_drops_only_scratch_tables(spark, tmp_path):
    external_df = storage.write_table(spark.range(3), f"{tmp_path}/theirs")
    with storage.scratch_tables() as write_scratch:
        scratch_file = write_scratch(external_df).inputFiles()[0]
        assert storage.exists(spark, scratch_file)
    storage.drop_scratch_tables(external_df)
    assert not storage.exists(spark, scratch_file) and external_df.count() == 3
