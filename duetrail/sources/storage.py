"""Scratch tables and versioned output folders on the cluster's shared file system.

Results are never overwritten in place. A job writes a new version of its output folder and then
commits it atomically by creating a marker file, so readers never see a partial result.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from duetrail.session import is_local, run_concurrently
from duetrail.sources.schemas import SourceError

COMMIT_MARKER = "_COMMITTED"
# Number of its own superseded results that a run retains per folder. If unset, all are retained.
RETENTION_CONFIG_KEY = "spark.duetrail.replacedVersionsKept"
# Tables of keys and amounts are about half as large with this codec as with the default.
COMPACT_CODEC = "zstd"

# The size Spark reports for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1
_VERSION_PATTERN = re.compile(r"v(?P<number>[0-9]+)-(?P<kind>[a-z]+)-[0-9a-f]+")
# The folder of each scratch table created by this run. `drop_scratch_tables` deletes only these.
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Unexpired versions written by this run. No other version is ever deleted.
_OWN_VERSIONS: set[str] = set()


class Version(NamedTuple):
    """A committed folder: a `full` snapshot, a `delta` on earlier versions, or a `pack`.

    A pack is a compaction of all deltas since the previous pack.
    """

    number: int
    kind: str
    path: str


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, including scheme and authority."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duetrail-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique subfolder of the shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/duetrail-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def input_bytes(rows: DataFrame) -> int:
    """Sum the known input sizes of `rows` from plan statistics, without triggering a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def write_table(
    rows: DataFrame,
    location: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    rows.write.parquet(location, partitionBy=partition_by, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(
    rows: DataFrame, partition_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Materialize `rows` as a scratch table, which survives executor loss.

    Unlike a checkpoint, a table gives the optimizer its actual size and supports column pruning.
    """
    folder = create_scratch_folder(rows.sparkSession)
    table = write_table(rows, f"{folder}/rows", partition_by, codec)
    _SCRATCH_TABLES[table] = folder
    return table


def materialize_sorted(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `rows` bucketed and sorted by `key`, so two such tables join without a shuffle.

    `rows` should already be partitioned by `key`, or every task writes a file to every bucket.
    """
    spark = rows.sparkSession
    name = f"duetrail_{uuid.uuid4().hex}"
    folder = create_scratch_folder(spark)
    rows.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
        name, format="parquet", path=to_qualified_uri(spark, f"{folder}/rows")
    )
    table = spark.table(name)
    # The plan already holds the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {name}")
    _SCRATCH_TABLES[table] = folder
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other tables are ignored."""
    for table in tables:
        if folder := _SCRATCH_TABLES.pop(table, None):
            file_system, path = _resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Run `materialize` on several tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, rows) for rows in tables]
    )


def compact(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with `COMPACT_CODEC`, which suits tables of keys and amounts."""
    return materialize(rows, codec=COMPACT_CODEC)


def compact_all(*tables: DataFrame) -> list[DataFrame]:
    """Run `compact` on several tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(compact, rows) for rows in tables]
    )


@contextmanager
def scratch_tables(
    codec: str | None = None,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes scratch tables, and drop those tables on exit."""
    tracked_tables: list[DataFrame] = []

    def materialize_and_track(rows: DataFrame) -> DataFrame:
        table = materialize(rows, codec=codec)
        tracked_tables.append(table)
        return table

    try:
        yield materialize_and_track
    finally:
        drop_scratch_tables(*tracked_tables)


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames to executor disk, and unpersist them on exit.

    A cached DataFrame keeps its lineage, so partitions lost with an executor are recomputed.
    """
    cached: list[DataFrame] = []

    def cache(rows: DataFrame) -> DataFrame:
        cached.append(rows.persist(StorageLevel.DISK_ONLY))
        return rows

    try:
        yield cache
    finally:
        for rows in reversed(cached):
            rows.unpersist()


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions in `folder`, oldest first."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escaped_folder}/v*/{COMMIT_MARKER}"
    )
    names = (
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern)
    )
    return sorted(
        Version(int(match["number"]), match["kind"], f"{folder}/{match[0]}")
        for match in map(_VERSION_PATTERN.fullmatch, names)
        if match
    )


def list_obsolete_versions(
    spark: SparkSession, folder: str, kept: int = 1
) -> list[Version]:
    """List the versions not needed by the current result or the previous `kept` results."""
    committed = list_versions(spark, folder)
    base_versions = [version for version in committed if version.kind != "delta"]
    if len(base_versions) <= kept:
        return []
    oldest_retained = base_versions[-1 - kept]
    return [
        version
        for version in committed
        if version < oldest_retained and version.kind != "pack"
    ]


def _expire_own_versions(spark: SparkSession, folder: str) -> None:
    """Delete the data of obsolete versions this run wrote, keeping commit markers as a record."""
    retention_count = spark.conf.get(RETENTION_CONFIG_KEY, None)
    if retention_count is None:
        return
    # Retain at least one previous result, because a batch replayed after a restart reads it.
    for version in list_obsolete_versions(spark, folder, max(int(retention_count), 1)):
        if version.path in _OWN_VERSIONS:
            _OWN_VERSIONS.remove(version.path)
            file_system, path = _resolve_hadoop_path(spark, version.path)
            for entry in file_system.listStatus(path):
                if entry.getPath().getName() != COMMIT_MARKER:
                    file_system.delete(entry.getPath(), True)


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or `folder` itself if it has none."""
    committed = list_versions(spark, folder)
    return committed[-1].path if committed else folder


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int | None = None, kind: str = "full"
) -> Iterator[str]:
    """Yield a path to write to, and commit it as a version of `folder` if the block succeeds.

    Each attempt gets a unique path, so partial output from an interrupted run is never read.
    Concurrent writers to the same folder are not supported.
    """
    if number is None:
        number = (
            max((version.number for version in list_versions(spark, folder)), default=0)
            + 1
        )
    location = f"{folder}/v{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
    yield location
    file_system, marker = _resolve_hadoop_path(spark, f"{location}/{COMMIT_MARKER}")
    file_system.create(marker).close()
    _OWN_VERSIONS.add(location)
    _expire_own_versions(spark, folder)


def write_tables(
    tables: Mapping[str, DataFrame], location: str
) -> dict[str, DataFrame]:
    """Write new tables to `<location>/<name>` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write = partial(write_table, codec=COMPACT_CODEC)
    write_actions = [
        partial(write, rows, f"{location}/{name}") for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Atomically publish `tables` as a new version of `folder` and return the saved tables."""
    with new_version(next(iter(tables.values())).sparkSession, folder) as location:
        return write_tables(tables, location)


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` from the latest version in `folder`."""
    location = f"{get_current_version_path(spark, folder)}/{name}"
    if not exists(spark, location):
        raise SourceError(f"there is no saved table '{name}' in {folder}")
    return spark.read.parquet(location)
