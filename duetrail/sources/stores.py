"""Parquet tables updated in numbered batches, each applied exactly once.

Each batch is a committed version of the table's folder. Writes are idempotent: rewriting a
committed batch is a no-op, so a streaming or delivery job can replay its last step on restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from duetrail.operators.joins import join_summary
from duetrail.operators.screens import bloom_filter_rows
from duetrail.sources.storage import COMPACT_CODEC, Version, new_version, list_versions

# Compact a table once its number of uncompacted batches exceeds this threshold.
MAX_DELTAS = 10


class BatchedTable(ABC):
    """A table in `folder` with a declared schema. It is empty until its first batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self._stored_schema = StructType.fromDDL(schema)

    @abstractmethod
    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the batch ID `before`."""

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted({version.number for version in self._versions()})

    def _versions(self, before: int | None = None) -> list[Version]:
        committed = list_versions(self.spark, self.folder)
        return [
            version
            for version in committed
            if before is None or version.number < before
        ]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            columns = [
                lit(None).cast(f.dataType).alias(f.name) for f in self._stored_schema
            ]
            return self.spark.range(0).select(*columns).limit(0)
        paths = [version.path for version in versions]
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _commit(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        columns = [
            col(field.name).cast(field.dataType) for field in self._stored_schema
        ]
        with new_version(self.spark, self.folder, batch_id, kind) as location:
            rows.select(*columns).write.parquet(location, compression=COMPACT_CODEC)


class AppendTable(BatchedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its stored rows."""
        if batch_id not in self.batches():
            deltas = [
                version for version in self._live_versions() if version.kind == "delta"
            ]
            if len(deltas) > MAX_DELTAS:
                self._commit(self._scan(deltas), deltas[-1].number, "pack")
            self._commit(rows, batch_id, "delta")
        return self._scan(
            [
                version
                for version in self._versions()
                if version[:2] == (batch_id, "delta")
            ]
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(self._live_versions(before))

    def _live_versions(self, before: int | None = None) -> list[Version]:
        committed = self._versions(before)
        compacted = [version for version in committed if version.kind == "pack"]
        return compacted + [
            version for version in committed if not compacted or version > compacted[-1]
        ]


class SnapshotTable(BatchedTable):
    """A table in which each batch is a full snapshot that replaces the previous one."""

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with `rows` as of `batch_id`."""
        if batch_id not in self.batches():
            self._commit(rows, batch_id, "full")

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(self._versions(before)[-1:])


class UpsertTable(BatchedTable):
    """A merge-on-read table in which each batch upserts rows by key.

    A batch stores only its changes. Reads return each key's rows from the latest batch that has it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        super().__init__(spark, folder, f"{schema}, _batch bigint, _deleted boolean")
        self.key = list(key)

    def merge(
        self, rows: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `deleted`. A key present in both is upserted."""
        if batch_id in self.batches():
            return
        changes = rows.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_batch", lit(batch_id)).select(
            *self._stored_schema.names
        )
        live_versions = self._live_versions()
        if len(live_versions) > MAX_DELTAS:
            self._commit(
                self._latest(self._scan(live_versions).unionByName(changes)),
                batch_id,
                "full",
            )
        else:
            self._commit(changes, batch_id, "delta")

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering to `keys` before any shuffle."""
        live_versions = self._live_versions(before)
        stored_df = self._scan(live_versions)
        if keys is not None:
            stored_df = bloom_filter_rows(stored_df, keys, self.key)
            lookup_keys = keys.select(*self.key).distinct()
            stored_df = join_summary(
                stored_df, lookup_keys, self.key, "left_semi", null_safe=True
            )
        current_df = (
            self._latest(stored_df)
            if len(live_versions) > 1
            else stored_df.where(~col("_deleted"))
        )
        return current_df.drop("_batch", "_deleted")

    def _live_versions(self, before: int | None = None) -> list[Version]:
        committed = self._versions(before)
        snapshot_indices = [
            i for i, version in enumerate(committed) if version.kind == "full"
        ]
        return committed[max(snapshot_indices, default=0) :]

    def _latest(self, changes: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(desc("_batch"))
        ranked_df = changes.withColumn("_age", rank().over(window))
        return ranked_df.where((col("_age") == 1) & ~col("_deleted")).drop("_age")
