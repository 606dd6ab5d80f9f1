"""Open landing folders as streams and run jobs until all available data is processed."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from duetrail.session import SHUFFLE_PARTITIONS, default_settings, get_task_count
from duetrail.sources.exports import require_locations
from duetrail.sources.schemas import to_ddl, get_source_schema
from duetrail.sources.stores import BatchedTable
from duetrail.workbooks.uploads import UPLOAD_TYPES

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_PROVIDER_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Late data is never dropped, so state grows with the ledger. RocksDB keeps it on disk, off the heap.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": f"{_STATE_PROVIDER_PACKAGE}.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
# A backlog is processed in micro-batches of about this many bytes per task.
BATCH_BYTES_PER_TASK = 256 << 20


def open_stream(
    spark: SparkSession, name: str, folder: str, bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files in `folder`, using the schema of the named export or of `uploads`.

    Files are read in arrival order. If `bounded` is false, all pending files form one micro-batch.
    """
    require_locations(spark, {name: folder}, [name])
    schema = to_ddl(UPLOAD_TYPES) if name == "uploads" else get_source_schema(name)
    rate_limit = (
        {"maxBytesPerTrigger": BATCH_BYTES_PER_TASK * get_task_count(spark)}
        if bounded
        else {}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(folder)


class StreamJob(ABC):
    """Base class for jobs that read the streams named in `inputs` and update `table`."""

    inputs: tuple[str, ...]
    table: BatchedTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, committing to `table` last. Earlier steps may rerun on retry."""

    def run(self, *streams: DataFrame) -> None:
        """Process all available data in `streams`, which must be in the same order as `inputs`."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(self._store_once)
        )
        partition_settings = {SHUFFLE_PARTITIONS: str(get_task_count(self.spark))}
        with default_settings(self.spark, STATE_SETTINGS | partition_settings):
            query = writer.start()
        query.awaitTermination()

    def close(self) -> None:
        """Mark the streams as ended. This is a no-op unless the job buffers rows."""

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.batches():
            # Committed before a restart, but Spark's state only advances if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)
