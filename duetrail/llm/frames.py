"""DataFrame helpers shared by the corpus operators.

Most operators compute their decisions on narrow materialized tables keyed by `row_key`, and join
back to the texts only to apply them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from duetrail.session import default_settings, apply_default_settings, get_task_count
from duetrail.sources.storage import materialize

# Spark's default batch size is tuned for short rows, and would hold tens of megabytes of documents.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return make_valid_utf8(text_or_empty(name))


def row_key(*content: Column) -> Column:
    """Build a key from `doc_id` and a `content` hash to distinguish rows with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64(*content).alias("content"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` for each array element inside `func`."""
    return transform(array(value), lambda x: func(x))[0]


def use_small_batches(spark: SparkSession) -> None:
    """Limit the bytes per Arrow batch sent to Python workers, unless the session already sets this."""
    apply_default_settings(spark, SMALL_BATCH_CONF)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which finished writes delete their shuffle files, which cannot be reused."""
    return default_settings(spark, SHUFFLE_CLEANUP_CONF)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in the shared directory, truncating its lineage."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Make each key's rows contiguous within one partition. Group sizes must be bounded."""
    return df.repartition(get_task_count(df.sparkSession), key).sortWithinPartitions(
        key
    )


def pack_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add working `columns`."""
    working_columns = (value.alias(name) for name, value in columns.items())
    return docs.select(struct("*").alias("row"), *working_columns)


def unpack_columns(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse `pack_columns` and add `results`, replacing any columns of the same name."""
    if not results:
        return df.select("row.*")
    temp_name = "_" * (1 + max(map(len, df.schema["row"].dataType.names)))
    results_struct = struct(*(value.alias(name) for name, value in results.items()))
    return (
        df.select("row", results_struct.alias(temp_name))
        .select("row.*", temp_name)
        .withColumns({name: col(temp_name)[name] for name in results})
        .drop(temp_name)
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per `key`. Spark partially deduplicates before the shuffle."""
    # Match the nullable type of a materialized key, so a join on the key avoids a second shuffle.
    df = df.withColumn("key", col("key").cast(df.schema["key"].dataType.toNullable()))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("place", row_number).where(col("place") == 1).drop("place")
