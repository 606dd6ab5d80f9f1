"""Queries that run the corpus operators on a data directory of `<name>.parquet` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
)

from duetrail.llm import bpe, languages, mixing
from duetrail.llm.boilerplate import drop_boilerplate, page_lines, url_host
from duetrail.llm.chats import format_chats
from duetrail.llm.chosen_path import compute_similarity_classes
from duetrail.llm.chunk_recipes import find_exact_duplicates
from duetrail.llm.decontamination import find_contamination
from duetrail.llm.filter_audit import (
    audit_filters,
    compute_document_features,
    build_default_filters,
)
from duetrail.llm.frames import store, text_or_empty
from duetrail.llm.licenses import scan_licenses
from duetrail.llm.suffix_index import remove_duplicate_substrings


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, with the coverage and span of each match."""
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id", "licenses", "matches"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, excluding any that another conversation continues."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("recipe")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8, 5-word shingles)."""
    return compute_similarity_classes(read_table(spark, data_dir)).drop("class_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings, and hash the remainder."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_duplicate_substrings(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = languages.train_language_model(docs.where(~col("held_out")))
    predictions = languages.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir)
    return mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs)).drop("key")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's text without the lines found on over 10% of its host's pages."""
    pages = read_table(spark, data_dir, "pages").select(
        col("page_id").alias("doc_id"),
        url_host(col("url")).alias("host"),
        page_lines(col("html")).alias("text"),
    )
    return drop_boilerplate(store(pages), col("host")).withColumnRenamed(
        "doc_id", "page_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with `benchmark` 10-grams, and the items it matches."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).documents.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five default filters (A to E) remove from each source, for every ordering."""
    features = compute_document_features(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    filters = dict(zip("ABCDE", build_default_filters().values()))
    loss_conditions = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    audit_steps = audit_filters(
        features, filters, text_or_empty("source"), loss_conditions
    )
    return audit_steps.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )
