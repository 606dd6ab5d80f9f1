"""Document fingerprinting with spot signatures, using only built-in Spark functions.

Based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008). Stopwords are common in prose and rare
in menus and banners, so the chains of content words that follow them capture a page's content
rather than its boilerplate. Document similarity is the Jaccard similarity of the signature sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from duetrail.llm.frames import evaluate_once, store, text_or_empty
from duetrail.operators.joins import join_salted, join_summary

# Articles, auxiliaries and the most common prepositions in English, French, German and Spanish.
ANCHOR_WORDS = tuple("""
    a an and are as at be been by can for from had has have in is it of on that the this to was
    were will with
    au avec dans de des du en est et la le les par pas pour que qui sont sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich sind und von zu
    al con del el es las lo los no para por se son su una y
    """.split())
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9


def compute_spot_signatures(
    text: Column,
    anchors: Sequence[str] = ANCHOR_WORDS,
    chain_length: int = 2,
    distance: int = 1,
    max_gap: int = 32,
) -> Column:
    """Return a text's distinct signatures as a sorted, non-empty array of 64-bit hashes.

    A signature is an anchor word plus every `distance`-th content word after it, up to
    `chain_length` words or the end of the text. Case and punctuation are ignored. In a gap without
    anchors that exceeds `max_gap` words or half of the text, every word starts a chain, so other
    languages are covered too. A text with no words is hashed whole as a single signature.
    """
    text = coalesce(text, lit(""))

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        offsets = range(distance - 1, chain_length * distance, distance)
        return xxhash64(
            anchor, *(get(content_words, start + offset) for offset in offsets)
        )

    def build_signatures(
        words: Column, content_words: Column, anchor_positions: Column
    ) -> Column:
        # The anchor at position `pos` is preceded by `i` anchors and `pos - i` content words.
        anchor_hashes = transform(
            anchor_positions,
            lambda pos, i: hash_chain(words[pos], content_words, pos - i),
        )

        def get_long_gap_indices(pos: Column, i: Column) -> Column:
            gap_length = pos - coalesce(get(anchor_positions, i - 1) + 1, lit(0))
            is_long = (gap_length > max_gap) | (2 * gap_length > F.size(words))
            return when(is_long, sequence(pos - i - gap_length, pos - i - 1))

        long_gaps = array_compact(
            transform(
                array_append(anchor_positions, F.size(words)), get_long_gap_indices
            )
        )
        gap_hashes = transform(
            flatten(long_gaps),
            lambda pos: hash_chain(content_words[pos], content_words, pos + 1),
        )
        fallback = array(xxhash64(text))
        return when(F.size(words) > 0, concat(anchor_hashes, gap_hashes)).otherwise(
            fallback
        )

    def hash_words(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(*anchors))
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(*anchors), pos))
        )
        parts = struct(content_words.alias("content"), anchor_positions.alias("spots"))
        return evaluate_once(
            parts,
            lambda fields: build_signatures(words, fields["content"], fields["spots"]),
        )

    signatures = evaluate_once(
        regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), hash_words
    )
    return sort_array(array_distinct(signatures))


def compute_fingerprint(signatures: Column) -> Column:
    """Return the SHA-256 hex digest of a signature set. Equal sets, and so equal texts, share it."""
    return sha2(array_join(signatures.cast("array<string>"), " "), 256)


def compute_length_bucket(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that sets with similarity >= `threshold` are at most one bucket apart."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return floor(log(size) / (_EPSILON - math.log(threshold)))


def likeness(left: Column, right: Column, threshold: float = 0.1) -> Column:
    """Return the Jaccard similarity of two signature columns, with length-based pruning.

    Pairs whose length buckets rule out a similarity of `threshold` score 0 without being
    compared. All other results are exact.
    """
    left_size = F.size(left)
    right_size = F.size(right)
    bucket_distance = F.abs(
        compute_length_bucket(left_size, threshold)
        - compute_length_bucket(right_size, threshold)
    )
    jaccard = evaluate_once(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (left_size + right_size - overlap),
    )
    return when(bucket_distance <= 1, jaccard).otherwise(0.0)


def with_fingerprints(docs: DataFrame, **chain_options) -> DataFrame:
    """Add `signatures` and `fingerprint` columns. Null text is treated as empty."""
    signatures_df = docs.withColumn(
        "signatures", compute_spot_signatures(text_or_empty(), **chain_options)
    )
    return signatures_df.withColumn(
        "fingerprint", compute_fingerprint(col("signatures"))
    )


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of just enough of each set's rarest signatures to find all matches."""
    postings = signature_sets.select(
        "fingerprint",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    postings_with_counts = join_summary(
        postings, postings.groupBy("signature").count(), ["signature"]
    )
    rarest_first = Window.partitionBy("fingerprint").orderBy("count", "signature")
    remaining = col("size") - row_number().over(rarest_first) + 1
    return (
        postings_with_counts.withColumn("remaining", remaining)
        .where(col("remaining") >= (threshold - _EPSILON) * col("size"))
        .where(col("count") > 1)
        .select(
            "signature",
            compute_length_bucket(col("size"), threshold).alias("partition"),
            struct("size", "fingerprint", "remaining").alias("own"),
        )
    )


def find_similar_fingerprints(
    fingerprinted_docs: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return each pair of distinct fingerprints with Jaccard similarity >= `threshold` once.

    Takes the output of `with_fingerprints`, which also maps fingerprints back to documents, and
    returns (fingerprint, other_fingerprint, likeness). Identical sets are deduplicated first. A
    set is compared only with sets in the same or next length bucket that share one of its rarest
    signatures.
    """
    signature_sets = store(
        fingerprinted_docs.select("fingerprint", "signatures").distinct()
    )
    index = store(_build_prefix_index(signature_sets, threshold))
    left = col("own")
    right = col("other")
    bucket = col("partition")
    probes = index.withColumn("partition", explode(array(bucket, bucket + 1)))
    postings = index.withColumnRenamed("own", "other")
    joined = join_salted(
        probes, postings, ["signature", "partition"], spread_by="other"
    )
    max_overlap = least(left["remaining"], right["remaining"])
    max_similarity = max_overlap / (left["size"] + right["size"] - max_overlap)
    candidates = (
        joined.where((left < right) & (max_similarity >= threshold - _EPSILON))
        .select(left["fingerprint"], right["fingerprint"])
        .toDF("fingerprint", "other_fingerprint")
        .distinct()
    )
    other_sets = signature_sets.toDF("other_fingerprint", "other_signatures")
    candidate_sets = join_summary(
        join_summary(candidates, signature_sets, ["fingerprint"]),
        other_sets,
        other_sets.columns[:1],
    )
    similarity = likeness(col("signatures"), col("other_signatures"), threshold)
    pairs = candidate_sets.select(
        "fingerprint", "other_fingerprint", similarity.alias("likeness")
    )
    return pairs.where(col("likeness") >= threshold)
