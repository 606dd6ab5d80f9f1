"""Render chat logs for training, dropping conversations that are prefixes of longer ones.

A service that logs every request stores a snapshot of the conversation after each turn. Training
on every snapshot would repeat the early turns many times, so only maximal conversations (those
that no other conversation extends) are rendered.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Other columns are ignored.
Turns are ordered by `turn`, nulls first, with ties broken deterministically by role and content.
Duplicate rows count once. A null `role` becomes `unknown`, a null `text` becomes empty, and rows
with a null `conv_id` form one conversation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from duetrail.llm.frames import store, text_or_empty
from duetrail.operators.joins import anti_join, join_summary
from duetrail.operators.running import with_running_aggregates
from duetrail.sources.storage import drop_scratch_tables

DIGEST_BYTES = 16

_TURN_KEY = ["conv_id", "turn", "role", "digest"]


class ChatTemplate(NamedTuple):
    """The delimiters around a turn's role and text, and the role the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _hash_text(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 2 * DIGEST_BYTES))


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        _hash_text(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )


def compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its `position`, `n_turns` and conversation prefix hash.

    `prefix` is an additive rolling hash: each turn adds a 128-bit hash of its position, role
    and text. Because it is a running sum, no task has to hold a whole conversation.
    """
    distinct_turns = store(_normalize_turns(turns).select(*_TURN_KEY).distinct())
    one = lit(1)
    numbered_turns = store(
        with_running_aggregates(
            distinct_turns,
            ["conv_id"],
            _TURN_KEY[1:],
            sums={"position": one},
            totals={"n_turns": one},
        )
    )
    hash_halves = {
        half: xxhash64(lit(half), "position", "role", "digest").cast("decimal(20, 0)")
        for half in ("high", "low")
    }
    running_sums = with_running_aggregates(
        numbered_turns, ["conv_id"], ["position"], sums=hash_halves
    )
    prefixes = store(
        running_sums.withColumn("prefix", struct(*hash_halves)).drop(*hash_halves)
    )
    drop_scratch_tables(distinct_turns, numbered_turns)
    return prefixes


def find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Find conversations in `compute_prefix_hashes` output that are not a prefix of a longer one.

    Identical conversations are deduplicated to the smallest `conv_id` and counted in `n_copies`.
    """
    is_last = col("position") == col("n_turns")
    conversations = (
        prefixes.where(is_last)
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    return anti_join(conversations, prefixes.where(~is_last), ["prefix"]).drop("prefix")


def _sort_turns(turns: Column) -> Column:
    """Sort an array of turns in the same order as `compute_prefix_hashes`."""

    def to_sort_struct(turn: Column) -> Column:
        role = turn["role"].alias("role")
        text = turn["text"].alias("text")
        return struct(turn["turn"], role, _hash_text(turn["text"]), text)

    return sort_array(transform(turns, to_sort_struct))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    before_role, after_role, after_text = map(lit, template[:3])

    def render_turn(turn: Column) -> Column:
        return concat(before_role, turn["role"], after_role, turn["text"], after_text)

    return array_join(transform(turns, render_turn), "")


def _init_span_accumulator() -> Column:
    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    return struct(lit(0).cast("bigint").alias("end"), empty_spans.alias("spans"))


def _compute_trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def merge_turn(acc: Column, turn: Column) -> Column:
        header_length = len(template.before_role + template.after_role) + length(
            turn["role"]
        )
        start = acc["end"] + header_length
        end = start + length(turn["text"]) + len(template.after_text)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    return aggregate(turns, _init_span_accumulator(), merge_turn)["spans"]


def render_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render like `format_chats`, with one row per zero-based `part` of `turns_per_part` turns.

    Use this when a conversation may be too large for one row. Spans are relative to their part.

    Texts are shuffled directly to their part. Only turns after the first part need a lookup.
    """
    prefixes = compute_prefix_hashes(turns)
    turn_index = col("position") - 1
    part = zeroifnull(floor(turn_index / turns_per_part)).alias("part")
    key = struct("conv_id", part).alias("key")
    part_starts = prefixes.where(turn_index % turns_per_part == 0)
    maximal_parts = join_summary(
        part_starts, find_maximal_conversations(prefixes), ["conv_id"], null_safe=True
    )
    maximal_parts = store(maximal_parts.select(key, "n_turns", "n_copies"))
    overflow_turns = store(
        prefixes.where(turn_index >= turns_per_part).select(*_TURN_KEY, "position")
    )
    drop_scratch_tables(prefixes)

    parts = (
        join_summary(
            _normalize_turns(turns), overflow_turns, _TURN_KEY, "left", null_safe=True
        )
        .groupBy(key)
        .agg(collect_set(struct("turn", "role", "text")).alias("turns"))
        .join(maximal_parts, "key")
        .select(
            "key.*", "n_turns", "n_copies", _sort_turns(col("turns")).alias("turns")
        )
    )
    output_columns = {
        "text": _render_turns(col("turns"), template),
        "trained_spans": _compute_trained_spans(col("turns"), template),
    }
    return parts.withColumns(output_columns).drop("turns")


def _concat_part_spans(parts: Column) -> Column:
    """Concatenate the spans of consecutive parts, with offsets relative to the first part."""

    def merge_part(acc: Column, part: Column) -> Column:
        def shift_span(span: Column) -> Column:
            return struct(
                *((span[field] + acc["end"]).alias(field) for field in ("start", "end"))
            )

        spans = concat(acc["spans"], transform(part["trained_spans"], shift_span))
        return struct(
            (acc["end"] + length(part["text"])).alias("end"), spans.alias("spans")
        )

    return aggregate(parts, _init_span_accumulator(), merge_part)["spans"]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return one row per maximal conversation: (conv_id, n_turns, n_copies, text, trained_spans).

    `trained_spans` covers the turns of the template's trained role, including end markers, as
    zero-based `[start, end)` code point offsets. Texts are not escaped, so mask by these spans
    rather than by searching for markers. Long conversations are sorted and rendered across tasks
    in parts of `turns_per_part` turns, which does not affect the result.
    """
    parts = render_parts(turns, template, turns_per_part)
    is_multipart = col("n_turns") > turns_per_part
    merged_columns = {
        "text": array_join("parts.text", ""),
        "trained_spans": _concat_part_spans(col("parts")),
    }
    merged = (
        parts.where(is_multipart)
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(sort_array(collect_list(struct("part", *merged_columns))).alias("parts"))
        .withColumns(merged_columns)
    )
    return parts.where(~is_multipart).drop("part").unionByName(merged.drop("parts"))
