"""Tests for prefix encoder parity with tiktoken and encode/decode round trips in Spark."""

import struct
from unittest import mock

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from duetrail.llm import bpe
from duetrail.llm.prefix_tables import PrefixEncoder
from duetrail.llm.splitting import build_splitter
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.compare import collect_rows

VOCABULARY = bpe.load_vocabulary()
ENCODER = PrefixEncoder(VOCABULARY.tokens(), build_splitter(VOCABULARY.pattern))
TEXTS = st.text("ab the'sll19 \n\t\x1c\x85\xa0 éß漢😀.-", max_size=40)


def build_tiktoken_encoding(vocabulary):
    ranks, pattern = vocabulary
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


TIKTOKEN_ENCODING = build_tiktoken_encoding(VOCABULARY)


def numbers(ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", ids)]


def encode_texts(encoder, texts) -> list[list[int]]:
    return list(map(numbers, encoder.encode(texts).to_pylist()))


@given(st.lists(TEXTS | st.text(st.characters(max_codepoint=0x700)), max_size=20))
@settings(max_examples=500, deadline=None)
def test_token_ids_match_tiktoken(texts):
    assert encode_texts(ENCODER, texts) == list(
        map(TIKTOKEN_ENCODING.encode_ordinary, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    characters = "".join(map(chr, range(0x110000))).encode(errors="ignore").decode()
    # These merges reveal whether a character is grouped with a preceding letter, digit or quote.
    tokens = [
        bytes([*prefix, byte])
        for prefix in (b"", b"a", b"1", b"'")
        for byte in range(256)
    ]
    probe_vocab = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    encoder = PrefixEncoder(probe_vocab.tokens(), build_splitter(probe_vocab.pattern))
    for start in range(0, len(characters), 1 << 16):
        texts = [
            f"a{char}1{char}'{char}" for char in characters[start : start + (1 << 16)]
        ]
        assert encode_texts(encoder, texts) == list(
            map(build_tiktoken_encoding(probe_vocab).encode_ordinary, texts)
        )


@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.lists(st.text("abc", max_size=30), min_size=30, max_size=40),
)
@settings(max_examples=500, deadline=None)
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(tokens, texts):
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    vocabulary = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(ranked_tokens)}
    )
    expected = list(map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts))
    encoder = PrefixEncoder(vocabulary.tokens(), build_splitter(vocabulary.pattern))
    assert encode_texts(encoder, texts) == expected


@given(TEXTS, TEXTS, TEXTS, TEXTS)
@settings(max_examples=500, deadline=None)
def test_incremental_encoding_matches_full_encoding(prefix, removed, added, suffix):
    old = prefix + removed + suffix
    new = prefix + added + suffix
    revised = ENCODER.revise(old, ENCODER.revise("", [], old)[1], new)
    assert revised == ENCODER.revise("", [], new)
    assert numbers(revised[0]) == TIKTOKEN_ENCODING.encode_ordinary(new)


@pytest.mark.parametrize(
    "old", [generate_text(1, 2000), "lokamite" * 1000], ids=["prose", "one-piece"]
)
def test_edit_recomputes_only_nearby_prefix_table_entries(old):
    prefix_table = ENCODER.revise("", [], old)[1]
    with mock.patch.object(
        ENCODER, "_longest_tokens", wraps=ENCODER._longest_tokens
    ) as spy:
        ENCODER.revise(
            old,
            prefix_table,
            old[:5000] + "new" + old[5000:] if " " in old else old + "new",
        )
    assert 3 <= len(spy.call_args.args[1]) < 15


def test_edge_case_rows_round_trip(spark):
    extra_rows = [(9, "a" * 20_000 + " " * 5000 + "<|endoftext|>")]
    encoded_df = bpe.encode(documents(spark, edge_case_rows() + extra_rows), VOCABULARY)
    rows = collect_rows(
        bpe.decode(encoded_df, VOCABULARY).withColumn(
            "array", bpe.unpack_token_ids(col("ids"))
        )
    )
    assert len(rows) == len(edge_case_rows()) + 1
    for row in rows:
        text = row["text"] or ""
        assert (
            row["array"]
            == numbers(row["ids"])
            == TIKTOKEN_ENCODING.encode_ordinary(text)
        )
        assert (row["n_tokens"], row["decoded"]) == (len(row["array"]), text.encode())


def test_encodes_appended_text_from_stored_prefix_tables(spark):
    null_columns = {"old_text": lit(None), "old_last_tokens": lit(None)}
    initial_df = bpe.encode_revisions(
        documents(spark, edge_case_rows()).withColumns(null_columns), VOCABULARY
    )
    appended_df = initial_df.withColumns(
        {
            "old_text": col("text"),
            "old_last_tokens": col("last_tokens"),
            "text": concat("text", lit("ing more")),
        }
    )
    for row in collect_rows(bpe.encode_revisions(appended_df, VOCABULARY)):
        assert numbers(row["ids"]) == TIKTOKEN_ENCODING.encode_ordinary(
            row["text"] or ""
        )


def test_null_unknown_or_truncated_ids_decode_to_null(spark):
    ids = [None, b"\xff" * 4, b"\1\0\0", ENCODER.encode(["fine"])[0].as_py(), b""]
    df = spark.createDataFrame(
        [(packed_ids,) for packed_ids in ids], "ids binary"
    ).coalesce(1)
    decoded = [row["decoded"] for row in collect_rows(bpe.decode(df, VOCABULARY))]
    assert decoded == [None, None, None, b"fine", b""]


def test_empty_table(spark):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), VOCABULARY), VOCABULARY).collect()
        == []
    )
