"""Byte-level BPE encoding and decoding, in one pass without a shuffle.

Encoding stores the one valid last token of every byte prefix (see `prefix_tables`), which lets a
text be appended to or edited without encoding it all again.

Ids are kept as a binary column of little-endian unsigned 32-bit integers, ready for a training
shard. They equal those of tiktoken's `encode_ordinary`.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
)

from duetrail.llm.batches import iter_text_slices
from duetrail.llm.frames import (
    pack_columns,
    valid_utf8_text,
    unpack_columns,
    use_small_batches,
)
from duetrail.llm.prefix_tables import ID_TYPE, PrefixEncoder
from duetrail.llm.splitting import build_splitter

# The split pattern of the 50k byte-level vocabularies. No token crosses two of its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
ID_BYTES = ID_TYPE.itemsize
# More bytes at once share more pieces, but take some fifty times their size in memory.
ENCODE_BATCH_BYTES = 2 << 20


class Vocabulary(NamedTuple):
    """The rank of every token, which is also its id, and the pattern that splits texts."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def tokens(self) -> pa.Array:
        """The tokens by rank, with null for an unused rank, such as the one after the last."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.binary())


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN, max_tokens: int = 1 << 20
) -> Vocabulary:
    """Read a `.tiktoken` rank file: by default, the multilingual one in `TOKENIZER_DIR`.

    The vocabulary travels with every task, so ranks from `max_tokens` on are refused.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= max_tokens
    ):
        raise ValueError(
            f"{file} must rank every single byte, and use ranks below {max_tokens}"
        )
    return Vocabulary(ranks, pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` and `n_tokens` to every row. A null or empty text has no tokens.

    Special tokens are ordinary text. Time grows in proportion to a text's length, even if it is
    all one piece.
    """
    use_small_batches(docs.sparkSession)
    pieces = build_splitter(vocabulary.pattern)

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(vocabulary.tokens(), pieces)
        for texts in batches:
            for part in iter_text_slices(texts, ENCODE_BATCH_BYTES):
                yield encoder.encode(texts[part].to_pylist())

    # Marked so, the function is not copied into every expression that reads its result.
    encoded = docs.withColumn(
        "ids", encode_texts.asNondeterministic()(valid_utf8_text())
    )
    return encoded.withColumn("n_tokens", count_tokens(col("ids")))


def encode_revisions(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids`, `n_tokens` and `last_tokens`, reusing what is known of an earlier version.

    `last_tokens` has the last token of every byte prefix. Store it, and after appending to or
    editing `text`, pass it as `old_last_tokens` beside `old_text`: only the entries near the
    change are computed. Where either is null, the text is encoded from its start.
    """
    use_small_batches(docs.sparkSession)
    pieces = build_splitter(vocabulary.pattern)
    result = pa.struct({"ids": pa.binary(), "last_tokens": pa.list_(pa.int32())})

    @arrow_udf("ids binary, last_tokens array<int>")
    def revise_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(vocabulary.tokens(), pieces)
        for versions in batches:
            rows = zip(*(field.to_pylist() for field in versions.flatten()))
            known = (("", [], row[-1]) if None in row else row for row in rows)
            yield pa.array([encoder.revise(*row) for row in known], result)

    versions = struct(make_valid_utf8("old_text"), "old_last_tokens", valid_utf8_text())
    revised = pack_columns(docs, new=revise_texts.asNondeterministic()(versions))
    ids = col("new.ids")
    table = col("new.last_tokens")
    return unpack_columns(
        revised, {"ids": ids, "n_tokens": count_tokens(ids), "last_tokens": table}
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the bytes that `ids` stand for; null if they are null, cut or unknown."""
    use_small_batches(rows.sparkSession)
    tokens = vocabulary.tokens()

    @arrow_udf("binary")
    def decode_ids(packed: pa.Array) -> pa.Array:
        texts = packed.fill_null(b"").to_pylist()
        ids = np.minimum(np.frombuffer(b"".join(texts), ID_TYPE), len(tokens) - 1)
        bounds = pa.array(np.cumsum([0, *map(len, texts)]) // ID_BYTES, pa.int32())
        parts = pa.ListArray.from_arrays(
            bounds, tokens.take(ids), mask=packed.is_null()
        )
        return pc.binary_join(parts, b"")

    whole_ids = when(length("ids") % ID_BYTES == 0, col("ids"))
    return rows.withColumn("decoded", decode_ids(whole_ids))


def count_tokens(ids: Column) -> Column:
    """How many ids a binary column holds."""
    return (length(ids) / ID_BYTES).cast("bigint")


def unpack_token_ids(ids: Column) -> Column:
    """A binary column of ids as an array of numbers."""

    def number(digits: Column) -> Column:
        big_endian = concat(*(substring(digits, at, 2) for at in (7, 5, 3, 1)))
        return conv(big_endian, 16, 10).cast("int")

    return transform(regexp_extract_all(F.hex(ids), lit(".{8}"), 0), number)
