"""Per-site boilerplate line removal, using only built-in Spark functions.

A menu or footer is frequent within its own site, however small, while a sentence quoted by many
sites is rare on each. Lines are therefore scored by the fraction of a site's pages containing them.
Only line hashes are counted, and the texts are shuffled once, by page rather than by site.
"""

from __future__ import annotations

import json
import sys
from html.entities import entitydefs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    char,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    decode,
    explode,
    from_json,
    instr,
    left,
    lit,
    lower,
    lpad,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from duetrail.llm.frames import (
    evaluate_once,
    pack_columns,
    row_key,
    store,
    unpack_columns,
    text_or_empty,
)
from duetrail.operators.joins import join_summary
from duetrail.sources.storage import drop_scratch_tables

# The HTML elements that begin or end a line.
BLOCK_TAGS = (
    "p|br|li|div|h[1-6]|ul|ol|dl|dt|dd|tr|td|th|hr|pre|nav|main|form|table|title|aside|"
    "header|footer|article|section|blockquote"
)
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
)
# The rest of a tag. Quoted values may contain angle brackets unless the quotes are malformed.
_TAG_END_PATTERN = r"""(?:(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>|[^<>]*+>)"""
_BLOCK_TAG_LOOKAHEAD = rf"(?=/?(?:{BLOCK_TAGS})\b)"
# Matches any tag. For block tags, the capture groups rebuild the tag without its attributes.
_TAG_PATTERN = rf"(?i)<(?:{_BLOCK_TAG_LOOKAHEAD}(?<=(<))(/?\w++){_TAG_END_PATTERN}(?<=(>))|[/!a-z]{_TAG_END_PATTERN})"
_BARE_BLOCK_TAGS_PATTERN = r"(?i)</?[a-z]\w*+>(?:\s*+</?[a-z]\w*+>)*+"
# Spark map lookups are linear scans, so the most common entities come first.
_ENTITIES = {"amp": "&", "nbsp": "\xa0", "quot": '"', "apos": "'", **entitydefs}
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _decode_entity(name: Column) -> Column:
    """Decode an HTML entity such as `amp`, `#38` or `#x26`, or return null if unrecognised."""
    hex_value = conv(substring(name, 3, 6), 16, 10).cast("bigint")
    code_point = when(
        name.rlike(r"\A#[0-9]{1,7}\z"), substring(name, 2, 7).cast("bigint")
    )
    code_point = code_point.when(name.rlike(r"\A#[xX][0-9a-fA-F]{1,6}\z"), hex_value)

    def to_char(code_point: Column) -> Column:
        is_valid = code_point.between(1, sys.maxunicode) & ~code_point.between(
            0xD800, 0xDFFF
        )
        unicode_char = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        return when(code_point.between(1, 0x7F), char(code_point)).when(
            is_valid, unicode_char
        )

    named_entities = from_json(lit(json.dumps(_ENTITIES)), "map<string, string>")
    return when(name.startswith("#"), evaluate_once(code_point, to_char)).otherwise(
        named_entities[name]
    )


def _unescape_html(text: Column) -> Column:
    def decode_fragment(fragment: Column, index: Column) -> Column:
        end = instr(fragment, ";")
        decoded = concat(
            _decode_entity(left(fragment, end - 1)), substr(fragment, end + 1)
        )
        return when(index == 0, fragment).otherwise(
            coalesce(decoded, concat(lit("&"), fragment))
        )

    return array_join(transform(split(text, "&"), decode_fragment), "")


def page_lines(html: Column) -> Column:
    """Convert HTML to plain text with one line per block element.

    Numeric entities and HTML 4 named entities are decoded once. Others are left unchanged.
    """
    blocks = regexp_replace(
        regexp_replace(html, _HIDDEN_CONTENT_PATTERN, ""), _TAG_PATTERN, "$1$2$3"
    )
    return _unescape_html(
        btrim(regexp_replace(blocks, _BARE_BLOCK_TAGS_PATTERN, "\n"), lit("\n"))
    )


def _hash_line(line: Column) -> Column:
    return evaluate_once(
        btrim(line, lit(" \t\r")),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    lines = sort_array(array_distinct(array_compact("lines")))
    return pages.select("site", lines.alias("lines")).distinct()


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the (site, line) pairs on too many pages. Both counts use map-side aggregation."""
    lines = pages.select("site", explode(array_distinct("lines")).alias("line"))
    repeated_lines = (
        lines.where(col("line").isNotNull())
        .groupBy("site", "line")
        .agg(count("*").alias("n_pages"))
        .where(col("n_pages") >= min_pages)
    )
    site_totals = pages.groupBy("site").agg(count("*").alias("site_pages"))
    line_stats = join_summary(repeated_lines, site_totals, ["site"])
    return line_stats.where(col("n_pages") / col("site_pages") > max_ratio).select(
        "site", "line"
    )


def drop_boilerplate(
    docs: DataFrame,
    site: Column,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    count_copies: bool = True,
) -> DataFrame:
    """Remove boilerplate lines from each row's `text`, and add `n_lines` and `n_dropped`.

    A line is removed from all pages of a `site` if it appears on more than `max_ratio` of them
    and on at least `min_pages`. Lines are split on line feeds and compared after trimming spaces,
    tabs and carriage returns. Blank lines are kept, and a line counts once per page.

    Every row counts as a page, including duplicates. Pages with a null site form one site. A null
    text stays null; like an empty text, it has no lines but counts towards its site's total.

    Enough duplicates of a page make all its lines boilerplate. If the input is not deduplicated
    yet, set `count_copies=False` so that a site's pages with the same set of lines count as one.
    """
    site, text = site.cast("string"), text_or_empty()
    key = row_key(site, text)
    pages = store(
        docs.select(
            key.alias("key"),
            struct(site.alias("name")).alias("site"),
            transform(split(text, "\n"), _hash_line).alias("lines"),
        )
    )
    lines = pages.select("key", "site", posexplode("lines").alias("place", "line"))
    counted_pages = pages if count_copies else store(_deduplicate_pages(pages))
    boilerplate = store(_find_boilerplate_lines(counted_pages, max_ratio, min_pages))
    dropped_positions = store(
        join_summary(lines, boilerplate, ["site", "line"], "left_semi")
        .groupBy("key")
        .agg(collect_set("place").alias("places"))
    )
    drop_scratch_tables(pages, counted_pages, boilerplate)

    def join_remaining_lines(all_lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(all_lines) - 1), "places")
        return array_join(
            transform(kept_positions, lambda position: all_lines[position]), "\n"
        )

    raw_text = col("row.text").cast("string")
    raw_lines = split(raw_text, "\n")
    is_clean = col("places").isNull()
    output_columns = {
        "text": when(is_clean, raw_text).otherwise(
            evaluate_once(raw_lines, join_remaining_lines)
        ),
        "n_lines": when(raw_text != "", size(raw_lines)).otherwise(0).cast("bigint"),
        "n_dropped": when(is_clean, 0).otherwise(size("places")).cast("bigint"),
    }
    # Most pages drop a line, so this table grows with the corpus and is never broadcast. It is
    # much narrower than the texts, and a shuffle hash join avoids sorting them.
    joined = join_summary(
        pack_columns(docs, key=key),
        dropped_positions.hint("shuffle_hash"),
        ["key"],
        "left",
    )
    return unpack_columns(joined, output_columns)
