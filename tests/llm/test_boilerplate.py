"""Tests for boilerplate removal by per-site line frequency, using synthetic pages."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from duetrail.llm.boilerplate import drop_boilerplate, page_lines, url_host
from tests.llm.corpus import documents, edge_case_rows, get_physical_plan
from tests.support.compare import assert_same_rows, collect_sorted_values


def clean_pages(spark, pages, **options):
    docs = documents(
        spark, [(n, text, None, site) for n, (site, text) in enumerate(pages)]
    )
    rows = collect_sorted_values(
        drop_boilerplate(docs, col("source"), **options), "doc_id", "text"
    )
    return [text for _, text in rows]


def brute_force(pages, count_copies: bool = True) -> list:
    """Return the expected text of each (site, text) page after boilerplate removal."""
    line_sets = [
        (
            site,
            frozenset(line.strip(" \t\r") for line in (text or "").split("\n")) - {""},
        )
        for site, text in pages
    ]
    line_sets = line_sets if count_copies else set(line_sets)
    page_counts = Counter(site for site, _ in line_sets)
    line_counts = Counter((site, line) for site, lines in line_sets for line in lines)
    boilerplate = {
        key for key, n in line_counts.items() if n >= 3 and 10 * n > page_counts[key[0]]
    }

    def filter_lines(site, text):
        return (
            line
            for line in text.split("\n")
            if (site, line.strip(" \t\r")) not in boilerplate
        )

    return [text and "\n".join(filter_lines(site, text)) for site, text in pages]


@pytest.mark.parametrize("count_copies", [True, False])
def test_random_pages_match_brute_force(spark, count_copies):
    rng = random.Random(0)

    def generate_page():
        lines = (
            rng.choice(["", f"{n}", f" {n}\r"]) for n in rng.choices(range(60), k=8)
        )
        return rng.choice([None, "a", "a", f"{rng.randrange(9)}"]), "\n".join(lines)

    pages = [
        *rng.choices([generate_page() for _ in range(200)], k=300),
        ("a", None),
        ("a", ""),
    ]
    assert clean_pages(spark, pages, count_copies=count_copies) == brute_force(
        pages, count_copies
    )


def test_line_frequency_threshold_is_relative_to_site_size(spark):
    small_site = [("small", f"menu\nown {n}") for n in range(3)]
    large_site = [
        ("large", f"menu\nown {n}" if n < 3 else f"own {n}") for n in range(30)
    ]
    expected = [f"own {n}" for n in range(3)] + [text for _, text in large_site]
    assert clean_pages(spark, small_site + large_site) == expected
    assert clean_pages(spark, large_site[:29]) == [f"own {n}" for n in range(29)]


def test_counts_lines_once_per_page_and_requires_minimum_page_count(spark):
    pages = [("a", "chorus\nchorus\nchorus"), ("a", "chorus"), ("b", "only page")]
    assert clean_pages(spark, pages) == [text for _, text in pages]


def test_preserves_blank_lines_and_order_and_ignores_surrounding_whitespace(spark):
    pages = [
        (None, text)
        for text in ("b\n\n menu\r\na\nmenu\n", "\nmenu\t\n c ", "menu", "Menu")
    ]
    assert clean_pages(spark, pages) == ["b\n\na\n", "\n c ", "", "Menu"]


def test_preserves_edge_case_rows_and_fully_cleans_long_page(spark):
    long_text = "\n".join(f"line {n}\nfooter" for n in range(50_000))
    docs = documents(
        spark, [*edge_case_rows(), (20, long_text), (21, "footer"), (21, "footer")]
    )
    result = drop_boilerplate(docs, col("source"))
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    changed_rows = collect_sorted_values(
        result.where("n_dropped > 0"), "doc_id", "n_lines", "n_dropped"
    )
    assert changed_rows == [(20, 100_000, 50_000), (21, 1, 1), (21, 1, 1)]
    unchanged_df = result.where("n_dropped = 0").select(docs.columns)
    assert_same_rows(unchanged_df, documents(spark, edge_case_rows()))


def test_plan_uses_shuffled_hash_join_without_sort_or_broadcast(spark):
    plan = get_physical_plan(
        drop_boilerplate(documents(spark, edge_case_rows()), col("source"))
    )
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("function", "value", "expected"),
    [
        (url_host, "HTTPS://me@WWW.Example.com:8080/a b?c=//d", "www.example.com"),
        (url_host, "http://[::1]/", "[::1]"),
        (url_host, "no url", None),
        (url_host, None, None),
        (
            page_lines,
            "<!DOCTYPE html><P>a <b>b</b></p> <ul><li>1 < 2<br/>c",
            "a b\n1 < 2\nc",
        ),
        (page_lines, '<script>x = "</p>"</script>a<!-- <p> -->b<style>p {', "ab"),
        (page_lines, 'A &amp; B&nbsp;<a title="x > y">z</a>', "A & B\xa0z"),
        (
            page_lines,
            "a<p id = '<b>' class=it's>b<i title='<p>'>c<a href=\"d>e",
            "a\nbce",
        ),
        (page_lines, "&lt;p&gt;&amp;lt;&#233;&#x1F600;&Ntilde;", "<p>&lt;é😀Ñ"),
        (
            page_lines,
            "R&D; &amp &#xD800;&#0;&#9999999;&;&",
            "R&D; &amp &#xD800;&#0;&#9999999;&;&",
        ),
        (page_lines, None, None),
    ],
)
def test_extracts_url_host_and_html_text(spark, function, value, expected):
    assert (
        spark.range(1).select(function(lit(value).cast("string"))).first()[0]
        == expected
    )


def test_empty_table(spark):
    assert drop_boilerplate(documents(spark, []), col("source")).collect() == []
