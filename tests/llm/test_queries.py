"""Tests for the built-in corpus queries on sample tables, against independent references."""

import hashlib
import re
import struct
import zlib
from html.parser import HTMLParser
from urllib.parse import urlsplit

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from duetrail.definitions import build_definition_sql
from duetrail.llm import mixing, queries
from duetrail.llm.boilerplate import BLOCK_TAGS
from duetrail.llm.frames import store
from tests.llm import test_boilerplate, test_chosen_path, test_mixing, test_suffix_index
from tests.llm.corpus import get_physical_plan
from tests.llm.test_bpe import TIKTOKEN_ENCODING
from tests.support.books import read_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.test_executor_loss import simulate_executor_loss


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(larger_sample_dir):
    return sorted(
        read_rows(larger_sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )


@pytest.fixture
def run(shuffling_spark, larger_sample_dir, monkeypatch):
    """Run a query, simulating executor loss before each write. `run.plans` records its plans."""
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, *args, **kwargs):
        simulate_executor_loss(shuffling_spark)
        run.plans += get_physical_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run(query):
        result = query(shuffling_spark, larger_sample_dir)
        simulate_executor_loss(shuffling_spark)
        run.plans += get_physical_plan(result)
        assert "Cartesian" not in run.plans and "NestedLoop" not in run.plans
        return collect_rows(result)

    run.plans = ""
    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    return run


def test_license_scan(run, docs):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    detected = dict(
        collect_sorted_values(run(queries.license_scan), "doc_id", "licenses")
    )
    assert any(detected.values())
    for doc in docs:
        expected = {
            name for name, notice in notices.items() if f"{notice}." in doc["text"]
        }
        assert expected <= set(detected[doc["doc_id"]]) <= notices.keys()
        if not any(word in doc["text"].lower() for word in ("license", "reserved")):
            assert detected[doc["doc_id"]] == []


def test_formatted_chats(run, larger_sample_dir):
    transcripts = {}
    for turn in sorted(
        read_rows(larger_sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        block = f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
        transcripts[turn["conv_id"]] = transcripts.get(turn["conv_id"], "") + block
    texts = set(transcripts.values())
    expected = [
        text
        for text in texts
        if not any(other.startswith(text) for other in texts - {text})
    ]
    assert sorted(row["text"] for row in run(queries.formatted_chats)) == sorted(
        expected
    )


def test_bpe_round_trip(run, docs):
    def build_expected_row(doc):
        ids = TIKTOKEN_ENCODING.encode_ordinary(doc["text"])
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            doc["text"].encode()
        )
        return doc["doc_id"], len(ids), *digests

    columns = ("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert collect_sorted_values(run(queries.bpe_round_trip), *columns) == list(
        map(build_expected_row, docs)
    )
    assert run.plans.count("encode_texts(") == 1 and "Exchange" not in run.plans


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(build_definition_sql(name)).df().to_dict("records")


def test_exact_copies(run, larger_sample_dir):
    assert_same_rows(
        run(queries.exact_copies),
        run_reference_query(larger_sample_dir, "exact_copies"),
    )
    assert "Python" not in run.plans and "Arrow" not in run.plans


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.filter_interactions]
)
def test_query_matches_reference_sql(run, larger_sample_dir, query):
    assert_same_rows(run(query), run_reference_query(larger_sample_dir, query.__name__))


def test_near_copies(run, docs):
    expected = test_chosen_path.brute_force(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )
    assert (
        collect_sorted_values(run(queries.near_copies), *test_chosen_path.COLUMNS)
        == expected
    )


def test_repeated_passages(run, docs):
    sizes = [len(doc["text"].encode()) for doc in docs]
    deduplicated = test_suffix_index.brute_force([doc["text"] for doc in docs], 200)
    expected = [
        (doc["doc_id"], size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc, size, (kept_bytes, spans) in zip(docs, sizes, deduplicated)
    ]
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert collect_sorted_values(run(queries.repeated_passages), *columns) == expected


def test_predicted_languages(run, docs):
    held_out = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    rows = run(queries.predicted_languages)
    predicted = {row["doc_id"]: row["lang_pred"] for row in rows if row["held_out"]}
    assert len(rows) == len(docs) and predicted.keys() == held_out.keys()
    assert len(predicted.items() & held_out.items()) >= 0.98 * len(held_out)


def test_source_mix(run, docs):
    rows = run(queries.source_mix)
    sizes = [(doc["doc_id"], len(doc["text"].encode().split())) for doc in docs]
    targets = {row["source"]: row["target"] for row in rows}
    assert collect_sorted_values(rows, "doc_id", "size") == sizes
    assert sum(targets.values()) == pytest.approx(sum(size for _, size in sizes))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) < max(
            row["size"] for row in source_rows
        )


def test_mix_of_small_sources_matches_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    weights = mixing.assign_round_robin_weights(docs)
    plan = store(mixing.plan_mix(docs, weights))
    test_mixing.assert_matches_brute_force(plan, dict(weights.collect()))
    source_totals = plan.groupBy("source", "target").sum("taken").collect()
    assert [n_words / target for _, target, n_words in source_totals] == [
        pytest.approx(1, abs=0.1)
    ] * 20


def extract_html_text(html: str) -> str:
    parser, parts = HTMLParser(), []
    parser.handle_data = lambda data: parser.cdata_elem in (
        "script",
        "style",
    ) or parts.append(data)
    parser.handle_starttag = parser.handle_endtag = lambda tag, *_: parts.append(
        "\0" * bool(re.fullmatch(BLOCK_TAGS, tag))
    )
    parser.feed(html)
    parser.close()
    return re.sub(r"\0(\s*\0)*", "\n", "".join(parts), flags=re.ASCII).strip("\n")


def test_pages_without_boilerplate(run, larger_sample_dir):
    pages = sorted(
        read_rows(larger_sample_dir, "pages"), key=lambda page: page["page_id"]
    )
    parsed = [
        (urlsplit(page["url"]).hostname, extract_html_text(page["html"]))
        for page in pages
    ]
    cleaned_pages = zip(pages, parsed, test_boilerplate.brute_force(parsed))
    rows = run(queries.pages_without_boilerplate)
    expected = [
        (page["page_id"], host, text) for page, (host, _), text in cleaned_pages
    ]
    assert collect_sorted_values(rows, "page_id", "host", "text") == expected
    assert (
        0 < sum(row["n_dropped"] for row in rows) < sum(row["n_lines"] for row in rows)
    )
    assert "Python" not in run.plans and "Arrow" not in run.plans
