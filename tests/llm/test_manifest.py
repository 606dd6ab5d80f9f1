"""Tests for the Merkle manifest against a pure Python reference implementation."""

import hashlib
import itertools

import pytest
from pyspark.sql.functions import col, lower

from duetrail.llm import manifest as merkle
from tests.llm.corpus import documents, edge_case_rows, get_physical_plan
from tests.support.compare import collect_rows, collect_sorted_values

COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof_sha256")


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc: dict) -> str:
    values = (doc[name] for name in merkle.DEFAULT_HASH_FIELDS)
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each input node's proof as (left, right) siblings per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions):
            group = groups[pos // fanout]
            offset = pos % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = list(map(digest, groups)), [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def brute_force(docs: list[dict], fanout: int = 16) -> list[dict]:
    """Return each document with its `leaf`, `subroot`, `root`, `proof` and `proof_sha256`."""

    def sort_key(doc):
        source, doc_id = doc["source"], doc["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            doc["leaf"],
        )

    docs = sorted(
        ({**doc, "leaf": reference_leaf_hash(doc)} for doc in docs), key=sort_key
    )
    source_groups = [
        list(group) for _, group in itertools.groupby(docs, lambda doc: doc["source"])
    ]
    subtrees = [
        reference_merkle_tree([doc["leaf"] for doc in group], fanout)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for doc, leaf_proof in zip(group, leaf_proofs):
            proof_digest = digest(
                itertools.chain.from_iterable(leaf_proof + subroot_proof)
            )
            doc.update(
                subroot=subroot,
                root=root,
                proof=leaf_proof + subroot_proof,
                proof_sha256=proof_digest,
            )
    return docs


def make_docs_by_source(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 7919 % 10_007, f"text {n}", "en", source)
        for n, source in enumerate(sources)
    ]
    return documents(spark, rows)


def assert_matches_brute_force(docs, fanout: int = 16):
    result = merkle.verify_dataset(docs, merkle.build_manifest(docs, fanout=fanout))
    plan = get_physical_plan(result.leaves)
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    rows = collect_rows(
        result.leaves.withColumn(
            "proof_sha256", merkle.compute_proof_digest(col("proof"))
        )
    )
    assert collect_sorted_values(rows, *COLUMNS) == collect_sorted_values(
        brute_force(collect_rows(docs), fanout), *COLUMNS
    )
    assert all(row["verified"] and row["status"] == "intact" for row in rows)
    assert result.unlisted.isEmpty()


@pytest.mark.parametrize(
    "sizes",
    [
        {"only": 1},
        {"one source": 257},
        {str(n): 1 for n in range(17)},
        {None: 17, "": 1, "Z": 16, "a": 256, "\uffff": 2, "😀": 4100},
    ],
)
def test_matches_brute_force_across_tree_shapes(spark, sizes):
    assert_matches_brute_force(make_docs_by_source(spark, sizes))


def test_deep_tree_with_upper_nodes_spanning_multiple_bucket_chunks(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(merkle, "BUCKETS_PER_CHUNK", 2)
    sizes = {"hot": 300, **{f"{n}": 1 + n % 4 for n in range(30)}}
    assert_matches_brute_force(make_docs_by_source(shuffling_spark, sizes), fanout=3)


def test_edge_case_rows(spark):
    assert_matches_brute_force(documents(spark, edge_case_rows() * 3))


def test_published_manifest_detects_altered_missing_and_unlisted_rows(spark, tmp_path):
    rows = [(n, f"text {n}", "en", "ab"[n % 2]) for n in (*range(40), 4, 5)]
    merkle.publish_manifest(
        merkle.build_manifest(documents(spark, rows)), str(tmp_path)
    )
    # Simulate corruption: alter two rows, change one's source, drop two, add one, duplicate one.
    altered_rows = [
        (0, None, "en", "a"),
        (1, "Text 1", "en", "b"),
        (2, "text 2", "en", "b"),
    ]
    corrupted_df = documents(
        spark, [*altered_rows, *rows[4:-2], rows[5], (99, "new"), rows[6]]
    )
    result = merkle.verify_dataset(
        corrupted_df, merkle.read_manifest(spark, str(tmp_path))
    )
    failed = collect_rows(result.leaves.where("NOT verified"))
    statuses = ["altered"] * 3 + ["missing"] * 2
    assert collect_sorted_values(failed, "doc_id", "status") == list(
        enumerate(statuses)
    )
    assert all(
        (row["folded_root"] is None) == (row["status"] == "missing") for row in failed
    )
    assert collect_sorted_values(result.unlisted, "doc_id", "n_rows") == [
        (n, 1) for n in (0, 1, 2, 6, 99)
    ]


def test_rows_with_duplicate_ids_are_matched_by_stored_leaf_hash(spark):
    docs = documents(
        spark, [(1, text, "en", "a") for text in ("One", "Two", "three", "Four")]
    )
    hashed_df = docs.withColumn("leaf", merkle.compute_leaf_digest())
    # Simulate corruption: alter two of the four rows and drop one.
    corrupted_df = hashed_df.where("text != 'Four'").withColumn("text", lower("text"))
    result = merkle.verify_dataset(
        corrupted_df, merkle.build_manifest(docs), known_by="leaf"
    )
    recomputed_hashes = {
        row["leaf"]: reference_leaf_hash(row) for row in collect_rows(corrupted_df)
    }
    statuses = {
        "One": "altered",
        "Two": "altered",
        "three": "intact",
        "Four": "missing",
    }
    assert collect_sorted_values(result.leaves, "leaf", "found", "status") == sorted(
        (row["leaf"], recomputed_hashes.get(row["leaf"]), statuses[row["text"]])
        for row in collect_rows(hashed_df)
    )


def test_proofs_for_selected_rows_reproduce_the_root(spark):
    manifest = merkle.build_manifest(make_docs_by_source(spark, {"a": 40, "b": 3}))
    proofs_df = merkle.with_proofs(
        manifest.leaves.where("rank IN (0, 39, 42)"), manifest
    )
    roots_df = proofs_df.select(
        merkle.compute_root_from_proof(col("leaf"), col("proof")).alias("root")
    )
    assert collect_sorted_values(roots_df, "root") == [(manifest.root,)] * 3


def test_empty_table(spark):
    manifest = merkle.build_manifest(documents(spark, []))
    result = merkle.verify_dataset(documents(spark, [(1, "new")]), manifest)
    assert manifest.root is None and result.leaves.collect() == []
    assert collect_sorted_values(result.unlisted, "doc_id") == [(1,)]
