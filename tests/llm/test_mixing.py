"""Tests for source mixing by weighted fair queueing: targets, ordering and budget."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from duetrail.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tests.llm.corpus import documents, edge_case_rows
from tests.support.compare import collect_rows, collect_sorted_values

WEIGHTS = {"big": 1.0, "mid": 2.0, "small": 2.0, None: 3.0}


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def allocate_budget(sizes: Counter, weights: dict) -> dict:
    targets, budget = {}, sizes.total()
    while True:
        uncapped = sizes.keys() - targets.keys()
        rate = (budget - sum(targets.values())) / sum(map(weights.get, uncapped))
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if rate * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: weights[source] * rate for source in uncapped}
        targets |= capped


def assert_matches_brute_force(plan, weights: dict) -> None:
    """Check offsets against a sequential queue simulation using the plan's shuffle order."""
    rows = collect_rows(plan.withColumn("draw", xxhash64(lit(0), "key")))
    sizes, schedule = Counter(), []
    for row in rows:
        sizes[row["source"]] += row["size"]
    targets = allocate_budget(sizes, weights)
    rows.sort(key=lambda row: row["draw"] % 2**64)
    rows.sort(
        key=lambda row: -row["size"] * (row["size"] > 0.1 * targets[row["source"]])
    )
    for source, target in targets.items():
        queue = [
            (row["size"], n) for n, row in enumerate(rows) if row["source"] == source
        ]
        sampled_size, skipped = 0, []
        for _ in range(3):
            for size, n in () if skipped else queue:
                if sampled_size + size > target:
                    skipped.append((size, n))
                elif size:
                    sampled_size += size
                    schedule.append((sampled_size / weights[source], n))
        if skipped and min(skipped)[0] < 2 * (target - sampled_size):
            size, n = min(skipped)
            schedule.append(((sampled_size + size) / weights[source], n))
    expected = [{"doc_id": row["doc_id"], "offsets": []} for row in rows]
    end = 0
    for _, n in sorted(schedule):
        end += rows[n]["size"]
        if end <= sizes.total():
            expected[n]["offsets"].append(end - rows[n]["size"])
    assert collect_sorted_values(rows, "doc_id", "offsets") == collect_sorted_values(
        expected, "doc_id", "offsets"
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["big"] * 700 + ["mid"] * 250 + ["small"] * 115 + [None] * 10
    rows = [
        (n, "w " * rng.randint(1, 40), None, source) for n, source in enumerate(sources)
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def plan(spark, docs):
    return collect_rows(plan_mix(docs, make_weights_df(spark, WEIGHTS)))


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(plan):
    sizes = {row["source"]: row["source_size"] for row in plan}
    capped = {source: 3 * sizes[source] for source in ("small", None)}
    remaining_budget = sum(sizes.values()) - sum(capped.values())
    expected = {"big": remaining_budget / 3, "mid": remaining_budget * 2 / 3, **capped}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(expected)
    for source, target in expected.items():
        assert (
            abs(sum(row["taken"] for row in plan if row["source"] == source) - target)
            < 40
        )


def test_mix_is_ordered_by_finish_time_and_stops_at_the_budget(plan):
    schedule = sorted(
        (offset, row["size"], row["source"])
        for row in plan
        for offset in row["offsets"]
    )
    end = 0
    cumulative_sizes = Counter()
    finish_times = []
    for offset, size, source in schedule:
        assert offset == end
        end, cumulative_sizes[source] = end + size, cumulative_sizes[source] + size
        finish_times.append(cumulative_sizes[source] / WEIGHTS[source])
    assert finish_times == sorted(finish_times)
    assert 0 <= sum(row["size"] for row in plan) - end < 40


def test_long_documents_do_not_starve_their_sources(shuffling_spark):
    rng = random.Random(0)
    weights = {f"{n}": 1.0 for n in range(12)} | {"dear": 12.0}
    sizes = [
        (source, size)
        for source in weights
        for size in [3000, *rng.choices(range(99), k=70)]
    ]
    sizes += [("dear", 1000)] * 9
    docs = documents(
        shuffling_spark, [(n, "w " * k, None, s) for n, (s, k) in enumerate(sizes)]
    )
    plan = plan_mix(docs, make_weights_df(shuffling_spark, weights))
    assert_matches_brute_force(plan, weights)
    source_totals = plan.groupBy("source", "target").sum("taken").collect()
    assert all(
        n_words == pytest.approx(target, rel=0.1)
        for _, target, n_words in source_totals
    )


def test_documents_repeat_only_after_a_full_epoch_of_their_source(plan):
    for source in WEIGHTS:
        sample_counts = {len(row["offsets"]) for row in plan if row["source"] == source}
        assert max(sample_counts) <= 3 and max(sample_counts) - min(sample_counts) <= 1


def test_output_rows_follow_plan_order(spark, docs, plan):
    mixed_df = apply_mix(docs, plan_mix(docs, make_weights_df(spark, WEIGHTS)))
    planned = sorted(
        (offset, row["doc_id"]) for row in plan for offset in row["offsets"]
    )
    assert [row["doc_id"] for row in collect_rows(mixed_df)] == [
        doc_id for _, doc_id in planned
    ]


def test_plan_depends_on_seed_but_not_on_partitioning(spark, docs, plan):
    weights = make_weights_df(spark, WEIGHTS)
    columns = ("doc_id", "taken")
    assert collect_sorted_values(
        plan_mix(docs.repartition(3), weights), *columns
    ) == collect_sorted_values(plan, *columns)
    assert collect_sorted_values(
        plan_mix(docs, weights, seed=1), *columns
    ) != collect_sorted_values(plan, *columns)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a10", "a2", "￿", "😀", None]
    weights = assign_round_robin_weights(
        documents(spark, [(1, "w", None, name) for name in names * 2])
    )
    assert dict(weights.collect()) == dict(zip(names, [1, 2, 3, 1, 2, 3, 1]))


def test_edge_case_rows_unweighted_sources_and_unreachable_budget(spark):
    rows = [
        *edge_case_rows(),
        (20, "a\xa0b\x0bc", None, None),
        (21, "left out", None, "unweighted"),
    ]
    docs = documents(spark, rows)
    plan = plan_mix(
        docs, make_weights_df(spark, {None: 1.0}), budget=10**9, max_epochs=2
    )
    planned = collect_sorted_values(plan, "doc_id", "size", "taken")
    assert len(planned) == len(rows)
    assert {(1, 0, 0), (3, 0, 0), (5, 40_000, 80_000), (20, 2, 4), (21, 2, 0)} <= set(
        planned
    )
    mixed_df = apply_mix(docs, plan)
    sample_counts = Counter(row["doc_id"] for row in collect_rows(mixed_df))
    assert mixed_df.columns == docs.columns
    assert [sample_counts[doc_id] for doc_id in (None, 1, 5, 7, 8, 21)] == [
        2,
        0,
        2,
        4,
        4,
        0,
    ]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, assign_round_robin_weights(docs))).collect()
        == []
    )
