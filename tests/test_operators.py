"""Tests that the generic operators match naive implementations and distribute work across tasks."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    when,
)

from duetrail.operators import graph, joins, reach, running
from duetrail.sources.storage import materialize
from tests.support.compare import assert_same_rows, collect_sorted_values


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that plans small tables the way a cluster plans large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return 600,000 rows, half of which have key 0."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).otherwise(row_id)
    return cluster.range(600_000, numPartitions=16).select(
        row_id.alias("src_row"), key.alias("key")
    )


def make_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def largest_task_share(df, *computed_cols) -> float:
    per_task = df.withColumn("task", spark_partition_id()).groupBy("task")
    counts = [
        row[1] for row in per_task.agg(count("*"), *map(F.max, computed_cols)).collect()
    ]
    return max(counts) / sum(counts)


def fingerprint(df):
    return df.agg(count("*"), F.sum(F.hash(*sorted(df.columns)))).first()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key(cluster, skewed, how):
    left = make_df(
        cluster, [{"key": key, "tag": n} for n, key in enumerate([0, 0, 1, -5, None])]
    )
    joined = joins.join_salted(left, skewed, ["key"], how)
    assert fingerprint(joined) == fingerprint(left.join(skewed, "key", how))
    assert largest_task_share(joined) < 0.2


@pytest.mark.parametrize("session", ["spark", "cluster"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_small_key_with_high_fan_out(request, session, how):
    spark = request.getfixturevalue(session)
    left = spark.range(20_001, numPartitions=1).selectExpr(
        "id DIV 20000 AS key", "id AS tag"
    )
    right = spark.range(2_000, numPartitions=1).selectExpr(
        "id DIV 2000 AS key", "id AS src_row"
    )
    left = materialize(left)
    right = materialize(right)
    joined = joins.join_salted(left, right, ["key"], how)
    assert fingerprint(joined) == fingerprint(left.join(right, "key", how))
    assert largest_task_share(joined, "tag", "src_row") < 0.3


def test_finds_all_frequent_keys_above_broadcast_limit(cluster):
    n_keys = joins.MAX_BROADCAST_KEYS + 500
    df = cluster.range(n_keys * 400).select((col("id") % n_keys).alias("key"))
    frequent_keys = joins.find_frequent_keys(df, ["key"], more_than=64)
    assert frequent_keys.count() == n_keys
    plan = df.join(frequent_keys, "key")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_salted_left_join_adds_no_unmatched_row_for_empty_salt_bucket(cluster):
    right = cluster.range(300_000).selectExpr("0 AS key", "id % 40 AS src_row")
    left = make_df(cluster, [{"key": 0}, {"key": 1}])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ESTIMATE_STRIDE", 1)
        assert joins.join_salted(left, right, ["key"], "left").count() == 300_001


def test_summary_join_allows_splitting_hot_key(skewed):
    summary = skewed.groupBy("key").count()
    joined = joins.join_summary(skewed, summary, ["key"], "left")
    baseline = skewed.join(summary, "key", "left")
    assert fingerprint(joined) == fingerprint(baseline)
    assert largest_task_share(baseline, "count", "src_row") > 0.5
    assert largest_task_share(joined, "count", "src_row") < 0.2


def test_detects_skewed_key_including_null(skewed):
    keys = skewed.select("key")
    null_keys = skewed.selectExpr("nullif(key, 0) AS key")
    assert joins.detect_skew([keys, null_keys, skewed, keys.limit(0)]) == [
        True,
        True,
        False,
        False,
    ]


def test_null_safe_summary_join(spark):
    df = make_df(spark, [{"key": None, "n": 1}, {"key": "a", "n": 2}])
    summary = df.groupBy("key").agg(F.sum("n").alias("total"))
    assert joins.join_summary(df, summary, ["key"]).count() == 1
    joined = joins.join_summary(df, summary, ["key"], null_safe=True)
    assert collect_sorted_values(joined, "key", "total") == [(None, 1), ("a", 2)]


def test_repeat_rows_distributes_large_repeat_count(cluster):
    counts = {"a": 1, "b": 10_000, "c": 400_001}
    df = make_df(cluster, [{"name": name, "times": n} for name, n in counts.items()])
    repeated = joins.repeat_rows(df, "times")
    assert dict(repeated.groupBy("name").count().collect()) == counts
    assert largest_task_share(repeated) < 0.2


@pytest.mark.parametrize("keys", [[], ["group"], ["group", "flag"]])
def test_running_aggregates_match_window_functions(spark, keys):
    rng = random.Random(3)
    rare_keys = [f'"\\{n}\U0001f600' for n in range(99)]
    rows = [
        {
            "group": rng.choice([None, None, "hot", "hot", "", rng.choice(rare_keys)]),
            "flag": rng.choice([True, False, None]),
            "at": rng.choice([None, 1.0, float("inf"), rng.random()]),
            "id": n,
            "value": rng.randrange(-9, 9),
        }
        for n in range(3_000)
    ]
    df, value = make_df(spark, rows), col("value")
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected = df.withColumns(
        {
            "sum": F.sum(value).over(window),
            "max": F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            "total": F.sum(value).over(Window.partitionBy(*keys)),
        }
    )
    aggregates = dict(
        sums={"sum": value}, earlier_max={"max": col("id")}, totals={"total": value}
    )
    assert_same_rows(
        running.with_running_aggregates(df, keys, ["at", "id"], **aggregates), expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sum_distributes_large_group(skewed, keys):
    counted = running.with_running_aggregates(
        skewed, keys, ["src_row"], sums={"n": lit(1)}
    )
    assert largest_task_share(counted, "n") < 0.2


def test_running_sum_handles_max_number_of_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCKS_PER_TASK", running.MAX_BLOCKS)
    counted = running.with_running_aggregates(
        spark.range(200_000), [], ["id"], sums={"n": lit(1)}
    )
    assert counted.where(col("n") == col("id") + 1).count() == 200_000


def test_exact_quantiles(spark):
    values_by_group = {
        "one": [5.0],
        "two": [1.0, None, 3.0],
        "none": [None],
        "many": range(1_001),
    }
    rows = [
        (group, value) for group, values in values_by_group.items() for value in values
    ]
    df = make_df(spark, [{"g": g, "v": v, "id": n} for n, (g, v) in enumerate(rows)])
    ranked = running.with_ranks(df, ["g"], "v", "id")
    actual = dict(ranked.groupBy("g").agg(running.quantile(col("v"), 0.9)).collect())
    assert actual == pytest.approx(
        {"one": 5.0, "two": 2.8, "none": None, "many": 900.0}
    )


def test_lifo_matching_agrees_with_reference_stack(spark):
    rng = random.Random(4)
    events = [
        {"g": rng.choice("aaab"), "id": n, "opens": rng.random() < 0.5}
        for n in range(2_000)
    ]
    stacks, expected = {"a": [], "b": []}, []
    for event in events:
        stack = stacks[event["g"]]
        if event["opens"]:
            stack.append(event["id"])
        else:
            expected.append({**event, "partner": stack.pop() if stack else None})
    df = make_df(spark, events)
    matched = running.match_events_lifo(df, ["g"], ["id"], col("opens"), col("id"))
    assert_same_rows(matched, expected)


def test_count_reachable_matches_distinct_join_count(spark):
    rng = random.Random(7)
    links = [*range(12), None]
    owners = [
        {"owner": rng.randrange(40), "link": rng.choice(links)} for _ in range(100)
    ]
    items = [
        {"link": rng.choice(links[2:]), "item": rng.randrange(15)} for _ in range(60)
    ]
    owners, items = (make_df(spark, rows).distinct() for rows in (owners, items))
    items = items.withColumn("worth", when(col("item") > 3, col("item")))
    pairs = owners.join(items, "link").drop("link").distinct()
    expected = pairs.groupBy("owner").agg(count("*"), F.sum("worth"))
    actual = reach.count_reachable(owners, items, ("owner", "link", "item"), ["worth"])
    assert_same_rows(actual, expected.toDF("owner", "n_reached", "worth"))


def test_count_reachable_avoids_join_explosion_on_hot_link(cluster):
    """Every owner has link -1 and one unique link, so a naive join would produce 10**10 pairs."""
    n = 100_000
    links = cluster.range(n).withColumn("link", explode(array(lit(-1), "id")))
    items = links.select("link", (col("id") + col("link") + 1).alias("item"))
    actual = reach.count_reachable(links, items, ("id", "link", "item"))
    assert dict(actual.groupBy("n_reached").count().collect()) == {
        n: n // 2,
        n + 1: n // 2,
    }


def test_connected_components_of_long_shuffled_path_and_star(cluster, monkeypatch):
    nodes = [f"{n:04}" for n in range(1_500)]
    random.Random(5).shuffle(nodes)
    path = nodes[:700]
    star = nodes[700:-1]
    isolated = nodes[-1]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        (isolated, isolated),
    ]
    passes = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: passes.append(1) or materialize(df)
    )
    actual = graph.connected_components(
        make_df(cluster, [{"a": a, "b": b} for a, b in edges * 2])
    )
    expected = {
        node: min(component)
        for component in (path, star)
        for node in component
        if node != min(component)
    }
    assert collect_sorted_values(actual, "node", "component") == sorted(
        expected.items()
    )
    assert 1 < len(passes) <= 10


@pytest.mark.parametrize("n_repeats, n_passes", [(1, 1), (40, 2)])
def test_connected_components_finishes_small_graph_in_single_task(
    cluster, monkeypatch, n_repeats, n_passes
):
    path = random.Random(0).sample(range(1_000), 1_000)
    passes = []
    edges = make_df(
        cluster, [{"a": a, "b": b} for a, b in zip(path, path[1:])] * n_repeats
    )
    monkeypatch.setattr(
        graph, "materialize", lambda df: passes.append(1) or materialize(df)
    )
    actual = graph.connected_components(edges, few_edges=2_000)
    assert collect_sorted_values(actual, "node", "component") == [
        (node, 0) for node in range(1, 1_000)
    ]
    assert len(passes) == n_passes


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    successors = {n: n + 1 for n in range(70)} | {
        100: 101,
        101: 102,
        102: 103,
        103: 101,
        200: 35,
    }
    df = make_df(
        spark,
        [{"node": node, "next": next_node} for node, next_node in successors.items()],
    )
    actual = {
        row.node: (row.last, row.n_steps) for row in graph.resolve_chains(df).collect()
    }
    cyclic = dict.fromkeys(range(100, 104), (None, None))
    assert actual == {n: (70, 70 - n) for n in range(70)} | cyclic | {200: (70, 36)}
