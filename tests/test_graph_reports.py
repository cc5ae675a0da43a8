"""Graph reports on small graphs worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.config import checkpoint_dir
from tessera.operators import graph
from tessera.plans.graphs import round_profile


def edges(spark, *pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_triangles(spark):
    e = edges(spark, (1, 2), (2, 3), (3, 1), (2, 1), (3, 4), (4, 4))
    found = graph.triangle_counts(e, spark.createDataFrame([(9,), (1,)], "id long"))
    assert rows(found) == [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1 / 3), (4, 1, 0, None), (9, 0, 0, None)]


def test_rounds_to_settle(spark):
    # 1 reaches 3 in two rounds and never 4; 5 has no edge leaving it; 9 is alone.
    e = edges(spark, (1, 2), (2, 3), (4, 3), (6, 5))
    found = graph.rounds_to_settle(e, spark.createDataFrame([(9,)], "id long"))
    assert rows(found) == [(1, 4, 2, 1), (5, 2, 0, 1), (9, 1, 0, 0)]


def test_distances_from_the_nearest_of_several(spark):
    e = edges(spark, (1, 2), (2, 3), (7, 3)).selectExpr("*", "1.0D as weight")
    found = graph.shortest_paths(e, spark.createDataFrame([(1,), (7,), (7,), (50,)], "id long"))
    assert rows(found) == [(1, 0.0), (2, 1.0), (3, 1.0), (7, 0.0)]


def test_reach_summary(spark):
    distances = [(42, 0.0), (1, 2.5), (2, float("inf"))]
    table = spark.createDataFrame(distances, "id long, distance double")
    assert rows(graph.reach_summary(table, 42)) == [(3, 2, 2.5)]
    assert rows(graph.reach_summary(table.where("id = 42"), 42)) == [(1, 1, 0.0)]
    absent = spark.createDataFrame([(1, float("inf"))], "id long, distance double")
    assert rows(graph.reach_summary(absent, 42)) == [(1, 0, None)]


def test_round_profile(spark):
    labels = [(0, 1, 1), (0, 2, 2), (1, 1, 1), (1, 2, 1), (1, 3, 2), (2, 1, 1), (2, 2, 1), (2, 3, 1)]
    assert rows(round_profile(spark.createDataFrame(labels, "round int, id long, component long"))) == [(1, 3, 2), (2, 3, 1)]


def test_page_rank_solves_its_equation(spark):
    # 5 has no edge leaving it, 9 is alone, 4 links to itself.
    pairs = {(1, 2), (2, 3), (3, 1), (1, 3), (4, 4), (4, 1), (3, 5)}
    e = edges(spark, *pairs, (1, 2))
    found = dict(map(tuple, graph.page_rank(e, spark.createDataFrame([(9,)], "id long")).collect()))
    ids = [1, 2, 3, 4, 5, 9]
    out = {v: [b for a, b in pairs if a == v] or ids for v in ids}
    exact = dict.fromkeys(ids, 1 / 6)
    for _ in range(300):
        exact = {v: 0.15 / 6 + 0.85 * sum(exact[u] / len(out[u]) for u in ids if v in out[u]) for v in ids}
    assert found == pytest.approx(exact, rel=1e-6)
    assert sum(found.values()) == pytest.approx(1)


def test_page_rank_without_edges(spark):
    none = edges(spark, (1, 2)).where("false")
    assert rows(graph.page_rank(none)) == []
    assert rows(graph.page_rank(none, spark.createDataFrame([(3,)], "id long"))) == [(3, 1.0)]


@pytest.fixture
def split_early(spark):
    """Settings under which a few thousand rows of one key count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_messages_to_a_hub_are_split_over_tasks(spark, split_early):
    e = spark.range(1, 40_000, numPartitions=8).selectExpr("id as src", "0L as dst")
    v = spark.range(40_000).selectExpr("id", "xxhash64(id) as value")
    # Each message names the task that made it; the hub counts the tasks.
    tasks = graph.iterate_messages(
        v, e, send=lambda s, d, _: F.when(s != d, F.spark_partition_id()).cast("long"), merge=F.count_distinct, update=lambda _, n: n, max_rounds=1
    )
    assert tasks.where("id = 0").first()["value"] > 1


def test_links_of_a_hub_are_split_over_tasks(spark, split_early):
    # The hub has the largest id, so the second step of a round meets it.
    pairs = spark.range(1, 40_000, numPartitions=8).selectExpr("id as a", "50000L as b")
    step = graph._star_step(pairs, [])
    assert len(step.collect()) == 39_999
    assert "skew=true" in step._jdf.queryExecution().executedPlan().toString()


def test_loops_keep_only_their_last_state(spark):
    def states():
        folder = checkpoint_dir(spark).removeprefix("file:")
        return {name for name in os.listdir(folder) if name.startswith("state-")}

    before = states()
    chain = edges(spark, *((i, i + 1) for i in range(12)))
    assert graph.connected_components(chain).where("component != 0").isEmpty()
    assert len(states() - before) == 1


def test_ranks_do_not_pass_through_the_driver(spark, monkeypatch):
    plans, store = [], graph.store_state

    def noting(state, *rest):
        plans.append(state._jdf.queryExecution().executedPlan().toString())
        return store(state, *rest)

    monkeypatch.setattr(graph, "store_state", noting)
    ranks = graph.page_rank(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 3), (4, 1)], "src long, dst long"))
    assert ranks.count() == 4
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans[1:])
