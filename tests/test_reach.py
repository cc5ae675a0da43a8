"""Estimated reach of vertices against a search from each of them."""

import random

from pyspark.sql import functions as F

from tessera.operators.graph import PreparedEdges
from tessera.operators.reach import neighbourhood_sizes


def plain_reach(pairs):
    heads = {}
    for a, b in pairs:
        heads.setdefault(a, set()).add(b)
        heads.setdefault(b, set())
    for start in heads:
        steps, edge, n = {start: 0}, [start], 0
        while edge:
            n += 1
            edge = [b for b in {b for a in edge for b in heads[a]} if b not in steps]
            steps.update(dict.fromkeys(edge, n))
        yield start, steps


def test_reach_and_closeness(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(900), rng.randrange(900)) for _ in range(1400)]
    pairs += pairs[:50] + [(5, 5), (2000, 2001), (2001, 2002), (3000, 3000)]
    reach, profile = neighbourhood_sizes(spark.createDataFrame([*pairs, (None, 1)], "src long, dst long"))
    found = {r.id: r for r in reach.collect()}
    exact = dict(plain_reach(pairs))
    assert found.keys() == exact.keys()
    near = 0
    for i, steps in exact.items():
        closeness = sum(1 / n for n in steps.values() if n)
        near += abs(found[i].reached - len(steps)) <= 0.1 * len(steps) and abs(found[i].closeness - closeness) <= 0.1 * closeness
        assert len(steps) > 1 or (found[i].reached, found[i].closeness) == (1, 0)
    assert near >= 0.98 * len(exact)
    for n, estimate in profile.collect():
        within = sum(m <= n for steps in exact.values() for m in steps.values())
        assert abs(estimate - within) <= 0.1 * within


def test_little_is_sent_along_edges_of_large_graphs(spark, monkeypatch):
    rng = random.Random(3)
    pairs = [(rng.randrange(1200), rng.randrange(1200)) for _ in range(7000)]
    # Besides: some that reach all of these, some that end after few steps.
    pairs += [(3000 + i, rng.randrange(1200)) for i in range(50)] + [(rng.randrange(1200), 4000 + i) for i in range(50)]
    pairs += [(5000 + i, 5001 + i) for i in range(4)]
    sent, send = [], PreparedEdges.send

    def counted(self, *args):
        messages = send(self, *args)
        kind = messages.schema["msg"].dataType
        size = F.lit(8 * len(kind)) if kind.typeName() == "struct" else F.length("msg")
        sent.append(messages.agg(F.sum(size)).first()[0] or 0)
        return messages

    monkeypatch.setattr(PreparedEdges, "send", counted)
    reach, profile = neighbourhood_sizes(spark.createDataFrame(pairs, "src long, dst long"))
    assert sum(sent) < 2000 * len(pairs)
    rows = reach.collect()
    found = {r.id: r for r in rows}
    exact = dict(plain_reach(pairs))
    assert found.keys() == exact.keys() and len(rows) == len(exact)
    near = 0
    for i, steps in exact.items():
        closeness = sum(1 / n for n in steps.values() if n)
        near += abs(found[i].reached - len(steps)) <= 0.1 * len(steps) and abs(found[i].closeness - closeness) <= 0.1 * closeness
        assert len(steps) > 1 or (found[i].reached, found[i].closeness) == (1, 0)
    assert near >= 0.98 * len(exact)
    estimates = profile.collect()
    assert [r.steps for r in estimates] == [*range(len(estimates))]
    assert len(estimates) > max(n for steps in exact.values() for n in steps.values())
    for n, estimate in estimates:
        within = sum(m <= n for steps in exact.values() for m in steps.values())
        assert abs(estimate - within) <= 0.1 * within


def test_no_edges(spark):
    reach, profile = neighbourhood_sizes(spark.createDataFrame([], "src long, dst long"))
    assert reach.count() == 0 and [tuple(r) for r in profile.collect()] == [(0, 0.0)]
