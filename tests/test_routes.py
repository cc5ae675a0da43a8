"""Route loads against a walk over every best route."""

import heapq
import math
import random

import pytest

from tessera.operators.routes import route_loads


def plain_loads(rows, source):
    out = {}
    for a, b, w in rows:
        if w is not None and 0 <= w < math.inf:
            out.setdefault(a, []).append((b, w))
            out.setdefault(b, [])
    best, todo = {}, [((0.0, 0), source)] if source in out else []
    while todo:
        at, v = heapq.heappop(todo)
        if v not in best:
            best[v] = at
            for b, w in out[v]:
                heapq.heappush(todo, ((at[0] + w, at[1] + 1), b))
    routes = {source: [(source,)]}
    for v in sorted(best, key=lambda v: best[v][1]):
        for b, w in out[v]:
            if best[b] == (best[v][0] + w, best[v][1] + 1):
                routes.setdefault(b, []).extend(r + (b,) for r in routes[v])
    load = dict.fromkeys(best, 0.0)
    for v in best:
        for route in routes[v]:
            for u in route:
                load[u] += 1 / len(routes[v])
    return {v: (*best[v], pytest.approx(load[v])) for v in best}


def test_loads_equal_plain_ones(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(40), rng.randrange(40), rng.choice([0.0, 0.25, 0.5, 0.5, 1.0])) for _ in range(110)]
    rows += rows[:20] + [(1, 2, None), (1, 3, -1.0), (1, 4, math.nan), (1, 5, math.inf), (90, 91, 1.0), (95, 95, 0.0)]
    edges = spark.createDataFrame(rows, "src long, dst long, weight double")
    found = {r.id: (r.distance, r.steps, r.load) for r in route_loads(edges, 0).collect()}
    assert len(found) > 25 and found == plain_loads(rows, 0)
    assert found[0][2] == pytest.approx(len(found))
    assert sum(load for *_, load in found.values()) == pytest.approx(sum(steps + 1 for _, steps, _ in found.values()))


def test_source_without_ways_on(spark):
    edges = spark.createDataFrame([(1, 2, None), (95, 95, 0.0)], "src long, dst long, weight double")
    assert [tuple(r) for r in route_loads(edges, 95).collect()] == [(95, 0.0, 0, 1.0)]
    assert route_loads(edges, 1).count() == 0
