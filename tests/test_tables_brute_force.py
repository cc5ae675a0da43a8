"""Jobs without reference SQL, checked on the sf0.001 tables against plain
Python computations over the same rows."""

import os

import duckdb
import numpy as np
import pytest

from tessera.plans import clustering, graphs, histograms, joins


@pytest.fixture(scope="module")
def table(sf_small):
    con = duckdb.connect()

    def fetch(name, cols="*"):
        return con.execute(f"SELECT {cols} FROM read_parquet('{os.path.join(sf_small, name)}.parquet')").fetchall()

    return fetch


def parse_line(line):
    f = line.split(",")
    if f and f[-1] == "":
        f = f[:-1]
    return int(f[0]), [int(x) for x in f[1:]]


def test_distinct_colors_within_five_percent(spark, sf_small, table):
    exact = len({r for r in table("pixels") if None not in r})
    est = histograms.pixel_distinct_colors(spark, sf_small).first()["distinct_colors"]
    assert abs(est - exact) <= 0.05 * exact


def test_channel_quantiles_rank_bounds(spark, sf_small, table):
    rows = table("pixels")
    got = {r["channel"]: (r["q50"], r["q90"]) for r in histograms.pixel_channel_quantiles(spark, sf_small).collect()}
    for ch in (1, 2, 3):
        values = sorted(r[ch - 1] for r in rows if r[ch - 1] is not None)
        n = len(values)
        for q, p in zip(got[ch], (0.5, 0.9)):
            first = values.index(q)
            last = n - 1 - values[::-1].index(q)
            assert first - 0.01 * n <= p * n <= last + 1 + 0.01 * n
        assert got[ch][0] <= got[ch][1]


def test_department_bags(spark, sf_small, table):
    rows = table("employees")
    want = {}
    for name, dno, address in rows:
        want.setdefault(dno, []).append((name, address))
    for dno in want:
        want[dno].sort(key=lambda m: (m[0].encode(), m[1] is not None, (m[1] or "").encode()))
    got = {r["dno"]: [tuple(m) for m in r["members"]] for r in joins.department_members(spark, sf_small).collect()}
    assert got == want


def test_read_adjacency_rows(spark, sf_small, table):
    want = sorted(parse_line(line) for (line,) in table("graph_lines"))
    got = sorted((r["id"], list(r["neighbors"])) for r in graphs.adjacency(spark, sf_small).collect())
    assert got == want


def test_validated_adjacency_keeps_every_valid_line(spark, sf_small, table):
    want = sorted(parse_line(line) for (line,) in table("graph_lines"))
    got = sorted((r["id"], list(r["neighbors"])) for r in graphs.validated_adjacency(spark, sf_small).collect())
    assert got == want


def test_merged_adjacency(spark, sf_small, table):
    merged = {}
    for (line,) in table("graph_lines"):
        v, ns = parse_line(line)
        merged.setdefault(v, set()).update(ns)
    got = {r["id"]: list(r["neighbors"]) for r in graphs.merged_adjacency(spark, sf_small).collect()}
    assert got == {v: sorted(ns) for v, ns in merged.items()}


def test_centroid_candidates(spark, sf_small, table):
    centers = table("initial_centroids")
    pts = [p for p in table("plane_points") if p[1] is not None and p[2] is not None]
    got = {r["point_id"]: [tuple(c) for c in r["candidates"]] for r in clustering.point_candidates(spark, sf_small).collect()}
    assert len(got) == len(pts)
    for pid, x, y in pts:
        want = sorted(((x - cx) * (x - cx) + (y - cy) * (y - cy), cx, cy) for _, cx, cy in centers)
        assert got[pid] == want


def test_ten_round_kmeans_matches_numpy(spark, sf_small, table):
    centers = sorted(table("initial_centroids"))
    pts = np.array([(x, y) for _, x, y in table("plane_points") if x is not None and y is not None])
    cxy = np.array([(x, y) for _, x, y in centers])
    for _ in range(10):
        d = ((pts[:, None, :] - cxy[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        sizes = np.bincount(a, minlength=len(cxy))
        for j in range(len(cxy)):
            if sizes[j]:
                cxy[j] = pts[a == j].mean(axis=0)
    got = {r["centroid_id"]: r for r in clustering.ten_round_centroids(spark, sf_small).collect()}
    for j, (cid, _, _) in enumerate(centers):
        assert got[cid]["size"] == sizes[j]
        assert abs(got[cid]["x"] - cxy[j][0]) < 1e-6 and abs(got[cid]["y"] - cxy[j][1]) < 1e-6
    assigned = clustering.ten_round_assignments(spark, sf_small)
    counts = {r["centroid_id"]: r["count"] for r in assigned.groupBy("centroid_id").count().collect()}
    assert counts == {cid: int(sizes[j]) for j, (cid, _, _) in enumerate(centers) if sizes[j]}


def test_ten_round_cost_matches_numpy(spark, sf_small, table):
    centers = sorted(table("initial_centroids"))
    pts = np.array([(x, y) for _, x, y in table("plane_points") if x is not None and y is not None])
    cxy = np.array([(x, y) for _, x, y in centers])
    for _ in range(10):
        a = ((pts[:, None, :] - cxy[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        for j in range(len(cxy)):
            if (a == j).any():
                cxy[j] = pts[a == j].mean(axis=0)
    got = {r["centroid_id"]: r for r in clustering.ten_round_cost(spark, sf_small).collect()}
    for j, (cid, _, _) in enumerate(centers):
        members = pts[a == j]
        assert got[cid]["size"] == len(members)
        assert abs(got[cid]["sse"] - ((members - cxy[j]) ** 2).sum()) < 1e-6 * max(1.0, got[cid]["sse"])


def test_converged_kmeans_matches_numpy(spark, sf_small, table):
    centers = sorted(table("initial_centroids"))
    pts = np.array([(x, y) for _, x, y in table("plane_points") if x is not None and y is not None])
    cxy = np.array([(x, y) for _, x, y in centers])
    prev = None
    while True:
        a = ((pts[:, None, :] - cxy[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        for j in range(len(cxy)):
            if (a == j).any():
                cxy[j] = pts[a == j].mean(axis=0)
        if prev is not None and (prev == a).all():
            break
        prev = a
    got = {r["centroid_id"]: r for r in clustering.converged_centroids(spark, sf_small).collect()}
    for j, (cid, _, _) in enumerate(centers):
        assert got[cid]["size"] == int((a == j).sum())
        assert abs(got[cid]["x"] - cxy[j][0]) < 1e-6 and abs(got[cid]["y"] - cxy[j][1]) < 1e-6


def test_generated_graph_distances_match_dijkstra(spark):
    import heapq
    import math

    from tessera.sources.generators import lognormal_graph

    edges = [tuple(r) for r in lognormal_graph(spark, 100, seed=0).collect()]
    got = {r["id"]: r["distance"] for r in graphs.lognormal_distances(spark, 100, source=42, seed=0).collect()}
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    dist = {v: math.inf for v in range(100)}
    dist[42] = 0.0
    heap = [(0.0, 42)]
    while heap:
        d, v = heapq.heappop(heap)
        if d > dist[v]:
            continue
        for n, w in adj.get(v, []):
            if d + w < dist[n]:
                dist[n] = d + w
                heapq.heappush(heap, (d + w, n))
    assert got == dist
