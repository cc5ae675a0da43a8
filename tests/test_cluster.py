import math
import random

import numpy as np

from tessera.operators.cluster import Centroid, _nearest_positions, assign, candidates, kmeans

POINTS = "point_id BIGINT, x DOUBLE, y DOUBLE"
CENTROIDS = "centroid_id BIGINT, x DOUBLE, y DOUBLE"


def lloyd(points, centers, rounds=None, max_rounds=1000):
    """Plain numpy Lloyd's algorithm with lowest-id tie breaking."""
    ids = np.array([c[0] for c in centers])
    cxy = np.array([[c[1], c[2]] for c in centers], dtype=float)
    pxy = np.array([[p[1], p[2]] for p in points], dtype=float)
    prev = None
    k = 0
    while True:
        d = ((pxy[:, None, :] - cxy[None, :, :]) ** 2).sum(axis=2)
        assign_idx = d.argmin(axis=1)  # first minimum = lowest id (ids sorted)
        k += 1
        new = cxy.copy()
        sizes = {}
        for j in range(len(ids)):
            members = pxy[assign_idx == j]
            sizes[int(ids[j])] = len(members)
            if len(members):
                new[j] = members.mean(axis=0)
        if rounds is not None and k >= rounds:
            return new, sizes, assign_idx
        if rounds is None and prev is not None and (prev == assign_idx).all():
            return new, sizes, assign_idx
        prev, cxy = assign_idx, new


def test_tie_goes_to_lowest_centroid(spark):
    pts = spark.createDataFrame([(1, 1.0, 0.0)], POINTS)
    got = assign(pts, [Centroid(0, 0.0, 0.0), Centroid(1, 2.0, 0.0)]).collect()
    assert [(r["point_id"], r["centroid_id"], r["distance"]) for r in got] == [(1, 0, 1.0)]
    result = kmeans(pts, spark.createDataFrame([(0, 0.0, 0.0), (1, 2.0, 0.0)], CENTROIDS), rounds=1)
    by_id = {c.centroid_id: c for c in result.centroids}
    assert (by_id[1].x, by_id[1].y) == (2.0, 0.0)
    assert (by_id[0].x, by_id[0].y) == (1.0, 0.0)
    assert result.sizes == {0: 1}


def test_candidates_sorted_and_complete(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 5.0)], POINTS)
    centers = [Centroid(0, 1.0, 0.0), Centroid(1, 1.0, 0.0), Centroid(2, -3.0, 0.0)]
    rows = {r["point_id"]: [tuple(c) for c in r["candidates"]] for r in candidates(pts, centers).collect()}
    assert rows[1] == [(1.0, 1.0, 0.0), (1.0, 1.0, 0.0), (9.0, -3.0, 0.0)]
    assert len(rows[2]) == 3 and rows[2][0][0] == min(c[0] for c in rows[2])


def test_kmeans_matches_numpy(spark):
    rng = random.Random(12)
    pts = []
    for i in range(600):
        cx, cy = rng.choice([(0, 0), (50, 50), (100, 0), (0, 100)])
        pts.append((i, round(cx + rng.gauss(0, 8), 3), round(cy + rng.gauss(0, 8), 3)))
    pts.append((9999, None, 1.0))  # a point with a missing coordinate is ignored
    centers = [(0, 1.0, 1.0), (1, 2.0, 2.0), (2, 90.0, 5.0), (3, 90.0, 5.0), (4, 500.0, 500.0)]
    df = spark.createDataFrame(pts, POINTS)
    cdf = spark.createDataFrame(centers, CENTROIDS)
    usable = [p for p in pts if p[1] is not None and p[2] is not None]
    for rounds in (10, None):
        got = kmeans(df, cdf, rounds=rounds)
        want_xy, want_sizes, _ = lloyd(usable, centers, rounds)
        assert {k: v for k, v in got.sizes.items()} == {k: v for k, v in want_sizes.items() if v}
        for c, (wx, wy) in zip(got.centroids, want_xy):
            assert abs(c.x - wx) < 1e-9 and abs(c.y - wy) < 1e-9
        # the empty centroid never moves
        assert (got.centroids[4].x, got.centroids[4].y) == (500.0, 500.0)


def test_changes_of_each_round_until_none(spark):
    points = spark.createDataFrame([(i, float(x), 0.0) for i, x in enumerate((0, 1, 10, 11))], "point_id long, x double, y double")
    start = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0)], "centroid_id long, x double, y double")
    assert kmeans(points, start, rounds=None).changes == (4, 1, 0)


def test_nearest_positions_order_as_sql_does():
    centers = [Centroid(0, math.inf, 0.0), Centroid(1, 4.0, 0.0), Centroid(2, 0.0, 0.0), Centroid(3, 4.0, 0.0)]
    x = np.array([4.0, 2.0, -1.0, math.inf, math.nan])
    assert _nearest_positions(x, np.zeros(5), centers).tolist() == [1, 1, 2, 1, 0]
