"""Density clusters against a comparison of all pairs of points."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import density


def plain_clusters(points, radius, min_points):
    near = {i: [j for j, b in points.items() if (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= radius**2] for i, a in points.items()}
    cluster = {i: None for i in points}
    core = {i for i in points if len(near[i]) >= min_points}
    for start in sorted(core):
        todo = [start] if cluster[start] is None else []
        while todo:
            i = todo.pop()
            if cluster[i] is None:
                cluster[i] = start
                todo += [j for j in near[i] if j in core]
    for i in set(points) - core:
        cluster[i] = min((cluster[j] for j in near[i] if j in core), default=None)
    return {i: (cluster[i], i in core) for i in points}


def found(df):
    return {r.point_id: (r.cluster_id, r.core) for r in df.collect()}


@pytest.mark.parametrize("few_pairs", [0, 4096])
def test_clusters_equal_plain_ones(spark, monkeypatch, few_pairs):
    monkeypatch.setattr(density, "FEW_PAIRS", few_pairs)
    rng = random.Random(8)
    places = [(0, 0, 3), (40, 0, 8), (-31, 17, 1), (300, -200, 12)]
    points = {}
    for i in rng.sample(range(5000), 900):
        x, y, spread = rng.choice(places)
        # Whole coordinates put many pairs exactly at the radius or on one spot.
        points[i] = (float(round(rng.gauss(x, spread))), float(round(rng.gauss(y, spread), rng.choice([0, 0, 3]))))
    table = spark.createDataFrame([(i, *p) for i, p in points.items()] + [(-1, None, 1.0), (-2, 1.0, math.inf)], "point_id long, x double, y double")
    assert found(density.density_clusters(table, 5.0, 6)) == plain_clusters(points, 5.0, 6)


def test_crowded_cells_are_not_compared_point_by_point(spark):
    # Two cells of 60,000 points each, exactly one radius apart at one place.
    grid = spark.range(60_000).select(F.col("id").alias("point_id"), (F.col("id") % 300 / 100).alias("x"), (F.floor(F.col("id") / 300) / 100).alias("y"))
    apart = grid.select((F.col("point_id") + 60_000).alias("point_id"), (F.col("x") + 12.99).alias("x"), "y")
    clusters = density.density_clusters(grid.unionByName(apart), 10.0, 5).groupBy("cluster_id", "core").count().collect()
    assert [tuple(r) for r in clusters] == [(0, True, 120_000)]


def test_no_points(spark):
    assert density.density_clusters(spark.createDataFrame([], "point_id long, x double, y double"), 1.0, 2).count() == 0
