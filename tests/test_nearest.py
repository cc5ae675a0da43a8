"""Nearest points against a comparison of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import nearest


def plain_neighbours(points, k):
    found = {}
    for i, (x, y) in points.items():
        others = sorted(((a - x) * (a - x) + (b - y) * (b - y), j) for j, (a, b) in points.items() if j != i)
        found[i] = [(rank, j, math.sqrt(d)) for rank, (d, j) in enumerate(others[:k], 1)]
    return found


def found(df):
    neighbours = {}
    for r in sorted(df.collect(), key=lambda r: (r.point_id, r.rank)):
        neighbours.setdefault(r.point_id, []).append((r.rank, r.neighbour_id, r.distance))
    return neighbours


def table(spark, points):
    return spark.createDataFrame([(i, *p) for i, p in points.items()], "point_id long, x double, y double")


@pytest.mark.parametrize("few_pairs", [10, 200])
def test_neighbours_equal_plain_ones(spark, monkeypatch, few_pairs):
    monkeypatch.setattr(nearest, "FEW_PAIRS", few_pairs)
    rng = random.Random(3)
    places = [(0, 0, 3), (40, 0, 8), (-31, 17, 0.01), (300, -200, 12)]
    points = {}
    for i in rng.sample(range(5000), 500):
        x, y, spread = rng.choice(places)
        # Whole coordinates put many points on one spot or equally far away.
        points[i] = (float(round(rng.gauss(x, spread), rng.choice([0, 3]))), float(round(rng.gauss(y, spread), rng.choice([0, 3]))))
    points |= {6000: (1e9, 1e9), 6001: (-1e300, 5.0), 6002: (-0.0, 0.0)}
    unusable = spark.createDataFrame([(-1, None, 1.0), (-2, 1.0, math.inf), (-3, math.nan, 0.0)], "point_id long, x double, y double")
    assert found(nearest.nearest_points(table(spark, points).unionByName(unusable), 5)) == plain_neighbours(points, 5)


def test_few_points(spark):
    points = {1: (0.0, 0.0), 2: (3.0, 4.0), 3: (0.0, 0.0)}
    assert found(nearest.nearest_points(table(spark, points), 5)) == plain_neighbours(points, 5)


def test_points_on_one_spot(spark):
    crowd = spark.range(50_000).select(F.col("id").alias("point_id"), F.lit(2.0).alias("x"), F.lit(1.0).alias("y"))
    lonely = spark.createDataFrame([(-5, 2.0, 4.0)], crowd.schema)
    near = nearest.nearest_points(crowd.unionByName(lonely), 2).groupBy("rank", "neighbour_id", "distance").count().collect()
    assert {tuple(r) for r in near} == {(1, 0, 0.0, 49_999), (1, 1, 0.0, 1), (2, 1, 0.0, 49_998), (2, 2, 0.0, 2), (1, 0, 3.0, 1), (2, 1, 3.0, 1)}


def test_no_points(spark):
    assert nearest.nearest_points(spark.createDataFrame([], "point_id long, x double, y double")).count() == 0


def test_boxes_are_searched_no_farther_than_known(spark, monkeypatch):
    given, search = [], nearest._box_pairs
    monkeypatch.setattr(nearest, "FEW_PAIRS", 10)
    monkeypatch.setattr(nearest, "_box_pairs", lambda pairs, *rest: given.append(pairs) or search(pairs, *rest))
    rng = random.Random(5)
    nearest.nearest_points(table(spark, {i: (rng.gauss(0, 9), rng.gauss(0, 9)) for i in range(600)}), 5)
    bounds = [pairs.agg(F.max("enough")).first()[0] for pairs in given[1:]]
    assert len(bounds) > 1 and None not in bounds and bounds == sorted(bounds, reverse=True)
