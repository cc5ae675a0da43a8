"""Recolouring checked against plain Python on rows made up for the tests."""

import random
from collections import Counter

from tessera.operators.recolor import equalize, reduce_palette

SCHEMA = "red smallint, green smallint, blue smallint"


def test_equalize_follows_the_cumulative_share(spark):
    random.seed(3)
    odd = [None, -5, 300, 0, 255]
    rows = [(random.choice([*odd, *range(90, 120)]), random.choice([7, None, 999]), random.randrange(256)) for _ in range(500)]
    maps = []
    for values in zip(*rows):
        counted = sorted(v for v in values if v is not None and 0 <= v <= 255)
        n, m = len(counted), counted.count(counted[0])
        below = {v: sum(x <= v for x in counted) for v in set(counted)}
        maps.append({v: int(255 * (c - m) / (n - m) + 0.5) for v, c in below.items()} if n > m else {})
    want = Counter(tuple(m.get(v, v) for m, v in zip(maps, row)) for row in rows)
    assert Counter(map(tuple, equalize(spark.createDataFrame(rows, SCHEMA)).collect())) == want
    assert min(maps[0].values()) == 0 and max(maps[0].values()) == 255 and maps[1] == {}


def test_equalize_without_pixels(spark):
    assert equalize(spark.createDataFrame([], SCHEMA)).count() == 0


def test_palette_takes_frequent_colours_and_the_nearest_of_them(spark, scratch):
    random.seed(4)
    rows = [tuple(random.choice([0, 3, 4, 250, -900, 30000]) for _ in range(3)) for _ in range(600)] + [(None, 1, 1)]
    counts = Counter(rows[:-1])
    palette = sorted(counts, key=lambda c: (-counts[c], c))[:9]

    def nearest(color):
        return min(palette, key=lambda p: (sum((a - b) ** 2 for a, b in zip(p, color)), palette.index(p)))

    new = Counter(map(nearest, rows[:-1]))
    got = reduce_palette(spark.createDataFrame(rows, SCHEMA), f"{scratch}/pixels", size=9)
    want = [(i, *color, counts[color], new[color]) for i, color in enumerate(palette, 1)]
    assert sorted(map(tuple, got.collect())) == want
    assert Counter(map(tuple, spark.read.parquet(f"{scratch}/pixels").collect())) == new


def test_palette_without_pixels(spark, scratch):
    assert reduce_palette(spark.createDataFrame([], SCHEMA), f"{scratch}/pixels").count() == 0
