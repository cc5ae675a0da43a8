"""Density-based clusters of points in the plane.

A point with enough neighbours within a radius is a core point; core points
within the radius of each other are in one cluster.  The plane is cut into
square cells so small that all points of a cell are neighbours:

* a cell with enough points has only core points, and nothing in it needs to
  be compared;
* only points of thinly filled cells look for neighbours around them, so a
  point meets a bounded number of them however crowded its own cell is;
* clusters are built from cells, not points.  Whether two cells are linked is
  read off the boxes around their points, which are split into smaller boxes
  only where that leaves it open.

Points on one spot are one row with a count throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.operators.states import materialize

#: Boxes with at most this many pairs of spots are compared spot by spot.
FEW_PAIRS = 4096


def _offsets(half: bool = False) -> Column:
    """Cells that may hold neighbours of a cell's points, as steps from it;
    with ``half``, one of each pair of opposite steps."""
    steps = [(i, j) for i in range(-2, 3) for j in range(-2, 3) if not half or (i, j) > (0, 0)]
    return F.explode(F.array(*(F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i, j in steps)))


def _within(probes: DataFrame, spots: DataFrame, radius: float) -> DataFrame:
    """``(px, py)`` of each probe beside every spot within the radius."""
    around = probes.select(F.col("x").alias("px"), F.col("y").alias("py"), "cx", "cy", _offsets().alias("step"))
    around = around.select("px", "py", (F.col("cx") + F.col("step.dx")).alias("cx"), (F.col("cy") + F.col("step.dy")).alias("cy"))
    dx, dy = F.col("x") - F.col("px"), F.col("y") - F.col("py")
    return around.join(spots, ["cx", "cy"]).where(dx * dx + dy * dy <= radius * radius)


def _linked_cells(cores: DataFrame, cells: DataFrame, radius: float, side: float) -> DataFrame:
    """``(src, dst)`` of cells, by name, with core points within the radius.

    Pairs of neighbouring cells are open at first.  Each round compares the
    boxes around their spots: a pair is linked if even the farthest corners of
    two boxes are near enough, and two boxes are dropped if their nearest sides
    are too far apart.  What is left is compared spot by spot where that is
    little work, and else split into boxes a quarter as wide."""
    limit = radius * radius
    near_cells = cells.select("cell", "cx", "cy", _offsets(half=True).alias("step")).select(
        F.col("cell").alias("a"),
        F.col("cx").alias("ax"),
        F.col("cy").alias("ay"),
        (F.col("cx") + F.col("step.dx")).alias("cx"),
        (F.col("cy") + F.col("step.dy")).alias("cy"),
    )
    pairs = near_cells.join(cells, ["cx", "cy"]).select(
        "a", "ax", "ay", F.col("cell").alias("b"), F.col("cx").alias("bx"), F.col("cy").alias("by")
    )
    pairs = pairs.select("a", "b", *(F.shiftright(c, 2).alias(c) for c in ("ax", "ay", "bx", "by")))
    ends, sides = ("a", "b"), ("x", "y")
    links, level = [], 0
    while True:
        boxed = cores.select("cell", "x", "y", *(F.floor(F.col(c) / side * 4**level).cast("long").alias(f"b{c}") for c in sides))
        extent = [f(c).alias(f"{name}_{c}") for c in sides for name, f in (("low", F.min), ("high", F.max))]
        boxes = materialize(boxed.groupBy("cell", "bx", "by").agg(F.count(F.lit(1)).alias("n"), *extent))
        for end in ends:
            box = boxes.select(
                F.col("cell").alias(end),
                *(F.shiftright(f"b{c}", 2).alias(f"{end}{c}") for c in sides),
                F.struct("bx", "by", "n", *(f"{name}_{c}" for name in ("low", "high") for c in sides)).alias(f"box_{end}"),
            )
            pairs = pairs.join(box, [end, f"{end}x", f"{end}y"])
        gaps = [[F.col(f"box_{p}.low_{c}") - F.col(f"box_{q}.high_{c}") for p, q in (ends, ends[::-1])] for c in sides]
        nearest = sum(F.greatest(F.lit(0.0), *gap) * F.greatest(F.lit(0.0), *gap) for gap in gaps)
        farthest = sum(F.least(*gap) * F.least(*gap) for gap in gaps)
        compared = materialize(pairs.where(nearest <= limit).select("a", "b", "box_a", "box_b", (farthest <= limit).alias("sure")))
        sure = compared.where("sure").select("a", "b").distinct()
        rest = materialize(compared.join(sure, ["a", "b"], "left_anti").withColumn("work", F.col("box_a.n") * F.col("box_b.n")))
        places = [F.col(f"box_{end}.b{c}").alias(f"{end}{c}") for end in ends for c in sides]
        few = rest.where(F.col("work") <= FEW_PAIRS).select("a", "b", *places)
        for end in ends:
            place = [F.col(f"b{c}").alias(f"{end}{c}") for c in sides]
            spot = boxed.select(F.col("cell").alias(end), *place, F.struct("x", "y").alias(f"spot_{end}"))
            few = few.join(spot, [end, f"{end}x", f"{end}y"])
        dx, dy = (F.col(f"spot_a.{c}") - F.col(f"spot_b.{c}") for c in sides)
        links += [sure, few.where(dx * dx + dy * dy <= limit).select("a", "b").distinct()]
        pairs = rest.where(F.col("work") > FEW_PAIRS).select("a", "b", *places)
        if pairs.isEmpty():
            return materialize(reduce(DataFrame.unionByName, links)).select(F.col("a").alias("src"), F.col("b").alias("dst"))
        level += 1


def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """``(point_id, cluster_id, core)`` of ``points(point_id, x, y)``.

    A core point has at least ``min_points`` points within ``radius``, itself
    included.  Core points linked by chains of such neighbours are a cluster,
    named by the smallest id among them.  Any other point belongs to the
    cluster of the core points within the radius, the lowest if there are
    several, or to none (NULL).  Points without two finite coordinates are
    left out; an id in several places counts as one core point of them all."""
    usable = points.select("point_id", *((F.col(c) + 0.0).alias(c) for c in ("x", "y"))).where(
        "abs(x) < double('infinity') and abs(y) < double('infinity')"
    )
    # A little less than the radius over the square root of two, so that
    # opposite corners of a cell are neighbours whatever the rounding.
    side = radius / 1.4143
    spots = materialize(
        usable.groupBy("x", "y").agg(F.min("point_id").alias("id"), F.count(F.lit(1)).alias("n"))
        .select("*", *(F.floor(F.col(c) / side).cast("long").alias(f"c{c}") for c in ("x", "y")))
    )
    filled = materialize(spots.groupBy("cx", "cy").agg((F.sum("n") >= min_points).alias("full")))
    spots = materialize(spots.join(filled, ["cx", "cy"]))
    thin = spots.where(~F.col("full"))
    around = _within(thin, spots, radius).groupBy("px", "py").agg((F.sum("n") >= min_points).alias("core"))
    judged = materialize(thin.join(around, (F.col("x") == F.col("px")) & (F.col("y") == F.col("py"))).select(*spots.columns, "core"))
    cores = spots.where("full").unionByName(judged.where("core").select(*spots.columns))
    cells = materialize(cores.groupBy("cx", "cy").agg(F.min("id").alias("cell")))
    cores = materialize(cores.join(cells, ["cx", "cy"]).select("x", "y", "cx", "cy", "cell"))
    clusters = connected_components(_linked_cells(cores, cells, radius, side), cells.select(F.col("cell").alias("id")))
    clusters = materialize(clusters.select(F.col("id").alias("cell"), F.col("component").alias("cluster_id")))
    cores = materialize(cores.join(clusters, "cell").select("x", "y", "cx", "cy", "cluster_id"))
    others = judged.where("not core")
    joined = _within(others, cores, radius).groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.min("cluster_id").alias("cluster_id"))
    labelled = cores.select("x", "y", "cluster_id", F.lit(True).alias("core")).unionByName(joined.withColumn("core", F.lit(False)))
    return usable.join(materialize(labelled), ["x", "y"], "left").select("point_id", "cluster_id", F.coalesce("core", F.lit(False)).alias("core"))
