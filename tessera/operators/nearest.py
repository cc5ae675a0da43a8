"""The nearest other points of every point in the plane.

The plane is cut into boxes, and boxes into smaller ones.  For each box the
search keeps only the boxes that can hold a neighbour of one of its points:
boxes are counted from the nearest on until they hold enough points, and those
that begin beyond the farthest corner of these are dropped.  Boxes are split
where comparing their points would still be much work, so crowded places end in
small boxes and lonely points look as far as they must.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.states import materialize

#: A box is compared with those around it once that takes at most this many
#: pairs of points for each neighbour asked for.
FEW_PAIRS = 200
#: How often a side of the plane can be halved.
MOST_HALVINGS = 50
#: The first boxes are this many halvings wide: 64 boxes.
FIRST_HALVINGS = 3

SIDES = ("x", "y")


def _places(points: DataFrame) -> list[Column]:
    """Where a point lies along each side of the plane, as a whole number of
    ``MOST_HALVINGS`` bits.

    The middle half of the points gets half of the range and far-off points
    share the rest, so that one stray point doesn't push all others into one
    box.  Results don't depend on these places, only the work does."""
    quartiles = points.agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in SIDES)).first()
    places = []
    for c in SIDES:
        low, middle, high = quartiles[c] or (0.0, 0.0, 0.0)
        offset = (F.col(c) - middle) / ((high - low) or 1.0)
        share = (offset / (1 + F.abs(offset)) + 1) / 2
        places.append(F.floor(share * (2**MOST_HALVINGS - 1)).alias(f"g{c}"))
    return places


def _box(halvings: int) -> Column:
    """The box of a spot after so many halvings of each side."""
    return F.struct(*(F.shiftright(f"g{c}", MOST_HALVINGS - halvings).alias(c) for c in SIDES))


def _box_pairs(pairs: DataFrame, boxes: DataFrame, wanted: int) -> DataFrame:
    """``(a, b, few, enough)``: the boxes ``b`` that can hold one of the
    ``wanted`` nearest points of a point in ``a``, from such pairs of the boxes
    that they were split from.  No such point is farther than the square root
    of ``enough``, which also holds for all boxes that ``a`` is split into, so
    most pairs of theirs are dropped before they are dealt out."""
    for end in ("a", "b"):
        pairs = pairs.join(boxes.select(F.col("parent").alias(end), F.col("box").alias(f"box_{end}")), end)
    gaps = [[F.col(f"box_{p}.low_{c}") - F.col(f"box_{q}.high_{c}") for p, q in ("ab", "ba")] for c in SIDES]
    # Rounding keeps order, so no pair of points is nearer or farther apart.
    nearest = sum(F.greatest(F.lit(0.0), *gap) * F.greatest(F.lit(0.0), *gap) for gap in gaps)
    farthest = sum(F.least(*gap) * F.least(*gap) for gap in gaps)
    pairs = pairs.withColumn("nearest", nearest).where("enough is null or nearest <= enough").select(
        *(F.col(f"box_{end}.place").alias(end) for end in ("a", "b")),
        *(F.col(f"box_{end}.spots").alias(f"spots_{end}") for end in ("a", "b")),
        F.col("box_b.points").alias("points"),
        "nearest",
        farthest.alias("farthest"),
    )
    around = Window.partitionBy("a")
    held = F.sum("points").over(around.orderBy("farthest"))
    pairs = pairs.withColumn("enough", F.when(held >= wanted, F.col("farthest")))
    pairs = pairs.withColumn("enough", F.min("enough").over(around))
    pairs = pairs.where("enough is null or nearest <= enough")
    work = F.col("spots_a") * F.sum("points").over(around)
    whole = F.greatest("spots_a", F.max("spots_b").over(around)) == 1
    few = (work <= FEW_PAIRS * wanted) | whole
    return pairs.select("a", "b", few.alias("few"), "enough")


def _compare(pairs: DataFrame, spots: DataFrame, halvings: int, wanted: int) -> DataFrame:
    """``(x, y, near)``: each spot's ``wanted`` nearest points among the boxes
    paired with its own, as sorted squared distances and ids."""
    others = spots.select(_box(halvings).alias("b"), F.struct("x", "y", "ids").alias("other"))
    around = pairs.join(others, "b").groupBy("a").agg(F.collect_list("other").alias("others"))

    def measured(other: Column) -> Column:
        dx, dy = other["x"] - F.col("x"), other["y"] - F.col("y")
        return F.transform(other["ids"], lambda i: F.struct((dx * dx + dy * dy).alias("square"), i.alias("id")))

    near = F.slice(F.array_sort(F.flatten(F.transform("others", measured))), 1, wanted)
    return spots.withColumn("a", _box(halvings)).join(around, "a").select("x", "y", near.alias("near"))


def nearest_points(points: DataFrame, neighbours: int = 5) -> DataFrame:
    """``(point_id, rank, neighbour_id, distance)``: the nearest other points
    of each of ``points(point_id, x, y)``, ranked from 1.

    Equal distances go by the smaller id.  Points on one spot are different
    points at distance 0.  Points without two finite coordinates have no
    neighbours and are nobody's; where fewer other points are left than asked
    for, each point gets them all.  ``point_id`` must be unique.

    However many points share a spot, only one more than asked for of them can
    be anyone's neighbours, so a spot is one row.  Different spots that even
    ``MOST_HALVINGS`` halvings leave in one box are compared in one task."""
    usable = points.select("point_id", *((F.col(c) + 0.0).alias(c) for c in SIDES)).where(
        "abs(x) < double('infinity') and abs(y) < double('infinity')"
    )
    wanted = neighbours + 1
    first = F.row_number().over(Window.partitionBy(*SIDES).orderBy("point_id"))
    ids = usable.withColumn("nth", first).where(F.col("nth") <= wanted).groupBy(*SIDES).agg(F.collect_list("point_id").alias("ids"))
    spots = materialize(ids.select("*", *_places(usable)))

    whole = F.struct(*(F.lit(0).cast("long").alias(c) for c in SIDES))
    pairs = usable.sparkSession.range(1).select(whole.alias("a"), whole.alias("b"), F.lit(None).cast("double").alias("enough"))
    found, parent, halvings = [], 0, FIRST_HALVINGS
    while True:
        extent = [f(c).alias(f"{name}_{c}") for c in SIDES for name, f in (("low", F.min), ("high", F.max))]
        content = [F.count(F.lit(1)).alias("spots"), F.sum(F.size("ids")).alias("points"), *extent]
        boxes = spots.groupBy(_box(parent).alias("parent"), _box(halvings).alias("place")).agg(*content)
        boxes = materialize(boxes.select("parent", F.struct("place", "spots", "points", *(c for c in boxes.columns[4:])).alias("box")))
        compared = materialize(_box_pairs(pairs, boxes, wanted))
        last = halvings == MOST_HALVINGS
        found.append(_compare(compared if last else compared.where("few"), spots, halvings, wanted))
        pairs = compared.where("not few").select("a", "b", "enough")
        if last or pairs.isEmpty():
            break
        parent, halvings = halvings, halvings + 1
    near = materialize(reduce(DataFrame.unionByName, found))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("point_id")), 1, neighbours)
    ranked = usable.join(near, [*SIDES]).select("point_id", F.posexplode(others).alias("place", "other"))
    return ranked.select(
        "point_id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("neighbour_id"), F.sqrt("other.square").alias("distance")
    )
