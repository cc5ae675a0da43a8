"""Centroid clustering of points in the plane.

Points are ``(point_id, x, y)``; centroids ``(centroid_id, x, y)``.  The
centroid table has k rows, k being a small parameter of the job, so it is
read to the driver (its size is checked against ``MAX_CENTROIDS``) and
compiled into the per-point expression: every point compares itself with
the k centroids inside one generated projection, with no join and no
shuffle of points.  Distances are squared Euclidean; ties go to the lowest
centroid id, because candidates are compared as (distance, id) structs.

Each k-means round is one scan of the points and one aggregate of at most
k rows, with map-side partial sums, so only k rows per task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CENTROIDS = 100_000


@dataclass(frozen=True)
class Centroid:
    centroid_id: int
    x: float
    y: float


def read_centroids(centroids: DataFrame, limit: int = MAX_CENTROIDS) -> list[Centroid]:
    """The centroid table as a list, after checking it is small."""
    rows = centroids.select("centroid_id", "x", "y").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} centroids")
    return sorted((Centroid(int(r[0]), float(r[1]), float(r[2])) for r in rows), key=lambda c: c.centroid_id)


def usable_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates present."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _sq_distance(cx: float, cy: float) -> Column:
    dx = F.col("x") - F.lit(cx)
    dy = F.col("y") - F.lit(cy)
    return dx * dx + dy * dy


def _nearest_exprs(centers: Sequence[Centroid], tag: str) -> tuple[Column, Column, Column]:
    """(distance array, least distance, its centroid id) expressions."""
    if not centers:
        raise ValueError("no centroids")
    ordered = sorted(centers, key=lambda c: c.centroid_id)
    ids = F.array(*[F.lit(c.centroid_id).cast("bigint") for c in ordered])
    xs = F.array(*[F.lit(float(c.x)) for c in ordered])
    ys = F.array(*[F.lit(float(c.y)) for c in ordered])
    dists = F.zip_with(xs, ys, lambda cx, cy: (F.col("x") - cx) * (F.col("x") - cx) + (F.col("y") - cy) * (F.col("y") - cy))
    arr = F.col(f"__d_{tag}")
    best = F.array_min(arr)
    return dists.alias(f"__d_{tag}"), best, F.element_at(ids, F.array_position(arr, best).cast("int"))


def with_nearest(df: DataFrame, centers: Sequence[Centroid], distance: str, centroid: str) -> DataFrame:
    """Add the nearest centroid's squared ``distance`` and id ``centroid``,
    the lowest id winning ties.

    The centroids enter as three array literals (ids, x, y in id order).
    Array literals are passed to generated code by reference rather than
    inlined, so the compiled code is the same in every k-means round.  A
    first projection computes the k distances once per row; a second takes
    their minimum and the first position holding it."""
    arr, best, cid = _nearest_exprs(centers, centroid)
    staged = df.select("*", arr)
    return staged.select(*df.columns, best.alias(distance), cid.alias(centroid))


def candidates(points: DataFrame, centers: Sequence[Centroid]) -> DataFrame:
    """Each point with every centroid as ``(distance, x, y)``, sorted by
    distance, then x, then y."""
    options = [
        F.struct(_sq_distance(c.x, c.y).alias("distance"), F.lit(c.x).alias("x"), F.lit(c.y).alias("y"))
        for c in centers
    ]
    return points.select("point_id", "x", "y", F.array_sort(F.array(*options)).alias("candidates"))


def assign(points: DataFrame, centers: Sequence[Centroid]) -> DataFrame:
    """``(point_id, centroid_id, distance)`` of each point's nearest centroid."""
    return with_nearest(points, centers, "distance", "centroid_id").select("point_id", "centroid_id", "distance")


def _nearest_positions(x: np.ndarray, y: np.ndarray, centers: Sequence[Centroid]) -> np.ndarray:
    """Where in ``centers`` each point's nearest one is, the first winning ties."""
    best, at = np.full(len(x), np.nan), np.zeros(len(x), dtype=np.int64)
    for i, c in enumerate(centers):
        dx, dy = x - c.x, y - c.y
        distance = dx * dx + dy * dy
        # As in SQL, NaN is farther than any number.
        closer = (distance < best) | (np.isnan(best) & ~np.isnan(distance))
        best[closer], at[closer] = distance[closer], i
    return at


def _round_stats(points: DataFrame, centers: Sequence[Centroid], previous: Sequence[Centroid] | None):
    """Per-centroid coordinate sums and sizes for the assignment to
    ``centers``, plus how many points changed centroid against ``previous``.

    Each task adds up its own points in arrays, so that a round costs little
    more than reading them."""
    if not centers:
        raise ValueError("no centroids")
    now, before = (sorted(c or (), key=lambda c: c.centroid_id) for c in (centers, previous))
    ids = np.array([c.centroid_id for c in now], dtype=np.int64)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, len(ids)))
        for batch in batches:
            x, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y"))
            with np.errstate(all="ignore"):
                at = _nearest_positions(x, y, now)
                moved = ids[at] != ids[_nearest_positions(x, y, before)] if before else np.ones(len(x))
                sums += [np.bincount(at, of, len(ids)) for of in (x, y, np.ones(len(x)), moved)]
        used = np.flatnonzero(sums[2])
        columns = [ids[used], *sums[:2, used], *sums[2:, used].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cid", "sx", "sy", "n", "chg"])

    parts = points.select("x", "y").mapInArrow(summed, "cid BIGINT, sx DOUBLE, sy DOUBLE, n BIGINT, chg BIGINT")
    rows = parts.groupBy("cid").agg(*(F.sum(c).alias(c) for c in ("sx", "sy", "n", "chg"))).collect()
    return {int(r["cid"]): r for r in rows}


def _move(centers: Sequence[Centroid], stats) -> list[Centroid]:
    moved = []
    for c in centers:
        r = stats.get(c.centroid_id)
        if r is None or r["n"] == 0:
            moved.append(c)
        else:
            moved.append(Centroid(c.centroid_id, r["sx"] / r["n"], r["sy"] / r["n"]))
    return moved


@dataclass
class KMeansResult:
    centroids: list[Centroid]
    sizes: dict[int, int]
    assigned_with: list[Centroid]
    rounds: int
    #: Points that changed centroid in each round; only counted when running
    #: until none does.  All points count in the first.
    changes: tuple[int, ...] = ()

    def to_frame(self, spark) -> DataFrame:
        rows = [(c.centroid_id, c.x, c.y, int(self.sizes.get(c.centroid_id, 0))) for c in self.centroids]
        return spark.createDataFrame(rows, "centroid_id BIGINT, x DOUBLE, y DOUBLE, size BIGINT")


def kmeans(
    points: DataFrame,
    centroids: DataFrame | Sequence[Centroid],
    rounds: int | None = 10,
    max_rounds: int | None = None,
    max_centroids: int = MAX_CENTROIDS,
) -> KMeansResult:
    """Lloyd's algorithm from the given starting centroids.

    A round assigns every point to its nearest centroid and moves each
    centroid with points to their mean; an empty centroid stays put.
    ``rounds`` fixes the round count; ``None`` runs until a round changes no
    point's centroid (with ``max_rounds`` set, it fails after that many).  The
    points are persisted for the loop and released afterwards.  Centroids are
    part of every task; more than ``max_centroids`` are refused."""
    centers = read_centroids(centroids, max_centroids) if isinstance(centroids, DataFrame) else list(centroids)
    pts = usable_points(points).select("x", "y").persist()
    try:
        previous: list[Centroid] | None = None
        k, changes = 0, []
        while True:
            # Change counts are only needed to detect convergence.
            stats = _round_stats(pts, centers, previous if rounds is None else None)
            k += 1
            moved = _move(centers, stats)
            sizes = {cid: int(r["n"]) for cid, r in stats.items()}
            if rounds is not None and k >= rounds:
                return KMeansResult(moved, sizes, centers, k)
            changes.append(sum(int(r["chg"]) for r in stats.values()))
            if rounds is None and changes[-1] == 0:
                return KMeansResult(moved, sizes, centers, k, tuple(changes))
            if rounds is None and max_rounds is not None and k >= max_rounds:
                raise RuntimeError(f"assignments still changing after {max_rounds} rounds")
            previous, centers = centers, moved
    finally:
        pts.unpersist()


def cluster_cost(points: DataFrame, result: KMeansResult) -> DataFrame:
    """``(centroid_id, size, sse)``: points of each cluster in the last round
    and their summed squared distance to the cluster's final position."""
    spark = points.sparkSession
    final = {c.centroid_id: c for c in result.centroids}
    assigned = with_nearest(usable_points(points).select("x", "y"), result.assigned_with, "__d", "centroid_id")
    ordered = sorted(final.values(), key=lambda c: c.centroid_id)
    ids = F.array(*[F.lit(c.centroid_id).cast("bigint") for c in ordered])
    xs = F.array(*[F.lit(float(c.x)) for c in ordered])
    ys = F.array(*[F.lit(float(c.y)) for c in ordered])
    pos = F.array_position(ids, F.col("centroid_id")).cast("int")
    dx = F.col("x") - F.element_at(xs, pos)
    dy = F.col("y") - F.element_at(ys, pos)
    per = assigned.groupBy("centroid_id").agg(
        F.count(F.lit(1)).alias("size"), F.sum(dx * dx + dy * dy).alias("sse")
    )
    every = spark.createDataFrame([(c.centroid_id,) for c in ordered], "centroid_id BIGINT")
    return every.join(per, "centroid_id", "left").select(
        "centroid_id",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
    )
