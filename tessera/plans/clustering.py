"""Clustering jobs over ``plane_points(point_id, x, y)`` and
``initial_centroids(centroid_id, x, y)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.config import table_path
from tessera.operators.cluster import assign, candidates, cluster_cost, kmeans, read_centroids, usable_points
from tessera.operators.density import density_clusters
from tessera.operators.nearest import nearest_points

#: Points within this distance are neighbours.
NEIGHBOUR_RADIUS = 50.0
#: Neighbours, itself included, that make a point part of a dense group.
DENSE_NEIGHBOURS = 10


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_points(spark.read.parquet(table_path(data_dir, "plane_points")))


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "initial_centroids"))


def point_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point with all centroids and their squared distances, nearest first."""
    return candidates(points(spark, data_dir), read_centroids(centroids(spark, data_dir)))


def nearest_initial_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's nearest starting centroid and its squared distance."""
    return assign(points(spark, data_dir), read_centroids(centroids(spark, data_dir)))


def ten_round_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids and sizes after ten k-means rounds."""
    return kmeans(points(spark, data_dir), centroids(spark, data_dir), rounds=10).to_frame(spark)


def converged_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids and sizes once a round changes no assignment."""
    return kmeans(points(spark, data_dir), centroids(spark, data_dir), rounds=None).to_frame(spark)


def converging_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round until the clustering settles, the points that changed
    centroid."""
    result = kmeans(points(spark, data_dir), centroids(spark, data_dir), rounds=None)
    return spark.createDataFrame(list(enumerate(result.changes, 1)), "round INT, changed BIGINT")


def ten_round_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's centroid in round ten."""
    pts = points(spark, data_dir)
    result = kmeans(pts, centroids(spark, data_dir), rounds=10)
    return assign(pts, result.assigned_with).select("point_id", "centroid_id")


def ten_round_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster summed squared distance per centroid after ten rounds."""
    pts = points(spark, data_dir)
    return cluster_cost(pts, kmeans(pts, centroids(spark, data_dir), rounds=10))


def dense_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense groups of points, found without a given number or centre, and the
    stray points between them."""
    return density_clusters(points(spark, data_dir), NEIGHBOUR_RADIUS, DENSE_NEIGHBOURS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other points of every point."""
    return nearest_points(points(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names; tests compare the jobs above with them.

NEAREST_INITIAL_CENTROID_SQL = """
SELECT point_id, centroid_id, distance FROM (
  SELECT p.point_id, c.centroid_id,
         (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS distance,
         ROW_NUMBER() OVER (PARTITION BY p.point_id
                            ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.centroid_id) AS rn
  FROM plane_points p, initial_centroids c
  WHERE p.x IS NOT NULL AND p.y IS NOT NULL)
WHERE rn = 1
"""

NEAREST_NEIGHBOURS_SQL = """
WITH p AS (SELECT * FROM plane_points WHERE isfinite(x) AND isfinite(y))
SELECT point_id, rank, neighbour_id, sqrt(square) AS distance FROM (
  SELECT a.point_id, b.point_id AS neighbour_id, (b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y) AS square,
         CAST(ROW_NUMBER() OVER (PARTITION BY a.point_id ORDER BY (b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y), b.point_id) AS INTEGER) AS rank
  FROM p a JOIN p b ON a.point_id <> b.point_id)
WHERE rank <= 5
"""
