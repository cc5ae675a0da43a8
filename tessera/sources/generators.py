"""Distributed random graph source.

Vertices ``0 .. n-1`` come from ``spark.range``, so generation is split
across tasks like any scan.  Randomness is a hash of (seed, vertex, index)
rather than ``rand()``, so the graph is the same however it is partitioned.

Out-degrees are log-normal, ``floor(exp(mu + sigma * Z))``, conditioned to
stay below ``n``: Z is drawn from the standard normal truncated at
``(ln n - mu) / sigma`` by inverting its distribution function, which gives
the same law as redrawing until the degree is below ``n`` without a loop.
Targets are uniform over all vertices; loops and parallel edges may occur.
Every edge weighs 1.0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO53 = float(2**53)

# Rational approximation of the standard normal quantile function
# (P. J. Acklam, relative error below 1.15e-9): coefficients of the central
# region's numerator (A) and denominator (B), and of the tails' numerator
# (C) and denominator (D), highest power first; tails start at P_LOW.
A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01)
C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
P_LOW = 0.02425


def _horner(coeffs, x: Column, tail_one: bool = False) -> Column:
    acc: Column = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    if tail_one:
        acc = acc * x + F.lit(1.0)
    return acc


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of a probability in (0, 1), in Spark expressions."""
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    q = p - F.lit(0.5)
    r = q * q
    central = _horner(A, r) * q / _horner(B, r, tail_one=True)
    low = _horner(C, q_low) / _horner(D, q_low, tail_one=True)
    high = -(_horner(C, q_high) / _horner(D, q_high, tail_one=True))
    return F.when(p < F.lit(P_LOW), low).when(p > F.lit(1.0 - P_LOW), high).otherwise(central)


def hashed_uniform(*parts: Column) -> Column:
    """A uniform number in (0, 1) determined by the given columns."""
    return (F.pmod(F.xxhash64(*parts), F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def lognormal_graph(
    spark: SparkSession,
    n: int,
    mu: float = 4.0,
    sigma: float = 1.3,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``(src, dst, weight)`` edges of a random directed graph on ``n`` vertices.

    ``partitions`` sets how many tasks generate vertices (default: the
    session's default parallelism); each task emits its vertices' edges."""
    if n <= 0:
        raise ValueError("n must be positive")
    seed_col = F.lit(seed).cast("bigint")
    cut = (math.log(n) - mu) / sigma
    p_cut = 0.5 * math.erfc(-cut / math.sqrt(2.0))
    u = hashed_uniform(seed_col, F.col("id"), F.lit(-1).cast("bigint")) * F.lit(p_cut)
    z = normal_quantile(u)
    degree = F.least(F.floor(F.exp(F.lit(mu) + F.lit(sigma) * z)), F.lit(n - 1)).cast("bigint")
    vertices = spark.range(0, n, 1, partitions).select(F.col("id").alias("src"), degree.alias("degree"))
    slots = vertices.where(F.col("degree") > 0).select(
        "src", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("degree") - 1)).alias("j")
    )
    dst = F.pmod(F.xxhash64(seed_col, F.col("src"), F.col("j")), F.lit(n)).cast("bigint")
    return slots.select("src", dst.alias("dst"), F.lit(1.0).alias("weight"))
