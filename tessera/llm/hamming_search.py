"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments, each with an index of its own.  If two codes
differ in fewer than ``segments * (radius + 1)`` bits, some segment differs in
at most ``radius``.  So a search looks up all segment values within a radius,
verifies what it finds on the whole codes, and grows the radius only for
queries whose k-th distance is not yet covered.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import stored

CODE_BITS = 64


def sign_code(vector: Column) -> Column:
    """The signs of a vector's numbers, 64 at most, as bits of a long (1 where
    positive); NULL for a NULL or empty vector, 0 bits for NULL and NaN.  A
    longer vector is an error, as its code would leave numbers out."""
    bits = F.transform(
        vector,
        lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")),
    )
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    too_long = F.raise_error(F.lit(f"vectors of more than {CODE_BITS} numbers have no sign code")).cast("long")
    return F.when(F.size(vector) > CODE_BITS, too_long).when(F.size(vector) > 0, code)


def segment_layout(n_codes: int) -> list[tuple[int, int]]:
    """Offsets and widths of segments of about log2(n) - 3 bits, at which an
    index entry holds about eight codes.  Wider segments would need a larger
    radius, and with it many more lookups than they save candidates."""
    count = max(2, min(8, math.ceil(CODE_BITS / max(8.0, math.log2(max(2, n_codes)) - 3))))
    edges = [CODE_BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _lookups(layout: list[tuple[int, int]], radius: int):
    """Arrow batches of (code, ...) to one row for each segment value at
    exactly ``radius`` bits, with the columns passed on."""
    flips = [
        np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], dtype=np.uint64)
        for _, width in layout
    ]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                codes = part.column("code").to_numpy().view(np.uint64)
                for number, ((at, width), flip) in enumerate(zip(layout, flips)):
                    values = (codes >> np.uint64(at) & np.uint64((1 << width) - 1))[:, None] ^ flip
                    rows = pa.array(np.repeat(np.arange(len(codes)), len(flip)))
                    keys = [pa.array(np.full(values.size, number, dtype=np.int32)), pa.array(values.ravel().view(np.int64))]
                    yield pa.RecordBatch.from_arrays([*keys, *part.take(rows).columns], ["segment", "value", *part.schema.names])

    return run


def _smallest(df: DataFrame, k: int, by: list[str], order: list[str]) -> DataFrame:
    """The first ``k`` rows of each group, limited in every task first."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, id, distance)``: the ``k`` rows of ``codes(id,
    code)`` nearest to each row of ``queries(id, code)`` by Hamming distance,
    ties by the smaller id.

    A query that is itself among the codes finds itself.  Rows with a NULL id
    or code take no part; repeated rows count as one.  With fewer than ``k``
    codes all are returned."""
    known = "id is not null and code is not null"
    # Rows with equal codes are told apart by id only, so k of them are enough.
    members = stored(_smallest(codes.where(known).select("id", "code").distinct(), k, ["code"], ["id"]).drop("rank"), "codes")
    distinct = members.groupBy("code").agg(F.min("id").alias("first_id"))
    size = distinct.count()
    layout = segment_layout(size)
    segments = F.array(
        *(
            F.struct(
                F.lit(i).alias("segment"),
                F.shiftrightunsigned("code", at).bitwiseAND(F.lit((1 << width) - 1)).alias("value"),
            )
            for i, (at, width) in enumerate(layout)
        )
    )
    index = stored(distinct.select(F.inline(segments), F.col("code").alias("found"), "first_id"), "code-index")
    asked = stored(queries.where(known).select("code").distinct(), "query-codes")
    needed = min(k, members.count())

    open_codes, nearby, answers = asked.withColumn("bound", F.lit(CODE_BITS)), None, None
    for radius in range(max(width for _, width in layout) + 1):
        looked = open_codes.mapInArrow(_lookups(layout, radius), "segment int, value long, code long, bound int")
        apart = F.bit_count(F.col("code").bitwiseXOR(F.col("found")))
        # Lookups outnumber the queries they come from, which the planner
        # can't see: it must not broadcast them.  The join verifies whole
        # codes itself, so only what can still be among the nearest leaves it.
        near = (looked["segment"] == index["segment"]) & (looked["value"] == index["value"]) & (apart <= F.col("bound"))
        hits = looked.hint("merge").join(index, near).select("code", "found", "first_id", apart.alias("distance"))
        if nearby is not None:
            hits = hits.unionByName(nearby)
        best = stored(_smallest(hits.distinct(), k, ["code"], ["distance", "first_id"]).drop("rank"), "nearest-codes")
        ids = members.select(F.col("code").alias("found"), "id")
        state = stored(_smallest(best.join(ids, "found"), k, ["code"], ["distance", "id"]), "nearest-rows")
        covered = len(layout) * (radius + 1) - 1
        last = state.where(F.col("rank") == needed).select("code", F.col("distance").alias("bound"))
        finished = state.join(last.where(F.col("bound") <= covered), "code", "left_semi").select("code", "rank", "id", "distance")
        answers = finished if answers is None else answers.unionByName(finished)
        bounds = open_codes.select("code").join(last, "code", "left").select("code", F.coalesce("bound", F.lit(CODE_BITS)).alias("bound"))
        open_codes = stored(bounds.where(F.col("bound") > covered), "open-codes")
        if open_codes.isEmpty():
            break
        nearby = best.join(open_codes, "code", "left_semi")
    asking = queries.where(known).select(F.col("id").alias("query_id"), "code").distinct()
    return asking.join(answers, "code").select("query_id", "rank", "id", "distance")
