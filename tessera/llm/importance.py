"""Draw the documents that are most like a target collection.

Texts are described by their runs of one to three words, hashed into buckets.
A bucket gains as it is more frequent in the target than in the documents, and
a document weighs as much as the gains of all its runs.  Gumbel noise drawn
from its id is added, so the highest scores are a random draw without
replacement in which a document's chance grows with its likeness to the
target.

Nothing is sorted to find who is drawn: pivots picked at random split the
scores, exact counts on either side tell where the last drawn score lies, and
only the documents above it are put in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import LOWER_ASCII, per_text, stored, struct

BUCKETS = 10_000
#: Scores are whole thousandths.
SCALE = 1000
#: Bytes of a text whose words are held in memory together.
BLOCK = 1 << 20
#: Pivots compared in one pass.
PIVOTS = 31

#: Keeps digits, letters (in lower case) and all bytes beyond ASCII.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all runs of one to three words,
    for one block of the text after the other."""
    normal = text.translate(WORD_BYTES)
    words: list[bytes] = []
    at = 0
    while at < len(normal):
        end = normal.find(b" ", at + BLOCK)
        end = len(normal) if end < 0 else end
        before = words[-2:]
        words = before + normal[at:end].split()
        at, old = end, len(before)
        # A run's checksum continues that of the run one word shorter.
        following = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, following[1:], one))
        three = list(map(crc32, following[2:], two))
        new = one[old:] + two[max(old - 1, 0) :] + three
        yield len(words) - old, np.array(new, dtype=np.int64) % BUCKETS


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many runs of words in the only column of ``texts`` fall into each
    bucket.  Every task counts its own texts; the driver gets one number for
    each bucket."""

    def count(batches):
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for _, found in feature_buckets(text or b""):
                    counts += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more likely each bucket is in the target than in the source:
    the logarithm of the ratio in thousandths, smoothed by one run a bucket."""
    above = (target + 1.0) * (source.sum() + BUCKETS)
    below = (source + 1.0) * (target.sum() + BUCKETS)
    return np.floor(SCALE * np.log(above / below)).astype(np.int64)


def noise(id_text: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, always the same for an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_text), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32)))).cast("long")


def _key(score: Column, name: Column) -> Column:
    """Sorts high scores first, then small ids; a NULL id before all others."""
    return F.struct((-score).alias("score"), name.alias("id"))


def find_last_drawn(scored: DataFrame, k: int, seed: int) -> Column | None:
    """The key of the k-th row of ``scored(score, id)`` in the order of keys,
    or None for k = 0.

    Each pass counts the rows before and at every pivot, then keeps the rows
    between the two pivots that enclose the k-th."""
    if not k:
        return None
    kinds = scored.schema["id"].dataType
    key, inside, passed, round_number = _key(F.col("score"), F.col("id")), scored, 0, 0
    while True:
        round_number += 1
        picked = inside.orderBy(F.rand(seed + round_number)).limit(PIVOTS).distinct().collect()
        pivots = [_key(F.lit(p.score).cast("long"), F.lit(p.id).cast(kinds)) for p in picked]
        counts = inside.agg(
            *(F.count_if(key < p).alias(f"before{i}") for i, p in enumerate(pivots)),
            *(F.count_if(key == p).alias(f"at{i}") for i, p in enumerate(pivots)),
        ).first()
        low = high = None
        for before, at, pivot in sorted(((counts[f"before{i}"], counts[f"at{i}"], i) for i in range(len(pivots)))):
            if passed + before >= k:
                high = pivots[pivot]
                break
            if passed + before + at >= k:
                return pivots[pivot]
            low, skipped = pivots[pivot], before + at
        if high is not None:
            inside = inside.where(key < high)
        if low is not None:
            inside, passed = inside.where(key > low), passed + skipped


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank`` = 1, 2, 3... in the given order.  Tasks sort
    their own ranges; only the sizes of the ranges meet in one place."""
    placed = stored(rows.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()), "ranked")
    # The upper bits of a place number the range, the lower 33 the row in it.
    placed = placed.withColumn("__range", F.shiftright("__place", 33))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("__range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__start"))
    in_range = F.col("__place").bitwiseAND((1 << 33) - 1)
    return placed.join(starts, "__range").select(*rows.columns, (F.col("__start") + in_range + 1).alias("rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every row of ``docs``.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred
    are drawn (rounded down): those with the highest scores, ties going to the
    smaller id.  They get ranks from 1; ``rank`` is NULL for all others.

    ``target`` needs the column ``text_col`` only.  A NULL text has no words
    and weighs 0, a NULL id gets noise of its own and comes first in ties, and
    repeated rows are drawn separately.  Empty tables are allowed: an empty
    ``docs`` gives no rows, an empty target lets rare words gain."""
    gains = bucket_gains(count_buckets(docs.select(text_col)), count_buckets(target.select(text_col)))

    def weigh(text: bytes) -> tuple[int, int, int]:
        n_words = n_features = weight = 0
        for words, found in feature_buckets(text):
            n_words, n_features, weight = n_words + words, n_features + len(found), weight + int(gains[found].sum())
        return n_words, n_features, weight

    measured = docs.select(
        F.col(id_col).alias("id"),
        per_text(weigh, struct(n_words=T.LongType(), n_features=T.LongType(), weight=T.LongType()))(F.col(text_col)).alias("m"),
    ).select("id", "m.*")
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    scored = stored(measured.withColumn("score", F.col("weight") + noise(name, seed)), "scores")
    eligible = F.col("n_words") >= least_words
    k = percent * scored.where(eligible).count() // 100
    last = find_last_drawn(scored.where(eligible).select("score", "id"), k, seed)
    drawn = F.lit(False) if last is None else eligible & (_key(F.col("score"), F.col("id")) <= last)
    winners = ranked(scored.where(drawn), F.col("score").desc(), F.col("id").asc_nulls_first())
    # Rows that repeat the last drawn key may be more than there is room for.
    winners = winners.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
