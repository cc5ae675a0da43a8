"""Compress vectors to a few bytes by naming the nearest codebook entries.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its own small codebook, which rounds of clustering learn.
All arithmetic is on whole numbers, so results don't depend on how the vectors
are spread over tasks.

Distances are summed in the Walsh-Hadamard domain: the transform multiplies all
squared distances by the same factor, and its first coefficients (those with
the fewest changes of sign) tell most entries of smooth data apart.  An entry
is given up once its partial sum exceeds the distance of one already known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import stored


def sequency_order(n: int) -> np.ndarray:
    """Rows of the Hadamard matrix of size ``n`` by their changes of sign."""
    rows = _butterflies(np.eye(n, dtype=np.int64))
    return np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1))


def _butterflies(values: np.ndarray) -> np.ndarray:
    """Hadamard transform along the last axis, in its natural order."""
    n, step = values.shape[-1], 1
    while step < n:
        pairs = values.reshape(*values.shape[:-1], n // (2 * step), 2, step)
        first, second = pairs[..., 0, :], pairs[..., 1, :]
        values = np.stack([first + second, first - second], axis=-2).reshape(values.shape)
        step *= 2
    return values


def walsh(parts: np.ndarray) -> np.ndarray:
    """Whole-number Walsh-Hadamard transform of parts along the last axis,
    padded with zeros to a power of two, in order of sequency."""
    width = parts.shape[-1]
    n = 1 << max(width - 1, 0).bit_length()
    padded = np.zeros((*parts.shape[:-1], n), dtype=parts.dtype)
    padded[..., :width] = parts
    return _butterflies(padded)[..., sequency_order(n)]


def inverse_walsh(coefficients: np.ndarray, width: int) -> np.ndarray:
    """The parts that :func:`walsh` transformed."""
    n = coefficients.shape[-1]
    natural = np.empty_like(coefficients)
    natural[..., sequency_order(n)] = coefficients
    return _butterflies(natural)[..., :width] // n


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed part the nearest transformed entry, ties to the
    lower number, and their squared distance times the size of the transform."""
    first = (parts[:, :1] - entries[:, 0]) ** 2
    limit = ((parts - entries[first.argmin(axis=1)]) ** 2).sum(axis=1)
    part, entry = np.nonzero(first <= limit[:, None])
    distance = first[part, entry]
    for i in range(1, parts.shape[1]):
        distance = distance + (parts[part, i] - entries[entry, i]) ** 2
        left = distance <= limit[part]
        part, entry, distance = part[left], entry[left], distance[left]
    # The entry that set a part's limit is always left, so no part is missing.
    starts = np.searchsorted(part, np.arange(len(parts)))
    best = np.minimum.reduceat(distance, starts) if len(parts) else distance
    chosen = np.flatnonzero(distance == best[part])
    _, lowest = np.unique(part[chosen], return_index=True)
    return entry[chosen[lowest]], best


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are the codebook entries as whole numbers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers by part, entry and position, comma-joined."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrices(batches, n: int, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their last column, the coefficients, as (row, part, n)."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.columns[-1].flatten().to_numpy().astype(np.int64).reshape(-1, parts, n)


def _transformed(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Replace the last column, the vector, by the coefficients of its parts."""
    part_width = width // parts
    largest = (1 << 30) // (1 << max(part_width - 1, 0).bit_length())

    def transform(batches):
        for batch in batches:
            vector = batch.columns[-1]
            if any(n != width for n in vector.value_lengths().to_pylist()):
                raise ValueError(f"vectors have different lengths; the first has {width}")
            whole = np.floor(vector.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            if whole.size and np.abs(whole).max() > largest:
                raise ValueError(f"a component times {scale} exceeds {largest}, where exact sums end")
            values = walsh(whole.astype(np.int64).reshape(-1, parts, part_width)).astype(np.int32)
            size = values.size // max(batch.num_rows, 1)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * size)
            column = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], "parts"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema[:-1])
    return vectors.mapInArrow(transform, f"{kept}, parts array<int>")


def _moved(codes: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Entries moved to the mean of the parts nearest to them, rounded down;
    unused ones stay.  Each task sends one sum for each number in the
    codebooks, and the driver gets their totals."""
    parts, k, width = entries.shape
    transformed = walsh(entries)
    n = transformed.shape[-1]

    def add(batches):
        sums = np.zeros((parts, k, n + 1), dtype=np.int64)
        for _, values in _matrices(batches, n, parts):
            for part in range(parts):
                entry, _ = nearest(values[:, part], transformed[part])
                np.add.at(sums[part, :, :n], entry, values[:, part])
                sums[part, :, n] += np.bincount(entry, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    # Python's integers hold the totals of any number of rows.
    totals = np.zeros(parts * k * (n + 1), dtype=object)
    summed = codes.select("parts").mapInArrow(add, "cell long, total long").groupBy("cell")
    for row in summed.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row.cell] = int(row.total)
    totals = totals.reshape(parts, k, n + 1)
    counts = totals[..., n:]
    means = inverse_walsh(totals[..., :n], width) // np.maximum(counts, 1)
    return np.where(counts > 0, means, entries).astype(np.int64)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, Codebooks]:
    """``(id, *keep, code, error)`` of every vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down.  The codebooks
    start as the parts of the vectors with the smallest ids (repeated ids by
    value, NULL last) and move to the mean of their parts in each round.
    ``code`` holds two hex digits for each part, and ``error`` is the squared
    distance between the vector and its entries.

    Rows whose vector is NULL or holds NULL, NaN or infinity are dropped;
    with no rows left, the result and the codebooks are empty.  Fewer vectors
    than entries make smaller codebooks.  Vectors of different lengths, a
    length that ``parts`` doesn't divide, and components too large for exact
    sums raise an error."""
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so at most 256 entries")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), *(F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)), F.col(vector_col).alias("vector")
    )
    named = [F.col("id").alias(id_col), *(F.col(f"kept{i}").alias(c) for i, c in enumerate(keep))]
    first = kept.select(F.size("vector").alias("n")).first()
    if first is None:
        return kept.select(*named, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), Codebooks(np.zeros((parts, 0, 0), np.int64))
    if first.n == 0 or first.n % parts:
        raise ValueError(f"vectors of {first.n} numbers can't be cut into {parts} equal parts")
    codes = stored(_transformed(kept, first.n, parts, scale), "vector-parts")
    start = codes.orderBy(F.col("id").asc_nulls_last(), "parts").limit(entries).select("parts").collect()
    coefficients = np.array([row.parts for row in start], dtype=np.int64).reshape(len(start), parts, -1)
    books = inverse_walsh(coefficients, first.n // parts).swapaxes(0, 1)
    for _ in range(rounds):
        books = _moved(codes, books)
    transformed = walsh(books)
    n = transformed.shape[-1]

    def encode(batches):
        for batch, values in _matrices(batches, n, parts):
            found = [nearest(values[:, part], transformed[part]) for part in range(parts)]
            code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found) // n
            columns = [*batch.columns[:-1], pa.array([row.tobytes().hex() for row in code]), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "code", "error"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in codes.schema[:-1])
    return codes.mapInArrow(encode, f"{fields}, code string, error long").select(*named, "code", "error"), Codebooks(books)
