"""Near-duplicate detection with SimHash and Golay-code keys.

A text's fingerprint is a 64-bit majority vote over the hashes of its word
shingles; near copies differ in few bits.  To find fingerprints at most four
bits apart without comparing all pairs, each is cut into three segments.
Four errors leave either a segment without errors, or two segments with
exactly one error each.  The first case is an equality join.  For the second,
segments are decoded with the perfect (23, 12) Golay code: a segment lies
within three bits of exactly one codeword, and one flipped bit leads to one
of at most six codewords.  One side of the join carries the codeword of its
two segments, the other all codewords one flip away, and every match is
verified on the whole fingerprints.

Copies share a fingerprint and count as one in the join, however many there
are.  A fingerprint has a bounded number of possible neighbours, so links
grow with the number of different fingerprints, not with its square.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import lower_words, per_text, stored, struct
from tessera.operators.graph import connected_components

MAX_DISTANCE = 4
HASH_SEED = 42
#: Bits of the three segments: offset and width.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
_PAIRS = ((0, 1), (0, 2), (1, 2))
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A bit is set when it is set in more than half of the shingle hashes
    (XXH64).  A text shorter than a shingle counts as one shingle; a text
    without words has fingerprint zero."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, _SHINGLES_AT_ONCE):
        first = starts[at : min(at + _SHINGLES_AT_ONCE, total)].tolist()
        last = (ends[at + width - 1 : at + width - 1 + len(first)] - 1).tolist()
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and the high 11 bits of a 23-bit word, and the
    error pattern of each syndrome.  The code is generated by
    x^11 + x^9 + x^7 + x^6 + x^5 + x + 1."""
    generator = 0b101011100011

    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= generator << (bit - 11)
        return word

    errors = np.zeros(2048, dtype=np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            errors[syndrome(word)] = word
    low = np.array([syndrome(i) for i in range(1 << 12)], dtype=np.int64)
    high = np.array([syndrome(i << 12) for i in range(1 << 11)], dtype=np.int64)
    return low, high, errors


def golay_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword nearest to each 23-bit word."""
    low, high, errors = _golay_tables()
    return (words ^ errors[low[words & 0xFFF] ^ high[words >> 12]]) >> 11


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    bits = prints.view(np.uint64)
    return [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]


def _nearby(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword numbers one flipped bit away: a row of candidates for each
    word, and which of them are not repeats."""
    flips = np.array([1 << b for b in range(width)], dtype=np.int64)
    near = np.sort(golay_index(segment[:, None] ^ flips), axis=1)
    fresh = np.ones(near.shape, dtype=bool)
    fresh[:, 1:] = near[:, 1:] != near[:, :-1]
    return near, fresh


def _keys(searching: bool):
    """Arrow batches of fingerprints to (key, fingerprint) rows."""

    def run(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for at in range(0, len(prints), 8192):
                part = prints[at : at + 8192]
                segments = _segments(part)
                keys = [(3 + i << 24) + s for i, s in enumerate(segments)]
                rows = [np.arange(len(part))] * 3
                if searching:
                    near = [_nearby(s, n) for s, (_, n) in zip(segments, SEGMENTS)]
                    for kind, (a, b) in enumerate(_PAIRS):
                        both = near[a][1][:, :, None] & near[b][1][:, None, :]
                        row, i, j = np.nonzero(both)
                        keys.append((kind << 24) + (near[a][0][row, i] << 12) + near[b][0][row, j])
                        rows.append(row)
                else:
                    own = [golay_index(s) for s in segments]
                    keys += [(kind << 24) + (own[a] << 12) + own[b] for kind, (a, b) in enumerate(_PAIRS)]
                    rows += [np.arange(len(part))] * 3
                row = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(part[row])], ["key", "fp"])

    return run


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(src, dst)`` of different fingerprints at most ``max_distance``
    bits apart, each pair once.  ``prints`` has one column of distinct longs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"distances up to {MAX_DISTANCE} bits are supported")
    fp = prints.select(F.col(prints.columns[0]).alias("fp"))
    known = fp.mapInArrow(_keys(False), "key long, src long")
    asked = fp.mapInArrow(_keys(True), "key long, dst long")
    apart = F.col("src").bitwiseXOR(F.col("dst"))
    d = [F.bit_count(apart.bitwiseAND(F.lit(((1 << n) - 1 << at) - (1 << 64 if at + n == 64 else 0)))) for at, n in SEGMENTS]
    kind = F.shiftright(known["key"], 24)
    # A pair may meet under several keys; only the first kind that fits counts.
    first = (
        F.when(kind == 3, True)
        .when(kind == 4, d[0] > 0)
        .when(kind == 5, (d[0] > 0) & (d[1] > 0))
        .when(kind == 0, (d[0] == 1) & (d[1] == 1) & (d[2] > 0))
        .when(kind == 1, (d[0] == 1) & (d[1] > 1) & (d[2] == 1))
        .otherwise((d[0] > 1) & (d[1] == 1) & (d[2] == 1))
    )
    close = (F.col("src") < F.col("dst")) & (F.bit_count(apart) <= max_distance) & first
    # Keys outnumber fingerprints, which the planner can't see: it must not
    # broadcast them.
    return known.hint("merge").join(asked, (known["key"] == asked["key"]) & close).select("src", "dst")


def fingerprint_classes(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(named_fp, component_id)`` of every fingerprint in ``prints(id, fp)``:
    the smallest id reachable over links between fingerprints at most
    ``max_distance`` bits apart."""
    groups = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "fingerprint-groups")
    components = connected_components(stored(near_fingerprints(groups.select("fp"), max_distance), "fingerprint-links"))
    classes = groups.join(components, F.col("fp") == components["id"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("class")
    )
    # Both sides are stored, so that Spark can split a large class.
    classes = stored(classes, "fingerprint-classes")
    smallest = stored(classes.groupBy("class").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    return classes.join(smallest, "class").select(F.col("fp").alias("named_fp"), "component_id")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  NULL
    and empty texts have fingerprint zero and are linked like any other.
    Repeated rows are returned as often as they occur.  A NULL id never
    names a component unless all its members have none.  Columns other than
    the two named are ignored; an empty table gives an empty result."""
    pick = per_text(lambda text: (fingerprint(text, shingle_words),), struct(fp=T.LongType()))
    prints = stored(docs.select(F.col(id_col).alias("id"), pick(F.col(text_col))["fp"].alias("fp")), "fingerprints")
    return prints.join(fingerprint_classes(prints, max_distance), F.col("fp") == F.col("named_fp")).select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with one document kept of each linked group: the
    one with the smallest id.  Rows that repeat an id are one document; rows
    without an id can't be told apart and stay."""
    found = near_duplicates(docs, id_col, text_col, **options)
    copies = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__copy")).distinct()
    return docs.join(copies.hint("shuffle_hash"), docs[id_col] == F.col("__copy"), "left_anti")
