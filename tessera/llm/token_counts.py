"""Token counts of texts of any length.

A text longer than ``piece_bytes`` is cut into overlapping pieces that are
encoded in parallel.  Neighbours are spliced at a boundary that both
encodings have inside their overlap and that is known to be stable, so the
sum equals the count of the whole text.  An overlap without such a boundary
is widened until it holds one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import per_text, struct
from tessera.llm.tokens import SAFE_BREAK, count, encode, token_lengths

PIECE_BYTES = 32_768
OVERLAP_BYTES = 64


def overlapping_pieces(text: bytes, piece: int = PIECE_BYTES, overlap: int = OVERLAP_BYTES):
    """Yield ``(start, shared, end)``: a piece covers start..end and shares
    the part from ``shared`` on with its successor.

    The overlap doubles until it holds a stable boundary; a piece that finds
    none takes the rest of the text."""
    start = 0
    while True:
        shared, width = start + piece, overlap
        while shared < len(text) and text[shared] & 0xC0 == 0x80:
            shared += 1
        while shared + width < len(text) and not SAFE_BREAK.search(text, shared, shared + width):
            width *= 2
        end = shared + width
        if end >= len(text):
            yield start, len(text), len(text)
            return
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        yield start, shared, end
        start = shared


def _cut(batches):
    """Long texts to pieces; ``head`` is where the overlap with the piece
    before ends."""
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            head = 0
            for number, (start, shared, end) in enumerate(overlapping_pieces(text)):
                row = [key, number, start, head, shared, text[start:end]]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], _PIECE.names)
                head = end


_PIECE = struct(
    key=T.StringType(),
    number=T.LongType(),
    start=T.LongType(),
    head=T.LongType(),
    shared=T.LongType(),
    piece=T.BinaryType(),
)


def stable_boundaries(path: str, text: bytes, start: int, head: int, shared: int) -> tuple[int, dict, dict]:
    """The tokens of a piece, and for its overlaps at the head and at the
    tail the stable token boundaries (offsets in the whole text) with the
    number of tokens before each."""
    ids = encode(path, text)
    ends = np.cumsum(token_lengths(path)[ids])

    def marks(low: int, high: int) -> dict[int, int]:
        found = {}
        for match in SAFE_BREAK.finditer(text, low - start, high - start):
            at = int(np.searchsorted(ends, match.end()))
            if at < len(ends) and ends[at] == match.end():
                found[start + match.end()] = at + 1
        return found

    return len(ids), marks(start, max(start, head)), marks(shared, start + len(text))


def _count_long(long: DataFrame, tokenizer: str) -> DataFrame:
    """``(key, n_tokens)`` of distinct long texts ``(key, text)``."""

    def encoded(batches):
        for batch in batches:
            for key, number, start, head, shared, text in zip(*(c.to_pylist() for c in batch.columns)):
                total, before, after = stable_boundaries(tokenizer, text, start, head, shared)
                row = [[key], [number], [total], [list(before.items())], [list(after.items())]]
                yield pa.RecordBatch.from_arrays([pa.array(v, type=t) for v, t in zip(row, kinds)], names)

    names = ["key", "number", "total", "head", "tail"]
    marks = pa.map_(pa.int64(), pa.int64())
    kinds = [pa.string(), pa.int64(), pa.int64(), marks, marks]
    pieces = long.mapInArrow(_cut, _PIECE).hint("rebalance")
    counted = pieces.mapInArrow(
        encoded, "key string, number long, total long, head map<long,long>, tail map<long,long>"
    )
    following = counted.withColumn("next", F.lead("head").over(Window.partitionBy("key").orderBy("number")))
    common = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    spliced = following.select("key", "total", "tail", "next", common.alias("at"))
    tokens = F.when(F.col("next").isNull(), F.col("total")).otherwise(
        F.coalesce(
            F.col("tail")[F.col("at")] - F.col("next")[F.col("at")],
            F.raise_error(F.lit("no common token boundary in an overlap")).cast("long"),
        )
    )
    return spliced.groupBy("key").agg(F.sum(tokens).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can
    read.  Special strings in a text count as one token.  NULL and empty
    texts have none.  Repeated rows are returned as often as they occur; a
    long text that occurs in several rows is encoded once.  Other columns are
    ignored, and an empty table gives no rows."""
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias(id_col), F.coalesce(text, F.lit("")).alias("__text"))
    rows = rows.withColumn("n_bytes", F.octet_length("__text").cast("long"))
    counted = per_text(lambda t: (count(tokenizer, t),), struct(n=T.LongType()))
    short = rows.where(F.col("n_bytes") <= PIECE_BYTES).select(id_col, "n_bytes", counted(F.col("__text"))["n"].alias("n_tokens"))
    long = rows.where(F.col("n_bytes") > PIECE_BYTES).withColumn("__key", F.sha2("__text", 256))
    counts = _count_long(long.select("__key", "__text").dropDuplicates(["__key"]), tokenizer)
    joined = long.select(id_col, "n_bytes", "__key").join(counts, F.col("__key") == F.col("key"))
    return short.unionByName(joined.select(id_col, "n_bytes", "n_tokens"))
