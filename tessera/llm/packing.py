"""Best-fit packing of documents into training sequences.

A sequence (bin) holds pieces of documents up to a number of tokens.  No two
of its documents may come from the same source, be copies of each other or
belong to the same cluster of near copies.
Each document goes to the fullest bin that has room and no conflict.

Documents are dealt out at random into groups of bounded size, each packed on
its own; a source or a set of copies with many documents is spread over all
groups.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import lower_words, per_text, stored, struct
from tessera.llm.tokens import count

CAPACITY = 2048
#: Documents packed together.
GROUP_DOCS = 4096


class Bins:
    """Open bins in order of the room they have left.

    Each distinct source, set of copies and cluster in the group has a bit; a
    bin carries the bits of what it holds, as one integer for sources and one
    for copies and clusters."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.room: list[tuple[int, int]] = []
        self.sources: list[int] = []
        self.copies: list[int] = []
        self.filled: list[int] = []

    def place(self, size: int, source: int, copies: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin, or into a new one;
        returns the bin and the tokens before the piece."""
        at = bisect_left(self.room, (size, -1))
        while at < len(self.room):
            _, number = self.room[at]
            if not (self.sources[number] & source or self.copies[number] & copies):
                del self.room[at]
                break
            at += 1
        else:
            number = len(self.filled)
            self.sources.append(0)
            self.copies.append(0)
            self.filled.append(0)
        before = self.filled[number]
        self.filled[number] += size
        self.sources[number] |= source
        self.copies[number] |= copies
        if self.filled[number] < self.capacity:
            insort(self.room, (self.capacity - self.filled[number], number))
        return number, before


def pack_group(docs: pd.DataFrame, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(row, first token, tokens, bin, position)`` of a group's
    documents.  A document longer than a bin fills whole bins first; what is
    left of each document is placed from the largest to the smallest.  The
    column ``cluster`` is optional, and NULL in it is no cluster."""
    bins = Bins(capacity)
    bit = {kind: {v: 1 << i for i, v in enumerate(dict.fromkeys(docs[kind]))} for kind in ("source", "copies")}
    alike = [bit["copies"][v] for v in docs["copies"]]
    if "cluster" in docs:
        numbers = {v: len(bit["copies"]) + i for i, v in enumerate(docs["cluster"].dropna().unique())}
        alike = [bits | (1 << numbers[v] if v in numbers else 0) for bits, v in zip(alike, docs["cluster"])]
    rows = list(zip(docs["n_tokens"].tolist(), docs["source"], alike))
    pieces, rest = [], []
    for row, (size, source, copies) in enumerate(rows):
        whole = size // capacity * capacity
        for first in range(0, whole, capacity):
            number, at = bins.place(capacity, bit["source"][source], copies)
            pieces.append((row, first, capacity, number, at))
        if size > whole or size == 0:
            rest.append((size - whole, row, whole))
    for size, row, first in sorted(rest, key=lambda x: (-x[0], x[1])):
        _, source, copies = rows[row]
        number, at = bins.place(size, bit["source"][source], copies)
        pieces.append((row, first, size, number, at))
    return pieces


def measure(tokenizer: str, text: bytes) -> tuple[int, int]:
    """The tokens of a text, and a number it shares with its copies: texts
    that are equal apart from the case of ASCII letters and white space."""
    return count(tokenizer, text), xxhash.xxh64_intdigest(b" ".join(lower_words(text))) - (1 << 63)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
) -> DataFrame:
    """Where each document goes: ``(id, first_token, n_tokens, bin, position)``.

    There is one row for each piece: a document has more than one only if it
    is longer than ``capacity`` tokens.  ``bin`` names the sequence and
    ``position`` the tokens before the piece in it.  Copies are found by
    :func:`measure`; ``cluster_col`` names near copies besides, NULL for none.
    NULL and empty texts have one piece of no tokens; a NULL source is a source
    of its own; repeated rows are packed as often as they occur, as copies.
    Other columns are ignored, and an empty table gives no rows."""
    measured = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        (F.col(cluster_col) if cluster_col else F.lit(None)).cast("string").alias("cluster"),
        per_text(lambda text: measure(tokenizer, text), struct(n_tokens=T.LongType(), copies=T.LongType()))(F.col(text_col)).alias("m"),
    ).select("id", "source", "cluster", "m.*")
    return pack_sizes(measured, capacity).withColumnRenamed("id", id_col)


def pack_sizes(sizes: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """:func:`pack_documents` for measured documents ``(id, source, cluster,
    n_tokens, copies)``."""
    named = sizes.select("id", F.coalesce("source", F.lit("")).alias("source"), "cluster", "n_tokens", "copies")
    sizes = stored(named, "document-sizes")
    groups = max(1, math.ceil(sizes.count() / GROUP_DOCS))
    # Rows that repeat an id are told apart by their place in the stored files.
    place = F.monotonically_increasing_id()
    dealt = sizes.withColumn("group", F.pmod(F.xxhash64(place), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "n_tokens", "source"], ignore_index=True)
        pieces = pd.DataFrame(pack_group(group, capacity), columns=["row", "first_token", "n_tokens", "number", "position"])
        pieces["id"] = group["id"].take(pieces["row"]).to_numpy()
        pieces["bin"] = [f"{group['group'].iloc[0]}-{n}" for n in pieces["number"]]
        return pieces[["id", "first_token", "n_tokens", "bin", "position"]]

    schema = f"id {sizes.schema['id'].dataType.simpleString()}, first_token long, n_tokens long, bin string, position long"
    return dealt.groupBy("group").applyInPandas(pack, schema)
