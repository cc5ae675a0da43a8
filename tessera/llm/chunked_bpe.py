"""BPE encoding that reuses the tokens of chunks shared between documents.

A rolling hash over the last bytes cuts texts into chunks, so a passage that
documents share is cut alike in each, whatever surrounds it.  Documents are
dealt out by their smallest chunk digest, which brings near copies to the
same task; there each chunk is encoded once and its tokens are reused.

A chunk's cuts fall anywhere, also inside words.  Only the part between its
first and last stable boundary is reused.  What remains around a join is
encoded again together with its neighbour, widened until both sides agree on
a boundary, so the ids equal those of the whole text.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import per_text, struct
from tessera.llm.tokens import SAFE_BREAK, encode, token_bytes

#: A cut depends on this many bytes before it.
HASH_WINDOW = 16
#: Chunks have about 2 ** CHUNK_BITS bytes.
CHUNK_BITS = 11
_MIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_MIX, -1, 1 << 64)
_BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(_BLOCK + HASH_WINDOW, dtype=np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = np.uint64(_MIX), np.uint64(_INVERSE)
    return np.cumprod(up), np.cumprod(down)


def chunk_cuts(text: bytes) -> list[int]:
    """Offsets at which a text is cut, its length included.

    The polynomial hash of each window comes from prefix sums modulo 2^64;
    a cut falls where its top bits are zero."""
    cuts: list[int] = []
    up, down = _powers()
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - HASH_WINDOW, _BLOCK):
        part = data[at : at + _BLOCK + HASH_WINDOW].astype(np.uint64) + np.uint64(1)
        sums = np.cumsum(part * up[: len(part)], dtype=np.uint64)
        rolled = (sums[HASH_WINDOW:] - sums[:-HASH_WINDOW]) * down[: len(part) - HASH_WINDOW]
        mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hits = np.flatnonzero(mixed >> np.uint64(64 - CHUNK_BITS) == 0) + at + HASH_WINDOW + 1
        cuts += hits.tolist()
    if not cuts or cuts[-1] < len(text):
        cuts.append(len(text))
    return [c for c in cuts if c <= len(text)]


def _digest(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def smallest_digest(text: bytes) -> tuple[int]:
    """The smallest chunk digest of a text; texts that share most of their
    chunks are likely to share it."""
    start, least = 0, b"\xff" * 16
    for cut in chunk_cuts(text):
        least, start = min(least, _digest(text[start:cut])), cut
    return (int.from_bytes(least[:8], "little", signed=True),)


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping the tokens of recent chunks up
    to ``kept_tokens``."""

    def __init__(self, path: str, kept_tokens: int = 20_000_000):
        self.path, self.kept_tokens = path, kept_tokens
        self.known: OrderedDict[bytes, tuple[int, np.ndarray, int]] = OrderedDict()
        self.held = 0

    def _chunk(self, chunk: bytes) -> tuple[int, np.ndarray, int] | None:
        """Start, token ids and end of the part of a chunk between its outer
        stable boundaries, or None if it has fewer than two."""
        key = _digest(chunk)
        if key in self.known:
            self.known.move_to_end(key)
            return self.known[key]
        first = SAFE_BREAK.search(chunk)
        if first is None:
            return None
        at = len(chunk)
        last = None
        while last is None:
            at = max(first.start(), at - 64)
            for last in SAFE_BREAK.finditer(chunk, at):
                pass
        if last.end() == first.end():
            return None
        found = first.end(), encode(self.path, chunk[first.end() : last.end()]).astype(np.uint32), last.end()
        self.known[key] = found
        self.held += len(found[1])
        while self.held > self.kept_tokens:
            self.held -= len(self.known.popitem(last=False)[1][1])
        return found

    def encode(self, text: bytes) -> np.ndarray:
        """The token ids of a text, equal to encoding it in one go."""
        out, start, pending = [], 0, 0
        for cut in chunk_cuts(text):
            found = self._chunk(text[start:cut])
            if found is not None:
                first, ids, last = found
                # The seam runs from the last boundary on the left to the
                # first one on the right.
                out += [encode(self.path, text[pending : start + first]), ids]
                pending = start + last
            start = cut
        out.append(encode(self.path, text[pending:]))
        return np.concatenate(out)


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file."""
    return ChunkEncoder(path)


def decode(path: str, ids: np.ndarray) -> str:
    """The text of token ids, special tokens included."""
    return b"".join(map(token_bytes(path).__getitem__, ids.tolist())).decode("utf-8", "replace")


def by_shared_chunks(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` dealt out so that documents with common chunks meet; large
    groups are split over several tasks."""
    near = per_text(smallest_digest, struct(n=T.LongType()))
    dealt = docs.withColumn("__near", near(F.col(text_col))["n"])
    return dealt.hint("rebalance", F.col("__near")).drop("__near")


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` for every row of ``docs``: its token ids as an array.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can
    read.  NULL and empty texts have an empty array; repeated rows are
    returned as often as they occur; other columns are ignored, and an empty
    table gives no rows."""
    rows = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("__text"))
    ids = per_text(lambda t: (chunk_encoder(tokenizer).encode(t),), struct(ids=T.ArrayType(T.IntegerType())))
    return by_shared_chunks(rows, "__text").select(id_col, ids(F.col("__text"))["ids"].alias("ids"))


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` for every row: digests
    of the token ids (little-endian unsigned 32-bit) and of the text decoded
    from them.  Rows are treated as by :func:`encode_documents`."""

    def digests(text: bytes) -> tuple[int, str, str]:
        ids = chunk_encoder(tokenizer).encode(text)
        back = decode(tokenizer, ids).encode()
        return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(back).hexdigest()

    fields = struct(n_tokens=T.LongType(), ids_sha256=T.StringType(), decoded_sha256=T.StringType())
    rows = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("__text"))
    return by_shared_chunks(rows, "__text").select(id_col, per_text(digests, fields)(F.col("__text")).alias("__d")).select(id_col, "__d.*")
