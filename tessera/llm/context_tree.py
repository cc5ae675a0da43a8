"""Language-model scores by context-tree weighting over bytes.

A text is a sequence of lower-cased words.  Each byte is eight binary
decisions, predicted from the bytes before it.  Every context of up to
``DEPTH`` bytes has a Krichevsky-Trofimov estimate for each decision, and the
tree mixes the estimates of all depths with weights that follow from how well
each has coded the training texts.

Contexts that end in the same two bytes form a subtree of their own, so
subtrees are solved in parallel.  Only the contexts of no or one byte are
shared by all: at most 257 * 255 nodes, which are sent to every task.
Documents are dealt out in blocks; each block asks for the probabilities of
the byte sequences and the counts of the words that occur in it, so no task
ever holds the whole model.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import lower_words, per_text, stored, struct

DEPTH = 5
BLOCK_BYTES = 24 << 20
_AT_ONCE = 1 << 20
#: Ends a text; words hold no white space, so no word contains it.
END = b"\n"
_HALF = math.log(0.5)
#: Node of each of a byte's eight decisions: the bits before it after a 1.
_BYTES = np.arange(256)
NODES = np.stack([(1 << j) | (_BYTES >> (8 - j)) for j in range(8)])
BITS = np.stack([_BYTES >> (7 - j) & 1 for j in range(8)])


# --------------------------------------------------------------------------
# Byte sequences of texts
# --------------------------------------------------------------------------


def sequences(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the given texts (as lists of words, each text closed
    by END) its context and itself in one integer, and each text's first
    position.  The byte just before is the most significant."""
    lead = END * DEPTH
    bodies = [b" ".join(words) + END for words in texts]
    data = np.frombuffer(b"".join(x for body in bodies for x in (lead, body)), np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    packed = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        packed |= data[DEPTH - back : len(data) - back] << (8 * (DEPTH + 1 - back))
    # Drop the positions inside the next text's lead.
    firsts = np.cumsum(sizes) - sizes
    lead_at = (firsts + sizes + DEPTH * np.arange(len(sizes)))[:-1]
    keep = np.ones(len(packed), dtype=bool)
    for k in range(DEPTH):
        keep[lead_at + k] = False
    return packed[keep], firsts


def _batches(texts: Iterable[bytes]):
    """Compressed texts as lists of words, in runs of about _AT_ONCE bytes: the words of
    a whole block would take several times the memory of its text."""
    run, size = [], 0
    for text in texts:
        words = lower_words(zlib.decompress(text))
        run.append(words)
        size += sum(map(len, words)) + len(words) + DEPTH
        if size >= _AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and their summed counts."""
    unique, where = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(where, np.concatenate(counts), len(unique)).astype(np.int64)


# --------------------------------------------------------------------------
# The tree
# --------------------------------------------------------------------------


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x above 8."""
    shift = np.zeros_like(x)
    x = x.copy()
    for _ in range(8):
        low = x < 8
        shift[low] += np.log(x[low])
        x[low] += 1
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


@dataclass
class Level:
    """The nodes of all contexts of one length, by context * 256 + node."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    kt: np.ndarray
    weighted: np.ndarray

    def stop(self) -> np.ndarray:
        """The posterior weight of the estimate made at this length."""
        return np.exp(_HALF + self.kt - self.weighted)

    def one(self) -> np.ndarray:
        """The estimated probability of a 1."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1.0)


def _parent(keys: np.ndarray) -> np.ndarray:
    """The same nodes in the context shorter by its oldest byte."""
    return (keys >> 16 << 8) | (keys & 255)


def _level(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: Level | None) -> Level:
    kt = kt_log(zeros, ones)
    if below is None:
        return Level(keys, zeros, ones, kt, kt)
    split = np.bincount(np.searchsorted(keys, _parent(below.keys)), below.weighted, len(keys))
    return Level(keys, zeros, ones, kt, _HALF + np.logaddexp(kt, split))


def solve_subtrees(packed: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels for contexts of 2..DEPTH bytes from distinct sequences and
    their training counts."""
    levels: list[Level] = []
    for depth in range(DEPTH, 1, -1):
        pairs, n = _summed([(packed >> 8 * (DEPTH + 1 - depth) << 8) | (packed & 255)], [counts])
        byte = pairs & 255
        nodes = ((pairs >> 8 << 8) | NODES[:, byte]).ravel()
        keys, where = np.unique(nodes, return_inverse=True)
        bits = BITS[:, byte].ravel()
        n = np.tile(n, 8)
        ones = np.bincount(where, n * bits, len(keys))
        levels.append(_level(keys, np.bincount(where, n, len(keys)) - ones, ones, levels[-1] if levels else None))
    return levels[::-1]


def solve_crown(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mixture of the two shortest lengths, as arrays ``a``, ``b`` and
    ``c`` by last byte * 256 + node.  The probability of a 1 is ``a + b * q``
    with ``q`` from the subtree, or ``c`` if training never saw the subtree.

    ``nodes``: key, zeros, ones and the subtrees' summed ``weighted``."""
    nodes = nodes.sort_values("key")
    keys = nodes["key"].to_numpy(np.int64)
    zeros, ones = nodes["zeros"].to_numpy(float), nodes["ones"].to_numpy(float)
    kt = kt_log(zeros, ones)
    upper = Level(keys, zeros, ones, kt, _HALF + np.logaddexp(kt, nodes["weighted"].to_numpy(float)))
    root_keys, where = np.unique(keys & 255, return_inverse=True)
    root_zeros, root_ones = (np.bincount(where, x, len(root_keys)) for x in (zeros, ones))
    root_kt = kt_log(root_zeros, root_ones)
    split = np.bincount(where, upper.weighted, len(root_keys))
    root = Level(root_keys, root_zeros, root_ones, root_kt, _HALF + np.logaddexp(root_kt, split))
    a, b, c = np.zeros(1 << 16), np.zeros(1 << 16), np.full(1 << 16, 0.5)
    for last in range(256):
        c[last * 256 + root_keys] = root.one()
    seen = zeros + ones > 0
    keys, where = keys[seen], where[seen]
    shortest, go = root.stop()[where] * root.one()[where], 1 - root.stop()[where]
    stop, one = upper.stop()[seen], upper.one()[seen]
    a[keys] = shortest + go * stop * one
    b[keys] = go * (1 - stop)
    c[keys] = shortest + go * one
    return a, b, c


def log10_probabilities(packed: np.ndarray, levels: list[Level], crown: tuple[np.ndarray, ...]) -> np.ndarray:
    """log10 of each sequence's last byte given the bytes before it.

    A context without training counts leaves the estimate to its parent."""
    total = np.zeros(len(packed))
    byte, last = packed & 255, packed >> 8 * DEPTH
    for j in range(8):
        node = NODES[j, byte]
        q = None
        for depth in range(DEPTH, 1, -1):
            level = levels[depth - 2]
            at = np.searchsorted(level.keys, (packed >> 8 * (DEPTH + 1 - depth) << 8) | node)
            one, stop = level.one()[at], level.stop()[at]
            seen = (level.zeros + level.ones)[at] > 0
            if q is None:
                q, known = one, seen
            else:
                q = np.where(known, stop * one + (1 - stop) * q, one)
                known = seen
        a, b, c = (x[last * 256 + node] for x in crown)
        p = np.where(known, a + b * q, c)
        total += np.log10(np.where(BITS[j, byte] == 1, p, 1 - p))
    return total


# --------------------------------------------------------------------------
# Spark jobs
# --------------------------------------------------------------------------


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part that solves a sequence: by the last two bytes of context."""
    pair = (keys >> 8 * (DEPTH - 1)).astype(np.uint64)
    return ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % parts


def _gather(parts: int):
    """A block of documents to its distinct sequences and words with their
    training counts, one row for each part."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        keys, counts, words = [], [], Counter()
        ends = 0
        for learn in (True, False):
            texts = block["text"][block["learn"] == learn]
            ends += learn * len(texts)
            for batch in _batches(texts):
                found = pc.value_counts(pa.array(sequences(batch)[0]))
                keys.append(found.field(0).to_numpy())
                counts.append(found.field(1).to_numpy() * learn)
                for text in batch:
                    words.update(text if learn else dict.fromkeys(text, 0))
        words[END] = ends
        packed, n = _summed(keys, counts)
        part = _part(packed, parts)
        by_part: list[list[bytes]] = [[] for _ in range(parts)]
        for word in words:
            by_part[_word_part(word, parts)].append(word)
        rows = []
        for p in range(parts):
            mine = part == p
            terms = by_part[p]
            rows.append(
                (
                    int(block["block"].iloc[0]),
                    p,
                    packed[mine].tobytes(),
                    n[mine].tobytes(),
                    b" ".join(terms),
                    np.array([words[w] for w in terms], dtype=np.int64).tobytes(),
                )
            )
        return pd.DataFrame(rows, columns=["block", "part", "seqs", "seq_counts", "words", "word_counts"])

    return run


def _word_part(word: bytes, parts: int) -> int:
    return (int.from_bytes(word[:8], "little") * 0x9E3779B97F4A7C15 + len(word) >> 20) % parts


def _words_of(blob: bytes) -> list[bytes]:
    return blob.split(b" ") if blob else []


def _merge(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, Counter]:
    """All distinct sequences of one part with their counts, and its words."""
    packed, n = _summed(
        [np.frombuffer(x, np.int64) for x in rows["seqs"]], [np.frombuffer(x, np.int64) for x in rows["seq_counts"]]
    )
    words: Counter = Counter()
    for blob, counts in zip(rows["words"], rows["word_counts"]):
        for word, count in zip(_words_of(blob), np.frombuffer(counts, np.int64).tolist()):
            words[word] += count
    return packed, n, words


def _roots(rows: pd.DataFrame) -> pd.DataFrame:
    """What the shared top of the tree needs from a part, by last byte and
    node, with the part's numbers of training tokens and words at key -1."""
    packed, n, words = _merge(rows)
    level = solve_subtrees(packed, n)[0]
    keys, where = np.unique(_parent(level.keys), return_inverse=True)
    sums = [np.bincount(where, x, len(keys)) for x in (level.zeros, level.ones, level.weighted)]
    out = pd.DataFrame(dict(zip(("key", "zeros", "ones", "weighted"), (keys, *sums))))
    totals = float(sum(words.values())), float(sum(c > 0 for c in words.values()))
    out.loc[len(out)] = [-1, *totals, 0.0]
    return out.astype({"key": "int64"})


def _answers(crown: tuple[np.ndarray, ...]):
    """Each block's sequences with their probabilities and words with their
    counts, from one part."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        packed, n, words = _merge(rows)
        logs = log10_probabilities(packed, solve_subtrees(packed, n), crown).astype(np.float32)
        asked = [np.searchsorted(packed, np.frombuffer(x, np.int64)) for x in rows["seqs"]]
        counts = [np.array([words[w] for w in _words_of(x)], dtype=np.int64).tobytes() for x in rows["words"]]
        return pd.DataFrame(
            {
                "block": rows["block"],
                "seqs": rows["seqs"],
                "logs": [logs[at].tobytes() for at in asked],
                "words": rows["words"],
                "word_counts": counts,
            }
        )

    return run


def _score(tokens: float, distinct: float):
    """Scores of a block's documents from the answers to it."""
    scale = math.log10(tokens + 0.5 * (distinct + 1))

    def run(block: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        seqs = np.concatenate([np.frombuffer(x, np.int64) for x in model["seqs"]] or [np.zeros(0, np.int64)])
        logs = np.concatenate([np.frombuffer(x, np.float32) for x in model["logs"]] or [np.zeros(0, np.float32)])
        known = pa.array(seqs)
        counts: dict[bytes, int] = {}
        for blob, n in zip(model["words"], model["word_counts"]):
            counts.update(zip(_words_of(blob), np.frombuffer(n, np.int64).tolist()))
        rows = []
        for batch in _batches(block["text"]):
            packed, firsts = sequences(batch)
            at = pc.index_in(pa.array(packed), value_set=known).to_numpy()
            scores = np.add.reduceat(logs[at].astype(float), firsts)
            for words, score in zip(batch, scores.tolist()):
                c = np.fromiter(map(counts.__getitem__, [*words, END]), np.int64, len(words) + 1)
                base = float(np.log10(c + 0.5).sum()) - len(c) * scale
                n_bytes = sum(map(len, words)) + max(len(words), 1)
                rows.append((len(c), int(np.count_nonzero(c)), base, score, n_bytes, -score * math.log2(10) / n_bytes))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "n_bytes", "bits_per_byte"])
        out.insert(0, "learn", block["learn"].to_numpy())
        out.insert(0, "id", block["id"].to_numpy())
        return out

    return run


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model learned from the rows where
    ``learn`` holds.

    Returns ``(id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, n_bytes, bits_per_byte)``.  Tokens are the words and one end; ``n_known`` of them occur in
    training.  ``score`` is the tree's log10 probability of the words and the
    end, ``base_score`` that of a smoothed word-frequency model.
    ``bits_per_byte`` is the tree's code length for each of the ``n_bytes``
    scored: the words, one space between them and the end.  NULL texts
    count as empty and a NULL in ``learn`` as false; repeated rows are learned
    from and returned as often as they occur.  Without any training rows all
    bytes are equally likely.  Other columns are ignored, and an empty table
    gives no rows."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    parts = max(1, min(4 * blocks, 4096))
    # Texts are dealt out twice, so they travel compressed.
    packed = per_text(lambda t: (zlib.compress(t, 1),), struct(text=T.BinaryType()))
    block = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int")
    dealt = rows.select("id", packed(F.col("text"))["text"].alias("text"), "learn", block.alias("block"))
    gathered = stored(
        dealt.groupBy("block").applyInPandas(
            _gather(parts), "block int, part int, seqs binary, seq_counts binary, words binary, word_counts binary"
        ),
        "byte-sequences",
    )
    roots = gathered.groupBy("part").applyInPandas(_roots, "key long, zeros double, ones double, weighted double")
    top = roots.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).toPandas()
    totals = top[top["key"] == -1]
    tokens, distinct = float(totals["zeros"].sum()), float(totals["ones"].sum())
    crown = solve_crown(top[top["key"] >= 0])
    answers = gathered.groupBy("part").applyInPandas(
        _answers(crown), "block int, seqs binary, logs binary, words binary, word_counts binary"
    )
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _score(tokens, distinct),
        f"id {rows.schema['id'].dataType.simpleString()}, learn boolean, n_tokens long, n_known long, base_score double, score double, "
        "n_bytes long, bits_per_byte double",
    )
    return scored.select(
        F.col("id").alias(id_col),
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
