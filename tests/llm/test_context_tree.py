import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import context_tree as ct
from tessera.llm.texts import lower_words


def kt(zeros, ones):
    """The sequential Krichevsky-Trofimov estimate, one bit after another."""
    p, a, b = 0.0, 0, 0
    for bit in [0] * zeros + [1] * ones:
        p += math.log(((b if bit else a) + 0.5) / (a + b + 1))
        a, b = a + (not bit), b + bit
    return p


class PlainTree:
    """The same tree by recursion over dictionaries, for small texts."""

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            data = ct.END * ct.DEPTH + b" ".join(lower_words(text)) + ct.END
            for i in range(ct.DEPTH, len(data)):
                for depth in range(ct.DEPTH + 1):
                    for j in range(8):
                        node = 1 << j | data[i] >> (8 - j)
                        self.counts[data[i - depth : i], node, data[i] >> (7 - j) & 1] += 1
        self.contexts = {(c, n) for c, n, _ in self.counts}

    def pair(self, context, node):
        return self.counts[context, node, 0], self.counts[context, node, 1]

    def weighted(self, context, node):
        own = kt(*self.pair(context, node))
        if len(context) == ct.DEPTH:
            return own
        below = sum(self.weighted(bytes([b]) + context, node) for b in range(256) if (bytes([b]) + context, node) in self.contexts)
        return math.log(0.5) + np.logaddexp(own, below)

    def one(self, history, node, depth=0):
        context = history[len(history) - depth :]
        zeros, ones = self.pair(context, node)
        own = (ones + 0.5) / (zeros + ones + 1)
        deeper = history[len(history) - depth - 1 :]
        if depth == ct.DEPTH or (deeper, node) not in self.contexts:
            return own
        stop = math.exp(math.log(0.5) + kt(zeros, ones) - self.weighted(context, node))
        return stop * own + (1 - stop) * self.one(history, node, depth + 1)

    def score(self, text):
        data, total = ct.END * ct.DEPTH + b" ".join(lower_words(text)) + ct.END, 0.0
        for i in range(ct.DEPTH, len(data)):
            for j in range(8):
                p = self.one(data[i - ct.DEPTH : i], 1 << j | data[i] >> (8 - j))
                total += math.log10(p if data[i] >> (7 - j) & 1 else 1 - p)
        return total


def test_scores_equal_a_plain_tree(spark):
    train = ["The cat sat on the mat", "a cat and a hat", "the hat", "THE mat  sat", None]
    held = ["the cat sat on a hat", "zebra äx", "", "the"]
    rows = [(i, t, True) for i, t in enumerate(train)] + [(10 + i, t, False) for i, t in enumerate(held)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in ct.score_texts(docs, F.col("learn")).collect()}
    plain = PlainTree([(t or "").encode() for t in train])
    tokens = Counter(w for t in train for w in [*lower_words((t or "").encode()), ct.END])
    n, v = sum(tokens.values()), len(tokens)
    for i, text, learn in rows:
        words = [*lower_words((text or "").encode()), ct.END]
        r = found[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not learn, len(words), n)
        assert r.n_known == sum(w in tokens for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((tokens[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert r.score == pytest.approx(plain.score((text or "").encode()), rel=1e-4)
        assert r.n_bytes == len(b" ".join(words[:-1]) + ct.END)
        assert r.bits_per_byte * r.n_bytes == pytest.approx(-r.score * math.log2(10))


def test_no_training_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab", None), (2, None, False)], "doc_id long, text string, learn boolean")
    rows = ct.score_texts(docs, F.col("learn")).collect()
    found = {r.doc_id: r.score for r in rows}
    assert found == {1: pytest.approx(24 * math.log10(0.5)), 2: pytest.approx(8 * math.log10(0.5))}
    assert {r.doc_id: (r.n_bytes, r.bits_per_byte) for r in rows} == {1: (3, pytest.approx(8)), 2: (1, pytest.approx(8))}
    assert ct.score_texts(docs.limit(0), F.col("learn")).count() == 0


def test_beats_word_frequencies_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    scored = ct.score_texts(docs, F.col("doc_id") % 5 != 1).where("held_out")
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
