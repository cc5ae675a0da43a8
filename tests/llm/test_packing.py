import os
import random

import pandas as pd

from tessera.llm.packing import Bins, pack_documents, pack_group

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(pieces, docs, capacity):
    """Every token placed once, no bin too full, no conflict in a bin."""
    parts, bins = {}, {}
    for row, first, size, number, at in pieces:
        parts.setdefault(row, []).append((first, size))
        bins.setdefault(number, []).append((at, size, row))
    for row, n in enumerate(docs["n_tokens"]):
        end = 0
        for first, size in sorted(parts[row]):
            assert first == end
            end += size
        assert end == n
    for held in bins.values():
        end = 0
        for at, size, _ in sorted(held):
            assert at == end
            end += size
        assert end <= capacity
        for kind in ("source", "copies"):
            values = [docs[kind][row] for _, _, row in held]
            assert len(values) == len(set(values))


def test_group_keeps_all_tokens_without_conflicts():
    random.seed(4)
    rows = [(random.choice([0, 5, 30, 99, 100, 250]), random.choice("aaabcdef"), random.choice([1, 1, *range(2, 90)])) for _ in range(500)]
    docs = pd.DataFrame(rows, columns=["n_tokens", "source", "copies"])
    check(pack_group(docs, 100), docs, 100)


def test_takes_the_tightest_compatible_bin():
    bins = Bins(10)
    for number, (size, bit) in enumerate([(6, 1), (8, 2), (7, 4)]):
        assert bins.place(size, bit, 1 << number) == (number, 0)
    assert bins.place(2, 2, 64) == (2, 7)  # bin 1 is tighter but has the same source
    assert bins.place(2, 8, 128) == (1, 8)
    assert bins.place(5, 8, 256) == (3, 0)


def test_documents(spark):
    rows = [(1, "one two " * 2000, "a"), (2, None, "a"), (3, "same text", "b"), (4, "Same  text", "c"), (5, "other", None), (5, "other", None)]
    docs = spark.createDataFrame([(*r, "q") for r in rows], "doc_id long, text string, source string, bin string")
    found = pack_documents(docs, BYTE_BPE, capacity=512).collect()
    assert sum(r.n_tokens for r in found if r.doc_id == 1) == 4001
    bins = {i: [r.bin for r in found if r.doc_id == i] for i in range(1, 6)}
    assert bins[3] != bins[4] and len(set(bins[5])) == 2 and len(bins[2]) == 1
    assert pack_documents(docs.limit(0), BYTE_BPE).count() == 0


def test_near_copies_are_kept_apart(spark):
    rows = [(i, f"a text that differs in its number {i}", f"s{i}", 7 if i < 5 else None) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, near long")
    bins = {r.doc_id: r.bin for r in pack_documents(docs, BYTE_BPE, cluster_col="near").collect()}
    assert len({bins[i] for i in range(5)}) == 5 and len({bins[i] for i in range(5, 10)}) == 1
