import random
from collections import Counter

from tessera.llm.quality_rules import BASE, STANDARD, ablation, keep_passing, measure, passes, repeated_words, rule_ledger


def test_repeated_windows_against_all_windows():
    random.seed(5)
    for _ in range(300):
        words = [random.choice([b"a", b"b"]) for _ in range(random.randint(0, 40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        assert repeated_words(words) == len(covered)


def test_measurements():
    n_words, chars, symbols, lines, repeated_lines, repeats, upper = measure("Aé #x\n\nAé #x\n \r\nB c\nAé #x ".encode())
    assert (n_words, chars, symbols, lines, repeated_lines, repeats, upper) == (7, 15, 3, 4, 1, 0, 4)


def test_ledger_policies_and_ablation(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    rows = [(1, clean), (2, "too short"), (3, None), (4, "a b c d e f g h " * 10), (5, clean.replace(" ", " | ")), (5, clean), (None, clean)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    ledger = rule_ledger(docs)
    found = sorted((r.doc_id or 0, r.base, r.kept) for r in ledger.select("doc_id", passes(BASE).alias("base"), passes(STANDARD).alias("kept")).collect())
    assert found == [(0, True, True), (1, True, True), (2, False, False), (3, False, False), (4, False, False), (5, True, False), (5, True, True)]
    rules = {r.rule: (r.failing, r.only_this) for r in ablation(ledger, STANDARD).collect()}
    assert rules["too_few_words"] == (2, 2) and rules["many_symbols"] == (1, 1)
    assert rules["repeated_windows"][0] == 1
    kept = keep_passing(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 5]
    assert rule_ledger(docs.limit(0)).count() == 0
