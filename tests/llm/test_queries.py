"""Whole-table results against plain versions, on one small table with NULL and
empty texts and repeated rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm.quality_rules import RULES

# Made-up credentials and texts.
SECRETS = ['password = "hunter2hunter2"', "API_KEY: x1", "token=abcdefgh.Z", "AKIA" + "Q7" * 9, "AKIASHORT", "0123456789abcdef" * 2, "secret:" + "0a" * 20]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    rng = random.Random(12)
    vocabulary = ["the", "The", "Über", "cat", "#", "a|b", "語", "don't", "\n", "\n", "\t", " ", "12", "<|endoftext|>"]
    long = " ".join(rng.choice(vocabulary[:8]) + str(i % 90) for i in range(400))
    texts = [None, "", " \n ", "one", long, long.upper(), long + " end", "same line here\n" * 12, " ".join(SECRETS), SECRETS[0] + "\n" + SECRETS[3]]
    texts += ["".join(rng.choices(vocabulary, k=rng.choice([4, 30, 200]))) + " " + rng.choice(SECRETS) for _ in range(60)]
    rows = [(i * 7, text, "en", f"s{i % 9}", len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[4], rows[1], rows[0]]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return folder, [(i, text or "") for i, text, *_ in rows]


def result(spark, query, table, *columns):
    return sorted(tuple(row[c] for c in columns) for row in query(spark, table[0]).collect())


def plain_fingerprint(text):
    found = words(lower(text))
    runs = [" ".join(found[i : i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, table):
    prints = [(i, plain_fingerprint(text)) for i, text in table[1]]
    group = {p: p for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old = group[b]
                group = {p: group[a] if g == old else g for p, g in group.items()}
    smallest = {g: min(i for i, p in prints if group[p] == g) for g in group.values()}
    expected = sorted((i, f"{p:016x}", smallest[group[p]]) for i, p in prints)
    assert result(spark, queries.near_duplicate_documents, table, "doc_id", "fingerprint", "component_id") == expected


def test_rules(spark, table):
    def plain(text):
        found, seen, repeated = words(text), set(), 0
        for line in text.split("\n"):
            repeated += bool(words(line)) and line in seen
            seen.add(line)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        n = len(found)
        return n, sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), n < 20 or 100 * len(covered) > 30 * n

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert result(spark, queries.document_rule_ledger, table, "doc_id", *columns) == sorted((i, *plain(t)) for i, t in table[1])


def test_ablations(spark, table):
    failed = [{n for n in range(len(RULES)) if r.failed >> n & 1} for r in queries.document_rule_ledger(spark, table[0]).collect()]
    expected = {name: (sum(n in f for f in failed), sum(f == {n} for f in failed)) for n, (name, _) in enumerate(RULES)}
    found = {r.rule: (r.failing, r.only_this) for r in queries.rule_ablations(spark, table[0]).collect()}
    assert found == {name: counts for name, counts in expected.items() if name in found}
    assert all(failing == 0 for name, (failing, _) in expected.items() if name not in found)


def test_likelihoods(spark, table):
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in table[1]}
    tokens = [(i, [*words(lower(t)), None]) for i, t in table[1]]
    counts = Counter(x for i, found in tokens if not held[i] for x in found)
    n, v = counts.total(), len(counts)
    expected = sorted(
        (i, held[i], len(found), sum(x in counts for x in found), n, sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in found)) for i, found in tokens
    )
    found = result(spark, queries.document_likelihoods, table, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in expected])


def ids_of(table, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer, [(i, t, tokenizer.encode(t, add_special_tokens=False).ids) for i, t in table[1]]


def test_token_digests_and_counts(spark, table):
    tokenizer, encoded = ids_of(table, "byte_bpe_50k.json")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = sorted((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(tokenizer.decode(ids, skip_special_tokens=False).encode())) for i, _, ids in encoded)
    assert result(spark, queries.document_token_digests, table, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected
    expected = sorted((i, len(t.encode()), len(ids), len(ids) > 512) for i, t, ids in encoded)
    assert result(spark, queries.document_token_counts, table, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected


def test_token_records(spark, table):
    _, encoded = ids_of(table, "word_bpe_49k.json")
    start, expected = 0, []
    for i, _, ids in sorted(encoded):
        expected.append((i, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())))
        start += len(ids) + 1
    assert result(spark, queries.document_token_records, table, "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_secrets(spark, table):
    assign = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assign, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]

    def plain(text):
        spans = [(m.start(), k, kind, m.end()) for k, (kind, pattern, part, least) in enumerate(kinds) for m in re.finditer(pattern, text) if len(m[part]) >= least]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        return (*(sum(s[1] == k for s in spans) for k in range(3)), hashlib.sha256(joined.encode()).hexdigest())

    assert result(spark, queries.document_secrets, table, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted((i, *plain(t)) for i, t in table[1])
