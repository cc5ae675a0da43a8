import random
from itertools import combinations

import numpy as np
import xxhash

from tessera.llm.simhash import drop_near_duplicates, fingerprint, golay_index, near_duplicates, near_fingerprints


def plain_fingerprint(text, width=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_the_definition():
    for text in ("", " \n", "One", "a b c", "A b C d", "a b c d e f a b c d", "Äb c D\x85e f g h i"):
        assert fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_golay_decoding_finds_a_codeword_within_three_bits():
    words = np.arange(0, 1 << 23, 997)
    codewords = {}
    for word, index in zip(words.tolist(), golay_index(words).tolist()):
        codewords.setdefault(index, []).append(word)
    # Words that share a codeword are at most six bits apart.
    for near in codewords.values():
        assert all((a ^ b).bit_count() <= 6 for a, b in combinations(near[:20], 2))


def test_finds_every_pair_within_four_bits_once(spark):
    random.seed(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        centre = random.getrandbits(64)
        prints.add(centre)
        for _ in range(12):
            prints.add(centre ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 5))))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "p long")
    for limit in (4, 2, 0):
        found = [tuple(r) for r in near_fingerprints(table, limit).collect()]
        expected = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= limit}
        assert len(found) == len(expected) and set(found) == expected


def test_components_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (7, None), (8, ""), (1, "quite another text here"), (1, "quite another text here")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, fp string, component_id int")
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 7), (1, 1)}
    assert {r.fingerprint for r in near_duplicates(docs).where("doc_id = 7").collect()} == {"0" * 16}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 3, 7]
    assert near_duplicates(docs.limit(0)).count() == 0
