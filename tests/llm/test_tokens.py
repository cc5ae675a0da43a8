import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import chunked_bpe, token_counts, token_records
from tessera.llm.tokens import count

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    random.seed(11)
    alphabet = ["the", " ", "  ", "\n", " \n ", "Über", " ", "　", "don't", "12", "!?", "<|endoftext|>", "é", "語", "\t", "|", " x", "ſ", "é"]
    texts = ["", " ", "<|endoftext|>", "a" * 5000, "語" * 30000, "word " * 20000, " \n" * 9000]
    return texts + ["".join(random.choices(alphabet, k=random.choice([5, 60, 3000, 20000]))) for _ in range(25)]


@pytest.fixture(scope="module")
def plain():
    byte, word = Tokenizer.from_file(BYTE_BPE), Tokenizer.from_file(WORD_BPE)
    texts = odd_texts()
    return texts, *([t.encode(x, add_special_tokens=False).ids for x in texts] for t in (byte, word)), byte


@pytest.fixture(scope="module")
def docs(spark, plain):
    rows = [(i, t, 1, "y") for i, t in enumerate(plain[0])] + [(900, None, 1, "y"), (901, plain[0][-1], 1, "y"), (901, plain[0][-1], 1, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, key string")


def test_counts_and_chunks_equal_the_tokenizer(plain):
    chunked = chunked_bpe.ChunkEncoder(BYTE_BPE, kept_tokens=5000)
    for text, ids in zip(plain[0], plain[1]):
        assert count(BYTE_BPE, text.encode()) == len(ids)
        assert chunked.encode(text.encode()).tolist() == ids


def test_word_ids_equal_the_tokenizer_for_every_character(plain, monkeypatch):
    monkeypatch.setattr(token_records, "_BLOCK", 5000)
    encoder, tokenizer = token_records.WordEncoder(WORD_BPE), Tokenizer.from_file(WORD_BPE)
    # Made-up words: each character in a word, beside symbols and with an accent.
    characters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b .{c}, 'S{c}\u0301 {c}" for c in characters] + ["ΟΔΟΣ Σ", "it'sad I'LL", "x<|endoftext|>y", "\x01"]
    texts += [" ".join(texts[i : i + 97]) for i in range(0, 0x3000, 97)] + plain[0]
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text.encode()), "<u2").tolist() == expected.ids, ascii(text[:50])


def test_cuts_depend_on_nearby_bytes_only():
    random.seed(2)
    shared = random.randbytes(60_000)
    cuts = [set(c - len(lead) for c in chunked_bpe.chunk_cuts(lead + shared)) for lead in (b"", random.randbytes(1 << 20))]
    inside = [{c for c in found if 64 < c < len(shared)} for found in cuts]
    assert inside[0] == inside[1] and len(inside[0]) > 10


def test_round_trip_digests(docs, plain):
    texts, ids, _, tokenizer = plain
    found = {r.doc_id: r for r in chunked_bpe.round_trip_digests(docs, BYTE_BPE).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(ids[i])
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids[i], "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(ids[i], skip_special_tokens=False)
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert found[900].n_tokens == 0
    assert chunked_bpe.round_trip_digests(docs.limit(0), BYTE_BPE).count() == 0


def test_counts_of_short_and_long_texts(docs, plain):
    rows = token_counts.count_tokens(docs, BYTE_BPE).collect()
    assert len(rows) == len(plain[0]) + 3
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows}
    assert found[900] == (0, 0) and found[901] == found[len(plain[0]) - 1]
    for i, text in enumerate(plain[0]):
        assert found[i] == (len(text.encode()), len(plain[1][i]))
    assert token_counts.count_tokens(docs.limit(0), BYTE_BPE).count() == 0


def test_overlaps_widen_to_a_stable_boundary():
    text = b"word " * 10 + b"x" * 500 + b" word" * 100
    pieces = list(token_counts.overlapping_pieces(text, piece=60, overlap=8))
    assert pieces[0][2] > 550 and pieces[-1][2] == len(text)
    assert all(a[1] == b[0] < a[2] for a, b in zip(pieces, pieces[1:]))


def test_records_are_read_back(spark, docs, plain, scratch):
    folder = f"{scratch}/records"
    token_records.write_token_records(docs, WORD_BPE, folder, 2)
    rows = {r.doc_id: r for r in token_records.read_token_records(spark, folder).collect()}
    start = 0
    for i, ids in enumerate(plain[2]):
        expected = np.array([*ids, 2], "<u4").tobytes()
        assert rows[i].start == start and zlib.crc32(rows[i].ids) == zlib.crc32(expected)
        start += len(ids) + 1
    assert rows[900].start == start and len(rows[900].ids) == 4


def test_damaged_records_are_refused():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.unframe(bytes(record)) == b"payload"
    for at in range(len(record)):
        damaged = record.copy()
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(damaged))


def test_records_of_an_empty_table(spark, docs, scratch):
    token_records.write_token_records(docs.limit(0), WORD_BPE, f"{scratch}/none", 2)
    assert token_records.read_token_records(spark, f"{scratch}/none").count() == 0
