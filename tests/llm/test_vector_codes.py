import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm.queries import compressed_embeddings
from tessera.llm.vector_codes import compress_vectors, inverse_walsh, nearest, walsh


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(id, label, code, error) of (id, vector, label) rows, and the books."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    pieces = [[tuple(v[p * width : (p + 1) * width]) for _, v, _ in kept] for p in range(parts)]
    books = [column[:entries] for column in pieces]

    def closest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, column in enumerate(pieces):
            members = defaultdict(list)
            for piece in column:
                members[closest(piece, books[p])[1]].append(piece)
            books[p] = [tuple(sum(c) // len(members[i]) for c in zip(*members[i])) if i in members else e for i, e in enumerate(books[p])]
    found = [[closest(column[i], book) for column, book in zip(pieces, books)] for i in range(len(kept))]
    codes = [(i, label, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _, label), f in zip(kept, found)]
    return codes, books


def made_up_vectors(n, width):
    rng = np.random.default_rng(9)
    values = rng.normal(size=(n, width)).astype(np.float32)
    values[n // 2 :] = np.round(values[n // 2 :])  # many ties
    rows = [(i * 3, v.tolist(), [None, 0, 1][i % 3]) for i, v in enumerate(values)]
    return rows + [(-1, None, 0), (-2, [math.nan] * width, 0), (-3, [math.inf] * width, 1), (-4, [None] + [0.0] * (width - 1), 1)]


@pytest.mark.parametrize("width", [1, 3, 8])
def test_transform_keeps_distances(width):
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-4, 5, size=(500, width)), rng.integers(-4, 5, size=(16, width))
    assert (inverse_walsh(walsh(parts), width) == parts).all()
    exact = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, distance = nearest(walsh(parts), walsh(entries))
    assert (entry == exact.argmin(axis=1)).all()
    assert (distance == exact.min(axis=1) * walsh(parts).shape[1]).all()


def test_first_coefficients_change_sign_least():
    signs = walsh(np.eye(8, dtype=np.int64)).T
    assert (signs[:, 1:] != signs[:, :-1]).sum(axis=1).tolist() == list(range(8))


@pytest.mark.parametrize("width", [24, 64])
def test_whole_table_equals_plain_clustering(spark, scratch, width):
    rows = made_up_vectors(300, width)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    codes, books = plain_codes(rows)
    by_label = defaultdict(int)
    for _, label, _, error in codes:
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = [(i, code, error, by_label[label], digest) for i, label, code, error in codes]
    assert sorted(map(tuple, compressed_embeddings(spark, scratch).collect())) == expected


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, code string"
    empty, books = compress_vectors(spark.createDataFrame([(1, None, "a")], schema), keep=("code",))
    assert empty.count() == 0 and books.entries.size == 0 and books.digest() == hashlib.sha256(b"").hexdigest()
    few, books = compress_vectors(spark.createDataFrame([(None, [1.0, 2.0], "a"), (5, [3.0, 4.0], "b"), (5, [3.0, 4.0], "b")], schema), parts=2)
    assert books.entries.shape == (2, 3, 1)
    assert sorted(r.error for r in few.collect()) == [0, 0, 0]
    for bad in ([1.0, 2.0, 3.0], [1e300, 0.0]):
        with pytest.raises(Exception, match="different lengths|can't be cut|exact sums"):
            compress_vectors(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, bad, "")], schema), parts=2)[0].collect()
