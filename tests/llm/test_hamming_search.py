import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.hamming_search import nearest_codes, sign_code


def test_equals_a_full_comparison(spark):
    random.seed(8)
    centres = [random.getrandbits(64) for _ in range(20)]
    codes = [random.choice(centres) ^ sum(1 << random.randrange(64) for _ in range(random.randint(0, 9))) for _ in range(900)]
    codes[100:400] = [codes[0]] * 300
    rows = [(i, (c % (1 << 64)) - (1 << 64) * (c >> 63 & 1)) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, rows[5], (None, 3), (2000, None)], "id long, code long")
    found = {}
    for r in nearest_codes(table, table.where("id % 100 = 0"), k=7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.distance, r.id))
    assert len(found) == 9
    for query, hits in found.items():
        ranked = sorted((((rows[query][1] ^ c) % (1 << 64)).bit_count(), i) for i, c in rows)[:7]
        assert sorted(hits) == [(n + 1, *x) for n, x in enumerate(ranked)]


def test_few_rows(spark):
    table = spark.createDataFrame([(1, 5), (2, -1)], "id long, code long")
    assert {(r.id, r.distance) for r in nearest_codes(table, table.where("id = 1"), k=10).collect()} == {(1, 0), (2, 62)}
    assert nearest_codes(table.limit(0), table, k=3).count() == 0


def test_sign_codes(spark):
    vectors = [([1.0, -1.0, 0.5],), ([None, float("nan"), 2.0],), (None,), ([],), ([1.0] * 64,)]
    rows = spark.createDataFrame(vectors, "v array<double>").select(sign_code(F.col("v")).alias("c"))
    assert [r.c for r in rows.collect()] == [5, 4, None, None, -1]


def test_longer_vectors_are_refused(spark):
    rows = spark.createDataFrame([([1.0] * 65,)], "v array<double>")
    with pytest.raises(Exception, match="more than 64 numbers"):
        rows.select(sign_code(F.col("v"))).collect()
