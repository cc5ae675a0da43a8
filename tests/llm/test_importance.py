import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tessera.llm import importance, queries


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_resample(docs, target, percent=5):
    """(id, features, weight, score, rank) of every (id, text), ids unique."""
    found = {name: plain_features(text) for name, text in docs}
    source = Counter(b for _, buckets in found.values() for b in buckets)
    wanted = Counter(b for text in target for b in plain_features(text)[1])
    s_all, t_all = source.total(), wanted.total()
    rows = {}
    for name, (_, buckets) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        rows[name] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long = sorted((name for name in found if found[name][0] >= 20), key=lambda name: (-rows[name][2], name))
    ranks = {name: i + 1 for i, name in enumerate(long[: percent * len(long) // 100])}
    return sorted((name, *row, ranks.get(name)) for name, row in rows.items())


def made_up_texts(n):
    random.seed(5)
    words = ["Über", "the", "THE", "x1", "語", "a-b", "é", "it's", " ", "end.", "\n"]
    return ["", None, "one", "TWO words", *(" ".join(random.choices(words, k=random.choice([3, 19, 25, 90]))) for _ in range(n))]


def test_features_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(t or "" for t in made_up_texts(50))
    monkeypatch.setattr(importance, "BLOCK", 40)
    blocks = list(importance.feature_buckets(text.encode()))
    assert len(blocks) > 20
    assert sum(n for n, _ in blocks) == plain_features(text)[0]
    assert sorted(np.concatenate([b for _, b in blocks]).tolist()) == sorted(plain_features(text)[1])


def test_whole_tables_equal_a_plain_count(spark, scratch):
    docs = list(enumerate(made_up_texts(600)))
    target = ["the end the end. Über", None, ""]
    # A column named like one of the result's must not get in the way.
    spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = queries.resampled_documents(spark, scratch)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_resample(docs, target)


def test_repeated_rows_and_null_ids_fill_the_draw_exactly(spark):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(7, text)] * 40 + [(None, text)] * 40 + [(8, "short")] * 20, "doc_id long, text string")
    rows = importance.resample(docs, docs, percent=50).collect()
    assert len(rows) == 100
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 41))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    one = spark.createDataFrame([("a", " ".join(map(str, range(40))))], "doc_id string, text string")
    assert importance.resample(none, one).count() == 0
    assert [r["rank"] for r in importance.resample(one, none, percent=100).collect()] == [1]


def test_drawn_documents_are_like_the_target(spark):
    random.seed(1)
    kinds = [[f"w{i}" for i in range(100)], [f"v{i}" for i in range(100)]]
    docs = spark.createDataFrame([(i, " ".join(random.choices(kinds[i % 10 == 0], k=30))) for i in range(1000)], "doc_id long, text string")
    target = spark.createDataFrame([(" ".join(random.choices(kinds[1], k=500)),)], "text string")
    drawn = [r.doc_id for r in importance.resample(docs, target, percent=8).collect() if r["rank"]]
    assert len(drawn) == 80 and sum(i % 10 == 0 for i in drawn) > 70
