"""The corpus pipeline as a chain, on small tables with one kind of document for
each stage to act on."""

import os
import random

import pytest

import corpus_pipeline

# Made-up words, credentials, insult and labels.
SECRET = 'password = "hunter2hunter2"'
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "a", "of", "river", "house", "morning", "bread", "window"]) + rng.choice(["", "", "s", "side"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(i) for i in range(80)}
    texts |= {100 + i: prose(100 + i) + " you grumbleface" for i in range(30)}
    texts |= {200: "too short", 201: "", 202: None}
    texts |= {300: prose(300).upper(), 301: prose(3).title(), 302: prose(3)}
    texts |= {400: prose(400) + " " + SECRET + " " + prose(401)}
    rows = [(i, text, "en", f"s{i % 7}" if i % 11 else None, len(text or "")) for i, text in texts.items()]
    rows.append(rows[5])
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 1, 1) for i in range(25)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_each_stage_acts_on_what_is_left(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    clean = [*range(80), 400]
    judged, ruled, single, masked = left
    assert judged == sorted([*clean, 5, 200, 201, 202, 300, 301, 302])
    assert ruled == sorted([*clean, 5, 301, 302])
    # Rows that repeat an id are one document, so both rows of 5 stay.
    assert single == masked == sorted([*clean, 5])
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert "hunter2" not in texts[400][0] and texts[400][0].startswith(prose(400))
    assert texts[7][0] == prose(7) and all(len(text) == n for text, n in texts.values())


def test_whole_run_packs_every_kept_document(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert sorted({r.doc_id for r in packed}) == [*range(80), 400]
    assert min(r.n_tokens for r in packed) > 20


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(tables, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
