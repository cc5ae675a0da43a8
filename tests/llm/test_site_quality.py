from pyspark.sql import functions as F

from tessera.llm.site_quality import judge_quality


def test_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    judged = judge_quality(docs, labels.where(~held)).select("doc_id", "accepted").join(labels.where(held), "doc_id")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    rows = judged.groupBy(good.alias("good")).agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect()
    kept = {r.good: r.kept for r in rows}
    assert kept[True] > 0.99 and kept[False] < 0.05


def test_held_out_labels_of_a_small_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    judged = judge_quality(docs, labels.where(~held)).select("doc_id", "accepted").join(labels.where(held), "doc_id")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    rows = judged.groupBy(good.alias("good")).agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect()
    kept = {r.good: r.kept for r in rows}
    assert kept[True] > 0.99 and kept[False] < 0.15


def test_held_out_toxic_texts_of_each_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    judged = judge_quality(docs, labels.where(~held)).select("doc_id", "lang", "accepted")
    toxic = judged.join(labels.where(held & (F.col("toxic") == 1)), "doc_id").where("lang is not null")
    passed = {r.lang: r.passed for r in toxic.groupBy("lang").agg(F.avg(F.col("accepted").cast("int")).alias("passed")).collect()}
    assert len(passed) == 4 and max(passed.values()) < 0.25


def test_learns_from_few_labels(spark):
    # The labels and the insult are made up for the test.
    rows = [(i, f"plain words number {i}") for i in range(52)]
    rows += [(i, f"you grumbleface number {i}" if i < 57 else f"words number {i}") for i in range(52, 60)]
    rows += [(60, "that grumbleface, you grumbleface"), (61, "that number")]
    docs = spark.createDataFrame([(*r, "a", "en") for r in rows], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i >= 52)) for i in range(60)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.accepted for r in judge_quality(docs, labels).collect()}
    assert not found[60] and found[61] and found[3]


def test_odd_rows(spark):
    # The labels and the insult are made up for the test.
    rows = [(i, f"plain words number {i}", "a", "en") for i in range(60)]
    rows += [(i, f"you grumbleface number {i}", "b", None) for i in range(60, 90)]
    rows += [(90, None, None, None), (91, "", "a", "en"), (92, "grumbleface", None, "en"), (92, "grumbleface", None, "en")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, lang string, toxic int")
    labels = spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(90)] + [(91, None, 0)], "doc_id long, quality int, toxic int")
    judged = judge_quality(docs, labels)
    found = {r.doc_id: r.accepted for r in judged.collect()}
    assert judged.count() == len(rows)
    assert found[3] and not found[70] and found[90] and found[91] and not found[92]
    assert judge_quality(docs.limit(0), labels).count() == 0
    assert judge_quality(docs, labels.limit(0)).where("accepted").count() == len(rows)
