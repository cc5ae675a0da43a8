import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.histogram import (
    approx_channel_quantiles,
    approx_distinct_colors,
    channel_histogram,
    color_histogram,
    merge_histograms,
    rank_by_frequency,
    unpivot_channels,
)

PIXELS = "red SMALLINT, green SMALLINT, blue SMALLINT"


def _key(row):
    return tuple((x is None, x or 0) for x in row)


def hist_set(df):
    return sorted(((r["channel"], r["intensity"], r["count"]) for r in df.collect()), key=_key)


def brute_histogram(rows):
    c = Counter()
    for row in rows:
        for ch, v in enumerate(row, start=1):
            c[(ch, v)] += 1
    return c


def test_sparse_histogram(spark):
    df = spark.createDataFrame([(0, 0, 255), (0, 7, 255)], PIXELS)
    assert hist_set(color_histogram(df)) == [(1, 0, 2), (2, 0, 1), (2, 7, 1), (3, 255, 2)]


def test_counts_above_sixteen_bits(spark):
    df = spark.range(70_000).select(F.lit(5).cast("smallint").alias("red"), F.lit(6).cast("smallint").alias("green"),
                                    F.lit(7).cast("smallint").alias("blue"))
    assert hist_set(color_histogram(df)) == [(1, 5, 70_000), (2, 6, 70_000), (3, 7, 70_000)]


def test_out_of_range_and_null_bins(spark):
    df = spark.createDataFrame([(300, -1, 0), (None, -1, None), (None, 4095, 0)], PIXELS)
    got = {(c, i): n for c, i, n in [(r[0], r[1], r[2]) for r in color_histogram(df).collect()]}
    assert got == {(1, 300): 1, (1, None): 2, (2, -1): 2, (2, 4095): 1, (3, 0): 2, (3, None): 1}


def test_random_pixels_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        row = tuple(rng.choice([None, 0, 255, 256, -128] + list(range(10))) for _ in range(3))
        rows.append(row)
    rows += [rows[0]] * 50  # repeated rows all count
    df = spark.createDataFrame(rows, PIXELS)
    got = {(r[0], r[1]): r[2] for r in color_histogram(df).collect()}
    assert got == dict(brute_histogram(rows))
    totals = Counter()
    for (ch, _), n in got.items():
        totals[ch] += n
    assert set(totals.values()) == {len(rows)}


def test_unpivot_channels(spark):
    df = spark.createDataFrame([(1, None, 3), (1, None, 3)], PIXELS)
    got = sorted(unpivot_channels(df).collect(), key=str)
    assert len(got) == 6
    assert Counter((r[0], r[1]) for r in got) == {(1, 1): 2, (2, None): 2, (3, 3): 2}


def test_channel_histogram_equals_channel_rows(spark):
    rng = random.Random(3)
    rows = [tuple(rng.choice([None, 1, 2, 3]) for _ in range(3)) for _ in range(500)]
    df = spark.createDataFrame(rows, PIXELS)
    full = [r for r in hist_set(color_histogram(df)) if r[0] == 2]
    assert hist_set(channel_histogram(df, "green", 2)) == full


def test_merge_of_split_equals_whole(spark):
    rng = random.Random(11)
    rows = [tuple(rng.choice([None, 1, 2, 3, 300]) for _ in range(3)) for _ in range(800)]
    df = spark.createDataFrame(rows, PIXELS)
    a, b = df.randomSplit([0.3, 0.7], seed=1)
    merged = merge_histograms(color_histogram(a), color_histogram(b))
    assert hist_set(merged) == hist_set(color_histogram(df))


def test_rank_by_frequency_ties_and_null(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (None, 2, 1), (5, 2, 2), (5, 3, 2), (5, 3, 2)], PIXELS)
    ranked = {(r["channel"], r["intensity"]): r["rank"] for r in rank_by_frequency(color_histogram(df)).collect()}
    # red: 5 x3 first; then 1, 2 and NULL with one each, NULL last
    assert ranked[(1, 5)] == 1 and ranked[(1, 1)] == 2 and ranked[(1, 2)] == 3 and ranked[(1, None)] == 4
    assert ranked[(2, 1)] == 1 and ranked[(2, 2)] == 2 and ranked[(2, 3)] == 3
    assert ranked[(3, 1)] == 1 and ranked[(3, 2)] == 2


def test_approx_distinct_within_five_percent(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(300), rng.randrange(300), rng.randrange(4)) for _ in range(40_000)]
    rows += [(None, 1, 1), (1, None, 1)]
    exact = len({r for r in rows if None not in r})
    df = spark.createDataFrame(rows, PIXELS)
    est = approx_distinct_colors(df).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    doubled = approx_distinct_colors(df.unionByName(df)).first()[0]
    assert doubled == est


def test_approx_quantiles_rank_bounds(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(256), rng.choice([None, 10, 20, 30]), rng.randrange(1000)) for _ in range(20_000)]
    df = spark.createDataFrame(rows, PIXELS)
    got = {r["channel"]: (r["q50"], r["q90"]) for r in approx_channel_quantiles(df).collect()}
    for ch in (1, 2, 3):
        values = sorted(r[ch - 1] for r in rows if r[ch - 1] is not None)
        n = len(values)
        for q, p in zip(got[ch], (0.5, 0.9)):
            assert q in values
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n
        assert got[ch][0] <= got[ch][1]


def test_histogram_plan_has_one_scan_one_exchange_no_python(spark, tmp_path):
    path = str(tmp_path / "px")
    spark.createDataFrame([(1, 2, 3)], PIXELS).write.parquet(path)
    plan = color_histogram(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_order_histogram(spark):
    from tessera.operators.histogram import order_histogram

    df = spark.createDataFrame([(3, 1, 1), (1, 1, 1), (1, 2, 2), (None, 2, 2)], PIXELS)
    hist = color_histogram(df)
    by_key = [(r["channel"], r["intensity"]) for r in order_histogram(hist, "key").collect()]
    assert by_key[:3] == [(1, None), (1, 1), (1, 3)]
    by_freq = [(r["channel"], r["intensity"], r["count"]) for r in order_histogram(hist, "frequency").collect()]
    assert by_freq[:3] == [(1, 1, 2), (1, 3, 1), (1, None, 1)]
    assert [r[0] for r in by_freq] == sorted(r[0] for r in by_freq)
