"""Stored summaries against sorted values."""

import bisect
import random

from tessera.plans.quantiles import batch_quantiles, replace_batch


def test_batches_alone_and_together(spark, scratch):
    rng = random.Random(1)
    batches = {b: [(rng.choice([255, rng.randrange(256)]), int(rng.gauss(0, 900)), None) for _ in range(n)] for b, n in ((1, 30_000), (2, 7_000), (3, 1))}
    schema = "red smallint, green smallint, blue smallint"
    # Batch 1 comes again after wrong rows under its number.
    for b, rows in ((1, batches[2]), (2, batches[2]), (3, batches[3]), (1, batches[1])):
        stored = replace_batch(spark, f"{scratch}/summaries", b, spark.createDataFrame(rows, schema))
    found = {(r.batch, r.channel): r for r in batch_quantiles(stored).collect()}
    assert found.keys() == {(b, c) for b in range(4) for c in (1, 2)}
    batches[0] = sum(batches.values(), [])
    for (batch, channel), row in found.items():
        values = sorted(pixel[channel - 1] for pixel in batches[batch])
        n = len(values)
        assert row["count"] == n
        for share, value in ((0.5, row.q50), (0.9, row.q90)):
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert low <= high and low - 0.005 * n - 1 <= share * n <= high + 0.005 * n + 1


def test_no_pixels(spark, scratch):
    none = spark.createDataFrame([], "red smallint, green smallint, blue smallint")
    assert batch_quantiles(replace_batch(spark, f"{scratch}/none", 1, none)).count() == 0
