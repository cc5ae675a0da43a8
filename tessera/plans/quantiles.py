"""Stored intensity summaries of pixel batches.

The table holds one quantile sketch for each batch and channel.  Sketches have
a bounded size and can be merged, so questions about one batch or all together
are answered from the table, without the pixels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import fresh_dir
from tessera.operators.histogram import unpivot_channels
from tessera.operators.states import materialize
from tessera.plans.histograms import commit_version, lenient_pixel_lines, pixels, table_versions

#: Size parameter of the sketches (Karnin, Lang and Liberty, 2016).  A rank is
#: off by about 0.3 % of the values, below 0.5 % with near certainty.
SKETCH_SIZE = 1000


def channel_sketches(colors: DataFrame) -> DataFrame:
    """``(channel, sketch)`` of each channel with values."""
    values = unpivot_channels(colors).where("intensity is not null")
    return values.groupBy("channel").agg(F.kll_sketch_agg_bigint(F.col("intensity").cast("bigint"), SKETCH_SIZE).alias("sketch"))


def replace_batch(spark: SparkSession, table: str, batch: int, colors: DataFrame) -> DataFrame:
    """Store the summary of a batch of pixels, in place of the one that the
    batch had before; returns the whole table ``(batch, channel, sketch)``.

    Each delivery writes a new version of the table.  If another one commits
    first, this one starts again from the version that the other left."""
    table = table.rstrip("/")
    new = materialize(channel_sketches(colors).select(F.lit(batch).alias("batch"), "channel", "sketch"))
    while True:
        versions = table_versions(spark, table)
        rows = new
        for _, _, folder in versions[-1:]:
            rows = new.unionByName(spark.read.parquet(f"{table}/{folder}").where(F.col("batch") != batch))
        folder = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(f"{table}/{folder}")
        if commit_version(spark, table, versions[-1][0] + 1 if versions else 1, f"delivery{uuid.uuid4().hex}", folder):
            return spark.read.parquet(f"{table}/{folder}")


def batch_quantiles(sketches: DataFrame) -> DataFrame:
    """``(batch, channel, count, q50, q90)`` of each batch and, as batch 0, of
    all together, from the stored summaries alone."""
    together = sketches.groupBy("channel").agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    every = sketches.unionByName(together.select(F.lit(0).alias("batch"), "channel", "sketch"))
    return every.select(
        "batch",
        "channel",
        F.kll_sketch_get_n_bigint("sketch").alias("count"),
        *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q / 100)).cast("smallint").alias(f"q{q}") for q in (50, 90)),
    )


def pixel_batch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile per batch: the typed pixels, the parsed pixel
    text, and the typed pixels delivered again."""
    table = fresh_dir(spark, "quantile-table")
    for batch, colors in ((1, pixels), (2, lenient_pixel_lines), (1, pixels)):
        stored = replace_batch(spark, table, batch, colors(spark, data_dir))
    return batch_quantiles(stored)
