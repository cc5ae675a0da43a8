"""Recolouring of images given as pixel rows ``(red, green, blue)``."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import fresh_dir
from tessera.operators.histogram import CHANNELS, color_histogram


def equalize(pixels: DataFrame) -> DataFrame:
    """Spread each channel's intensities evenly over 0 to 255.

    A value becomes 255 times the share of pixels at or below it, those of the
    smallest value not counted, rounded half up.  NULLs and values outside 0
    to 255 neither count nor change, nor does a channel of one value.  The
    histogram has at most 256 such bins a channel; they enter the single scan
    that recolours the pixels as three literal arrays, without a join."""
    bins = color_histogram(pixels).where("intensity between 0 and 255")
    by_channel = Window.partitionBy("channel")
    bins = bins.select(
        "channel",
        "intensity",
        F.sum("count").over(by_channel.orderBy("intensity")).alias("below"),
        F.first("count").over(by_channel.orderBy("intensity")).alias("least"),
        F.sum("count").over(by_channel).alias("all"),
    ).where("all > least")
    spread = F.expr("(510 * (below - least) + (all - least)) div (2 * (all - least))")
    table = [list(range(256)) for _ in CHANNELS]
    for row in bins.select("channel", "intensity", spread.alias("new")).collect():
        table[row["channel"] - 1][row["intensity"]] = row["new"]

    def changed(channel: str, values: list[int]) -> Column:
        old = F.col(channel)
        new = F.get(F.lit(values).cast("array<smallint>"), old.cast("int"))
        return F.when(old.between(0, 255), new).otherwise(old).cast("smallint").alias(channel)

    return pixels.select(*(changed(c, values) for c, values in zip(CHANNELS, table)))


def reduce_palette(pixels: DataFrame, output: str, size: int = 256) -> DataFrame:
    """Recolour every pixel with the nearest of the ``size`` most frequent
    colours and write the pixels to ``output`` as Parquet.

    Returns the palette ``(rank, red, green, blue, pixels, assigned)``: rows of
    exactly that colour and rows recoloured with it.  Ties in frequency go to
    the smaller red, then green, then blue, ties in distance to the lower rank.
    Pixels with a NULL are left out.  Distances are taken once for each
    different colour, not for each pixel."""
    spark = pixels.sparkSession
    known = pixels.select(*CHANNELS).na.drop()
    colors = known.groupBy(*CHANNELS).agg(F.count(F.lit(1)).alias("pixels"))
    palette = colors.orderBy(F.desc("pixels"), *CHANNELS).limit(size).collect()
    if not palette:
        known.write.parquet(output)
        return spark.createDataFrame([], PALETTE_SCHEMA)
    shades = np.array([[row[c] for c in CHANNELS] for row in palette], dtype=np.int64)

    @F.pandas_udf("int")
    def nearest_shade(red: pd.Series, green: pd.Series, blue: pd.Series) -> pd.Series:
        channels = (v.to_numpy(np.int64)[:, None] for v in (red, green, blue))
        # The first of several least distances has the lowest rank.
        return pd.Series(sum((v - shades[:, i]) ** 2 for i, v in enumerate(channels)).argmin(axis=1) + 1)

    assignment = fresh_dir(spark, "nearest-shades")
    colors.withColumn("rank", nearest_shade(*CHANNELS)).write.parquet(assignment)
    nearest = spark.read.parquet(assignment)
    new = [F.get(F.lit(shades[:, i].tolist()), F.col("rank") - 1).cast("smallint").alias(c) for i, c in enumerate(CHANNELS)]
    known.join(nearest.drop("pixels"), list(CHANNELS)).select(*new).write.parquet(output)
    ranked = [(i, *row) for i, row in enumerate(palette, 1)]
    entries = spark.createDataFrame(ranked, PALETTE_SCHEMA.rpartition(",")[0])
    return entries.join(nearest.groupBy("rank").agg(F.sum("pixels").alias("assigned")), "rank")


PALETTE_SCHEMA = "rank INT, red SMALLINT, green SMALLINT, blue SMALLINT, pixels BIGINT, assigned BIGINT"
