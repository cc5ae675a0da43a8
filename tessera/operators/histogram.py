"""Colour histograms: pixel counts per (channel, intensity).

Channels are numbered from 1 in column order (1 red, 2 green, 3 blue).
The result is sparse - unseen intensities get no row - and NULL is a bin
of its own.  Nothing is clamped to 0-255: any 16-bit value is counted.

All three channels are counted from one scan: each pixel is unpivoted
into three (channel, intensity) rows and a single grouped count follows.
Spark plans that as a partial aggregate inside each scan task and a final
one after the shuffle, so at most (distinct bins x tasks) rows cross the
network no matter how many pixels there are or how hot one colour is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Colour columns in channel order: channel 1 is red, 2 green, 3 blue.
CHANNELS = ("red", "green", "blue")
KEY = ("channel", "intensity")


def unpivot_channels(df: DataFrame, cols: Sequence[str] = CHANNELS) -> DataFrame:
    """Each input row becomes one ``(channel, intensity)`` row per column,
    channels numbered from 1; NULL values give NULL intensities."""
    exploded = df.select(F.posexplode(F.array(*[F.col(c).cast("smallint") for c in cols])))
    return exploded.select(
        (F.col("pos") + 1).cast("smallint").alias("channel"),
        F.col("col").alias("intensity"),
    )


def color_histogram(df: DataFrame, cols: Sequence[str] = CHANNELS) -> DataFrame:
    """``(channel, intensity, count)`` for all channels in one result."""
    return (
        unpivot_channels(df, cols)
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def channel_histogram(df: DataFrame, col: str, channel: int) -> DataFrame:
    """Grouped count of one column, tagged with its channel number."""
    return df.groupBy(F.col(col).cast("smallint").alias("intensity")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.lit(channel).cast("smallint").alias("channel"), "intensity", "count")


def merge_histograms(*parts: DataFrame) -> DataFrame:
    """Sum partial histograms of separate batches per (channel, intensity)."""
    if not parts:
        raise ValueError("merge_histograms needs at least one histogram")
    union = parts[0].select(*KEY, "count")
    for p in parts[1:]:
        union = union.unionByName(p.select(*KEY, "count"))
    return union.groupBy(*KEY).agg(F.sum("count").cast("bigint").alias("count"))


def rank_by_frequency(hist: DataFrame) -> DataFrame:
    """Add ``rank``: position within the channel, most frequent first, ties
    by intensity ascending with NULL last.

    A histogram has at most 65,537 bins per channel (16-bit values plus
    NULL), so the per-channel window is bounded whatever the pixel count."""
    w = Window.partitionBy("channel").orderBy(F.desc("count"), F.asc_nulls_last("intensity"))
    return hist.withColumn("rank", F.row_number().over(w))


def order_histogram(hist: DataFrame, by: str = "key") -> DataFrame:
    """Sort by (channel, intensity), or by frequency within each channel."""
    if by == "key":
        return hist.orderBy("channel", "intensity")
    if by == "frequency":
        return hist.orderBy("channel", F.desc("count"), F.asc_nulls_last("intensity"))
    raise ValueError(f"unknown order {by!r}")


def approx_distinct_colors(df: DataFrame, cols: Sequence[str] = CHANNELS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct colour triples among rows with no
    NULL channel.  The three 16-bit values are packed into one long, so the
    sketch hashes a single primitive per row; the estimate depends only on
    the set of values, never on row order or repeats."""
    packed = None
    for c in cols:
        v = F.col(c).cast("int").bitwiseAND(F.lit(0xFFFF)).cast("bigint")
        packed = v if packed is None else F.shiftleft(packed, 16).bitwiseOR(v)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete).agg(
        F.approx_count_distinct(packed, rsd=rsd).cast("double").alias("distinct_colors")
    )


def approx_channel_quantiles(
    df: DataFrame,
    cols: Sequence[str] = CHANNELS,
    probabilities: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("q50", "q90"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of each channel's non-NULL values.

    One global aggregate computes all channels' sketches in a single scan
    (rank error about 1/accuracy); the returned values occur in the data."""
    probs = list(probabilities)
    aggs = [F.percentile_approx(F.col(c), probs, accuracy).alias(f"__q{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    per_channel = F.array(
        *[
            F.struct(F.lit(i + 1).cast("smallint").alias("channel"), F.col(f"__q{i}").alias("q"))
            for i in range(len(cols))
        ]
    )
    out = row.select(F.inline(per_channel))
    return out.select(
        "channel", *[F.col("q")[j].cast("smallint").alias(name) for j, name in enumerate(names)]
    )


def channel_summary(hist: DataFrame, low: int = 0, high: int = 255) -> DataFrame:
    """Data-quality report per channel from a colour histogram: rows, NULL
    values, values outside ``low``..``high``, distinct non-NULL values and
    the smallest and largest value.  Works on the (bounded) histogram, so
    the pixel table is scanned once, by the histogram itself."""
    v = F.col("intensity")
    out = v.isNotNull() & ((v < F.lit(low)) | (v > F.lit(high)))
    return hist.groupBy("channel").agg(
        F.sum("count").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(out, F.col("count"))), F.lit(0)).cast("bigint").alias("out_of_range"),
        F.count(v).alias("distinct_values"),
        F.min(v).alias("min_intensity"),
        F.max(v).alias("max_intensity"),
    )
