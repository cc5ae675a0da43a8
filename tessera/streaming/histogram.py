"""Running colour histogram over pixel text arriving as files.

The stream reads new text files from a folder, parses each line leniently
and keeps per-(channel, intensity) counts in Spark's state store, which is
saved in the query's checkpoint folder; a restarted query resumes from it,
so no line is lost or counted twice.

After every micro-batch the full, updated histogram is published as a new
Parquet version ``{output}/batch={id}``.  A version is written to an
attempt folder and renamed into place once complete, and an existing
version is never rewritten, so readers always see whole histograms and
replaying a batch after a restart is harmless.  The state holds at most
one row per bin (3 x 65,537 for 16-bit channels), whatever the stream size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.histogram import color_histogram
from tessera.sources.text import parse_delimited

PIXEL_SCHEMA = (("red", "smallint"), ("green", "smallint"), ("blue", "smallint"))


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def published_versions(spark: SparkSession, output: str) -> list[int]:
    """Batch ids of the complete histogram versions under ``output``."""
    root, fs = _fs(spark, output)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and "." not in name:
            ids.append(int(name[len("batch="):]))
    return sorted(ids)


def latest_histogram(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published histogram."""
    versions = published_versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"no histogram published under {output}")
    return spark.read.parquet(f"{output.rstrip('/')}/batch={versions[-1]}")


def publisher(output: str):
    """A function that publishes the table of a batch as a version of its own."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{output.rstrip('/')}/batch={batch_id}"
        dst, fs = _fs(spark, target)
        if fs.exists(dst):
            return
        attempt = f"{target}.attempt-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(attempt)
        src, _ = _fs(spark, attempt)
        if not fs.rename(src, dst) and not fs.exists(dst):
            raise RuntimeError(f"could not publish {target}")

    return publish


def run_color_histogram_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file now in ``source_dir`` and return the latest
    histogram.  Rerunning with the same ``checkpoint`` only reads new files.

    Runs with the available-now trigger: all pending files are consumed in
    micro-batches of ``files_per_batch`` files, then the query stops."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(source_dir).select(F.regexp_replace("value", "\r\\z", "").alias("value"))
    pixels = parse_delimited(lines, PIXEL_SCHEMA, mode="lenient")
    query = (
        color_histogram(pixels)
        .writeStream.outputMode("complete")
        .foreachBatch(publisher(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_histogram(spark, output)
