"""Histogram jobs over the ``pixels`` and ``pixel_lines`` tables and over
pixel text files.

``pixels`` holds typed ``(red, green, blue)`` rows; ``pixel_lines`` holds
raw ``red,green,blue`` text lines, some of them dirty.
"""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import fresh_dir, table_path
from tessera.functions.formatting import join_fields, key_value_line
from tessera.operators.histogram import (
    CHANNELS,
    KEY,
    approx_channel_quantiles,
    approx_distinct_colors,
    channel_histogram,
    channel_summary,
    color_histogram,
    merge_histograms,
    rank_by_frequency,
    unpivot_channels,
)
from tessera.operators.recolor import equalize, reduce_palette
from tessera.sources.sinks import write_key_value, write_lines
from tessera.sources.tables import create_text_table, drop_table, load_table, run_sql
from tessera.sources.text import parse_delimited, read_delimited, read_lines, validate_delimited

PIXEL_SCHEMA = (("red", "smallint"), ("green", "smallint"), ("blue", "smallint"))
LOG = logging.getLogger(__name__)

# Grouped count of one colour column, with the table, the column and the
# channel number bound as run-time parameters.
CHANNEL_COUNT_SQL = """
SELECT CAST(:channel AS SMALLINT) AS channel,
       CAST(IDENTIFIER(:column) AS SMALLINT) AS intensity,
       COUNT(1) AS count
FROM IDENTIFIER(:table)
GROUP BY IDENTIFIER(:column)
"""


# Grouped count of every colour column of a pixel table in one scan: each
# row is unpivoted into (channel, intensity) rows, channels numbered from 1.
CHANNEL_HISTOGRAMS_SQL = """
SELECT CAST(p.pos + 1 AS SMALLINT) AS channel, p.intensity, COUNT(1) AS count
FROM IDENTIFIER(:table)
LATERAL VIEW posexplode(array(red, green, blue)) p AS pos, intensity
GROUP BY p.pos, p.intensity
"""


def pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "pixels"))


def pixel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "pixel_lines"))


def lenient_pixels(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Pixel text parsed leniently: bad or missing fields are NULL."""
    return parse_delimited(lines, PIXEL_SCHEMA, mode="lenient", line_col=line_col)


# ---------------------------------------------------------------- tables


def pixel_color_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (channel, intensity) of every ``pixels`` row."""
    return color_histogram(pixels(spark, data_dir))


def pixel_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pixel as three (channel, intensity) rows."""
    return unpivot_channels(pixels(spark, data_dir))


def green_channel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped count of the green column, tagged channel 2."""
    return channel_histogram(pixels(spark, data_dir), "green", 2)


def pixel_histogram_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour histogram with each channel's bins ranked by frequency."""
    return rank_by_frequency(color_histogram(pixels(spark, data_dir)))


def channel_histogram_sql(spark: SparkSession, table: str, column: str, channel: int) -> DataFrame:
    """Run :data:`CHANNEL_COUNT_SQL` with the given bindings."""
    return run_sql(spark, CHANNEL_COUNT_SQL, {"table": table, "column": column, "channel": channel})


def blue_channel_histogram_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameterised channel count, bound to pixels, blue, channel 3."""
    pixels(spark, data_dir).createOrReplaceTempView("pixels")
    return channel_histogram_sql(spark, "pixels", "blue", 3)


def pixel_distinct_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct complete colour triples."""
    return approx_distinct_colors(pixels(spark, data_dir))


def pixel_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each channel."""
    return approx_channel_quantiles(pixels(spark, data_dir))


def pixel_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel rows, NULLs, values outside 0-255, distinct values, range."""
    return channel_summary(color_histogram(pixels(spark, data_dir)))


def histogram_lines(hist: DataFrame) -> DataFrame:
    """``line``: 'channel intensity<TAB>count', NULL intensity as empty."""
    return hist.select(key_value_line(["channel", "intensity"], "count").alias("line"))


def write_histogram_lines(hist: DataFrame, path: str) -> None:
    """Key-value lines ordered by channel, then intensity."""
    write_key_value(hist, path, ["channel", "intensity"], "count", order_by=list(KEY))


def pixel_histogram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the colour histogram as ordered key-value text and returns the
    written lines."""
    out = fresh_dir(spark, "histogram-lines")
    write_histogram_lines(pixel_color_histogram(spark, data_dir), out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def lenient_pixel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pixel_lines`` parsed leniently into typed pixels, one row per line."""
    return lenient_pixels(pixel_lines(spark, data_dir))


def untyped_pixel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pixel_lines`` cut into the first three fields as text."""
    schema = (("f1", "string"), ("f2", "string"), ("f3", "string"))
    return parse_delimited(pixel_lines(spark, data_dir), schema, mode="untyped", line_col="line")


def merged_pixel_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the typed pixels merged with that of the parsed text."""
    typed = color_histogram(pixels(spark, data_dir))
    parsed = color_histogram(lenient_pixel_lines(spark, data_dir))
    return merge_histograms(typed, parsed)


# ---------------------------------------------------------------- quarantine


def quarantine_lines(lines: DataFrame, output: str, line_col: str = "line") -> tuple[DataFrame, DataFrame, dict]:
    """Split pixel text into parsed rows and a quarantine of bad lines.

    One scan of the input writes both to ``output`` (Parquet, partitioned
    by ``status``): valid rows as ``(red, green, blue)`` and invalid lines
    unchanged with a ``reason``.  Returns the valid rows, the quarantine and
    the count of each, read back from the written table."""
    tagged = validate_delimited(lines, PIXEL_SCHEMA, line_col=line_col)
    out = tagged.select(
        F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
        *[F.col(c) for c, _ in PIXEL_SCHEMA],
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        "reason",
    )
    out.write.partitionBy("status").parquet(output)
    spark = lines.sparkSession
    stored = spark.read.parquet(output)
    valid = stored.where(F.col("status") == "valid").select(*[c for c, _ in PIXEL_SCHEMA])
    quarantine = stored.where(F.col("status") == "quarantine").select("line", "reason")
    counts = {r["status"]: r["n"] for r in stored.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    return valid, quarantine, {"valid": counts.get("valid", 0), "quarantine": counts.get("quarantine", 0)}


def quarantined_pixel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``pixel_lines`` rows; bad lines go to a quarantine table."""
    valid, _, counts = quarantine_lines(pixel_lines(spark, data_dir), fresh_dir(spark, "pixel-quarantine"))
    LOG.info("pixel lines: %(valid)d valid, %(quarantine)d quarantined", counts)
    return valid


# ---------------------------------------------------------------- file jobs


def color_histogram_text_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Strict scan of pixel text (any unparsable line fails the job), one
    histogram, and 'channel intensity<TAB>count' lines ordered by key."""
    pixels_df = read_delimited(spark, input_path, PIXEL_SCHEMA, mode="strict")
    hist = color_histogram(pixels_df)
    write_histogram_lines(hist, output_path)
    return parse_histogram_lines(spark, output_path)


def parse_histogram_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read 'channel intensity<TAB>count' lines back into a histogram."""
    lines = read_lines(spark, path)
    key_val = F.split("value", "\t", 2)
    key = F.split(key_val[0], " ", 2)
    return lines.select(
        key[0].cast("smallint").alias("channel"),
        F.nullif(key[1], F.lit("")).cast("smallint").alias("intensity"),
        key_val[1].cast("bigint").alias("count"),
    )


def dataflow_histogram_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Lenient load, one grouped count per channel, union of the three, and
    'channel intensity count' lines (NULL as an empty field)."""
    px = read_delimited(spark, input_path, PIXEL_SCHEMA, mode="lenient")
    # The three per-channel counts and their union are one grouped count of
    # the unpivoted rows, so the input is scanned once, not three times.
    hist = color_histogram(px)
    write_lines(hist, output_path, join_fields(["channel", "intensity", "count"], " ").alias("value"))
    lines = read_lines(spark, output_path)
    fields = F.split("value", " ", -1)
    return lines.select(
        fields[0].cast("smallint").alias("channel"),
        F.nullif(fields[1], F.lit("")).cast("smallint").alias("intensity"),
        fields[2].cast("bigint").alias("count"),
    )


def load_pixel_table(spark: SparkSession, name: str, input_path: str, location: str) -> DataFrame:
    """Drop, create and load a comma-delimited text table of pixels."""
    drop_table(spark, name)
    create_text_table(spark, name, PIXEL_SCHEMA, location)
    load_table(spark, name, input_path)
    return spark.table(name)


def text_table_channel_histograms(
    spark: SparkSession, input_path: str, location: str, table: str = "pixels_text"
) -> list[DataFrame]:
    """Load pixel text into a text table, then count each channel's values
    with SQL; returns the three per-channel results.

    :data:`CHANNEL_HISTOGRAMS_SQL` counts all channels in one scan of the
    table; its result (at most 3 x 65,537 bins) is stored once under the
    checkpoint folder and each channel's result is read from there, so the
    table is not scanned three times."""
    load_pixel_table(spark, table, input_path, location)
    stored = fresh_dir(spark, "channel-histograms")
    run_sql(spark, CHANNEL_HISTOGRAMS_SQL, {"table": table}).write.parquet(stored)
    hist = spark.read.parquet(stored)
    return [hist.where(F.col("channel") == F.lit(i + 1)) for i in range(len(CHANNELS))]


def text_table_histogram_by_frequency(
    spark: SparkSession, input_path: str, location: str, table: str = "pixels_text"
) -> list[DataFrame]:
    """As :func:`text_table_channel_histograms`, each channel's bins ranked
    and ordered most frequent first."""
    parts = text_table_channel_histograms(spark, input_path, location, table)
    return [rank_by_frequency(p).orderBy("rank") for p in parts]


def text_table_reload(spark: SparkSession, input_path: str, location: str, table: str = "colors") -> DataFrame:
    """Drop, create and load a text table, then load it again: the second
    load replaces the first, so the table holds each line once."""
    load_pixel_table(spark, table, input_path, location)
    load_table(spark, table, input_path)
    return spark.table(table)


# ---------------------------------------------------------------- recolouring


def equalized_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pixels with each channel's contrast evened out."""
    return equalize(pixels(spark, data_dir))


def reduced_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 256 most frequent colours, with the pixels recoloured by each."""
    return reduce_palette(pixels(spark, data_dir), fresh_dir(spark, "recoloured-pixels"))


# ---------------------------------------------------------------- upsert


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def table_versions(spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
    """Number, batch and data folder of every committed version."""
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name[:1] == "v" and name[1:].isdigit():
            pointer = fs.open(status.getPath())
            found.append((int(name[1:]), *pointer.readUTF().split(" ")))
            pointer.close()
    return sorted(found)


def commit_version(spark: SparkSession, table: str, number: int, batch_id: str, folder: str) -> bool:
    """Make a written folder version ``number``; False if that number is taken.

    A version is a small file that names its batch and folder.  It is renamed
    into place by a call that refuses to replace an existing file."""
    draft, fs = _fs(spark, f"{table}/{folder}.pointer")
    out = fs.create(draft, False)
    out.writeUTF(f"{batch_id} {folder}")
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(draft, _fs(spark, f"{table}/v{number}")[0], no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def read_histogram_table(spark: SparkSession, table: str) -> DataFrame:
    """Current contents of a stored histogram table (empty if new)."""
    versions = table_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], "channel SMALLINT, intensity SMALLINT, count BIGINT")
    return spark.read.parquet(f"{table.rstrip('/')}/{versions[-1][2]}")


def upsert_histogram(spark: SparkSession, table: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch's histogram into the stored table: counts of existing
    bins grow, new bins are inserted.

    Each merge writes a new version that names its batch.  A batch id that is
    already in the table is skipped, so rerunning after a stop never counts a
    batch twice.  If another merge commits first, this one starts again from
    the version that the other left, so none is lost."""
    if not batch_id.replace("_", "").isalnum():
        raise ValueError("batch ids are letters, digits and underscores")
    table = table.rstrip("/")
    while True:
        versions = table_versions(spark, table)
        if any(merged == batch_id for _, merged, _ in versions):
            return read_histogram_table(spark, table)
        stored = [spark.read.parquet(f"{table}/{folder}") for _, _, folder in versions[-1:]]
        folder = f"data-{uuid.uuid4().hex}"
        merge_histograms(*stored, batch).write.parquet(f"{table}/{folder}")
        if commit_version(spark, table, versions[-1][0] + 1 if versions else 1, batch_id, folder):
            return spark.read.parquet(f"{table}/{folder}")


def upserted_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A histogram table fed the typed pixels, then the parsed pixel text."""
    table = fresh_dir(spark, "histogram-table")
    upsert_histogram(spark, table, color_histogram(pixels(spark, data_dir)), "pixels")
    return upsert_histogram(spark, table, color_histogram(lenient_pixel_lines(spark, data_dir)), "pixel_lines")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names; tests compare the jobs above with them.

# Lenient pixel text: split at commas, trim blanks, keep exact 16-bit integers.
LENIENT_PIXELS_SQL = """
SELECT {v1} AS red, {v2} AS green, {v3} AS blue
FROM (SELECT string_split(line, ',') AS f FROM pixel_lines)
""".format(
    **{
        f"v{i}": (
            f"CASE WHEN regexp_full_match(regexp_replace(f[{i}], '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'), '-?[0-9]+') "
            f"THEN TRY_CAST(regexp_replace(f[{i}], '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS SMALLINT) END"
        )
        for i in (1, 2, 3)
    }
)


def _histogram_sql(source: str) -> str:
    return f"""
WITH src AS ({source})
SELECT CAST(1 AS SMALLINT) AS channel, red AS intensity, COUNT(*) AS count FROM src GROUP BY red
UNION ALL SELECT CAST(2 AS SMALLINT), green, COUNT(*) FROM src GROUP BY green
UNION ALL SELECT CAST(3 AS SMALLINT), blue, COUNT(*) FROM src GROUP BY blue
"""


COLOR_HISTOGRAM_SQL = _histogram_sql("SELECT red, green, blue FROM pixels")

PIXEL_CHANNELS_SQL = """
SELECT CAST(1 AS SMALLINT) AS channel, red AS intensity FROM pixels
UNION ALL SELECT CAST(2 AS SMALLINT), green FROM pixels
UNION ALL SELECT CAST(3 AS SMALLINT), blue FROM pixels
"""

GREEN_HISTOGRAM_SQL = "SELECT CAST(2 AS SMALLINT) AS channel, green AS intensity, COUNT(*) AS count FROM pixels GROUP BY green"

BLUE_HISTOGRAM_SQL = "SELECT CAST(3 AS SMALLINT) AS channel, blue AS intensity, COUNT(*) AS count FROM pixels GROUP BY blue"


def _ranked_sql(hist_sql: str) -> str:
    return f"""
SELECT channel, intensity, count,
       CAST(ROW_NUMBER() OVER (PARTITION BY channel ORDER BY count DESC, intensity ASC NULLS LAST) AS INTEGER) AS rank
FROM ({hist_sql})
"""


HISTOGRAM_BY_FREQUENCY_SQL = _ranked_sql(COLOR_HISTOGRAM_SQL)

HISTOGRAM_LINES_SQL = f"""
SELECT CAST(channel AS VARCHAR) || ' ' || COALESCE(CAST(intensity AS VARCHAR), '') || chr(9) || CAST(count AS VARCHAR) AS line
FROM ({COLOR_HISTOGRAM_SQL})
"""

UNTYPED_PIXEL_LINES_SQL = """
SELECT NULLIF(f[1], '') AS f1, NULLIF(f[2], '') AS f2, NULLIF(f[3], '') AS f3
FROM (SELECT string_split(line, ',') AS f FROM pixel_lines)
"""

VALID_PIXEL_LINES_SQL = f"""
SELECT red, green, blue FROM ({LENIENT_PIXELS_SQL})
WHERE red IS NOT NULL AND green IS NOT NULL AND blue IS NOT NULL
"""

MERGED_HISTOGRAM_SQL = _histogram_sql(f"SELECT red, green, blue FROM pixels UNION ALL {LENIENT_PIXELS_SQL}")

CHANNEL_SUMMARY_SQL = """
SELECT CAST(channel AS SMALLINT) AS channel, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE v < 0 OR v > 255) AS out_of_range,
       COUNT(DISTINCT v) AS distinct_values, MIN(v) AS min_intensity, MAX(v) AS max_intensity
FROM (SELECT 1 AS channel, red AS v FROM pixels UNION ALL SELECT 2, green FROM pixels UNION ALL SELECT 3, blue FROM pixels)
GROUP BY channel
"""
