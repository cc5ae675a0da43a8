"""Readers for delimited and adjacency text.

Files have no header, quoting or escaping, so Spark's CSV reader is not
used: it rejects extra fields in FAILFAST mode and drops blank lines in
PERMISSIVE mode.  Instead each file is scanned with the splittable text
source and fields are cut out with column expressions, so a huge file is
read by many tasks in parallel and parsing stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import (
    drop_trailing_empty,
    fail_unless,
    is_integer_text,
    lenient_int,
    split_fields,
    strict_int,
    trim_blanks,
)

INTEGER_TYPES = {"tinyint", "smallint", "int", "integer", "bigint", "byte", "short", "long"}

# An adjacency line: one or more optional-minus digit runs separated by
# commas, with at most one trailing comma.
ADJACENCY_LINE_PATTERN = r"^-?[0-9]+(,-?[0-9]+)*,?\z"


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line, ``value STRING``, split across tasks.

    Lines end at a line feed; one carriage return right before it is part
    of the terminator.  Blank lines give empty strings, never NULL."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths)
    return raw.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def parse_delimited(
    lines: DataFrame,
    schema: Sequence[tuple[str, str]],
    sep: str = ",",
    mode: str = "strict",
    line_col: str = "value",
) -> DataFrame:
    """Positional fields of each line, typed by ``schema`` ((name, type) pairs).

    ``mode``:
      * ``"strict"`` - a missing or unparsable field fails the job;
      * ``"lenient"`` - such a field becomes NULL (blanks trimmed first);
      * ``"untyped"`` - fields kept as text exactly as written, empty as NULL.

    Fields after the last named column are ignored in every mode.
    """
    if mode not in ("strict", "lenient", "untyped"):
        raise ValueError(f"unknown mode {mode!r}")
    fields = split_fields(F.col(line_col), sep)
    df = lines.select(F.col(line_col).alias("__line"), fields.alias("__f"))
    cols: list[Column] = []
    for i, (name, dtype) in enumerate(schema):
        raw = _field(F.col("__f"), i)
        t = dtype.lower()
        if mode == "untyped":
            value = F.nullif(raw, F.lit(""))
        elif mode == "lenient":
            if t in INTEGER_TYPES:
                value = lenient_int(raw, t)
            elif t == "string":
                value = F.nullif(raw, F.lit(""))
            else:
                value = F.nullif(trim_blanks(raw), F.lit("")).try_cast(t)
        else:
            if t in INTEGER_TYPES:
                value = strict_int(raw, t)
            elif t == "string":
                value = raw
            else:
                value = raw.try_cast(t)
        cols.append(value.alias(name))
    if mode == "strict":
        # Expanded from one struct, so that the check below reads the finished
        # values; a filter over plain columns would cut up each line again.
        typed = df.select(F.inline(F.array(F.struct(*cols, F.col("__line")))))
        names = [n for n, _ in schema]
        ok = F.lit(True)
        for n in names:
            ok = ok & F.col(n).isNotNull()
        typed = fail_unless(
            typed, ok, F.concat(F.lit("unparsable delimited line: "), F.substring("__line", 1, 200))
        )
        return typed.select(*names)
    return df.select(*cols)


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: Sequence[tuple[str, str]],
    sep: str = ",",
    mode: str = "strict",
) -> DataFrame:
    """Typed positional scan of separator-delimited text files."""
    return parse_delimited(read_lines(spark, path), schema, sep=sep, mode=mode)


def validate_delimited(
    lines: DataFrame,
    schema: Sequence[tuple[str, str]],
    sep: str = ",",
    line_col: str = "line",
) -> DataFrame:
    """Tag each line as valid or not, without failing the job.

    A line is valid when it has at least as many fields as ``schema`` and
    each of them, trimmed of spaces, tabs and CR, parses as its integer
    type.  Returns ``valid BOOLEAN``, the typed columns (NULL for invalid
    lines), the original ``line`` and a ``reason`` for invalid ones."""
    fields = split_fields(F.col(line_col), sep)
    n = len(schema)
    base = lines.select(F.col(line_col).alias("line"), fields.alias("__f"))
    typed = []
    reason = F.when(F.col("line") == F.lit(""), F.lit("empty line")).when(
        F.size("__f") < n, F.lit(f"fewer than {n} fields")
    )
    for i, (name, dtype) in enumerate(schema):
        t = dtype.lower()
        raw = _field(F.col("__f"), i)
        trimmed = trim_blanks(raw)
        typed.append(lenient_int(raw, t).alias(name))
        reason = reason.when(trimmed == F.lit(""), F.lit(f"field {i + 1} empty"))
        reason = reason.when(~is_integer_text(trimmed), F.lit(f"field {i + 1} not an integer"))
        reason = reason.when(trimmed.try_cast(t).isNull(), F.lit(f"field {i + 1} out of {t} range"))
    return base.select(
        F.col("line"),
        *typed,
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ragged adjacency text to ``(id BIGINT, neighbors ARRAY<BIGINT>)``.

    Each line is a vertex and then its out-neighbours, comma-separated; one
    trailing comma is ignored; a lone id has an empty list.  Every field
    must be a decimal 64-bit integer, or the job fails."""
    tagged = _adjacency_fields(lines, line_col)
    checked = fail_unless(
        tagged,
        F.col("__ok"),
        F.concat(F.lit("malformed adjacency line: "), F.substring("__line", 1, 200)),
    )
    return checked.select(
        F.col("__ids")[0].alias("id"),
        F.slice("__ids", 2, F.greatest(F.size("__ids") - 1, F.lit(0))).alias("neighbors"),
    )


def _adjacency_fields(lines: DataFrame, line_col: str) -> DataFrame:
    fields = drop_trailing_empty(split_fields(F.col(line_col), ","))
    ids = F.transform(fields, lambda x: x.try_cast("bigint"))
    base = lines.select(F.col(line_col).alias("__line"), ids.alias("__ids"))
    ok = F.col("__line").rlike(ADJACENCY_LINE_PATTERN) & F.forall("__ids", lambda x: x.isNotNull())
    return base.withColumn("__ok", ok)


def validate_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tag each adjacency line as valid or not, without failing the job.

    Returns ``valid``, ``id``, ``neighbors`` (NULL for invalid lines), the
    original ``line`` and a ``reason`` for invalid ones."""
    tagged = _adjacency_fields(lines, line_col)
    reason = (
        F.when(F.col("__line") == F.lit(""), F.lit("empty line"))
        .when(~F.col("__line").rlike(ADJACENCY_LINE_PATTERN), F.lit("field not a plain decimal integer"))
        .when(~F.col("__ok"), F.lit("id outside the 64-bit range"))
    )
    return tagged.select(
        F.col("__line").alias("line"),
        F.when(F.col("__ok"), F.col("__ids")[0]).alias("id"),
        F.when(F.col("__ok"), F.slice("__ids", 2, F.greatest(F.size("__ids") - 1, F.lit(0)))).alias(
            "neighbors"
        ),
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def read_adjacency(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Scan adjacency text files into ``(id, neighbors)`` rows, one per line."""
    return parse_adjacency(read_lines(spark, path), line_col="value")
