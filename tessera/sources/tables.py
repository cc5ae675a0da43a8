"""Catalog tables stored as delimited text, and parameterised SQL over them.

A table is registered in the session catalog ``USING csv`` at a folder the
caller chooses, so dropping the table never deletes data.  Loading parses
the input file with the library's own lenient reader (which keeps blank
lines and trims blanks around numbers, unlike the CSV reader) and then
replaces the table's rows with ``INSERT OVERWRITE`` semantics.

SQL text is bound with named parameters; table and column names go through
``IDENTIFIER(:name)``, never through string pasting.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.text import parse_delimited, read_lines

_TYPES = {"tinyint", "smallint", "int", "integer", "bigint", "string", "double", "float", "boolean"}
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    parts = name.split(".")
    if not all(_NAME.match(p) for p in parts):
        raise ValueError(f"not a plain table or column name: {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if it exists; a missing table is not an error."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})


def create_text_table(
    spark: SparkSession,
    name: str,
    schema: Sequence[tuple[str, str]],
    location: str,
    sep: str = ",",
) -> None:
    """Register a typed table stored as ``sep``-delimited text at ``location``.

    Blanks in text values are kept as written (the CSV writer would trim
    them by default).  Only a line feed ends a row, and NULL is stored as
    ``\\N``, so a row of NULLs is not an empty line."""
    cols = []
    for col, dtype in schema:
        if dtype.lower() not in _TYPES:
            raise ValueError(f"unsupported column type {dtype!r}")
        cols.append(f"{_ident(col)} {dtype.upper()}")
    spark.sql(
        f"CREATE TABLE {_ident(name)} ({', '.join(cols)}) USING csv "
        f"OPTIONS (sep {_literal(sep)}, ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
        "lineSep '\\n', nullValue '\\\\N') "
        f"LOCATION {_literal(location)}"
    )


def table_schema(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """The (column, type) pairs of a catalog table."""
    return [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]


def load_table(spark: SparkSession, name: str, path: str | Sequence[str], sep: str = ",") -> None:
    """Replace the table's rows with the lines of ``path``, parsed leniently
    by position against the table's schema (bad or missing fields are NULL,
    extra fields ignored, every line a row)."""
    rows = parse_delimited(read_lines(spark, path), table_schema(spark, name), sep=sep, mode="lenient")
    rows.write.insertInto(name, overwrite=True)


def run_sql(spark: SparkSession, text: str, parameters: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL with named parameter markers (``:name``) bound at run time."""
    return spark.sql(text, args=dict(parameters or {}))
