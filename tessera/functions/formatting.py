"""Expressions that format result rows as text lines.

``concat_ws`` skips NULL arguments, which would shift later fields left;
these helpers write NULL as an empty field instead, so every line keeps its
field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def join_fields(cols: list[Column | str], sep: str) -> Column:
    """Fields in decimal or as stored, separated by ``sep``; NULL is empty."""
    return F.concat_ws(sep, *[_text(c) for c in cols])


def key_value_line(keys: list[Column | str], value: Column | str, key_sep: str = " ", value_sep: str = "\t") -> Column:
    """Key fields joined by ``key_sep``, then ``value_sep``, then the value."""
    return F.concat(join_fields(keys, key_sep), F.lit(value_sep), _text(value))
