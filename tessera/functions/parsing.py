"""Field parsing expressions for delimited and adjacency text.

All of them stay inside Spark's code-generated expressions: no Python runs
per row.  Two parsing modes exist:

* strict - a field must be an optional minus sign and ASCII digits, with no
  blanks, and must fit the target type; the caller fails the job otherwise;
* lenient - spaces, tabs and carriage returns around the field are trimmed
  first, and a field that still does not parse becomes NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits and nothing else
# (\z: the very end; Java's $ would also match before a final CR or LF).
INTEGER_PATTERN = r"^-?[0-9]+\z"
BLANKS = " \t\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove spaces, tabs and carriage returns at both ends of a string."""
    return F.btrim(_col(c), F.lit(BLANKS))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional minus sign and ASCII digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def strict_int(c: Column | str, data_type: str = "bigint") -> Column:
    """The field's integer value, or NULL when it is not exact integer text
    or overflows ``data_type``.  Pair with :func:`fail_unless` to stop the job."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast(data_type))


def lenient_int(c: Column | str, data_type: str = "smallint") -> Column:
    """The trimmed field's integer value, or NULL when it does not parse or
    does not fit ``data_type``; a missing field (NULL) stays NULL."""
    t = trim_blanks(c)
    return F.when(is_integer_text(t), t.try_cast(data_type))


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split at every separator, keeping empty fields (also trailing ones)."""
    return F.split(_col(c), re.escape(sep), -1)


def drop_trailing_empty(fields: Column) -> Column:
    """Drop one empty last field, as left by a trailing separator."""
    n = F.size(fields)
    return F.when((n > 0) & (F.element_at(fields, -1) == F.lit("")), F.slice(fields, 1, n - 1)).otherwise(
        fields
    )


def fail_unless(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Keep every row, but fail the job at the first row where ``condition``
    is not true.  Written as a filter so column pruning cannot remove it."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(condition, F.lit(True)).otherwise(F.raise_error(msg)))
