"""Column expressions shared by the readers, operators and writers."""

from tessera.functions.formatting import join_fields, key_value_line
from tessera.functions.parsing import (
    drop_trailing_empty,
    fail_unless,
    is_integer_text,
    lenient_int,
    split_fields,
    strict_int,
    trim_blanks,
)

__all__ = [
    "drop_trailing_empty",
    "fail_unless",
    "is_integer_text",
    "join_fields",
    "key_value_line",
    "lenient_int",
    "split_fields",
    "strict_int",
    "trim_blanks",
]
