"""Readers, writers, catalog tables and generated sources."""

from tessera.sources.generators import lognormal_graph
from tessera.sources.tables import create_text_table, drop_table, load_table, run_sql
from tessera.sources.text import (
    parse_adjacency,
    parse_delimited,
    read_adjacency,
    read_delimited,
    read_lines,
    validate_adjacency,
    validate_delimited,
)

__all__ = [
    "create_text_table",
    "drop_table",
    "load_table",
    "lognormal_graph",
    "parse_adjacency",
    "parse_delimited",
    "read_adjacency",
    "read_delimited",
    "read_lines",
    "run_sql",
    "validate_adjacency",
    "validate_delimited",
]
