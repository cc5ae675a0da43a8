"""Helpers shared by the text operators: words, stored intermediates and
Arrow functions that see one text at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tessera.config import fresh_dir

#: Lower-cases the ASCII letters of a byte string and leaves the rest alone.
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def lower_words(text: bytes) -> list[bytes]:
    """Words separated by ASCII white space, with A-Z lower-cased."""
    return text.translate(LOWER_ASCII).split()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read
    it back, so later steps neither recompute it nor depend on one executor."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def per_text(fn: Callable[[bytes], tuple], fields: T.StructType) -> Callable[[Column], Column]:
    """A column function that runs ``fn`` on each text's UTF-8 bytes.

    A NULL text is passed as empty bytes.  ``fn`` returns one value for each
    of ``fields``; texts reach it in Arrow batches of bounded bytes."""
    arrow_type = to_arrow_type(fields)

    def run(batch: pa.Array) -> pa.Array:
        rows = [fn(text or b"") for text in batch.cast(pa.binary()).to_pylist()]
        columns = zip(*rows) if rows else ([] for _ in arrow_type)
        arrays = [pa.array(values, type=field.type) for values, field in zip(columns, arrow_type)]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    udf = F.arrow_udf(run, fields)
    return lambda text: udf(text.cast("string"))


def struct(**fields: T.DataType) -> T.StructType:
    """A struct type from names and types, in order."""
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
