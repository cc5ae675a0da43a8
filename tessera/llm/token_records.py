"""Token ids in length-delimited binary record files.

A record is: the payload's length (8 bytes), the masked checksum of those
bytes (4), the payload, and its masked checksum (4), all little-endian.  The
payload holds the ids as unsigned integers of 2 or 4 bytes.  The checksum is
CRC-32, rotated and offset so that checksums of data that itself contains
checksums stay useful.  A separate index in Parquet names the file, offset and
length of every record, for reads in any order.

Each task writes its file under a name of its own, and only index rows of
tasks that Spark commits are kept: files of failed or repeated attempts are
never named by the index.
"""

from __future__ import annotations

import json
import os
import re
import struct as binary
import unicodedata
import uuid
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tokens import byte_symbols

#: Stands for the end of a word in tokens and in the text given to the merges.
_END = "\x01"
#: Texts of other characters, some of which the tokenizer's own tables class
#: differently or don't know yet, and texts with special tokens are encoded by
#: the tokenizers library.
_KNOWN = regex.compile(
    r"[\0\x02-\u0530\u0590-\u06FF\u0900-\u0BFF\u0E00-\u0E7F\u1E00-\u206F\u20A0-\u20BF"
    r"\u2100-\u214F\u2190-\u23FF\u2500-\u27BF\u3000-\u312F\u4E00-\u9FA5\uAC00-\uD7A3\uFF00-\uFFEF]*"
)
#: Bytes of a text that are encoded together; they end at white space.
_BLOCK = 1 << 20
_GAP = re.compile(rb"[\t-\r ]")


class WordEncoder:
    """Encodes texts with a word-level BPE tokenizer file.

    The merges run in ``tiktoken``, where a word's end is a character like any
    other; that gives the same ids in a fraction of the time."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.packer = {2: "H", 4: "I"}[self.width]
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        suffix, symbols, ranks = spec["model"]["end_of_word_suffix"], byte_symbols(), {}
        (split,) = (x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.words = regex.compile(split)
        for token, number in spec["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(suffix)
                ranks[bytes(symbols[c] for c in word) + _END.encode() * (word != token)] = number
        self.merges = tiktoken.Encoding(path, pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        if not _KNOWN.fullmatch(text) or any(token in text for token in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        # The tokenizer lower-cases each character alone, which makes a
        # difference for the Greek sigma only.
        words = self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return self.merges.encode_ordinary(_END.join([*words, ""]))

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as integers of ``width`` bytes.  No token crosses
        white space, so long texts are encoded in blocks."""
        found, at = [], 0
        while at < len(text):
            gap = _GAP.search(text, at + _BLOCK)
            end = gap.end() if gap else len(text)
            found.append(array(self.packer, self._ids(text[at:end].decode("utf-8", "replace"))).tobytes())
            at = end
        return b"".join(found)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(path)


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant, modulo 2^32."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record with its length and checksums."""
    length = binary.pack("<Q", len(payload))
    return b"".join((length, binary.pack("<I", masked_crc(length)), payload, binary.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if it is damaged."""
    length, check = binary.unpack_from("<QI", record)
    payload = record[12 : 12 + length]
    if check != masked_crc(record[:8]) or len(record) != length + 16:
        raise ValueError("damaged record length")
    if binary.unpack_from("<I", record, 12 + length)[0] != masked_crc(payload):
        raise ValueError("damaged record payload")
    return payload


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that executors share (a URI or a path)."""
    path = re.sub(r"^(file:)?/+", "file:///", folder)
    return fs.FileSystem.from_uri(path)


def write_token_records(
    docs: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every row of ``docs``, append ``end_id`` and write the records
    in ascending order of id to files under ``folder``; returns the index.

    ``folder`` must be new and reachable by all executors.  Index rows
    ``(id, part, file, at, length, first, n_tokens)`` are written to
    ``folder/index``; ``first`` is the number of ids before it in its file.
    NULL texts count as empty, rows with a NULL id come first, and rows that
    repeat an id follow each other in no set order.  Other columns are ignored,
    and an empty table gives an empty index."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("__text"))
    width = word_encoder(tokenizer).width
    end = end_id.to_bytes(width, "little")
    filesystem, root = _open(folder)
    filesystem.create_dir(f"{root}/records", recursive=True)

    def write(batches):
        target, base = _open(folder)
        name, part = f"records/{uuid.uuid4().hex}.bin", TaskContext.get().partitionId()
        encoder = word_encoder(tokenizer)
        at = first = 0
        with target.open_output_stream(f"{base}/{name}", buffer_size=1 << 20) as out:
            for batch in batches:
                places = []
                for text in batch.column(1).cast(pa.binary()).to_pylist():
                    payload = encoder.encode(text) + end
                    record = frame(payload)
                    out.write(record)
                    n = len(payload) // width
                    places.append((part, name, at, len(record), first, n))
                    at, first = at + len(record), first + n
                if places:
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*places), kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *names])

    names = ["part", "file", "at", "length", "first", "n_tokens"]
    kinds = [pa.int32(), pa.string(), *[pa.int64()] * 4]
    key = f"`{id_col}` {rows.schema[0].dataType.simpleString()}"
    schema = f"{key}, part int, file string, at long, length long, first long, n_tokens long"
    order = F.col(id_col).asc_nulls_first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, order).sortWithinPartitions(order)
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, ids)`` of all records under ``folder``, read back from
    the files and checked; ``start`` is the number of ids in all records
    before it and ``ids`` the ids as little-endian unsigned 32-bit integers."""
    index = spark.read.parquet(f"{folder}/index")
    # The running total is over one row for each file.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select(F.col("part").alias("__part"), before.alias("__before"))
    placed = index.join(offsets, F.col("part") == F.col("__part")).select(
        id_col, (F.col("first") + F.col("__before")).alias("start"), "file", "at", "length", "n_tokens"
    )

    def read(batches):
        source, base = _open(folder)
        name, stream = None, None
        for batch in batches:
            ids = []
            for file, at, length, n in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                if file != name:
                    name, stream = file, source.open_input_file(f"{base}/{file}")
                payload = unframe(stream.read_at(length, at))
                ids.append(np.frombuffer(payload, f"<u{len(payload) // n}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.binary())], [id_col, "start", "ids"])

    schema = f"`{id_col}` {index.schema[id_col].dataType.simpleString()}, start long, ids binary"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "file").sortWithinPartitions("file", "at").mapInArrow(read, schema)
