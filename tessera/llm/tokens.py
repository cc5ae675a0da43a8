"""Byte-level BPE tokenizers read from ``tokenizers`` JSON files.

The merges run in ``tiktoken``, which gives the same ids several times
faster.  Every function takes the file's path, which each worker opens once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE splits text before merging; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Between a visible ASCII character and white space the splitter always
#: cuts, whatever stands further left or right: the text on either side has
#: the same tokens alone as in the whole.
SAFE_BREAK = re.compile(rb"[!-~](?=[\t-\r ])")

_LONG = 1 << 20


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the JSON file:
    printable Latin-1 characters for themselves, then U+0100 upwards."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The encoding in a byte-level BPE file, its special tokens included."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token, by id."""
    encoding = byte_encoding(path)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


@lru_cache(maxsize=4)
def token_lengths(path: str) -> np.ndarray:
    """The number of bytes of every token, by id."""
    return np.array([len(t) for t in token_bytes(path)], dtype=np.int64)


def encode(path: str, text: bytes) -> np.ndarray:
    """Token ids of a text; special strings in it become special tokens."""
    return byte_encoding(path).encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all")


def count(path: str, text: bytes) -> int:
    """The number of tokens of a text; special strings in it are one each."""
    encoding, s = byte_encoding(path), text.decode("utf-8", "replace")
    # A list is made faster than an array, but takes ten times its memory.
    encoded = encoding.encode if len(s) < _LONG else encoding.encode_to_numpy
    return len(encoded(s, allowed_special="all"))
