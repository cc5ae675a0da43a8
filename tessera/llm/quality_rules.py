"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for each text.  The ledger holds the
measurements and one bit for each failed rule, so a new policy (a choice of
rules) or an ablation (what if one rule were left out) only reads the ledger
and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import per_text, struct

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
_UPPER = bytes(range(65, 91))

MEASURES = struct(
    **dict.fromkeys(
        ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper"), T.LongType()
    )
)

#: Rules by bit number, each a condition on the measurements under which a
#: text fails.  Numbers are part of stored ledgers: add rules at the end and
#: never renumber.
RULES: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    ("too_few_words", lambda m: m["n_words"] < 20),
    ("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    ("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    ("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    ("long_words", lambda m: m["word_chars"] > 20 * m["n_words"]),
    ("mostly_capitals", lambda m: 2 * m["n_upper"] > m["word_chars"]),
)


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bits of the chosen rules."""
        numbers = {name: i for i, (name, _) in enumerate(RULES)}
        return sum(1 << numbers[name] for name in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(name for name, _ in RULES))


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``width`` words found at least twice.

    Windows are first compared by a hash, which misses no repeat; windows
    with equal hashes are then compared word by word."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    suspect = np.zeros(n, dtype=bool)
    suspect[order[1:][same]] = suspect[order[:-1][same]] = True
    seen: dict[tuple, int] = {}
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for at in np.flatnonzero(suspect).tolist():
        window = tuple(words[at : at + width])
        before = seen.get(window)
        if before is None:
            seen[window] = at
            continue
        for start in {before, at} if before >= 0 else (at,):
            edges[start] += 1
            edges[start + width] -= 1
        seen[window] = -1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    characters = text.decode("utf-8", "replace")
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(characters) - sum(map(characters.count, SPACES)),
        sum(map(characters.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(text) - len(text.translate(None, _UPPER)),
    )


def failure_bits(measured: Column) -> Column:
    """One bit for each rule that a struct of measurements fails."""
    bits = F.lit(0).cast("long")
    for number, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(fails(measured), F.lit(1 << number)).otherwise(F.lit(0)).cast("long"))
    return bits


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger: id, all measurements and ``failed``, one row for each row
    of ``docs``.  A NULL text counts as empty.  Other columns are ignored, and
    an empty table gives an empty ledger."""
    measured = docs.select(F.col(id_col).alias(id_col), per_text(measure, MEASURES)(F.col(text_col)).alias("__m"))
    return measured.select(id_col, "__m.*", failure_bits(F.col("__m")).alias("failed"))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: texts that fail it (``failing``) and texts
    that would be kept without it (``only_this``).

    The ledger is first counted by its failure bits, so the work after that
    no longer depends on the number of texts."""
    bits = F.col("failed").bitwiseAND(F.lit(policy.mask))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n")).where("bits != 0")
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(1 << number).cast("long").alias("bit"))
        for number, (name, _) in enumerate(RULES)
        if name in policy.rules
    ]
    each = counts.select("bits", "n", F.inline(F.array(*rules)))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_this"),
    )


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, columns unchanged."""
    measured = docs.withColumn("__m", per_text(measure, MEASURES)(F.col(text_col)))
    return measured.withColumn("__failed", failure_bits(F.col("__m"))).where(passes(policy, "__failed")).select(*docs.columns)
