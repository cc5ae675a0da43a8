"""Document quality with evidence from the text and from its site.

A text's words and symbol runs give log-odds for being of low quality and for
being toxic.  A site's rate of such documents is estimated for its host and
for each path below it.  Sparse sites are shrunk towards the rate one level
up (path to host, host to all), by an amount that follows from how much the
rates really differ.  Evidence and site rate are combined by Bayes' rule.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import LOWER_ASCII, per_text, stored, struct

#: Features are counted in this many hash buckets, which bounds the model.
BUCKETS = 1 << 18
#: Long words count by their first characters too, which joins their inflected
#: forms.
STEM_CHARACTERS = 6
#: Documents are counted by whether they have a feature at least so often.
TIMES = (1, 2, 4, 16)
#: Share of the features taken as evidence that may be there by chance.
FALSE_SHARE = 0.1
#: Documents are rejected from this probability on.
CERTAINTY = 0.9
TARGETS = ("low_quality", "toxic")

_SYMBOLS = re.compile(rb"[!-/:-@\[-`{-~]{2,}|[|#*$%&<>]")
_UPPER = bytes(range(65, 91))
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets and counts of a text's features, and its number of words.

    Features are words, stems of long words, runs of symbols, words that repeat
    the word before, and the words of a text that is mostly in capitals."""
    words = text.translate(_LETTERS_ONLY).decode("utf-8", "replace").split()
    found = Counter(words)
    found.update(["\0stem" + w[:STEM_CHARACTERS] for w in words if len(w) > STEM_CHARACTERS])
    found.update("\0" + run[-3:].decode() for run in _SYMBOLS.findall(text))
    found["\0repeat"] = sum(map(eq, words, words[1:]))
    if 2 * (len(text) - len(text.translate(None, _UPPER))) > len(text):
        found["\0capitals"] = len(words)
    buckets = np.fromiter((zlib.crc32(w.encode()) % BUCKETS for w in found), np.int64, len(found))
    return buckets, np.fromiter(found.values(), np.int64, len(found)), len(words)


def _count_features(batches):
    """Labelled texts to the documents with each feature at least so often
    (d1_0..d16_3, by TIMES and pair of labels) and its occurrences (n0..n3);
    bucket -1 has the totals."""
    docs = np.zeros((len(TIMES), 4, BUCKETS + 1), dtype=np.int64)
    times = np.zeros((4, BUCKETS + 1), dtype=np.int64)
    for batch in batches:
        for text, low, toxic in zip(batch.column(0).cast(pa.binary()).to_pylist(), *(c.to_pylist() for c in batch.columns[1:])):
            group = 2 * low + toxic
            buckets, counts, words = features(text)
            np.add.at(times[group], buckets, counts)
            for level, least in enumerate(TIMES):
                docs[level, group, buckets[counts >= least]] += 1
            docs[:, group, -1] += 1
            times[group, -1] += words
    found = np.flatnonzero(docs[0].any(axis=0))
    columns = [np.where(found == BUCKETS, -1, found), *docs[:, :, found].reshape(-1, len(found)), *times[:, found]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _COUNTS)


_COUNTS = ["bucket", *(f"{kind}{group}" for kind in (*(f"d{least}_" for least in TIMES), "n") for group in range(4))]
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _log_choose(n: np.ndarray | float, k: np.ndarray) -> np.ndarray:
    return _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)


def _chance(yes: np.ndarray, both: np.ndarray, all_yes: float, total: float) -> np.ndarray:
    """Probability that of ``both`` documents drawn from ``total`` at least
    ``yes`` are among the ``all_yes`` with a label.

    The first term of the hypergeometric tail is exact; the others shrink at
    least as fast as a geometric series, which bounds their sum."""
    first = _log_choose(all_yes, yes) + _log_choose(total - all_yes, both - yes) - _log_choose(total, both)
    ratio = (all_yes - yes) * (both - yes) / ((yes + 1) * (total - all_yes - both + yes + 1))
    bound = np.exp(np.minimum(first, 0)) / np.where(ratio < 1, 1 - ratio, 1)
    return np.where(ratio < 1, np.minimum(bound, 1), 1.0)


def tied_to_label(yes: np.ndarray, both: np.ndarray, all_yes: float, total: float) -> np.ndarray:
    """Which features occur in more documents with a label than chance explains.

    ``yes`` of the ``both`` documents with a feature have the label.  The test
    holds for any number of labels: the limit follows from how many features
    could reach it by chance, and those too rare to reach it don't count."""
    tied = both > 0
    cases, case, alike = np.unique(np.stack([yes[tied], both[tied]]), axis=1, return_inverse=True, return_counts=True)
    chance = _chance(*cases, all_yes, total)
    least = _chance(np.minimum(cases[1], all_yes), cases[1], all_yes, total)

    def features_up_to(values):
        order = np.argsort(values)
        sums = np.concatenate(([0], np.cumsum(alike[order])))
        return sums[np.searchsorted(values[order], chance, side="right")]

    fits = chance * features_up_to(least) <= FALSE_SHARE * features_up_to(chance)
    tied[tied] = (chance <= chance[fits].max(initial=-1.0))[case.reshape(-1)]
    return tied


@dataclass
class Evidence:
    """For each target: log-odds per occurrence of a feature, log-odds per
    word, and the target's rate among labelled documents."""

    per_feature: np.ndarray
    per_word: np.ndarray
    rates: tuple[float, float]

    def column(self, text: Column) -> Column:
        """A text's log-odds for both targets, features taken as Poisson."""

        def score(text: bytes) -> tuple[float, ...]:
            buckets, counts, words = features(text)
            return tuple((self.per_feature[:, buckets] @ counts + self.per_word * words).tolist())

        return per_text(score, struct(**dict.fromkeys(TARGETS, T.DoubleType())))(text)


def learn_evidence(labelled: DataFrame) -> Evidence:
    """Learn from all labelled texts ``(text, low, toxic)``.

    The driver receives at most BUCKETS + 1 rows of counts."""
    counted = labelled.mapInArrow(_count_features, ", ".join(f"{c} long" for c in _COUNTS))
    table = counted.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in _COUNTS[1:])).toPandas()
    totals = table[table["bucket"] == -1][_COUNTS[1:]].to_numpy(float).sum(axis=0)
    table = table[table["bucket"] >= 0]
    counts, buckets = table[_COUNTS[1:]].to_numpy(float), table["bucket"].to_numpy()
    per_feature, per_word, rates = np.zeros((2, BUCKETS), dtype=np.float32), np.zeros(2), []
    for target, groups in enumerate(([2, 3], [1, 3])):
        rest = [g for g in range(4) if g not in groups]

        def split(values, at, groups=groups, rest=rest):
            return values[..., [at + g for g in groups]].sum(axis=-1), values[..., [at + g for g in rest]].sum(axis=-1)

        all_yes, all_no = split(totals, 0)
        total = all_yes + all_no
        tied = np.zeros(len(buckets), dtype=bool)
        for level in range(len(TIMES)):
            yes, no = split(counts, 4 * level)
            tied |= tied_to_label(yes, yes + no, all_yes, total)
        (yes, no), (words_yes, words_no) = split(counts, 4 * len(TIMES)), split(totals, 4 * len(TIMES))
        often, seldom = (yes + 0.5) / (words_yes + 1), (no + 0.5) / (words_no + 1)
        telling = tied & (often > 2 * seldom)
        per_feature[target, buckets[telling]] = np.log(often / seldom)[telling]
        per_word[target] = -(often - seldom)[telling].sum()
        rates.append(float((all_yes + 0.5) / (total + 1)))
    return Evidence(per_feature, per_word, (rates[0], rates[1]))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _posterior(evidence: Column, rate: Column | float) -> Column:
    """Probability from log-odds of evidence and a prior rate."""
    prior = F.lit(float(rate)) if isinstance(rate, float) else rate
    return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), evidence + _logit(prior))))


def _strength(sites: DataFrame, target: str, rate: float, above: Column | float) -> float:
    """How many documents the rate one level up (``above``) is worth, where
    ``rate`` is that of all documents.

    By the method of moments: the more the sites' rates vary beyond what
    chance explains, the less they are shrunk."""
    mean = F.col(target) / F.col("n")
    row = sites.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.pow(mean - above, F.lit(2))).alias("spread"),
        F.count(F.lit(1)).alias("sites"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
    ).first()
    if not row["n"] or row["sites"] < 2:
        return 100.0
    noise = rate * (1 - rate)
    usable = row["n"] - row["squares"] / row["n"]
    between = (row["spread"] - (row["sites"] - 1) * noise) / usable if usable > 0 else 0.0
    return float(np.clip(noise / between - 1, 10.0, 10_000.0)) if between > 0 else 10_000.0


def site_rates(evidence: DataFrame, rates: tuple[float, float]) -> DataFrame:
    """``(host, path, low_quality, toxic)``: shrunken rates of each site from
    ``evidence(host, path, low_quality, toxic)``, in log-odds per document."""
    paths = evidence.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(_posterior(F.col(t), r)).alias(t) for t, r in zip(TARGETS, rates))
    )
    paths = stored(paths, "site-counts")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS)))
    above = [F.col("host").alias("__host")]
    for target, rate in zip(TARGETS, rates):
        k = _strength(hosts, target, rate, rate)
        above.append(((F.col(target) + k * rate) / (F.col("n") + k)).alias(f"host_{target}"))
    joined = stored(paths.join(hosts.select(*above), F.col("host").eqNullSafe(F.col("__host"))), "path-counts")
    path_rate = []
    for target, rate in zip(TARGETS, rates):
        k = _strength(joined, target, rate, F.col(f"host_{target}"))
        path_rate.append(((F.col(target) + k * F.col(f"host_{target}")) / (F.col("n") + k)).alias(target))
    return joined.select("host", "path", *path_rate)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host: str = "source",
    path: str = "lang",
) -> DataFrame:
    """``docs`` with the columns ``low_quality`` and ``toxic`` (probabilities)
    and ``accepted`` (both below CERTAINTY); such columns in the input are
    replaced.

    ``labels(id, quality, toxic)`` marks some documents with 0 or 1; rows with
    a NULL are not learned from.  A NULL text counts as empty; a NULL host or
    path is a site of its own.  Every row is returned, in the way it came; an
    empty table gives no rows."""
    marks = labels.select(
        F.col(id_col).alias("__id"), (1 - F.col("quality")).cast("int").alias("low"), F.col("toxic").cast("int").alias("toxic")
    ).where("low in (0, 1) and toxic in (0, 1)")
    texts = docs.select(F.col(id_col).alias("__doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    labelled = texts.join(marks.hint("shuffle_hash"), F.col("__doc") == F.col("__id")).select("text", "low", "toxic")
    evidence = learn_evidence(labelled)
    seen = docs.select(
        F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), evidence.column(F.col(text_col)).alias("e")
    )
    sites = stored(site_rates(seen.select("host", "path", "e.*"), evidence.rates), "site-rates")
    prior = sites.select(F.col("host").alias("__host"), F.col("path").alias("__path"), *(F.col(t).alias(f"__{t}") for t in TARGETS))
    kept = [c for c in docs.columns if c not in (*TARGETS, "accepted")]
    joined = docs.withColumn("__e", evidence.column(F.col(text_col))).join(
        prior,
        F.col(host).cast("string").eqNullSafe(F.col("__host")) & F.col(path).cast("string").eqNullSafe(F.col("__path")),
        "left",
    )
    judged = joined.select(*kept, *(_posterior(F.col("__e")[t], F.col(f"__{t}")).alias(t) for t in TARGETS))
    return judged.withColumn("accepted", (F.col("low_quality") < CERTAINTY) & (F.col("toxic") < CERTAINTY))
