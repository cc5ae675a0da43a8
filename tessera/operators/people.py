"""Find records of one person under slightly different spellings.

Records with the same address are one person if their names differ by at most
one character.  Names aren't compared with each other: each one is filed under
every form with one character left out.  Two names that leave out the same
place alike differ there only, and a name that is another one's shortened form
lacks one character.  However many people share an address, a form is shared
by few different names.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.operators.states import materialize

#: Lower-case Latin letters with an accent, each with its plain letter.
_PLAIN = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xDF, 0x250), *range(0x1E00, 0x1F00)]) if c.islower()}
ACCENTS = {c: plain for c, plain in _PLAIN.items() if plain.isascii()} | {"ß": "s"}


def plain_text(text: Column) -> Column:
    """Text without case, accents, commas, and white space beyond one blank
    between words."""
    lower = F.regexp_replace(F.lower(text), r"[\p{M},]", "")
    letters = F.translate(lower, "".join(ACCENTS), "".join(ACCENTS.values()))
    return F.trim(F.regexp_replace(letters, r"(?U)\s+", " "))


def _similar(names: DataFrame) -> DataFrame:
    """``(src, dst)`` links between distinct names ``(id, place, name)`` of one
    place that differ by at most one character."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.struct(i.alias("at"), F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name"))).alias("rest")),
    )
    filed = names.where("name != ''").select("id", "place", F.inline(shorter))
    # Names that leave out the same place differ by its character alone, so
    # there are no more of them than characters.
    same = filed.select("id", F.min("id").over(Window.partitionBy("place", "at", "rest")).alias("other"))
    whole = names.select(F.col("id").alias("other"), "place", F.col("name").alias("rest"))
    added = filed.join(whole, ["place", "rest"]).select("id", "other")
    links = same.unionByName(added).where("id != other").distinct()
    return links.select(F.col("id").alias("src"), F.col("other").alias("dst"))


def merge_people(records: DataFrame) -> DataFrame:
    """``(name, dno, address, records, spellings)``: one row per person in
    ``records(name, dno, address)``.

    Names and addresses are compared as :func:`plain_text`.  Records are linked
    if their addresses are equal and not empty, and their names equal or one
    added, dropped or replaced character apart; records linked directly or
    through others are a person.  Without an address, each record is a person.
    A person has the most frequent name, number and address of all its records
    (ties: the smallest), ``records`` of them with ``spellings`` different
    names.  A NULL name counts as empty."""
    given = records.select("name", "dno", "address", F.coalesce(plain_text(F.col("address")), F.lit("")).alias("place"))
    counts = (F.lit(1).cast("long").alias("records"), F.col("name").isNotNull().cast("long").alias("spellings"))
    alone = given.where("place = ''").select("name", "dno", "address", *counts)
    placed = materialize(given.where("place != ''").withColumn("plain", F.coalesce(plain_text(F.col("name")), F.lit(""))))
    names = materialize(placed.select("place", F.col("plain").alias("name")).distinct())
    names = materialize(names.select(F.monotonically_increasing_id().alias("id"), "place", "name"))
    people = connected_components(materialize(_similar(names)), names)
    named = materialize(names.join(people, "id").select("place", F.col("name").alias("plain"), F.col("component").alias("person")))
    merged = placed.join(named, ["place", "plain"]).groupBy("person").agg(
        *(F.mode(c, True).alias(c) for c in ("name", "dno", "address")),
        F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set("name")).cast("long").alias("spellings"),
    )
    return merged.drop("person").unionByName(alone)
