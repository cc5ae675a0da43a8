"""Merged people against a comparison of all pairs of records."""

import random
import unicodedata
from collections import Counter

from tessera.operators.people import merge_people

# All names and addresses are made up.
NAMES = ["Ana Li", "ana  li", "Aña Li", "Ana Lin", "Ana Lim", "Anna Li", "na Li", "Bo", "B", "", " Bö ", "Weiß", "Weis", "Weiss", "Li, Ana", "Ana Li "]
PLACES = ["1 Elm St, Ay", "1 elm  st ay", "1 Élm St Ay ", "2 Elm St, Ay", None, "", " , "]


def plain(text):
    text = unicodedata.normalize("NFD", (text or "").lower().replace("ß", "s"))
    return " ".join("".join(c for c in text if c != "," and not unicodedata.combining(c)).split())


def within_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def most(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v), default=None)


def plain_people(rows):
    group = list(range(len(rows)))
    for i, (name, _, place) in enumerate(rows):
        for j in range(i):
            if plain(place) and plain(place) == plain(rows[j][2]) and within_one(plain(name), plain(rows[j][0])):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for g in set(group):
        members = [row for row, h in zip(rows, group) if h == g]
        yield (*map(most, zip(*members)), len(members), len({m[0] for m in members}))


def test_people(spark):
    rng = random.Random(5)
    rows = [(rng.choice(NAMES), rng.choice([1, 2, None]), rng.choice(PLACES)) for _ in range(120)]
    found = merge_people(spark.createDataFrame(rows, "name string, dno int, address string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_people(rows), key=str)


def test_many_people_at_one_address(spark):
    people = spark.range(20_000).selectExpr("concat('p', lpad(3 * id * 1001, 9, '0')) as name", "1 as dno", "'1 Elm St' as address")
    assert merge_people(people.unionByName(people)).where("records = 2 and spellings = 1").count() > 15_000
    assert merge_people(people.limit(0)).count() == 0
