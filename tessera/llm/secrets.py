"""Secret scanning with an incremental ledger of content-addressed blobs.

Texts are addressed by their SHA-256, so a text that appears under many
paths, or again in a later version, is one blob.  The ledger remembers which
blobs were scanned with which version of which rule.  A run scans only the
pairs that are new and joins the findings back to every path.  All matching
runs in Spark's own regular expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import stored


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.  ``pattern`` finds candidates from left to right
    without overlaps; those whose ``group`` is shorter than ``at_least``
    characters are then dropped.  Raise ``version`` with every change."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1
    version: int = 1


ASSIGNED = SecretRule(
    "assign",
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    at_least=8,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", at_least=16)
HEX_STRING = SecretRule("hex", r"[0-9a-f]{32,}", at_least=32)
_GAP = r"""(?:\\[nrt]|[\s"'+,>#|*])++"""
#: From the BEGIN line to the END line, whatever is between them.  Where END is
#: missing: over the headers and lines of the key, the last of any length.
#: Possessive repeats keep Java from using up its stack on long texts.
PRIVATE_KEY = SecretRule(
    "private_key",
    r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,32}PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:{_GAP}[A-Za-z0-9+/=]{{24,}}+)*+"
    rf"""(?:{_GAP}[A-Za-z0-9+/=]++(?=\x20*(?:[\r\n\\"']|$)))?+)""",
    version=2,
)
RULES = (
    ASSIGNED,
    ACCESS_KEY,
    HEX_STRING,
    PRIVATE_KEY,
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("bearer", r"(?i:bearer)\x20+([A-Za-z0-9+/_.=~-]{20,})"),
    SecretRule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)


def spans(text: Column, rule: SecretRule) -> Column:
    """``array<struct<kind, start, end>>`` of a rule's matches in a text,
    counted in characters from 0, end exclusive.

    Splitting at the matches gives the gaps between them; the lengths of gaps
    and matches add up to the positions."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    part = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(whole, F.length).alias("match"),
        F.transform(part, F.length).alias("part"),
    )
    start = F.lit(0)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    walked = F.aggregate(
        lengths,
        F.struct(start.alias("at"), none.alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.coalesce(x["match"], F.lit(0))).alias("at"),
            F.when(
                x["part"] >= rule.at_least,
                F.concat(
                    acc["found"],
                    F.array(
                        F.struct(
                            F.lit(rule.kind).alias("kind"),
                            (acc["at"] + x["gap"]).alias("start"),
                            (acc["at"] + x["gap"] + x["match"]).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(acc["found"])
            .alias("found"),
        ),
    )["found"]
    return F.when(text.rlike(rule.pattern), walked).otherwise(none)


def scan_new_blobs(docs: DataFrame, ledger: DataFrame | None, rules: tuple[SecretRule, ...], text_col: str) -> DataFrame:
    """New ledger rows ``(blob, kind, version, found)`` for the blobs of
    ``docs`` and rules that ``ledger`` does not hold yet."""
    blobs = docs.select(F.sha2(F.col(text_col), 256).alias("blob"), F.col(text_col).alias("text")).where("text is not null")
    blobs = blobs.dropDuplicates(["blob"])
    if ledger is None:
        todo = blobs.withColumn("done", F.array().cast("array<string>"))
    else:
        done = ledger.groupBy(F.col("blob").alias("__blob")).agg(
            F.collect_set(F.concat_ws("@", "kind", "version")).alias("done")
        )
        todo = blobs.join(done, F.col("blob") == F.col("__blob"), "left").select(
            "blob", "text", F.coalesce("done", F.array().cast("array<string>")).alias("done")
        )
    each = [
        F.when(
            ~F.array_contains("done", f"{rule.kind}@{rule.version}"),
            F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), spans(F.col("text"), rule).alias("found")),
        )
        for rule in rules
    ]
    return todo.select("blob", F.inline(F.filter(F.array(*each), lambda x: x.isNotNull())))


def find_secrets(
    docs: DataFrame, ledger_path: str | None = None, rules: tuple[SecretRule, ...] = RULES, text_col: str = "text"
) -> DataFrame:
    """``(blob, spans)`` for every distinct text of ``docs`` with findings.

    ``spans`` is an array of ``(start, number, end, kind)`` in order of start
    and then of the rules.  With ``ledger_path`` the findings are appended to
    that Parquet folder and later runs skip what it holds; without, the ledger
    lasts for this run.  Two runs on one ledger at a time only repeat work."""
    spark = docs.sparkSession
    fresh = scan_new_blobs(docs, _existing(spark, ledger_path), rules, text_col)
    if ledger_path is None:
        known = stored(fresh, "secret-ledger")
    else:
        fresh.write.mode("append").parquet(ledger_path)
        known = spark.read.parquet(ledger_path)
    numbers = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}@{r.version}", i)))
    numbered = known.withColumn("number", numbers[F.concat_ws("@", "kind", "version")]).where("size(found) > 0 and number is not null")
    spans_of = F.transform(
        "found",
        lambda s: F.struct(s["start"].alias("start"), F.col("number"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    # Two runs at once may both have scanned a blob: equal findings are one.
    once = numbered.dropDuplicates(["blob", "number"])
    return once.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list(spans_of))).alias("spans"))


def scan_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: tuple[SecretRule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, blob, spans)`` for every row of ``docs``, see
    :func:`find_secrets`.

    ``docs`` may hold any number of versions of a path, each its own row.
    NULL and empty texts have no findings.  Repeated rows are returned as
    often as they occur; other columns are ignored, and an empty table gives no
    rows."""
    found = find_secrets(docs, ledger_path, rules, text_col).withColumnRenamed("blob", "__blob")
    paths = docs.select(F.col(id_col).alias(id_col), F.sha2(F.col(text_col), 256).alias("blob"))
    nothing = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")
    return paths.join(found, F.col("blob") == F.col("__blob"), "left").select(
        id_col, "blob", F.coalesce("spans", nothing).alias("spans")
    )


def _existing(spark, path: str | None) -> DataFrame | None:
    if path is None:
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.parquet(path) if found else None


def mask_secrets(docs: DataFrame, ledger_path: str | None = None, rules: tuple[SecretRule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``[kind]``; all rows
    and other columns stay as they are."""
    found = find_secrets(docs, ledger_path, rules, text_col).select(F.col("blob").alias("__blob"), F.col("spans").alias("__spans"))
    marked = docs.join(found, F.sha2(F.col(text_col), 256) == F.col("__blob"), "left")
    text = F.col(text_col)
    # From left to right: text between spans is copied, a span that starts
    # inside an earlier one only extends what is cut out.
    cut = F.aggregate(
        "__spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= acc["at"],
                F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]")),
            )
            .otherwise(acc["out"])
            .alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return marked.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(cut)).select(*docs.columns)
