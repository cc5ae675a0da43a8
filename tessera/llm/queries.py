"""The corpus operators applied to whole tables.

Every function takes a session and the folder that holds the tables.  Files
of tokenizers are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.config import fresh_dir, table_path
from tessera.llm import (
    chat_format,
    chunked_bpe,
    context_tree,
    hamming_search,
    importance,
    packing,
    quality_rules,
    secrets,
    simhash,
    site_quality,
    token_counts,
    token_records,
    vector_codes,
)
from tessera.llm.texts import per_text, stored, struct

#: The end-of-document id in record files.
END_ID = 2
#: Texts above this many tokens don't fit the context they are meant for.
TOKEN_LIMIT = 512


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def document_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the
    standard policy keeps it.  Policies read the stored ledger, not the texts."""
    ledger = stored(quality_rules.rule_ledger(_table(spark, data_dir, "documents")), "rule-ledger")
    return ledger.withColumn("base_failed", ~quality_rules.passes(quality_rules.BASE)).withColumn(
        "kept", quality_rules.passes(quality_rules.STANDARD)
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule of the standard policy, the documents that fail it and
    those that would be kept without it."""
    return quality_rules.ablation(document_rule_ledger(spark, data_dir), quality_rules.STANDARD)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is held out from
    learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return context_tree.score_texts(_table(spark, data_dir, "documents"), learn=~held_out)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return chunked_bpe.round_trip_digests(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of
    their spans, and all spans as ``kind:start:end``."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"))
    basic = [rule.kind for rule in secrets.RULES[:3]]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.filter("spans", lambda s: s["kind"] == kind)

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    base = F.filter("spans", lambda s: s["number"] < len(basic))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to record files and read them back:
    place, length and checksum of each."""
    folder = fresh_dir(spark, "token-records")
    documents = _table(spark, data_dir, "documents")
    token_records.write_token_records(documents, _tokenizer("word_bpe_49k.json"), folder, END_ID)
    return token_records.read_token_records(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities that each document is of low quality or toxic, and
    whether it is accepted."""
    judged = site_quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "low_quality", "toxic", "accepted")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and position of every piece of every document;
    near copies are in different sequences."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    # One pass over the texts finds all that near copies and packing need.
    measure = per_text(
        lambda text: (simhash.fingerprint(text, 4), *packing.measure(tokenizer, text)),
        struct(fp=T.LongType(), n_tokens=T.LongType(), copies=T.LongType()),
    )
    documents = _table(spark, data_dir, "documents")
    measured = documents.select(F.col("doc_id").alias("id"), F.col("source").cast("string").alias("source"), measure(F.col("text")).alias("m"))
    sizes = stored(measured.select("id", "source", "m.*"), "document-measures")
    classes = simhash.fingerprint_classes(sizes.select("id", "fp"), max_distance=4)
    clustered = sizes.join(classes, F.col("fp") == F.col("named_fp")).withColumn("cluster", F.col("component_id").cast("string"))
    return packing.pack_sizes(clustered).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding the ten rows of all with the nearest sign
    codes."""
    codes = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code")
    )
    return hamming_search.nearest_codes(codes, codes.where(F.col("id") % 100 == 0), k=10)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a twentieth of them is
    drawn to look like the benchmark."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=5)


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, learned text and length
    of each, and whether its turns are in order."""
    template = chat_format.INSTRUCT

    def digest(turns):
        n_turns = loss_chars = formatted_chars = 0
        every, learned, in_order = hashlib.sha256(), hashlib.sha256(), True
        for found, segments in turns:
            for role, text in found:
                n_turns += 1
                every.update(f"{role}\n{text}\n".encode())
            for text, loss, allowed in segments:
                formatted_chars += len(text)
                in_order = in_order and allowed
                if loss:
                    plain = template.unescape(text)
                    loss_chars += len(plain)
                    learned.update(plain.encode())
        return n_turns, every.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars, in_order

    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return chat_format.read_conversations(chat_format.format_conversations(conversations, template), digest, columns, template)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest
    of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"), keep=("label",))
    # Both sides are stored, so that Spark can split a frequent label.
    codes = stored(codes, "vector-codes")
    labels = stored(codes.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
