"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and all documents its predecessor
kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import table_path
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import STANDARD, keep_passing
from tessera.llm.secrets import mask_secrets
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.site_quality import judge_quality
from tessera.llm.texts import stored


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judge_quality(docs, labels).where("accepted").select(*docs.columns)


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the standard policy."""
    return keep_passing(docs, STANDARD)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by their kind."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", accept_quality),
    ("quality rules", apply_rules),
    ("near duplicates", remove_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table, storing what each returns."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
