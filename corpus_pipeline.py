"""From raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise, encode.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that the
stage before it kept. All but the last return the columns they were given.

Documents are told apart by ``doc_id``: rows that repeat one are kept or dropped together,
and a row without one is never dropped as a copy or a leak.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, jaccard, leaks, pseudonyms, quality
from daybook.llm.tables import stored
from daybook.sources.tables import read_table

#: Documents that share this much of their five-word shingles are copies of each other.
COPY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the base rule or a learned quality rule rejects."""
    return quality.judged(docs, read_table(spark, tables_dir, "labels")).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are copies of each other, keep the one with the smallest id."""
    groups = jaccard.similar_documents(docs, n=5, percent=COPY_PERCENT)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that give a benchmark item away."""
    found = leaks.leaked_items(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def replace_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms.

    Set ``spark.daybook.pseudonymSecret`` to reverse them later or to link several runs. Without
    it a secret is drawn for this run and kept nowhere.
    """
    secret = spark.conf.get("spark.daybook.pseudonymSecret", None) or secrets.token_hex(32)
    changed = pseudonyms.pseudonymise(docs, secret)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text under the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode(docs, path).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("pseudonyms", replace_personal_values),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
