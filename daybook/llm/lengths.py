"""Exact histogram of document lengths in tokens, with suffix sums.

Counting once answers every later question about context limits: how many
documents reach a limit, how many tokens survive truncation, which length a given
share of the documents stays below.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

from .bpe import SPLIT, parts, read_ranks
from .tables import stored
from .words import plain

#: Lengths summed by one task; the totals of these ranges are few.
RANGE = 4096


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})


def token_counts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``n_tokens`` of every whole text, in no order; 0 for a null or empty one.

    The vocabulary file must be readable under ``ranks_path`` on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            counts = [sum(len(encoding.encode_ordinary(p)) for p in parts(text.as_py())) for text in plain(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per length that occurs in ``n_tokens``, with suffix sums.

    ``documents`` have exactly ``n_tokens``; ``documents_from`` and ``tokens_from``
    count those with as many or more. ``truncated_total`` is the number of tokens
    left when every document is cut to ``n_tokens``, and ``share_within`` the part
    of the documents that fit. No rows give an empty histogram.
    """
    exact = stored(counts.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents")),
                   "lengths").withColumn("range", F.floor(F.col("n_tokens") / RANGE))
    ranges = exact.groupBy("range").agg(F.sum("documents").alias("d"),
                                        F.sum(F.col("documents") * F.col("n_tokens")).alias("t"))
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranges = ranges.select("range", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "dt"],
                           *[F.sum(c).over(every).alias(f"{c}_all") for c in "dt"])
    within = Window.partitionBy("range").orderBy(F.desc("n_tokens"))
    return exact.join(ranges, "range") \
        .withColumn("documents_from", F.col("d_later") + F.sum("documents").over(within)) \
        .withColumn("tokens_from", F.col("t_later") + F.sum(F.col("documents") * F.col("n_tokens")).over(within)) \
        .select("n_tokens", "documents", "documents_from", "tokens_from",
                (F.col("t_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from"))
                .alias("truncated_total"),
                ((F.col("d_all") - F.col("documents_from") + F.col("documents")) / F.col("d_all"))
                .alias("share_within"))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens, for any limit."""
    row = histogram.agg(
        F.coalesce(F.sum(F.when(F.col("n_tokens") <= limit, F.col("n_tokens") * F.col("documents"))), F.lit(0)),
        F.coalesce(F.max(F.when(F.col("n_tokens") > limit, F.col("documents_from"))), F.lit(0))).first()
    return row[0] + limit * row[1]


def quantile(histogram: DataFrame, share: float) -> int | None:
    """The least length within which at least ``share`` of the documents stay."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]


def run_token_lengths(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Length histogram of all documents under the byte-level vocabulary."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(token_counts(read_table(spark, tables_dir, "documents"), path))
