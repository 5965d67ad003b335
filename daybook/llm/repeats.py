"""Removal of long passages that the corpus holds more than once.

Every run of ``window`` words is an edge of a de Bruijn graph: it leads from its
first ``window - 1`` words to its last. An edge found at several places belongs to a
repeated passage; the place with the smallest document, then the earliest start, is
its source. Repeated edges that follow each other without a fork form one path, so a
passage of thousands of words in thousands of documents is a single row, joined to
the places where it begins.

Most edges are found once and never leave their document. Each window is filed under
the rarest-looking short run inside it, of which there are far fewer than windows;
only windows whose run occurs elsewhere, too, become edges of the graph.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

from .tables import small, stored
from .words import plain, runs, slices, split_words

WINDOW = 20
#: Words of the short runs that windows are filed under.
ANCHOR = 8
#: Stands for a null doc_id inside; it sorts before all others.
NO_ID = -2**63


def _anchors(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie inside one text, and for each the place and hash of the run it is filed under."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= bounds[1:][text])
    short = runs(hashes, ANCHOR)
    if not len(starts):
        return starts, starts, short[:0]
    views = np.lib.stride_tricks.sliding_window_view(short, window - ANCHOR + 1)
    at = starts + views[starts].argmin(axis=1)
    return starts, at, short[at]


def _describe(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                words = split_words(texts.slice(a, b - a), fold=False)
                starts, at, anchor = _anchors(words.hashes, words.bounds, window)
                new = np.flatnonzero(np.diff(at, prepend=-1))
                ends = np.searchsorted(starts[new], words.bounds)
                whole = [hashlib.sha256(b" ".join(text.encode().split())).hexdigest()
                         for text in texts.slice(a, b - a).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(a, b - a), pa.array(np.diff(words.bounds)), pa.array(whole),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(anchor[new].view(np.int64)))],
                    ["doc", "n_words", "whole", "anchors"])

    return run


def _edges(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, docs = plain(batch["text"]), batch["doc"].to_numpy()
            for a, b in slices(texts):
                words = split_words(texts.slice(a, b - a), fold=False)
                starts, at, _ = _anchors(words.hashes, words.bounds, window)
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                piece = np.cumsum(np.diff(at, prepend=-1) > 0) - 1
                first = np.searchsorted(text, np.arange(b - a))
                begin = np.append(piece, 0)[np.minimum(first, len(piece))]
                alone = np.zeros(len(piece) + 1, bool)
                for own, lone in zip(begin, batch["lone"].slice(a, b - a)):
                    if lone.is_valid:
                        alone[own + lone.values.to_numpy()] = True
                kept = ~alone[piece]
                starts, text = starts[kept], text[kept]
                edge = runs(words.hashes, window)[starts]
                # The words next to an edge tell where paths fork; a text's end is a word of its own.
                next_to = np.concatenate([(words.hashes >> np.uint64(34)).astype(np.int32) + 1, [0]]).astype(np.int32)
                before = np.where(starts > words.bounds[text], next_to[starts - 1], next_to[-1])
                after = np.where(starts + window < words.bounds[text + 1], next_to[starts + window], next_to[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edge.view(np.int64)), pa.array(docs[a:b][text]),
                     pa.array((starts - words.bounds[text]).astype(np.int32)), pa.array(before), pa.array(after)],
                    ["edge", "doc", "at", "before", "after"])

    return run


def _paths(edges: DataFrame) -> DataFrame:
    """Repeated edges in a row without a fork: ``edge`` (the first), ``last``, ``length`` and their source."""
    once = edges.groupBy("edge").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("source"),
        (F.min("before") != F.max("before")).alias("joins"), (F.min("after") != F.max("after")).alias("forks"))
    once = once.where("n > 1").select("edge", "joins", "forks", "source.*")
    along = Window.partitionBy("doc").orderBy("at", "edge")
    follows = (F.lag("at").over(along) == F.col("at") - 1) & ~F.lag("forks").over(along) & ~F.col("joins")
    numbered = once.withColumn("begins", F.when(follows, 0).otherwise(1)) \
        .withColumn("path", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc", "path").agg(
        F.min_by("edge", "at").alias("edge"), F.max_by("edge", "at").alias("last"),
        F.min("at").alias("at"), F.count("*").cast("int").alias("length")) \
        .select("edge", "last", "length", F.struct("doc", "at").alias("source"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")


def _described(docs: DataFrame, window: int) -> DataFrame:
    """Per row its number of words, their digest, anchors, and whether a smaller ``doc_id`` has the same words."""
    rows = stored(_keyed(docs).mapInArrow(
        _describe(window), "doc long, n_words long, whole string, anchors array<long>"), "described")
    least = rows.groupBy("whole").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    copied = least.where("n > 1").select("whole", "first")
    return rows.join(copied, "whole", "left").withColumn("copy", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)))


def _spans(docs: DataFrame, described: DataFrame, window: int) -> DataFrame:
    texts = described.where(~F.col("copy")).select("doc", "anchors").dropDuplicates(["doc"])
    filed = texts.select("doc", F.posexplode("anchors").alias("piece", "anchor"))
    lone = filed.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc").alias("doc"), F.min("piece").alias("piece")) \
        .where("n = 1").groupBy("doc").agg(F.collect_list("piece").alias("lone"))
    open_docs = stored(texts.select("doc", F.size("anchors").alias("pieces")).join(lone, "doc", "left")
                       .where("pieces > coalesce(size(lone), 0)").select("doc", "lone"), "open-documents")
    own = _keyed(docs).join(small(open_docs.select("doc").distinct()), "doc", "left_semi")
    edges = own.join(open_docs, "doc").mapInArrow(
        _edges(window), "edge long, doc long, at int, before int, after int")
    paths = stored(_paths(edges), "paths")
    places = edges.select("edge", "doc", "at").join(small(paths), "edge")
    return places.where(F.struct("doc", "at") != F.col("source")).select("doc", "at", "length", "last", "source")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places whose words also stand earlier: ``doc_id, at, n_words, source_doc_id, source_at``.

    ``at`` counts words from 0. Spans of one document can overlap. A document that has
    exactly the words of one with a smaller ``doc_id`` is a single span. See :func:`cut_repeats`.
    """
    described = _described(docs, window)
    whole = described.where(F.col("copy") & (F.col("n_words") >= window)).select(
        "doc", F.lit(0).alias("at"), "n_words", F.col("first").alias("source_doc_id"), F.lit(0).alias("source_at"))
    parts = _spans(docs, described, window).select(
        "doc", "at", (F.col("length") + window - 1).cast("long").alias("n_words"),
        F.col("source.doc").alias("source_doc_id"), F.col("source.at").alias("source_at"))
    both = whole.unionByName(parts)
    return both.select(_id("doc").alias("doc_id"), "at", "n_words",
                       _id("source_doc_id").alias("source_doc_id"), "source_at")


def _id(column: str):
    return F.when(F.col(column) != NO_ID, F.col(column))


def _cut(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept, removed = plain(batch["text"]), [], []
            for i, spans in enumerate(batch["spans"]):
                words = split_words(texts.slice(i, 1), fold=False)
                edge = runs(words.hashes, window).view(np.int64)
                at, length, last = (spans.values.field(k).to_numpy() for k in range(3))
                # A span counts only if the path still runs where it should end.
                ends = at + length - 1
                real = ends < len(edge)
                real[real] = edge[ends[real]] == last[real]
                change = np.bincount(at[real], minlength=len(words.hashes) + 1)
                change -= np.bincount(ends[real] + window, minlength=len(words.hashes) + 1)
                stays = np.cumsum(change)[:-1] == 0
                text = texts[i].as_py().encode().split()
                kept.append(b" ".join(text[k] for k in np.flatnonzero(stays)).decode())
                removed.append(len(stays) - int(stays.sum()))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc", "n_removed", "kept"])

    return run


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word of a window that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one.
    Words are separated by ASCII white space and compared as they are. Windows are judged on
    the input, not on what is left of it. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, ``kept`` and ``whole``: the words that stay, joined by one space,
    or null if all of them do; and the SHA-256 of all words joined so.

    Null and empty texts have no words. Rows with the same ``doc_id`` and text are the same
    document and keep the same words; rows that share only the ``doc_id`` should not occur, and of
    these one takes part. A null ``doc_id`` sorts first. Other columns are ignored.
    """
    described = _described(docs, window)
    spans = stored(_spans(docs, described, window).groupBy("doc").agg(
        F.collect_list(F.struct("at", "length", "last")).alias("spans")), "repeated-spans")
    texts = _keyed(docs).join(small(spans.select("doc")), "doc", "left_semi").join(spans, "doc")
    cut = texts.mapInArrow(_cut(window), "doc long, n_removed long, kept string").dropDuplicates(["doc"])
    gone = F.col("copy") & (F.col("n_words") >= window)
    return described.join(cut, "doc", "left").select(
        _id("doc").alias("doc_id"), "n_words",
        F.when(gone, F.col("n_words")).when(F.col("copy"), 0).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, "").when(~F.col("copy"), F.col("kept")).alias("kept"), "whole")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier."""
    return cut_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.coalesce(F.sha2("kept", 256), "whole").alias("kept_sha256"))
