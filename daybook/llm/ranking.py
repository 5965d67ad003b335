"""Ranked word search over posting lists cut into blocks of similar documents.

The index is made for a set of queries and kept in segments of a few thousand
documents. In a segment, every term has a posting list, ordered so that documents
with similar weights stand together, and cut into blocks. A block keeps the largest
weight of each term among its documents, rounded up. Multiplied with a query, this
summary is never below the score of a document in the block, so a block is skipped
only if none of its documents can be among the best.

All scores are whole numbers: the rarity of a term times a share that grows with its
occurrences and shrinks with the length of the document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

from .tables import stored
from .words import plain, slices, split_words

SEGMENT_DOCS = 2048
BLOCK_DOCS = 128
#: Queries searched at a time; their distinct terms are the columns of an index.
QUERIES = 500
#: A share is below 1,000,000, so a summary in steps of this size fits into a byte.
STEP = 4096
#: Directions that order documents by similarity: each tells on which side of a plane one lies.
PLANES = 16


@dataclass
class Query:
    id: object
    terms: np.ndarray
    times: np.ndarray


def read_queries(items: list[tuple], vocabulary: dict[int, int]) -> list[Query]:
    """Queries of ``(id, text)`` rows; new terms are added to ``vocabulary`` as hash and column."""
    found = []
    for own, text in items:
        hashes = split_words(plain(pa.array([text], pa.string())), bare=True).hashes.tolist()
        terms = Counter(vocabulary.setdefault(h, len(vocabulary)) for h in hashes)
        found.append(Query(own, np.array(list(terms), np.int64), np.array(list(terms.values()), np.int64)))
    return found


def _count(vocabulary: dict[int, int]) -> Callable:
    hashes = np.array(sorted(vocabulary), np.uint64)
    column = np.array([vocabulary[h] for h in hashes.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                words = split_words(texts.slice(a, b - a), bare=True)
                at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
                known = np.flatnonzero(hashes[at] == words.hashes)
                text = np.searchsorted(words.bounds, known, side="right") - 1
                own, times = np.unique(text * len(hashes) + column[at[known]], return_counts=True)
                ends = pa.array(np.searchsorted(own, np.arange(b - a + 1) * len(hashes)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(np.diff(words.bounds)),
                     pa.ListArray.from_arrays(ends, (own % len(hashes)).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, times.astype(np.int32))], ["doc_id", "n_terms", "terms", "times"])

    return run


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in a row, and the number of each row's."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind), column.value_lengths().to_numpy()


def _segment(doc_ids, lengths, terms, times, size, columns, rarity, n_docs, n_all) -> list:
    doc = np.repeat(np.arange(len(size)), size)
    wide = 25 + 75 * lengths * n_docs // n_all
    share = 1_000_000_000 * times // (1000 * times + 8 * wide[doc])
    sides = np.random.default_rng(columns).standard_normal((columns, PLANES), np.float32)
    place = np.zeros((len(size), PLANES), np.float32)
    np.add.at(place, doc, sides[terms] * (share * rarity[terms]).astype(np.float32)[:, None])
    similar = ((place > 0) @ (1 << np.arange(PLANES)))[doc]
    order = np.lexsort((doc, similar, terms))
    listed = terms[order]
    in_list = np.arange(len(order)) - np.searchsorted(listed, listed)
    first = np.flatnonzero(in_list % BLOCK_DOCS == 0)
    most = np.zeros((len(size), columns), np.uint8)
    most[doc, terms] = -(-share // STEP)
    summaries = np.zeros((len(first), columns), np.uint8)
    members = doc[order]
    for i, (a, b) in enumerate(zip(first.tolist(), [*first[1:].tolist(), len(order)])):
        most[members[a:b]].max(axis=0, out=summaries[i])
    return [doc_ids, size.astype(np.int32), terms.astype(np.int32), share.astype(np.int32), members.astype(np.int32),
            first.astype(np.int32), listed[first].astype(np.int32), pa.compress(summaries, "zstd", asbytes=True)]


_INDEX = "sizes array<int>, terms array<int>, shares array<int>, listed array<int>, blocks array<int>, " \
         "block_terms array<int>, summaries binary"


def _index(rarity: np.ndarray, n_docs: int, n_all: int, kind: pa.DataType) -> Callable:
    names = ["doc_ids", *(part.split()[0] for part in _INDEX.split(", "))]
    kinds = [pa.list_(kind), *[pa.list_(pa.int32())] * 6, pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), SEGMENT_DOCS):
                own = batch.slice(low, SEGMENT_DOCS)
                terms, size = _values(own["terms"], np.int64)
                made = _segment(own["doc_id"].to_pylist(), own["n_terms"].to_numpy(), terms,
                                _values(own["times"], np.int64)[0], size, len(rarity), rarity, n_docs, n_all)
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(made, kinds)], names)

    return run


def best_of_segment(query: Query, rarity: np.ndarray, shares: np.ndarray, listed: np.ndarray, bounds: np.ndarray,
                    block_terms: np.ndarray, summaries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that can be among the ``k`` best, and their scores.

    ``shares`` has a row for each document; block ``i`` lists ``listed[bounds[i]:bounds[i + 1]]``.
    """
    weight = rarity[query.terms] * query.times
    own = np.flatnonzero(np.isin(block_terms, query.terms))
    most = summaries[np.ix_(own, query.terms)].astype(np.int64) @ weight * STEP
    order = np.argsort(-most, kind="stable")
    own, most = own[order], most[order]

    def scores(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [listed[bounds[i]:bounds[i + 1]] for i in blocks.tolist()]
        docs = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int64)
        return docs, shares[np.ix_(docs, query.terms)].astype(np.int64) @ weight

    # The most promising blocks tell what the others have to reach.
    begin = int(np.searchsorted(np.cumsum(bounds[own + 1] - bounds[own]), 2 * k)) + 1
    docs, found = scores(own[:begin])
    needed = np.sort(found)[-k] if len(found) >= k else 1
    docs, found = scores(own[(np.arange(len(own)) < begin) | (most >= needed)])
    good = found >= max(needed, 1)
    return docs[good], found[good]


def _search(queries: list[Query], rarity: np.ndarray, k: int, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = {name: batch[name].slice(row, 1) for name in batch.schema.names}
                size, terms, values, listed, blocks, block_terms = (
                    _values(part[name], np.int64)[0]
                    for name in ("sizes", "terms", "shares", "listed", "blocks", "block_terms"))
                doc_ids = part["doc_ids"].flatten()
                shares = np.zeros((len(size), len(rarity)), np.int32)
                shares[np.repeat(np.arange(len(size)), size), terms] = values
                summaries = np.frombuffer(pa.decompress(
                    part["summaries"][0].as_buffer(), len(blocks) * len(rarity), "zstd"), np.uint8).reshape(-1, len(rarity))
                bounds = np.append(blocks, len(listed))
                for number, query in enumerate(queries):
                    docs, score = best_of_segment(query, rarity, shares, listed, bounds, block_terms, summaries, k)
                    own = pa.table({"doc_id": doc_ids.take(pa.array(docs)), "score": score})
                    own = own.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, k)
                    if len(own):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(own), number, np.int32)), own["doc_id"].combine_chunks(),
                             own["score"].combine_chunks()], ["query", "doc_id", "score"])

    return run


def _one_by_one(found: DataFrame) -> DataFrame:
    """Write ``found`` down while its tasks take one segment at a time: a segment has several MB."""
    conf, batch = found.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(batch)
    conf.set(batch, "1")
    try:
        return stored(found, "segment-results")
    finally:
        conf.set(batch, before)


def _ranked(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    spark, kind = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    vocabulary: dict[int, int] = {}
    queries = read_queries(items, vocabulary)
    counted = stored(docs.select("doc_id", "text").mapInArrow(
        _count(vocabulary), f"doc_id {kind}, n_terms long, terms array<int>, times array<int>"), "counted-terms")
    n_docs, n_all = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    rarity = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    # One row for each term of the queries.
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        rarity[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    arrow = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    index = stored(counted.where(F.size("terms") > 0).mapInArrow(
        _index(rarity, n_docs, n_all, arrow), f"doc_ids array<{kind}>, {_INDEX}"), "search-index",
                   **{"parquet.block.row.count.limit": "1"})  # segments are large, so they are read one by one
    found = _one_by_one(index.mapInArrow(_search(queries, rarity, k, arrow), f"query int, doc_id {kind}, score long"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII; A to Z count as a to z. Repeated terms of an item count each time. Documents that
    share no term with an item, and null or empty texts, get no row. Equal scores rank by
    ``doc_id``, nulls first; repeated rows are documents and items of their own.

    Items are the stated query set: they pass through the driver, ``QUERIES`` at a time.
    """
    spark = docs.sparkSession
    rows = [tuple(row) for row in items.select("item_id", "text").orderBy("item_id", "text").collect()]
    kind = dict(items.dtypes)["item_id"]
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {dict(docs.dtypes)['doc_id']}, score long")
    for low in range(0, len(rows), QUERIES):
        part = rows[low:low + QUERIES]
        if not any(split_words(plain(pa.array([text], pa.string())), bare=True).hashes.size for _, text in part):
            continue
        ids = spark.createDataFrame([(i, own) for i, (own, _) in enumerate(part)], f"query int, item_id {kind}")
        result = result.unionByName(_ranked(docs, part, k).join(F.broadcast(ids), "query")
                                    .select("item_id", "rank", "doc_id", "score"))
    return result


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
