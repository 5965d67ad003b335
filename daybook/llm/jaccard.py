"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse 0/1 incidence matrix; the number of n-grams
two documents share is an entry of its product with its transpose. The product
is computed only where it can matter:

1. Documents with the same set of n-grams are one row of the matrix.
2. A row that is similar to another shares most of its n-grams with it. Rows whose
   n-grams are mostly their own are left out.
3. The columns are split into blocks by n-gram hash. Two rows that are similar
   enough differ in fewer n-grams than there are blocks, so they agree on several
   whole blocks. Pairs of rows that agree on fewer blocks are not tied.
4. Rows tied by such agreements form neighbourhoods. Within a neighbourhood the
   product is accumulated one column block after another; a row leaves as soon
   as none of its pairs can still reach the overlap that the two sizes demand.
   Large neighbourhoods are cut into tiles, and every pair of tiles whose sizes
   are compatible is multiplied by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

from .components import components
from .tables import small, stored
from .words import mix, plain, slices, split_words

#: Columns multiplied at a time, and n-grams and documents held by one tile. The memory
#: of a task grows with the square of its documents, which are those of two tiles at most.
COLUMN_BLOCK = 4096
TILE_GRAMS = 400_000
TILE_ROWS = 2_000

#: Documents that share a key are counted pair by pair up to this many of them.
PAIRED = 32


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and the bounds of each text's part."""
    words = split_words(texts)
    count = np.diff(words.bounds)
    h = words.hashes
    grams = np.zeros(len(h), np.uint64)
    for k in range(n):
        part = np.zeros(len(h), np.uint64)
        part[:len(h) - k] = h[k:]
        grams = mix(grams + part, k + 1)
    size = np.maximum(count - n + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), size)
    bounds = np.concatenate([[0], np.cumsum(size)])
    grams = grams[words.bounds[:-1][text] + np.arange(len(text)) - bounds[:-1][text]]
    for i in np.flatnonzero((count > 0) & (count < n)):
        own = count[i:i + 1].astype(np.uint64)
        for k in range(words.bounds[i], words.bounds[i + 1]):
            own = mix(own + h[k:k + 1], n + 1)
        grams[bounds[i]] = own[0]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i, modulo 2**64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


class ColumnBlocks:
    """How many column blocks documents of each size use, and their keys.

    Sizes are divided into classes that grow by 30 %. Documents meet in the
    class of the larger one, so a document near the top of its class also takes
    part in the next.
    """

    def __init__(self, percent: int):
        self.percent = percent
        low, edges = 1, [1]
        while low < 2**40:
            low = max(low + 1, int(low * 1.3))
            edges.append(low)
        self.edges = np.array(edges)
        #: The most n-grams in which two similar sets of a class can differ.
        self.differ = 2 * (self.edges[1:] - 1) * (100 - percent) // (100 + percent)
        self.blocks = self.differ + 1 + -(-self.differ // 7)

    def keys(self, grams: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the own and the next class: documents, their keys, and how many keys each document has to share.

        Two similar documents with different sets share at least that many in one of the classes.
        """
        size = np.diff(bounds)
        level = np.searchsorted(self.edges, size, side="right") - 1
        found = []
        for up in (0, 1):
            at = np.minimum(level + up, len(self.differ) - 1)
            takes = (size > 0) & (self.differ[at] > 0)
            if up:
                takes &= 100 * size >= self.percent * self.edges[at]
            found.append(self._keys(grams, size, at, takes))
        return found

    def _keys(self, grams, size, level, takes):
        doc = np.repeat(np.arange(len(size)), np.where(takes, size, 0))
        mine = grams[np.repeat(takes, size)]
        if not len(doc):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.ones(len(size), np.int32)
        block = (mine >> np.uint64(32)) * self.blocks[level[doc]].astype(np.uint64) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (block[1:] != block[:-1])]))
        ends = np.append(first, len(doc))
        doc, block = doc[first], block[first]
        key = mix(_sums(mix(mine, 5), ends) + mix(block + (level[doc].astype(np.uint64) << np.uint64(40)), 6), 7)
        # At most ``differ`` blocks disagree, so the others that hold an n-gram are shared.
        shared = np.bincount(doc, minlength=len(size)) - self.differ[level]
        docs, keys = [doc], [key]
        for i in np.flatnonzero(takes & (shared < 1)):  # these agree on empty blocks too
            empty = np.setdiff1d(np.arange(self.blocks[level[i]], dtype=np.uint64), block[doc == i])
            docs.append(np.full(len(empty), i))
            keys.append(mix(mix(empty + (np.uint64(level[i]) << np.uint64(40)), 6), 7))
        return np.concatenate(docs), np.concatenate(keys), np.maximum(shared, 1).astype(np.int32)


def _describe(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                grams, bounds = gram_sets(texts.slice(a, b - a), n)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, b - a), pa.array(np.diff(bounds)),
                    pa.array(_sums(mix(grams, 1), bounds).view(np.int64)),
                    pa.array(_sums(mix(grams, 2), bounds).view(np.int64)),
                ], ["doc_id", "n_shingles", "set_a", "set_b"])

    return run


def _half_of_grams(n: int, percent: int):
    """One half of all possible n-grams, where texts have them, and how many of its own a text shares with a similar one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                grams, bounds = gram_sets(texts.slice(a, b - a), n)
                ids, size, own = batch["doc_id"].slice(a, b - a), np.diff(bounds), _sums(mix(grams, 1), bounds).view(np.int64)
                half = (grams & np.uint64(1)) == 0
                ends = np.concatenate([[0], np.cumsum(half)])[bounds]
                need = np.diff(ends) - size * (100 - percent) // 100
                # A text that may share none of them has a key of its own twice instead, and so always passes.
                free = np.flatnonzero((size > 0) & (need < 1))
                for docs, wanted, stops, keys in (
                        (np.arange(b - a), np.maximum(need, 1), ends, grams[half].view(np.int64)),
                        (free, np.ones(len(free), int), np.arange(len(free) + 1) * 2, np.repeat(own[free], 2))):
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(docs)), pa.array(own[docs]), pa.array(wanted.astype(np.int32)),
                         pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(keys))],
                        ["doc_id", "set_a", "need", "keys"])

    return run


def _keys(n: int, percent: int):
    blocks = ColumnBlocks(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                grams, bounds = gram_sets(texts.slice(a, b - a), n)
                set_a = pa.array(_sums(mix(grams, 1), bounds).view(np.int64))
                for doc, key, need in blocks.keys(grams, bounds):
                    order = np.argsort(doc, kind="stable")
                    ends = pa.array(np.searchsorted(doc[order], np.arange(b - a + 1)).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].slice(a, b - a), set_a, pa.array(need),
                         pa.ListArray.from_arrays(ends, pa.array(key[order].view(np.int64)))],
                        ["doc_id", "set_a", "need", "keys"])

    return run


def links_within(grams: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its group of sets linked directly or through others."""
    size = np.diff(bounds)
    rows = np.repeat(np.arange(len(size)), size)
    _, column, seen = np.unique(grams, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    order = np.argsort(column[shared], kind="stable")
    column, rows = column[shared][order], rows[shared][order]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    # Overlap demanded by two sizes: the least o with 100 * o >= percent * (a + b - o).
    need = -(-percent * (size[:, None] + size[None, :]) // (100 + percent))
    overlap = np.zeros(need.shape, np.int64)
    left = np.bincount(rows, minlength=len(size))
    alive = np.ones(len(size), bool)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        a, b = np.searchsorted(column, [low, low + COLUMN_BLOCK])
        part, at = rows[a:b], column[a:b] - low
        here = np.flatnonzero(alive & (np.bincount(part, minlength=len(size)) > 0))
        place = np.full(len(size), -1)
        place[here] = np.arange(len(here))
        block = np.zeros((len(here), at[-1] + 1), np.float32)
        mine = place[part] >= 0
        block[place[part][mine], at[mine]] = 1
        overlap[np.ix_(here, here)] += (block @ block.T).astype(np.int64)
        left -= np.bincount(part, minlength=len(size))
        reach = overlap + np.minimum(left[:, None], left[None, :]) >= need
        np.fill_diagonal(reach, False)
        alive = reach.any(axis=1)
    linked = (overlap >= need) & (size[:, None] > 0) & (size[None, :] > 0)
    np.fill_diagonal(linked, True)
    linked &= linked.T
    label = np.arange(len(size))
    while True:
        least = np.where(linked, label[None, :], len(size)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _tile_links(n: int, percent: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("doc_id", ignore_index=True)
        grams, bounds = [], [0]
        texts = plain(pa.array(tile["text"]))
        for a, b in slices(texts):
            g, e = gram_sets(texts.slice(a, b - a), n)
            grams.append(g)
            bounds.extend((e[1:] + bounds[-1]).tolist())
        first = links_within(np.concatenate(grams), np.array(bounds), percent)
        ids = tile["doc_id"].to_numpy()
        keep = ids[first] != ids
        return pd.DataFrame({"a": ids[keep], "b": ids[first][keep]})

    return run


def _tiles(hoods: DataFrame) -> DataFrame:
    """``(doc_id, hood, tile)`` with one row for each pair of tiles that a document takes part in.

    Tiles hold documents of one size class. Similar documents lie in the same
    class or in adjacent ones, so only those tiles are paired.
    """
    level = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(1.5))).cast("int")
    hoods = hoods.withColumn("level", level)
    whole = hoods.groupBy("hood").agg(
        ((F.sum("n_shingles") <= TILE_GRAMS) & (F.count("*") <= 2 * TILE_ROWS)).alias("small"))
    parts = F.ceil(F.greatest(F.sum("n_shingles") / TILE_GRAMS, F.count("*") / TILE_ROWS)).cast("int")
    cut = hoods.groupBy("hood", "level").agg(parts.alias("parts"))
    near = cut.select("hood", F.explode(F.array([F.col("level") + d for d in (-1, 0, 1)])).alias("level"),
                      F.struct(F.col("level").alias("other"), "parts").alias("cut")) \
        .groupBy("hood", "level").agg(F.collect_list("cut").alias("cuts"))
    own = F.expr("filter(cuts, c -> c.other = level)[0].parts")
    mine = F.concat_ws(".", "level", F.pmod(F.xxhash64("doc_id"), own))
    others = F.expr("flatten(transform(cuts, c -> transform(sequence(0, c.parts - 1), "
                    "p -> concat_ws('.', c.other, p))))")
    return hoods.join(whole, "hood").join(near, ["hood", "level"]) \
        .withColumn("mine", mine).withColumn("others", others) \
        .select("doc_id", "hood", F.explode(
            F.when(F.col("small"), F.array(F.lit("all"))).otherwise(F.expr(
                "transform(others, o -> concat_ws('-', least(mine, o), greatest(mine, o)))"))).alias("tile"))


def _ties(shared: DataFrame) -> DataFrame:
    """Pairs that tie all documents with enough common keys, directly or through others.

    ``shared`` has ``doc_id``, ``need`` (how many keys similar documents share at least), ``key`` and ``held``
    (documents with that key). Documents that merely hold a common passage share a few keys, but not enough.
    Keys of many documents are not counted by pairs: a document can share as many of them as it has, and
    those that have enough of them are tied to the first one with the same key.
    """
    many = F.col("held") > PAIRED
    enough = shared.groupBy("doc_id", "need").agg(F.count("*").alias("n"), F.count_if(many).alias("common")) \
        .where("n >= need").drop("n")
    rows = stored(shared.join(enough, ["doc_id", "need"]), "near-keys")
    few = rows.where(~many).drop("held")
    pairs = few.toDF(*[f"{c}_a" for c in few.columns]).join(few, F.col("key_a") == F.col("key")).where("doc_id_a < doc_id") \
        .groupBy("doc_id_a", "doc_id", "need_a", "need", "common_a", "common").count()
    need = F.greatest("need_a", "need")
    rest = need - F.least("common_a", "common")
    pairs = pairs.where(F.col("count") >= F.when(rest > 0, rest).otherwise(need))
    first = F.min("doc_id").over(Window.partitionBy("key"))
    stars = rows.where(many & (F.col("common") >= F.col("need"))).select("doc_id", first.alias("first_id"))
    return pairs.select("doc_id", F.col("doc_id_a").alias("first_id")).union(stars).where("doc_id <> first_id").distinct()


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest ``doc_id`` that can be reached over links,
    itself included.

    A text with fewer than ``n`` words has one n-gram, the whole sequence. A
    null text or one without words has none and is linked with nothing. Rows
    with the same ``doc_id`` are one document for the links; a row without a
    ``doc_id`` gets no component. The comparison is exact.

    ``percent`` must be 77 or more: sizes are divided into classes that grow by 30 %, and
    only sets of the same class or of neighbouring ones meet.
    """
    if not 77 <= percent <= 100:
        raise ValueError("percent must lie between 77 and 100")
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(slim.mapInArrow(_describe(n), "doc_id long, n_shingles long, set_a long, set_b long"), "ngram-sets")
    same = ["n_shingles", "set_a", "set_b"]
    classes = sets.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("class_id"))
    copied = stored(sets.join(classes, same).where("doc_id <> class_id").select("doc_id", "set_a").distinct(), "copies")
    known = slim.where("doc_id IS NOT NULL")
    by_key = Window.partitionBy("key").orderBy("doc_id")

    def keyed(rows: DataFrame, keys) -> DataFrame:
        """Keys of different texts: those of exact copies are not needed."""
        return rows.mapInArrow(keys, "doc_id long, set_a long, need int, keys array<long>") \
            .join(small(copied), ["doc_id", "set_a"], "left_anti").select("doc_id", "need", F.explode("keys").alias("key"))

    others = F.coalesce(F.lag("doc_id").over(by_key), F.lead("doc_id").over(by_key))
    near = stored(keyed(known, _half_of_grams(n, percent)).withColumn("other", others).where("other IS NOT NULL")
                  .groupBy("doc_id", "need").count().where("count >= need").select("doc_id").distinct(), "near")
    shared = stored(keyed(known.join(small(near), "doc_id", "left_semi"), _keys(n, percent))
                    .withColumn("held", F.count("*").over(Window.partitionBy("key"))).where("held > 1"), "shared-keys")
    hoods = components(_ties(shared)).select(F.col("node").alias("doc_id"), F.col("component").alias("hood"))
    sizes = sets.select("doc_id", "n_shingles").where("n_shingles > 0").dropDuplicates(["doc_id"])
    tiles = stored(_tiles(hoods.join(sizes, "doc_id")), "tiles")
    links = slim.join(small(tiles), "doc_id").groupBy("hood", "tile") \
        .applyInPandas(_tile_links(n, percent), "a long, b long")
    found = components(links)
    copies = sets.join(classes, same, "left")
    return copies.join(found, copies["class_id"] == found["node"], "left") \
        .select("doc_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id"))
                .otherwise(F.col("doc_id")).alias("component_id"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), n=3, percent=90)
