"""Alignment of two tokenizers' tokens over the same texts.

A byte-level vocabulary and a piece vocabulary cut a text at different places.
The byte offsets where tokens of both end cut it into groups; inside a group, two
tokens are linked if they share a byte. Counted over the corpus, links tell which
tokens of one vocabulary stand for a token of the other, which is what carrying
embeddings or probabilities from one model to another needs.

Neither vocabulary has a token that runs on from a character other than white space
into a space, so both end a token before every such space. What lies between two of
them is aligned once and remembered while a task meets it again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from daybook.sources.tables import read_table

from .bpe import SPLIT, byte_characters
from .tables import stored
from .words import plain, slices

_CUT = re.compile(r"(?<=\S)(?= )")
#: Stretches of text are remembered until they have this many characters in all.
KNOWN_CHARS = 1 << 23
#: Counts of up to this many linked pairs are sent to all executors (about 50 MB); more are joined by shuffling.
BROADCAST_PAIRS = 1 << 20


def slices_of_common_ends(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups ``(i, j, k, l)`` of two token sequences: tokens ``i`` to ``j`` of A cover the bytes of ``k`` to ``l`` of B."""
    last_a = {end: i for i, end in enumerate(ends_a, 1)}
    last_b = {end: i for i, end in enumerate(ends_b, 1)}
    common = sorted(last_a.keys() & last_b.keys())
    after_a, after_b = [last_a[end] for end in common], [last_b[end] for end in common]
    return list(zip([0, *after_a], after_a, [0, *after_b], after_b))


def links_of_slices(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens whose byte ranges overlap, and the last byte they share.

    Two tokens share the bytes between one end and the next, whichever tokens these
    ends belong to, so every end in a slice gives one link.
    """
    every = np.sort(np.concatenate([ends_a, ends_b]))
    every = every[np.diff(every, prepend=0) > 0]
    return np.searchsorted(ends_a, every), np.searchsorted(ends_b, every), every


def byte_level_ranks(description: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level tokenizer's description, without its special tokens."""
    told = json.loads(description)
    vocabulary, merges = told["model"]["vocab"], told["model"]["merges"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
    special = {token["content"] for token in told["added_tokens"]}
    value = {character: byte for byte, character in byte_characters().items()}
    return {bytes(map(value.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and the stretches of text aligned so far."""

    def __init__(self, a_description: str, b_model: bytes):
        ranks = byte_level_ranks(a_description)
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id("▁")
        self._forget()

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        #: Per stretch: tokens of A, tokens of B, groups, links, first link, and whether its bytes are kept.
        self.sizes = np.zeros((0, 6), np.int64)
        self.links = np.zeros(0, np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Align stretches that are not known yet, all in a row."""
        ids_a = list(map(self.a.encode_ordinary, stretches))
        # B puts the first space of a stretch itself.
        ids_b = [ids or [self.space] for ids in self.b.encode([s[1:] for s in stretches], num_threads=1)]
        same, good_a, good_b = [], [], []
        for stretch, a, b in zip(stretches, ids_a, ids_b):
            same.append(b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))
                        == stretch.encode())
            good_a += a if same[-1] else ()
            good_b += b if same[-1] else ()
        ends_a = np.cumsum([len(self.a_bytes[i]) for i in good_a], dtype=np.int64)
        ends_b = np.cumsum([len(self.b_bytes[i]) for i in good_b], dtype=np.int64)
        text_a, text_b = list(map(str, good_a)), list(map(str, good_b))
        cuts = slices_of_common_ends(ends_a.tolist(), ends_b.tolist())
        groups = [",".join(text_a[i:j]) + "|" + ",".join(text_b[k:m]) for i, j, k, m in cuts]
        at_a, at_b, end = links_of_slices(ends_a, ends_b)
        # Stretches end where tokens of both do, so their groups and links lie in a row, too.
        size = np.array([len(s.encode()) if ok else 0 for s, ok in zip(stretches, same)])
        last = np.cumsum(size)
        n_groups = np.searchsorted(ends_a[[j - 1 for _, j, _, _ in cuts]] if cuts else ends_a, last, side="right")
        n_links = np.searchsorted(end, last, side="right")
        begin = 0
        for end in n_groups.tolist():
            self.groups.append(";".join(groups[begin:end]))
            begin = end
        first = np.concatenate([[0], n_links[:-1]]) + len(self.links)
        own = [list(map(len, ids_a)), list(map(len, ids_b)), np.diff(n_groups, prepend=0),
               np.diff(n_links, prepend=0), first, same]
        self.known.update(zip(stretches, range(len(self.sizes), len(self.sizes) + len(stretches))))
        self.sizes = np.concatenate([self.sizes, np.array(own, np.int64).T])
        self.links = np.concatenate([self.links, np.array(good_a, np.int64)[at_a] << 32
                                     | np.array(good_b, np.int64)[at_b]])
        self.chars += sum(map(len, stretches))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text the tokens of A and B and the groups in number, and the groups; then its distinct links.

        Links are given as bounds of each text's part, linked ids, and how often each is linked.
        """
        if self.chars > KNOWN_CHARS:
            self._forget()
        stretches = [_CUT.split(" " + text) if text else [] for text in texts]
        if new := set(chain.from_iterable(stretches)).difference(self.known):
            self._learn(list(new))
        bounds = np.cumsum([0, *map(len, stretches)])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(stretches)), np.int64, bounds[-1])
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        spelled = np.bincount(text, self.sizes[at, 5] == 0, len(texts)) == 0
        kept = spelled[text]
        text, at = text[kept], at[kept]
        n = np.stack([np.bincount(text, self.sizes[at, i], len(texts)).astype(np.int64) for i in range(3)])
        names = map(self.groups.__getitem__, at.tolist())
        groups = [";".join(islice(names, size)) for size in np.bincount(text, minlength=len(texts)).tolist()]
        stretch, times = np.unique(text * len(self.sizes) + at, return_counts=True)
        text, at = np.divmod(stretch, max(len(self.sizes), 1))
        size = self.sizes[at, 3]
        place = np.arange(size.sum()) + np.repeat(self.sizes[at, 4] - np.cumsum(size) + size, size)
        text, times = np.repeat(text, size), np.repeat(times, size)
        ids, pair = np.unique(self.links[place], return_inverse=True)
        link, pair = np.unique(text * len(ids) + pair, return_inverse=True)
        return (n, groups, np.searchsorted(link, np.arange(len(texts) + 1) * len(ids)),
                ids[link % max(len(ids), 1)], np.bincount(pair, times, len(link)).astype(np.int64))


_COLUMNS = ["n_a", "n_b", "n_groups", "groups", "pairs", "times"]


@lru_cache(maxsize=1)
def _vocabularies(a_description: str, b_model: bytes) -> Vocabularies:
    """A Python worker runs one task after another; what one has learned serves the next."""
    return Vocabularies(a_description, b_model)


def _align(a_description: str, b_model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _vocabularies(a_description, b_model)
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                n, groups, ends, pairs, times = both.align(texts.slice(a, b - a).to_pylist())
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), *map(pa.array, n), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(ends, pairs), pa.ListArray.from_arrays(ends, times)],
                    ["doc_id", *_COLUMNS])

    return run


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Groups and links of both tokenizers' tokens for every whole text.

    ``a_path`` is a byte-level tokenizer (A), ``b_path`` a sentencepiece model (B) that
    puts a space before each text; A reads the text with that space, too. Columns:
    ``doc_id``; ``n_a``, ``n_b`` and ``n_groups``; ``groups``, such as
    ``a1,a2|b1;a3|b2,b3``; ``pairs``, the distinct linked ids as ``a << 32 | b``; and
    ``times``, how often each is linked. A text that is null, empty or not spelled by its
    tokens byte for byte has no tokens. Repeated rows are aligned alike; other columns
    are ignored. Both files are read once, where this is called.
    """
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        run = _align(a.read(), b.read())
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, its ``count`` over the corpus, and whether that is the ``best`` of its B token."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("l"))
    counts = links.groupBy(F.col("l.pairs").alias("pair")).agg(F.sum("l.times").alias("count"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def scored_alignments(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, with ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts links that are the most frequent one of their B token in the
    corpus, ties included; ``count_sum`` adds up how often each link occurs there.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = stored(link_counts(rows), "link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")) \
        .select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = {"n_links": 0, "n_best": 0, "count_sum": 0}
    return rows.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(none)


def run_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers' tokens correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                    os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return scored_alignments(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
