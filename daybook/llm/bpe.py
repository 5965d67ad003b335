"""Byte-level byte-pair encoding of text columns, and its inverse.

The vocabulary is a file of ranks: one base64 token and its rank per line. The
tokenizers library works on characters, so every byte is written as one printable
character first; decoding looks the bytes up again. Tokens may end inside a
character, which is why decoding gives bytes, and :func:`readable` text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models

from daybook.sources.tables import read_table

from .words import plain, slices, text_bytes

#: How texts are split before merging: contractions, then words, numbers and signs
#: with a leading space, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts are encoded in parts. White space after another character always
#: begins a new match of SPLIT, so a text can be cut there.
PART_CHARS = 1 << 18
_CUT = re.compile(r"(?<=\S)(?=\s)")
_MATCHES = regex.compile(SPLIT)
#: Matches are encoded once while a task remembers them; past this many characters it starts anew.
KNOWN_CHARS = 1 << 21


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges the pair of lowest rank first, for single matches of SPLIT in byte characters."""
    character = byte_characters()

    def written(token: bytes) -> str:
        return "".join(character[b] for b in token)

    def halves(token: bytes) -> tuple[str, str]:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return written(parts[0]), written(parts[1])

    merges = [halves(token) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    return Tokenizer(models.BPE({written(t): r for t, r in ranks.items()}, merges, ignore_merges=True,
                                cache_capacity=0))


def parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """The text in pieces of about ``most`` characters that can be encoded one by one."""
    start = 0
    while len(text) - start > most and (cut := _CUT.search(text, start + most)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _loaded(description: str) -> Tokenizer:
    return Tokenizer.from_str(description)


class KnownMatches:
    """Token ids of texts, asking the tokenizer only for matches not met lately."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        self.characters = byte_characters()
        self.ids: dict[str, list[int]] = {}
        self.chars = 0

    def encode(self, text: str) -> np.ndarray:
        found = _MATCHES.findall(text)
        if self.chars > KNOWN_CHARS:
            self.ids, self.chars = {}, 0
        for match in set(found).difference(self.ids):
            written = match.encode().decode("latin-1").translate(self.characters)
            self.ids[match] = [token.id for token in self.model.tokenize(written)]
            self.chars += len(match)
        return np.fromiter(chain.from_iterable(map(self.ids.__getitem__, found)), np.int32)


def _encode(description: str, token_bytes: list[int], offsets: bool) -> Callable:
    width = np.array(token_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownMatches(_loaded(description))
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                own = texts.slice(a, b - a)
                coded = [[known.encode(part) for part in parts(text)] for text in own.to_pylist()]
                ends = np.cumsum([0, *(sum(map(len, text)) for text in coded)]).tolist()
                ids = np.concatenate(list(chain.from_iterable(coded)))
                columns = [batch["doc_id"].slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)]
                if offsets:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _starts(own, ids, ends, width)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts"][:len(columns)])

    return run


def _starts(texts: pa.Array, ids: np.ndarray, ends: list[int], width: np.ndarray) -> np.ndarray:
    """Character of its text in which each token begins."""
    data, bounds = text_bytes(texts)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    begins = np.cumsum(width[ids]) - width[ids]
    count = np.diff(ends)
    first = np.repeat(character[np.minimum(bounds[:-1], max(len(data) - 1, 0))], count) if len(ids) else 0
    return (character[begins] - first).astype(np.int32)


def encode(docs: DataFrame, ranks_path: str, offsets: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` and, on request, ``starts``.

    ``starts`` has the character in which each token begins; several tokens can
    begin in one. A null or empty text has no tokens. Repeated rows are encoded
    alike; other columns are ignored. The file is read once, where this is called.
    """
    ranks = read_ranks(ranks_path)
    width = [0] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        width[rank] = len(token)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>" + ", starts array<int>" * offsets
    return docs.select("doc_id", "text").mapInArrow(
        _encode(build_tokenizer(ranks).to_str(), width, offsets), schema)


def _decode(tokens: list[bytes], names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (row.values.to_numpy().tolist() if row.is_valid else () for row in batch["ids"])
            decoded = [b"".join(map(tokens.__getitem__, ids)) for ids in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*names, "decoded"])

    return run


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for in the new column ``decoded``."""
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    rows = encoded.drop("decoded")
    schema = StructType([*rows.schema.fields, StructField("decoded", BinaryType())])
    return rows.mapInArrow(_decode(tokens, rows.columns), schema)


def readable(data: bytes) -> tuple[str, bytes]:
    """Text of decoded bytes and the bytes of a character that they break off.

    Put the rest before the next bytes of the same text to read on. Bytes that can
    be part of no character become the replacement character.
    """
    for back in range(1, min(4, len(data)) + 1):
        lead = data[-back]
        if lead & 0xC0 != 0x80:
            if (lead >= 0xC2) + (lead >= 0xE0) + (lead >= 0xF0) >= back and lead < 0xF5:
                return data[:-back].decode(errors="replace"), data[-back:]
            break
    return data.decode(errors="replace"), b""


def run_encode_decode(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    return decode(encode(docs, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
