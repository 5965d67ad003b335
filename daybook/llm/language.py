"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text byte by byte in both directions, gives every position a
probability for each language, and pools them over the document. It is small
enough to be trained by backpropagation through time in numpy within seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

from .words import plain, slices, text_bytes

HIDDEN = 8
#: Bytes read at a time; longer texts are read in several windows.
WINDOW = 128
#: Windows that pass through the network together.
TOGETHER = 8192


@dataclass
class Network:
    """Weights of both directions. The gates are update, reset and candidate.

    ``byte[d]`` is what a byte adds to the gates, ``state[d]`` what the last state
    adds, ``out[d]`` what a state adds to the languages' scores.
    """

    languages: list[str]
    byte: np.ndarray
    state: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 0) -> Network:
        draw = np.random.default_rng(seed).standard_normal
        return cls(languages, *(x.astype(np.float32) for x in (
            0.3 * draw((2, 256, 3 * HIDDEN)), draw((2, HIDDEN, 3 * HIDDEN)) / HIDDEN ** 0.5,
            draw((2, HIDDEN, len(languages))) / HIDDEN ** 0.5, np.zeros(len(languages)))))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.byte, self.state, self.out, self.bias]

    def states(self, codes: np.ndarray, way: int, keep: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Position and state, one step after the other. ``codes`` has a row per position."""
        state = np.zeros((codes.shape[1], HIDDEN), np.float32)
        for t in range(len(codes))[::-1 if way else 1]:
            seen = self.byte[way].take(codes[t], axis=0)
            told = state @ self.state[way]
            gates = seen[:, :2 * HIDDEN] + told[:, :2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(seen[:, 2 * HIDDEN:] + reset * told[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, state, update, reset, new, told[:, 2 * HIDDEN:]))
            state = state + update * (new - state)
            yield t, state

    def positions(self, codes: np.ndarray, keep: tuple[list, list] = (None, None)) -> np.ndarray:
        """Probability of each language at every position of every window."""
        scores = np.empty((*codes.shape, len(self.languages)), np.float32)
        for t, state in self.states(codes, 0, keep[0]):
            np.matmul(state, self.out[0], out=scores[t])
        for t, state in self.states(codes, 1, keep[1]):
            scores[t] += state @ self.out[1]
        scores += self.bias
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean cross-entropy of all positions, for each of ``weights``."""
        keep: tuple[list, list] = ([], [])
        wrong = self.positions(codes, keep)
        wrong[:, np.arange(len(language)), language] -= 1
        wrong /= codes.size
        slopes = [np.zeros_like(w) for w in self.weights]
        slopes[3] += wrong.sum(axis=(0, 1))
        for way in (0, 1):
            back = np.zeros((codes.shape[1], HIDDEN), np.float32)
            gates = np.empty((*codes.shape, 3 * HIDDEN), np.float32)
            for t, state, update, reset, new, told in reversed(keep[way]):
                slopes[2][way] += (state + update * (new - state)).T @ wrong[t]
                back += wrong[t] @ self.out[way].T
                d_new = back * update * (1 - new * new)
                gates[t, :, :HIDDEN] = back * (new - state) * update * (1 - update)
                gates[t, :, HIDDEN:2 * HIDDEN] = d_new * told * reset * (1 - reset)
                gates[t, :, 2 * HIDDEN:] = d_new
                d_told = gates[t].copy()
                d_told[:, 2 * HIDDEN:] *= reset
                slopes[1][way] += state.T @ d_told
                back = back * (1 - update) + d_told @ self.state[way].T
            flat, order = gates.reshape(-1, 3 * HIDDEN), np.argsort(codes, axis=None, kind="stable")
            sorted_codes = codes.reshape(-1)[order]
            first = np.flatnonzero(np.diff(sorted_codes.astype(int), prepend=-1))
            slopes[0][way][sorted_codes[first]] = np.add.reduceat(flat[order], first)
        return slopes


def train(texts: list[bytes], languages: list[str], steps: int = 300, batch: int = 256, length: int = 48,
          rate: float = 0.02, seed: int = 0) -> Network:
    """Fit a network to texts of known language, every language weighing the same."""
    names = sorted(set(languages))
    network = Network.fresh(names, seed)
    draw = np.random.default_rng(seed + 1)
    own = [[t for t, l in zip(texts, languages) if l == name] for name in names]
    mean = [np.zeros_like(w) for w in network.weights]
    square = [np.zeros_like(w) for w in network.weights]
    for step in range(1, steps + 1):
        which = draw.integers(0, len(names), batch)
        codes = np.zeros((length, batch), np.uint8)
        for column, k in enumerate(which):
            text = own[k][draw.integers(len(own[k]))]
            at = draw.integers(0, max(1, len(text) - length + 1))
            part = np.frombuffer(text[at:at + length], np.uint8)
            codes[:len(part), column] = part
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, slope, m, s in zip(network.weights, network.gradients(codes, which), mean, square):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def _pooled(network: Network) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                data, bounds = text_bytes(texts.slice(a, b - a))
                size = np.diff(bounds)
                count = -(-size // WINDOW)
                owner = np.repeat(np.arange(b - a), count)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                begin = bounds[:-1][owner] + nth * WINDOW
                length = np.minimum(WINDOW, bounds[1:][owner] - begin)
                total = np.zeros((b - a, len(network.languages)))
                for low in range(0, len(owner), TOGETHER):
                    part = slice(low, low + TOGETHER)
                    steps = np.arange(WINDOW)[:, None]
                    inside = steps < length[part]
                    codes = np.where(inside, data[np.minimum(begin[part] + steps, len(data) - 1)], 0)
                    found = (network.positions(codes) * inside[:, :, None]).sum(axis=0)
                    np.add.at(total, owner[part], found)
                share = total / np.maximum(size, 1)[:, None]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, b - a), pa.array([network.languages[i] for i in share.argmax(axis=1)]),
                    pa.array(np.clip(share.max(axis=1), 0, 1)), batch["letter"].slice(a, b - a),
                ], ["doc_id", "lang_pred", "score", "letter"])

    return run


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (mean probability over the whole text).

    A null text, or one without any letter, is ``und`` with score 0.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter"))
    kind = dict(docs.dtypes)["doc_id"]
    found = rows.mapInArrow(_pooled(network), f"doc_id {kind}, lang_pred string, score double, letter boolean")
    return found.select("doc_id", F.when(F.col("letter"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("letter"), F.col("score")).otherwise(0.0).alias("score"))


def train_on(docs: DataFrame, most: int = 4_000, chars: int = 1_000) -> Network:
    """Train on up to ``most`` different texts of ``docs`` that have a ``lang``.

    All languages get the same number of texts, chosen by hash; what rare ones leave over goes
    to the others. Only hashes are ranked, so nothing but the chosen texts reaches the driver.
    ``chars`` characters from within each are used. With no such document the only language is ``und``.
    """
    known = docs.where("lang is not null and length(text) > 0").select("text", "lang", F.xxhash64("text", "lang").alias("at"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    chosen = known.select("lang", "at").distinct().withColumn("nth", nth).where(F.col("nth") <= most) \
        .orderBy("nth", "at").limit(most).select("lang", "at")
    start = F.pmod("at", F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    rows = known.join(F.broadcast(chosen), ["lang", "at"]).select(
        "at", "lang", F.substring("text", start, F.lit(chars)).alias("part")).dropDuplicates(["at", "lang"]).collect()
    rows.sort()
    if not rows:
        return Network.fresh(["und"])
    return train([r.part.encode() for r in rows], [r.lang for r in rows])


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a network trained on three quarters of them.

    The quarter whose id has a CRC-32 of 2 modulo 4 is held out from training.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = train_on(docs.where(~held_out))
    return identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
