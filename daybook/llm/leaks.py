"""Benchmark items that leaked into documents, reworded ones included.

Passages of the documents and the benchmark items are compared in a latent space:
a randomised singular value decomposition of TF-IDF passages, restricted to the
words of the benchmark (no other word can bring a passage closer to an item).
Pairs with a high cosine are then checked word by word: by the longest common
subsequence, and by whether the item's answer, its last words, is in the passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

from .tables import stored
from .words import plain, slices, split_words

#: A passage is two neighbouring steps of this many words, so passages overlap by half.
STEP = 16
RANK, EXTRA = 64, 8
#: Term rows of a matrix that are summed together.
TERM_BLOCK = 256


@dataclass
class Items:
    """Benchmark items as numbers of their sorted distinct words."""

    ids: list[int]
    terms: np.ndarray
    words: list[list[int]]


def _items(ids: list[int], texts: list[str]) -> Items:
    words = split_words(plain(pa.array(texts, pa.string())), bare=True)
    terms = np.unique(words.hashes)
    at = np.searchsorted(terms, words.hashes)
    own = [at[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:])]
    kept = [i for i, w in enumerate(own) if w]
    return Items([ids[i] for i in kept], terms, [own[i] for i in kept])


def _known_words(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the words found among ``terms``: text, place in the text, and term."""
    words = split_words(texts, bare=True)
    maybe = np.zeros(1 << 16, bool)
    maybe[terms >> np.uint64(48)] = True
    near = np.flatnonzero(maybe[words.hashes >> np.uint64(48)])
    at = np.minimum(np.searchsorted(terms, words.hashes[near]), len(terms) - 1)
    known = terms[at] == words.hashes[near]
    near, at = near[known], at[known]
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(near, words.bounds)))
    return text, near - words.bounds[text], at


#: How many documents have a term, and the steps of some texts as one array of terms.
_SURVEY = "term long, documents long, steps binary"


def _survey(terms: np.ndarray) -> Callable:
    """Documents per term (the last term number counts all documents), and every step of words with a term."""
    def rows(term, documents, steps) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(term, pa.int64()), pa.array(documents, pa.int64()), pa.array(steps, pa.binary())],
            ["term", "documents", "steps"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            texts = plain(batch["text"])
            found[-1] += len(texts)
            for a, b in slices(texts):
                text, place, term = _known_words(texts.slice(a, b - a), terms)
                if len(text):
                    found[:-1] += np.bincount(np.unique(text * len(terms) + term) % len(terms), minlength=len(terms))
                    yield rows([None], [None], [_steps(text, place, term, len(terms))[1].astype(np.int32).tobytes()])
        some = np.flatnonzero(found)
        yield rows(some, found[some], [None] * len(some))

    return run


def _steps(text: np.ndarray, place: np.ndarray, term: np.ndarray, unknown: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each step of words begins among the known words, and its terms (``unknown`` for other words)."""
    step = place // STEP
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (step[1:] != step[:-1])]))
    slots = np.full((len(first), STEP), unknown)
    slots[np.repeat(np.arange(len(first)), np.diff(first, append=len(text))), place % STEP] = term
    return first, slots


def _passages(known: tuple[np.ndarray, np.ndarray, np.ndarray], weights: np.ndarray):
    """Sums of the terms' ``weights`` rows over each passage, with its text, first step and terms."""
    text, place, term = known
    if not len(text):
        return np.zeros((0, weights.shape[1]), np.float32), text, place, np.zeros((0, 2 * STEP), int)
    first, slots = _steps(text, place, term, len(weights))  # a word that is unknown adds a row of zeros
    padded = np.vstack([weights, np.zeros((1, weights.shape[1]), weights.dtype)])
    sums = padded[slots[:, 0]]
    for slot in slots.T[1:]:
        sums += padded[slot]
    text, step = text[first], place[first] // STEP
    follows = np.zeros(len(first), bool)
    follows[:-1] = (text[1:] == text[:-1]) & (step[1:] == step[:-1] + 1)
    sums[follows] += sums[1:][follows[:-1]]
    second = np.full_like(slots, len(weights))
    second[follows] = slots[1:][follows[:-1]]
    return sums, text, step, np.hstack([slots, second])


def _parts(steps: bytes) -> Iterator[np.ndarray]:
    """Stored steps, a few thousand at a time."""
    slots = np.frombuffer(steps, np.int32).reshape(-1, STEP)
    return (slots[low:low + (1 << 13)] for low in range(0, len(slots), 1 << 13))


def _products(idf: np.ndarray, basis: np.ndarray) -> Callable:
    """Sum over some steps x of x' (x basis), in blocks of terms."""
    width = len(idf) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made here: np.add.at is many times slower with values of an array that was sent to the task.
        worth = np.append(idf, 0).astype(np.float32)
        # One half of the sum of x x', with a row and a column of zeros for words without a term.
        products = np.zeros(width * width, np.float32)
        for slots in (part for batch in batches for row in batch["steps"] for part in _parts(row.as_py())):
            values = worth[slots]
            values /= np.linalg.norm(values, axis=1, keepdims=True)
            for k in range(STEP):
                both = values[:, :STEP - k] * values[:, k:]
                np.add.at(products, (slots[:, :STEP - k].astype(np.int64) * width + slots[:, k:]).ravel(),
                          (both if k else both / np.float32(2)).ravel())
        half = products.reshape(width, width)[:-1, :-1]
        factor = basis.astype(np.float32)
        total = (half @ factor + half.T @ factor).astype(float)
        blocks = range(0, len(total), TERM_BLOCK)
        yield pa.RecordBatch.from_arrays([
            pa.array(list(blocks), pa.int64()), pa.array([total[b:b + TERM_BLOCK].tobytes() for b in blocks], pa.binary()),
        ], ["block", "part"])

    return run


def _gathered(steps: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over all steps x of x' (x basis)."""
    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p) for p in parts["part"])
        return pd.DataFrame({"block": parts["block"].iloc[:1], "part": [total.tobytes()]})

    schema = "block long, part binary"
    rows = steps.select("steps").mapInArrow(_products(idf, basis), schema).groupBy("block").applyInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(r.part) for r in sorted(rows)]).reshape(-1, basis.shape[1])


def latent_space(steps: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Map from terms to latent dimensions of equal variance, by a randomised decomposition of all steps."""
    start = np.random.default_rng(0).standard_normal((len(idf), min(RANK + EXTRA, len(idf))))
    sums = _gathered(steps, idf, start)
    values, vectors = np.linalg.eigh(start.T @ sums)
    sure = values > 1e-6 * max(values.max(), 1e-300)
    # The sum of x x' is close to root root'.
    root = sums @ (vectors[:, sure] / np.sqrt(values[sure]))
    axes, lengths, _ = np.linalg.svd(root, full_matrices=False)
    best = lengths[:RANK] > 1e-4 * max(lengths.max(initial=0), 1e-300)
    return idf[:, None] * (axes[:, :RANK][:, best] / lengths[:RANK][best])


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one machine word operation per word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    free = every
    for word in words:
        hit = free & places.get(word, 0)
        if hit:
            free = ((free + hit) | (free - hit)) & every
    return len(item) - free.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _search(items: Items, idf: np.ndarray, space: np.ndarray, cosine: float, share: float, answer: int) -> Callable:
    weights = space.astype(np.float32)
    vectors = _unit(np.array([weights[w].sum(axis=0) for w in items.words], np.float32))
    # Long items are wider than a passage: each of their own passages is looked for as well.
    parts, owner = [vectors], [np.arange(len(vectors))]
    for i, words in enumerate(items.words):
        for a in range(0, len(words) - STEP, STEP) if len(words) > 2 * STEP else ():
            parts.append(_unit(weights[words[a:a + 2 * STEP]].sum(axis=0, keepdims=True)))
            owner.append(np.array([i]))
    targets, owner = np.concatenate(parts).T.copy(), np.concatenate(owner)

    holds = np.zeros((len(items.words), len(idf) + 1), bool)
    for i, words in enumerate(items.words):
        holds[i, words] = True
    numbers = [np.array(w) for w in items.words]
    worth = np.append(idf, 0).astype(np.float32)
    # A passage without a quarter of what it could hold of the item's rare words is no leak.
    enough = np.array([idf[w].sum() * min(1, 2 * STEP / len(w)) / 4 for w in items.words])

    def check(text: int, step: int, item: int, bounds: np.ndarray, place: np.ndarray, term: np.ndarray):
        words = items.words[item]
        a, b = bounds[text], bounds[text + 1]
        low, high = np.searchsorted(place[a:b], [step * STEP - len(words), (step + 2) * STEP + len(words)]) + a
        seen = np.zeros(len(idf), bool)
        seen[term[low:high]] = True
        # No subsequence is longer than the item's words that occur here at all.
        if np.count_nonzero(seen[numbers[item]]) / len(words) < share / 2:
            return 0.0, False
        near, last = term[low:high].tolist(), words[-answer:]
        common = common_subsequence(words, near) / len(words)
        found = any(near[i:i + len(last)] == last for i in range(len(near) - len(last) + 1))
        return common, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (holds * worth).ravel()  # what each term is worth to each item
        for batch in batches:
            texts = plain(batch["text"])
            for a, b in slices(texts):
                own = texts.slice(a, b - a)
                known = _known_words(own, items.terms)
                bounds = np.searchsorted(known[0], np.arange(b - a + 1))
                sums, text, step, terms = _passages(known, weights)
                best: dict[tuple[int, int], tuple[float, float, bool]] = {}
                for low in range(0, len(sums), 1 << 14):
                    near = _unit(sums[low:low + (1 << 14)]) @ targets
                    most = worth[terms[low:low + (1 << 14)]].sum(axis=1)
                    rows, columns = np.divmod(np.flatnonzero(near >= cosine), near.shape[1])
                    rich = most[rows] >= enough[owner[columns]] * 0.999
                    rows, columns = rows[rich], columns[rich]
                    shared = np.zeros(len(rows), np.float32)
                    line = owner[columns] * len(worth)
                    for slot in terms[low:low + (1 << 14)].T.copy():
                        shared += held[line + slot[rows]]
                    likely = shared >= enough[owner[columns]]
                    checked: dict[tuple[int, int], tuple[float, bool]] = {}  # an item can be near by several parts
                    for row, column in zip(rows[likely].tolist(), columns[likely].tolist()):
                        item, at = int(owner[column]), low + row
                        if (row, item) not in checked:
                            checked[row, item] = check(text[at], step[at], item, bounds, known[1], known[2])
                        common, found = checked[row, item]
                        if common >= share or found and common >= share / 2:
                            key = (int(text[at]), item)
                            best[key] = max(best.get(key, (0.0, 0.0, False)), (common, float(near[row, column]), found))
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, b - a).take(pa.array([t for t, _ in rows], pa.int64())),
                    pa.array([items.ids[i] for _, i in rows], pa.int64()),
                    pa.array([best[k][1] for k in rows], pa.float64()), pa.array([best[k][0] for k in rows], pa.float64()),
                    pa.array([best[k][2] for k in rows], pa.bool_())], ["doc_id", "item_id", "cosine", "common", "answer"])

    return run


def leaked_items(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.4, share: float = 0.7, answer: int = 5,
                 items_at_once: int = 500) -> DataFrame:
    """Pairs of a document and a benchmark item that it gives away.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    A passage is a candidate from a latent ``cosine`` on, if it shares rare words with the item. It leaks the item if it has
    ``share`` of the item's words in order, or half as much and the last ``answer``
    words in one piece. Returns ``doc_id``, ``item_id``, ``cosine``, ``common`` (share
    of the item's words) and ``answer`` (whether the last words were found).

    Word counts and the axes of the latent space come from all documents, and all passages are searched.
    The benchmark is taken ``items_at_once``, which bounds what tasks are sent. Null
    texts and texts without letters or digits match nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, common double, answer boolean")
    order = benchmark.where("text is not null and item_id is not null").select("item_id", "text") \
        .distinct().orderBy("item_id", "text").toLocalIterator()
    block: list = []
    while block := [row for _, row in zip(range(items_at_once), order)]:
        items = _items([r.item_id for r in block], [r.text for r in block])
        if not items.ids:
            continue
        survey = stored(rows.select("text").mapInArrow(_survey(items.terms), _SURVEY), "leak-words")
        counted = dict(survey.where("steps IS NULL").groupBy("term").agg(F.sum("documents")).collect())
        every = counted.pop(len(items.terms), 0)
        if not every:
            break
        frequency = np.array([counted.get(t, 0) for t in range(len(items.terms))])
        idf = np.log((every + 1) / (frequency + 1)) + 0.01
        space = latent_space(survey.where("steps IS NOT NULL"), idf)
        found = found.union(rows.mapInArrow(_search(items, idf, space, cosine, share, answer), found.schema))
    return found


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
