"""Repeated passages, token alignment and ranked search against brute force on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from functools import partial

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm import alignment, ranking, repeats

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SPACE = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def _documents() -> list[tuple[int, str | None]]:
    """Made-up texts that share passages, with odd ones among them."""
    chosen = random.Random(11)
    words = ["the", "Cat", "sat", "on", "é x", "mat,", "日本", "ran", "A.I.", "42"]
    passages = [" ".join(chosen.choices(words, k=k)) for k in (19, 20, 45, 300)]
    texts = [" \n".join(chosen.choices(passages + [" ".join(chosen.choices(words, k=9)) for _ in range(4)], k=4))
             for _ in range(60)]
    texts += texts[:6] + ["", " \t\n", "a " * 90, "a b " * 40, "one", "x" * 5000, "</s><|endoftext|> [INST]", "bad ▁ sign",
                          "  two  spaces ", "the " * 30_000, "a\x1c b\x85 c\x00"]
    return [*enumerate(texts), (900, None)]


def _table(spark, rows):
    """The rows with columns of names that the operators use inside."""
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumns(
        {name: F.lit("x") for name in ("doc", "at", "spans", "whole", "row", "pairs", "terms", "query", "rank")})


@pytest.mark.parametrize("window", [20, 25])
def test_words_of_windows_found_earlier_go(spark, window):
    docs = _documents()
    seen, want = set(), {}
    for own, text in docs:
        words = SPACE.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone[i:i + window] = [True] * window
            seen.add(run)
        want[own] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = repeats.cut_repeats(_table(spark, docs), window).collect()
    texts = {own: " ".join(SPACE.findall(text or "")) for own, text in docs}
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, texts[r.doc_id] if r.kept is None else r.kept) for r in got} == want


def test_repeated_rows_null_ids_and_spans(spark):
    long = " ".join(map(str, range(50)))
    rows = [(None, long), (5, long), (5, long), (7, "x y " + long), (8, "short")]
    got = sorted((r.doc_id or -1, r.n_removed) for r in repeats.cut_repeats(_table(spark, rows)).collect())
    assert got == [(-1, 0), (5, 50), (5, 50), (7, 50), (8, 0)]
    spans = {(r.doc_id, r.at, r.n_words, r.source_doc_id, r.source_at) for r in
             repeats.repeated_spans(_table(spark, rows)).collect()}
    assert spans == {(5, 0, 50, None, 0), (7, 2, 50, None, 0)}


def _aligned(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor, lengths: dict) -> tuple[str, Counter]:
    """Groups and links found by comparing all byte ranges."""
    if not text or "▁" in text:
        return "", Counter()
    sides = []
    for ids, own in ((a.encode(" " + text, add_special_tokens=False).ids, "a"), (b.encode(text), "b")):
        at, spans = 0, []
        for i in ids:
            spans.append((i, at, at + lengths[own](i)))
            at = spans[-1][2]
        sides.append(spans)
    groups, low = [], 0
    for end in sorted({s[2] for s in sides[0]} & {s[2] for s in sides[1]}):
        groups.append("|".join(",".join(str(i) for i, x, y in side if low <= x and y <= end) for side in sides))
        low = end
    links = Counter((i, j) for i, x, y in sides[0] for j, u, v in sides[1] if max(x, u) < min(y, v))
    return ";".join(groups), links


def test_alignment_matches_all_byte_ranges(spark):
    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B)
    with open(A, encoding="utf-8") as told:
        size = {i: len(token) for token, i in alignment.byte_level_ranks(told.read()).items()}
    lengths = {"a": size.get, "b": lambda i: 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())}
    docs = [(own, text) for own, text in _documents() if len(text or "") < 3000]
    want = {own: _aligned(text, a, b, lengths) for own, text in docs}
    total = sum((links for _, links in want.values()), Counter())
    most = Counter()
    for (_, j), n in total.items():
        most[j] = max(most[j], n)
    found = alignment.scored_alignments(alignment.align(_table(spark, docs), A, B)).collect()
    assert {r.doc_id: (r.groups, r.n_links, r.n_best, r.count_sum) for r in found} == {
        own: (groups, links.total(), sum(n for p, n in links.items() if total[p] == most[p[1]]),
              sum(n * total[p] for p, n in links.items())) for own, (groups, links) in want.items()}


def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERIES", 4)
    docs = [*_documents(), *((1000 + i, "the cat " + "sat " * (i % 5)) for i in range(400))]
    items = [(1, "the CAT sat"), (2, "日本 42 42"), (3, "nowhere"), (4, None), (5, ""), (6, "mat the the ran"), (6, "x")]
    terms = [(own, Counter(TERM.findall((text or "").translate(LOWER)))) for own, text in docs]
    n, total = sum(1 for _, t in terms if t), sum(t.total() for _, t in terms)
    df = Counter(word for _, t in terms for word in t)
    want = []
    for item, text in items:
        scores = []
        for own, t in terms:
            m = 25 + 75 * t.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                        for w in TERM.findall((text or "").translate(LOWER)) if t[w])
            scores += [(-score, own)] if score else []
        want += [(item, rank, own, -score) for rank, (score, own) in enumerate(sorted(scores)[:10], 1)]
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    assert sorted(map(tuple, ranking.search(_table(spark, docs), queries).collect())) == sorted(want)


def test_empty_tables(spark):
    none = _table(spark, [(1, "a")]).where("false")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    steps = [repeats.cut_repeats, repeats.repeated_spans, partial(ranking.search, items=items),
             lambda docs: alignment.scored_alignments(alignment.align(docs, A, B)),
             lambda docs: ranking.search(_table(spark, [(1, "a")]), items.where("false"))]
    assert [step(none).count() for step in steps] == [0] * 5
