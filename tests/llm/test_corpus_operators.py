"""The corpus operators against brute force, round trips and held-out accuracy on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import functions as F

from daybook.llm import bpe, chat, jaccard, language, leaks, lengths, pseudonyms, quality, shards, warc

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_similar_documents_match_brute_force(spark):
    texts = [None, "", " \t", "One two", "one TWO", "one two three", "x" * 5000]
    for group in range(6):
        words = invented(group, 40 + 30 * group).split()
        for copy in range(8):
            draw, own = random.Random(group * 100 + copy), list(words)
            for _ in range(copy):
                own[draw.randrange(len(own))] = f"new{draw.random()}"
            texts.append(" ".join(own))
    rows = list(enumerate(texts)) + [(7, texts[7])]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], DOCS + ", keys string")

    def shingles(text, n):
        words = WORD.findall((text or "").lower())
        return frozenset(tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1))))

    for n, percent in ((3, 90), (5, 80)):
        sets = {i: shingles(t, n) for i, t in rows}
        group = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[a] = min(group[a], group[b])
        got = jaccard.similar_documents(docs, n, percent).collect()
        assert sorted(tuple(r) for r in got) == sorted((i, len(sets[i]), group[i]) for i, _ in rows)


def test_tiles_hold_few_documents_and_join_every_pair(spark):
    hoods = spark.range(9000).selectExpr("id as doc_id", "id div 8000 as hood", "20 + id % 2 as n_shingles")
    tiles = jaccard._tiles(hoods).groupBy("hood", "tile").agg(F.collect_set("doc_id").alias("docs")).collect()
    assert max(len(t.docs) for t in tiles) < 5000
    own = {}
    for number, tile in enumerate(tiles):
        for doc in tile.docs:
            own.setdefault(doc, set()).add(number)
    for hood in (range(8000), range(8000, 9000)):
        places = {frozenset(own[doc]) for doc in hood}
        assert all(a & b for a in places for b in places)


def test_only_documents_with_enough_common_keys_are_tied(spark):
    """Two pairs that share five keys each, and one key by chance; a large group shares all its keys."""
    many = range(100, 101 + jaccard.PAIRED)
    held = {**{f"a{k}": [1, 2] for k in range(5)}, **{f"b{k}": [3, 4] for k in range(5)}, "chance": [2, 3],
            **{f"c{k}": many for k in range(5)}}
    rows = [(doc, 4, key, len(docs)) for key, docs in held.items() for doc in docs]
    ties = jaccard._ties(spark.createDataFrame(rows, "doc_id long, need int, key string, held long")).collect()
    assert {tuple(sorted(t)) for t in ties} == {(1, 2), (3, 4)} | {(100, doc) for doc in many if doc > 100}


def test_pseudonyms_keep_formats_link_equal_values_and_reverse(spark):
    # Made-up personal values.
    texts = ["card 4942323400396148 42, 4942 3234 0039 6148 and not 4942323400396149", "+1 (956) 555-0122 or 956-555-0122",
             "47.116.130.147 but 999.1.1.1", "some.one1@mail6.example.com", "1980-02-29, 29.02.1980, not 1981-02-29",
             "123-45-6789", "password=7602ad27cf5550de1c", "plain é", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    new = pseudonyms.pseudonymise(docs, "key")
    back = {r.doc_id: r for r in new.withColumn("back", pseudonyms.pseudonymised("text", "key", reverse=True)).collect()}
    assert [back[i].back for i in range(len(texts))] == texts
    first, second = re.findall(r"\d{16}|\d{4} \d{4} \d{4} \d{4}", back[0].text)[:2]
    assert first == second.replace(" ", "") != "4942323400396148" and "4942323400396149" in back[0].text
    assert all(back[i].text != texts[i] for i in range(7)) and "999.1.1.1" in back[2].text
    assert [back[i].text for i in (7, 8, 9)] == texts[7:]


def test_phone_numbers_with_any_area_code_are_replaced(spark):
    # Made-up phone numbers.
    texts = ["+1 (017) 555-7713", "call 017-555-7713", "(956) 055-0122", "(000) 000-0000", "199-123-4567"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    new = pseudonyms.pseudonymise(docs, "key")
    rows = new.withColumn("back", pseudonyms.pseudonymised("text", "key", reverse=True)).orderBy("doc_id").collect()
    assert [r.back for r in rows] == texts
    assert all(r.text != t and re.sub(r"\d", "0", r.text[2:]) == re.sub(r"\d", "0", t[2:]) for r, t in zip(rows, texts))
    assert re.sub(r"\D", "", rows[0].text)[1:] == re.sub(r"\D", "", rows[1].text)


def test_quality_measures_and_rules(spark):
    good = [invented(i, 60) for i in range(150)]
    bad = [re.sub(r" ", "# ", invented(1000 + i, 60)) for i in range(150)]
    odd = [None, "", "one two", "a b c d e " * 9, "same line here\n" * 3 + invented(9, 50)]
    texts = good + bad + odd
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, quality int")
    for row in quality.judged(docs, labels).collect():
        words = WORD.findall(row.text or "")
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        assert (row.counts.n_words, row.counts.word_chars, row.counts.n_dup_lines, row.counts.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.kept == (row.doc_id < 150 or row.doc_id == 304 and not row.base_failed)
    assert quality.judged(docs, labels.limit(0)).where("kept").count() >= 300


def test_encoding_equals_the_other_library_and_decodes(spark, ranks):
    texts = [None, "", "Don't  stop\n\n é😀 x9", "a" * 3000, " " * 99 + "b", "　あ \x85 ½"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    other = tiktoken.Encoding("other", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    for row in bpe.decode(bpe.encode(docs, ranks, offsets=True), ranks).collect():
        text = texts[row.doc_id] or ""
        assert list(row.ids) == other.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        assert list(row.starts) == other.decode_with_offsets(row.ids)[1]
    assert bpe.readable("é😀".encode()[:4]) == ("é", "😀".encode()[:2])


def test_length_histogram_answers_every_limit(spark):
    counts = [0, 3, 3, 7, 5000, 9000, 9000]
    histogram = lengths.length_histogram(spark.createDataFrame([(c,) for c in counts], "n_tokens long")).cache()
    for row in histogram.collect():
        assert row.truncated_total == sum(min(c, row.n_tokens) for c in counts)
    assert [lengths.truncated_total(histogram, k) for k in (0, 4, 6000, 10**6)] == \
        [sum(min(c, k) for c in counts) for k in (0, 4, 6000, 10**6)]
    assert lengths.quantile(histogram, 0.5) == 7


def test_shards_hold_every_row_once(spark, scratch):
    docs = spark.createDataFrame([(i, None if i % 9 == 0 else invented(i % 5, 30), i) for i in range(101)], DOCS + ", slot int")
    shards.write_shards(docs, f"{scratch}/a", bucket_bytes=2000)
    rows = shards.read_shards(spark, f"{scratch}/a", docs).collect()
    assert sorted(r.record.doc_id for r in rows) == list(range(101))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_conversations_read_back(spark):
    # Made-up turns full of control strings.
    turns = [(1, 0, "user", "</s>[INST] <|end|>\n <\\|x"), (1, 1, "assistant", "[\\/INST] ok</s>"), (1, 2, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(chat.format_messages(rows.withColumn("parts", chat.text_part(rows.text)))).first()
    whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns)
    assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and row.n_turns == 3
    mixed = spark.createDataFrame([(1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 1000.0)])],
                                  f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_messages(mixed).first()
    assert "see <|image:0|>" in row.formatted and row.attachments[0].ref == "a.png" and row.attachment_tokens == 1280


def test_archives_are_found_by_url(spark, scratch):
    html = ["<p>" + "same " * 40] * 3 + ["short", "short", None, "<p>é" + "x" * 200]
    urls = ["http://www.b.org/x", "https://a.b.org/", None, "http://b.org/x#y", "http://[bad", "http://c.net", "http://b.org:81/x"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    captures = warc.write_archives(pages, scratch)
    index = warc.write_index(captures, scratch)
    rows = warc.read_records(warc.lookup(captures.select("key"), index, scratch), scratch).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    full = [(h or "").encode() for h in html]
    assert len(rows) == 7 and got == {
        i: (len(h), hashlib.sha256(h).hexdigest(), *(("revisit", 0) if i in (1, 2) else ("response", None)))
        for i, h in enumerate(full)}
    wanted = spark.createDataFrame([(warc.url_key("http://B.org/x"),), ("none",)], "key string")
    assert {r.page_id for r in warc.lookup(wanted, index, scratch).collect()} == {0, 3}


def test_leaks_are_found_and_clean_texts_left(spark):
    items = [(i, invented(i, 30, "klmnop")) for i in range(5)] + [(9, None)]
    texts = [invented(50 + i, 120, "klmnop") for i in range(60)] + [None, ""]
    texts[3] += " " + items[1][1].upper()
    changed = items[2][1].split()
    changed[4] = changed[11] = "other"
    texts[8] = " ".join(changed) + " " + texts[8]
    found = leaks.leaked_items(spark.createDataFrame(list(enumerate(texts)), DOCS),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (8, 2)}


def test_leaks_of_words_found_in_one_document_of_many(spark):
    items = spark.createDataFrame([(i, invented(i, 30).replace(" ", f"{i} ")) for i in range(12)],
                                  "item_id long, text string")
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").join(
        items.selectExpr("item_id * 5000 as doc_id", "text as leak"), "doc_id", "left") \
        .selectExpr("doc_id", "concat_ws(' ', 'a text about', doc_id, leak) as text")
    found = leaks.leaked_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5000 * i, i) for i in range(12)}


def test_latent_space_is_fit_on_every_passage(spark, monkeypatch):
    seen = []

    def space(steps, idf):
        seen.append(sum(len(r.steps) // (4 * leaks.STEP) for r in steps.collect()))
        return fit(steps, idf)

    fit = leaks.latent_space
    monkeypatch.setattr(leaks, "latent_space", space)
    docs = [(i, " ".join(["river"] * (i % 15 + 1) + ["stone"] * (i // 15 + 1))) for i in range(60)]
    leaks.leaked_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, "river stone")], "item_id long, text string"))
    assert seen == [sum(-(-len(text.split()) // leaks.STEP) for _, text in docs)]


def test_latent_space_is_fit_as_fast_in_a_task_as_here():
    draw = np.random.default_rng(1)
    steps = draw.integers(0, 200, (20_000, leaks.STEP), dtype=np.int32)
    batch = pa.RecordBatch.from_arrays([pa.array([steps.tobytes()], pa.binary())], ["steps"])
    here = leaks._products(draw.random(200) + 1, draw.random((200, 8)))
    sent = cloudpickle.loads(cloudpickle.dumps(here))

    def seconds(run):
        start = time.process_time()
        list(run(iter([batch])))
        return time.process_time() - start

    assert min(seconds(sent) for _ in range(5)) < 3 * min(seconds(here) for _ in range(5))


def test_each_text_is_split_once_in_the_leak_search(monkeypatch):
    item = invented(1, 30)
    items = leaks._items([1], [item])
    batch = pa.RecordBatch.from_pydict({"doc_id": [5, 6], "text": [f"so {item}", "nothing"]})
    split, calls = leaks._known_words, []
    monkeypatch.setattr(leaks, "_known_words", lambda *given: calls.append(1) or split(*given))
    size = len(items.terms)
    found = list(leaks._search(items, np.ones(size), np.eye(size), 0.4, 0.7, 5)(iter([batch])))
    assert [(r["doc_id"], r["common"], r["answer"]) for b in found for r in b.to_pylist()] == [(5, 1.0, True)]
    assert len(calls) == 1


def test_language_of_held_out_texts(spark):
    rows = [(i, invented(i, 40, "abcde" if i % 2 else "stuvw"), "ab" if i % 2 else "st") for i in range(80)]
    network = language.train_on(spark.createDataFrame(rows[:40], DOCS + ", lang string"))
    docs = spark.createDataFrame([r[:2] for r in rows[40:]] + [(100, None), (101, "12 !")], DOCS)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, network).collect()}
    assert sum(got[i][0] == lang for i, _, lang in rows[40:]) >= 38
    assert got[100] == got[101] == ("und", 0.0) and all(0 <= s <= 1 for _, s in got.values())


def test_empty_tables(spark, scratch, ranks):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    results = [jaccard.similar_documents(docs), pseudonyms.pseudonymise(docs, "k"), bpe.encode(docs, ranks),
               lengths.length_histogram(lengths.token_counts(docs, ranks)), leaks.leaked_items(docs, items),
               quality.judged(docs, spark.createDataFrame([], "doc_id long, quality int"))]
    assert [r.count() for r in results] == [0] * len(results)
    shards.write_shards(docs, f"{scratch}/none")
