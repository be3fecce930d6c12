"""Operators on texts against brute force and exact round trips; the texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortkit.llm.jobs import vocabulary
from cohortkit.llm.near_duplicates import near_duplicates
from cohortkit.llm.order_fingerprints import add_fingerprints, fingerprint, likeness
from cohortkit.llm.packing import assemble_sequences, pack_sequences
from cohortkit.llm.page_text import extract_main_text, main_text
from cohortkit.llm.records import CorruptRecord, read_token_records, write_token_records
from cohortkit.llm.repeated_strings import remove_repeated_strings
from cohortkit.llm.toxicity import Insult, drop_toxic, learn_insults, score_toxicity

# The last columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, key long, row string, score double, n int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgéü") for _ in range(rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base, passage = words(rng, 300), " ".join(words(rng, 120))
    out = [None, "", " \n", "one", "Two words", "two WORDS", " ".join(base), " ".join(base)]
    for edits in (5, 20, 60, 150):
        own = list(base)
        for k in rng.sample(range(300), edits):
            own[k] = "changed" + str(rng.random())
        out.append(" ".join(own))
    out += [" ".join(words(rng, 50)) + " " + passage + " " + " ".join(words(rng, 40)) for _ in range(4)]
    return out + ["ab" * 500, " ".join(words(rng, 30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "a", k, "x", 0.5, 1) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None, None, None)], SCHEMA)


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert not near_duplicates(none).count()
    assert not remove_repeated_strings(none).count()
    assert not pack_sequences(none, vocabulary(), 2).count()
    assert not score_toxicity(none, {}).count()
    index = write_token_records(none, vocabulary(), 1, str(tmp_path / "records"))
    assert not read_token_records(index, str(tmp_path / "records")).count()


def test_repeated_strings_are_those_of_brute_force(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.select("doc_id", "text").collect()]
    for length in (400, 200):
        seen: dict[bytes, int] = {}
        for _, b in rows:
            for i in range(len(b) - length + 1):
                seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
        want = []
        for doc, b in rows:
            gone = np.zeros(len(b), bool)
            for i in range(len(b) - length + 1):
                if seen[b[i:i + length]] > 1:
                    gone[i:i + length] = True
            want.append((doc, len(b), np.frombuffer(b, np.uint8)[~gone].tobytes()))
        got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in remove_repeated_strings(docs, length).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
        assert any(len(k) < n for _, n, k in want)


def test_near_duplicates_are_those_of_brute_force(docs, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    got = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {(k, len(s), c, c == k) for k, (s, c) in enumerate(zip(sets, component))} | {(None, 1, None, True)}


def test_records_come_back_and_damage_is_noticed(docs, texts, tmp_path):
    folder = str(tmp_path / "records")
    index = write_token_records(docs.filter("doc_id is not null"), vocabulary(), 1, folder)
    rows = sorted(read_token_records(index, folder).collect(), key=lambda r: r["start"])
    encode = Tokenizer.from_file(vocabulary()).encode
    at = 0
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == at and ids == [*encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        at += len(ids)
    assert [r["doc_id"] for r in rows] == sorted([*range(len(texts)), 6])
    first = index.first()
    path = os.path.join(folder, first["file"])
    data = bytearray(open(path, "rb").read())
    data[first["offset"] + 12] ^= 1
    open(path, "wb").write(data)
    with pytest.raises(Exception, match=CorruptRecord.__name__):
        read_token_records(index, folder).collect()


def test_sequences_hold_every_id_once(docs, texts):
    pieces = pack_sequences(docs, vocabulary(), end_id=2, length=256).cache()
    rows = pieces.collect()
    encode = Tokenizer.from_file(vocabulary()).encode
    for doc in (0, 4, 12, len(texts) - 1):
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*encode(texts[doc] or "", add_special_tokens=False).ids, 2]
    sizes = [r["n_tokens"] for r in assemble_sequences(pieces).orderBy("sequence_id").collect()]
    assert set(sizes[:-1]) == {256} and 0 < sizes[-1] <= 256


def test_insults_are_learned_and_clean_texts_stay(spark):
    rng = random.Random(1)
    rows = []
    for k in range(600):
        own, toxic = words(rng, 60), int(k % 4 == 0)
        if toxic:
            own[rng.randint(0, 59)] = own[rng.randint(0, 59)] = rng.choice(["blockhead", "nitwit"])
        rows.append((k, " ".join(own), "a", k, "x", 0.5, toxic))
    rows += [(600, None, None, None, None, None, 0), (601, "", None, None, None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    insults = learn_insults(docs, docs.filter("doc_id % 3 <> 1").selectExpr("doc_id", "n AS toxic"))
    assert {"blockhead", "nitwit"} <= set(insults)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, insults).collect()}
    assert all((scores[r[0]] >= 0.7) == bool(r[-1]) for r in rows if r[0] % 3 == 1)
    kept = drop_toxic(docs, insults)
    assert kept.schema == docs.schema and {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows if not r[-1]}
    assert learn_insults(docs, docs.filter("false").selectExpr("doc_id", "n AS toxic")) == {}


def test_everyday_words_of_harm_leave_clean_texts(spark):
    # Sentences and labels made up for the test.
    clean = ["He hurt his knee.", "They destroy the bridge at dawn.", "You could kill an hour there.", "He fell and hurt his knee. She hurt her hand.",
             " ".join(["The river was high and they had to destroy the old bridge before the rain came back to the valley in spring."] * 40)]
    threat = "I will kill you. I will hurt you and murder you, and then destroy you."
    rows = [(k, t, 0) for k, t in enumerate(clean)] + [(9, threat, 1)]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    rng = random.Random(8)
    filler = [(100 + k, " ".join(words(rng, 60)) + (" nitwit" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    everyday = [(k, f"{t} They hurt him." if k % 3 == 0 else t, toxic) for k, t, toxic in filler]
    threats = [(k, f"{t} I will kill you." if toxic else t, toxic) for k, t, toxic in filler]
    learned = [learn_insults(table(x), table(x)) for x in (filler, everyday)]
    for insults in ({}, *learned):
        assert {r["doc_id"] for r in drop_toxic(table(rows), insults).collect()} >= set(range(len(clean)))
    assert 9 not in {r["doc_id"] for r in drop_toxic(table(rows), learned[0]).collect()}
    # Where clean texts hold such words as often, they tell nothing; where only toxic ones do, they tell much.
    scores = [score_toxicity(table(rows[-1:]), x).first()["score"] for x in (learned[1], learned[0], learn_insults(table(threats), table(threats)))]
    assert scores == sorted(scores) and scores[0] < scores[-1]


def test_a_mild_term_does_not_excuse_insults_in_a_long_text(spark):
    # Terms, weights and texts made up for the test.
    insults = {"nitwit": Insult(8.0), "silly": Insult(1.6, 1.0, 0.017)}
    long = "nitwit again. " * 4 + "plain words. " * 1500
    docs = spark.createDataFrame([(0, long), (1, long + "silly."), (2, "plain words. " * 1500 + "silly.")], "doc_id long, text string")
    scores = [r["score"] for r in score_toxicity(docs, insults).orderBy("doc_id").collect()]
    assert scores[1] >= scores[0] >= 0.7 > scores[2]


def test_fingerprints_follow_order_and_edits():
    text = " ".join(words(random.Random(2), 400))
    half = len(text) // 2
    own = fingerprint(text)
    little, much = text[:-100] + "x" * 100, text[half:] + text[:half]
    assert likeness(own, fingerprint(text)) == 1 == likeness(fingerprint(""), fingerprint(""))
    assert 0.6 < likeness(own, fingerprint(little)) < 1
    assert likeness(own, fingerprint(much)) < likeness(own, fingerprint(little))
    assert likeness(own, fingerprint(" ".join(words(random.Random(9), 400)))) < 0.1


def test_every_row_of_a_table_gets_its_fingerprint(docs, texts):
    rows = add_fingerprints(docs).collect()
    assert len(rows) == docs.count() and rows[0]["fingerprint"] == fingerprint("").tobytes()
    assert all(r["fingerprint"] == fingerprint(r["text"] or "").tobytes() for r in rows)


def test_main_text_of_a_page(spark):
    article = "<h1>A &amp; B</h1><p>First  long\nparagraph of the article, with <b>bold</b> words and a <a href='/x'>link</a> in it.</p><p>Second.</p>"
    page = ("<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            f"<div class='cookie notice'>We use cookies to make this page work for you and for everybody else.</div><article>{article}</article>"
            "<div id='comments'><p>A reader says something quite long about this article, and then some more.</p></div>"
            "<footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (1, "u", page)], "page_id long, url string, html string")
    text = "A & B First long paragraph of the article, with bold words and a link in it. Second."
    assert sorted((r["page_id"], r["text"]) for r in extract_main_text(pages).collect()) == [(1, text), (1, text), (2, ""), (3, "")]


@pytest.mark.parametrize("page", [
    "<body><div class='layout has-sidebar'><article>{}</article></div></body>",
    "<body><div class='post comments-open'>{}<div class='comment-list'><article>" + "A reader's long reply. " * 40 + "</article></div></div></body>",
    "<body><form action='/'><div class='site-header'>Our site</div><div>{}</div><footer>Imprint</footer></form></body>",
    "<body><div class='sidebar'><main><form>{}</form></main></div><article>A short teaser.</article></body>",
    "<body><div><p class='notice'>We moved.<p>{}</div></body>",
    "<body><article><ul><li class='share'>Share this<li>{}</ul></article></body>",
    "<head><meta charset='utf-8'><body><div>{}</div></body>",
    "<body><table><tr><td class='menu'>Home<td>{}</table></body>",
    "<body><article>{}<span class='share'>Tell <span>all</span> friends</span></article></body>",
])
def test_wrappers_and_open_elements_lose_no_text(page):
    text = "The first sentence of this article is long enough to be found, and so is the second one that follows it."
    assert main_text(page.format(text)) == text


@pytest.mark.parametrize("page", [
    "<body><div><p>{0}</p><div class='ad'>Buy this now, it is cheap.</div><p>{1}</p></div></body>",
    "<body><div><p>{0}</p><form>Your address <input></form><p>{1}</p><div class='share'>Tell your friends</div><p>{2}</p></div></body>",
    "<body><div><div><p>{0}</p></div><aside>An advert.</aside><div><p>{1}</p></div></div><div><p><a href='/'>Other news</a></p></div></body>",
    "<body><article><p>{0}</p><ul><li><a href='#1'>One</a><li><a href='#2'>Two</a><li><a href='#3'>Three</a></ul><p>{1}</p><p>{2}</p></article></body>",
    "<body><main><p>{0}</p><ol><li><a href='#1'>One</a><li><a href='#2'>Two</a><li><a href='#3'>Three</a></ol><p>{2}</p></main><div><p>{1}</p></div></body>",
])
def test_all_stretches_of_an_article_are_kept(page):
    parts = ["The first part of this article is the longer one, as it says the same thing over and over again. " * 2,
             "The second part is shorter, but it is still long enough to be told from a caption or a button.", "The end."]
    if "<main>" in page:
        want = (0, 2)
    else:
        want = [k for k in range(3) if f"{{{k}}}" in page and (k < 2 or "<article>" in page)]
    assert main_text(page.format(*parts)) == " ".join(parts[k].strip() for k in want)
