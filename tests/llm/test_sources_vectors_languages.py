"""Mixing, nearest neighbours, page languages and the whole pipeline on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cohortkit.llm.mixing import mix_sources, slot_pattern
from cohortkit.llm.neighbours import nearest_neighbours
from cohortkit.llm.page_language import identify_languages, learn_languages


def test_every_prefix_keeps_to_the_weights():
    slots = {"a": 333, "b": 600, None: 60, "c": 7}
    seen: Counter = Counter()
    for s, block, slot in slot_pattern(slots):
        assert seen[s] == block
        seen[s] += 1
        assert all(abs(seen[x] - n * (slot + 1) / 1000) < 1 for x, n in slots.items())


def test_mixing_keeps_all_rows(spark):
    rows = [(k, "x" * (k % 50), ("a", "a", "b", None)[k % 4], 1) for k in range(400)] + [(7, None, "a", 1), (None, "", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    mixed = mix_sources(docs, {"a": 2, "b": 1, None: 1}, block_chars=200)
    key = lambda r: repr(tuple(r))
    assert sorted(mixed.select(*docs.columns).collect(), key=key) == sorted(docs.collect(), key=key)
    assert not mix_sources(docs.filter("false"), {"a": 1}).count()
    with pytest.raises(ValueError, match="no target weight"):
        mix_sources(docs, {"a": 1})


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(3000, 16)).round(3)
    data[50:90] = data[0]  # many copies of one vector
    rows = [(k, x.tolist()) for k, x in enumerate(data)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] + [1.0] * 15), (3100, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 3000, 100):
        gap = np.sqrt(((data - data[q]) ** 2).sum(1))
        gap[q] = np.inf
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in own] == list(range(1, 11)) and np.allclose([s for *_, s in own], gap[[v for _, v, _ in own]])
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(3000), gap))[:10].tolist()))
    assert hits >= 0.95 * 300 and {r["query_id"] for r in found} == set(range(0, 3000, 100))
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(50, 60))


def test_languages_from_text_markup_and_host(spark):
    rng = random.Random(5)
    letters = {"en": "thewandor", "fr": "éèauxlqui"}
    write = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(60))
    texts = spark.createDataFrame([(write(lang), lang) for lang in letters for _ in range(40)] + [(None, "en"), ("x", None)], "text string, lang string")
    pages = [(k, f"http://{lang}.example.org/{k}", f"<html lang='{lang}'><body><p>{write(lang)}</p></body></html>") for k in range(60) for lang in [("en", "fr")[k % 2]]]
    pages += [(60, "http://fr.example.org/none", "<html lang='fr'></html>"), (61, None, None)]
    got = {r["page_id"]: r["lang"] for r in identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), texts).collect()}
    assert len(got) == 62 and got[60] == "fr"
    assert all(got[k] == ("en", "fr")[k % 2] for k in range(60))


def test_copies_of_a_text_teach_a_language_once(spark):
    rng = random.Random(7)
    rows = [("".join(rng.choices("abcdefgh ", k=80)), "en") for _ in range(300)]
    once = spark.createDataFrame(rows, "text string, lang string")
    often = once.unionByName(spark.createDataFrame(rows[:2] * 400, once.schema))
    for sample in (1000, 100):
        (langs, shares), (same, other) = learn_languages(once, sample), learn_languages(often, sample)
        assert langs == same == ["en"] and np.array_equal(shares, other)


def test_pipeline_takes_out_copies_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(6)
    write = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))
    passage = write(90)
    texts = [write(200) for _ in range(40)] + [f"{write(150)} {passage} {write(150)}" for _ in range(3)]
    texts += [texts[0], texts[1] + " end", None, ""]
    folder = str(tmp_path)
    spark.createDataFrame([(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    sizes = {r["doc_id"]: r["doc_tokens"] for r in pieces.collect()}
    assert set(sizes) == set(range(len(texts))) - {43, 44}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = {r["doc_id"]: r for r in corpus_pipeline.without_repeated_passages(spark, docs.filter("doc_id < 43"), folder).collect()}
    assert all(cut[k]["text"] == texts[k] for k in range(40))
    assert all(passage[20:-20] not in cut[k]["text"] and cut[k]["n_chars"] == len(cut[k]["text"]) for k in (40, 41, 42))
