"""Benchmark passages, centroid clusters and source differences against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from cohortkit.llm import decontamination, repeated_strings, source_audit
from cohortkit.llm.centroids import cluster_vectors
from cohortkit.llm.decontamination import find_test_passages
from cohortkit.llm.order_fingerprints import add_fingerprints, compare_texts, fingerprint, likeness
from cohortkit.llm.repeated_strings import remove_repeated_strings
from cohortkit.llm.source_audit import source_divergence

# The other columns clash with names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, window string, term string, n int"


def low(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def corpus():
    rng = random.Random(11)
    vocabulary = ["the", "of", "and"] * 4 + [f"word{k}é" for k in range(60)] + ["İST", "ÄB", "Big"]
    items = [(f"i{k}", " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 40])))) for k in range(30)]
    items += [(None, "no id here but a few words"), ("empty", ""), ("null", None), ("i0", items[0][1]), ("tie", items[0][1].upper())]
    docs = [(0, None), (1, ""), (2, "?! -- \n"), (None, items[4][1]), (None, None)]
    for k in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(2, 60)))]
        if k % 3 == 0:
            parts.insert(rng.randrange(2), rng.choice(items[:30])[1].replace(" ", rng.choice([", ", "\n", " "])))
        docs.append((10 + k, " ".join(parts)))
    docs += [docs[8], docs[8]]
    return docs, items


@pytest.mark.parametrize("stretch", [4096, 16])
def test_passages_are_those_of_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(decontamination, "STRETCH", stretch)
    docs, items = corpus()
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for item, text in items:
        w = pattern.findall(low(text))
        for k in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item or "")
    want = []
    for doc, text in docs:
        w, hit, found = pattern.findall(low(text)), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        want.append((doc, len(w), len(hit), sorted(found)))
    tables = (spark.createDataFrame([(*d, "en", "s", "x", "y", 1) for d in docs], DOCS), spark.createDataFrame(items, "item_id string, text string"))
    got = [tuple(r)[:4] for r in find_test_passages(*tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(x[3] for x in want)
    assert not find_test_passages(tables[0].limit(0), tables[1]).count()
    assert {r["n_hit"] for r in find_test_passages(tables[0], tables[1].limit(0)).collect()} == {0}


def test_a_passage_with_a_word_put_in_is_a_near_match(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    docs = [(1, " ".join(passage)), (2, " ".join(passage[:5] + ["new"] + passage[5:])), (3, " ".join(passage[::-1]))]
    items = spark.createDataFrame([("p", " ".join(passage))], "item_id string, text string")
    got = {r["doc_id"]: r for r in find_test_passages(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert [(got[k]["items"], got[k]["near_items"]) for k in (1, 2, 3)] == [(["p"], []), ([], ["p"]), ([], [])]


def test_near_matches_across_stretches_repeated_rows_and_windows_of_few_words(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "STRETCH", 8)
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    near = passage[:5] + ["new"] + passage[5:]
    docs = [(k, " ".join(["filler"] * k + near)) for k in range(17)] + [(3, " ".join(["filler"] * 3 + near))] * 2
    docs += [(20, "so so so"), (21, "so it is"), (22, "it so"), (None, None)]
    items = spark.createDataFrame([("p", " ".join(passage)), ("one", "so so"), ("two", "so it")], "item_id string, text string")
    got = sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["items"], r["near_items"])
                 for r in find_test_passages(spark.createDataFrame(docs, "doc_id long, text string"), items).collect())
    want = [(k, [], ["p"]) for k, _ in docs[:19]] + [(20, ["one"], []), (21, ["two"], ["one"]), (22, [], ["one", "two"]), (-1, [], [])]
    assert got == sorted(want)


def test_lists_are_intersected_without_moving_the_index(spark, monkeypatch):
    plans = {}

    def recorded(df, label, write=decontamination.materialise):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, label)

    monkeypatch.setattr(decontamination, "materialise", recorded)
    docs, items = corpus()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        find_test_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only what is found is grouped.
    assert "SortMergeJoin" not in plans["candidates"] and plans["candidates"].count("Exchange hashpartitioning") == 1


def test_clusters_are_those_of_brute_force(spark):
    rng = random.Random(5)
    rows = [(k, [rng.uniform(-1, 1) + (k % 3) * 2 for _ in range(4)]) for k in range(40)]
    odd = [(50, None), (51, [1.0]), (52, [1.0, None, 2.0, 3.0]), (53, [1.0, math.nan, 2.0, 3.0]), (54, [math.inf, 0.0, 0.0, 0.0]), (None, [0.5] * 4)]
    rows += [rows[3], (41, rows[3][1])]
    whole = [(k, [math.floor(64 * x) for x in v]) for k, v in rows + odd[-1:]]
    first = sorted((sha256(f"1:{k}".encode()).hexdigest(), v) for k, v in whole if k is not None)[:5]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(3):
        at = [nearest(v)[1] for _, v in whole]
        for k in range(5):
            own = [v for (_, v), a in zip(whole, at) if a == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    want = [(k, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for k, v in whole]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = cluster_vectors(vectors, components=4, clusters=5).collect()
    assert sorted(((r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in got), key=repr) == sorted(want, key=repr)
    assert {r["inertia"] for r in got} == {sum(x[2] for x in want)}
    assert not cluster_vectors(vectors.filter("vec_id > 49"), components=4).count()


@pytest.mark.parametrize("block", [64, 2])
def test_differences_are_those_of_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", block)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 7)
    rng = random.Random(2)
    docs = [(k, " ".join(rng.choices(["Über", "a", "b2c", "dd", "E"] + [f"x{'y' * j}" for j in range(12)], k=rng.randrange(30))),
             rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "ß", None])) for k in range(150)]
    docs += [(200, None, "en", "silent"), (201, "alone", "fr", "one"), docs[7]]
    words = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    want = []
    for lang in {d[2] or "" for d in docs}:
        part = [(d[3] or "", words.findall(low(d[1]))) for d in docs if (d[2] or "") == lang]
        held = Counter(t for _, w in part for t in set(w))
        kept = [t for t in held if held[t] >= 5]
        counts = {s: Counter(t for g, w in part if g == s for t in w if t in kept) for s, _ in part}
        every = sum(counts.values(), Counter())

        def share(c, kept=kept):
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}

        for s, c in counts.items():
            own, mean = share(c), share(every)
            pairs = sorted((-sum(abs(own[t] - x) for t, x in share(o).items()), other.encode()) for other, o in counts.items() if other != s)
            terms = sorted((mean[t] - own[t], t.encode()) for t in kept if c[t] and own[t] > mean[t])[:3]
            want += [(lang, s, p, item.decode(), -v, k + 1) for p, found in (("pair", pairs), ("term", terms)) for k, (v, item) in enumerate(found)]
    df = spark.createDataFrame([(*d, "x", "y", 1) for d in docs], DOCS)
    assert sorted(tuple(r) for r in source_divergence(df, min_docs=5, term_ranks=3).collect()) == sorted(want)
    assert not source_divergence(df.limit(0)).count()


def test_texts_are_compared_in_one_pass(spark):
    rows = [(1, "some text of a few words", "some text of few words"), (2, None, ""), (3, "some text of a few words", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string")
    got = compare_texts(df, "text", ["other"], StructType(df.schema.fields[:1])).collect()
    for (doc, a, b), r in zip(rows, got):
        pair = fingerprint(a or ""), fingerprint(b or "")
        assert (r["doc_id"], r["text_print"], r["other_likeness"]) == (doc, pair[0].tobytes(), likeness(*pair))
    with pytest.raises(ValueError, match="fingerprint"):
        add_fingerprints(df.withColumnRenamed("other", "Fingerprint"))
    assert pa.array([r["other_print"] for r in got]).null_count == 0


def test_common_strings_meet_in_lanes_with_the_same_result(spark, monkeypatch):
    rng = random.Random(8)
    notice = " ".join(str(rng.random()) for _ in range(30))
    docs = spark.createDataFrame([(k, f"{rng.random()} " * rng.randrange(3) + notice + f" {rng.random()}" * 9) for k in range(80)], "doc_id long, text string")
    once = sorted((r["doc_id"], bytes(r["kept"])) for r in remove_repeated_strings(docs).collect())
    monkeypatch.setattr(repeated_strings, "COMMON_COPIES", 2)
    assert once == sorted((r["doc_id"], bytes(r["kept"])) for r in remove_repeated_strings(docs).collect())
    assert all(len(kept) < len(notice) for _, kept in once)


def test_long_passages_are_cut_between_whole_characters(spark):
    shared = " ".join(f"wort{k}" for k in range(60))
    short = "notice " * 30
    docs = spark.createDataFrame([(1, f"é {shared} ü end"), (2, f"è {shared} ö stop"), (3, short), (4, short + "."), (5, None)], "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"] or b"").decode() for r in remove_repeated_strings(docs, 200, words=50).collect()}
    assert "wort3" not in got[1] + got[2] and got[1].startswith("é") and got[2].endswith("ö stop") and got[3] == short
