"""Toxicity of texts by a weighted finite-state grammar over clauses.

Small transducers turn words into symbols: insult, threat, target, negation
and reported speech.  Their composition reads a clause from left to right and
weighs each insult or threat by what stands around it, so that a denied or
quoted insult counts less than one thrown at somebody.  The insults and their
weights are learned from labelled texts, as words and as word beginnings, and
so is the common weight of all threats.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise, mix64, utf8_slices
from cohortkit.llm.shingles import shingle_sets

# Labelled texts that the insults are learned from, at most, and terms kept.
SAMPLE_ROWS = 20_000
MOST_TERMS = 5_000
# Least log-likelihood ratio of a term, so that chance finds none in small samples.
EVIDENCE = 20.0
HEAVIEST = 8.0
LEAST_WEIGHT = 1.5
# Words without news that are added to those of clean texts with a term.
PRIOR_WORDS = 2_000
BEGINNINGS = (4, 5, 6)


class Insult(NamedTuple):
    """What a term says: ``first`` for occurring at all, ``more`` for each further time, ``drag`` for each word around it.

    ``more`` and ``drag`` are the log-likelihood ratio of two rates.  So a term
    that clean texts also hold now and then counts where it is dense only.
    """

    first: float
    more: float = 0.0
    drag: float = 0.0


THREATS = frozenset("kill hurt murder strangle destroy töten umbringen tuer frapper matar golpear".split())
# All threats count as one term, whose name no word has.
THREAT = "(threat)"
# "He hurt his knee" reads like a threat, so one alone must not decide.
HEAVIEST_THREAT = 2.5
# Before labelled texts tell more: how much likelier toxic texts hold a threat, and threats a word in toxic and clean texts with any.
THREAT_RATIO, THREAT_RATE, USUAL_THREAT_RATE = 3.0, 0.02, 0.005
# Labelled texts that this ratio counts for.
PRIOR_TEXTS = 5
TARGETS = frozenset("you your u he she they them du dich dir ihr euch tu te toi vous tú usted ustedes vosotros".split())
NEGATIONS = frozenset("not never no isn't aren't nicht kein keine nie pas jamais nunca jamás".split())
REPORTS = frozenset("said says called wrote claimed quoted sagte nannte schrieb dit disait dijo llamó escribió".split())
# Factors of an insult behind a negation, in reported speech, and near a target.
DENIED, QUOTED, AIMED = 0.4, 0.5, 1.3
NEAR = 2

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]")


def forms(word: str) -> Iterator[str]:
    """The terms that a word may match: itself, and its beginnings marked with a star."""
    yield word
    for n in BEGINNINGS:
        if len(word) > n:
            yield f"{word[:n]}*"


def _count_terms(texts: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """(term, docs, times, words): texts with the term, its occurrences, and all words of those texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text in batch["text"]:
                words = _WORD.findall((text.as_py() or "").lower())
                for term, n in Counter(f for w in words for f in forms(w) if among is None or f in among).items():
                    sums = seen.setdefault(term, [0, 0, 0])
                    for k, x in enumerate((1, n, len(words))):
                        sums[k] += x
        docs, times, words = zip(*seen.values()) if seen else ((), (), ())
        yield pa.record_batch({"term": pa.array(list(seen), pa.string()), **{
            name: pa.array(x, pa.int64()) for name, x in (("docs", docs), ("times", times), ("words", words))}})

    counts = texts.select("text").mapInArrow(count, "term string, docs long, times long, words long")
    return counts.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("docs", "times", "words")])


def evidence(a: int, n: int, b: int, m: int) -> float:
    """Log-likelihood ratio of ``a`` among ``n`` and ``b`` among ``m`` having one common rate."""
    rate = (a + b) / (n + m)
    return 2 * sum(x * math.log(x / e) for x, e in ((a, n * rate), (n - a, n * (1 - rate)), (b, m * rate), (m - b, m * (1 - rate))) if x)


def _one_of_each(labelled: DataFrame) -> DataFrame:
    """Leave out near copies, whose common words would pass for marks of their label.

    Near copies mostly agree in the least hash of their word shingles, and
    hardly ever differ in those of two independent hashes.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch["text"]):
                sets = shingle_sets(data, offsets, 5)
                yield pa.record_batch({
                    "text": batch["text"][first:first + len(sets)], "toxic": batch["toxic"][first:first + len(sets)],
                    "least": pa.array([int(x[0].astype(np.int64)) if len(x) else None for x in sets], pa.int64()),
                    "other": pa.array([int(mix64(x).min().astype(np.int64)) if len(x) else None for x in sets], pa.int64())})

    signed = labelled.mapInArrow(sign, "text string, toxic int, least long, other long")
    return signed.dropDuplicates(["toxic", "least"]).dropDuplicates(["toxic", "other"]).select("text", "toxic")


def threat_weight(toxic: Sequence[int] = (0, 0, 0), clean: Sequence[int] = (0, 0, 0), n: int = 1, m: int = 1) -> Insult:
    """Weight of threats from (docs, times, words) of the texts with any, among ``n`` toxic and ``m`` clean ones."""
    (docs, times, words), (clean_docs, clean_times, clean_words) = toxic, clean
    even = (docs + clean_docs) / (n + m)
    first = math.log((docs + PRIOR_TEXTS * THREAT_RATIO) / (even * n + PRIOR_TEXTS) * (even * m + PRIOR_TEXTS) / (clean_docs + PRIOR_TEXTS))
    rate = (times + PRIOR_WORDS * THREAT_RATE) / (words + PRIOR_WORDS)
    usual = min(rate, (clean_times + PRIOR_WORDS * USUAL_THREAT_RATE) / (clean_words + PRIOR_WORDS))
    return Insult(min(first, HEAVIEST_THREAT), math.log(rate / usual), rate - usual)


def _count_threats(labelled: DataFrame, insults: Mapping[str, Insult]) -> dict[int, tuple[int, int, int]]:
    """(docs, times, words) of the texts with threats that are no insults themselves, by label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                text = (text.as_py() or "").lower()
                words = _WORD.findall(text)
                if not THREATS.isdisjoint(words):
                    times = sum(term == THREAT for clause in _CLAUSE.split(text) for term, _ in clause_matches(clause, insults))
                    if times:
                        rows.append((toxic, times, len(words)))
            if rows:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], names=["toxic", "times", "words"])

    counts = labelled.mapInArrow(count, "toxic long, times long, words long").groupBy("toxic")
    return {r[0]: tuple(r[1:]) for r in counts.agg(F.count("*"), F.sum("times"), F.sum("words")).collect()}


def learn_insults(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> dict[str, Insult]:
    """Weights of the terms that mark toxic texts, from about ``rows`` labelled ones.

    ``labels`` has doc_id and toxic (0 or 1) for some rows of ``docs`` (doc_id,
    text).  Terms are counted in toxic texts first; only the frequent ones are
    then counted in the others.  ``THREAT`` stands for all threats.  Without
    toxic or without clean texts there are none.
    """
    known = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    share = min(1.0, rows / max(1, known.count()))
    some = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample's bound is also that of this broadcast.
    part = materialise(_one_of_each(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
                                    .select("text", F.col("toxic").cast("int"))), "labelled")
    toxic, clean = part.filter("toxic = 1"), part.filter("toxic = 0")
    n, m = toxic.count(), clean.count()
    if not n or not m:
        return {}
    often = _count_terms(toxic).filter(F.col("docs") >= max(3, n // 500)).orderBy(F.desc("docs"), "term").limit(20 * MOST_TERMS)
    found = {r["term"]: r for r in often.collect()}
    other = {r["term"]: r for r in _count_terms(clean, frozenset(found)).collect()}
    counts = {t: tuple(r[c] if r else 0 for r in (own, other.get(t)) for c in ("docs", "times", "words")) for t, own in found.items()}
    sure = {t: evidence(c[0], n, c[3], m) for t, c in counts.items() if c[0] * m > c[3] * n}
    chosen: dict[str, Insult] = {}
    for term in sorted(sure, key=lambda t: (-sure[t], -len(t.rstrip("*")), t)):
        stem = term.rstrip("*")
        if sure[term] < EVIDENCE or len(chosen) == MOST_TERMS:
            break
        if not chosen.keys().isdisjoint(forms(stem)):
            continue  # a shorter term marks these texts, and more surely
        # A beginning must be telling without the longer terms that are chosen already.
        longer = [counts[t] for t in chosen if term != stem and t.startswith(stem)]
        docs, times, words, clean_docs, clean_times, clean_words = (x - sum(y) for x, *y in zip(counts[term], *longer))
        if docs <= 0 or times <= 0 or words <= 0 or evidence(docs, n, max(0, clean_docs), m) < EVIDENCE:
            continue
        first = math.log((docs + 0.5) / (n + 1) * (m + 1) / (max(0, clean_docs) + 0.5))
        if first >= LEAST_WEIGHT:
            rate = times / words
            usual = min(rate, (max(0, clean_times) + rate * PRIOR_WORDS) / (max(0, clean_words) + PRIOR_WORDS))
            chosen[term] = Insult(min(first, HEAVIEST), math.log(rate / usual), rate - usual)
    threats, none = _count_threats(part, chosen), (0, 0, 0)
    return chosen | {THREAT: threat_weight(threats.get(1, none), threats.get(0, none), n, m)}


def clause_matches(clause: str, insults: Mapping[str, Insult]) -> list[tuple[str, float]]:
    """What the composed transducers give for one clause: each insult or threat, and how far it counts."""
    words = _WORD.findall(clause.lower())
    found, reported, denied, aimed = [], False, -NEAR - 1, -NEAR - 1
    for k, word in enumerate(words):
        reported |= word in REPORTS
        if word in NEGATIONS:
            denied = k
        elif word in TARGETS:
            aimed = k
        term = next((f for f in forms(word) if f in insults), None)
        near = k - aimed <= NEAR or any(w in TARGETS for w in words[k + 1:k + 1 + NEAR])
        if term is None and near and word in THREATS:
            term = THREAT  # it needs somebody whom it is aimed at, which adds nothing then
        if term is not None:
            aim = AIMED if near and term != THREAT else 1
            found.append((term, (DENIED if k - denied <= NEAR else 1) * (QUOTED if reported else 1) * aim))
    return found


def text_weight(matches: Mapping[str, float], n_words: int, insults: Mapping[str, Insult]) -> float:
    """Log-odds that the matches of a text of ``n_words`` words add; a term that is rare for the length takes nothing from others."""
    total = 0.0
    for term, times in matches.items():
        own = insults[term] if term in insults else threat_weight()
        total += max(0.0, own.first * min(times, 1.3) + own.more * max(0.0, times - 1) - own.drag * n_words)
    return total


class Scorer:
    """Scores columns of texts; made once for each task."""

    def __init__(self, insults: Mapping[str, Insult], prior: float):
        self.insults, self.base = insults, math.log(prior / (1 - prior))
        self.finder = ahocorasick.Automaton()
        for stem in {t.rstrip("*") for t in insults if t != THREAT} | THREATS:
            self.finder.add_word(stem, len(stem))
        self.finder.make_automaton()

    def score(self, text: str) -> tuple[float, int]:
        """The score, and how many clauses hold an insult or threat."""
        text, matches, clauses, stop = text.lower(), Counter(), 0, 0
        for end, size in self.finder.iter(text):
            start = end - size + 1
            # One clause is read once, from its first word that may weigh anything.
            if start < stop or start and text[start - 1].isalpha():
                continue
            begin = max((m.end() for m in _CLAUSE.finditer(text, stop, start)), default=stop)
            found = _CLAUSE.search(text, end + 1)
            stop = found.end() if found else len(text)
            own = clause_matches(text[begin:stop], self.insults)
            clauses += bool(own)
            for term, times in own:
                matches[term] += times
        weight = text_weight(matches, len(text.split()), self.insults) if matches else 0.0
        return 1 / (1 + math.exp(-self.base - weight)), clauses


def score_toxicity(docs: DataFrame, insults: Mapping[str, Insult], prior: float = 0.1) -> DataFrame:
    """doc_id, score (0 to 1) and clauses (how many weigh anything) of ``doc_id, text``.

    The score is the logistic of the matches' weights over the odds of ``prior``.
    Null and empty texts have the prior's score.  Repeated rows are all scored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(insults, prior)
        for batch in batches:
            made = [scorer.score(x.as_py() or "") for x in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array([s for s, _ in made], pa.float64()),
                                   "clauses": pa.array([n for _, n in made], pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, clauses long")


def drop_toxic(docs: DataFrame, insults: Mapping[str, Insult], limit: float = 0.7, prior: float = 0.1) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores under ``limit``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(insults, prior)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(x.as_py() or "")[0] < limit for x in batch["text"]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
