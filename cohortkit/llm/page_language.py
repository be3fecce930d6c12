"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

The text gives a likelihood for each language.  What the markup declares, the
end of the address and the host are informative only as far as pages bear
them out, so their likelihoods and priors are counts of the pages' own text
posteriors.  A host with few pages leans on its domain, and that on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise, utf8_slices
from cohortkit.llm.page_text import main_text

SAMPLE_ROWS = 20_000
BUCKETS = 1 << 14
# Letters in a row depend on each other: a text counts as this many at most.
EFFECTIVE_GRAMS = 100
# Pages that a coarser level's prior counts for.
PRIOR_PAGES = 5.0

_LANG = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", re.I)


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each place on."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    return ((low[:-2] * np.uint32(40503) + low[1:-1]) * np.uint32(40503) + low[2:]) * np.uint32(2654435761) >> np.uint32(18)


def learn_languages(texts: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages of ``text, lang`` and the log shares of letter groups in each, from about ``rows`` distinct texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found = gram_buckets(np.frombuffer(text.encode(), np.uint8)) if len(text) > 2 else []
                seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                np.add.at(seen[lang], found, 1)
        for lang, n in seen.items():
            at = np.flatnonzero(n)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": at, "n": n[at]})

    known = texts.select("text", "lang").filter("text is not null and lang is not null")
    # Copies count once: they are told by two hashes, so that no text is sent to be compared until the sample is drawn.
    signs = known.select(F.xxhash64("text").alias("sign"), F.xxhash64(F.lit(1), "text")).distinct()
    share = min(1.0, rows / max(1, signs.count()))
    part = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()
    counts = part.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    table[np.searchsorted(langs, counts["lang"]), counts["bucket"]] += counts["n"]
    return langs, np.log(table / table.sum(1, keepdims=True))


def _text_evidence(pages: DataFrame, log_shares: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages_html = batch["html"].to_pylist()
            texts = pa.array([main_text(x) for x in pages_html], pa.string())
            declared = [m[1].lower() if (m := _LANG.search(x or "")) else None for x in pages_html]
            rows = []
            for _, data, offsets in utf8_slices(texts):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    found = gram_buckets(data[a:b]) if b - a > 2 else np.zeros(0, np.int64)
                    rows.append(log_shares[:, found].mean(1) * min(len(found), EFFECTIVE_GRAMS) if len(found) else np.zeros(len(log_shares)))
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "declared": pa.array(declared, pa.string()),
                                   "fit": pa.array([r.tolist() for r in rows], pa.list_(pa.float64()))})

    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(weigh, "page_id long, url string, declared string, fit array<double>"))


def _shares(scores: Sequence[Column]) -> list[Column]:
    """Probabilities from log scores."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    total = reduce(lambda a, b: a + b, [F.exp(s - top) for s in scores])
    return [F.exp(s - top) / total for s in scores]


def identify_languages(pages: DataFrame, texts: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The likeliest language of each page of ``page_id, url, html``.

    ``texts`` (text, lang) teaches the languages.  Returns page_id, url, lang,
    probability, text_lang (by the text alone) and declared.  Pages without
    text are judged by the rest; null addresses and declarations are a kind of
    their own.  A page's own text never counts toward the priors it is given.
    """
    langs, log_shares = learn_languages(texts, rows)
    if not langs:
        raise ValueError("no labelled text to learn a language from")
    every = range(len(langs))
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    labels = F.split(host, r"\.")
    code = F.regexp_extract(F.try_parse_url("url", F.lit("PATH")), r"^/([A-Za-z]{2})(?:/|$)", 1)
    fits = _text_evidence(pages, log_shares).withColumns({
        "host": F.coalesce(host, F.lit("")), "domain": F.coalesce(F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2)), F.lit("")),
        "suffix": F.concat_ws("/", F.element_at(labels, -1), F.lower(code)), "markup": F.coalesce("declared", F.lit(""))})
    alone = _shares([F.col("fit")[i] for i in every])
    known = materialise(fits.withColumns({f"p{i}": alone[i] for i in every}), "languages")

    sums = [F.sum(f"p{i}") for i in every]
    out = known.crossJoin(F.broadcast(known.agg(F.count("*").alias("n_all"), *[s.alias(f"all{i}") for i, s in zip(every, sums)])))
    for kind in ("domain", "host", "suffix", "markup"):
        out = out.join(known.groupBy(kind).agg(F.count("*").alias(f"n_{kind}"), *[s.alias(f"{kind}{i}") for i, s in zip(every, sums)]), kind)

    def others(kind: str, i: int) -> Column:
        return F.greatest(F.col(f"{kind}{i}") - F.col(f"p{i}"), F.lit(0.0))

    scores = []
    for i in every:
        prior = (others("all", i) + 1) / (F.col("n_all") - 1 + len(langs))
        for kind in ("domain", "host"):
            prior = (others(kind, i) + PRIOR_PAGES * prior) / (F.col(f"n_{kind}") - 1 + PRIOR_PAGES)
        score = F.col("fit")[i] + F.log(prior)
        for kind in ("suffix", "markup"):
            usual = F.col(f"n_{kind}") / F.col("n_all")
            score += F.log((others(kind, i) + PRIOR_PAGES * usual) / (others("all", i) + PRIOR_PAGES))
        scores.append(score)
    def best(values: Column) -> Column:
        return F.element_at(F.array(*[F.lit(x) for x in langs]), F.array_position(values, F.array_max(values)).cast("int"))

    fused = out.withColumn("fused", F.array(*_shares(scores)))
    return fused.select("page_id", "url", best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability"),
                        best(F.array(*[F.col(f"p{i}") for i in every])).alias("text_lang"), "declared")
