"""How far the sources of a corpus differ in their use of terms.

A source uses each term at some count level, and the price of a level, its
smoothed share, is known.  A block of terms is a matrix of indicator columns,
one for each source and level.  The product of its transpose with itself holds
every joint table: how many terms stand at one level in one source and at some
level in another.  Pricing the tables and adding the blocks gives the exact
difference of every two sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise, slices
from cohortkit.llm.words import NOT_LETTERS, spaced_words
from cohortkit.operators.joins import checked_broadcast

# Documents of a language that a term must stand in.
MIN_DOCS = 30
# Occurrences added to each count, and the whole that shares are parts of.
EXTRA = 5
WHOLE = 1_000_000_000
TERM_RANKS = 50
# Terms and sources that one matrix covers.
BLOCK_TERMS = 256
BLOCK_SOURCES = 64
# Bytes of text whose terms are counted at a time.
COUNT_BYTES = 16 << 20


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, for one slice of the texts at a time."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)
        for first, stop in slices(sizes, COUNT_BYTES):
            rows = batch.slice(first, stop - first)
            lists = pc.split_pattern(rows["text"], " ")
            words = lists.flatten().dictionary_encode()
            terms, code = words.dictionary, words.indices.to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
            real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[code]
            held, n = np.unique(doc[real] * len(terms) + code[real], return_counts=True)
            groups = [rows[c].dictionary_encode() for c in ("lang", "source")]
            lang, source = (g.indices.to_numpy().astype(np.int64) for g in groups)
            group = lang * len(groups[1].dictionary) + source
            used, at = np.unique(group[held // len(terms)] * len(terms) + held % len(terms), return_inverse=True)
            lang, source = np.divmod(used // len(terms), len(groups[1].dictionary))
            yield pa.record_batch({"lang": groups[0].dictionary.take(pa.array(lang)), "source": groups[1].dictionary.take(pa.array(source)),
                                   "term": terms.take(pa.array(used % len(terms))), "n": np.bincount(at, n, len(used)).astype(np.int64),
                                   "docs": np.bincount(at, minlength=len(used))})


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, term, n) of the terms that stand in ``min_docs`` documents of their language at least."""
    spaced = docs.select("lang", "source", spaced_words(F.col("text"), NOT_LETTERS).alias("text"))
    counts = materialise(spaced.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    return counts.drop("docs").join(kept.select("lang", "term"), ["lang", "term"])


def _price(n: Column, total: Column | None = None) -> Column:
    """The smoothed share of ``n`` among ``total`` occurrences of ``terms`` terms, in whole parts of WHOLE."""
    above = (n + EXTRA).cast("decimal(27,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    below = (F.col("total") if total is None else total) + F.col("terms") * EXTRA
    return F.call_function("div", above, below.cast("decimal(38,0)")).cast("long") + 1


def _joint_prices(table: pa.Table) -> pa.Table:
    """Differences summed over the block's terms, for each place in one block of sources and each in another."""
    sides = []
    for column in ("left_prices", "right_prices"):
        prices = table[column].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        levels = [np.unique(source, return_inverse=True) for source in prices.T]
        first = np.cumsum([0, *(len(level) for level, _ in levels)])
        indicators = np.zeros((len(prices), first[-1]), np.float32)
        for k, (_, at) in enumerate(levels):
            indicators[np.arange(len(prices)), first[k] + at] = 1
        sides.append((indicators, np.concatenate([level for level, _ in levels]), first[:-1]))
    (a, price_a, first_a), (b, price_b, first_b) = sides
    # A block has few terms, so these sums of ones are exact.
    joint = np.rint(a.T @ b).astype(np.int64)
    priced = joint * np.abs(price_a[:, None] - price_b[None, :])
    sums = np.add.reduceat(np.add.reduceat(priced, first_a, axis=0), first_b, axis=1)
    number, other = np.indices(sums.shape).reshape(2, -1)
    block = {c: pa.array([table[c][0].as_py()] * sums.size, kind) for c, kind in (("lang", pa.string()), ("left", pa.int32()), ("right", pa.int32()))}
    return pa.table({**block, "number": number, "other": other, "value": sums.ravel()})


def pair_differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, number, other, value): price differences of two sources, summed over all terms of their language.

    ``counts`` holds lang, term, number and price of each term that a source
    uses; ``groups`` lang, number, terms and the price ``unused`` of all others.
    """
    block, slot = (F.col("number") / BLOCK_SOURCES).cast("int"), F.col("number") % BLOCK_SOURCES
    blocks = (groups.groupBy("lang", "terms", block.alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("number", "unused")))["unused"].alias("unused")))
    used = (counts.groupBy("lang", "term", block.alias("block"))
            .agg(F.map_from_entries(F.collect_list(F.struct(slot.cast("int").alias("slot"), "price"))).alias("used")))
    dense = F.transform("unused", lambda price, k: F.coalesce(F.try_element_at("used", k), price))
    rows = materialise(counts.select("lang", "term").distinct().join(checked_broadcast(blocks), "lang")
                       .join(used, ["lang", "term", "block"], "left").select("lang", "term", "terms", "block", dense.alias("prices")), "prices")
    part = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / BLOCK_TERMS)).alias("part")
    left = rows.select("lang", "term", part, F.col("block").alias("left"), F.col("prices").alias("left_prices"))
    right = rows.select("lang", "term", F.col("block").alias("right"), F.col("prices").alias("right_prices"))
    sums = (left.join(right, ["lang", "term"]).filter(F.col("left") <= F.col("right")).drop("term")
            .groupBy("lang", "part", "left", "right")
            .applyInArrow(_joint_prices, "lang string, left int, right int, number long, other long, value long"))
    number, other = (F.col("number") + F.col("left") * BLOCK_SOURCES, F.col("other") + F.col("right") * BLOCK_SOURCES)
    turned = sums.filter("left <> right").select("lang", other.alias("number"), number.alias("other"), "value")
    return sums.select("lang", number.alias("number"), other.alias("other"), "value").unionByName(turned).groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, term_ranks: int = TERM_RANKS) -> DataFrame:
    """Rank, for each source of a language, the other sources by difference and the terms it uses more than the language does.

    Reads text, lang and source; nulls there count as empty.  A term is a run
    of letters, and those in ``min_docs`` documents of a language are compared.
    A share is 1 + floor(WHOLE * (n + EXTRA) / (total + EXTRA * terms)).
    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source, by the sum of differences of all shares; part ``term`` the
    first ``term_ranks`` terms by how far the source's share lies above the
    language's.  Ties rank by item.  Sources without terms take part; without
    compared terms all differences are 0; repeated rows count each time.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = materialise(term_counts(docs, min_docs), "kept-counts")
    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = of_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    none = F.lit(0).cast("long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = materialise(docs.select("lang", "source").distinct()
                         .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                         .join(langs, "lang", "left")
                         .select("lang", "source", place.alias("number"), *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")]), "sources")
    used = materialise(counts.join(checked_broadcast(groups), ["lang", "source"]).withColumn("price", _price(F.col("n"))), "used")

    names = groups.select("lang", "source", "number")
    pairs = names.join(names.select("lang", F.col("source").alias("item"), F.col("number").alias("other")), "lang").filter("number != other")
    known = pair_differences(used, groups.filter("terms > 0").withColumn("unused", _price(none)))
    pairs = (pairs.join(known, ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", none).alias("value")))

    in_lang = _price(F.col("lang_n"), F.col("lang_total"))
    terms = (used.join(of_lang, ["lang", "term"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                         (F.col("price") - in_lang).alias("value")).filter("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).filter(F.col("rank") <= term_ranks))
