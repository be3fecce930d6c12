"""Find passages of test items in a corpus with a positional inverted index.

An item is cut into windows of consecutive words.  The index stores where the
rarest words of each window stand in the corpus, text by text.  A window's
lists are then intersected within each text from its rarest word on, each
shifted by the word's offset in the window.  What is left lies at the window's
place, or near it, and the exact matches among that are confirmed word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise
from cohortkit.llm.words import word_list
from cohortkit.operators.joins import checked_broadcast

WINDOW = 10
# Words of a window whose lists are stored and intersected.
LISTS = 3
# A near match has each of these words at most this many words from its place.
SLOP = 2
# A text's postings are kept in stretches of so many words, so that a long text is not one large row.
STRETCH = 4096
# Rows with the same key have the same text, so their matches are the same.
KEY = ["row_id", "text_hash"]


def _keyed(docs: DataFrame) -> DataFrame:
    no_id = F.col("doc_id").isNull()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id"),
                       F.xxhash64(no_id, "text").alias("text_hash"))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item_id, window, terms): all runs of ``size`` words; an item of fewer words is one window."""
    listed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                          word_list(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size, F.lit(0)) + 1)
    return (listed.select("item_id", "words", F.explode(starts).alias("at"))
            .select("item_id", F.slice("words", F.col("at"), size).alias("terms"))
            .select("item_id", F.md5(F.array_join("terms", " ")).alias("window"), "terms").distinct())


def rarest_terms(windows: DataFrame, docs: DataFrame, lists: int = LISTS) -> DataFrame:
    """Windows of which all words occur in the corpus, with their ``lists`` rarest words (term, place), rarest first."""
    places = windows.select("window", F.posexplode("terms").alias("place", "term"))
    places = places.groupBy("window", "term").agg(F.min("place").alias("place"))
    found = docs.select(F.explode(word_list(F.col("text"))).alias("term"))
    counts = (found.join(checked_broadcast(places.select("term").distinct()), "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place")))
    return (places.join(counts, "term", "left").groupBy("window").agg(ranked.alias("ranked"))
            .filter(F.col("ranked")[0]["n"] > 0)
            .select("window", F.slice("ranked", 1, lists).alias("ranked")))


def _stretch(position: Column) -> Column:
    return F.greatest(F.floor(position / STRETCH), F.lit(0))


def positional_index(docs: DataFrame, terms: DataFrame, margin: int = WINDOW + SLOP) -> DataFrame:
    """The written postings of ``terms``: a row (row_id, text_hash, stretch, postings) for each stretch of a text.

    ``postings`` has each (position, term) in order, with those up to ``margin`` words before and after the stretch.
    """
    position = F.col("position")
    places = docs.select(*KEY, F.posexplode(word_list(F.col("text"))).alias("position", "term"))
    stretches = F.explode(F.sequence(_stretch(position - margin), _stretch(position + margin))).alias("stretch")
    return materialise(places.join(checked_broadcast(terms), "term").select(*KEY, stretches, "position", "term")
                       .groupBy(*KEY, "stretch").agg(F.sort_array(F.collect_set(F.struct("position", "term"))).alias("postings")), "postings")


def _intersect(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """(row_id, text_hash, window, start, exact) where all of a window's ``ranked`` words stand within ``slop`` words of their places.

    ``start`` counts from the rarest word; ``exact`` says whether all stand right there.
    """
    first = F.col("ranked")[0]
    # A window of one word, however often repeated, has no other list and is held against its own.
    others = F.when(F.size("ranked") > 1, F.slice("ranked", 2, F.size("ranked"))).otherwise(F.col("ranked"))
    rarest = windows.select("window", first["term"].alias("term"), first["place"].alias("place"), others.alias("others"))
    found = (index.select(*KEY, "stretch", "postings", F.posexplode("postings").alias("at", "posting"))
             .select(*KEY, "stretch", "postings", "at", "posting.*").filter(F.col("stretch") == _stretch(F.col("position")))
             .join(checked_broadcast(rarest), "term")
             .select(*KEY, "postings", "at", "window", "place", (F.col("position") - F.col("place")).alias("start"),
                     F.size("others").alias("lists"), F.explode("others").alias("word")))
    # A position has one posting at most, so a word that is ``reach`` words away is no more than ``reach`` postings away.
    reach = F.abs(F.col("word.place") - F.col("place")) + slop
    around = F.slice("postings", F.greatest(F.col("at") + 1 - reach, F.lit(1)), 2 * reach + 1)
    shift = F.col("posting.position") - F.col("start") - F.col("word.place")
    return (found.select(*KEY, "window", "start", "lists", "word", F.explode(around).alias("posting"))
            .filter((F.col("posting.term") == F.col("word.term")) & (F.abs(shift) <= slop))
            .groupBy(*KEY, "window", "start", "lists")
            .agg(F.size(F.collect_set("word.place")).alias("near"), F.count_if(shift == 0).alias("right_there"))
            .filter("near = lists").select(*KEY, "window", "start", (F.col("right_there") == F.col("lists")).alias("exact")))


def find_windows(docs: DataFrame, windows: DataFrame, size: int = WINDOW, lists: int = LISTS, slop: int = SLOP) -> DataFrame:
    """(row_id, text_hash, window, start, exact) for each place where a window matches exactly or nearly.

    ``docs`` is keyed; ``windows`` have at most ``size`` words.  A near match has the window's rarest words within
    ``slop`` words of their places, counted from the rarest one; ``start`` is the word at which the window would begin.
    """
    ranked = materialise(rarest_terms(windows, docs, lists), "rarest")
    index = positional_index(docs, ranked.select(F.explode("ranked.term").alias("term")).distinct(), size + slop)
    found = materialise(_intersect(index, ranked, slop), "candidates")
    # Only texts with a candidate are read again, to compare all words of the window.
    asked = (found.filter("exact and start >= 0").join(checked_broadcast(windows.select("window", "terms")), "window")
             .groupBy(*KEY).agg(F.collect_list(F.struct("window", "start", "terms")).alias("asked")))
    texts = docs.join(checked_broadcast(found.filter("exact").select(*KEY).distinct()), KEY, "left_semi").dropDuplicates(KEY)
    same = F.filter("asked", lambda c: F.slice("words", c["start"] + 1, F.size(c["terms"])) == c["terms"])
    exact = (texts.select(*KEY, word_list(F.col("text")).alias("words")).join(asked, KEY)
             .select(*KEY, F.explode(same).alias("hit")).select(*KEY, "hit.window", "hit.start", F.lit(True).alias("confirmed")))
    return (found.join(exact, [*KEY, "window", "start"], "left")
            .select(*KEY, "window", "start", F.coalesce("confirmed", F.lit(False)).alias("exact")))


def _covered(spans: Column) -> Column:
    """Number of words in any of the sorted ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("stop"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["stop"] - F.greatest(s["start"], acc["stop"]), F.lit(0))).alias("n"),
        F.greatest(s["stop"], acc["stop"]).alias("stop")), lambda acc: acc["n"])


def find_test_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Every row of ``docs`` with the test items of which a window occurs in its text.

    Reads doc_id and text of ``docs``, item_id and text of ``items``; other
    columns play no part.  Returns doc_id, n_words, n_hit (words inside an
    occurrence of any window), items (sorted ids of items with an exact match)
    and near_items (those with a near match only).  Null and empty texts have
    no words and no matches; a null item id counts as an empty one; repeated
    rows each get the same result; without items nothing is hit.
    """
    docs = _keyed(docs)
    cut = materialise(item_windows(items, size), "windows")
    windows = cut.select("window", "terms").distinct()
    found = materialise(find_windows(docs, windows, size, slop=slop), "matches")
    lengths = checked_broadcast(windows.select("window", F.size("terms").alias("length")))
    spans = (found.filter("exact").join(lengths, "window").groupBy(*KEY)
             .agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("spans"))
             .select(*KEY, _covered(F.col("spans")).alias("n_hit")))
    named = (found.select(*KEY, "window", "exact").distinct().join(checked_broadcast(cut.select("window", "item_id")), "window")
             .groupBy(*KEY, "item_id").agg(F.max("exact").alias("exact")).groupBy(*KEY)
             .agg(*[F.sort_array(F.collect_list(F.when(when, F.col("item_id")))).alias(name)
                    for name, when in (("items", F.col("exact")), ("near_items", ~F.col("exact")))]))
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", *KEY, F.size(word_list(F.col("text"))).cast("long").alias("n_words"))
            .join(named, KEY, "left").join(spans, KEY, "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))
