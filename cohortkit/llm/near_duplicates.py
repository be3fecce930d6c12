"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

The hash range is cut into one bucket for each register.  A register keeps
the least hash of its bucket as the count of its leading zeros and a few bits
behind them.  Documents that agree in all registers of a band are candidates;
the share of equal registers, corrected for chance agreement, rules out most
of them, and the full sets decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise, mix64, utf8_slices
from cohortkit.llm.components import connected_components
from cohortkit.llm.shingles import shingle_sets

# Two sets with a similarity of 0.8 share no band with a chance of 5e-7.
BANDS, BAND_SIZE = 48, 6
REGISTERS = BANDS * BAND_SIZE
MANTISSA = 10
EMPTY = np.uint16(0xFFFF)
# Unequal least hashes still give equal registers with about this chance.
CHANCE = 0.6 / (1 << MANTISSA)
# Lowest hash of each register's bucket.
FLOORS = np.array([(k << 64) // REGISTERS + (k > 0) for k in range(REGISTERS)], np.uint64)

# The registers' lowest bits once more, as 64-bit words for estimates within SQL.
PLANES, WORDS = 4, -(-REGISTERS // 64)

SKETCH = "id long, n_shingles long, set_key long, bands array<long>, registers binary, planes array<long>"


def registers_of(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(registers, band keys) of one sorted set of hashes; bands without any hash have no key."""
    place = np.searchsorted(found, FLOORS)
    filled = np.diff(np.append(place, len(found))) > 0
    least = found[np.minimum(place, len(found) - 1)]
    share, power = np.frexp(((least - FLOORS) * np.uint64(REGISTERS)).astype(np.float64) + 1.0)
    packed = ((64 - power).clip(0, 62).astype(np.int64) << MANTISSA) + ((share * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    registers = np.where(filled, packed, EMPTY).astype(np.uint16)
    rows = np.where(filled, registers, EMPTY).reshape(BANDS, BAND_SIZE)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix64(keys * np.uint64(0x100000001B3) + column)
    # The band's first hash in full keeps apart the bands of short texts, which hold little else.
    whole = np.where(filled, least, 0).reshape(BANDS, BAND_SIZE)
    keys = mix64(keys ^ whole[np.arange(BANDS), filled.reshape(BANDS, BAND_SIZE).argmax(1)])
    return registers, keys[filled.reshape(BANDS, BAND_SIZE).any(1)]


def bit_planes(registers: np.ndarray) -> np.ndarray:
    """Bit 0 of all registers in ``WORDS`` words, then bit 1, and so on."""
    bits = np.zeros((PLANES, WORDS * 64), np.uint8)
    bits[:, :REGISTERS] = registers >> np.arange(PLANES, dtype=np.uint16)[:, None] & 1
    return np.packbits(bits).view(np.int64)


def may_be_alike(a: str, b: str, least: float) -> Column:
    """The test of :func:`likely_pairs` on the bit planes of two rows with columns ``planes`` and ``size``."""
    def unequal(word: int) -> Column:
        return F.bit_count(reduce(Column.bitwiseOR, [
            F.col(f"planes{a}")[k].bitwiseXOR(F.col(f"planes{b}")[k]) for k in range(word, PLANES * WORDS, WORDS)]))

    union = (F.col(f"size{a}") + F.col(f"size{b}")) / (1 + least)
    used = REGISTERS * (1 - F.exp(-union / REGISTERS))  # registers that a union of this size fills
    error = F.sqrt(least * (1 - least) * used * (1 - used / (union + 1)))
    # Unequal registers agree in all planes with a chance of one in 2 ** PLANES.
    return reduce(Column.__add__, map(unequal, range(WORDS))) <= (1 - least) * (1 - 0.5 ** PLANES) * used + 5 * error + 1


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """One row for each document: size and key of its shingle set, band keys, registers."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch["text"]):
                sets = shingle_sets(data, offsets, words)
                made = [registers_of(x) if len(x) else (None, None) for x in sets]
                keys = [int(mix64(x).sum(dtype=np.uint64).astype(np.int64)) if len(x) else None for x in sets]
                yield pa.record_batch({
                    "id": batch["doc_id"][first:first + len(sets)], "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "set_key": pa.array(keys, pa.int64()),
                    "bands": pa.array([None if k is None else k.view(np.int64) for _, k in made], pa.list_(pa.int64())),
                    "registers": pa.array([None if r is None else r.tobytes() for r, _ in made], pa.binary()),
                    "planes": pa.array([None if r is None else bit_planes(r) for r, _ in made], pa.list_(pa.int64()))})

    return materialise(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH), "sketches")


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard estimates from rows of registers, less the agreements that chance explains, and the registers used."""
    used = np.maximum(((a != EMPTY) | (b != EMPTY)).sum(1), 1)
    share = ((a == b) & (a != EMPTY)).sum(1) / used
    return (share - CHANCE) / (1 - CHANCE), used


def likely_pairs(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose estimate lies at most five standard errors under ``least``.

    The registers hold a sample of the union, drawn without replacement, so
    the error vanishes as the union gets as small as the registers' number.
    """
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                share, used = estimated_similarity(a, b)
                union = np.maximum((batch["na"].to_numpy() + batch["nb"].to_numpy()) / (1 + least), used + 1)
                error = np.sqrt(least * (1 - least) / used * (1 - used / union))
                likely = pa.array(share >= least - 5 * error - 1 / used)
                yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(likely)

    of = sketches.select("id", "registers", "n_shingles")
    return (pairs.join(of.toDF("a", "ra", "na"), "a").join(of.toDF("b", "rb", "nb"), "b").select("a", "b", "ra", "rb", "na", "nb")
            .mapInArrow(estimate, "a long, b long"))


def with_similarity(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Add the sizes ``common`` and ``total`` of intersection and union of the full shingle sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right: dict[int, np.ndarray] = {}
            for first, data, offsets in utf8_slices(batch["ta"]):
                a = shingle_sets(data, offsets, words)
                rows = batch.slice(first, len(a))
                ids = rows["b"].to_pylist()
                new = {x: k for k, x in enumerate(ids) if x not in right}
                right = {x: right[x] for x in set(ids) & set(right)}
                texts = rows["tb"].take(pa.array(list(new.values()), pa.int64()))
                for at, some, ends in utf8_slices(texts):
                    right.update(zip(list(new)[at:at + len(ends) - 1], shingle_sets(some, ends, words)))
                common = [len(np.intersect1d(x, right[y], assume_unique=True)) for x, y in zip(a, ids)]
                total = [len(x) + len(right[y]) - n for x, y, n in zip(a, ids, common)]
                yield pa.record_batch({"a": rows["a"], "b": rows["b"], "common": pa.array(common, pa.int64()),
                                       "total": pa.array(total, pa.int64())})

    text = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return (pairs.select("a", "b").join(text.toDF("a", "ta"), "a").join(text.toDF("b", "tb"), "b")
            .select("a", "b", "ta", "tb").mapInArrow(compare, "a long, b long, common long, total long"))


def with_shareable(nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(id, size, shared): each node's shingles, and how many of them any other of ``nodes`` has.

    Shingles that a task has seen twice are sent on once, so those of a large
    group of copies cost no more than those of one document.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch["text"]):
                sets = shingle_sets(data, offsets, words)
                owner = np.repeat(batch["id"].to_numpy()[first:first + len(sets)], [len(x) for x in sets])
                found, at, n = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
                yield pa.record_batch({"shingle": found.view(np.int64), "id": owner[at], "n": n})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(nodes.select("id"), "id", "left_semi")
    own = (texts.mapInArrow(counts, "shingle long, id long, n long").groupBy("shingle")
           .agg(F.sum("n").alias("n"), F.min("id").alias("id")).filter("n = 1").groupBy("id").agg(F.count("*").alias("own")))
    return (nodes.join(own, "id", "left")
            .select("id", F.col("n_shingles").alias("size"), (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("shared")))


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """Components of documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    Returns doc_id, n_shingles, component_id (the least doc_id of the
    component) and kept (whether that is the row's own).  Equal sets are one
    node from the start, so copies are never paired.  In each band's bucket
    all documents are compared with its head only: the one whose bands are
    the most common, which is the least edited of a group of near copies.
    That joins all but a few.  For those that their bucket's head leaves
    apart, the shingles that no other document has bound the similarity with
    any of them; only pairs within that bound, and within that of their
    registers' bits, are compared.  So groups of
    near copies and common passages cost few comparisons, and no bucket is
    capped.

    Texts without words, null ones included, are linked with nothing.  A row
    without an id is its own component (null).  Rows that share an id are one
    document, linked by any of its texts.
    """
    sketches = sketch_documents(docs, words)
    nodes = sketches.filter("set_key is not null and id is not null").groupBy("set_key", "n_shingles").agg(F.min("id").alias("node"))
    members = materialise(sketches.select("id", "n_shingles", "set_key").join(nodes, ["set_key", "n_shingles"], "left")
                          .select("id", "n_shingles", F.coalesce("node", "id").alias("node")), "members")
    single = materialise(sketches.join(members.filter("id = node and n_shingles > 0").select("id").distinct(), "id", "left_semi")
                         .dropDuplicates(["id"]), "nodes")

    def linked(likely: DataFrame) -> DataFrame:
        compared = with_similarity(materialise(likely, "likely"), docs, words)
        return materialise(compared.filter(F.col("common") * 100 >= F.col("total") * percent).select("a", "b").distinct(), "links")

    rows = single.select("id", F.explode("bands").alias("band"))
    shared = materialise(rows.join(rows.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"), "buckets")
    common = shared.groupBy("id").agg(F.struct(F.sum("n"), -F.col("id")).alias("rank"))
    heads = shared.join(common, "id").groupBy("band").agg(F.max_by("id", "rank").alias("head"))
    held = shared.join(heads, "band").select("band", "id", "head")
    to_heads = held.filter("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    links = linked(likely_pairs(to_heads, single, percent / 100))

    first = connected_components(links)
    placed = shared.select("band", "id").join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    apart = materialise(placed.join(mixed.select("band"), "band", "left_semi"), "apart")
    left = single.select("id", "n_shingles").join(apart.select("id"), "id", "left_semi")
    for _ in range(2):  # without those that can be like no other, fewer shingles count as shared
        bounds = materialise(with_shareable(left, docs, words).filter(F.col("shared") * 100 >= F.col("size") * percent), "bounds")
        left = bounds.select("id", F.col("size").alias("n_shingles"))
    able = (apart.join(bounds, "id")
            .join(single.select("id", "planes", "bands"), "id"))
    other = able.toDF(*[f"{c}_2" for c in able.columns])
    enough = F.least("shared", "shared_2") * (100 + percent) >= (F.col("size") + F.col("size_2")) * percent
    # A pair with several bands in common counts in the first of them.
    once = F.array_intersect("bands", "bands_2")[0] == F.col("band")
    rest = (able.join(other, (F.col("band") == F.col("band_2")) & (F.col("id") > F.col("id_2"))
                      & (F.col("component") != F.col("component_2")) & enough & may_be_alike("", "_2", percent / 100) & once)
            .select(F.col("id").alias("a"), F.col("id_2").alias("b"), F.col("component").alias("of_a"), F.col("component_2").alias("of_b")))
    rest = materialise(rest, "rest")
    late = linked(rest.select("a", "b")).join(rest, ["a", "b"]).select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    joined = connected_components(late).toDF("component", "joined")  # the late links join whole components
    return (members.join(first.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
            .join(joined, "component", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("joined", "component").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))
