"""Exact removal of long strings that occur more than once in a corpus.

Texts are cut into phrases at rolling-hash triggers, so a repeated string is
cut alike wherever it stands.  Every suffix of the corpus is then a suffix of
a phrase followed by the phrases behind it, and only distinct phrases with
their surroundings need to be told apart.  As only the first ``length`` bytes
of a suffix matter, equal suffixes are found by hash instead of by full order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.llm.common import materialise, utf8_slices
from cohortkit.llm.phrases import byte_sums, phrases
from cohortkit.llm.shingles import SPACE, span_hashes

# String starts that one task compares at a time.
GROUP_STARTS = 1 << 18
# String starts of one core that stay in one group; those of more common ones are dealt out by their hashes.
CORE_STARTS = 1 << 17
# Repeated starts this close cover all bytes between them, so their ends suffice.
STRIDE = 128

# Copies of a core from which its starts are compared in two steps.
COMMON_COPIES = 1 << 12

# Starts are steps from one to the next, which compress well.
_PACKED = "start binary, id binary, key binary, hash binary, known binary"
_PLACE = "id long, key long, first int, last int"
# Tells rows apart, but for repeated rows, which have the same spans anyway.
_ROW = ["id", "key"]


def _row_key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64(F.isnull("doc_id"), "text").alias("key")]


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` with ``counts[i]`` numbers each, in a row."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first - before, counts)


def _phrase_rows(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch["text"]):
                text, start, n, core, whole = phrases(data, offsets, length)
                row = pa.array(text + first)
                yield pa.record_batch({"id": batch["id"].take(row), "key": batch["key"].take(row), "start": start.astype(np.int32),
                                       "n": n.astype(np.int32), "core": core, "whole": whole})

    rows = docs.filter(F.octet_length("text") >= length).select(*_row_key(), "text")
    return materialise(rows.mapInArrow(cut, "id long, key long, start int, n int, core long, whole long"), "phrases")


def _compare_starts(phrases_of: DataFrame, docs: DataFrame, length: int, groups: int) -> DataFrame:
    """(id, key, first, last) of repeated string starts in the phrases listed by text, by stretches of STRIDE.

    Strings of a common core first meet in one of several lanes.  Each lane
    passes one copy of every string on, so no group grows with the copies.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch["text"]):
                rows = batch.slice(first, len(offsets) - 1)
                lists = rows["phrases"]
                counts, own = np.diff(lists.offsets.to_numpy()), lists.flatten()
                begin = own.field("start").to_numpy() + np.repeat(offsets[:-1], counts)
                n = own.field("n").to_numpy()
                at = _spread(begin, n)
                if not len(at):
                    continue
                text = np.repeat(np.repeat(np.arange(len(counts)), counts), n)
                found = span_hashes(byte_sums(data), at, at + length)
                _, where, same, times = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
                # A string seen twice here is settled; one copy goes on, to settle those elsewhere.
                known = times[same] > 1
                sent = np.zeros(len(found), bool)
                sent[where] = True
                # Equal strings have one trigger, so a phrase stays together unless its core is very common.
                core, wide, lanes = (np.repeat(own.field(c).to_numpy().astype(np.uint64), n) for c in ("core", "wide", "lanes"))
                group = (core % np.uint64(groups) + (found >> np.uint64(33)) % wide) % np.uint64(groups)
                # Settled ones that are not sent still need an answer, which any group can give.
                group = np.where(sent, group, found[0] % np.uint64(groups)).astype(np.int64)
                keys = rows["key"].to_numpy()
                lane = np.where(sent & (lanes > 1), 1 + keys[:1].view(np.uint64)[0] % lanes, 0).astype(np.int64)
                kind = (group * 2 + sent) << 31 | lane
                order = np.argsort(kind, kind="stable")
                edges = np.concatenate([[0], np.flatnonzero(np.diff(kind[order])) + 1, [len(order)]])
                values = {"id": rows["id"].to_numpy()[text], "key": keys[text], "hash": found, "known": known}
                yield packed([order[a:b] for a, b in zip(edges[:-1], edges[1:])], group, lane, (at - offsets[text]).astype(np.int32), values)

    def packed(parts: list[np.ndarray], group: np.ndarray, lane: np.ndarray, start: np.ndarray, values: dict) -> pa.RecordBatch:
        return pa.record_batch({
            "group": pa.array([int(group[x[0]]) for x in parts], pa.int32()), "lane": pa.array([int(lane[x[0]]) for x in parts], pa.int32()),
            "start": pa.array([np.diff(start[x], prepend=np.int32(0)).tobytes() for x in parts], pa.binary()),
            **{name: pa.array([v[x].tobytes() for x in parts], pa.binary()) for name, v in values.items()}})

    def repeated(table: pa.Table) -> pa.Table:
        row, key, found, known = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in
                                  (("id", np.int64), ("key", np.int64), ("hash", np.uint64), ("known", bool)))
        start = np.concatenate([np.cumsum(np.frombuffer(x, np.int32), dtype=np.int32) for x in table["start"].to_pylist()])
        order = np.argsort(found)
        ranked = found[order]
        fresh = np.append(True, ranked[1:] != ranked[:-1])
        equal = np.append(~fresh[1:], False) | ~fresh
        hit = np.unique(np.concatenate([order[equal], np.flatnonzero(known)]))
        hit = hit[np.lexsort((start[hit], key[hit], row[hit]))]
        places = row[hit], key[hit], start[hit] // STRIDE
        first = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in places], axis=0))[:len(hit)])
        last = np.append(first[1:], len(hit))[:len(first)] - 1
        out = {"id": row[hit][first], "key": key[hit][first], "first": start[hit][first], "last": start[hit][last]}
        answers = pa.table({**out, "rest": pa.nulls(len(first), rest)})
        if not table["lane"][0].as_py():
            return answers
        one = order[fresh]
        left = packed([one], np.full(len(found), table["group"][0].as_py()), np.zeros(len(found), int), start,
                      {"id": row, "key": key, "hash": found, "known": np.zeros(len(found), bool)})
        nothing = {c: pa.nulls(1, answers.schema.field(c).type) for c in out}
        return pa.concat_tables([answers, pa.table({**nothing, "rest": pa.StructArray.from_arrays(left.columns, left.schema.names)})])

    rest = pa.struct([("group", pa.int32()), ("lane", pa.int32()), *[(c.split()[0], pa.binary()) for c in _PACKED.split(", ")]])
    starts = f"group int, lane int, {_PACKED}"
    fields = ", ".join(c.replace(" ", ": ") for c in starts.split(", "))
    met = materialise(docs.select(*_row_key(), "text").join(phrases_of, _ROW).select(*_ROW, "text", "phrases").mapInArrow(hashes, starts)
                      .groupBy("group", "lane").applyInArrow(repeated, f"{_PLACE}, rest struct<{fields}>"), "met")
    again = met.filter("rest is not null").select("rest.*").groupBy("group").applyInArrow(repeated, f"{_PLACE}, rest struct<{fields}>")
    return met.filter("rest is null").drop("rest").unionByName(again.drop("rest"))


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """(id, key, first, last): runs of places where a string of ``length`` bytes starts that also starts elsewhere."""
    rows = _phrase_rows(docs, length)
    kinds = rows.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.max("n").alias("starts"))
    cores = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n"),
                                       (F.floor(F.sum("starts") / CORE_STARTS) + 1).cast("int").alias("wide"),
                                       F.when(F.count("*") > COMMON_COPIES, F.sqrt(F.count("*"))).otherwise(1).cast("int").alias("lanes")).filter("n > 1")
    state = kinds.join(cores, "core").select("core", "whole", (F.col("copies") > 1).alias("repeated"), (F.col("kinds") > 1).alias("open"), "wide", "lanes")
    marks = materialise(rows.join(state, ["core", "whole"]), "marks")
    # Where surroundings differ, single string starts decide; of equal phrases one stands for all.
    place = (*_ROW, "start", "n", "core", "wide", "lanes")
    one = marks.filter("open and repeated").groupBy("whole").agg(F.min(F.struct(*place)).alias("x")).select("x.*")
    unsure = materialise(marks.filter("open and not repeated").select(*place).union(one)
                         .distinct().groupBy(*_ROW).agg(F.collect_list(F.struct(*place[2:])).alias("phrases"), F.sum("n").alias("n")), "unsure")
    total = unsure.agg(F.sum("n")).first()[0] or 0
    single = _compare_starts(unsure.drop("n"), docs, length, total // GROUP_STARTS + 1)
    return (marks.filter("repeated").select(*_ROW, F.col("start").alias("first"), (F.col("start") + F.col("n") - 1).alias("last"))
            .union(single))


def _whole_characters(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cuts without the parts of characters at their edges."""
    heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return heads[np.searchsorted(heads, starts)], heads[np.searchsorted(heads, stops, "right") - 1]


def remove_repeated_strings(docs: DataFrame, length: int = 400, columns: Sequence[str] = ("doc_id",), words: int = 0) -> DataFrame:
    """Cut every byte out of ``doc_id, text`` that a repeated string of ``length`` bytes covers.

    A string counts as repeated if it also starts anywhere else, in the same
    text or another; overlaps count, and all copies go.  Strings are judged on
    the texts as given and never reach across two texts.  With ``words``, only
    runs of at least as many words are cut, between whole characters.  Returns doc_id,
    n_bytes, spans (start and stop of each cut run), kept, the other bytes, and
    row, a struct of the columns of ``docs`` that ``columns`` names.
    Null texts are empty.  Repeated rows are copies of each other, so long
    ones lose everything.  Unequal strings count as equal with a chance of
    about one in 2 ** 64 for each pair.
    """
    if length < STRIDE:
        raise ValueError(f"length must be at least {STRIDE}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch["text"]):
                rows = batch.slice(first, len(offsets) - 1)
                runs = rows["runs"].fill_null([])
                counts, own = np.diff(runs.offsets.to_numpy()), runs.flatten()
                text = np.repeat(np.arange(len(counts)), counts)
                edge = np.zeros(len(data) + 1, np.int32)
                np.add.at(edge, own.field("first").to_numpy() + offsets[text], 1)
                np.add.at(edge, own.field("last").to_numpy() + offsets[text] + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                turn = np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8))
                inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
                split = np.unique(inner[gone[inner] & gone[inner - 1]])
                starts = np.sort(np.concatenate([np.flatnonzero(turn == 1), split]))
                stops = np.sort(np.concatenate([np.flatnonzero(turn == -1), split]))
                if words:
                    starts, stops = _whole_characters(data, starts, stops)
                    begun = np.cumsum(np.append(0, ~SPACE[data] & np.append(True, SPACE[data[:-1]])[:len(data)]))
                    long = begun[stops] - begun[starts] >= words
                    starts, stops = starts[long], stops[long]
                    gone = np.zeros(len(data), bool)
                    gone[_spread(starts, stops - starts)] = True
                held = np.searchsorted(starts, offsets)
                base = np.repeat(offsets[:-1], np.diff(held))
                spans = pa.StructArray.from_arrays([pa.array((starts - base).astype(np.int64)), pa.array((stops - base).astype(np.int64))], ["start", "stop"])
                left = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int32)
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_bytes": np.diff(offsets), "spans": pa.ListArray.from_arrays(pa.array(held, pa.int32()), spans),
                    "kept": pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])]),
                    "row": rows["row"]})

    runs = repeated_starts(docs, length).distinct().groupBy(*_ROW).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    texts = docs.select(F.col("doc_id").cast("long"), "text", *_row_key(), F.struct(*columns).alias("row"))
    schema = StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary").add(texts.schema["row"])
    return texts.join(runs, _ROW, "left").select("doc_id", "text", "runs", "row").mapInArrow(cut, schema)
