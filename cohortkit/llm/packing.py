"""Documents packed into training sequences: one long row of ids, cut at fixed places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise, slices
from cohortkit.llm.tokens import encoder


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``doc_id, text``, with ``end_id`` behind each document, into a written table.

    Columns: doc_id, ids (little-endian unsigned 32-bit integers), n_tokens,
    part, and before: the ids of this part's documents ahead of this one.  A
    part is what one task reads of one file; parts sort as the files do, so
    documents that were written in some order keep to it.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part, before = TaskContext.get().partitionId(), None, 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            lengths = pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            files = batch["file"].to_pylist()
            turns = [0, *(k for k in range(1, len(files)) if files[k] != files[k - 1]), len(files)]
            for first, last in zip(turns[:-1], turns[1:]):
                for a, b in slices(lengths[first:last]):
                    a, b = a + first, b + first
                    if part != f"{files[a]} {task:06d}":
                        part, before = f"{files[a]} {task:06d}", 0
                    ids = [x + end for x in encoder(tokenizer).encode(batch["text"][a:b].to_pylist())]
                    n = np.array([len(x) // 4 for x in ids], np.int64)
                    yield pa.record_batch({
                        "doc_id": batch["doc_id"][a:b], "ids": pa.array(ids, pa.binary()), "n_tokens": n,
                        "part": pa.array([part] * (b - a), pa.string()), "before": before + np.cumsum(n) - n})
                    before += int(n.sum())

    schema = "doc_id long, ids binary, n_tokens long, part string, before long"
    # Blocks of a file sort by where they start.
    file = F.format_string("%s %015d", F.input_file_name(), F.input_file_block_start())
    return materialise(docs.select(F.col("doc_id").cast("long"), "text", file.alias("file")).mapInArrow(encode, schema), "tokens")


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Concatenate all documents and cut the row of ids every ``length`` ids.

    The first pass encodes each partition and counts its ids; prefix sums of
    those totals give each document its place in the whole row, in the order
    of the files that ``docs`` is read from.  The second
    pass cuts each document where sequences end, so no rows are shuffled.

    Returns a row for each piece of a document: doc_id, start (the document's
    ids before it), length, ids, doc_tokens, sequence_id, offset (its place in
    the sequence) and boundary (whether the document goes on in another
    sequence).  All sequences are full but the last.  A null or empty text is
    one id long.  Repeated rows are packed as often as they occur.
    """
    tokens = encode_documents(docs, tokenizer, end_id)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each partition
    starts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    placed = tokens.join(F.broadcast(starts), "part").withColumn("at", F.col("part_start") + F.col("before"))
    end = F.col("at") + F.col("n_tokens")

    def piece(k):
        first, last = F.greatest(k * length, F.col("at")), F.least((k + 1) * length, end)
        start = first - F.col("at")
        return F.struct(start.alias("start"), (last - first).alias("length"),
                        F.substring("ids", (start * 4 + 1).cast("int"), ((last - first) * 4).cast("int")).alias("ids"),
                        k.alias("sequence_id"), (first - k * length).alias("offset"))

    cut = F.transform(F.sequence(F.floor(F.col("at") / length), F.floor((end - 1) / length)), piece)
    return (placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.inline(cut))
            .select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
                    (F.col("length") < F.col("doc_tokens")).alias("boundary")))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ids and n_tokens, from the pieces of at most one length each."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda ids, x: F.concat(ids, x["ids"]))
    return (pieces.groupBy("sequence_id").agg(whole.alias("ids"), F.sum("length").alias("n_tokens")))
